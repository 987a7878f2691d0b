"""Operators over the live feed: routing, validation and the two record shapes.

The feed carries one row per event (``seq``, ``event``, ``status``,
``deleted_id``).  New posts (``update``) go downstream; deletions are logged
only and never retract a post; edits and other events are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tootlens.functions import html as H
from tootlens.functions import records as R

UPDATE = "update"
DELETE = "delete"
EDIT = "status.update"


def updates(feed: DataFrame) -> DataFrame:
    """Update events, each once; redeliveries are separate events and stay."""
    return feed.where(F.col("event") == UPDATE)


def statuses(feed: DataFrame) -> DataFrame:
    """Update events that carry a status."""
    return updates(feed).where(F.col("status").isNotNull())


def route_feed_events(feed: DataFrame) -> DataFrame:
    """Route of every event: 'downstream', 'deleted' (logged only) or 'ignored'."""
    ev = F.col("event")
    return feed.select(
        "seq",
        "event",
        F.when(ev == UPDATE, "downstream").when(ev == DELETE, "deleted").otherwise("ignored").alias("route"),
        F.when(ev == DELETE, F.col("deleted_id")).alias("deleted_id"),
    )


def deleted_ids(feed: DataFrame) -> DataFrame:
    """Side output of delete events; nothing downstream is retracted."""
    return feed.where(F.col("event") == DELETE).select("seq", "received_at", "deleted_id")


def reject_reason():
    """First reason a status cannot become a rich record, or null."""
    s = F.col("status")
    return (
        F.when(s["id"].isNull(), F.lit("null_id"))
        .when(s["account"].isNull(), F.lit("null_account"))
        .when(s["tags"].isNull(), F.lit("null_tags"))
        .when(F.exists(s["tags"], lambda t: t.isNull()), F.lit("null_tag_element"))
    )


def reject_bad_statuses(feed: DataFrame) -> DataFrame:
    """Quarantine of update events that fail conversion, with the reason."""
    return updates(feed).select("seq", reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def has_tag(tag: str):
    """A tag element whose name equals ``tag`` after lower-casing both."""
    wanted = F.lower(F.lit(tag))
    return F.coalesce(F.exists(F.col("status.tags"), lambda t: F.lower(t["name"]) == wanted), F.lit(False))


def rich_records(feed: DataFrame, tag: str) -> DataFrame:
    """Every convertible update as a rich record; ``tag`` only fills hashtag_tracked."""
    s = F.col("status")
    return (
        updates(feed)
        .where(reject_reason().isNull())
        .select(
            "seq",
            s["id"].alias("id"),
            R.rich_time(s["created_at"]).alias("created_at"),
            R.normalize_language(s["language"]).alias("lang"),
            s["account"]["acct"].alias("account_acct"),
            s["account"]["display_name"].alias("account_display_name"),
            R.reblog_flag(s["reblog"]).alias("reblog"),
            R.sensitive_flag(s["sensitive"]).alias("sensitive"),
            R.tag_names(s["tags"]).alias("tags"),
            H.html_to_text(s["content"]).alias("content_text"),
            F.lit(tag.lower()).alias("hashtag_tracked"),
        )
    )


def tracked_rich_records(feed: DataFrame, tag: str) -> DataFrame:
    """Rich records of the updates that carry ``tag`` (any case)."""
    return rich_records(updates(feed).where(has_tag(tag)), tag)


def compact_updates(feed: DataFrame) -> DataFrame:
    """Updates that become compact records: they have an account and tags, none of them null."""
    account, tags = F.col("status.account"), F.col("status.tags")
    keep = account.isNotNull() & tags.isNotNull() & (F.size(tags) > 0) & ~F.exists(tags, lambda t: t.isNull())
    return updates(feed).where(F.coalesce(keep, F.lit(False)))


def account_top_hashtags(feed: DataFrame, k: int) -> DataFrame:
    """Per account (exact ``acct``) its ``k`` most used exact hashtags; ties go to the first used."""
    from tootlens.operators.ranking import top_k_per_group

    posts = compact_updates(feed).select("seq", F.col("status.account.acct").alias("acct"), R.tag_names(F.col("status.tags")).alias("tags"))
    uses = posts.where("acct is not null").select("acct", "seq", F.posexplode("tags").alias("pos", "hashtag")).where("hashtag is not null")
    counts = uses.groupBy("acct", "hashtag").agg(F.count("*").alias("count"), F.min(F.struct("seq", "pos")).alias("first"))
    ranked = top_k_per_group(counts, ["acct"], [F.desc("count"), F.asc("first")], k)
    return ranked.select("acct", "rank", "hashtag", "count")


def compact_records(feed: DataFrame) -> DataFrame:
    """Compact records of tagged updates with an account; raw HTML is kept."""
    s = F.col("status")
    tags = s["tags"]
    return (
        compact_updates(feed)
        .select(
            "seq",
            s["account"]["username"].alias("user"),
            s["content"].alias("content"),
            R.tag_names(tags).alias("hashtags"),
            R.compact_time(s["created_at"]).alias("timestamp"),
        )
    )


def skipped_compact(feed: DataFrame) -> DataFrame:
    """Updates the compact producer skips, with the reason (log side output)."""
    s = F.col("status")
    reason = (
        F.when(s.isNull(), "null_status")
        .when(s["account"].isNull(), "null_account")
        .when(s["tags"].isNull() | (F.size(s["tags"]) == 0), "no_tags")
        .when(F.exists(s["tags"], lambda t: t.isNull()), "null_tag_element")
    )
    return updates(feed).select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def with_hashtags(feed: DataFrame) -> DataFrame:
    """Updates with a non-empty tag list (a null element counts), with the number of tags."""
    tags = F.col("status.tags")
    return (
        updates(feed)
        .where(tags.isNotNull() & (F.size(tags) > 0))
        .select("seq", F.col("status.id").alias("id"), F.size(tags).alias("n_tags"))
    )


def track_hashtag(feed: DataFrame, tag: str) -> DataFrame:
    """Updates carrying ``tag`` (any case): seq, status id and tag names."""
    return (
        updates(feed)
        .where(has_tag(tag))
        .select("seq", F.col("status.id").alias("id"), R.tag_names(F.col("status.tags")).alias("tags"))
    )


def post_versions(feed: DataFrame) -> DataFrame:
    """Updates and edits that carry a post id."""
    return feed.where(F.col("event").isin(UPDATE, EDIT) & F.col("status.id").isNotNull())


def latest_versions(versions: DataFrame) -> DataFrame:
    """The newest version (largest seq) of each post id.

    Only ``(id, seq)`` pairs travel through the aggregation; the winning rows
    are then picked with a semi join on both keys, so wide columns are
    shuffled once.
    """
    newest = versions.groupBy(F.col("status.id").alias("_id")).agg(F.max("seq").alias("_seq"))
    return versions.join(
        newest, (F.col("status.id") == F.col("_id")) & (F.col("seq") == F.col("_seq")), "left_semi"
    )


def recent_posts_for_tag(feed: DataFrame, tag: str, n: int) -> DataFrame:
    """The ``n`` newest posts carrying ``tag``, by creation time (unreadable last), then seq."""
    from tootlens.operators.ranking import top_k

    # Newest version of every post, without its content.
    created, tagged = F.col("status.created_at").alias("created_at"), F.coalesce(has_tag(tag), F.lit(False)).alias("tagged")
    versions = post_versions(feed).select(F.col("status.id").alias("id"), F.struct("seq", created, tagged).alias("version"))
    latest = versions.groupBy("id").agg(F.max_by("version", "version.seq").alias("version")).where("version.tagged")
    rows = latest.select("id", "version.seq", "version.created_at", R.parse_instant(F.col("version.created_at")).alias("_ts"))
    ranked = top_k(rows, [F.col("_ts").desc_nulls_last(), F.col("seq").desc()], n)
    # Content is fetched for the n winners only, so the hint sends n rows.
    content = feed.where(F.col("event").isin(UPDATE, EDIT)).select("seq", F.col("status.content").alias("content"))
    return content.join(F.broadcast(ranked), "seq").select("rank", "id", "created_at", "content")


def rich_messages(records: DataFrame) -> DataFrame:
    """Rich records as keyed topic messages: key = UTF-8 id, value = JSON with
    every field (nulls written as null, non-ASCII characters as they are)."""
    from tootlens.functions import messages as M

    fields = [c for c in records.columns if c != "seq"]
    return records.select("seq", R.message_key("id").alias("key"), M.encode(*fields, keep_nulls=True).alias("value"))


def compact_messages(records: DataFrame) -> DataFrame:
    """Compact records as unkeyed topic messages: value = JSON with all four
    keys (nulls written as null, non-ASCII characters escaped)."""
    from tootlens.functions import messages as M

    return records.select(
        "seq",
        F.lit(None).cast("binary").alias("key"),
        M.encode("user", "content", "hashtags", "timestamp", keep_nulls=True, ascii_only=True).alias("value"),
    )
