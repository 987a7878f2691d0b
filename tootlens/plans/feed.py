"""Queries over the live feed (``feed_events``)."""

from html.entities import name2codepoint

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tootlens.functions import html as H
from tootlens.functions import records as R
from tootlens.operators import feed as FD
from tootlens.operators.trends import HOUR, windowed_counts
from tootlens.sources.tables import FEED, read_table

TRACKED_TAG = "Science"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def _per_status(spark, data_dir, *cols) -> DataFrame:
    return FD.statuses(_feed(spark, data_dir)).select("seq", *cols)


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag-stripped content of every status (no spaces inserted)."""
    return _per_status(spark, data_dir, H.strip_tags("status.content").alias("text"))


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable text of every status: decoded, trimmed pieces joined by spaces."""
    return _per_status(spark, data_dir, H.html_to_text("status.content").alias("text"))


def tag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag names of every status, in order; a null list gives an empty one."""
    return _per_status(spark, data_dir, R.tag_names("status.tags").alias("tags"))


def normalize_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language code of every status, lower-cased, null as ''."""
    return _per_status(spark, data_dir, R.normalize_language("status.language").alias("lang"))


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boost and sensitive flags of every status, never null."""
    return _per_status(
        spark,
        data_dir,
        R.reblog_flag("status.reblog").alias("reblog"),
        R.sensitive_flag("status.sensitive").alias("sensitive"),
    )


def account_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account handle, user name and display name of every status."""
    return _per_status(
        spark,
        data_dir,
        F.col("status.account.acct").alias("acct"),
        F.col("status.account.username").alias("username"),
        F.col("status.account.display_name").alias("display_name"),
    )


def message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message key of every status: its id as UTF-8 bytes."""
    return _per_status(spark, data_dir, R.message_key("status.id").alias("key"))


def render_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time of every status in the rich (space) and compact ('T') text forms, in UTC."""
    return _per_status(
        spark,
        data_dir,
        R.rich_time("status.created_at").alias("rich_time"),
        R.compact_time("status.created_at").alias("compact_time"),
    )


def preview(spark: SparkSession, data_dir: str, n: int = 80) -> DataFrame:
    """First ``n`` characters of every status's readable text, followed by '...'."""
    return _per_status(spark, data_dir, H.preview(H.html_to_text("status.content"), n).alias("preview"))


def display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text the sentiment dashboard shows for every status: '[No text]' or the tag-stripped HTML."""
    return _per_status(spark, data_dir, H.display_text("status.content").alias("text"))


def normalize_statuses(spark: SparkSession, data_dir: str, tag: str = TRACKED_TAG) -> DataFrame:
    """Every convertible update as a rich record; statuses that fail conversion are left out."""
    return FD.rich_records(_feed(spark, data_dir), tag)


def reject_bad_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update events that cannot become rich records, with the first reason that applies."""
    return FD.reject_bad_statuses(_feed(spark, data_dir))


def route_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route of every feed event: downstream (updates), deleted (logged only) or ignored."""
    return FD.route_feed_events(_feed(spark, data_dir))


def with_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates whose status carries at least one tag, with the number of tags."""
    return FD.with_hashtags(_feed(spark, data_dir))


def track_hashtag(spark: SparkSession, data_dir: str, tag: str = TRACKED_TAG) -> DataFrame:
    """Updates whose status carries ``tag`` (any case), with their tag names."""
    return FD.track_hashtag(_feed(spark, data_dir), tag)


def tracked_feed_to_rich_topic(spark: SparkSession, data_dir: str, tag: str = TRACKED_TAG) -> DataFrame:
    """Rich records of the tracked hashtag, as published keyed to the raw topic."""
    return FD.tracked_rich_records(_feed(spark, data_dir), tag)


def public_feed_to_compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact records of every tagged update, as published unkeyed to the raw topic."""
    return FD.compact_records(_feed(spark, data_dir))


def account_top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of every account on the public feed.

    Ties go to the hashtag the account used first.  Uses are counted per
    account and name before ranking, so a busy account is summed in every task.
    """
    return FD.account_top_hashtags(_feed(spark, data_dir), k)


def recent_posts_for_tag(spark: SparkSession, data_dir: str, tag: str = TRACKED_TAG, n: int = 40) -> DataFrame:
    """The ``n`` newest posts carrying ``tag`` (newest version of each post), with their raw HTML."""
    return FD.recent_posts_for_tag(_feed(spark, data_dir), tag, n)


def latest_post(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Preview of the display text of the most recently arrived status."""
    last = FD.statuses(_feed(spark, data_dir)).select("seq", "status.content").orderBy(F.col("seq").desc()).limit(1)
    return last.select("seq", H.preview(H.display_text("content"), n).alias("preview"))


def post_trend(spark: SparkSession, data_dir: str, width: str = HOUR) -> DataFrame:
    """Posts per tumbling window of creation time (late posts included)."""
    posts = FD.statuses(_feed(spark, data_dir)).select(R.parse_instant("status.created_at").alias("event_time"))
    return windowed_counts(posts, "event_time", width, count_col="posts")


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests to
# check the queries above independently of Spark.

ROUTE_FEED_EVENTS_SQL = """
SELECT seq, event,
       CASE event WHEN 'update' THEN 'downstream' WHEN 'delete' THEN 'deleted' ELSE 'ignored' END AS route,
       CASE WHEN event = 'delete' THEN deleted_id END AS deleted_id
FROM feed_events
"""

WITH_HASHTAGS_SQL = """
SELECT seq, status.id AS id, CAST(len(status.tags) AS INTEGER) AS n_tags
FROM feed_events
WHERE event = 'update' AND status.tags IS NOT NULL AND len(status.tags) > 0
"""

TRACK_HASHTAG_SQL = """
SELECT seq, status.id AS id, list_transform(status.tags, lambda t: t.name) AS tags
FROM feed_events
WHERE event = 'update'
  AND len(list_filter(status.tags, lambda t: lower(t.name) = lower('Science'))) > 0
"""

TAG_NAMES_SQL = """
SELECT seq, coalesce(list_transform(status.tags, lambda t: t.name), []) AS tags
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""

NORMALIZE_LANGUAGE_SQL = """
SELECT seq, lower(coalesce(status.language, '')) AS lang
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""

STATUS_FLAGS_SQL = """
SELECT seq,
       coalesce(status.reblog IS NOT NULL AND regexp_replace(status.reblog, '\\s', '', 'g') <> '{}', false) AS reblog,
       coalesce(status.sensitive, false) AS sensitive
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""

ACCOUNT_FIELDS_SQL = """
SELECT seq, status.account.acct AS acct, status.account.username AS username,
       status.account.display_name AS display_name
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""

MESSAGE_KEY_SQL = """
SELECT seq, encode(status.id) AS key
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""

REJECT_BAD_STATUSES_SQL = """
SELECT seq, reason FROM (
  SELECT seq,
         CASE WHEN status.id IS NULL THEN 'null_id'
              WHEN status.account IS NULL THEN 'null_account'
              WHEN status.tags IS NULL THEN 'null_tags'
              WHEN len(list_filter(status.tags, lambda t: t IS NULL)) > 0 THEN 'null_tag_element'
         END AS reason
  FROM feed_events WHERE event = 'update')
WHERE reason IS NOT NULL
"""

STRIP_TAGS_SQL = """
SELECT seq, regexp_replace(status.content, '<[^<]+?>', '', 'g') AS text
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""

DISPLAY_TEXT_SQL = """
SELECT seq,
       CASE WHEN status.content IS NULL OR status.content = '' THEN '[No text]'
            ELSE regexp_replace(status.content, '<[^<]+?>', '', 'g') END AS text
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""

LATEST_POST_SQL = """
SELECT seq,
       substr(CASE WHEN status.content IS NULL OR status.content = '' THEN '[No text]'
                   ELSE regexp_replace(status.content, '<[^<]+?>', '', 'g') END, 1, 200) || '...' AS preview
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
ORDER BY seq DESC LIMIT 1
"""

# created_at read as an instant: ISO date-time with Z or an offset, or a date.
_CREATED_AT_SQL = """
CASE WHEN regexp_full_match(status.created_at,
            '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}(:?\\d{2})?)')
       OR regexp_full_match(status.created_at, '\\d{4}-\\d{2}-\\d{2}')
     THEN try_cast(CASE WHEN length(status.created_at) = 10 THEN status.created_at || 'T00:00:00Z'
                        ELSE status.created_at END AS TIMESTAMPTZ) END
"""


def _utc_text_sql(ts: str, sep: str) -> str:
    return (
        f"strftime(timezone('UTC', {ts}), '%Y-%m-%d{sep}%H:%M:%S')"
        f" || CASE WHEN microsecond({ts}) % 1000000 = 0 THEN ''"
        f" ELSE '.' || lpad(CAST(microsecond({ts}) % 1000000 AS VARCHAR), 6, '0') END || '+00:00'"
    )


RENDER_TIMESTAMP_SQL = f"""
SELECT seq, coalesce({_utc_text_sql('ts', ' ')}, 'None') AS rich_time, {_utc_text_sql('ts', 'T')} AS compact_time
FROM (SELECT seq, {_CREATED_AT_SQL} AS ts FROM feed_events WHERE event = 'update' AND status IS NOT NULL)
"""

PUBLIC_FEED_TO_COMPACT_TOPIC_SQL = f"""
SELECT seq, status.account.username AS "user", status.content AS content,
       list_transform(status.tags, lambda t: t.name) AS hashtags, {_utc_text_sql('ts', 'T')} AS "timestamp"
FROM (SELECT *, {_CREATED_AT_SQL} AS ts FROM feed_events)
WHERE event = 'update' AND status.account IS NOT NULL AND status.tags IS NOT NULL AND len(status.tags) > 0
  AND len(list_filter(status.tags, lambda t: t IS NULL)) = 0
"""

POST_TREND_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', ts)) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', timezone('UTC', ts)) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS posts
FROM (SELECT {_CREATED_AT_SQL} AS ts FROM feed_events WHERE event = 'update' AND status IS NOT NULL)
WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

RECENT_POSTS_FOR_TAG_SQL = f"""
WITH versions AS (
  SELECT seq, status, row_number() OVER (PARTITION BY status.id ORDER BY seq DESC) AS rn
  FROM feed_events WHERE event IN ('update', 'status.update') AND status.id IS NOT NULL),
tagged AS (
  SELECT seq, status, {_CREATED_AT_SQL} AS ts FROM versions
  WHERE rn = 1 AND len(list_filter(status.tags, lambda t: lower(t.name) = lower('Science'))) > 0)
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, seq DESC) AS INTEGER) AS rank,
       status.id AS id, status.created_at AS created_at, status.content AS content
FROM tagged
ORDER BY ts DESC NULLS LAST, seq DESC
LIMIT 40
"""


def deletion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete events as a side log: they are recorded, never applied downstream."""
    return FD.deleted_ids(_feed(spark, data_dir))


def skipped_compact_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates the compact producer leaves out, with the reason (missing
    status, account or tags, or a null tag element)."""
    return FD.skipped_compact(_feed(spark, data_dir))

DELETION_LOG_SQL = """
SELECT seq, received_at, deleted_id FROM feed_events WHERE event = 'delete'
"""

SKIPPED_COMPACT_STATUSES_SQL = """
SELECT seq, reason FROM (
  SELECT seq,
         CASE WHEN status IS NULL THEN 'null_status'
              WHEN status.account IS NULL THEN 'null_account'
              WHEN status.tags IS NULL OR len(status.tags) = 0 THEN 'no_tags'
              WHEN len(list_filter(status.tags, lambda t: t IS NULL)) > 0 THEN 'null_tag_element'
         END AS reason
  FROM feed_events WHERE event = 'update')
WHERE reason IS NOT NULL
"""


# Unicode White_Space code points: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
_WHITE_SPACE = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _html_to_text_sql(expr: str) -> str:
    """DuckDB expression for the readable text of the HTML in ``expr``."""
    quoted = """ "[^"]*"|''[^'']*'' """.strip()
    markup = rf"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[a-z/!?](?:{quoted}|[^''\">])*>"
    entity = r"&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});"
    named = "MAP {" + ", ".join(f"'{k}': {v}" for k, v in sorted({**name2codepoint, "apos": 39}.items())) + "}"
    ws = " || ".join(f"chr({c})" for c in _WHITE_SPACE)

    def code(r: str) -> str:
        return (
            f"(CASE WHEN {r}[1:2] IN ('#x', '#X') THEN TRY_CAST('0x' || {r}[3:] AS BIGINT) "
            f"WHEN {r}[1:1] = '#' THEN TRY_CAST({r}[2:] AS BIGINT) ELSE {named}[{r}] END)"
        )

    def ref(r: str) -> str:
        c = code(r)
        return (
            f"CASE WHEN {r} IS NULL THEN '' WHEN {c} IS NULL THEN '&' || {r} || ';' "
            f"WHEN {c} = 0 OR {c} BETWEEN 55296 AND 57343 OR {c} > 1114111 THEN chr(65533) ELSE chr(CAST({c} AS INTEGER)) END"
        )

    decoded = (
        f"CASE WHEN strpos(p, '&') = 0 THEN p ELSE array_to_string(list_transform("
        f"generate_series(1, len(regexp_split_to_array(p, '{entity}'))), "
        f"lambda j: regexp_split_to_array(p, '{entity}')[j] || {ref(f'regexp_extract_all(p, {chr(39)}{entity}{chr(39)}, 1)[j]')}), '') END"
    )
    return (
        f"array_to_string(list_filter(list_transform(regexp_split_to_array(coalesce({expr}, ''), '{markup}'), "
        f"lambda p: trim({decoded}, {ws})), lambda q: length(q) > 0), ' ')"
    )


HTML_TO_TEXT_SQL = f"""
SELECT seq, {_html_to_text_sql('status.content')} AS text
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""

PREVIEW_SQL = f"""
SELECT seq, substr({_html_to_text_sql('status.content')}, 1, 80) || '...' AS preview
FROM feed_events WHERE event = 'update' AND status IS NOT NULL
"""


def _rich_records_sql(tag: str, tracked_only: bool) -> str:
    tracked = (
        f"AND len(list_filter(status.tags, lambda t: lower(t.name) = lower('{tag}'))) > 0" if tracked_only else ""
    )
    return f"""
SELECT seq, status.id AS id, coalesce({_utc_text_sql('ts', ' ')}, 'None') AS created_at,
       lower(coalesce(status.language, '')) AS lang,
       status.account.acct AS account_acct, status.account.display_name AS account_display_name,
       coalesce(status.reblog IS NOT NULL AND regexp_replace(status.reblog, '\\s', '', 'g') <> '{{}}', false) AS reblog,
       coalesce(status.sensitive, false) AS sensitive,
       list_transform(status.tags, lambda t: t.name) AS tags,
       {_html_to_text_sql('status.content')} AS content_text,
       lower('{tag}') AS hashtag_tracked
FROM (SELECT *, {_CREATED_AT_SQL} AS ts FROM feed_events)
WHERE event = 'update' AND status.id IS NOT NULL AND status.account IS NOT NULL AND status.tags IS NOT NULL
  AND len(list_filter(status.tags, lambda t: t IS NULL)) = 0 {tracked}
"""


NORMALIZE_STATUSES_SQL = _rich_records_sql(TRACKED_TAG, tracked_only=False)
TRACKED_FEED_TO_RICH_TOPIC_SQL = _rich_records_sql(TRACKED_TAG, tracked_only=True)
