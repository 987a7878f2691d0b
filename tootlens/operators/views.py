"""Composite operators shared by batch queries and streaming micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tootlens.functions import html as H
from tootlens.functions import labels as L
from tootlens.functions import messages as M
from tootlens.operators import sentiment as S
from tootlens.operators.messages import decode_messages, message_id


def with_content_polarity(
    df: DataFrame, key, content: str, lexicon: S.Lexicon, out: str = "polarity", carry=None
) -> DataFrame:
    """Polarity of raw HTML: 0.0 for null or '' content, else the mean lexicon
    polarity of the tag-stripped text (entities stay encoded).

    Keeps the key and ``carry`` (default: every other column of ``df``).
    """
    key = [key] if isinstance(key, str) else list(key)
    if carry is None:
        carry = [c for c in df.columns if c not in key]
    c = F.col(content)
    staged = df.withColumn("_empty", c.isNull() | (c == ""))
    scored = S.mean_scores(staged, key, H.strip_tags(c), lexicon, list(carry) + ["_empty"], "_pol", "_subj")
    return scored.withColumn(out, F.when(F.col("_empty"), 0.0).otherwise(F.col("_pol"))).drop(
        "_pol", "_subj", "_empty"
    )


SCORED_FIELDS = ["user", "content", "timestamp"]


def scored_tagged_rows(topic: DataFrame, lexicon: S.Lexicon, fields=SCORED_FIELDS) -> DataFrame:
    """Compact messages scored once each, then fanned out to one row per hashtag.

    Columns: offset, tag_pos, the compact ``fields`` (default user, content,
    timestamp), hashtag and sentiment_polarity.  Scoring happens before the
    fan-out, so a post is scored once whatever its number of hashtags; only
    the requested fields travel through the scoring shuffle.
    """
    fields = list(fields)
    decoded = decode_messages(topic, keep_partition=True)
    scored = with_content_polarity(
        decoded, message_id(topic), "content", lexicon, "sentiment_polarity", carry=["hashtags"] + fields
    )
    return scored.select(
        "offset", F.posexplode("hashtags").alias("tag_pos", "hashtag"), *fields, "sentiment_polarity"
    ).select("offset", "tag_pos", *fields, "hashtag", "sentiment_polarity")


def scored_value():
    """JSON value of a scored row as published (null fields omitted)."""
    return M.encode("user", "content", "timestamp", "hashtag", "sentiment_polarity")


def encode_scored(scored: DataFrame) -> DataFrame:
    """Scored rows as processed-topic messages: offset, tag_pos and the JSON value."""
    return scored.select("offset", "tag_pos", scored_value().alias("value"))


def dashboard_post_labels(objects: DataFrame, lexicon: S.Lexicon) -> DataFrame:
    """Sign label of each JSON-object message's display text.

    ``objects`` has the message id columns and ``text`` (the message JSON).  The display
    text is '[No text]' when the content key is absent, null or '', else the
    tag-stripped content; it is scored with the mean scorer and labelled by sign.
    """
    content = M.decode_compact("text")["content"]
    scored = S.mean_scores(objects, message_id(objects), H.display_text(content), lexicon, carry=[])
    return scored.select("offset", L.label_sign("polarity").alias("label"))


def label_counts(labelled: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per label."""
    return labelled.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("count"))


def sentiment_report(rich: DataFrame, key, lexicon: S.Lexicon, scorer: str = "mean") -> DataFrame:
    """Scored, labelled rich records with one printable report line each.

    ``rich`` has the ``key`` column(s), ``account_acct`` and ``content_text``;
    the text is scored as it is, without HTML stripping.
    """
    key = [key] if isinstance(key, str) else list(key)
    scored = S.analyze_sentiment(rich.select(*key, "account_acct", "content_text"), key, "content_text", lexicon, scorer)
    return scored.select(
        *key,
        "account_acct",
        "content_text",
        "polarity",
        "subjectivity",
        "label",
        L.format_report("account_acct", "content_text", "label", "polarity").alias("report"),
    )
