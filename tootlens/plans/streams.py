"""Streaming queries run to the end of the landed input.

Each function reads a landed table as a stream (``max_files_per_trigger``
files per micro-batch, all by default), runs the job with an ``availableNow``
trigger under a fresh folder inside the shared checkpoint folder
(``spark.checkpoint.dir``), waits for it, and returns what the job wrote.
The same jobs run unbounded against Kafka in deployment.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tootlens.operators import messages as MS
from tootlens.plans.feed import TRACKED_TAG
from tootlens.sinks import writers as W
from tootlens.sources.tables import FEED, LEXICON, PROCESSED, TOPIC, read_named_stream, read_table, read_table_stream
from tootlens.streaming import jobs as J

AVAILABLE_NOW = {"availableNow": True}
#: Columns of a folder that publishing jobs append messages to.
PUBLISHED = "seq long, key binary, value string"


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = W.run_dir(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def explode_topic_to_processed(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Tagged rows of the raw topic as the stream job appended them to the processed folder."""
    out, ck = _dirs(spark, "explode_topic_to_processed")
    src = read_named_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    _run(J.explode_topic_to_processed(src, out, ck, AVAILABLE_NOW))
    return spark.read.parquet(out).drop("value")


def explode_topic_lower_console(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lower-cased fan-out of the raw topic, printed row by row (see ``writers.print_rows``) and returned."""
    out, ck = _dirs(spark, "explode_topic_lower")
    src = read_named_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    _run(J.lower_tags_to_folder(src, out, ck, print_lines=True, trigger=AVAILABLE_NOW))
    return W.read_batches(spark, out)


def score_topic_to_processed(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Scored tagged rows of the raw topic as the stream job published them."""
    out, ck = _dirs(spark, "score_topic_to_processed")
    lexicon = read_table(spark, data_dir, LEXICON)
    src = read_named_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    _run(J.score_topic_to_processed(src, lexicon, out, ck, AVAILABLE_NOW))
    return W.read_batches(spark, out).select(
        "offset", "tag_pos", "user", "content", "timestamp", "hashtag", "sentiment_polarity"
    )


def rich_sentiment_report(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Report line of every rich message, as the stream job wrote them replaying the topic."""
    out, ck = _dirs(spark, "rich_sentiment_report")
    lexicon = read_table(spark, data_dir, LEXICON)
    src = read_named_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    _run(J.rich_sentiment_reports(src, lexicon, out, ck, print_lines=True, trigger=AVAILABLE_NOW))
    return W.read_batches(spark, out).select(
        "offset", "account_acct", "content_text", "polarity", "subjectivity", "label", "report"
    )


def _latest(spark: SparkSession, out: str) -> DataFrame:
    path = W.latest_snapshot_file(spark, out)
    if path is None:
        raise RuntimeError(f"no snapshot under {out}")
    return spark.read.parquet(path)


def stream_top_hashtags(
    spark: SparkSession, data_dir: str, k: int = 10, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The newest top-ten snapshot of the running hashtag counts."""
    out, ck = _dirs(spark, "stream_top_hashtags")
    src = read_named_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    _run(J.top_hashtags_stream(src, out, ck, k, AVAILABLE_NOW))
    return _latest(spark, out).select("rank", "Hashtag", "Count")


def stream_sentiment_distribution(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The newest snapshot of the running sign-label distribution."""
    out, ck = _dirs(spark, "stream_sentiment_distribution")
    lexicon = read_table(spark, data_dir, LEXICON)
    src = read_named_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    _run(J.sentiment_distribution_stream(src, lexicon, out, ck, AVAILABLE_NOW))
    return _latest(spark, out).select("label", "count")


def stream_latest_rows(
    spark: SparkSession, data_dir: str, n: int = 20, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The newest snapshot of the latest tagged rows."""
    out, ck = _dirs(spark, "stream_latest_rows")
    src = read_named_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    _run(J.latest_rows_stream(src, out, ck, n, AVAILABLE_NOW))
    return _latest(spark, out).select(
        "rank", "offset", "tag_pos", "user", "content", "hashtags", "timestamp", "hashtag"
    )


def stream_latest_post(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The newest snapshot of the latest post's preview."""
    out, ck = _dirs(spark, "stream_latest_post")
    src = read_named_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    _run(J.latest_post_stream(src, out, ck, trigger=AVAILABLE_NOW))
    return _latest(spark, out).select("offset", "preview")


def stream_post_trend(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Posts per hour of creation time as counted by the watermarked stream."""
    out, ck = _dirs(spark, "stream_post_trend")
    src = read_named_stream(spark, data_dir, FEED, max_files_per_trigger)
    _run(J.post_trend_stream(src, out, ck, trigger=AVAILABLE_NOW))
    return J.read_trend(spark, out)


def stream_hashtag_trend(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Tagged rows per hour and hashtag as counted by the watermarked stream."""
    out, ck = _dirs(spark, "stream_hashtag_trend")
    src = read_named_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    _run(J.hashtag_trend_stream(src, out, ck, trigger=AVAILABLE_NOW))
    return J.read_trend(spark, out)


def tracked_feed_to_rich_topic(
    spark: SparkSession, data_dir: str, tag: str = TRACKED_TAG, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rich records of the tracked hashtag, decoded from the keyed messages that the job published.

    The job also logs deleted ids and quarantines statuses that fail conversion.
    """
    out, ck = _dirs(spark, "tracked_feed_to_rich_topic")
    _run(J.tracked_feed_to_rich_topic(read_named_stream(spark, data_dir, FEED, max_files_per_trigger), tag, out, ck, AVAILABLE_NOW))
    messages = W.read_batches(spark, os.path.join(out, "messages")).withColumnRenamed("seq", "offset")
    return MS.decode_rich_messages(messages).drop("message_key").withColumnRenamed("offset", "seq")


def public_feed_to_compact_topic(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Compact records of tagged updates, decoded from the messages that the job published.

    The job also logs the updates that it skips.
    """
    out, ck = _dirs(spark, "public_feed_to_compact_topic")
    _run(J.public_feed_to_compact_topic(read_named_stream(spark, data_dir, FEED, max_files_per_trigger), out, ck, AVAILABLE_NOW))
    messages = W.read_batches(spark, os.path.join(out, "messages")).withColumnRenamed("seq", "offset")
    return MS.decode_messages(messages).withColumnRenamed("offset", "seq")


def dashboard_top_hashtags(
    spark: SparkSession, data_dir: str, k: int = 10, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The newest top-hashtag snapshot of the dashboard over the processed topic."""
    out, ck = _dirs(spark, "dashboard_top_hashtags")
    src = read_named_stream(spark, data_dir, PROCESSED, max_files_per_trigger)
    _run(J.dashboard_top_hashtags_stream(src, out, ck, k, AVAILABLE_NOW))
    return _latest(spark, out).select("rank", "Hashtag", "Count")


def dashboard_latest_rows(
    spark: SparkSession, data_dir: str, n: int = 20, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The newest latest-rows snapshot of the dashboard over the processed topic."""
    out, ck = _dirs(spark, "dashboard_latest_rows")
    src = read_named_stream(spark, data_dir, PROCESSED, max_files_per_trigger)
    _run(J.dashboard_latest_rows_stream(src, out, ck, n, AVAILABLE_NOW))
    return _latest(spark, out).select("rank", "offset", "user", "content", "hashtags", "timestamp", "hashtag")


def _published(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """Messages that a publishing job appended, as a topic whose offsets are the feed's sequence."""
    return read_table_stream(spark, path, PUBLISHED, max_files).withColumnRenamed("seq", "offset")


def public_top_hashtags_end_to_end(
    spark: SparkSession, data_dir: str, k: int = 10, max_files_per_trigger: int | None = None, base: str | None = None
) -> DataFrame:
    """Top hashtags of the public feed through three chained streams: publish
    compact messages, fan them out per hashtag, keep the dashboard's top ``k``.

    Run again with the same ``base`` folder, every stream goes on from its checkpoint.
    """
    base = base or W.run_dir(spark, "public_top_hashtags")
    compact, tagged, top = (os.path.join(base, name) for name in ("compact", "tagged", "top"))
    feed = read_named_stream(spark, data_dir, FEED, max_files_per_trigger)
    _run(J.compact_topic_to_folder(feed, compact, compact + "_checkpoint", AVAILABLE_NOW))
    _run(J.explode_topic_to_processed(_published(spark, compact, max_files_per_trigger), tagged, tagged + "_checkpoint", AVAILABLE_NOW))
    processed = read_table_stream(spark, tagged, "offset long, tag_pos int, value string", max_files_per_trigger)
    _run(J.dashboard_top_hashtags_stream(processed, top, top + "_checkpoint", k, AVAILABLE_NOW))
    return _latest(spark, top).select("rank", "Hashtag", "Count")


def tracked_sentiment_end_to_end(
    spark: SparkSession, data_dir: str, tag: str = TRACKED_TAG, print_lines: bool = True,
    max_files_per_trigger: int | None = None, base: str | None = None,
) -> DataFrame:
    """Report lines of the tracked hashtag through chained streams: publish keyed
    rich messages, then replay them from the start into report lines, a label
    distribution and a preview of the latest post (under ``base``).

    Run again with the same ``base`` folder, every stream goes on from its checkpoint.
    """
    base = base or W.run_dir(spark, "tracked_sentiment")
    rich, reports, labels, latest = (os.path.join(base, name) for name in ("rich", "reports", "labels", "latest_post"))
    feed = read_named_stream(spark, data_dir, FEED, max_files_per_trigger)
    _run(J.rich_topic_to_folder(feed, tag, rich, rich + "_checkpoint", AVAILABLE_NOW))
    lexicon = read_table(spark, data_dir, LEXICON)
    topic = _published(spark, rich, max_files_per_trigger)
    views = [
        J.rich_sentiment_reports(topic, lexicon, reports, reports + "_checkpoint", print_lines=print_lines, trigger=AVAILABLE_NOW),
        J.sentiment_distribution_stream(topic, lexicon, labels, labels + "_checkpoint", AVAILABLE_NOW),
        J.latest_post_stream(topic, latest, latest + "_checkpoint", trigger=AVAILABLE_NOW),
    ]
    for view in views:
        _run(view)
    return W.read_batches(spark, reports).select(
        F.col("offset").alias("seq"), "account_acct", "content_text", "polarity", "subjectivity", "label", "report"
    )


def publish_posts_once(
    spark: SparkSession, data_dir: str, horizon: str = J.HORIZON, max_files_per_trigger: int | None = None, base: str | None = None
) -> DataFrame:
    """Messages of the clean topic: each post of the raw topic once.

    Run again with the same ``base`` folder, the stream goes on from its checkpoint.
    """
    base = base or W.run_dir(spark, "publish_posts_once")
    out = os.path.join(base, "out")
    src = read_named_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    _run(J.publish_posts_once(src, out, os.path.join(base, "checkpoint"), horizon, AVAILABLE_NOW))
    return W.read_batches(spark, os.path.join(out, "messages")).select("offset", "key", "value")
