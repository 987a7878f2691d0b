"""Long-running stream jobs over the raw topic, the processed topic and the feed."""

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tootlens.functions import html as H
from tootlens.functions import messages as M
from tootlens.functions import records as R
from tootlens.operators import feed as FD
from tootlens.operators import hashtags as HT
from tootlens.operators import messages as MS
from tootlens.operators import sentiment as S
from tootlens.operators import views as V
from tootlens.operators.ranking import top_k
from tootlens.operators.trends import HOUR
from tootlens.sources.tables import spread
from tootlens.sinks import writers as W

ALLOWED_LATENESS = "10 minutes"

LABEL_COUNTS = StructType([StructField("label", StringType()), StructField("count", LongType())])
LATEST_POST = StructType([StructField("offset", LongType()), StructField("preview", StringType())])
TOP_HASHTAGS = StructType(
    [
        StructField("Hashtag", StringType()),
        StructField("Count", LongType()),
        StructField("first_offset", LongType()),
        StructField("first_pos", IntegerType()),
        StructField("rank", IntegerType()),
    ]
)


def _start_batches(
    df: DataFrame, fn, checkpoint: str, trigger: dict | None, mode: str = "append", reuse: bool = False
) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` per micro-batch; batches from a source with
    few splits are spread over the session's cores first.  With ``reuse`` the
    batch is persisted (memory, then disk) while ``fn`` writes several
    outputs from it, and released afterwards."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = spread(batch)
        if not reuse:
            fn(rows, batch_id)
            return
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fn(rows, batch_id)
        finally:
            rows.unpersist()

    w = df.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).outputMode(mode)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def _publish(messages: DataFrame, out: str, batch_id: int, kafka: dict | None) -> None:
    W.write_snapshot(messages, os.path.join(out, "messages"), batch_id)
    if kafka:
        W.write_kafka_batch(messages.select("key", "value"), kafka["bootstrap_servers"], kafka["topic"], **kafka.get("producer", {}))


def tracked_feed_to_rich_topic(
    feed: DataFrame, tag: str, out: str, checkpoint: str, trigger=None, kafka: dict | None = None
) -> StreamingQuery:
    """Publish rich records of updates carrying ``tag`` as keyed JSON messages.

    Per micro-batch: messages go to ``out/messages`` (and to Kafka when
    ``kafka`` names ``bootstrap_servers``, ``topic`` and optional ``producer``
    settings such as ``{"acks": "all", "enable_idempotence": "true",
    "compression_type": "gzip"}``); delete events are logged to
    ``out/deleted``; statuses that fail conversion are quarantined with the
    reason in ``out/rejected``.  Folder outputs are overwritten when a batch is
    replayed, so a restart loses and repeats nothing there; Kafka delivery is
    at least once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tracked = FD.updates(batch).where(FD.has_tag(tag))
        _publish(FD.rich_messages(FD.rich_records(tracked, tag)), out, batch_id, kafka)
        W.write_snapshot(FD.deleted_ids(batch), os.path.join(out, "deleted"), batch_id)
        W.write_snapshot(FD.reject_bad_statuses(tracked), os.path.join(out, "rejected"), batch_id)

    return _start_batches(feed, handle, checkpoint, trigger, reuse=True)


def public_feed_to_compact_topic(
    feed: DataFrame, out: str, checkpoint: str, trigger=None, kafka: dict | None = None
) -> StreamingQuery:
    """Publish compact records of every tagged update as unkeyed JSON messages;
    skipped updates are logged with the reason in ``out/skipped``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _publish(FD.compact_messages(FD.compact_records(batch)), out, batch_id, kafka)
        W.write_snapshot(FD.skipped_compact(batch), os.path.join(out, "skipped"), batch_id)

    return _start_batches(feed, handle, checkpoint, trigger, reuse=True)


def rich_topic_to_folder(feed: DataFrame, tag: str, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keyed rich messages of updates carrying ``tag``, appended to a folder (exactly-once)
    that other streams can follow as a topic."""
    return W.start_folder_sink(FD.rich_messages(FD.tracked_rich_records(feed, tag)), out, checkpoint, trigger)


def compact_topic_to_folder(feed: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Unkeyed compact messages of tagged updates, appended to a folder (exactly-once)
    that other streams can follow as a topic."""
    return W.start_folder_sink(FD.compact_messages(FD.compact_records(feed)), out, checkpoint, trigger)


def processed_rows(topic: DataFrame, lower: bool = False) -> DataFrame:
    """Tagged rows of raw-topic messages with their processed-topic JSON value."""
    rows = MS.topic_tagged_rows(topic)
    if lower:
        rows = rows.withColumn("hashtag", F.lower("hashtag"))
    return rows.withColumn("value", M.encode(*MS.COMPACT_FIELDS, "hashtag"))


def explode_topic_to_processed(topic: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Decode compact records, fan out per hashtag and append to a folder (exactly-once)."""
    return W.start_folder_sink(processed_rows(topic), out, checkpoint, trigger)


def explode_topic_to_kafka(
    topic: DataFrame, bootstrap_servers: str, out_topic: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """The same fan-out appended to the processed Kafka topic (value only)."""
    rows = processed_rows(topic).select(F.col("value"))
    return W.start_kafka_sink(rows, bootstrap_servers, out_topic, checkpoint, trigger)


def print_lower_tags(topic: DataFrame, checkpoint: str, trigger=None) -> StreamingQuery:
    """Print lower-cased tagged rows as they arrive (debugging view)."""
    rows = processed_rows(topic, lower=True).drop("value")
    return W.start_console_sink(rows, checkpoint, trigger)


def lower_tags_to_folder(topic: DataFrame, out: str, checkpoint: str, print_lines: bool = False, trigger=None) -> StreamingQuery:
    """Lower-cased tagged rows written to a folder and, with ``print_lines``, printed from there."""
    rows = processed_rows(topic, lower=True).drop("value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        W.write_snapshot(batch, out, batch_id)
        if print_lines:
            W.print_rows(W.read_snapshot(batch.sparkSession, out, batch_id, batch.schema))

    return _start_batches(rows, handle, checkpoint, trigger)


def score_topic_to_processed(
    topic: DataFrame, lexicon: DataFrame, out: str, checkpoint: str, trigger=None, kafka: dict | None = None
) -> StreamingQuery:
    """Score each compact post once, fan out per hashtag, and publish.

    Each micro-batch is scored with the batch scorer and written to
    ``out/batch_id=N`` (a replay writes a newer attempt); with ``kafka`` set
    (``bootstrap_servers``, ``topic``) the encoded rows also go to Kafka.
    """

    lex = S.Lexicon(lexicon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = V.scored_tagged_rows(batch, lex)
        encoded = scored.withColumn("value", V.scored_value())
        W.write_snapshot(encoded, out, batch_id)
        if kafka:
            W.write_kafka_batch(encoded.select("value"), kafka["bootstrap_servers"], kafka["topic"])

    return _start_batches(topic, handle, checkpoint, trigger, reuse=bool(kafka))


def rich_sentiment_reports(
    topic: DataFrame, lexicon: DataFrame, out: str, checkpoint: str, scorer: str = "mean", print_lines: bool = False,
    trigger=None,
) -> StreamingQuery:
    """Score every rich record's plain text and write one report line per record.

    Start the source at the earliest offset to replay the topic; the checkpoint
    then plays the role of committed consumer progress.  ``print_lines`` also
    prints every report line, from what was just written.
    """

    lex = S.Lexicon(lexicon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reports = V.sentiment_report(MS.rich_messages(batch), MS.message_id(batch), lex, scorer).drop("partition")
        W.write_snapshot(reports, out, batch_id)
        if print_lines:
            written = W.read_snapshot(batch.sparkSession, out, batch_id, reports.schema)
            W.print_rows(written.select("report"))

    return _start_batches(topic, handle, checkpoint, trigger)


def merge_top_k(touched: DataFrame, previous: DataFrame | None, key: str, order, k: int) -> DataFrame:
    """Top ``k`` after a micro-batch, from the rows it touched and the previous top ``k``.

    Counts never fall, so an untouched row outside the previous top ``k``
    cannot enter it.  Previous rows of touched keys are stale (at most ``k``
    of them), so every row of the new top ``k`` ranks within the first ``2k``
    of the union: those are taken per task without shuffling the touched
    rows, the freshest row per key is kept, and the first ``k`` are ranked.
    """
    rows = touched if previous is None else touched.unionByName(previous)
    head = rows.orderBy(*order).limit(2 * k)
    freshest = Window.partitionBy(key).orderBy(*order)
    dedup = head.withColumn("_r", F.row_number().over(freshest)).where(F.col("_r") == 1).drop("_r")
    return top_k(dedup, order, k).withColumn("rank", F.col("rank").cast("int"))


def top_hashtags_stream(topic: DataFrame, out: str, checkpoint: str, k: int = 10, trigger=None) -> StreamingQuery:
    """Running top ``k`` exact hashtags over all history.

    Counts and first sightings live in Spark's state store (one row per
    distinct hashtag, never expired, restored from the checkpoint) and only the
    hashtags a micro-batch touched leave it (update mode).  Counts never fall
    and first sightings never change, so a hashtag outside the previous top
    ``k`` that was not touched cannot enter it: the new top ``k`` is the top
    ``k`` of the previous snapshot and the touched hashtags.  Each snapshot
    (``out/batch_id=N``) keeps the counts and first sightings it ranked by.
    """
    rows = MS.topic_tagged_rows(topic, ["hashtags"]).where(F.col("hashtag").isNotNull())
    counts = HT.counts_with_first_seen(rows, "hashtag", "offset", "tag_pos", "hashtags")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.select(
            F.col("_item").alias("Hashtag"), F.col("count").alias("Count"), "first_offset", "first_pos"
        )
        prev = W.read_snapshot(spark, out, batch_id - 1, TOP_HASHTAGS).drop("rank") if batch_id > 0 else None
        order = [F.col("Count").desc(), F.col("first_offset").asc(), F.col("first_pos").asc()]
        W.write_snapshot(merge_top_k(touched, prev, "Hashtag", order, k), out, batch_id)

    return _start_batches(counts, handle, checkpoint, trigger, mode="update")


DASHBOARD_TOP = StructType(
    [
        StructField("Hashtag", StringType()),
        StructField("Count", LongType()),
        StructField("first_offset", LongType()),
        StructField("first_pos", IntegerType()),
        StructField("rank", IntegerType()),
    ]
)
DASHBOARD_REFRESH = {"processingTime": "2 seconds"}


def dashboard_top_hashtags_stream(
    processed: DataFrame, out: str, checkpoint: str, k: int = 10, trigger=DASHBOARD_REFRESH
) -> StreamingQuery:
    """Top ``k`` hashtag values of complete processed messages since the start.

    Counts and first offsets are kept in the state store and only updated
    values leave it; the snapshot chain merges them with the previous top ``k``
    (exact, because counts never fall).  A null hashtag is a value of its own.
    """
    messages = MS.dashboard_messages(processed)
    pos = F.col("tag_pos") if "tag_pos" in messages.columns else F.lit(0)
    counts = messages.groupBy(F.col("hashtag").alias("Hashtag")).agg(
        F.count(F.lit(1)).alias("Count"), F.min(F.struct("offset", pos.alias("pos"))).alias("first")
    ).select("Hashtag", "Count", F.col("first.offset").alias("first_offset"), F.col("first.pos").alias("first_pos"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = W.read_snapshot(spark, out, batch_id - 1, DASHBOARD_TOP).drop("rank") if batch_id > 0 else None
        order = [F.col("Count").desc(), F.col("first_offset").asc(), F.col("first_pos").asc()]
        W.write_snapshot(merge_top_k(batch, prev, "Hashtag", order, k), out, batch_id)

    return _start_batches(counts, handle, checkpoint, trigger, mode="update")


def dashboard_latest_rows_stream(
    processed: DataFrame, out: str, checkpoint: str, n: int = 20, trigger=DASHBOARD_REFRESH
) -> StreamingQuery:
    """The ``n`` newest complete processed messages, kept by a snapshot chain."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = MS.dashboard_messages(batch)
        if batch_id > 0:
            rows = rows.unionByName(spark.read.parquet(W.snapshot_file(spark, out, batch_id - 1)).drop("rank"))
        W.write_snapshot(HT.dashboard_latest_rows(rows, n), out, batch_id)

    return _start_batches(processed, handle, checkpoint, trigger)


def sentiment_distribution_stream(
    topic: DataFrame, lexicon: DataFrame, out: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Running sign-label distribution of every JSON-object message's display text.

    Snapshot chain: batch N's counts are batch N-1's snapshot plus the labels
    of batch N's posts.
    """

    lex = S.Lexicon(lexicon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = V.label_counts(V.dashboard_post_labels(MS.object_messages(batch), lex))
        if batch_id > 0:
            fresh = fresh.unionByName(W.read_snapshot(spark, out, batch_id - 1, LABEL_COUNTS))
        total = fresh.groupBy("label").agg(F.sum("count").cast("long").alias("count"))
        W.write_snapshot(total, out, batch_id)

    return _start_batches(topic, handle, checkpoint, trigger)


def latest_rows_stream(topic: DataFrame, out: str, checkpoint: str, n: int = 20, trigger=None) -> StreamingQuery:
    """The last ``n`` tagged rows, kept current by a snapshot chain."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = MS.topic_tagged_rows(batch)
        if batch_id > 0:
            prev = spark.read.parquet(W.snapshot_file(spark, out, batch_id - 1)).drop("rank")
            rows = rows.unionByName(prev)
        W.write_snapshot(HT.latest_rows(rows, n), out, batch_id)

    return _start_batches(topic, handle, checkpoint, trigger)


def latest_post_stream(topic: DataFrame, out: str, checkpoint: str, n: int = 200, trigger=None) -> StreamingQuery:
    """Preview of the newest JSON-object message, kept current by a snapshot chain."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = MS.object_messages(batch).select("offset", "text").orderBy(F.col("offset").desc()).limit(1)
        content = M.decode_compact("text")["content"]
        fresh = last.select("offset", H.preview(H.display_text(content), n).alias("preview"))
        if batch_id > 0:
            fresh = fresh.unionByName(W.read_snapshot(spark, out, batch_id - 1, LATEST_POST))
        W.write_snapshot(fresh.orderBy(F.col("offset").desc()).limit(1), out, batch_id)

    return _start_batches(topic, handle, checkpoint, trigger)


def _trend(rows: DataFrame, out: str, checkpoint: str, width: str, lateness: str, groups, count_col: str, trigger):
    """Count ``rows`` (with ``event_time``) per window and ``groups``, and keep the counts readable.

    A window is open until no row can reach it any more.  Each micro-batch
    writes the counts of all open windows to ``out/open`` and those that it closes,
    which never change again, to ``out/closed``.
    """
    keys = ["window_start", "window_end", *groups]
    agg = (
        rows.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", width).alias("w"), *groups)
        .agg(F.count(F.lit(1)).alias(count_col), F.max("event_time").alias("latest"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *groups, count_col, "latest")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        opened, closed = os.path.join(out, "open"), os.path.join(out, "closed")
        past = F.lit(False)
        if batch_id > 0:
            before = W.read_snapshot(spark, opened, batch_id - 1, batch.schema)
            # Rows are judged late by the times of the batches before the last one.
            mark = before.agg(F.max("latest") - F.expr(f"INTERVAL {lateness}")).first()[0]
            past = past if mark is None else F.col("window_end") <= F.lit(mark)
            batch = batch.unionByName(before)
        # Counts only rise, so the highest is the newest.
        counts = batch.groupBy(*keys).agg(F.max(count_col).alias(count_col), F.max("latest").alias("latest"))
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            done = counts.where(past).drop("latest")
            if not done.isEmpty():
                W.write_snapshot(done, closed, batch_id)
            W.write_snapshot(counts.where(~past), opened, batch_id)
        finally:
            counts.unpersist()

    return _start_batches(agg, handle, checkpoint, trigger, mode="update")


def read_trend(spark, out: str) -> DataFrame:
    """Counts of all windows that a trend job has written, each window once."""
    current = W.latest_snapshot_file(spark, os.path.join(out, "open"))
    if current is None:
        raise FileNotFoundError(f"no trend under {out}")
    rows = spark.read.parquet(current).drop("latest")
    return rows.unionByName(W.read_batches(spark, os.path.join(out, "closed"), rows.schema))


def post_trend_stream(
    feed: DataFrame, out: str, checkpoint: str, width: str = HOUR, lateness: str = ALLOWED_LATENESS, trigger=None
) -> StreamingQuery:
    """Posts per window of creation time with a watermark of ``lateness``.

    Rows behind the watermark are dropped and a window's state is released once
    the watermark passes its end; ``read_trend`` reads the counts.
    """
    posts = FD.statuses(feed).select(R.parse_instant("status.created_at").alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    return _trend(posts, out, checkpoint, width, lateness, (), "posts", trigger)


def hashtag_trend_stream(
    topic: DataFrame, out: str, checkpoint: str, width: str = HOUR, lateness: str = ALLOWED_LATENESS, trigger=None
) -> StreamingQuery:
    """Tagged rows per window of post time and exact hashtag, with a watermark."""
    rows = (
        MS.topic_tagged_rows(topic, ["hashtags", "timestamp"])
        .where(F.col("hashtag").isNotNull())
        .select("hashtag", R.parse_datetime("timestamp").alias("event_time"))
        .where(F.col("event_time").isNotNull())
    )
    return _trend(rows, out, checkpoint, width, lateness, ("hashtag",), "count", trigger)


HORIZON = "7 days"
#: Batches after which the known posts are written together again.
COMPACTED = 50
KNOWN = "digest string, timestamp timestamp"


def publish_posts_once(topic: DataFrame, out: str, checkpoint: str, horizon: str = HORIZON, trigger=None) -> StreamingQuery:
    """Append each post of the raw topic once to ``out/messages``, however often it is delivered.

    Messages with equal bytes are deliveries of one post; of those in a
    micro-batch the one with the smallest offset counts.  Posts published within ``horizon`` are
    known by a digest in ``out/known``: every micro-batch adds its own, and
    one in COMPACTED writes all that are still within the horizon, so older ones
    are forgotten and a batch reads at most COMPACTED folders.  A repeated batch sees what
    it saw the first time and replaces its own output.
    """
    known_dir = os.path.join(out, "known")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids = MS.message_id(batch)
        posts = batch.where(M.is_object(M.value_text("value"))).select(*ids, "timestamp", F.sha2("value", 256).alias("digest"))
        first = posts.groupBy("digest").agg(F.min(F.struct(*reversed(ids), "timestamp")).alias("first")).select("digest", "first.*")
        span = F.expr(f"INTERVAL {horizon}")
        start = (batch_id - 1) // COMPACTED * COMPACTED
        known = spark.createDataFrame([], KNOWN)
        for i in range(max(start, 0), batch_id):
            known = known.unionByName(W.read_snapshot(spark, known_dir, i, KNOWN))
        recent = known.select(F.col("digest").alias("d"), F.col("timestamp").alias("t"))
        fresh = first.join(recent, (F.col("digest") == F.col("d")) & (F.col("timestamp") <= F.col("t") + span), "left_anti")
        W.write_snapshot(batch.join(fresh.select(*ids), ids, "left_semi"), os.path.join(out, "messages"), batch_id)
        told = fresh.select("digest", "timestamp")
        if batch_id % COMPACTED == 0:
            newest = batch.agg(F.max("timestamp")).first()[0]
            told = told.unionByName(known)
            told = told if newest is None else told.where(F.col("timestamp") >= F.lit(newest) - span)
        W.write_snapshot(told, known_dir, batch_id)

    return _start_batches(topic, handle, checkpoint, trigger, reuse=True)
