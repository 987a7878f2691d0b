"""Landed statuses and feed events as JSON lines.

A feed client lands one JSON object per line, either a bare status or a feed
event (``seq``, ``received_at``, ``event``, ``status``, ``deleted_id``).  Both
are read with fixed schemas, in batch or as a stream; bare statuses become
``update`` events so every feed operator applies to them.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tootlens.functions import messages as M
from tootlens.schemas import FEED_EVENT, STATUS


def read_statuses_json(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Bare statuses, one JSON object per line (unknown fields are ignored)."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(STATUS).json(path)


def read_feed_events_json(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Feed events, one JSON object per line."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(FEED_EVENT).json(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed events, broken lines included: ``event`` (the feed event, null for a
    broken line), ``reason`` and ``line`` (why and how a line is broken, else null).

    A line is broken unless it is one complete JSON object; none of its fields is read then.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    checked = lines.select(F.explode_outer(F.array(M.decode("value", FEED_EVENT))).alias("event"), "value")
    reason = F.when(F.col("event").isNull(), F.coalesce(M.undecodable_reason("value"), F.lit("malformed")))
    return checked.select("event", reason.alias("reason"), F.when(F.col("event").isNull(), F.col("value")).alias("line"))


def load_feed(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Load landed feed events into the typed table ``out/events`` and broken lines, with
    reason and text, into ``out/broken``; returns both."""
    lines = read_feed_lines(spark, path)
    lines.where("event is not null").select("event.*").write.parquet(os.path.join(out, "events"))
    lines.where("event is null").select("reason", "line").write.parquet(os.path.join(out, "broken"))
    return tuple(spark.read.parquet(os.path.join(out, name)) for name in ("events", "broken"))


def statuses_as_feed(statuses: DataFrame, seq_col: str, received_col: str | None = None) -> DataFrame:
    """Wrap bare statuses as ``update`` events ordered by the caller's ``seq_col``.

    ``seq_col`` must be unique and follow arrival order (for example a landing
    offset or a receive time in microseconds).
    """
    fields = [c for c in statuses.columns if c in {f.name for f in STATUS.fields}]
    received = F.col(received_col).cast("timestamp") if received_col else F.lit(None).cast("timestamp")
    return statuses.select(
        F.col(seq_col).cast("long").alias("seq"),
        received.alias("received_at"),
        F.lit("update").alias("event"),
        F.struct(*[F.col(c) for c in fields]).cast(STATUS).alias("status"),
        F.lit(None).cast("string").alias("deleted_id"),
    )
