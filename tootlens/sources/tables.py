"""Landed tables under a data folder, one Parquet table per name.

``read_table`` gives a batch DataFrame; ``read_table_stream`` the same rows as
a Structured Streaming file source, which lets every stream job be replayed
from landed data.  Schemas are fixed (never inferred) so a stream and its
batch twin always agree.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tootlens.schemas import TABLE_SCHEMAS

FEED = "feed_events"
TOPIC = "topic_messages"
PARTITIONED = "partitioned_messages"
PROCESSED = "processed_messages"
LEXICON = "lexicon"
#: Session setting: spread scans that have fewer splits than the session has cores.
SPREAD_SCANS = "spark.tootlens.spreadScans"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table under a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a scan at least ``min_partitions`` tasks (default: the session's
    parallelism), where the setting SPREAD_SCANS is true.

    A table stored as a few large row groups puts all text work on a few
    cores.  The setting, off by default, moves its rows round-robin instead;
    large tables need no such shuffle.
    """
    spark = df.sparkSession
    if min_partitions is None and spark.conf.get(SPREAD_SCANS, "false") != "true":
        return df
    want = int(min_partitions or spark.sparkContext.defaultParallelism)
    try:
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan partitions themselves.
        return df
    if have >= want:
        return df
    return df.repartition(want)


def read_table(spark: SparkSession, data_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet`` (a file or a folder of files).

    Fact tables (everything but the lexicon) are spread over the session's
    cores when the files hold fewer splits than that.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if spread_rows and name != LEXICON:
        df = spread(df)
    return df


def _stream_path(path: str) -> str:
    """A streaming file source needs a folder or a glob; a single file is
    addressed through a one-character class so it is read as a glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of Parquet files at ``path`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(_stream_path(path))


def read_named_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None):
    """Streaming read of a named table under a data folder."""
    return read_table_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name], max_files_per_trigger)
