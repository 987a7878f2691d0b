"""Session settings for running the jobs.

Applications build their own session; ``recommended_conf`` lists the settings
the jobs are designed for at scale.
"""

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 2000, split_bytes: str = "128m") -> dict[str, str]:
    """Settings for large runs.

    Scans split at ``split_bytes`` so a task holds a bounded slice of post
    text; adaptive execution coalesces small shuffle partitions toward the
    same size, splits skewed join partitions and may switch joins at run
    time.  ``shuffle_partitions`` is the upper bound adaptive execution starts
    from; a streaming query keeps the number it started with for the life of
    its checkpoint, so size it for the largest state (one row per distinct
    hashtag).  The RocksDB state store keeps that state off the JVM heap;
    times render in UTC.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": split_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.shuffle.partitions": str(int(shuffle_partitions)),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def build_session(app_name: str = "tootlens", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with ``recommended_conf`` applied, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = recommended_conf()
    conf.update(overrides)
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
