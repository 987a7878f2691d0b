"""Live Kafka topics.

The Kafka source yields ``key``, ``value``, ``topic``, ``partition``,
``offset`` and ``timestamp``, the same columns as a landed topic table, so
every topic operator runs unchanged on either.  Spark's Kafka connector
package must be on the classpath (``spark.jars.packages``).
"""

from pyspark.sql import DataFrame, SparkSession


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic.

    ``starting_offsets`` is 'latest' (tail) or 'earliest' (replay); a restart
    resumes from the query's checkpoint, which replaces consumer-group commits.
    ``min_partitions`` splits a one-partition topic over more tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(int(min_partitions)))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(int(max_offsets_per_trigger)))
    return reader.load()


def read_topic_batch(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Bounded read of a topic from ``starting_offsets`` to the latest offsets."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", "latest")
        .load()
    )
