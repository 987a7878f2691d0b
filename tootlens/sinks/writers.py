"""Stream and batch writers.

Folder sinks use Spark's file sink, whose metadata log makes appends
exactly-once across restarts.  Snapshot sinks write each micro-batch to a new
attempt folder under its batch id and never overwrite or remove anything;
readers take the newest completed attempt of each batch, so a replayed batch
replaces its earlier output without a half-counted batch ever being read.
"""

import os
import sys
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    base = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), "tootlens", name, uuid.uuid4().hex)


def start_folder_sink(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Append a stream to files under ``path`` (exactly-once through the sink's log)."""
    w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_kafka_sink(
    df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, trigger: dict | None = None, **producer
) -> StreamingQuery:
    """Append ``key``/``value`` rows to a Kafka topic.

    Producer settings go through as ``kafka.<name>`` options, e.g.
    ``acks="all", enable_idempotence="true", compression_type="gzip"``.
    """
    w = (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    for k, v in producer.items():
        w = w.option("kafka." + k.replace("_", "."), str(v))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def write_kafka_batch(df: DataFrame, bootstrap_servers: str, topic: str, **producer) -> None:
    """Write ``key``/``value`` rows of a batch frame to a Kafka topic."""
    w = df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in producer.items():
        w = w.option("kafka." + k.replace("_", "."), str(v))
    w.save()


def worker_log():
    """The standard error of a worker: on a cluster it goes to the executor's log."""
    return sys.stderr


def print_rows(df: DataFrame, channel=worker_log) -> None:
    """Print every row as one line of JSON where it is.

    Each task prints its rows to the text stream that ``channel()`` gives
    there, so no row passes through the driver and standard output stays free.
    """

    def show(rows) -> None:
        stream = channel()
        for row in rows:
            print(row[0], file=stream, flush=True)

    df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).foreachPartition(show)


def start_console_sink(df: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print every row of each micro-batch.  Bound the batches at the source to bound the output."""
    w = df.writeStream.foreachBatch(lambda batch, _: print_rows(batch)).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _subdirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    )


def _completed(spark: SparkSession, path: str) -> bool:
    jvm, p, fs = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def snapshot_path(root: str, batch_id: int) -> str:
    """Folder holding the attempts of one micro-batch's snapshot."""
    return os.path.join(root, f"batch_id={int(batch_id)}")


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one attempt of a micro-batch's snapshot to a new folder.

    Nothing is overwritten or removed: a replayed batch writes another
    attempt, and readers take the newest completed attempt of each batch.
    Attempt names start with the write time in milliseconds, so they sort in
    the order they were written.
    """
    attempt = f"attempt={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(snapshot_path(root, batch_id), attempt)
    df.write.mode("errorifexists").parquet(path)
    _point_to(df.sparkSession, root, f"batch_id={int(batch_id)}/{attempt}")


#: File that names the newest snapshot, so that finding it takes one read however many there are.
POINTER = "_current"


def _point_to(spark: SparkSession, root: str, name: str) -> None:
    jvm, p, fs = _fs(spark, os.path.join(root, POINTER))
    out = fs.create(p, True)
    out.write(bytearray(name.encode()))
    out.close()


def _pointed_to(spark: SparkSession, root: str) -> str | None:
    jvm, p, fs = _fs(spark, os.path.join(root, POINTER))
    if not fs.exists(p):
        return None
    source = fs.open(p)
    name = bytes(source.readNBytes(1_000)).decode()
    source.close()
    return os.path.join(root, name) if name else None


def snapshot_file(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Path of the newest completed attempt of a batch, or None."""
    folder = snapshot_path(root, batch_id)
    for name in reversed(_subdirs(spark, folder, "attempt=")):
        path = os.path.join(folder, name)
        if _completed(spark, path):
            return path
    return None


def read_snapshot(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """Read a micro-batch's snapshot (its newest completed attempt) with a fixed schema."""
    path = snapshot_file(spark, root, batch_id)
    if path is None:
        raise FileNotFoundError(f"no completed snapshot for batch {batch_id} under {root}")
    return spark.read.schema(schema).parquet(path)


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1]) for name in _subdirs(spark, root, "batch_id="))


def snapshot_ids(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a completed snapshot under ``root`` (any Hadoop file system)."""
    return [i for i in _batch_ids(spark, root) if snapshot_file(spark, root, i) is not None]


def latest_snapshot_file(spark: SparkSession, root: str) -> str | None:
    """Path of the newest completed snapshot, or None.

    Its name is read from the pointer file.  Where that is missing or half
    written, the folder is searched from the newest batch back.
    """
    path = _pointed_to(spark, root)
    if path is not None and _completed(spark, path):
        return path
    found = (snapshot_file(spark, root, i) for i in reversed(_batch_ids(spark, root)))
    return next((path for path in found if path is not None), None)


def latest_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest completed snapshot, or an empty frame when there is none."""
    path = latest_snapshot_file(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All micro-batch outputs under ``root``, one (the newest completed)
    attempt per batch, as one frame."""
    paths = [snapshot_file(spark, root, i) for i in snapshot_ids(spark, root)]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no completed batch under {root}")
        return spark.createDataFrame([], schema)
    return reader.parquet(*paths)
