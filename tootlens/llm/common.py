"""Helpers shared by the corpus operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tootlens.sinks.writers import run_dir
from tootlens.sources.tables import table_path

#: A word: a run of characters other than space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
#: Setting that removes a statement's shuffle files when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SENT_ROWS = 1_000
SPACE = r"[\x20\x09-\x0D]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to a new folder under the shared checkpoint folder and read them back.

    This cuts the lineage, so a lost executor never repeats earlier steps, and
    it tells the planner the true size of what follows.  The step's shuffle
    files are no longer needed then and are removed at once.  Python workers
    get SENT_ROWS rows at a time, since texts may be long.
    """
    spark = df.sparkSession
    path = os.path.join(run_dir(spark, name), "rows")
    settings = {CLEAN_UP: "true", BATCH_ROWS: str(SENT_ROWS)}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def tokenizer_file(folder: str | None, name: str) -> bytes:
    """A tokenizer's vocabulary file; ``folder`` defaults to the folder in TOKENIZER_DIR.

    It is read where the job starts and sent along with the tasks (a
    vocabulary is about a megabyte), so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
