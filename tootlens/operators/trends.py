"""Event-time trends: counts per tumbling window.

Windows are aligned to the Unix epoch, hence to UTC hours and days, whatever
the session time zone.  Batch trends count every row in the window of its
event time however late it arrived; the streaming twins in
``tootlens.streaming`` add a watermark and drop rows behind it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tootlens.operators.hashtags import counts_with_first_seen
from tootlens.operators.ranking import top_k_per_group

HOUR = "1 hour"
DAY = "1 day"


def windowed_counts(df: DataFrame, ts_col: str, width: str, groups=(), count_col: str = "count") -> DataFrame:
    """Rows per (window of ``width`` over ``ts_col``, ``groups``); null times are left out."""
    rows = df.where(F.col(ts_col).isNotNull())
    agg = rows.groupBy(F.window(ts_col, width).alias("w"), *groups).agg(F.count(F.lit(1)).alias(count_col))
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *groups, count_col
    )


def top_per_window(tagged: DataFrame, ts_col: str, width: str, k: int) -> DataFrame:
    """The ``k`` most used exact hashtags of each window; ties go to the
    hashtag whose first row in that window comes first by offset, then tag_pos."""
    rows = tagged.where(F.col("hashtag").isNotNull() & F.col(ts_col).isNotNull()).withColumn(
        "_w", F.window(ts_col, width)["start"]
    )
    counts = counts_with_first_seen(rows, "hashtag", "offset", "tag_pos", "hashtags", extra_groups=("_w",))
    order = [F.col("count").desc(), F.col("first_offset").asc(), F.col("first_pos").asc()]
    ranked = top_k_per_group(counts, ["_w"], order, k)
    return ranked.select(
        F.col("_w").alias("window_start"),
        F.col("rank").cast("int").alias("rank"),
        F.col("_item").alias("hashtag"),
        "count",
    )
