"""Hashtag aggregates: counts with first sighting, rankings, distinct counts,
sketches and the latest tagged rows.

Counting uses hash aggregation with map-side partial aggregation, so a hashtag
that fills a third of all rows is pre-summed in every task before the shuffle
and never lands as raw rows in one task.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tootlens.operators.ranking import bottom_k_ascending, top_k

#: Groups in which sketches of tasks are merged before the last merge.
MERGE_GROUPS = 1_000
# Frequent-items sketch size of approx_top_hashtags.  The sketch keeps at most
# this many counters; its count error is a few parts in 10,000 of the row count.
SKETCH_ITEMS = 10_000
# Relative standard deviation of the HyperLogLog++ distinct estimate.
DISTINCT_RSD = 0.01


def first_in_array(array_col: str, item_col: str, pos_col: str, fold=None):
    """True for the first occurrence of the item within its own array."""
    arr = F.col(array_col)
    item = F.col(item_col)
    if fold is not None:
        arr = F.transform(arr, fold)
    return F.array_position(arr, item) == F.col(pos_col) + 1


def counts_with_first_seen(
    rows: DataFrame, group, order_col: str, pos_col: str, array_col: str, fold=None, extra_groups=()
) -> DataFrame:
    """Count rows per ``group`` and record where the group was first seen,
    ordered by ``order_col`` then ``pos_col``.

    Only a value's first occurrence inside each array can be its earliest
    position, so ``min_by(pos, order)`` over those rows is exact, and the whole
    aggregate stays on fixed-width buffers (hash aggregation, no sort).
    """
    key = F.col(group) if isinstance(group, str) else group
    item = "_item"
    staged = rows.withColumn(item, key)
    is_first = first_in_array(array_col, item, pos_col, fold)
    first_order = F.when(is_first, F.col(order_col))
    return staged.groupBy(*extra_groups, item).agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.col(order_col)).alias("first_offset"),
        F.min_by(F.when(is_first, F.col(pos_col)), first_order).alias("first_pos"),
    )


def hashtag_counts(tagged: DataFrame) -> DataFrame:
    """Per exact non-null hashtag: rows, and offset and position of its first row."""
    rows = tagged.where(F.col("hashtag").isNotNull())
    c = counts_with_first_seen(rows, "hashtag", "offset", "tag_pos", "hashtags")
    return c.select(
        F.col("_item").alias("hashtag"),
        "count",
        "first_offset",
        F.col("first_pos").cast("int").alias("first_pos"),
    )


def rank_counts(counts: DataFrame, k: int, name_col: str, count_col: str) -> DataFrame:
    """The ``k`` largest counts ranked 1 to ``k``; ties go to the earliest first sighting."""
    order = [F.col("count").desc(), F.col("first_offset").asc(), F.col("first_pos").asc()]
    return top_k(counts, order, k).select(
        F.col("rank").cast("int").alias("rank"),
        F.col("_item").alias(name_col),
        F.col("count").alias(count_col),
    )


def top_hashtags(tagged: DataFrame, k: int = 10, name_col: str = "Hashtag", count_col: str = "Count") -> DataFrame:
    """The ``k`` most frequent exact hashtags; ties go to the one seen first."""
    rows = tagged.where(F.col("hashtag").isNotNull())
    counts = counts_with_first_seen(rows, "hashtag", "offset", "tag_pos", "hashtags")
    return rank_counts(counts, k, name_col, count_col)


def top_hashtags_lower(tagged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased hashtags; ties go to the one seen first."""
    rows = tagged.where(F.col("hashtag").isNotNull())
    counts = counts_with_first_seen(rows, F.lower("hashtag"), "offset", "tag_pos", "hashtags", fold=F.lower)
    return rank_counts(counts, k, "hashtag", "count")


def distinct_hashtags(tagged: DataFrame) -> DataFrame:
    """Exact distinct hashtags, as they are and lower-cased.

    The first aggregation de-duplicates exact hashtags (pre-summed per task);
    the distinct lower-cased count then runs over that small set.
    """
    per_tag = tagged.where(F.col("hashtag").isNotNull()).groupBy("hashtag").agg(F.lit(1).alias("_one"))
    return per_tag.agg(
        F.count(F.lit(1)).alias("n_exact"),
        F.count_distinct(F.lower("hashtag")).alias("n_lower"),
    )


def hashtag_pairs(decoded: DataFrame) -> DataFrame:
    """Posts that use each two different hashtags together.

    A post counts once per pair; ``hashtag_a`` is the smaller by UTF-8 bytes.
    Pairs leave a post one by one and are pre-summed in every task.
    """
    names = F.array_sort(F.array_distinct(F.array_compact("hashtags")))
    firsts = decoded.select(names.alias("names")).select("names", F.posexplode("names").alias("pos", "hashtag_a"))
    later = F.slice("names", F.col("pos") + 2, F.size("names"))
    pairs = firsts.select("hashtag_a", F.explode(later).alias("hashtag_b"))
    return pairs.groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("posts"))


def _merge_group():
    """Group in which a task's sketch is merged first."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group")


def approx_distinct_hashtags(tagged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct exact hashtags (relative std. dev. ``rsd`` at most).

    Sketches of tasks are merged in groups first, so no task merges them all.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketches = tagged.where(F.col("hashtag").isNotNull()).groupBy(_merge_group()).agg(
        F.hll_sketch_agg("hashtag", registers).alias("sketch")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("n_distinct"))


def approx_top_hashtags(tagged: DataFrame, k: int = 10, max_items: int = SKETCH_ITEMS) -> DataFrame:
    """Approximate top ``k`` exact hashtags from a mergeable frequent-items sketch.

    Each task builds a sketch of at most ``max_items`` counters, so memory is
    bounded whatever the number of distinct hashtags.  Sketches are merged in
    groups first, so no task merges them all.
    """
    sketches = tagged.where(F.col("hashtag").isNotNull()).groupBy(_merge_group()).agg(
        F.expr(f"approx_top_k_accumulate(hashtag, {int(max_items)})").alias("sketch")
    )
    merged = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {int(max_items)})").alias("sketch"))
    sketch = merged.select(F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top"))
    items = sketch.select(F.posexplode("top").alias("pos", "entry"))
    return items.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("entry.item").alias("hashtag"),
        F.col("entry.count").cast("long").alias("count"),
    )


def latest_rows(tagged: DataFrame, n: int = 20) -> DataFrame:
    """The last ``n`` tagged rows by (offset, tag_pos), ranked 1 (oldest) to n."""
    ranked = bottom_k_ascending(
        tagged,
        [F.col("offset").desc(), F.col("tag_pos").desc()],
        [F.col("offset").asc(), F.col("tag_pos").asc()],
        n,
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "offset",
        "tag_pos",
        "user",
        "content",
        "hashtags",
        "timestamp",
        "hashtag",
    )


def dashboard_top_hashtags(messages: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` hashtag values of complete processed messages; null is a group
    of its own and ties go to the earliest first message."""
    counts = messages.groupBy(F.col("hashtag").alias("_item")).agg(
        F.count(F.lit(1)).alias("count"), F.min("offset").alias("first_offset")
    )
    order = [F.col("count").desc(), F.col("first_offset").asc()]
    return top_k(counts, order, k).select(
        F.col("rank").cast("int").alias("rank"), F.col("_item").alias("Hashtag"), F.col("count").alias("Count")
    )


def dashboard_latest_rows(messages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest processed messages, ranked 1 (oldest) to ``n``."""
    ranked = bottom_k_ascending(messages, [F.col("offset").desc()], [F.col("offset").asc()], n)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "offset", "user", "content", "hashtags", "timestamp", "hashtag"
    )
