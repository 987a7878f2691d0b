"""Mix sources to target weights with a low-discrepancy schedule.

The schedule is a row of slots.  Slot i goes to the source whose stretch of
the cumulative target weights holds the i-th golden-ratio point, so every part
of the schedule is close to the target weights.  Each source's documents are
shuffled and cut into blocks of equal size, and its k-th slot takes block k;
a source that is taken more than once starts over.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tootlens.llm.common import WORD, stored

GOLDEN = (5**0.5 - 1) / 2
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 4_096
#: Rows that one task puts in order at a time.
ROWS_PER_BUCKET = 5_000
#: Parts of a word in which stretches of the schedule are measured, as whole numbers add up alike in any order.
PARTS = 1_024


def number_sources(totals: DataFrame) -> DataFrame:
    """Add ``number``: the place of each ``source`` by code point, from 0, null last.

    Ranges of sources are put in order apart, so there may be any number of them.
    """
    order = F.col("source").asc_nulls_last()
    ranges = stored(totals.repartitionByRange(order).select("*", F.spark_partition_id().alias("range"), F.lit(0).alias("all")), "source_ranges")
    numbered = earlier_sum(ranges, "all", "range", [order], F.lit(1))
    return stored(numbered.withColumnRenamed("before", "number").drop("all", "range"), "numbered_sources")


def add_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target``, the words to take from each source, to rows of ``number`` and ``size``.

    ``share`` times all words are shared by repeating ``weights``.  No source
    gives more than ``most`` times its size; what is over goes to the others by
    weight until none is above.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    unit, full = 0.0, -1  # words per weight, and sources that give all they can
    while True:
        over = weight * F.lit(unit) > most * F.col("size")
        sums = [F.sum("size"), F.sum(F.when(over, F.col("size"))), F.sum(F.when(~over, weight)), F.count(F.when(over, 1))]
        total, given, open_weight, now_full = (value or 0 for value in sources.agg(*sums).first())
        if now_full == full or not open_weight:
            return sources.withColumn("target", F.when(over, most * F.col("size")).otherwise(weight * F.lit(unit)).cast("double"))
        unit, full = max(unit, (share * total - most * given) / open_weight), now_full


def earlier_sum(rows: DataFrame, group: str, bucket: str, order: list, value: Column) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all earlier rows of the group, by bucket and then ``order``.

    Sums run within buckets and across bucket totals, so a group that holds
    most of the rows is still spread over many tasks.
    """
    rows = rows.withColumn("_value", value)
    past = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, bucket).agg(F.sum("_value").alias("_value"))
    base = F.coalesce(F.sum("_value").over(past(Window.partitionBy(group).orderBy(bucket))), F.lit(0))
    inner = F.coalesce(F.sum("_value").over(past(Window.partitionBy(group, bucket).orderBy(*order))), F.lit(0))
    joined = rows.join(totals.select(group, bucket, base.alias("_base")), [group, bucket])
    return joined.withColumn("before", F.col("_base") + inner).drop("_base", "_value")


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots: ``slot``, ``number`` of the source and ``block``, which counts the source's slots from 0.

    ``sources`` has ``number`` and ``target``.  A source whose target is too
    small for a slot gets one at the end.
    """
    spark = sources.sparkSession
    stretches = sources.where("target > 0").select(
        "number", F.round(F.col("target") * PARTS).cast("long").alias("width"), F.floor(F.col("number") / ROWS_PER_BUCKET).alias("bucket"), F.lit(0).alias("all")
    )
    total = stretches.agg(F.sum("width")).first()[0] or 0
    slots = -(-(total // PARTS) // block_words)
    starts = earlier_sum(stretches, "all", "bucket", ["number"], F.col("width")).select(F.col("before").alias("at"), "number", F.lit(None).cast("long").alias("slot"))
    golden = F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0))
    points = spark.range(slots).select(F.floor(golden * total).cast("long").alias("at"), F.lit(None).cast("long").alias("number"), F.col("id").alias("slot"))
    # A point belongs to the last source that starts at or before it: in its own cell, or else in an earlier one.
    # The points are even, so every cell has about ROWS_PER_BUCKET of them.
    marks = starts.union(points).withColumn("cell", F.floor(F.col("at") / (PARTS * block_words * ROWS_PER_BUCKET)))
    so_far = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = marks.groupBy("cell").agg(F.max("number").alias("last")).select("cell", F.max("last").over(so_far).alias("earlier"))
    inner = Window.partitionBy("cell").orderBy("at", F.col("slot").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = marks.withColumn("own", F.max("number").over(inner)).where("slot is not null").join(cells, "cell")
    picked = stored(found.select("slot", F.coalesce("own", "earlier").alias("number")), "slot_sources")
    missing = stretches.join(picked.groupBy("number").count(), "number", "left_anti").select((F.lit(slots) + F.col("number")).alias("slot"), "number")
    all_slots = picked.union(missing).withColumn("bucket", F.floor(F.col("slot") / ROWS_PER_BUCKET))
    return earlier_sum(all_slots, "number", "bucket", ["slot"], F.lit(1)).select("slot", "number", F.col("before").alias("block"))


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Schedule a corpus by source.

    Returns two tables.  The first has one row per document: ``doc_id``,
    ``text_key`` (a hash of id and text), ``size`` in words, ``source_size``,
    ``target`` of its source, ``start`` in its source's shuffled order and
    ``number`` of the source.  The second has one row per scheduled piece:
    ``slot``, ``number``, ``start`` of the document, ``pass_`` (0 or 1, up to
    ``most``) and the words ``first`` to ``last`` (exclusive) that the slot
    takes from it.

    Sources are ordered by code point with null last.  Null and empty texts
    have size 0 and are never taken; rows that repeat are separate documents.
    The same rows give the same schedule in every run.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("text_key")), "document_sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sources = add_targets(number_sources(totals), share, most, weights)
    slots = stored(schedule(sources, block_words), "mix_slots")
    counted = sources.join(slots.groupBy("number").agg(F.count("*").alias("slots")), "number", "left")
    words = F.least(F.rint("target"), F.floor(most * F.col("size"))).cast("long")
    block_size = F.greatest(F.lit(1), F.ceil(words / F.coalesce("slots", F.lit(1)))).cast("long")
    # Written first, so that the planner knows its size and sends it to all tasks only if it is small.
    facts = counted.select(F.col("source").alias("_source"), "number", F.col("size").alias("source_size"), "target", words.alias("words"), block_size.alias("block_size"))
    facts = stored(facts, "source_targets")
    numbered = sized.join(facts, sized["source"].eqNullSafe(facts["_source"])).drop("_source", "source")

    buckets = max(1, (sources.agg(F.sum("n")).first()[0] or 0) // ROWS_PER_BUCKET)
    shuffled = numbered.withColumn("order", F.xxhash64(F.lit(seed), "text_key"))
    shuffled = shuffled.withColumn("bucket", F.pmod(F.shiftright("order", 20), F.lit(buckets)))
    placed = earlier_sum(shuffled, "number", "bucket", ["order", "doc_id", "size"], F.col("size"))
    placed = stored(placed.drop("order", "bucket").withColumnRenamed("before", "start"), "mix_order")

    passes = F.explode(F.sequence(F.lit(0), F.lit(max(0, -(-int(most * 1000) // 1000) - 1))))
    taken = placed.where("size > 0").select("*", passes.alias("pass_"))
    taken = taken.withColumn("from", F.col("start") + F.col("pass_") * F.col("source_size"))
    taken = taken.withColumn("to", F.least(F.col("from") + F.col("size"), F.col("words"))).where("from < to")
    block = lambda at: F.floor(at / F.col("block_size")).cast("long")
    taken = taken.withColumn("block", F.explode(F.sequence(block(F.col("from")), block(F.col("to") - 1))))
    pieces = taken.join(slots, ["number", "block"]).select(
        "slot",
        "number",
        "start",
        "pass_",
        (F.greatest("from", F.col("block") * F.col("block_size")) - F.col("from")).alias("first"),
        (F.least("to", (F.col("block") + 1) * F.col("block_size")) - F.col("from")).alias("last"),
    )
    return placed, pieces


def taken_words(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """Words that the schedule takes from every document, repeats counted."""
    # Documents with words have a start of their own in their source; the others take nothing.
    sums = pieces.groupBy("number", "start").agg(F.sum(F.col("last") - F.col("first")).alias("sum"))
    joined = placed.join(sums, ["number", "start"], "left")
    taken = F.when(F.col("size") > 0, F.coalesce("sum", F.lit(0))).otherwise(0).cast("long")
    return joined.select("doc_id", "text_key", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The corpus after mixing: each document as often as the schedule takes it, never cut.

    A document is written once for each whole time its words are taken, and
    once more when at least half of them are taken again.  Documents without a
    word are never taken, so null and empty texts are left out.
    """
    shares = taken_words(*mix(docs, **options)).where("taken > 0").groupBy("text_key").agg(F.avg(F.col("taken") / F.col("size")).alias("_share"))
    copies = shares.select(F.col("text_key").alias("_key"), F.round("_share").cast("int").alias("_copies")).where("_copies > 0")
    joined = docs.join(copies, F.xxhash64(docs["doc_id"], docs["text"]) == copies["_key"])
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
