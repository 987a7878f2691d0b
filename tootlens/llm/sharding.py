"""Split a corpus into shards of near-equal bytes by sampled splitters.

Documents are ordered by the hash of their text, so equal texts are
neighbours.  A sample in which a document's chance grows with its size gives
the splitters of many narrow ranges; ranges that came out too large are
subdivided.  Ranges are then dealt to shards, largest first, always to the
emptiest shard.
"""

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tootlens.llm.common import stored

#: Bytes that a document takes besides its text.
ROW_BYTES = 16
RANGES_PER_SHARD = 64
#: Sampled keys per range; the more, the more even the ranges.
KEYS_PER_RANGE = 16
#: Rows that one task numbers at a time.
ROWS_PER_PART = 5_000


def range_of(key: Column, splitters: np.ndarray) -> Column:
    """Number of the range that holds a key: how many splitters are not above it."""

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    return place(key)


def splitters(records: DataFrame, ranges: int, seed: int) -> np.ndarray:
    """Keys that cut ``records`` (``key``, ``size``) into ``ranges`` ranges of about equal bytes.

    Draws about ``ranges * KEYS_PER_RANGE`` keys, each row with a chance in
    proportion to its size; rows larger than the step between draws count as
    often as they would be drawn.  A key that fills whole ranges has splitters
    on both sides.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    step = max(1.0, total / (ranges * KEYS_PER_RANGE))
    chance = F.pmod(F.xxhash64(F.lit(seed), "key", "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    draws = F.floor(F.col("size") / step + chance).cast("long")
    drawn = records.select("key", draws.alias("n")).where("n > 0").groupBy("key").agg(F.sum("n").alias("n"))
    rows = drawn.toPandas().sort_values("key")  # at most ranges * KEYS_PER_RANGE draws, give or take their square root
    if rows.empty:
        return np.zeros(0, np.int64)
    keys, ends = rows["key"].to_numpy(np.int64), rows["n"].cumsum().to_numpy()
    cuts = keys[np.searchsorted(ends, np.arange(1, ranges) * ends[-1] / ranges)]
    alone = keys[(rows["n"] >= KEYS_PER_RANGE).to_numpy()]
    after = alone[alone < np.iinfo(np.int64).max] + 1
    return np.unique(np.concatenate([cuts, alone, after]))


def deal(sizes: dict, shards: int) -> dict:
    """Shard of each part: the largest first, each to the shard with the fewest bytes."""
    load = [(0, shard) for shard in range(shards)]
    out = {}
    for part, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        filled, shard = heapq.heappop(load)
        out[part] = shard
        heapq.heappush(load, (filled + size, shard))
    return out


def assign_shards(docs: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and ROW_BYTES),
    ``text_crc32``, ``shard`` and ``slot``, which numbers a shard's documents
    from 0 without gaps.  Equal texts share a shard unless they alone are
    larger than one.  Null texts count as empty, in size and checksum; rows
    that repeat are separate documents; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")
    )
    records = stored(records, "shard_records")
    placed = records.withColumn("range", range_of(F.col("key"), splitters(records, shards * RANGES_PER_SHARD, seed)))
    ranges = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
    full = sum(r["bytes"] for r in ranges) / shards
    # A range is numbered in parts of bounded rows.  Parts stay together unless the range overfills a shard.
    parts = {r["range"]: max(1, -(-r["rows"] // ROWS_PER_PART), -(-int(r["bytes"] * 8) // int(full)) if r["bytes"] > full else 1) for r in ranges}
    divided = spark.createDataFrame([(k, n) for k, n in parts.items()], "range int, parts int")
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "key"), F.col("parts")).cast("int")
    # One row per range: shards * RANGES_PER_SHARD and the heavy keys.
    placed = placed.join(F.broadcast(divided), "range").withColumn("part", part)
    counted = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    over = {r["range"] for r in ranges if r["bytes"] > full}
    weights: dict[tuple[int, int], int] = {}
    for r in counted:
        unit = (r["range"], r["part"] if r["range"] in over else -1)
        weights[unit] = weights.get(unit, 0) + r["bytes"]
    dealt, filled, table = deal(weights, shards), [0] * shards, []
    for r in sorted(counted, key=lambda r: (r["range"], r["part"])):
        shard = dealt[(r["range"], r["part"] if r["range"] in over else -1)]
        table.append((r["range"], r["part"], shard, filled[shard]))
        filled[shard] += r["rows"]
    homes = spark.createDataFrame(table, "range int, part int, shard int, first long")
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size", "text_crc32")
    slot = F.col("first") + F.row_number().over(order) - 1
    return placed.join(F.broadcast(homes), ["range", "part"]).select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot"))
