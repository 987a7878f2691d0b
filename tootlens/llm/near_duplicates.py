"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes its set of word shingles and a MinHash signature.
   Texts with equal sets are one node from here on.
2. Nodes whose signatures agree in a whole band share a bucket.  In each
   bucket the nodes are compared with a hub, so a bucket of n copies costs
   about n comparisons.  In buckets that still hold several components after
   that, the nodes that share one of their rarest shingles are compared; all
   pairs that reach the threshold do, while texts with nothing in common but a
   widespread passage do not.
3. A pair is compared batch by batch of its signatures.  After each batch the
   posterior probability that it reaches the threshold is bounded; a pair is
   dropped once that is below the chosen miss probability.
4. What is left is verified exactly on the full shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tootlens.llm.common import stored
from tootlens.llm.components import components
from tootlens.llm.memory import release_memory
from tootlens.llm.shingles import grouped, shingle_sets

#: Two texts at the threshold share one of BANDS bands of ROWS hashes but for 7 pairs in a million.
BANDS, ROWS = 30, 5
BATCH = 30
THRESHOLD = 80
MISS = 1e-6
#: Ids that are sent to every task; longer lists are joined by shuffling.
MOST_SENT = 2_000_000
#: Bytes of shingle sets that are sent to every task; more are joined by shuffling.
MOST_SENT_BYTES = 1 << 25
#: Rounds of hub comparisons go on while the pairs left outnumber the nodes by this.
PAIRS_PER_NODE = 4
MOST_ROUNDS = 2

FACTORS = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def fewest_matches(threshold: float = THRESHOLD / 100, miss: float = MISS, batch: int = BATCH, hashes: int = BANDS * ROWS) -> list[int]:
    """Matches that a pair needs after each batch to stay.

    With a uniform prior the similarity after m matches in n hashes follows
    Beta(m + 1, n - m + 1); a pair stays while the part of it above
    ``threshold`` is at least ``miss``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(batch, hashes + 1, batch):
        m = np.arange(n + 1)[:, None]
        logs = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(logs - logs.max(axis=1, keepdims=True))
        above = density[:, s >= threshold].sum(axis=1) / density.sum(axis=1)
        out.append(int(np.argmax(above >= miss)))
    return out


def signatures(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Lowest value of each hash function in every set (rows); no set may be empty."""
    starts = np.concatenate([[0], ends[:-1]])
    out = np.empty((len(ends), len(FACTORS)), np.uint32)
    for i, factor in enumerate(FACTORS):
        out[:, i] = np.minimum.reduceat((hashes * factor >> np.uint64(32)).astype(np.uint32), starts)
    return out


def _fold(values: np.ndarray) -> np.ndarray:
    """One signed 64-bit hash of each row."""
    out = np.zeros(len(values), np.uint64)
    for column in values.T:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def sign(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``node`` (a hash of the shingle set; null when it is
    empty), ``signature`` and ``bands`` of every document."""
    schema = "doc_id long, text_key long, n_shingles long, node long, signature binary, bands array<long>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(value.as_py() or "").encode() for value in batch.column(2)]
            done = 0
            for group in grouped(texts):
                hashes, ends = shingle_sets(group, length)
                counts = np.diff(ends, prepend=0)
                full = np.flatnonzero(counts)
                node, marks, bands = ([None] * len(group) for _ in range(3))
                if len(full):
                    lowest = signatures(hashes, ends[full])
                    keys = np.stack([_fold(lowest[:, b * ROWS : (b + 1) * ROWS]) + b for b in range(BANDS)], axis=1)
                    # The sum of well-mixed hashes identifies the set, whatever its order.
                    mixed = _fold(hashes[:, None]).view(np.uint64)
                    sums = np.add.reduceat(mixed, np.concatenate([[0], ends[full][:-1]])).view(np.int64)
                    short = lowest.astype(np.uint16)
                    for i, at in enumerate(full.tolist()):
                        node[at], marks[at], bands[at] = int(sums[i]), short[i].tobytes(), keys[i]
                columns = [batch.column(0).slice(done, len(group)), batch.column(1).slice(done, len(group)), pa.array(counts, pa.int64())]
                columns += [pa.array(node, pa.int64()), pa.array(marks, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "node", "signature", "bands"])
                done += len(group)
        release_memory()

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(rows, schema)


def few(ids: DataFrame) -> DataFrame:
    """``ids`` to join with: sent to every task if short, else shuffled."""
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def plausible(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that no batch of signatures rules out."""
    needed = fewest_matches()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for i in (2, 3))
            open_ = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, np.int64)
            for i, least in enumerate(needed):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches[open_] += (left[open_, part] == right[open_, part]).sum(axis=1)
                open_ = open_[matches[open_] >= least]
            yield batch.select([0, 1]).take(pa.array(open_))

    marked = pairs.join(marks.select(F.col("node").alias("a"), F.col("signature").alias("sa")), "a")
    marked = marked.join(marks.select(F.col("node").alias("b"), F.col("signature").alias("sb")), "b")
    return marked.select("a", "b", "sa", "sb").mapInArrow(keep, "a long, b long")


def shingles_of(nodes: DataFrame, docs: DataFrame, holders: DataFrame, length: int) -> DataFrame:
    """``node`` and ``shingles``, the sorted hashes of its full set, of the given nodes.

    ``holders`` names a document (``holder``, ``text_key``) for every node.
    """
    needed = stored(holders.join(nodes, "node"), "compared_nodes")
    keyed = docs.select(F.col("doc_id").alias("holder_"), F.xxhash64("text").alias("text_key"), "text")
    held = keyed.join(few(needed), "text_key").where(F.col("holder_").eqNullSafe(F.col("holder")))
    texts = held.select("node", "text").dropDuplicates(["node"])

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in grouped([text.as_py().encode() for text in batch.column(1)]):
                hashes, ends = shingle_sets(group, length)
                sets = [part.tobytes() for part in np.split(hashes, ends[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(group)), pa.array(sets, pa.binary())], names=["node", "shingles"])
                done += len(group)
        release_memory()

    return stored(texts.mapInArrow(shingled, "node long, shingles binary"), "compared_sets")


def rare_pairs(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``low``, ``high``) of different components that share a bucket and can reach the threshold.

    With the shingles of every set in one order, rarest first, two sets that
    reach the threshold share one among the first of both: if ``n`` and ``m``
    are the sizes, the shared one has at most ``(100 n - T m) / (100 + T)``
    others before it in the first set, and likewise in the second.  Texts that
    have only a widespread passage in common differ in those, so they never
    meet, however many they are; no pair at the threshold is lost.
    """

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                values = np.frombuffer(held, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), node)), pa.array(values)], names=["node", "shingle"])

    each = sets.mapInArrow(single, "node long, shingle long")
    # Shingles of one set only come first and lead to no pair, so they are counted, not carried.
    counts = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = each.join(counts, "shingle")
    nodes = placed.groupBy("node").agg(F.first("component").alias("component"), F.first("n_shingles").alias("size"), F.collect_set("band").alias("buckets"))
    by_node = Window.partitionBy("node")
    ranked = shared.withColumn("rank", F.row_number().over(by_node.orderBy("n", "shingle"))).withColumn("n_shared", F.count("*").over(by_node))
    first = ranked.join(nodes, "node").withColumn("before", F.col("size") - F.col("n_shared") + F.col("rank") - 1)
    first = first.where(100 * F.col("before") <= (100 - THRESHOLD) * F.col("size")).select("shingle", "node", "component", "size", "before", "buckets")
    first = stored(first, "rare_shingles")
    mixed = first.groupBy("shingle").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other")
    first = first.join(mixed.select("shingle"), "shingle")
    a, b = first.alias("a"), first.alias("b")
    meet = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
    for one, other in ("ab", "ba"):
        meet &= (100 + THRESHOLD) * F.col(f"{one}.before") <= 100 * F.col(f"{one}.size") - THRESHOLD * F.col(f"{other}.size")
    meet &= F.arrays_overlap("a.buckets", "b.buckets")
    return a.join(b, meet).select(F.col("a.node").alias("low"), F.col("b.node").alias("high")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose full shingle ``sets`` reach the threshold."""
    size = sets.agg(F.sum(F.length("shingles"))).first()[0] or 0
    sets = F.broadcast(sets) if size <= MOST_SENT_BYTES else sets

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
                sizes = np.array([(len(x) // 8, len(y) // 8) for x, y in zip(left, right, strict=True)])
                both = np.fromiter((common(x, y) for x, y in zip(left, right, strict=True)), np.int64, len(left))
                yield batch.select([0, 1]).filter(pa.array(100 * both >= THRESHOLD * (sizes.sum(axis=1) - both)))

    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
    return both.select("a", "b", "sa", "sb").mapInArrow(check, "a long, b long")


def common(left: bytes, right: bytes) -> int:
    """Hashes that two sorted sets share."""
    merged = np.sort(np.frombuffer(left + right, np.uint64))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def link_nodes(docs: DataFrame, signed: DataFrame, length: int) -> DataFrame:
    """Components of the nodes that have links: ``node`` and ``component``."""
    full = signed.where("node is not null")
    entries = full.select("node", "n_shingles", F.explode("bands").alias("band")).distinct()
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    entries = stored(entries.join(shared, "band"), "shared_bands")
    # The original of many copies is closer to them than they are to each other, so it shares most bands.
    known = entries.groupBy("node").agg(F.sum("n").alias("popularity"))
    entries = stored(entries.drop("n").join(known, "node"), "ranked_bands")
    nodes = entries.select("node").distinct()
    holders = full.select("node", "text_key", F.col("doc_id").alias("holder"), "signature").join(nodes, "node")
    first = F.min(F.struct(F.col("holder").isNull(), "holder", "text_key")).alias("first")
    marks = stored(holders.groupBy("node").agg(first, F.min("signature").alias("signature")).select("node", "first.holder", "first.text_key", "signature"), "node_signatures")
    size = marks.count()

    spark = docs.sparkSession
    tested = spark.createDataFrame([], "a long, b long")
    links, groups = tested, spark.createDataFrame([], "node long, component long")
    for turn in range(MOST_ROUNDS + 1):
        placed = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        placed = stored(placed.join(mixed.select("band"), "band"), "open_bands")
        per_component = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
        left = per_component.groupBy("band").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
        if not left:
            break
        last = turn == MOST_ROUNDS or (turn > 0 and left <= PAIRS_PER_NODE * size)
        holders = marks.drop("signature")
        if last:
            sets = shingles_of(placed.select("node").distinct(), docs, holders, length)
            met = rare_pairs(placed, sets)
        else:
            # The best-known node of each bucket is its hub; later rounds try others.
            rank = F.col("popularity") if turn == 0 else F.xxhash64(F.lit(turn), "node")
            hub = F.max(F.struct(rank.alias("rank"), "node", "component", "n_shingles")).alias("hub")
            hubs = placed.groupBy("band").agg(hub).select("band", F.col("hub.node").alias("b"), F.col("hub.component").alias("cb"), F.col("hub.n_shingles").alias("nb"))
            near = (100 * F.least("n_shingles", "nb") >= THRESHOLD * F.greatest("n_shingles", "nb")) & (F.col("component") != F.col("cb"))
            met = placed.join(hubs, "band").where(near).groupBy("node", "b").agg(F.count("*").alias("bands"))
            met = met.select("*", F.least("node", "b").alias("low"), F.greatest("node", "b").alias("high"))
        met = met.join(tested.select(F.col("a").alias("low"), F.col("b").alias("high")), ["low", "high"], "left_anti")
        if turn == 0:
            # The hub that a node shares most bands with; one link is enough to join its component.
            # Later rounds have few nodes outside the large components, and try all their hubs.
            met = met.groupBy("node").agg(F.max(F.struct("bands", "low", "high")).alias("best")).select("best.*")
        pairs = stored(met.select(F.col("low").alias("a"), F.col("high").alias("b")).distinct(), "candidate_pairs")
        survivors = stored(plausible(pairs, marks), "plausible_pairs")
        if not last:
            sets = shingles_of(survivors.select(F.col("a").alias("node")).union(survivors.select("b")).distinct(), docs, holders, length)
        found = stored(confirmed(survivors, sets), "links")
        links = links.union(found)
        groups = stored(components(links), "node_components")
        if last:
            break
        tested = tested.union(pairs)
    return groups


def group_documents(docs: DataFrame, length: int = 5) -> DataFrame:
    """Group documents whose sets of ``length``-word shingles have a Jaccard similarity of at least 0.8, directly or
    through others.

    Returns ``doc_id``, ``text_key`` (hash of the text), ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group), ``kept``, true for
    the document with that id, and ``member_of``, which is equal within a
    group and null for a document without words.

    Null texts and texts without words have no shingles and are groups of
    their own.  Rows that repeat an id are documents like others, so each of
    them may be ``kept``.  A document without an id is kept only when its
    group has no id at all.
    """
    signed = stored(sign(docs, length), "signatures")
    groups = link_nodes(docs, signed, length)
    # Only nodes that stand for several documents need a common id.
    counts = signed.where("node is not null").groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"))
    named = counts.join(groups, "node", "left").where("n > 1 or component is not null").withColumn("component", F.coalesce("component", "node"))
    lows = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = stored(named.select("node", "component").join(lows, "component"), "group_ids")
    joined = signed.select("doc_id", "text_key", "n_shingles", "node").join(named, "node", "left")
    group = F.when(F.col("component").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    kept = F.col("doc_id").eqNullSafe(group)
    return joined.select("doc_id", "text_key", "n_shingles", group.alias("component_id"), kept.alias("kept"), F.coalesce("component", "node").alias("member_of"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with the columns of ``docs``; documents without words all stay."""
    found = stored(group_documents(docs), "document_groups")
    gone = found.where("not kept").select("doc_id", "text_key")
    # Ids that repeat, or are missing, can leave several rows of a group: the lowest text hash stays.
    kept = found.where("kept and member_of is not null").groupBy("member_of", "doc_id").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"), F.count("*").alias("n"))
    several = stored(kept.where("n > 1"), "repeated_ids")
    texts = found.where("kept").join(several.where("low < high").select("member_of", "low").distinct(), "member_of")
    gone = stored(gone.union(texts.where("text_key > low").select("doc_id", "text_key")).distinct(), "dropped_documents")

    def matches(other: DataFrame):
        return docs["doc_id"].eqNullSafe(other["doc_id"]) & (F.xxhash64(docs["text"]) == other["text_key"])

    rest = docs.join(few(gone), matches(gone), "left_anti")
    if several.isEmpty():
        return rest
    # Rows that are equal in id and text cannot be told apart by key, so they are reduced by value.
    equal = few(several.select("doc_id", F.col("low").alias("text_key")).distinct())
    return rest.join(equal, matches(equal), "left_anti").union(rest.join(equal, matches(equal), "left_semi").dropDuplicates(["doc_id", "text"]))
