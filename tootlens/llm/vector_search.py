"""Exact top-k search by inner product with pivot bounds.

Every vector keeps its distances to a set of pivots.  By the triangle
inequality ``|d(q, p) - d(x, p)| <= d(q, x)`` for every pivot p, so the largest
of these differences bounds the distance of a query and a candidate from
below, and with it their inner product from above.  Candidates are scored in
the order of that bound until it falls under the k-th best score found.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tootlens.llm.common import stored

PIVOTS = 64
#: Rows in a block of candidates, and queries that are compared with a block at a time.
BLOCK, CHUNK = 4_096, 512
#: Candidates scored between two looks at the bound.
STRIDE = 256
#: Components up to here keep inner products exact in double precision.
EXACT = 2**20
LARGEST_SCORE = 2**63 - 1

PACKED = "width int, part int, ids binary, vectors binary, to_pivots binary, least binary"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component as a double; null for a vector that is null or has a
    null, infinite or undefined component."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of the rows of two matrices."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def scores(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    """Exact inner products; those beyond a 64-bit integer stop at its limits."""
    if max(np.abs(vectors).max(initial=0), np.abs(query).max(initial=0)) <= EXACT:
        return (vectors @ query).astype(np.int64).tolist()
    products = (sum(int(a) * int(b) for a, b in zip(row, query, strict=True)) for row in vectors)
    return [max(-LARGEST_SCORE, min(LARGEST_SCORE, p)) for p in products]


def search_block(queries: tuple, block: tuple, k: int) -> Iterator[tuple[int, int, int]]:
    """The up to ``k`` best rows of a block for each query, as (query id, row id, score).

    ``queries`` and ``block`` are (ids, vectors, distances to pivots, least
    score worth finding).
    """
    ids, vectors, to_pivots, _ = block
    norms = (vectors * vectors).sum(1)
    for query_id, query, to_pivot, least in zip(*queries, strict=True):
        norm = float(query @ query)
        nearest = np.abs(to_pivots - to_pivot).max(axis=1, initial=0)
        # Distances are rounded, so the bound is widened by more than that can amount to.
        bound = (norm + norms - nearest * nearest) / 2 + 1 + 1e-7 * (norm + norms)
        order = np.argsort(-bound, kind="stable")
        best: list[tuple[int, int]] = []
        for start in range(0, len(order), STRIDE):
            some = order[start : start + STRIDE]
            if bound[some[0]] < least:
                break
            some = some[ids[some] != query_id]
            best = sorted(best + [(-s, i) for s, i in zip(scores(vectors[some], query), ids[some].tolist(), strict=True)])[:k]
            if len(best) == k:
                least = max(least, -best[-1][0])
        yield from ((int(query_id), i, -s) for s, i in best)


def _unpack(row: dict, prefix: str) -> tuple:
    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
    shaped = [np.frombuffer(row[f"{prefix}{name}"], np.float64).reshape(len(ids), -1) for name in ("vectors", "to_pivots")]
    return ids, *shaped, np.frombuffer(row[f"{prefix}least"], np.float64)


def pack(rows: DataFrame, size: int, pivots: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> DataFrame:
    """Rows of ``vec_id``, ``vector`` and ``width`` in blocks of about ``size``, with their distances to the pivots.

    ``least`` is each row's k-th best score among the pivots, which any answer must reach.
    """
    parts = max(1, rows.count() // size)

    def block(key: tuple, table: pa.Table) -> pa.Table:
        width = key[0].as_py()
        ids = table["vec_id"].to_numpy().astype(np.int64)
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), width)
        pivot_ids, pivot_vectors = pivots[width]
        products = np.where(ids[:, None] == pivot_ids, -np.inf, vectors @ pivot_vectors.T)
        least = np.sort(products, axis=1)[:, -k] if products.shape[1] >= k else np.full(len(ids), -np.inf)
        # Large products are rounded, so what they promise is lowered by as much.
        least = least - 1e-7 * np.abs(least)
        arrays = [ids, vectors, distances(vectors, pivot_vectors), np.where(np.isfinite(least), least, -np.inf)]
        return pa.Table.from_pydict({"width": pa.array([width], pa.int32()), "part": pa.array([key[1].as_py()], pa.int32()), **{n: pa.array([a.tobytes()], pa.binary()) for n, a in zip(("ids", "vectors", "to_pivots", "least"), arrays, strict=True)}})

    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    return rows.select("vec_id", "vector", "width", part).groupBy("width", "part").applyInArrow(block, PACKED)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as
    doubles (see ``whole_numbers``); ``is_query`` marks the queries.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query with fewer candidates gets them all.

    Rows without an id or a vector take no part, and only vectors of equal
    length are compared.  Rows with the query's own id are no candidates; an
    id with several vectors counts once, with its best score.  An empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", is_query.alias("is_query"), F.size("vector").alias("width"))
    rows = stored(rows.dropDuplicates(["vec_id", "vector"]), "search_vectors")
    # A fixed number of rows of each length, drawn by hash.
    drawn = Window.partitionBy("width").orderBy(F.xxhash64("vec_id"), "vec_id", "vector")
    chosen: dict[int, list] = {}
    for r in rows.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= pivots).dropDuplicates(["width", "vec_id"]).collect():
        chosen.setdefault(r["width"], []).append((r["vec_id"], r["vector"]))
    tables = {w: (np.array([i for i, _ in some]), np.array([v for _, v in some], np.float64).reshape(len(some), w)) for w, some in chosen.items()}

    candidates = stored(pack(rows, BLOCK, tables, k), "candidate_blocks")
    queries = stored(pack(rows.where("is_query"), CHUNK, tables, k), "query_blocks")
    chunks = queries.groupBy("width").agg(F.collect_list("part").alias("chunks"))  # chunk numbers only
    # Each block of candidates meets each chunk of queries once.
    meetings = candidates.join(chunks, "width").withColumn("chunk", F.explode("chunks")).drop("chunks")
    named = queries.select("width", F.col("part").alias("chunk"), *(F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "to_pivots", "least")))
    pairs = meetings.join(named, ["width", "chunk"]).repartition(spark.sparkContext.defaultParallelism * 4, "part", "chunk")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = list(search_block(_unpack(row, "q_"), _unpack(row, ""), k))
                columns = list(zip(*found, strict=True)) if found else [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
