"""Connected components of a large graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tootlens.llm.common import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Lowest neighbour of every ``a``, itself included."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the lowest node it sees.  Each step
    is one grouped minimum and one join, rows never outnumber the links, and
    the rounds grow with the logarithm of the graph's width.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    seen = _checksum(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        larger = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = larger.join(_lowest(larger), "a")
        joined = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", F.col("low").alias("b")))
        edges = stored(joined.where("a <> b").distinct(), "edges")
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
