"""Connected components of a large, possibly skewed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type, its nodes; direction, repeats and self-links
    don't matter.  Returns ``node`` and ``root``, one row for each node that has a link to another
    one, roots included.

    Alternates two steps until nothing changes: every node sends its larger neighbours to its
    smallest neighbour, then its smaller ones.  Each step is a minimum per node (combined before
    the shuffle) and a join, so a node with very many links is spread over tasks, and the number
    of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = stored(_between(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct()
    )


def _between(pairs: DataFrame) -> DataFrame:
    """Distinct links, each from its larger node ``u`` to its smaller node ``v``."""
    return pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
    moved = both.where("v > u").join(low, F.col("u") == F.col("n"))
    return _between(moved.select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), "m")
    moved = edges.join(low, F.col("u") == F.col("n")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _between(moved.union(low))


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a set of links."""
    mark = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(mark.cast("decimal(38,0)")), F.bit_xor(mark)).first())
