"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Distributed union-find: one row (node, component) for each node of ``links`` (a, b).

    ``component`` is the smallest node that links lead to. Each round hangs every node's larger neighbours, then its smaller ones, under its
    smallest neighbour, until nothing changes; the number of rounds grows with the logarithm of
    the graph's width. A node's neighbours are never gathered: minima combine before the shuffle,
    and joins on a node with very many links can be split. Rows with a null are left out, and
    repeated links and links of a node with itself do no harm.
    """
    links = links.toDF("a", "b").where("a is not null and b is not null and a != b")
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Each node's larger neighbours go under the smallest it knows.
        edges = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        # Its smaller neighbours, and itself, too.
        edges = edges.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(edges.select("e.u", "e.v").where("u != v").distinct(), "links")
        new = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
