"""Connected components of an edge table, by joins and minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewell.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long), where
    component is the smallest node reachable.

    Alternates large-star and small-star steps: each links a node's neighbours
    to its smallest neighbour, so long chains and hubs become flat stars in a
    few rounds.  Every round is written to the shared folder, and only its two
    totals reach the driver.  Rows with NULL ends take no part.
    """
    known = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()  # v is the smaller end
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = stored(small.select("u", "m").union(small.where("v <> m").select("v", "m"))
                       .distinct().toDF("a", "b"), "edges")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == known:
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
        known = now
