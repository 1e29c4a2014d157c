"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charla.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node that has an edge; root is the component's smallest node.

    ``edges`` has long columns a and b without NULLs.  Alternates large-star
    and small-star steps: every node hands its larger, then its smaller
    neighbours to the smallest one it sees, until nothing changes.  The number
    of edges never grows, minima are combined before each shuffle, no join
    broadcasts edges and every step's are written, so no task or driver holds a
    component.
    """

    def star(pairs: DataFrame) -> DataFrame:
        """Of (u, v) pairs: v linked to the smallest node among u and its neighbours."""
        least = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        return pairs.join(least.hint("merge"), "u")

    now = scratch.save(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges-0")
    step, state = 0, None
    while True:
        step += 1
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = star(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(small.select("u", F.col("m").alias("v")))
        now = scratch.save(small.filter("u <> v").distinct(), f"edges-{step}")
        scratch.drop(f"edges-{step - 1}")
        before, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
