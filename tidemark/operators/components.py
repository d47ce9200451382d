"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.workspace import fresh_dir


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """Each pair (node, other) with the least of the node and its others."""
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    # Both sides grow with the graph; broadcasts of several such tables at once would fill the driver.
    return pairs.join(least.hint("merge"), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its least node.

    Alternating star steps: first each node links its greater neighbours to
    the least node around it, then its lesser ones.  The number of rounds
    grows with the logarithm of the graph, not with its diameter, and no step
    holds all neighbours of a node together.
    """
    spark = edges.sparkSession
    folder = fresh_dir(spark, "components")
    kind = edges.schema["a"].dataType.simpleString()
    # The first steps read the edges several times; what they come from may be costly.
    edges.select("a", "b").where("a <> b").write.parquet(f"{folder}/edges")
    state, before, turn = spark.read.schema(f"a {kind}, b {kind}").parquet(f"{folder}/edges"), None, 0
    while True:
        both = state.select(F.col("a").alias("node"), F.col("b").alias("other")).union(state.select("b", "a"))
        greater = _linked_to_least(both).where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        down = greater.where("a <> b").distinct().select(F.col("a").alias("node"), F.col("b").alias("other"))
        lesser = _linked_to_least(down)
        state = (
            lesser.select(F.col("other").alias("a"), F.col("least").alias("b"))
            .union(lesser.select("node", "least"))
            .where("a <> b")
            .distinct()
        )
        state.write.parquet(f"{folder}/{turn}")
        state = spark.read.schema(f"a {kind}, b {kind}").parquet(f"{folder}/{turn}")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
    least = state.select("b").distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(least.select("b", "b"))
