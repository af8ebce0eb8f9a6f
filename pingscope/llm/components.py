"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pingscope.llm.store import keep


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (node, other).

    The component is named by its smallest node.  Union-find in rounds over
    the whole table: first every node hangs itself and its other parents under
    its smallest parent until each has one parent left, then parents are
    replaced by their own parents until all point to a root.  Rounds grow with
    the logarithm of a component's depth; no component is gathered anywhere.
    """
    up = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("parent"))
    up = keep(up.where("parent < node").distinct(), "links")
    while True:
        roots = up.groupBy("node").agg(F.min("parent").alias("root"))
        moved = F.col("parent") > F.col("root")
        hung = up.join(roots, "node").select(
            F.when(moved, F.col("parent")).otherwise(F.col("node")).alias("node"), F.col("root").alias("parent"), moved.alias("moved"))
        up = keep(hung.groupBy("node", "parent").agg(F.max("moved").alias("moved")), "links")
        if up.where("moved").isEmpty():
            break
    tree = up.select("node", F.col("parent").alias("component"))
    while True:
        above = tree.select(F.col("node").alias("component"), F.col("component").alias("above"))
        tree = keep(tree.join(above, "component", "left").select(
            "node", F.coalesce("above", "component").alias("component"), F.col("above").isNotNull().alias("moved")), "tree")
        moved, tree = tree.where("moved"), tree.select("node", "component")
        if moved.isEmpty():
            break
    return tree.unionByName(tree.select(F.col("component").alias("node"), "component").distinct())
