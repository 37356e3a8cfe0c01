"""Connected components of an undirected edge table, by iterated minimum-label propagation.

Each round gives every vertex the smallest label among its own and its neighbours', and then
follows each label to that vertex's own label (pointer doubling), which roughly halves the
remaining distance.  A neighbour's label is combined per task before the shuffle, and adaptive
execution splits the join partition of a vertex with very many edges.  Every round's labels are
written as a table, so lineage stays short and a lost executor only recomputes one round.  Only
the number of changed labels reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.sources.workspace import saved_table


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component`` for every vertex of ``edges``; component = smallest vertex id.

    Rounds go on until no label changes, which happens because labels only ever get smaller.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a") != F.col("b"))
    both = saved_table(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("v"), F.least("a", "m").alias("label"))
    labels = saved_table(labels, "labels")
    changed = labels.limit(1).count()
    while changed:
        seen = both.join(labels.withColumnRenamed("v", "b"), "b").groupBy("a").agg(F.min("label").alias("m"))
        step = saved_table(labels.join(seen.withColumnRenamed("a", "v"), "v").select(
            "v", F.col("label").alias("old"), F.least("label", "m").alias("label")), "labels")
        targets = step.select(F.col("v").alias("label"), F.col("label").alias("next"))
        jumped = saved_table(step.join(targets, "label").select("v", "old", F.least("label", "next").alias("label")), "labels")
        changed = jumped.filter("label <> old").count()
        labels = jumped.select("v", "label")
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
