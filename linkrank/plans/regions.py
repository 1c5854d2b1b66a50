"""The regions of a directed network: its core, what leads into the core, and where the core leads.

Rank circulates in the core, a set of nodes that all reach each other.  It comes in from the
nodes that lead to the core and drains away into those that the core leads to.

All joins are between saved tables: there Spark splits the rows of a busy node over several tasks by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import graph as GO
from linkrank.session import checkpoint_root


def spread(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Raises each node's ``label`` to the largest one among the nodes that reach it.

    ``labels`` has node, label, changed and any other columns, which are kept.  Only labels that
    changed in the last round are sent on, and each round is saved.  There are as many rounds as the
    longest shortest path that a label takes has edges.
    """
    while not labels.where("changed").isEmpty():
        news = labels.where("changed").select(F.col("node").alias("src"), "label")
        got = edges.join(news, "src").groupBy(F.col("dst").alias("node")).agg(F.max("label").alias("got"))
        labels = (labels.join(got, "node", "left").withColumn("changed", F.coalesce(F.col("got") > F.col("label"), F.lit(False)))
                  .withColumn("label", F.greatest("label", "got")).drop("got").checkpoint(eager=True))
    return labels


def _among(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges whose two ends are both among the nodes."""
    for side in ("src", "dst"):
        edges = edges.join(nodes.select(F.col("node").alias(side)), side, "left_semi")
    return edges


def core(pairs: DataFrame) -> DataFrame:
    """node: the largest set of nodes that all reach each other (ties: the one with the smallest node).

    ``pairs`` are distinct edges.  Every node takes the largest label that reaches it, so nodes that reach each
    other share one; those of a label that lead back to its first owner are such a set (Orzan, 2004).  All
    labels are followed at once.  The best connected node starts with the largest label, which mostly finds the core in
    the first pass.  The next pass takes what is left of the labels that could still hold a larger set.
    """
    nodes = GO.nodes(pairs)
    smallest = nodes.agg(F.min("node")).first()[0]
    found, size = nodes.where(F.col("node") == smallest), 1
    left = pairs.select("src", "dst", F.lit(0).cast("long").alias("part"))
    while True:
        # Only nodes with an edge in and an edge out can lie on a cycle.
        ends = F.explode(F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("leave"), F.lit(0).alias("arrive")),
                                 F.struct(F.col("dst").alias("node"), F.lit(0).alias("leave"), F.lit(1).alias("arrive")))).alias("end")
        alive = (left.where("src <> dst").select("part", ends).groupBy("end.node").agg(
            F.max("part").alias("part"), F.least(F.sum("end.leave"), F.sum("end.arrive")).alias("links"))
            .where("links > 0").checkpoint(eager=True))
        parts = alive.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= max(size, 2)).checkpoint(eager=True)
        alive = alive.join(parts, "part", "left_semi").checkpoint(eager=True)
        best = alive.orderBy(F.desc("links"), "node").first()
        if best is None:
            return found
        left = _among(left.select("src", "dst"), alive).checkpoint(eager=True)
        # Labels are the nodes' ids, but for the best connected node's, which is exchanged for the largest.
        highest = alive.agg(F.max("node")).first()[0]
        own = F.when(F.col("node") == best["node"], F.lit(highest)).when(F.col("node") == highest, F.lit(best["node"])).otherwise(F.col("node"))
        labels = spread(left, alive.select("node", own.alias("own"), own.alias("label"), F.lit(True).alias("changed")))
        for side in ("src", "dst"):
            left = left.join(labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_part")), side)
        left = left.where("src_part = dst_part").select("src", "dst", F.col("src_part").alias("part")).checkpoint(eager=True)
        first = F.col("own") == F.col("label")
        back = spread(GO.reverse_edges(left), labels.select("node", F.col("label").alias("part"), first.cast("long").alias("label"), first.alias("changed")))
        largest = back.where("label = 1").groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("smallest")).orderBy(
            F.desc("n"), "smallest").first()
        if (largest["n"], -largest["smallest"]) > (size, -smallest):
            size, smallest = largest["n"], largest["smallest"]
            found = back.where((F.col("label") == 1) & (F.col("part") == largest["part"])).select("node")
        left = _among(left, back.where("label = 0")).checkpoint(eager=True)


def network_regions(edges: DataFrame) -> DataFrame:
    """node, region of every node of ``edges(src, dst)``: 'core', 'in', 'out' or 'other'.

    The core is the largest set of nodes that all reach each other; a single node if no two do.
    Repeated edges count once.  Edges without a source or a destination are left out.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select("src", "dst").where("src is not null and dst is not null").distinct().checkpoint(eager=True)
    if pairs.isEmpty():
        return pairs.select(F.col("src").alias("node"), F.lit("core").alias("region"))
    centre = core(pairs).select("node", F.lit(1).cast("long").alias("label"))
    start = GO.nodes(pairs).join(centre, "node", "left").select(
        "node", F.coalesce("label", F.lit(0).cast("long")).alias("label"), F.col("label").isNotNull().alias("core"),
        F.col("label").isNotNull().alias("changed")).checkpoint(eager=True)
    reached = spread(pairs, start).select("node", "core", F.col("label").alias("reached"))
    reaches = spread(GO.reverse_edges(pairs), start).select("node", F.col("label").alias("reaches"))
    return reached.join(reaches, "node").select("node", F.when(F.col("core"), "core").when(F.col("reaches") == 1, "in").when(
        F.col("reached") == 1, "out").otherwise("other").alias("region"))
