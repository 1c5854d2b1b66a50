"""Graph operators on edge tables (``src BIGINT, dst BIGINT``, a bag).

There is no vertex table: a node exists because an edge names it.  Every operator
is a lazy DataFrame transformation built from joins, aggregations and set
operations, so Catalyst prunes columns, pushes filters into the scan and picks the
join strategy; aggregations use partial (map-side) aggregation, which absorbs
nodes with a huge in- or out-degree before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.joins import skew_safe_join


def busiest(edges: DataFrame, side: str, k: int = 1000) -> DataFrame:
    """The k nodes that most edges have on one side (``"src"`` or ``"dst"``): the keys a join may have to split."""
    return edges.groupBy(side).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), side).limit(k).select(side)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Transpose: every edge u->v becomes v->u, multiplicity kept."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def dedupe_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct (src, dst) pair."""
    return edges.select("src", "dst").distinct()


def source_nodes(edges: DataFrame) -> DataFrame:
    """Distinct nodes with an out-edge."""
    return edges.select(F.col("src").alias("node")).distinct()


def destination_nodes(edges: DataFrame) -> DataFrame:
    """Distinct nodes with an in-edge."""
    return edges.select(F.col("dst").alias("node")).distinct()


def endpoints(edges: DataFrame, side: str) -> DataFrame:
    """Distinct nodes on one side (``"src"`` or ``"dst"``)."""
    if side not in ("src", "dst"):
        raise ValueError("side must be 'src' or 'dst'")
    return edges.select(F.col(side).alias("node")).distinct()


def node_sides(edges: DataFrame) -> DataFrame:
    """node, is_src, is_dst for every node, from one aggregation over both endpoints."""
    both = edges.select(F.col("src").alias("node"), F.lit(1).alias("s"), F.lit(0).alias("d")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("s"), F.lit(1).alias("d")))
    return both.groupBy("node").agg((F.max("s") == 1).alias("is_src"), (F.max("d") == 1).alias("is_dst"))


def nodes(edges: DataFrame) -> DataFrame:
    """Every node: the union of both endpoints."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def sinks(edges: DataFrame) -> DataFrame:
    """Nodes with an in-edge and no out-edge (a self-loop makes a node a source)."""
    return destination_nodes(edges).join(source_nodes(edges), "node", "left_anti")


def one_sided_nodes(edges: DataFrame) -> DataFrame:
    """Nodes on exactly one side, with ``side`` = 'src' or 'dst'."""
    return node_sides(edges).where(F.col("is_src") != F.col("is_dst")).select(
        "node", F.when(F.col("is_src"), F.lit("src")).otherwise(F.lit("dst")).alias("side"))


def backlinks(edges: DataFrame) -> DataFrame:
    """For each edge (u, s) into a sink s, the edge (s, u); repeats give repeats."""
    into = sinks(edges).withColumnRenamed("node", "dst")
    return reverse_edges(skew_safe_join(edges.select("src", "dst"), into, ["dst"], "left_semi", busiest(edges, "dst")))


def add_backlinks(edges: DataFrame) -> DataFrame:
    """All edges plus the backlinks of every sink: a graph without dead ends."""
    e = edges.select("src", "dst")
    return e.unionByName(backlinks(e))


def node_weights(edges: DataFrame) -> DataFrame:
    """node, out_degree (repeats counted), weight = 1 / out_degree."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree")).select(
        "node", "out_degree", (F.lit(1.0) / F.col("out_degree")).alias("weight"))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Every edge with the transfer weight of its source: src, dst, weight."""
    w = node_weights(edges).select(F.col("node").alias("src"), "weight")
    return skew_safe_join(edges.select("src", "dst"), w, ["src"], "inner", busiest(edges, "src"))


def initial_ranks(edges: DataFrame) -> DataFrame:
    """1.0 for every node with an out-edge."""
    return source_nodes(edges).withColumn("rank", F.lit(1.0))


def contributions(weighted: DataFrame, ranks: DataFrame) -> DataFrame:
    """src, node, contribution = rank(src) * weight, one row per edge whose src is ranked."""
    r = ranks.select(F.col("node").alias("src"), "rank")
    return skew_safe_join(weighted, r, ["src"], "inner", busiest(weighted, "src")).select(
        "src", F.col("dst").alias("node"), (F.col("rank") * F.col("weight")).alias("contribution"))


def rank_step(weighted: DataFrame, ranks: DataFrame, reset_prob: float = 0.15) -> DataFrame:
    """One iteration: node, rank = p + (1 - p) * sum of contributions; unreached nodes get no row."""
    p = float(reset_prob)
    return contributions(weighted, ranks).groupBy("node").agg(
        (F.lit(p) + F.lit(1.0 - p) * F.sum("contribution")).alias("rank"))


def rank_delta(new: DataFrame, old: DataFrame) -> DataFrame:
    """node, delta = |new - old| for nodes ranked in both."""
    return new.select("node", F.col("rank").alias("r1")).join(
        old.select("node", F.col("rank").alias("r0")), "node").select(
        "node", F.abs(F.col("r1") - F.col("r0")).alias("delta"))


def max_delta(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row: the largest rank change, NULL if no node is ranked in both."""
    return rank_delta(new, old).agg(F.max("delta").alias("max_delta"))


def graph_stats(edges: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row: n_nodes, n_edges, n_distinct_edges, n_sinks, n_backlinks.

    ``n_backlinks`` counts edges into sinks, over distinct edges when ``dedupe``.
    Built from two aggregations without a join: per distinct pair (with its copy count) and
    per node, which sums the edges that lead into it and out of it.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    zero = F.lit(0).cast("long")
    ends = pairs.select(F.col("src").alias("node"), F.lit(1).alias("out"), zero.alias("into"), zero.alias("copies_in")).unionByName(
        pairs.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).cast("long").alias("into"), F.col("copies").alias("copies_in")))
    per_node = ends.groupBy("node").agg(F.max("out").alias("out"), F.sum("into").alias("into"), F.sum("copies_in").alias("copies_in"))
    none = F.lit(0).cast("long")
    return per_node.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.coalesce(F.sum("copies_in"), none).alias("n_edges"),
        F.coalesce(F.sum("into"), none).alias("n_distinct_edges"),
        F.count(F.when(F.col("out") == 0, 1)).alias("n_sinks"),
        F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("into" if dedupe else "copies_in"))), none).alias("n_backlinks"))


def in_degree_counts(edges: DataFrame) -> DataFrame:
    """node, in_edges (repeats counted), followers (distinct sources)."""
    per_pair = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("copies"))
    return per_pair.groupBy(F.col("dst").alias("node")).agg(
        F.sum("copies").alias("in_edges"), F.count(F.lit(1)).alias("followers"))


def out_degree_distribution(edges: DataFrame) -> DataFrame:
    """out_degree (distinct destinations), n_nodes: histogram over every node."""
    per_src = edges.select("src", "dst").distinct().groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    all_nodes = nodes(edges)
    degree = all_nodes.join(per_src.withColumnRenamed("src", "node"), "node", "left").select(
        F.coalesce("d", F.lit(0)).cast("long").alias("out_degree"))
    return degree.groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def self_loops(edges: DataFrame) -> DataFrame:
    """node, copies for every node with an edge to itself."""
    return edges.where(F.col("src") == F.col("dst")).groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("copies"))


def duplicate_edges(edges_with_file: DataFrame) -> DataFrame:
    """src, dst, copies, files for pairs listed at least twice (needs a file_name column)."""
    return (edges_with_file.groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
            .where("copies >= 2"))


def backlink_hubs(edges: DataFrame, k: int = 20) -> DataFrame:
    """The k nodes of the repaired graph with most out-edges, with their backlink count and share."""
    from linkrank.operators.ordering import top_k

    e = dedupe_edges(edges)
    g = e.withColumn("is_back", F.lit(0)).unionByName(backlinks(e).withColumn("is_back", F.lit(1)))
    deg = g.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("is_back").cast("long").alias("backlinks"))
    total = deg.agg(F.sum("out_degree")).first()[0] or 0
    best = top_k(deg, k, [F.desc("out_degree"), F.asc("node")])
    return best.select("position", "node", "out_degree", "backlinks",
                       (F.col("out_degree") / F.lit(float(total) if total else None)).alias("share"))
