"""Connected components of a graph of links, as rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.groups import saved
from linkrank.operators.joins import skew_safe_join


def _with_smallest(edges: DataFrame, n_edges: int) -> DataFrame:
    """edges(u, v) with m, the smallest of u and its neighbours; u may have any share of the edges."""
    smallest = saved(edges.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"), F.count(F.lit(1)).alias("n")))
    hubs = smallest.where(F.col("n") > n_edges // 100 + 1000)  # under 100 nodes
    return skew_safe_join(edges, smallest.select("u", "m"), ["u"], "inner", hubs)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node that has a link to another; the id is the smallest node.

    ``links`` has two BIGINT columns.  Alternating star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014): first every node hands its smallest neighbour to
    its larger neighbours, then to its smaller ones, until the links are stars around the
    smallest nodes.  Every round is saved, so none is done again when an executor is lost.
    """
    a, b = links.columns
    edges = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        n, code = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not n or (n, code) == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct())
        state = (n, code)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        down = saved(_with_smallest(both, 2 * n).where("v > u")
                     .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        stars = _with_smallest(down, 2 * n)
        up = stars.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(stars.select("u", F.col("m").alias("v")).unionByName(up).distinct())
