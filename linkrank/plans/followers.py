"""Questions about who follows whom in common: accounts with similar followers, and accounts that together reach most people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import graph as GO
from linkrank.operators.joins import skew_safe_join
from linkrank.session import checkpoint_root

#: Bands of two smallest hashes: accounts that share a quarter of their followers meet in one with 95 % certainty.
BANDS = 48


def _followers(edges: DataFrame) -> DataFrame:
    """src, dst: every follower of every account once, saved; nobody follows themselves."""
    checkpoint_root(edges.sparkSession)
    return edges.select("src", "dst").where("src <> dst").distinct().checkpoint(eager=True)


def similar_audiences(edges: DataFrame, least: float = 0.25, least_followers: int = 3, bands: int = BANDS) -> DataFrame:
    """node_a, node_b, shared, similarity: pairs of accounts whose followers overlap by ``least`` or more (Jaccard).

    Accounts with the same followers form one class, found by hashes of the whole set, and only one account of a class is
    compared with others; so a thousand accounts that one group boosts cost no more than one.  Classes meet if in some band the same two
    followers have the smallest hashes (MinHash); pairs that meet are counted exactly.  A pair with a similarity of s is missed with
    a probability of (1 - s^2)^bands, one with the same followers never.  Accounts with under ``least_followers`` followers are left out.
    """
    followers = _followers(edges)
    sets = followers.groupBy("dst").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("src")).alias("x"), F.bit_xor(F.xxhash64("src", F.lit(1))).alias("y")).where(
        F.col("size") >= least_followers).checkpoint(eager=True)
    classes = sets.groupBy("size", "x", "y").agg(F.min("dst").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    members = sets.join(classes, ["size", "x", "y"]).select("first", F.col("dst").alias("node")).checkpoint(eager=True)
    firsts = classes.select(F.col("first").alias("dst"), "size")
    compared = skew_safe_join(followers, firsts, ["dst"], "inner", GO.busiest(followers, "dst")).checkpoint(eager=True)

    band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")
    smallest = compared.select("dst", "size", "src", band).groupBy("dst", "size", "band").agg(
        F.min(F.xxhash64("src", "band")).alias("h"), F.min(F.xxhash64("src", "band", F.lit(1))).alias("g")).checkpoint(eager=True)
    a, b = (smallest.select("band", "h", "g", F.col("dst").alias(f"node_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    # The smaller set of followers comes first.  Sets of too different sizes can't overlap enough.
    first = (F.col("size_a") < F.col("size_b")) | (F.col("size_a") == F.col("size_b")) & (F.col("node_a") < F.col("node_b"))
    met = a.join(b, ["band", "h", "g"]).where(first & (F.col("size_a") >= least * F.col("size_b"))).select(
        "node_a", "node_b", "size_a", "size_b").distinct().checkpoint(eager=True)

    of_a = met.join(compared.select(F.col("dst").alias("node_a"), "src"), "node_a").checkpoint(eager=True)
    shared = of_a.join(compared.select(F.col("dst").alias("node_b"), "src"), ["node_b", "src"]).groupBy(
        "node_a", "node_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    similar = shared.where(F.col("shared") >= least * either).select("node_a", "node_b", "shared", (F.col("shared") / either).alias("similarity"))
    same = classes.where("n > 1").select(F.col("first").alias("node_a"), F.col("first").alias("node_b"), F.col("size").alias("shared"), F.lit(1.0).alias("similarity"))
    found = similar.unionByName(same).checkpoint(eager=True)
    every = found.join(members.toDF("node_a", "a"), "node_a").join(members.toDF("node_b", "b"), "node_b").where("node_a <> node_b or a < b")
    return every.select(F.least("a", "b").alias("node_a"), F.greatest("a", "b").alias("node_b"), "shared", "similarity")


def widest_reach(edges: DataFrame, k: int = 10, candidates: int = 1000) -> DataFrame:
    """position, node, new_followers, reached: k accounts, each the one with most followers that those before it don't reach.

    Ties go to the smaller id; accounts that add nobody are left out.  An account never adds more than all of its followers, so
    only those with most followers (``candidates`` of them) are looked at, unless one of the others could add as many as the best of
    these: then four times as many are.  Each follower is reduced to the candidates it follows, and equal ones are counted
    together once; every choice then only filters and sums these counts.
    """
    spark = edges.sparkSession
    followers = _followers(edges)
    sizes = followers.groupBy("dst").agg(F.count(F.lit(1)).alias("size")).checkpoint(eager=True)
    sized = skew_safe_join(followers, sizes, ["dst"], "inner", GO.busiest(followers, "dst")).checkpoint(eager=True)
    chosen, reached = [], 0
    while len(chosen) < k:
        other = sizes.orderBy(F.desc("size"), "dst").offset(candidates).first()
        near = sized if other is None else sized.where(
            (F.col("size") > other["size"]) | (F.col("size") == other["size"]) & (F.col("dst") < other["dst"]))
        groups = near.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("follows")).groupBy("follows").agg(
            F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
        for _, node, _, _ in chosen:
            groups = groups.where(~F.array_contains("follows", node))
        while len(chosen) < k:
            best = groups.select(F.explode("follows").alias("node"), "n").groupBy("node").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "node").first()
            if other is not None and (best is None or (-best["n"], best["node"]) > (-other["size"], other["dst"])):
                break
            if best is None:
                return spark.createDataFrame(chosen, "position int, node long, new_followers long, reached long")
            reached += best["n"]
            chosen.append((len(chosen) + 1, best["node"], best["n"], reached))
            groups = groups.where(~F.array_contains("follows", best["node"]))
        candidates *= 4
    return spark.createDataFrame(chosen, "position int, node long, new_followers long, reached long")
