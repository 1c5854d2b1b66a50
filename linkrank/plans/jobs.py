"""End-to-end jobs over a folder of tables.

Every job takes the ``SparkSession`` and the folder that holds the input tables
(``edge_lines``, ``follows``, ``follow_events``, ``accounts``, ``rank_runs`` as
Parquet), does all of its work as Spark jobs, and returns a DataFrame.  Jobs that
produce a table for others (quarantines, rank files, result tables) write it below
``out`` -- by default a fresh folder below the session's checkpoint folder -- and
return a DataFrame that reads the written table.

Scores in reports are rounded to six decimals (after adding 1e-9 so that values on
a rounding boundary land the same way whatever the summation order).
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank import session as S
from linkrank.operators import graph as GO
from linkrank.operators import ordering as O
from linkrank.plans import change_feed as CF
from linkrank.plans import events as EV
from linkrank.plans import followers as FO
from linkrank.plans import overlapping as OV
from linkrank.plans import pipelines as P
from linkrank.plans import ranking as R
from linkrank.plans import regions as RG
from linkrank.plans import standing as ST
from linkrank.sources import edge_lines as SRC

log = logging.getLogger("linkrank")

EVENT_MONTH_START = "2026-06-01 00:00:00"
#: When the follow graph was ranked anew, week by week (UTC).
REFRESHES = ("2026-06-03 00:00:00", "2026-06-10 00:00:00", "2026-06-17 00:00:00", "2026-06-24 00:00:00", "2026-07-01 00:00:00")

#: When rank changes were published: midnight UTC on every day of the event month and the day after.
PUBLICATIONS = tuple(datetime(2026, 6, 1, tzinfo=timezone.utc) + timedelta(days=i) for i in range(31))


# ---- inputs --------------------------------------------------------------------------

def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def edge_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The edge_lines table (file_name, line_no, value) of a folder of tables."""
    return SRC.read_edge_lines(spark, f"{tables.rstrip('/')}/edge_lines.parquet")


def parsed_edges(spark: SparkSession, tables: str) -> DataFrame:
    """src, dst of every valid edge_lines line (a bag)."""
    return SRC.parse_edges(edge_lines(spark, tables))


def saved_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The parsed edges, saved once (reliable checkpoint) for jobs that read them several times.

    Operators such as sink detection or graph statistics read their input more than
    once; without this each read would scan and parse the text lines again.
    """
    S.checkpoint_root(spark)
    return parsed_edges(spark, tables).checkpoint(eager=True)


def follows(spark: SparkSession, tables: str) -> DataFrame:
    """The follows table of a folder of tables."""
    return _table(spark, tables, "follows")


def follow_events(spark: SparkSession, tables: str) -> DataFrame:
    """The follow_events table of a folder of tables."""
    return _table(spark, tables, "follow_events")


def accounts(spark: SparkSession, tables: str) -> DataFrame:
    """One row per account id (rows repeating a node_id are copies of one another)."""
    return _table(spark, tables, "accounts").dropDuplicates(["node_id"])


def follow_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The follows table as edges, rows with a NULL endpoint dropped."""
    return SRC.edges_from_table(follows(spark, tables))


def current_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Edges of the follow graph as it stands after the events (see events.current_follows)."""
    return EV.current_follows(follows(spark, tables), follow_events(spark, tables)).select("src", "dst")


# ---- helpers -------------------------------------------------------------------------

def score(c: Column | str) -> Column:
    """A score rounded for reports (six decimals, boundary-stable)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c + F.lit(1e-9), 6)


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out.rstrip("/") if out else S.new_scratch_dir(spark, label)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing it) and return a reader of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _top(ranks: DataFrame, k: int) -> DataFrame:
    best = O.top_k(ranks.select("node", "rank"), k, [F.desc("rank"), F.asc("node")])
    return best.select("position", "node", score("rank").alias("rank"))


def _final(run: R.RankRun) -> DataFrame:
    return run.final_ranks().select("node", "rank")


def _rank(edges: DataFrame, options: R.RankOptions = R.STANDALONE, **kw) -> R.RankRun:
    return R.run_ranking(edges, options=options, **kw)


def _repaired(edges: DataFrame) -> DataFrame:
    """The standalone job's G, saved: distinct edges plus backlinks of sinks."""
    return GO.add_backlinks(GO.dedupe_edges(edges).checkpoint(eager=True)).checkpoint(eager=True)


def _weighted(graph: DataFrame) -> DataFrame:
    """The graph's edges with their weights, saved: the operators that join them read them several times."""
    return GO.edge_weights(graph).checkpoint(eager=True)


def _quarantined_edges(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Parse edge_lines once, quarantine invalid lines below ``out``; return the parsed edges.

    Every line is classified in one pass and the result saved (reliable checkpoint,
    keeping the text only of rejected lines); the quarantine and the edges are both
    read from that, so the input text is parsed once.
    """
    S.checkpoint_root(spark)
    classified = SRC.classify_lines(edge_lines(spark, tables)).select(
        "file_name", "line_no", "is_edge", "src", "dst",
        F.when(~F.col("is_edge"), F.col("value")).alias("value"), "reason").checkpoint(eager=True)
    bad = classified.where("not is_edge").select("file_name", "line_no", "value", "reason")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    log.info("quarantined invalid edge-list lines to %s", f"{out}/quarantine")
    return classified.where("is_edge").select("src", "dst")


# ---- parsing and loading ---------------------------------------------------------------

def parse_edges(spark: SparkSession, tables: str) -> DataFrame:
    """src, dst for every line that is an edge under the strict grammar (repeats and self-loops kept)."""
    return parsed_edges(spark, tables)


def load_edge_list_strict(spark: SparkSession, tables: str) -> DataFrame:
    """The strict loader: all lines parsed as edges, or an error naming an invalid line before any output."""
    return SRC.load_edge_list_strict(edge_lines(spark, tables))


def ingest_edge_lines(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Typed edges (file_name, line_no, src, dst) written to ``out/edges``; rejected lines, with a reason, to ``out/quarantine``."""
    o = _out(spark, out, "ingest")
    return SRC.ingest_edge_lines(edge_lines(spark, tables), f"{o}/edges", f"{o}/quarantine")


def validate_edge_lines(spark: SparkSession, tables: str) -> DataFrame:
    """file_name, line_no, value, reason for every line the strict grammar rejects."""
    return SRC.invalid_lines(edge_lines(spark, tables))


def read_edge_list_any_dialect(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Edges of space- and tab-separated lines with comment headers; unparsable lines go to ``out/quarantine``."""
    lines = edge_lines(spark, tables)
    o = _out(spark, out, "dialect")
    SRC.invalid_dialect_lines(lines).write.mode("overwrite").parquet(f"{o}/quarantine")
    return SRC.read_edge_list_any_dialect(lines)


def edges_from_table(spark: SparkSession, tables: str) -> DataFrame:
    """The follows table as edges (src, dst), rows with a NULL endpoint dropped and counted in the log."""
    f = follows(spark, tables)
    SRC.count_null_endpoints(f)
    return SRC.edges_from_table(f)


def graph_load_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The load report: lines, invalid lines, edges before and after de-duplication, nodes, sinks."""
    lines = edge_lines(spark, tables)
    edges = saved_edges(spark, tables)
    stats = GO.graph_stats(edges)
    n_lines = lines.agg(F.count(F.lit(1)).alias("n_lines"))
    # Two one-row aggregates side by side.
    both = n_lines.withColumn("_k", F.lit(1)).join(stats.withColumn("_k", F.lit(1)), "_k")
    return both.select("n_lines", (F.col("n_lines") - F.col("n_edges")).alias("n_invalid"), "n_edges",
                       "n_distinct_edges", "n_nodes", "n_sinks")


# ---- graph operators on the parsed edge list -----------------------------------------

def reverse_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The transposed follower graph: every edge u->v as v->u, repeats kept."""
    return GO.reverse_edges(parsed_edges(spark, tables))


def dedupe_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct (src, dst) pair once, as the standalone job ranks them."""
    return GO.dedupe_edges(parsed_edges(spark, tables))


def source_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct nodes that follow someone."""
    return GO.source_nodes(parsed_edges(spark, tables))


def destination_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct nodes that someone follows."""
    return GO.destination_nodes(parsed_edges(spark, tables))


def nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Every node named by an edge."""
    return GO.nodes(parsed_edges(spark, tables))


def sinks(spark: SparkSession, tables: str) -> DataFrame:
    """Dead ends: nodes that are followed but follow nobody."""
    return GO.sinks(saved_edges(spark, tables))


def one_sided_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes on one side of the edge list only, with side 'src' or 'dst'."""
    return GO.one_sided_nodes(saved_edges(spark, tables))


def backlinks(spark: SparkSession, tables: str) -> DataFrame:
    """For every edge into a sink, the edge back from the sink to its follower."""
    return GO.backlinks(saved_edges(spark, tables))


def add_backlinks(spark: SparkSession, tables: str) -> DataFrame:
    """All edges plus the backlinks of every sink: the graph without dead ends."""
    return GO.add_backlinks(saved_edges(spark, tables))


def node_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Out-degree and transfer weight of every source of the repaired standalone graph."""
    return GO.node_weights(_repaired(saved_edges(spark, tables)))


def edge_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Every edge of the repaired standalone graph with its source's transfer weight."""
    return GO.edge_weights(_repaired(saved_edges(spark, tables)))


def initial_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Starting ranks: 1.0 for every source of the repaired standalone graph."""
    return GO.initial_ranks(_repaired(saved_edges(spark, tables)))


def contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Rank sent along each edge of the repaired graph in the first iteration."""
    g = _repaired(saved_edges(spark, tables))
    return GO.contributions(_weighted(g), GO.initial_ranks(g))


def rank_step(spark: SparkSession, tables: str) -> DataFrame:
    """Ranks after one iteration from the starting ranks."""
    g = _repaired(saved_edges(spark, tables))
    step = GO.rank_step(_weighted(g), GO.initial_ranks(g))
    return step.select("node", score("rank").alias("rank"))


def _first_iteration(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    g = _repaired(saved_edges(spark, tables))
    r0 = GO.initial_ranks(g)
    return GO.rank_step(_weighted(g), r0), r0


def rank_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Absolute rank change of each node in the first iteration (nodes ranked before and after)."""
    r1, r0 = _first_iteration(spark, tables)
    return GO.rank_delta(r1, r0).select("node", score("delta").alias("delta"))


def max_delta(spark: SparkSession, tables: str) -> DataFrame:
    """The first iteration's stop statistic (NULL when no node is ranked before and after)."""
    r1, r0 = _first_iteration(spark, tables)
    return GO.max_delta(r1, r0).select(score("max_delta").alias("max_delta"))


def graph_stats(spark: SparkSession, tables: str) -> DataFrame:
    """One row: nodes, edges before and after de-duplication, sinks, and backlinks added."""
    return GO.graph_stats(saved_edges(spark, tables))


def in_degree_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per followed node: in-edges (repeats counted) and distinct followers."""
    return GO.in_degree_counts(parsed_edges(spark, tables))


def out_degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """How many nodes have each out-degree (distinct destinations; 0 for pure sinks)."""
    return GO.out_degree_distribution(saved_edges(spark, tables))


def self_loops(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes that follow themselves, with how many such edges they have."""
    return GO.self_loops(parsed_edges(spark, tables))


def duplicate_edges_report(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs listed at least twice, with the number of copies and of files holding them."""
    return GO.duplicate_edges(SRC.parse_edges_keyed(edge_lines(spark, tables)))


def backlink_hubs(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nodes with most out-edges after backlinks are added: the hubs that skew every iteration."""
    return GO.backlink_hubs(saved_edges(spark, tables), 20)


def graph_stats_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Load summary of every file taken as its own graph (zeros for a file without edges)."""
    S.checkpoint_root(spark)
    lines = edge_lines(spark, tables)
    per_file_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    e = SRC.parse_edges_keyed(lines).select("file_name", "src", "dst")
    # Saved once: the per-file pairs feed three aggregations.
    pairs = e.groupBy("file_name", "src", "dst").agg(F.count(F.lit(1)).alias("copies")).checkpoint(eager=True)
    edge_counts = pairs.groupBy("file_name").agg(
        F.sum("copies").alias("n_edges"), F.count(F.lit(1)).alias("n_distinct_edges"))
    sides = pairs.select("file_name", F.col("src").alias("node"), F.lit(1).alias("s"), F.lit(0).alias("d")) \
        .unionByName(pairs.select("file_name", F.col("dst").alias("node"), F.lit(0).alias("s"), F.lit(1).alias("d")))
    per_node = sides.groupBy("file_name", "node").agg(F.max("s").alias("s"), F.max("d").alias("d"))
    node_counts = per_node.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_nodes"), F.count(F.when((F.col("d") == 1) & (F.col("s") == 0), 1)).alias("n_sinks"))
    out = per_file_lines.join(edge_counts, "file_name", "left").join(node_counts, "file_name", "left")
    return out.select("file_name", "n_lines",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("n_edges", "n_distinct_edges", "n_nodes", "n_sinks")])


# ---- approximate summaries -------------------------------------------------------------

def approx_node_count(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog++ estimates (0.5% standard error) of distinct nodes and distinct edges, one pass."""
    e = parsed_edges(spark, tables)
    pair = F.struct("src", "dst")
    none = F.lit(None).cast("long")
    rows = e.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(None).cast(pair_type()).alias("pair")),
        F.struct(F.col("dst").alias("node"), F.lit(None).cast(pair_type()).alias("pair")),
        F.struct(none.alias("node"), pair.alias("pair")))).alias("r"))
    return rows.agg(F.approx_count_distinct("r.node", 0.005).cast("double").alias("nodes_estimate"),
                    F.approx_count_distinct("r.pair", 0.005).cast("double").alias("edges_estimate"))


def pair_type() -> str:
    """SQL type of an edge as a struct, for sketches over pairs."""
    return "struct<src:bigint,dst:bigint>"


def approx_top_followed(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nodes with most in-edges.

    Counting in-edges per node is one aggregation with map-side partial counts, so its
    memory is bounded by the number of distinct destinations per task and it spills
    if needed; the counts it returns are exact, which meets any error bound.
    """
    e = parsed_edges(spark, tables)
    counts = e.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).cast("double").alias("in_edges_estimate"))
    return O.top_k(counts, 10, [F.desc("in_edges_estimate"), F.asc("node")]).select("node", "in_edges_estimate")


def approx_followers_per_account(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct followers of every followed account.

    A per-group sketch would hold kilobytes per account; de-duplicating (dst, src)
    pairs and counting is one shuffle more but less memory, and exact (so also exact
    for small counts, as required).
    """
    e = follow_edges(spark, tables)
    return (e.select("dst", "src").distinct().groupBy(F.col("dst").alias("node"))
            .agg(F.count(F.lit(1)).cast("double").alias("followers_estimate")))


def approx_rank_deciles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate deciles (percentile_approx, bounded memory) of the final standalone ranks."""
    run = _rank(parsed_edges(spark, tables))
    return O.approx_quantiles(_final(run), "rank", 10, accuracy=10_000)


def sampled_top_ranked(spark: SparkSession, tables: str, fraction: float = 0.5, seed: int = 7) -> DataFrame:
    """Ten best nodes of the standalone ranking of a uniform ``fraction`` sample of the edges."""
    e = parsed_edges(spark, tables).sample(withReplacement=False, fraction=fraction, seed=seed)
    return _top(_final(_rank(e)), 10)


# ---- accounts and the follows table -----------------------------------------------------

def top_followed_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """The ten accounts with most distinct followers, with handles: the naive popularity baseline."""
    e = follow_edges(spark, tables)
    followers = e.select("dst", "src").distinct().groupBy(F.col("dst").alias("node")).agg(
        F.count(F.lit(1)).alias("followers"))
    best = O.top_k(followers, 10, [F.desc("followers"), F.asc("node")])
    acc = accounts(spark, tables).select(F.col("node_id").alias("node"), "handle")
    return best.join(acc, "node", "left").select("position", "node", "followers", "handle")


def _with_profiles(spark: SparkSession, tables: str, top: DataFrame) -> DataFrame:
    acc = accounts(spark, tables).select(F.col("node_id").alias("node"), "handle", "display_name", "status")
    return top.join(acc, "node", "left").select("position", "node", "rank", "handle", "display_name", "status")


def top_ranked_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best-ranked accounts of the follows graph with their profile fields."""
    return _with_profiles(spark, tables, _top(_final(_rank(follow_edges(spark, tables))), 10))


def rank_active_accounts_only(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten of the follows graph after dropping edges that touch inactive accounts."""
    inactive = (accounts(spark, tables).where(F.col("status") != "active")
                .select(F.col("node_id").alias("node")))
    e = follow_edges(spark, tables)
    e = (e.join(inactive.withColumnRenamed("node", "src"), "src", "left_anti")
         .join(inactive.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst"))
    return _top(_final(_rank(e)), 10)


def dangling_account_references(spark: SparkSession, tables: str) -> DataFrame:
    """Ids used in follows without an accounts row, with how often each is used on each side."""
    f = follows(spark, tables)
    refs = f.select(F.col("src").alias("node"), F.lit(1).alias("s"), F.lit(0).alias("d")).unionByName(
        f.select(F.col("dst").alias("node"), F.lit(0).alias("s"), F.lit(1).alias("d"))).where("node is not null")
    counts = refs.groupBy("node").agg(F.sum("s").cast("long").alias("as_src"), F.sum("d").cast("long").alias("as_dst"))
    known = _table(spark, tables, "accounts").select(F.col("node_id").alias("node"))
    return counts.join(known, "node", "left_anti")


def top_ranked_from_follows(spark: SparkSession, tables: str) -> DataFrame:
    """The standalone job on the follows table (rows with a NULL endpoint dropped and counted)."""
    f = follows(spark, tables)
    SRC.count_null_endpoints(f)
    return _top(_final(_rank(SRC.edges_from_table(f))), 10)


def rank_nodes_from_follows(spark: SparkSession, tables: str) -> DataFrame:
    """Final standalone ranks of every node of the follows graph."""
    return _final(_rank(follow_edges(spark, tables))).select("node", score("rank").alias("rank"))


# ---- the ranking jobs on the edge list -----------------------------------------------------

def rank_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Final standalone ranks of every node that still holds a rank when the loop stops."""
    return _final(_rank(parsed_edges(spark, tables))).select("node", score("rank").alias("rank"))


def rank_nodes_multigraph(spark: SparkSession, tables: str) -> DataFrame:
    """Final ranks under the multigraph setting with backlinks (repeats as weights, tol 30)."""
    run = _rank(parsed_edges(spark, tables), R.MULTIGRAPH_BACKLINKS)
    return _final(run).select("node", score("rank").alias("rank"))


def top_ranked(spark: SparkSession, tables: str, out: str | None = None, k: int = 10) -> DataFrame:
    """The standalone job: parse (quarantining bad lines), dedupe, repair, rank, write the top k."""
    o = _out(spark, out, "top-ranked")
    edges = _quarantined_edges(spark, tables, o)
    log.info("input graph: %d nodes, %d edges", GO.nodes(edges).count(), edges.count())
    run = _rank(edges)
    log.info("ranked %d edges in %d iterations", run.edge_count, run.last_iteration)
    return publish(_top(_final(run), k), f"{o}/top_ranked")


def rank_text_files(spark: SparkSession, path: str, out: str | None = None, k: int = 10, strict: bool = False) -> DataFrame:
    """The standalone job on raw text files at any path that Spark reads: position, node, rank.

    Lines that are no edges are counted and written with file, line number and text to
    ``quarantine`` below ``out``; with ``strict`` the first of them ends the job before any output.
    """
    o = _out(spark, out, "text-files")
    lines = SRC.text_blocks(spark, path)
    classified = SRC.classify_lines(lines)
    bad = SRC.with_line_numbers(classified.where("not is_edge").select("file_name", "block", "place", "value", "reason"), lines)
    if strict and (first := bad.orderBy("file_name", "line_no").first()):
        raise SRC.InvalidEdgeLine(f"line {first['line_no']} of {first['file_name']} is not an edge ({first['reason']}): {first['value']!r}")
    S.checkpoint_root(spark)
    edges = classified.where("is_edge").select("src", "dst").checkpoint(eager=True)
    found = Observation("bad lines")
    bad.observe(found, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{o}/quarantine")
    size = GO.graph_stats(edges).first()
    log.info("input graph: %d nodes, %d edges; %d bad lines set aside in %s", size["n_nodes"], size["n_edges"], found.get["n"], f"{o}/quarantine")
    return publish(_top(_final(_rank(edges)), k), f"{o}/top_ranked")


def backlink_share_of_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Every node's final standalone rank and the share of it that arrived over backlinks."""
    return P.backlink_share(parsed_edges(spark, tables))


def top_k_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """The hundred best nodes by final standalone rank."""
    return _top(_final(_rank(parsed_edges(spark, tables))), 100)


def top_ranked_multigraph_backlinks(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The multigraph job with backlinks: top ten, invalid lines quarantined."""
    o = _out(spark, out, "multigraph")
    return _top(_final(_rank(_quarantined_edges(spark, tables, o), R.MULTIGRAPH_BACKLINKS)), 10)


def top_ranked_multigraph_no_backlinks(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The multigraph job without backlinks (sinks absorb rank): top ten."""
    o = _out(spark, out, "multigraph")
    return _top(_final(_rank(_quarantined_edges(spark, tables, o), R.MULTIGRAPH_PLAIN)), 10)


def compare_backlinks(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The multigraph job with and without backlinks over one parse of the input."""
    o = _out(spark, out, "compare")
    best = P.compare_backlinks(_quarantined_edges(spark, tables, o), 10)
    return best.select("backlinks", "position", "node", score("rank").alias("rank"))


def rank_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Debug listing: every node's rank after every iteration, iteration 0 being the start."""
    run = _rank(parsed_edges(spark, tables))
    return run.trace().select("iteration", "node", score("rank").alias("rank"))


def convergence_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per iteration: nodes ranked entering it, the largest change, and whether the loop stopped."""
    run = _rank(parsed_edges(spark, tables))
    return run.convergence().select("iteration", "n_ranked", score("max_delta").alias("max_delta"), "converged")


def write_ranks(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Final standalone ranks written as 'node rank' text lines to ``out/ranks``; returns what was written."""
    o = _out(spark, out, "rank-lines")
    return SRC.write_ranks(_final(_rank(parsed_edges(spark, tables))), f"{o}/ranks")


def sort_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """All final standalone ranks with dense positions, best first."""
    ranked = O.with_positions(_final(_rank(parsed_edges(spark, tables))), [F.desc("rank"), F.asc("node")])
    return ranked.select("position", "node", score("rank").alias("rank"))


def rank_deciles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact deciles of the final standalone ranks."""
    return O.exact_quantiles(_final(_rank(parsed_edges(spark, tables))), "rank", 10)


def rank_fixed_iterations(spark: SparkSession, tables: str, iterations: int = 10) -> DataFrame:
    """Ranks after exactly ten iterations with no stop test: fixed work for timing."""
    run = _rank(parsed_edges(spark, tables), R.RankOptions(tol=None, max_iter=iterations))
    return _final(run).select("node", score("rank").alias("rank"))


def dropped_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes of G without a final rank, with the last iteration after which they still had one."""
    edges = saved_edges(spark, tables)
    run = _rank(edges)
    last = run.trace().groupBy("node").agg(F.max("iteration").alias("last_iteration"))
    g_nodes = GO.nodes(edges)
    lost = g_nodes.join(_final(run), "node", "left_anti")
    return lost.join(last, "node", "left").select(
        "node", F.coalesce("last_iteration", F.lit(0)).cast("int").alias("last_iteration"))


def rank_mass_check(spark: SparkSession, tables: str) -> DataFrame:
    """Total rank against node count under the three built-in settings, ranked together."""
    edges = saved_edges(spark, tables)
    ranks, iterations = OV.rank_overlapping(OV.repeated_pairs(edges, len(R.PROFILES)), list(R.PROFILES.values()))
    profiles = spark.createDataFrame(list(zip(range(len(iterations)), R.PROFILES, iterations)), f"{R.GRAPH} int, profile string, iterations int")
    n_nodes = GO.nodes(edges).agg(F.count(F.lit(1)).alias("n_nodes"))
    finals = ranks.groupBy(R.GRAPH).agg(F.count(F.lit(1)).alias("n_ranked"), F.sum("rank").alias("rank_sum"))
    out = profiles.join(finals, R.GRAPH, "left")
    out = out.withColumn("_k", F.lit(1)).join(n_nodes.withColumn("_k", F.lit(1)), "_k")
    return out.select("profile", "n_nodes",
                      F.coalesce("n_ranked", F.lit(0)).alias("n_ranked"),
                      score(F.coalesce("rank_sum", F.lit(0.0))).alias("rank_sum"), "iterations")


def compare_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Each node's final standalone rank with and without collapsing repeated edges."""
    edges = parsed_edges(spark, tables)
    f, _ = OV.rank_overlapping(OV.repeated_pairs(edges, 2), [R.STANDALONE, R.with_options(R.STANDALONE, dedupe=False)])
    a = f.where(F.col(R.GRAPH) == 0).select("node", F.col("rank").alias("rank_distinct"))
    b = f.where(F.col(R.GRAPH) == 1).select("node", F.col("rank").alias("rank_repeats"))
    return a.join(b, "node", "full").select("node", score("rank_distinct").alias("rank_distinct"),
                                            score("rank_repeats").alias("rank_repeats"))


def top_ranked_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Every file ranked as its own graph, all in one multi-graph run."""
    e = SRC.parse_edges_keyed(edge_lines(spark, tables)).select(F.col("file_name").alias(R.GRAPH), "src", "dst")
    files = e.select(R.GRAPH).distinct()
    o = R.STANDALONE
    graphs = files.select(R.GRAPH, F.lit(o.dedupe).alias("dedupe"), F.lit(o.backlinks).alias("backlinks"),
                          F.lit(o.reset_prob).alias("reset_prob"), F.lit(o.tol).cast("double").alias("tol"),
                          F.lit(o.max_iter).alias("max_iter"))
    run = R.run_ranking(e, graphs)
    best = O.top_k_per_group(run.final_ranks(), [R.GRAPH], 10, [F.desc("rank"), F.asc("node")])
    return best.select(F.col(R.GRAPH).alias("file_name"), "position", "node", score("rank").alias("rank"))


def run_requested_rankings(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every rank_runs request with its own source and options: run_id, position, node, rank.

    Requests that agree in source and options are ranked once.  The settings of a source are
    ranked together; should that fail, each is ranked alone, so that only those that can't be
    ranked are missing.  ``out/outcomes`` tells of each request whether it was ranked, in how many
    iterations, or why not.
    """
    o = _out(spark, out, "requests")
    S.checkpoint_root(spark)
    options = ["source", "dedupe", "backlinks", "reset_prob", "tol", "max_iter"]
    runs = _table(spark, tables, "rank_runs")
    known = runs.where(F.col("source").isin("edge_lines", "follows") & (F.col("max_iter") >= 0) & (F.col("k") >= 0)
                       & F.col("reset_prob").between(0.0, 1.0) & F.col("dedupe").isNotNull() & F.col("backlinks").isNotNull())
    # Equal settings share the smallest of their run ids as the key of their graph.
    settings = known.withColumn("max_iter", F.col("max_iter").cast("int")).groupBy(*options).agg(
        F.min("run_id").alias(R.GRAPH), F.max("k").alias("k"), F.collect_set("run_id").alias("run_ids")).checkpoint(eager=True)
    done = []
    for source, edges in (("edge_lines", parsed_edges), ("follows", follow_edges)):
        asked = settings.where(F.col("source") == source)
        if not asked.isEmpty():
            done += _rank_settings(edges(spark, tables), asked, f"{o}/{source}")
    outcomes = runs.select("run_id", "source").join(
        settings.select(R.GRAPH, F.explode("run_ids").alias("run_id")), "run_id", "left")
    found = spark.createDataFrame([], f"{R.GRAPH} long, outcome string, iterations int")
    ranks = spark.createDataFrame([], f"{R.GRAPH} long, node long, rank double, position int")
    for outcome, best in done:
        found, ranks = found.unionByName(outcome), ranks.unionByName(best) if best is not None else ranks
    outcomes.join(found, R.GRAPH, "left").select(
        "run_id", F.coalesce("outcome", F.lit("skipped: unknown source or bad options")).alias("outcome"),
        F.coalesce("iterations", F.lit(0)).alias("iterations")).write.mode("overwrite").parquet(f"{o}/outcomes")
    asked = known.select("run_id", "k").join(settings.select(R.GRAPH, F.explode("run_ids").alias("run_id")), "run_id")
    return ranks.join(asked, R.GRAPH).where("position <= k").select("run_id", "position", "node", score("rank").alias("rank"))


def _rank_settings(edges: DataFrame, settings: DataFrame, out: str) -> list[tuple[DataFrame, DataFrame | None]]:
    """Outcomes and best nodes of the settings: ranked in one run, or each alone if that fails."""
    spark = edges.sparkSession
    try:
        return [_rank_together(edges, settings, out)]
    except Exception as error:  # whatever ends one ranking must not end the others
        alone = [r[R.GRAPH] for r in settings.select(R.GRAPH).collect()]
        if len(alone) > 1:
            log.warning("ranking %d settings together failed, each is ranked alone: %s", len(alone), error)
            return [part for key in alone for part in _rank_settings(edges, settings.where(F.col(R.GRAPH) == key), f"{out}-{key}")]
        log.warning("ranking request %s failed: %s", alone[0], error)
        return [(spark.createDataFrame([(alone[0], f"failed: {str(error)[:500]}", 0)], f"{R.GRAPH} long, outcome string, iterations int"), None)]


def _rank_together(edges: DataFrame, settings: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    spark = edges.sparkSession
    keys = [r[R.GRAPH] for r in settings.select(R.GRAPH).collect()]
    run = R.run_ranking(edges.select(F.explode(F.array(*[F.lit(k).cast("long") for k in keys])).alias(R.GRAPH), "src", "dst"), settings)
    outcomes = settings.select(R.GRAPH).join(run.convergence().groupBy(R.GRAPH).agg(F.max("iteration").alias("iterations")), R.GRAPH, "left")
    most = settings.agg(F.max("k")).first()[0]
    # Written here, as the limit up to which Spark cuts groups before their shuffle is a session setting.
    with O.group_limit(spark, most):
        best = publish(O.top_k_per_group(run.final_ranks(), [R.GRAPH], most, [F.desc("rank"), F.asc("node")]), out)
    return outcomes.select(R.GRAPH, F.lit("ranked").alias("outcome"), F.coalesce("iterations", F.lit(0)).cast("int").alias("iterations")), best


def resume_ranking_after_stop(spark: SparkSession, tables: str, state: str | None = None,
                              stop_after: int | None = None) -> DataFrame:
    """The standalone ranking with durable per-iteration state in ``state``.

    Called again with the same ``state`` after a stop (or a crash), it resumes after
    the last complete iteration.  ``stop_after`` stops it on purpose after an iteration.
    """
    state_dir = state or S.new_scratch_dir(spark, "resumable")
    try:
        run = _rank(parsed_edges(spark, tables), state_dir=state_dir, stop_after=stop_after)
    except R.StoppedEarly:
        raise
    return _final(run).select("node", score("rank").alias("rank"),
                              F.lit(run.last_iteration).cast("int").alias("iterations"))


# ---- the follow graph over time -------------------------------------------------------------

def merge_events_into_follows(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The follows snapshot with the month's events applied, written as the current follows table."""
    o = _out(spark, out, "follows")
    cur = EV.current_follows(follows(spark, tables), follow_events(spark, tables))
    return publish(cur, f"{o}/follows_current")


def rank_current_follow_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten of the follow graph after the month's events are applied to the snapshot."""
    return _top(_final(_rank(current_edges(spark, tables))), 10)


def rank_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts whose rank rose most from the graph before the event month to the current graph."""
    before = EV.follows_before(follows(spark, tables), EVENT_MONTH_START)
    f, _ = OV.rank_overlapping(OV.common_pairs([before, current_edges(spark, tables)]), [R.STANDALONE] * 2)
    b = f.where(F.col(R.GRAPH) == 0).select("node", F.col("rank").alias("rank_before"))
    a = f.where(F.col(R.GRAPH) == 1).select("node", F.col("rank").alias("rank_after"))
    moved = b.join(a, "node").withColumn("gain", F.col("rank_after") - F.col("rank_before"))
    best = O.top_k(moved, 20, [F.desc("gain"), F.asc("node")])
    return best.select("position", "node", score("rank_before").alias("rank_before"),
                       score("rank_after").alias("rank_after"), score("gain").alias("gain"))


def incremental_rank_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Ranks of the current follow graph, started from the ranks of the graph before the events.

    Returns node, rank and the number of iterations that were needed.
    """
    before = EV.follows_before(follows(spark, tables), EVENT_MONTH_START)
    run = _rank(current_edges(spark, tables), initial_ranks=_final(_rank(before)))
    return _final(run).select("node", score("rank").alias("rank"), F.lit(run.last_iteration).cast("int").alias("iterations"))


def follow_history(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every follow as time spans, written as a table from which the graph of any past moment can be read."""
    o = _out(spark, out, "history")
    return publish(EV.follow_spans(follows(spark, tables), follow_events(spark, tables)), f"{o}/follow_history")


def rank_stability(spark: SparkSession, tables: str, refreshes: tuple[str, ...] = REFRESHES, ks: tuple[int, ...] = (10, 100)) -> DataFrame:
    """refreshed_at, k, overlap: how many of the top k nodes were among the top k of the refresh before.

    ``refreshes`` are UTC times in order.  Each ranks the follows that lasted then, whenever their events arrived.
    """
    S.checkpoint_root(spark)
    times = [F.to_timestamp(F.lit(f"{t}+00:00")) for t in refreshes]
    spans = EV.follow_spans(follows(spark, tables), follow_events(spark, tables))
    ranks = [OV.rank_overlapping(EV.follows_at(spans, times[i:i + OV.MOST]), [R.STANDALONE] * len(times[i:i + OV.MOST]))[0].withColumn(
        R.GRAPH, F.col(R.GRAPH) + i) for i in range(0, len(times), OV.MOST)]
    # A few rows for each refresh.
    best = O.top_k_per_group(reduce(DataFrame.unionByName, ranks), [R.GRAPH], max(ks), [F.desc("rank"), F.asc("node")]).checkpoint(eager=True)
    last = best.select((F.col(R.GRAPH) + 1).alias(R.GRAPH), "node", F.col("position").alias("before"))
    both = best.join(last, [R.GRAPH, "node"]).select(R.GRAPH, F.greatest("position", "before").alias("needs"))
    asked = spark.createDataFrame([(i, k) for i in range(1, len(times)) for k in ks], f"{R.GRAPH} int, k int")
    return asked.join(both, (asked[R.GRAPH] == both[R.GRAPH]) & (both["needs"] <= asked["k"]), "left").groupBy(
        F.element_at(F.array(*times), asked[R.GRAPH] + 1).alias("refreshed_at"), "k").agg(F.count("needs").alias("overlap"))


def rank_change_feed(spark: SparkSession, tables: str, out: str | None = None, publications: tuple[datetime, ...] = PUBLICATIONS) -> DataFrame:
    """The ranks that changed noticeably from day to day, for systems that hold a copy of all ranks.

    Called again with the same ``out``, it adds only the publications that are missing there.
    """
    S.checkpoint_root(spark)
    spans = EV.follow_spans(follows(spark, tables), follow_events(spark, tables)).checkpoint(eager=True)
    return CF.publish_rank_changes(spans, list(publications), _out(spark, out, "rank-changes"))


def network_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Every node's region: the core where rank circulates, the nodes leading in, those it leads out to, or other."""
    return RG.network_regions(parsed_edges(spark, tables))


def recommend_follows(spark: SparkSession, tables: str) -> DataFrame:
    """For every account, the ten best-ranked accounts that it doesn't follow but someone it follows does."""
    return P.recommend_follows(follow_edges(spark, tables)).withColumn("rank", score("rank"))


# ---- standing beyond the link score ---------------------------------------------------------

def rank_from_one_account(spark: SparkSession, tables: str, account: int | None = None) -> DataFrame:
    """The follow graph as one account sees it; without ``account`` as the one sees it that follows most others."""
    edges = follow_edges(spark, tables)
    if account is None:
        busiest = edges.distinct().groupBy("src").count().orderBy(F.desc("count"), "src").first()
        if busiest is None:
            return spark.createDataFrame([], "node long, score double")
        account = busiest["src"]
    return ST.scores_from(edges, account)


def hubs_and_authorities(spark: SparkSession, tables: str) -> DataFrame:
    """Every node of the edge list as an authority, followed by good hubs, and as a hub, following good authorities."""
    return ST.hubs_and_authorities(parsed_edges(spark, tables))


def account_triangles(spark: SparkSession, tables: str) -> DataFrame:
    """How closely knit each account's circle in the follows table is."""
    return ST.circles(follow_edges(spark, tables))


def core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """How deep in the densely linked core of the edge list each node sits."""
    return ST.core_numbers(parsed_edges(spark, tables))


def audience_within_steps(spark: SparkSession, tables: str) -> DataFrame:
    """How many nodes of the edge list each node's posts can reach if followers pass them on."""
    return ST.audiences(parsed_edges(spark, tables))


def similar_audiences(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of accounts followed by largely the same people."""
    return FO.similar_audiences(follow_edges(spark, tables))


def campaign_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Ten accounts that together reach most followers, picked one by one."""
    return FO.widest_reach(follow_edges(spark, tables))
