"""Jobs compared with their DuckDB statements on the small tables and on the odd-rows copy."""

import os

import duckdb
import pytest

from linkrank.plans import jobs
from linkrank.plans import jobs_sql as sql

CASES = [
    (jobs.parse_edges, sql.PARSED_EDGES),
    (jobs.dedupe_edges, sql.DISTINCT_EDGES),
    (jobs.sinks, sql.SINK_NODES),
    (jobs.one_sided_nodes, sql.ONE_SIDED_NODES),
    (jobs.add_backlinks, sql.EDGES_WITH_BACKLINKS),
    (jobs.edge_weights, sql.REPAIRED_EDGE_WEIGHTS),
    (jobs.rank_delta, sql.FIRST_RANK_DELTA),
    (jobs.graph_stats, sql.GRAPH_STATS),
    (jobs.graph_stats_per_file, sql.GRAPH_STATS_PER_FILE),
    (jobs.out_degree_distribution, sql.OUT_DEGREE_DISTRIBUTION),
    (jobs.duplicate_edges_report, sql.REPEATED_EDGES),
    (jobs.backlink_hubs, sql.BACKLINK_HUBS),
    (jobs.read_edge_list_any_dialect, sql.ANY_DIALECT_EDGES),
    (jobs.dangling_account_references, sql.DANGLING_ACCOUNT_REFERENCES),
    (jobs.top_followed_accounts, sql.TOP_FOLLOWED_ACCOUNTS),
    (jobs.merge_events_into_follows, sql.CURRENT_FOLLOWS),
    (jobs.top_ranked, sql.STANDALONE_TOP_TEN),
    (jobs.sort_ranks, sql.STANDALONE_SORTED_RANKS),
    (jobs.convergence_report, sql.STANDALONE_CONVERGENCE),
    (jobs.rank_deciles, sql.STANDALONE_DECILES),
    (jobs.compare_backlinks, sql.COMPARE_BACKLINKS),
    (jobs.rank_fixed_iterations, sql.FIXED_TEN_ITERATIONS),
    (jobs.top_ranked_accounts, sql.FOLLOWS_TOP_TEN_WITH_PROFILES),
    (jobs.rank_active_accounts_only, sql.ACTIVE_ACCOUNTS_TOP_TEN),
    (jobs.rank_current_follow_graph, sql.CURRENT_GRAPH_TOP_TEN),
    (jobs.top_ranked_per_file, sql.PER_FILE_TOP_TEN),
    (jobs.validate_edge_lines, sql.REJECTED_LINES),
]
ODD_CASES = [c for c in CASES if c[0] in (jobs.parse_edges, jobs.graph_stats, jobs.graph_stats_per_file,
                                          jobs.read_edge_list_any_dialect, jobs.merge_events_into_follows,
                                          jobs.dangling_account_references, jobs.top_ranked)]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("edge_lines", "follows", "follow_events", "accounts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, data_dir, job, query):
    folder = f"{data_dir}/sf0.001"
    assert _rows(job(spark, folder).collect()) == _rows(_duck(folder).execute(query).fetchall())


@pytest.mark.parametrize("job,query", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_rows(spark, data_dir, job, query):
    folder = os.path.join(data_dir, "odd")
    assert _rows(job(spark, folder).collect()) == _rows(_duck(folder).execute(query).fetchall())


def test_strict_loader_fails_on_the_tables(spark, data_dir):
    from linkrank.sources.edge_lines import InvalidEdgeLine
    with pytest.raises(InvalidEdgeLine):
        jobs.load_edge_list_strict(spark, f"{data_dir}/sf0.001")


def test_approximations_stay_within_their_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = _duck(folder)
    est = jobs.approx_node_count(spark, folder).first()
    n_nodes = con.execute(f"SELECT count(*) FROM ({sql.ALL_NODES})").fetchone()[0]
    n_edges = con.execute(f"SELECT count(*) FROM ({sql.DISTINCT_EDGES})").fetchone()[0]
    assert abs(est["nodes_estimate"] - n_nodes) <= 0.02 * n_nodes
    assert abs(est["edges_estimate"] - n_edges) <= 0.02 * n_edges
    exact = dict(con.execute(f"SELECT node, in_edges FROM ({sql.IN_DEGREE_COUNTS})").fetchall())
    total = sum(exact.values())
    top = {r["node"]: r["in_edges_estimate"] for r in jobs.approx_top_followed(spark, folder).collect()}
    heavy = [n for n, c in exact.items() if c > 0.01 * total]
    if len(heavy) <= 10:
        assert all(n in top for n in heavy)
    else:
        # More heavy nodes than rows: the rows must be the heaviest ones.
        assert min(top.values()) >= sorted(exact.values(), reverse=True)[9]
    assert len(top) == 10
    assert all(abs(v - exact[n]) <= 0.01 * exact[n] for n, v in top.items())
    assert all(exact[n] >= 0.001 * total for n in top)
    ranks = sorted(r[1] for r in con.execute(sql.STANDALONE_RANKS).fetchall())
    for r in jobs.approx_rank_deciles(spark, folder).collect():
        pos = [i + 1 for i, v in enumerate(ranks) if abs(v - r["rank"]) < 1e-6]
        assert any(abs(p - r["quantile"] * len(ranks)) <= 0.01 * len(ranks) + 1 for p in pos)


def test_requested_rankings_follow_each_request(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    con = _duck(folder)
    con.execute(f"CREATE VIEW rank_runs AS SELECT * FROM '{folder}/rank_runs.parquet'")
    got = {}
    for r in jobs.run_requested_rankings(spark, folder, out=scratch).collect():
        got.setdefault(r["run_id"], []).append((r["position"], r["node"], round(r["rank"], 6)))
    runs = con.execute("SELECT run_id, source, dedupe, backlinks, reset_prob, tol, max_iter, k FROM rank_runs").fetchall()
    for run_id, source, dedupe, backlinks, reset, tol, max_iter, k in runs:
        head = sql._EDGE_LINES if source == "edge_lines" else sql._FOLLOW_EDGES
        query = (f"WITH RECURSIVE {head}, {sql._ranking(dedupe, backlinks, tol, max_iter, reset)} "
                 f"SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER), node, "
                 f"round(rank + 1e-9, 6) FROM final ORDER BY rank DESC, node LIMIT {k}")
        want = [tuple(x) for x in con.execute(query).fetchall()]
        assert sorted(got.get(run_id, [])) == sorted(want), run_id
    outcomes = spark.read.parquet(f"{scratch}/outcomes").collect()
    assert {r["run_id"] for r in outcomes} == {r[0] for r in runs}
