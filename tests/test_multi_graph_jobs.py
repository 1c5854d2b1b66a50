"""Jobs that rank several graphs at once, each checked against its own single-graph SQL ranking."""

import duckdb
import pytest

from linkrank.plans import jobs
from linkrank.plans import jobs_sql as sql


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("edge_lines", "follows", "follow_events", "accounts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _ranks(con, head, **opts):
    q = f"WITH RECURSIVE {head}, {sql._ranking(**opts)} SELECT node, round(rank + 1e-9, 6) FROM final"
    return dict(con.execute(q).fetchall())


def _iterations(con, head, **opts):
    q = f"WITH RECURSIVE {head}, {sql._ranking(**opts)} SELECT max(iteration) FROM r"
    return con.execute(q).fetchone()[0]


STANDALONE = dict(dedupe=True, backlinks=True, tol=0.001, max_iter=25)


def test_each_file_is_ranked_as_its_own_graph(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = _duck(folder)
    got = {}
    for r in jobs.top_ranked_per_file(spark, folder).collect():
        got.setdefault(r["file_name"], []).append((r["position"], r["node"], r["rank"]))
    files = [f for (f,) in con.execute("SELECT DISTINCT file_name FROM edge_lines").fetchall()]
    for f in files:
        head = sql._EDGE_LINES.replace("FROM edge_lines)", f"FROM edge_lines WHERE file_name = '{f}')")
        ranks = _ranks(con, head, **STANDALONE)
        want = sorted(ranks.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [(n, v) for _, n, v in sorted(got.get(f, []))] == want, f


def test_rank_mass_check_matches_three_rankings(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = _duck(folder)
    settings = {"standalone": STANDALONE,
                "job_backlinks": dict(dedupe=False, backlinks=True, tol=30.0, max_iter=25),
                "job_plain": dict(dedupe=False, backlinks=False, tol=30.0, max_iter=25)}
    n_nodes = con.execute(f"SELECT count(*) FROM ({sql.ALL_NODES})").fetchone()[0]
    rows = {r["profile"]: r for r in jobs.rank_mass_check(spark, folder).collect()}
    for name, opts in settings.items():
        exact = dict(con.execute(
            f"WITH RECURSIVE {sql._EDGE_LINES}, {sql._ranking(**opts)} SELECT node, rank FROM final").fetchall())
        r = rows[name]
        assert r["n_nodes"] == n_nodes and r["n_ranked"] == len(exact)
        assert r["rank_sum"] == pytest.approx(sum(exact.values()), abs=1e-5)
        assert r["iterations"] == _iterations(con, sql._EDGE_LINES, **opts)


def test_compare_dedupe_matches_two_rankings(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = _duck(folder)
    a = _ranks(con, sql._EDGE_LINES, **STANDALONE)
    b = _ranks(con, sql._EDGE_LINES, **dict(STANDALONE, dedupe=False))
    got = {r["node"]: (r["rank_distinct"], r["rank_repeats"]) for r in jobs.compare_dedupe(spark, folder).collect()}
    assert got == {n: (a.get(n), b.get(n)) for n in set(a) | set(b)}


def test_rank_movers_matches_before_and_after(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = _duck(folder)
    before_head = ("edges AS (SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL "
                   "AND created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00')")
    after_head = sql._CURRENT_FOLLOWS + ", edges AS (SELECT src, dst FROM current)"
    q = f"WITH RECURSIVE {before_head}, {sql._ranking(**STANDALONE)} SELECT node, rank FROM final"
    before = dict(con.execute(q).fetchall())
    q = f"WITH RECURSIVE {after_head}, {sql._ranking(**STANDALONE)} SELECT node, rank FROM final"
    after = dict(con.execute(q).fetchall())
    gains = sorted(((after[n] - before[n], n) for n in set(before) & set(after)), key=lambda g: (-g[0], g[1]))[:20]
    got = jobs.rank_movers(spark, folder).collect()
    assert [r["node"] for r in sorted(got, key=lambda r: r["position"])] == [n for _, n in gains]
    assert all(r["gain"] == pytest.approx(after[r["node"]] - before[r["node"]], abs=2e-6) for r in got)


def test_sampling_everything_gives_the_full_ranking(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    full = [tuple(r) for r in jobs.top_ranked(spark, folder).collect()]
    assert [tuple(r) for r in jobs.sampled_top_ranked(spark, folder, fraction=1.0).collect()] == full
    half = jobs.sampled_top_ranked(spark, folder).collect()
    assert len(half) == 10 and [r["position"] for r in half] == list(range(1, 11))
