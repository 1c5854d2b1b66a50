"""Small graphs with hand-derived expectations for every quirk of the link score."""

import pytest

from linkrank.plans import ranking as R

from graphs import edges_df

F1 = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]


def final(spark, pairs, options, **kw):
    run = R.run_ranking(edges_df(spark, pairs), options=options, **kw)
    return run, {r["node"]: r["rank"] for r in run.final_ranks().collect()}


@pytest.mark.parametrize("profile,iterations,expected", [
    ("standalone", 21, {1: 0.770292544, 2: 0.916007184, 3: 0.916007184, 4: 1.549287223, 5: 0.848405866}),
    ("job_backlinks", 1, {1: 0.858333333, 2: 0.858333333, 3: 0.858333333, 4: 1.708333333, 5: 0.716666667}),
    ("job_plain", 1, {1: 0.858333333, 2: 0.575, 3: 0.575, 4: 1.708333333, 5: 0.433333333}),
])
def test_sample_graph(spark, profile, iterations, expected):
    run, got = final(spark, F1, R.PROFILES[profile])
    assert run.last_iteration == iterations
    assert got == pytest.approx(expected, abs=1e-8)


def test_repeats_change_weights_only_without_dedupe(spark):
    pairs = [(1, 2), (1, 2), (1, 3), (2, 1)]
    _, a = final(spark, pairs, R.RankOptions(max_iter=1))
    _, b = final(spark, pairs, R.RankOptions(dedupe=False, max_iter=1))
    assert a == pytest.approx({1: 1.85, 2: 0.575, 3: 0.575})
    assert b == pytest.approx({1: 1.85, 2: 0.716666667, 3: 0.433333333})


def test_cascading_drop_out_runs_to_the_cap(spark):
    run, got = final(spark, [(1, 2), (2, 3), (3, 4), (4, 3)], R.STANDALONE)
    assert run.last_iteration == 25
    assert got == pytest.approx({3: 1.017197810, 4: 1.020232717}, abs=1e-8)
    conv = {r["iteration"]: r for r in run.convergence().collect()}
    assert conv[1]["n_ranked"] == 4 and conv[2]["n_ranked"] == 3 and conv[3]["n_ranked"] == 2


def test_premature_stop_and_no_shared_node(spark):
    run, got = final(spark, [(1, 2), (2, 3)], R.RankOptions(backlinks=False))
    assert run.last_iteration == 1 and got == {2: 1.0, 3: 1.0}
    run, got = final(spark, [(1, 2)], R.MULTIGRAPH_PLAIN)
    assert run.last_iteration == 1 and got == {2: 1.0}
    assert [r["max_delta"] for r in run.convergence().collect()] == [None]


def test_empty_graph_gives_no_rows(spark):
    run, got = final(spark, [], R.STANDALONE)
    assert got == {}


def test_self_loops_are_ordinary_edges(spark):
    run, got = final(spark, [(1, 1), (1, 2), (3, 3)], R.STANDALONE)
    assert run.last_iteration == 9
    assert got == pytest.approx({1: 1.298380533, 2: 0.701619467, 3: 1.0}, abs=1e-8)


def test_star_with_job_threshold(spark):
    run, got = final(spark, [(i, 0) for i in range(1, 101)], R.MULTIGRAPH_BACKLINKS)
    assert run.last_iteration == 8
    assert got[0] == pytest.approx(34.091849902, abs=1e-8)
    assert got[1] == pytest.approx(0.669081501, abs=1e-8)


def test_multi_graph_run_matches_separate_runs(spark):
    from pyspark.sql import functions as F
    e = edges_df(spark, F1)
    both = e.withColumn("graph", F.lit("a")).unionByName(e.withColumn("graph", F.lit("b")))
    graphs = spark.createDataFrame(
        [("a", True, True, 0.15, 0.001, 25), ("b", False, False, 0.15, 30.0, 25)],
        "graph string, dedupe boolean, backlinks boolean, reset_prob double, tol double, max_iter int")
    run = R.run_ranking(both, graphs)
    got = {(r["graph"], r["node"]): r["rank"] for r in run.final_ranks().collect()}
    _, a = final(spark, F1, R.STANDALONE)
    _, b = final(spark, F1, R.MULTIGRAPH_PLAIN)
    assert got == pytest.approx({**{("a", n): v for n, v in a.items()}, **{("b", n): v for n, v in b.items()}})
