"""The Spark ranking against a brute-force statement of the score, on generated graphs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators import graph as GO
from linkrank.plans import ranking as R

from graphs import edges_df
from brute_force_model import rank as brute_rank

graphs = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=0, max_size=40)
options = st.sampled_from([R.STANDALONE, R.MULTIGRAPH_BACKLINKS, R.MULTIGRAPH_PLAIN,
                           R.RankOptions(reset_prob=0.3, tol=1e-4, max_iter=7, backlinks=False)])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=graphs, opts=options)
def test_matches_brute_force(spark, pairs, opts):
    run = R.run_ranking(edges_df(spark, pairs), options=opts)
    got = {r["node"]: r["rank"] for r in run.final_ranks().collect()}
    want, iters, _ = brute_rank(pairs, opts.dedupe, opts.backlinks, opts.reset_prob, opts.tol, opts.max_iter)
    assert got == pytest.approx(want, rel=1e-9, abs=1e-12)
    assert run.last_iteration == iters
    assert all(v >= opts.reset_prob - 1e-12 for v in got.values())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=graphs)
def test_backlinks_leave_no_sink_and_weights_sum_to_one(spark, pairs):
    g = GO.add_backlinks(GO.dedupe_edges(edges_df(spark, pairs)))
    assert GO.sinks(g).count() == 0
    sums = GO.edge_weights(g).groupBy("src").sum("weight").collect()
    assert all(abs(r[1] - 1.0) < 1e-12 for r in sums)


def test_relabelling_and_order_do_not_change_ranks(spark):
    pairs = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4), (6, 4), (4, 4)]
    base = {r["node"]: r["rank"] for r in R.run_ranking(edges_df(spark, pairs)).final_ranks().collect()}
    relabel = {n: 10_000_000_000 - 7 * n for n in range(10)}
    moved = [(relabel[a], relabel[b]) for a, b in reversed(pairs)]
    got = {r["node"]: r["rank"] for r in R.run_ranking(edges_df(spark, moved).repartition(3)).final_ranks().collect()}
    assert got == pytest.approx({relabel[n]: v for n, v in base.items()})


def test_hot_sources_split_over_salts_give_the_same_ranks(spark):
    # A popular sink: after backlinks it has a large out-degree and is spread over salts.
    pairs = [(i, 0) for i in range(1, 400)] + [(i, i + 1) for i in range(1, 399)]
    e = edges_df(spark, pairs)
    plain = {r["node"]: r["rank"] for r in R.run_ranking(e).final_ranks().collect()}
    split = R.run_ranking(e, split_rows=16, bucketed_min_edges=0)
    assert split.max_out_degree > 16
    got = {r["node"]: r["rank"] for r in split.final_ranks().collect()}
    assert got == pytest.approx(plain, rel=1e-12)


def test_fixed_iterations_ignore_the_stop_test(spark):
    pairs = [(1, 2), (2, 1)]
    run = R.run_ranking(edges_df(spark, pairs), options=R.RankOptions(tol=None, max_iter=10))
    assert run.last_iteration == 10


def test_warm_start_uses_previous_ranks(spark):
    pairs = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]
    e = edges_df(spark, pairs)
    cold = R.run_ranking(e)
    warm = R.run_ranking(e, initial_ranks=cold.final_ranks().select("node", "rank"))
    assert warm.last_iteration < cold.last_iteration
    want, iters, _ = brute_rank(pairs, initial={r["node"]: r["rank"] for r in cold.final_ranks().collect()})
    got = {r["node"]: r["rank"] for r in warm.final_ranks().collect()}
    assert got == pytest.approx(want) and warm.last_iteration == iters


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_equals_plain_join(spark, how):
    from linkrank.operators.joins import skew_safe_join
    big = spark.createDataFrame([(i % 3 if i % 2 else 0, i) for i in range(200)], "k long, v long")
    small = spark.createDataFrame([(0, "zero"), (1, "one"), (7, "seven")], "k long, name string")
    hot = spark.createDataFrame([(0,)], "k long")
    got = sorted(map(tuple, skew_safe_join(big, small, ["k"], how, hot).collect()), key=str)
    want = sorted(map(tuple, big.join(small, ["k"], how).collect()), key=str)
    assert got == want
