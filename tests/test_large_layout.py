"""What a ranking does at sizes that a test can't hold: the layout of its edges, forced on small graphs."""

import pytest

from graphs import edges_df
from linkrank.operators import graph as GO
from linkrank.plans import ranking as R
from linkrank.plans import jobs
from linkrank.sources import edge_lines as SRC

EDGES = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]


def ranks(run):
    return {r["node"]: r["rank"] for r in run.final_ranks().collect()}


def test_bucketed_edges_survive_a_stop_and_a_second_call(spark, scratch):
    edges, state = edges_df(spark, EDGES), f"{scratch}/state"
    want = ranks(R.run_ranking(edges))
    with pytest.raises(R.StoppedEarly):
        R.run_ranking(edges, state_dir=state, stop_after=4, bucketed_min_edges=0)
    for _ in range(2):
        assert ranks(R.run_ranking(edges, state_dir=state, bucketed_min_edges=0)) == pytest.approx(want, rel=1e-12)


def test_iterations_do_not_sort_the_edges(spark, monkeypatch):
    plans, step = [], R._step

    def kept(*args):
        new = step(*args)
        plans.append(new._jdf.queryExecution().executedPlan().toString())
        return new

    monkeypatch.setattr(R, "_step", kept)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ranks were too many to broadcast
    try:
        R.run_ranking(edges_df(spark, EDGES), options=R.RankOptions(max_iter=2), bucketed_min_edges=0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 2
    for plan in plans:
        assert "SortMergeJoin" in plan and plan.count("Sort [") <= 1  # the ranks alone


def test_a_state_folder_keeps_to_its_options(spark, scratch):
    edges, state = edges_df(spark, EDGES), f"{scratch}/state"
    R.run_ranking(edges, state_dir=state)
    with pytest.raises(R.StateMismatch):
        R.run_ranking(edges, options=R.with_options(R.STANDALONE, reset_prob=0.5), state_dir=state)


def test_partitions_stay_within_the_limit_of_buckets(spark):
    assert R._default_partitions(spark, 4 * 10**12) == 100_000


def test_a_node_with_a_third_of_the_edges_is_joined_apart(spark):
    edges = edges_df(spark, [(i, 0) for i in range(1, 400)] + [(i, i + 1) for i in range(1, 800)])
    back = {(r["src"], r["dst"]) for r in GO.backlinks(edges).collect()}
    assert back == {(0, i) for i in range(1, 400)} | {(800, 799)}
    plan = GO.backlinks(edges)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    weights = {r["src"]: r["weight"] for r in GO.edge_weights(edges).collect()}
    assert weights[1] == 0.5 and weights[799] == 1.0


def test_text_files_are_ranked_and_bad_lines_located(spark, scratch):
    with open(f"{scratch}/a.txt", "w", newline="") as f:
        f.write("1 2\nno edge\n2 1\r\n3 1 17\n")
    top = jobs.rank_text_files(spark, f"{scratch}/a.txt", out=f"{scratch}/out").collect()
    assert [r["node"] for r in top] == [1, 2]
    bad = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [(r["line_no"], r["value"]) for r in bad] == [(2, "no edge")]
    with pytest.raises(SRC.InvalidEdgeLine, match="line 2 of"):
        jobs.rank_text_files(spark, f"{scratch}/a.txt", strict=True)
