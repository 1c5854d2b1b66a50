import pytest
from pyspark.sql import functions as F

from linkrank.operators import ordering as O
from linkrank.plans import ranking as R

from graphs import edges_df

F1 = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]


def test_stopped_run_resumes_to_the_same_ranks(spark, scratch):
    e = edges_df(spark, F1)
    whole = R.run_ranking(e)
    want = {r["node"]: r["rank"] for r in whole.final_ranks().collect()}
    state = f"{scratch}/state"
    with pytest.raises(R.StoppedEarly):
        R.run_ranking(e, state_dir=state, stop_after=4)
    with pytest.raises(R.StoppedEarly):
        R.run_ranking(e, state_dir=state, stop_after=9)
    resumed = R.run_ranking(e, state_dir=state)
    assert resumed.last_iteration == whole.last_iteration == 21
    assert {r["node"]: r["rank"] for r in resumed.final_ranks().collect()} == pytest.approx(want, rel=1e-12)
    assert resumed.trace().select("iteration").distinct().count() == 22


def test_partly_written_iteration_is_ignored(spark, scratch):
    e = edges_df(spark, F1)
    state = f"{scratch}/state"
    with pytest.raises(R.StoppedEarly):
        R.run_ranking(e, state_dir=state, stop_after=3)
    # Ranks of iteration 4 written without their status: an interrupted iteration.
    spark.read.parquet(f"{state}/ranks/iteration=3").write.parquet(f"{state}/ranks/iteration=4")
    resumed = R.run_ranking(e, state_dir=state)
    want = {r["node"]: r["rank"] for r in R.run_ranking(e).final_ranks().collect()}
    assert {r["node"]: r["rank"] for r in resumed.final_ranks().collect()} == pytest.approx(want, rel=1e-12)


def test_positions_cover_one_to_n_in_order(spark):
    rows = [(i, float((i * 37) % 11)) for i in range(500)]
    df = spark.createDataFrame(rows, "node long, rank double")
    got = O.with_positions(df, [F.desc("rank"), F.asc("node")], partitions=7).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r["node"], r["position"]) for r in sorted(got, key=lambda r: r["position"])] == [
        (n, i + 1) for i, (n, _) in enumerate(want)]


def test_exact_quantiles_and_top_k(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 24)], "node long, rank double")
    q = {round(r["quantile"], 1): r["rank"] for r in O.exact_quantiles(df, "rank").collect()}
    assert q[0.1] == 3.0 and q[0.3] == 7.0 and q[1.0] == 23.0
    top = O.top_k(df, 5, [F.desc("rank"), F.asc("node")]).collect()
    assert [(r["position"], r["node"]) for r in top] == [(1, 23), (2, 22), (3, 21), (4, 20), (5, 19)]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(g, i, float(i % 5)) for g in "ab" for i in range(20)], "graph string, node long, rank double")
    got = O.top_k_per_group(df, ["graph"], 3, [F.desc("rank"), F.asc("node")]).collect()
    assert sorted((r["graph"], r["position"], r["node"]) for r in got) == [
        ("a", 1, 4), ("a", 2, 9), ("a", 3, 14), ("b", 1, 4), ("b", 2, 9), ("b", 3, 14)]
