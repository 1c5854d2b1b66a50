"""Physical-plan checks: what the optimizer must keep doing as the data grows."""

from pyspark.sql import functions as F

from linkrank.operators import ordering as O
from linkrank.plans import ranking as R

from graphs import edges_df


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_iteration_does_not_shuffle_edges_and_has_no_python(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        e = edges_df(spark, [(i, (i * 7) % 50) for i in range(200)])
        run = R.run_ranking(e, options=R.RankOptions(max_iter=1))
        w, hot = R._weighted_edges(run, 10_000, bucketed_min_edges=0)
        step = R._step(run, w, hot, run.ranks_at(0))
        p = step._jdf.queryExecution().sparkPlan().toString()
        executed = step._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in executed and "BatchEvalPython" not in executed
        # Exactly two shuffles: ranks to the edges' partitioning, and the grouped contributions.
        assert executed.count("Exchange hashpartitioning") == 2, executed
        assert "HashAggregate" in p
        R._drop_weights(run)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_top_k_is_a_take_ordered(spark):
    df = spark.range(1000).select(F.col("id").alias("node"), (F.col("id") % 17).cast("double").alias("rank"))
    assert "TakeOrderedAndProject" in plan(O.top_k(df, 10, [F.desc("rank"), F.asc("node")]))


def test_parsing_pushes_projection_into_scan(spark, data_dir):
    from linkrank.plans import jobs
    p = jobs.parsed_edges(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in p
    assert "Python" not in p


def test_small_rank_table_is_broadcast_with_one_shuffle(spark):
    e = edges_df(spark, [(i, (i * 7) % 50) for i in range(200)])
    run = R.run_ranking(e, options=R.RankOptions(max_iter=1))
    w, hot = R._weighted_edges(run, 10_000)
    prev = run.ranks_at(0)
    with R._iteration_conf(spark, run.partitions):
        step = R._step(run, w, hot, prev, prev_rows=prev.count())
        p = step._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in p
    assert p.count("Exchange hashpartitioning") == 1, p


def test_loop_restores_session_settings(spark):
    before = (spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions"))
    R.run_ranking(edges_df(spark, [(1, 2), (2, 1), (2, 3)]), options=R.RankOptions(max_iter=2))
    after = (spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions"))
    assert after == before
