"""Graphs ranked together against each ranked alone."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from linkrank.plans import events as EV
from linkrank.plans import ranking as R


def _edges(seed):
    draw = random.Random(seed)
    return [(draw.randrange(40), min(int(draw.paretovariate(0.7)), 60)) for _ in range(200)]


def _alone(edges, options):
    run = R.run_ranking(edges, options=options)
    return {r["node"]: r["rank"] for r in run.final_ranks().collect()}, run.last_iteration


def test_a_follow_that_lasts_is_one_edge_of_all_refreshes(spark):
    day = lambda n: datetime(2026, 6, n, tzinfo=timezone.utc)
    spans = spark.createDataFrame([(1, 2, day(1), None), (2, 3, day(4), day(10)), (2, 3, day(20), None), (4, 5, day(25), None)],
                                  "src long, dst long, followed_at timestamp, unfollowed_at timestamp")
    rows = EV.follows_at(spans, [F.lit(day(n)) for n in (3, 8, 15, 22)]).collect()
    assert sorted((r["src"], r["dst"], r["graphs"]) for r in rows) == [(1, 2, 0b1111), (2, 3, 0b1010)]
