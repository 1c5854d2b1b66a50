"""History, stability and recommendations of small follow graphs made up for the tests, against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from linkrank.plans import events as EV
from linkrank.plans import jobs

EVENTS = "event_id long, event_ts timestamp, ingest_ts timestamp, src long, dst long, action string, client string"
FOLLOWS = "src long, dst long, created_at timestamp, origin string"


def _time(hours):
    return dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def _made_up(seed, accounts=12):
    draw = random.Random(seed)
    node = lambda: draw.choice([None, *range(accounts)] if draw.random() < 0.1 else range(accounts))
    follows = [(node(), node(), _time(draw.randrange(-50, 300)), "import") for _ in range(80)]
    events = [(i, _time(draw.randrange(0, 700)), None, node(), node(), draw.choice(["follow", " Follow", "unfollow", "UNFOLLOW ", "block", None]), "app")
              for i in range(300)]
    events = [(i, t, t + dt.timedelta(hours=draw.randrange(90)), *rest) for i, t, _, *rest in events]
    again = [(i, t, got + dt.timedelta(hours=1), *rest) for i, t, got, *rest in draw.sample(events, 60)]
    return follows, events + again


def _spans(follows, events):
    actions = defaultdict(dict)
    for s, d, t, _ in follows:
        if s is not None and d is not None:
            actions[s, d].setdefault(t, []).append((0, -1, "follow"))
    for i, t, _, s, d, action, _ in events:
        if s is not None and d is not None and (action or "").strip().lower() in ("follow", "unfollow"):
            actions[s, d].setdefault(t, []).append((1, i, action.strip().lower()))
    spans = []
    for pair, at in actions.items():
        opened = None
        for t in sorted(at):
            action = max(at[t])[2]
            if action == "follow" and opened is None:
                opened = t
            elif action == "unfollow" and opened is not None:
                spans.append((*pair, opened, t))
                opened = None
        if opened is not None:
            spans.append((*pair, opened, None))
    return spans


def _write(spark, folder, follows, events):
    spark.createDataFrame(follows, FOLLOWS).write.parquet(f"{folder}/follows.parquet")
    spark.createDataFrame(events, EVENTS).coalesce(1).write.parquet(f"{folder}/follow_events.parquet")


def _utc(t):
    return t and t.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("seed", [1, 2])
def test_history_holds_every_span(spark, seed):
    follows, events = _made_up(seed)
    got = EV.follow_spans(spark.createDataFrame(follows, FOLLOWS), spark.createDataFrame(events, EVENTS)).collect()
    assert sorted((r[0], r[1], _utc(r[2]), str(_utc(r[3]))) for r in got) == sorted((s, d, a, str(b)) for s, d, a, b in _spans(follows, events))


def test_a_request_that_fails_leaves_the_others(spark, scratch, monkeypatch):
    follows, events = _made_up(6)
    _write(spark, scratch, follows, events)
    spark.createDataFrame([("f", 1, "1 2"), ("f", 2, "2 3")], "file_name string, line_no long, value string").write.parquet(f"{scratch}/edge_lines.parquet")
    spark.createDataFrame([(1, "follows", True, True, 0.15, 0.001, 25, 3), (2, "follows", True, True, 0.15, 0.001, 25, 5000),
                           (3, "follows", True, True, 0.5, 0.001, 25, 3), (4, "nowhere", True, True, 0.15, 0.001, 25, 3),
                           (5, "edge_lines", True, True, 0.15, 0.001, 25, 3)],
                          "run_id long, source string, dedupe boolean, backlinks boolean, reset_prob double, tol double, max_iter int, k int"
                          ).write.parquet(f"{scratch}/rank_runs.parquet")
    rank = jobs.R.run_ranking

    def failing(edges, graphs=None, **more):
        if graphs is not None and graphs.where("reset_prob = 0.5").count():
            raise RuntimeError("made up for this test")
        return rank(edges, graphs, **more)

    monkeypatch.setattr(jobs.R, "run_ranking", failing)
    got = defaultdict(list)
    for r in jobs.run_requested_rankings(spark, scratch, out=f"{scratch}/out").orderBy("run_id", "position").collect():
        got[r["run_id"]].append(r["node"])
    assert set(got) == {1, 2, 5} and got[1] == got[2][:3] and len(got[2]) > 3
    outcomes = {r["run_id"]: r["outcome"].split(":")[0] for r in spark.read.parquet(f"{scratch}/out/outcomes").collect()}
    assert outcomes == {1: "ranked", 2: "ranked", 3: "failed", 4: "skipped", 5: "ranked"}
