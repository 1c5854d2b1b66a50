"""Follow and unfollow events: validation, redelivery removal, and the current follow graph.

The follow graph changes through an at-least-once event stream.  These batch
operators turn a snapshot (``follows``) plus events into the graph as it stands:
per (src, dst) pair the latest action wins.  Each step is one keyed aggregation
(``max`` over an ordered struct), so no pair's history is ever collected in one
place and hot accounts are absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.plans import overlapping as OV

ACTIONS = ("follow", "unfollow")

REASON_NO_SRC = "missing src"
REASON_NO_DST = "missing dst"
REASON_NO_ACTION = "missing action"
REASON_BAD_ACTION = "unknown action"

_MIN_LONG = -(1 << 63)


def normalised_action(action: Column) -> Column:
    """Action trimmed and lower-cased ('Follow ' -> 'follow')."""
    return F.lower(F.trim(action))


def event_is_valid(src: Column, dst: Column, action: Column) -> Column:
    return (src.isNotNull() & dst.isNotNull() & action.isNotNull()
            & normalised_action(action).isin(*ACTIONS))


def invalid_reason(src: Column, dst: Column, action: Column) -> Column:
    """Label of the first problem that keeps an event from being applied, NULL if none."""
    return (F.when(src.isNull(), F.lit(REASON_NO_SRC))
            .when(dst.isNull(), F.lit(REASON_NO_DST))
            .when(action.isNull(), F.lit(REASON_NO_ACTION))
            .when(~normalised_action(action).isin(*ACTIONS), F.lit(REASON_BAD_ACTION)))


def first_delivery(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest ingest_ts, all columns unchanged."""
    cols = events.columns
    return (events.groupBy("event_id")
            .agg(F.min_by(F.struct(*cols), F.col("ingest_ts")).alias("_e"))
            .select("_e.*"))


def valid_actions(events: DataFrame) -> DataFrame:
    """src, dst, action ('follow'/'unfollow'), event_ts, event_id, client of applicable events, once each."""
    ev = first_delivery(events)
    return ev.where(event_is_valid(F.col("src"), F.col("dst"), F.col("action"))).select(
        "src", "dst", normalised_action(F.col("action")).alias("action"), "event_ts", "event_id", "client")


def _winner(actions: DataFrame) -> DataFrame:
    """Per pair, the action with the latest (ts, kind, event_id, origin); kind 1 = event beats 0 = snapshot."""
    order = F.struct(
        F.col("ts"), F.col("kind"), F.coalesce(F.col("event_id"), F.lit(_MIN_LONG)).alias("eid"),
        F.coalesce(F.col("origin"), F.lit("")).alias("o"), F.col("action"), F.col("origin").alias("origin"))
    return actions.groupBy("src", "dst").agg(F.max(order).alias("_w")).select(
        "src", "dst", F.col("_w.ts").alias("ts"), F.col("_w.action").alias("action"),
        F.col("_w.origin").alias("origin"))


def snapshot_actions(follows: DataFrame) -> DataFrame:
    """Each follows row with both endpoints as a follow action at created_at."""
    return follows.where("src is not null and dst is not null").select(
        "src", "dst", F.col("created_at").alias("ts"), F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("event_id"), F.lit("follow").alias("action"), "origin")


def event_actions(events: DataFrame) -> DataFrame:
    return valid_actions(events).select(
        "src", "dst", F.col("event_ts").alias("ts"), F.lit(1).alias("kind"), "event_id", "action",
        F.col("client").alias("origin"))


def current_follows(follows: DataFrame, events: DataFrame) -> DataFrame:
    """The follows table after applying the events: src, dst, followed_at, origin."""
    w = _winner(snapshot_actions(follows).unionByName(event_actions(events)))
    return w.where(F.col("action") == "follow").select("src", "dst", F.col("ts").alias("followed_at"), "origin")


def follow_state(events: DataFrame) -> DataFrame:
    """The follow relation from events alone: src, dst, since (time of the winning follow)."""
    w = _winner(event_actions(events))
    return w.where(F.col("action") == "follow").select("src", "dst", F.col("ts").alias("since"))


def follow_spans(follows: DataFrame, events: DataFrame) -> DataFrame:
    """The history of every follow: src, dst, followed_at, unfollowed_at (NULL while it lasts).

    Of several actions of a pair at one time one counts, as in :func:`current_follows`.  A follow
    opens a span unless one is open, the next unfollow closes it; other actions change nothing.
    Actions without a time have no place in the history and are left out.
    """
    actions = snapshot_actions(follows).unionByName(event_actions(events)).where("ts is not null")
    winner = F.max(F.struct("kind", "event_id", "action"))["action"].alias("action")
    in_time = Window.partitionBy("src", "dst").orderBy("ts")
    before = F.coalesce(F.lag("action").over(in_time), F.lit("unfollow"))
    changes = (actions.groupBy("src", "dst", "ts").agg(winner)
               .withColumn("before", before).where("action <> before"))
    return changes.withColumn("unfollowed_at", F.lead("ts").over(in_time)).where("action = 'follow'").select(
        "src", "dst", F.col("ts").alias("followed_at"), "unfollowed_at")


def follows_at(spans: DataFrame, times: list[Column]) -> DataFrame:
    """src, dst, copies, graphs: the follows that lasted at any of the times, each once, with the set of those times by number."""
    lasted = [(F.col("followed_at") < t) & (F.col("unfollowed_at").isNull() | (F.col("unfollowed_at") >= t)) for t in times]
    return spans.select("src", "dst", OV.graph_set(lasted).alias("graphs")).where("graphs <> 0").groupBy("src", "dst").agg(
        F.lit(1).cast("long").alias("copies"), F.bit_or("graphs").alias("graphs"))


def follows_before(follows: DataFrame, cutoff: str) -> DataFrame:
    """src, dst of follows rows with both endpoints made before ``cutoff`` (a UTC timestamp literal)."""
    return follows.where(
        (F.col("created_at") < F.to_timestamp(F.lit(f"{cutoff}+00:00"))) & F.col("src").isNotNull() & F.col("dst").isNotNull()
    ).select("src", "dst")
