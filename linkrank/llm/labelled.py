"""Labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of every labelled id: 0 or 1, the higher one where an id is labelled twice."""
    return (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
            .where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label")))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """At most ``per_class`` rows ``doc_id, label, text`` of each label, and how many rows each stands for.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id`` and a column ``label`` of 0 and 1.
    Rows are chosen by a hash of their id, so a run repeated gives the same ones.  Rows without id,
    label or text are left out, and of an id that is labelled twice the higher label counts.
    """
    known = known_labels(labels, label)
    n = dict(known.groupBy("label").count().collect())
    some = None
    for value in n:
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        some = part if some is None else some.unionByName(part)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    if some is None:
        return texts.select("doc_id", F.lit(0).alias("label"), "text").limit(0), {}
    return texts.join(F.broadcast(some), "doc_id").select("doc_id", "label", "text"), {v: max(1.0, c / per_class) for v, c in n.items()}
