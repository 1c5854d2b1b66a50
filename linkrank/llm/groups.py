"""Working on large groups without gathering one in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written to the session's shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_within(df: DataFrame, key: str, order: list[str], position: str) -> DataFrame:
    """Adds each row's position within its key: 0, 1, 2 ... without gaps.

    A key's rows are dealt to as many parts as the session has shuffle partitions, numbered
    within their part, and moved up by the sizes of the key's earlier parts; so a key that holds
    most of the rows is still numbered by many tasks.  Rows that are equal in ``order`` are
    numbered in any order.  ``df`` is read twice: save it first if it is costly.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    one = Window.partitionBy(key, "_part").orderBy(*order)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select(key, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    return (dealt.withColumn("_at", F.row_number().over(one) - 1).join(before, [key, "_part"])
            .withColumn(position, (F.col("_at") + F.col("_before")).cast("long"))
            .drop("_part", "_at", "_before"))


def pair_cells(rows: DataFrame, key: str, member: str, n_rows: int, cell_rows: int = 100_000,
               most_large: int = 50_000) -> DataFrame:
    """Deals the rows of each key into cells so that every two rows of a key share a cell.

    A key of up to ``cell_rows`` rows is one cell.  A larger one is cut into chunks by a hash of
    ``member``, and there is a cell for every two chunks, so no task gets the whole key.  Two
    rows of one chunk count as meeting in the cell of that chunk alone (``lo`` = ``hi``); in
    other cells only rows of different chunks do.  Adds ``lo``, ``hi`` (the cell) and ``chunk``.

    The list of larger keys is broadcast; ``cell_rows`` rises with ``n_rows``, the number of
    rows, so that there are at most ``most_large`` of them.
    """
    cell_rows = max(cell_rows, -(-n_rows // most_large))
    large = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > cell_rows)
             .select(key, F.ceil(F.col("_n") / cell_rows).cast("int").alias("_chunks")))
    with_chunk = (rows.join(F.broadcast(large), key, "left")
                  .withColumn("_chunks", F.coalesce("_chunks", F.lit(1)))
                  .withColumn("chunk", F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int")))
    return (with_chunk.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
            .withColumn("lo", F.least("_other", "chunk")).withColumn("hi", F.greatest("_other", "chunk"))
            .drop("_other", "_chunks"))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cuts sorted batches so that no group of equal ``keys`` is divided between two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = np.ones(len(batch), bool)
        for k in keys:
            last &= (batch[k] == batch[k].iloc[-1]).to_numpy()
        cut = int(np.argmax(last))  # the last group begins here
        if cut == 0 and held and all(held[-1][k].iloc[-1] == batch[k].iloc[0] for k in keys):
            held.append(batch)
            continue
        done = [*held, batch.iloc[:cut]]
        if sum(map(len, done)):
            yield pd.concat(done, ignore_index=True)
        held = [batch.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of a[i] and b[i] for every i; ``parent`` holds each member's smallest member."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(above := parent[parent], parent):
            parent[:] = above
