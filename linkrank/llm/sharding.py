"""Cutting a corpus into shards of nearly equal size, equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.groups import number_within, saved


def _cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """How many groups the first 1, 2 ... shards hold when each is filled up to ``capacity``."""
    cuts, full = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, full + capacity, side="right"))
        cuts.append(at)
        full = int(ends[at - 1]) if at else 0
    return cuts if cuts[-1] == len(ends) else None


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cuts an ordered row of groups into ``shards`` runs whose largest total is as small as can be.

    A binary search finds the smallest capacity at which filling the shards in order, each as
    far as it goes, uses up the groups.  Within that capacity each cut is then made as near to an
    even share of what is left as it can be.  Returns the end of each run.
    """
    sizes = np.asarray(sizes, np.int64)
    if not len(sizes):
        return [0] * shards
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _cuts(ends, middle, shards):
            high = middle
        else:
            low = middle + 1
    # Where each run must end at the earliest, so that the rest still fits into the others.
    from_right = _cuts(np.cumsum(sizes[::-1]), low, shards)
    earliest = [len(sizes) - at for at in from_right[-2::-1]] + [len(sizes)]
    middles, done, cuts = ends - sizes / 2, 0, []
    for i in range(shards):
        even = int(np.searchsorted(middles, done + (ends[-1] - done) / (shards - i)))
        latest = int(np.searchsorted(ends, done + low, side="right"))
        cuts.append(min(max(even, earliest[i]), latest))
        done = int(ends[cuts[-1] - 1]) if cuts[-1] else 0
    return cuts


def shard_rows(rows: DataFrame, group: str, size: str, order: list[str], shards: int = 8,
               buckets: int = 1 << 16) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (0, 1, 2 ... within the shard).

    Rows that are equal in ``group`` (a hash, not null) stay together, and the shards' totals of
    ``size`` are as equal as contiguous cuts allow.  The atoms that are put in order and cut are
    ``buckets`` ranges of the group's hash, each with all rows of its groups: so the driver
    gets at most that many totals, whatever the number of rows, and a shard is off by
    a bucket's share at most, unless one group alone is larger.  ``rows`` is read three times.
    """
    atom = F.pmod(F.xxhash64(group), F.lit(buckets)).cast("int")
    totals = rows.groupBy(atom.alias("atom")).agg(F.sum(size).alias("total")).orderBy("atom").toPandas()
    ends = minimax_cuts(totals["total"].to_numpy(), shards)
    # A shard begins at the atom after the end of the one before.
    begins = [int(totals["atom"].iloc[e]) if e < len(totals) else buckets for e in ends[:-1]]
    shard = sum(((atom >= F.lit(b)).cast("int") for b in begins), F.lit(0))
    return number_within(rows.withColumn("shard", shard.cast("int")), "shard", order, "slot")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus 1.  Null texts count as empty.  Equal texts go to one
    shard.  Repeated rows and null ids each have a slot of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")))
    return (shard_rows(rows, "text_hash", "size", ["doc_id", "text_crc32", "size"], shards)
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Writes rows with ``shard`` and ``slot`` as Parquet, a folder for each shard, in slot order."""
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
