"""Ordering operators: top-k, dense positions over a whole table, exact quantiles.

A global position (1..n without gaps) is computed without funnelling the table
through one task: the rows are range-partitioned and sorted within partitions,
the result is checkpointed (so partition contents are fixed), each partition's row
count is taken, and each row's position is its partition's offset plus its index
within the partition.  Only one number per partition is ever combined in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, k: int, order: Sequence[Column | str],
          position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based INT ``position`` column first.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of
    k rows per partition, so no full sort happens; numbering then runs on k rows.
    """
    order = _cols(order)
    best = df.orderBy(*order).limit(int(k))
    pos = F.row_number().over(Window.orderBy(*order)).cast("int").alias(position)
    return best.select(pos, *df.columns)


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column | str],
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1 within the group.

    A per-group row_number with a ``<= k`` filter: Spark plans a group-limit
    (WindowGroupLimit) before the shuffle, so each task keeps at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return (df.withColumn(position, F.row_number().over(w).cast("int"))
            .where(F.col(position) <= int(k)))


@contextmanager
def group_limit(spark: SparkSession, k: int) -> Iterator[None]:
    """Within it, groups are cut to ``k`` rows before their shuffle however large ``k`` is (by default up to 1000)."""
    name = "spark.sql.optimizer.windowGroupLimitThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), int(k))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_positions(df: DataFrame, order: Sequence[Column | str], position: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Every row with its BIGINT ``position`` (1..n, no gaps) in a total ``order``.

    ``order`` must be total (end with a unique key) for positions to be reproducible.
    Requires the session's checkpoint folder.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = _cols(order)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = df.repartitionByRange(max(1, n_parts), *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = fixed.select("*", F.spark_partition_id().alias("_part"),
                          F.monotonically_increasing_id().alias("_mono"))
    sizes = fixed.groupBy(F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: summing the earlier partitions' sizes on one task is cheap.
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + within + 1).cast("long").alias(position), *df.columns)


def exact_quantiles(values: DataFrame, column: str, n_steps: int = 10) -> DataFrame:
    """quantile q = j/n_steps (j = 1..n_steps) and the smallest value with at least q*n values <= it."""
    spark = values.sparkSession
    v = values.select(F.col(column).alias("_v"))
    ranked = with_positions(v, [F.asc("_v")], position="_pos")
    n = ranked.agg(F.max("_pos")).first()[0] or 0
    targets = spark.createDataFrame(
        [(j / n_steps, -(-j * n // n_steps)) for j in range(1, n_steps + 1)] if n else [],
        "quantile double, _pos long")
    return ranked.join(F.broadcast(targets), "_pos").select("quantile", F.col("_v").alias(column))


def approx_quantiles(values: DataFrame, column: str, n_steps: int = 10,
                     accuracy: int = 10_000) -> DataFrame:
    """quantile q = j/n_steps and an approximate value, from one bounded-memory pass."""
    qs = [j / n_steps for j in range(1, n_steps + 1)]
    est = values.agg(F.percentile_approx(column, qs, accuracy).alias("_vals"))
    return est.select(F.posexplode("_vals").alias("_j", column)).select(
        ((F.col("_j") + 1) / F.lit(float(n_steps))).alias("quantile"), column)
