"""Edge-list sources and sinks.

Edge lists arrive as text lines.  They are held as a table ``file_name STRING,
line_no BIGINT, value STRING`` (one row per line; the ``edge_lines`` table has this
shape, and :func:`read_text_edge_list` produces it from raw text files), read with a
fixed schema and never inferred.  Parsing is pure Spark SQL expressions (see
:mod:`linkrank.functions.grammar`), so a scan, its parse and its filters fuse into
one code-generated stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions import grammar as G

log = logging.getLogger("linkrank")

EDGE_LINES_SCHEMA = "file_name string, line_no long, value string"


class InvalidEdgeLine(ValueError):
    """Raised by the strict loader when a line is not an edge."""


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of edge-list lines, read with its fixed schema."""
    return spark.read.schema(EDGE_LINES_SCHEMA).parquet(path)


def read_text_edge_list(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Raw text edge-list files at any Hadoop path, as (file_name, line_no, value).

    Files are split across tasks like any text source.  ``line_no`` is NULL here;
    :func:`with_line_numbers` finds it for the lines that need it.  ``min_partitions`` asks for at
    least that many partitions.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), "value")
    if min_partitions and lines.rdd.getNumPartitions() < int(min_partitions):
        lines = lines.repartition(int(min_partitions))
    return lines


def text_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with the block (a range of bytes read by one task) and the place that they come from."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")


def with_line_numbers(some: DataFrame, blocks: DataFrame) -> DataFrame:
    """``some`` rows of :func:`text_blocks` with ``line_no``, counted from 1 within each file.

    A line's number is its place in its block plus the lines of the file's earlier blocks, so
    only one row per block is gathered, never a whole file.
    """
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file_name", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return some.join(starts, ["file_name", "block"]).withColumn(
        "line_no", F.col("place") - F.col("first") + F.col("before") + 1).drop("block", "place", "first", "before")


def read_edge_list(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Edges (src, dst) of text edge-list files at any Hadoop path, strict grammar.

    Lines that are not edges are dropped here; use :func:`invalid_lines` on
    :func:`read_text_edge_list` to see them, or :func:`load_edge_list_strict` to fail on them.
    """
    return parse_edges(read_text_edge_list(spark, path, min_partitions))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``src``, ``dst`` (NULL unless valid), ``is_edge`` and ``reason`` under the strict grammar."""
    v = F.col("value")
    ok = G.strict_is_edge(v)
    return lines.select(
        "*",
        F.when(ok, G.strict_src(v)).alias("src"),
        F.when(ok, G.strict_dst(v)).alias("dst"),
        ok.alias("is_edge"),
        F.when(~ok, G.strict_reason(v)).alias("reason"),
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """src, dst for every valid line (a bag: repeats and self-loops kept)."""
    v = F.col("value")
    return lines.where(G.strict_is_edge(v)).select(G.strict_src(v).alias("src"), G.strict_dst(v).alias("dst"))


def parse_edges_keyed(lines: DataFrame) -> DataFrame:
    """file_name, line_no, src, dst for every valid line."""
    v = F.col("value")
    return lines.where(G.strict_is_edge(v)).select(
        "file_name", "line_no", G.strict_src(v).alias("src"), G.strict_dst(v).alias("dst"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, value, reason for every line the strict grammar rejects."""
    v = F.col("value")
    return lines.where(~G.strict_is_edge(v)).select("file_name", "line_no", "value",
                                                    G.strict_reason(v).alias("reason"))


def ingest_edge_lines(lines: DataFrame, edges_path: str, quarantine_path: str) -> DataFrame:
    """Write valid lines as typed edges and the rest to a quarantine table.

    Both tables are replaced, not appended to, so rerunning on the same input leaves
    them unchanged.  One pass over the input classifies every line; the classified
    rows are written twice (edges, quarantine) from a cached copy.
    Returns the written edge table: file_name, line_no, src, dst.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines).persist()
    try:
        obs = Observation("ingest")
        (classified.observe(obs, F.count(F.lit(1)).alias("lines"),
                            F.count(F.when(F.col("is_edge"), 1)).alias("edges"))
         .where("is_edge").select("file_name", "line_no", "src", "dst")
         .write.mode("overwrite").parquet(edges_path))
        (classified.where("not is_edge").select("file_name", "line_no", "value", "reason")
         .write.mode("overwrite").parquet(quarantine_path))
        m = obs.get
        log.info("ingested %d lines: %d edges, %d quarantined", m["lines"], m["edges"], m["lines"] - m["edges"])
    finally:
        classified.unpersist()
    return spark.read.schema("file_name string, line_no long, src long, dst long").parquet(edges_path)


def load_edge_list_strict(lines: DataFrame) -> DataFrame:
    """The strict loader: every line must be an edge, or the whole load fails.

    The check runs before anything is produced: one pass looks for the first invalid
    line (stopping as soon as one is found) and raises :class:`InvalidEdgeLine` naming
    it.  On success the parsed edges (src, dst, repeats kept) are returned.
    """
    bad = invalid_lines(lines).limit(1).collect()
    if bad:
        row = bad[0]
        raise InvalidEdgeLine(
            f"line {row['line_no']} of {row['file_name']} is not an edge ({row['reason']}): {row['value']!r}")
    return parse_edges(lines)


def read_edge_list_any_dialect(lines: DataFrame) -> DataFrame:
    """file_name, line_no, src, dst from space- or tab-separated lines with comment headers.

    Blank-or-``#`` lines are skipped; other lines are trimmed and split on runs of
    spaces or tabs, and the first two fields must be 64-bit integers.
    """
    v = F.col("value")
    src, dst = G.lenient_src(v), G.lenient_dst(v)
    return (lines.where(~G.lenient_is_comment(v))
            .select("file_name", "line_no", src.alias("src"), dst.alias("dst"))
            .where("src is not null and dst is not null"))


def invalid_dialect_lines(lines: DataFrame) -> DataFrame:
    """Non-comment lines that the any-dialect reader cannot parse, with a reason."""
    v = F.col("value")
    return (lines.where(~G.lenient_is_comment(v) | v.isNull())
            .select("file_name", "line_no", "value", G.lenient_reason(v).alias("reason"))
            .where("reason is not null"))


def edges_from_table(table: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Any two columns of any table as edges (src, dst), dropping rows with a NULL endpoint.

    Lazy; :func:`count_null_endpoints` reports how many rows the filter drops.
    """
    return table.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst")).where(
        "src is not null and dst is not null")


def count_null_endpoints(table: DataFrame, src: str = "src", dst: str = "dst") -> int:
    """How many rows of ``table`` have a NULL ``src`` or ``dst``."""
    n = table.where(F.col(src).isNull() | F.col(dst).isNull()).count()
    log.info("dropped %d rows with a null endpoint", n)
    return n


def rank_lines(ranks: DataFrame) -> DataFrame:
    """node, rank, line = '<node> <rank>' where the rank text parses back to the same double."""
    return ranks.select("node", "rank", F.concat_ws(" ", F.col("node").cast("string"),
                                                    F.col("rank").cast("string")).alias("line"))


def write_ranks(ranks: DataFrame, path: str) -> DataFrame:
    """Write ranks as text lines 'node rank' to ``path`` (replacing it); return what was written."""
    spark = ranks.sparkSession
    rank_lines(ranks).select(F.col("line").alias("value")).write.mode("overwrite").text(path)
    written = spark.read.text(path)
    parts = F.split(F.col("value"), " ")
    return written.select(F.get(parts, 0).cast("long").alias("node"),
                          F.get(parts, 1).cast("double").alias("rank"), F.col("value").alias("line"))
