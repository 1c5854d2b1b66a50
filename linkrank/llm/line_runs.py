"""Lines repeated across documents, dropped with the help of levelled sorted runs of line hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.llm.groups import saved
from linkrank.operators.joins import skew_safe_join
from linkrank.session import new_scratch_dir, remove_own_dir

LINE = ["line", "check"]  #: two 64-bit hashes, which together tell any two lines apart
BLANKS = b" \t\n\x0b\f\r"


class LineRuns:
    """Which lines have come so far, batch by batch, and how many documents hold them.

    Each batch adds one run: a table of its lines, bucketed by their hash and sorted.  A run holds
    ``docs``, the batch's documents with the line, ``keeper``, the document that keeps it (the largest id
    of the batch that the line came in first), and ``known``, whether an earlier run has the line.
    Once a level has ``fan_out`` runs, the next batch merges them into one run of the level above, so a
    batch is compared with few runs however many came before, and each line is rewritten once a level.
    """

    def __init__(self, spark: SparkSession, fan_out: int = 3):
        self.spark, self.fan_out = spark, fan_out
        self.folder = new_scratch_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex[:12]}"
        rows.write.bucketBy(self.buckets, *LINE).sortBy(*LINE).option("path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        remove_own_dir(self.spark, f"{self.folder}/{name}")

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fan_out:
                return
            # Each line is new in one run at most; where it is, the merged run has it as new.
            merged = self._all(runs).groupBy(*LINE).agg(
                F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"), F.min("known").alias("known"))
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(merged))
            self.levels[level] = []
            for name in runs:
                self._drop(name)

    def _all(self, runs: list[str]) -> DataFrame:
        rows = self.spark.table(runs[0])
        for name in runs[1:]:
            rows = rows.unionByName(self.spark.table(name))
        return rows

    def add(self, lines: DataFrame) -> None:
        """Adds a batch: ``id, line, check``, each line once for a document."""
        self._compact()
        own = lines.groupBy(*LINE).agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keeper"))
        earlier = [name for level in self.levels for name in level]
        for i, name in enumerate(earlier):
            run = self.spark.table(name).where("not known").select(*LINE, F.col("keeper").alias(f"_{i}"))
            own = own.join(run, LINE, "left")
        found = F.coalesce(*(f"_{i}" for i in range(len(earlier)))) if earlier else F.lit(None).cast("long")
        self.levels[0].append(self._write(own.select(
            *LINE, "docs", F.coalesce(found, "keeper").alias("keeper"), found.isNotNull().alias("known"))))

    def repeated(self, least: int) -> DataFrame:
        """``line, check, docs, keeper`` of the lines that at least ``least`` documents hold, ``least`` being 2 or more.

        A line of one document, as most are, is not read again: it is new in its run and known to no other.
        """
        runs = [name for level in self.levels for name in level]
        if not runs:
            return self.spark.createDataFrame([], "line long, check long, docs long, keeper long")
        again = self._all(runs).where("known or docs > 1")
        docs = F.coalesce(F.sum(F.when(F.col("known"), F.col("docs"))), F.lit(0)) + F.coalesce(
            F.max(F.when(~F.col("known"), F.col("docs"))), F.lit(1))
        return again.groupBy(*LINE).agg(docs.alias("docs"), F.max("keeper").alias("keeper")).where(F.col("docs") >= least)

    def close(self) -> None:
        """Forgets the runs and removes their files."""
        for level in self.levels:
            for name in level:
                self._drop(name)
        self.levels = [[]]


def long_lines(text: str, least_chars: int) -> dict[bytes, list[int]]:
    """The keys of a text's lines with at least ``least_chars`` characters, and the places of each.

    A line's key is the line without white space at its ends, with A-Z in lower case.
    """
    found: dict[bytes, list[int]] = {}
    for at, line in enumerate(text.encode().lower().split(b"\n")):  # bytes.lower changes A-Z alone
        key = line.strip(BLANKS)
        if len(key) >= least_chars and (key.isascii() or len(key.decode()) >= least_chars):
            found.setdefault(key, []).append(at)
    return found


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, batches: int = 6) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` of every row of ``docs(doc_id, text)``, without its repeated lines.

    A line of at least ``least_chars`` characters that at least ``least_docs`` rows hold stays in the row of the largest
    id alone (see :func:`long_lines` for what counts as equal).  Documents come in ``batches`` of descending ids, so the
    first batch with a line has the row that keeps it.  Only hashes and places of lines are compared; the
    texts are shuffled once, to meet the places to drop.

    Null texts count as empty and have one empty line.  Every row counts, also a repeated one, and rows that share
    the largest id all keep the line; null ids come after all others.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(-2**63)).alias("id"), F.xxhash64("text").alias("row"))
    cuts = [i / batches for i in range(1, batches)]
    bounds = set((rows.agg(F.percentile_approx("id", cuts, 1000)).first()[0] or []) if cuts else [])
    batch = sum(((F.col("id") < F.lit(b)).cast("int") for b in bounds), F.lit(0))

    def split(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = [(doc, row, number, xxh64_intdigest(key), xxh64_intdigest(key, 1), at)
                   for doc, row, number, text in zip(part["id"], part["row"], part["batch"], part["text"])
                   for key, at in long_lines(text, least_chars).items()]
            found = pd.DataFrame(out, columns=["id", "row", "batch", *LINE, "at"])
            yield found.astype({name: "uint64" for name in LINE}).astype({name: "int64" for name in LINE})

    folder, kind = new_scratch_dir(spark, "lines"), "id long, row long, batch int, line long, check long, at array<int>"
    rows.select("id", "row", batch.alias("batch"), "text").mapInPandas(split, kind).write.partitionBy("batch").parquet(folder)
    lines = spark.read.schema(kind).parquet(folder)
    runs = LineRuns(spark)
    for number in range(len(bounds) + 1):
        runs.add(lines.where(F.col("batch") == number))
    repeated = saved(runs.repeated(least_docs))
    runs.close()

    # Fewer than 1,000 lines have over a thousandth of all places each.
    hot = repeated.where(F.col("docs") > repeated.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0] // 1000 + 1000)
    drops = (skew_safe_join(lines.drop("batch"), repeated.drop("docs"), LINE, "inner", hot).where("id <> keeper")
             .groupBy("id", "row").agg(F.flatten(F.collect_list("at")).alias("drops")))
    parts, last = F.split("text", "\n", -1), F.col("n_lines") - 1
    return (rows.join(drops, ["id", "row"], "left").withColumn("parts", parts).withColumn("n_lines", F.size("parts").cast("long"))
            .withColumn("kept", F.array_except(F.sequence(F.lit(0), last.cast("int")), F.coalesce("drops", F.array().cast("array<int>"))))
            .select("doc_id", F.when(F.col("drops").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform("kept", lambda i: F.get("parts", i)), "\n")).alias("text"),
                "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped")))
