"""From raw documents to packed training sequences, in four stages.

Each stage reads what the one before it kept, as a table, and all but the last return the columns of documents.
Null texts count as empty.  Documents without doc_id are judged like others and told apart by their texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import packing, quality, simhash, toxicity
from linkrank.llm.groups import saved
from linkrank.session import new_scratch_dir


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def _ids(docs: DataFrame) -> Column:
    """doc_id, or where it is missing a number above all real ids that only equal texts share."""
    return F.coalesce(docs["doc_id"].cast("long"), F.shiftrightunsigned(F.xxhash64(docs["text"]), 2) + F.lit(2**62))


def _judged(docs: DataFrame) -> DataFrame:
    return docs.select(_ids(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected = rejected.select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(rejected, _ids(docs) == rejected["rejected"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is under 0.3.  Of rows that share a doc_id all go if one is toxic."""
    scores = toxicity.score_toxicity(_judged(docs), docs, _labels(spark, sf_dir))
    return _without(docs, scores.where("score >= 0.3"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality is 0.5 or more.  Of rows that share a doc_id all go if one is below."""
    scores = quality.score_quality(_judged(docs), docs, _labels(spark, sf_dir))
    return _without(docs, scores.where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group whose SimHashes are linked.

    A row that repeats another's doc_id and text goes too; different texts under one doc_id stay together.
    """
    groups = simhash.near_duplicates(_judged(docs))
    kept = _without(docs, groups.where("doc_id <> component_id"))
    repeated = saved(groups.groupBy("doc_id").count().where("count > 1"))
    if repeated.isEmpty():
        return kept
    again = docs.join(repeated.select(F.col("doc_id").alias("repeated")), _ids(docs) == F.col("repeated"), "left_semi")
    once = again.dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).unionByName(_without(once, groups.where("doc_id <> component_id")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of sequences of 4096 tokens, with their ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of ``sf_dir``; each stage's rows are kept in the shared state folder."""
    folder = new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
