"""The operators applied to a folder of tables: documents, labels, embeddings and pages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import byte_pairs, divergence, embeddings, line_runs, packing, quality, sharding, simhash, spelling, toxicity


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document for held-out tests: its id's CRC-32, as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def _held_out_scores(scores: DataFrame, held_out: Column, least: float, *more: str) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"), *more)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, learned from three of four folds."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    scores = toxicity.score_toxicity(docs, docs, labels.where(fold("doc_id", 4) != 2))
    return _held_out_scores(scores, fold("doc_id", 4) == 2, 0.3, "evidence")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality, learned from two of three folds."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    scores = quality.score_quality(docs, docs, labels.where(fold("doc_id", 3) != 1))
    return _held_out_scores(scores, fold("doc_id", 3) == 1, 0.5)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, tables, "documents"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum in place of its ids."""
    pieces = packing.encode_pieces(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    digests = packing.saved(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return packing.pack_pieces(digests, ["doc_id", "start", "ids_crc32"])


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's links and group at a cosine of 0.95."""
    return embeddings.near_duplicates(_table(spark, tables, "embeddings"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of what they decode to."""
    coded = byte_pairs.encode_documents(_table(spark, tables, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"), decode=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and place, in eight shards of nearly equal bytes."""
    return sharding.shard_documents(_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines every document has and loses because other documents hold them too, with a checksum of the rest."""
    return line_runs.drop_repeated_lines(_table(spark, tables, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and which terms stand out."""
    return divergence.source_divergence(_table(spark, tables, "documents"))


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """The documents' words that occur 5 times or more, with a typing error in every 199th, under their most frequent forms."""
    words = spelling.count_words(_table(spark, tables, "documents"), typo_every=199)
    return spelling.group_variants(words.where("n >= 5"))
