"""Spelling variants: words of a corpus that are one edit apart, grouped under the most frequent form."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.groups import saved

#: By Latin-1 byte: A-Z in lower case, other letters as they are, all else a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
MOST_WORDS = 500_000  #: distinct words that a task counts before it passes them on


def words_of(text: str) -> list[bytes]:
    """The runs of ``[A-Za-z\\u00C0-\\u00FF]`` as UTF-8, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).decode("latin-1").encode().split()


def count_words(docs: DataFrame, least_chars: int = 6, typo_every: int = 0) -> DataFrame:
    """``word, n``: how often each word of at least ``least_chars`` letters occurs in ``docs(doc_id, text)``.

    With ``typo_every`` some words lose a letter, all occurrences in a document alike, which imitates typing
    errors: those for which the CRC-32 of ``doc_id:word`` is a multiple of it; the CRC-32 also says which letter.
    Null texts and ids count as empty.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            found = [(w, n) for w, n in total.items() if n and len(w) >= least_chars and len(w.decode()) >= least_chars]
            return pd.DataFrame(found, columns=["word", "n"]).astype({"n": "int64"})

        total: Counter[bytes] = Counter()
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                total.update(words)
                if typo_every:
                    start = crc32(f"{doc}:".encode())
                    for word in [w for w in set(words) if len(w) >= least_chars and crc32(w, start) % typo_every == 0]:
                        letters, n = word.decode(), words.count(word)
                        at = crc32(word, start) % len(letters)
                        total[word] -= n
                        total[(letters[:at] + letters[at + 1:]).encode()] += n
                if len(total) > MOST_WORDS:
                    yield rows()
                    total = Counter()
        yield rows()

    counted = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"),
                          F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInPandas(count, "word binary, n long")
    return counted.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


def _chunk_keys(word: Column, longer: int) -> Column:
    """Keys that a word shares with those it may come from by one edit that adds ``longer`` letters (0 or 1).

    Let the other word have L letters.  It is cut into two chunks, and an edit leaves one of them whole, in the
    same place or one further on.  The chunk with the edit is again cut in two, of which one is left whole.  So
    there are four places for the edit, and for each a key: L, the place, and the word without it.
    """
    size = F.length(word) - longer
    half = F.floor(size / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, F.floor((half + size) / 2).cast("int"), size]
    return F.array(*(F.xxhash64(size, F.lit(i), F.left(word, a), F.right(word, size - b))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two of ``words(word, n)`` that differ by one inserted, deleted or replaced letter.

    Words that share a key differ in a quarter of their letters at most, which keeps the groups small; each
    candidate is then verified.  Each pair stands in both directions.  ``words`` are distinct.
    """
    own = words.select("word", "n", F.explode(_chunk_keys(F.col("word"), 0)).alias("key"))
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(
        _chunk_keys(F.col("word"), 0), _chunk_keys(F.col("word"), 1))).alias("key"))
    # Words of one length meet twice for a place: the smaller one looks for the larger.
    one_way = (F.length("word") < F.length("near")) | (F.length("word") == F.length("near")) & (F.col("word") < F.col("near"))
    pairs = saved(own.join(other, "key").where(one_way & (F.levenshtein("word", "near", 1) == 1)).drop("key").distinct())
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words(word, n)``.

    ``form`` is the word's most frequent near word (ties: the smallest), if that is at least ``times`` as
    frequent, else null; ``root`` is where following the forms ends, the word itself if it has none.
    """
    words = saved(words)
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    is_form = -F.col("best.minus_n") >= times * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")))
    # Each step makes a word `times` as frequent, so there are few steps; every round doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times)))) + 1):
        steps = saved(steps.join(steps.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")))
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
