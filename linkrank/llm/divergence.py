"""How far the sources of a corpus differ in their words, by run-length coded columns of term counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.groups import saved
from linkrank.operators.ordering import top_k_per_group

#: By UTF-8 byte: A-Z in lower case, a-z and all beyond ASCII as they are, all else a space.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
MOST_TERMS = 500_000  #: distinct terms that a task counts before it passes them on
SCALE = 10**9


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of every term in each group of ``docs(text, lang, source)``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            parts = [pd.DataFrame({"lang": group[0], "source": group[1], "term": list(n), "n": list(n.values()),
                                   "docs": list(map(held[group].__getitem__, n))}) for group, n in total.items() if n]
            return pd.concat(parts) if parts else pd.DataFrame(columns=["lang", "source", "term", "n", "docs"])

        total: dict[tuple, Counter[bytes]] = {}
        held: dict[tuple, Counter[bytes]] = {}
        for batch in batches:
            for *group, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms, group = text.encode().translate(TERMS).split(), tuple(group)
                total.setdefault(group, Counter()).update(terms)
                held.setdefault(group, Counter()).update(set(terms))
            if sum(map(len, total.values())) > MOST_TERMS:
                yield rows()
                total, held = {}, {}
        yield rows()

    return (docs.mapInPandas(count, "lang string, source string, term binary, n long, docs long")
            .groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def runs_of(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A column's runs of equal values: where each ends, and its value."""
    ends = np.append(np.flatnonzero(column[1:] != column[:-1]) + 1, len(column))
    return ends, column[ends - 1]


def shares(counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
    """Smoothed shares ``1 + floor(SCALE * (count + 2) / (total + 2 * n_terms))``, exactly, at any size of the counts."""
    values, where = np.unique(counts, return_inverse=True)
    return np.array([1 + SCALE * (int(c) + 2) // (total + 2 * n_terms) for c in values], np.int64)[where]


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)^2 / (p + q))``; shares are at most SCALE + 1, so all fits into 64 bits."""
    return (p - q) ** 2 // (p + q)


def pair_sum(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """The sum of :func:`gap` over two run-length coded columns: one term for each run that both have in common."""
    ends = np.union1d(a[0], b[0])
    p, q = (values[np.searchsorted(e, ends)] for e, values in (a, b))
    return int((gap(p, q) * np.diff(ends, prepend=0)).sum())


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language, and by which terms.

    Terms that at least ``least_docs`` documents of a language hold are kept.  Part ``pair`` has each other source
    with the summed gap of the two sources' shares; part ``term`` has the ``top`` terms that are more frequent in the source than
    in its language, by that gap.  Null texts, languages and sources of ``docs(text, lang, source)`` count as
    empty; every row counts, also a repeated one.

    The vocabulary is put in order of frequency, which brings terms of equal counts together, and cut into stretches.
    A task sorts its stretch by the sources' counts, codes each source's column as runs, and adds up every two
    columns run by run.  The driver gets one row for each source of a language (the result has one for every two).
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = (count_terms(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= least_docs))
    terms = saved(terms.repartitionByRange(F.col("lang"), F.desc("total"), F.xxhash64("term")).select("lang", "term", "total", "counts"))
    groups = saved(docs.select("lang", "source").distinct())
    n_terms = dict(terms.groupBy("lang").count().collect())
    totals = {(r["lang"], r["source"]): r["n"] for r in terms.select("lang", F.inline("counts"))
              .groupBy("lang", "source").agg(F.sum("n").alias("n")).collect()}
    sources: dict[str, list[str]] = {}
    for lang, source in sorted(groups.collect(), key=lambda g: -totals.get(tuple(g), 0)):
        sources.setdefault(lang, []).append(source)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                names, v = sources[lang], n_terms[lang]
                place = {s: i for i, s in enumerate(names)}
                counts = np.zeros((len(names), len(part)), np.int64)
                at = np.repeat(np.arange(len(part)), part["n"].map(len))
                counts[[place[s] for s in np.concatenate(part["source"].to_numpy())], at] = np.concatenate(part["n"].to_numpy())
                order = np.lexsort(counts[::-1])  # by the largest source's counts, then the next one's
                counts, term = counts[:, order], part["term"].to_numpy()[order]
                n = [totals.get((lang, s), 0) for s in names]
                every = shares(part["total"].to_numpy()[order], sum(n), v)
                runs, out = [], []
                for i, source in enumerate(names):
                    ends, values = runs_of(counts[i])
                    runs.append((ends, shares(values, n[i], v)))
                    p = np.repeat(runs[i][1], np.diff(ends, prepend=0))
                    value = gap(p, every)
                    above = np.flatnonzero((counts[i] > 0) & (p > every))
                    if len(above) > top:  # those as far off as the last that may count, and further
                        above = above[value[above] >= np.partition(value[above], -top)[-top]]
                    best = sorted(above, key=lambda j: (-value[j], term[j].encode()))[:top]
                    out += [(lang, source, "term", term[j], int(value[j])) for j in best]
                    for other in range(i):
                        both = pair_sum(runs[i], runs[other])
                        out += [(lang, source, "pair", names[other], both), (lang, names[other], "pair", source, both)]
                yield pd.DataFrame(out, columns=["lang", "source", "part", "item", "value"])

    found = saved(terms.select("lang", "term", "total", "counts.source", "counts.n").mapInPandas(
        compare, "lang string, source string, part string, item string, value long"))
    # Sources of a language without kept terms are all alike.
    none = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item").select(
        "lang", "source", "item", F.lit(0).cast("long").alias("value"))
    pairs = found.where("part = 'pair'").drop("part").unionByName(none).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    by_value = [F.desc("value"), F.asc("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value)))
    best = top_k_per_group(found.where("part = 'term'").drop("part"), ["lang", "source"], top, by_value, "rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked.withColumn("part", F.lit("pair")).select(columns).unionByName(best.withColumn("part", F.lit("term")).select(columns))
