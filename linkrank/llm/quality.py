"""Text quality by pairwise ranking (Bradley and Terry, 1952), cut at a quantile of the scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.groups import saved
from linkrank.llm.labelled import known_labels

#: Texts whose scores differ by less than this count as one group in the comparison of all pairs.
STEP = 1 / 16
#: Groups on either side of zero; the outermost ones take all scores beyond.
STEPS = 512
#: The same for the choice of the cut.
FINE_STEP, FINE_STEPS = 1 / 1024, 32_768

#: Kinds of UTF-8 bytes: 0 a-z and beyond ASCII, 1 A-Z, 2 digits, 3 white space, 4 ordinary punctuation, 5 other symbols.
KIND = np.full(256, 5)
KIND[[*range(97, 123), *range(128, 256)]] = 0
KIND[65:91], KIND[48:58], KIND[[9, 10, 11, 12, 13, 32]] = 1, 2, 3
KIND[[ord(c) for c in ".,;:'\"()-?"]] = 4


def features(text: str | None) -> list[float]:
    """What a text looks like: shares of kinds of characters, word lengths and repetition."""
    octets = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n = max(1, len(octets))
    kinds = np.bincount(KIND[octets], minlength=6)
    words = (text or "").split()
    n_words, distinct = max(1, len(words)), len(set(words))
    lines = (text or "").split("\n")
    letters = max(1, kinds[0] + kinds[1])
    return [
        np.log1p(len(words)), kinds[1] / letters, kinds[2] / n, kinds[3] / n, kinds[4] / n_words, kinds[5] / n_words,
        min(1.0, kinds[5] / n_words), float(kinds[1] > 0.5 * letters), min(30.0, n / n_words),
        # Distinct words grow with about the 0.8th power of a text's length.
        np.log1p(distinct) - 0.8 * np.log1p(len(words)), distinct / n_words,
        len(set(lines)) / len(lines), np.log(n_words / len(lines) + 1), float(not words),
    ]


@dataclass
class Ranking:
    """A linear score of standardised features, and the score that separates the classes."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def standardised(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -8, 8)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.standardised(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 at the cut."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x) - self.cut, -500, 500)))


def _group_sums(examples: DataFrame, model: Ranking) -> tuple[np.ndarray, np.ndarray]:
    """Of the bad and of the good texts, a row for each group of like scores: their number, features and products of features, summed."""
    d = len(model.weights)
    upper = np.triu_indices(d)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((4 * STEPS, 1 + d + len(upper[0])))
        for batch in batches:
            if len(batch):
                z = model.standardised(np.stack(batch["x"]))
                place = np.clip(np.floor(z @ model.weights / STEP), -STEPS, STEPS - 1).astype(int) + STEPS
                np.add.at(sums, 2 * place + batch["label"].to_numpy(), np.hstack([np.ones((len(z), 1)), z, z[:, upper[0]] * z[:, upper[1]]]))
        held = np.flatnonzero(sums[:, 0])
        if len(held):
            yield pd.DataFrame({"place": held, "sums": list(sums[held])})

    def together(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"place": parts["place"][:1], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})

    # One array a group: a column for each sum would have Spark compile very long code on the driver for every step.
    schema = "place long, sums array<double>"
    found = examples.mapInPandas(add_up, schema).groupBy("place").applyInPandas(together, schema).toPandas().sort_values("place")
    good = found["place"].to_numpy() % 2 == 1
    sums = np.stack(found["sums"]).astype(float)
    return sums[~good], sums[good]


def _newton_step(model: Ranking, bad: np.ndarray, good: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """How to change the weights so that preferring each good text to each bad one gets likelier."""
    d = len(model.weights)
    n_bad, n_good, z_bad, z_good = bad[:, 0], good[:, 0], bad[:, 1:d + 1], good[:, 1:d + 1]
    ahead = (z_good @ model.weights / n_good)[:, None] - z_bad @ model.weights / n_bad
    wrong = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))
    spread = wrong * (1 - wrong)
    pairs = n_good.sum() * n_bad.sum()
    slope = (wrong @ n_bad) @ z_good - (n_good @ wrong) @ z_bad
    squares = np.zeros((d, d))
    squares[np.triu_indices(d)] = (spread @ n_bad) @ good[:, d + 1:] + (n_good @ spread) @ bad[:, d + 1:]
    squares += np.triu(squares, 1).T
    across = z_good.T @ spread @ z_bad
    curve = (squares - across - across.T) / pairs + ridge * np.eye(d)
    return np.linalg.solve(curve, slope / pairs - ridge * model.weights)


def _best_cut(examples: DataFrame, model: Ranking) -> float:
    """The score below which as many texts lie as there are bad ones, or the one near it that errs least."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = model.raw(np.stack(batch["x"]))
                place = np.clip(np.floor(raw / FINE_STEP), -FINE_STEPS, FINE_STEPS - 1).astype(int)
                yield pd.DataFrame({"place": place, "good": batch["label"], "raw": raw})

    found = (examples.mapInPandas(count, "place long, good long, raw double").groupBy("place")
             .agg(F.count("good").alias("n"), F.sum("good").alias("good"), F.min("raw").alias("least"), F.max("raw").alias("most"))
             .toPandas().sort_values("place", ignore_index=True))
    n, good = found["n"].to_numpy(float), found["good"].to_numpy(float)
    bad = n - good
    below = np.cumsum(n) / n.sum()
    # Errors if the cut lies after each score: good ones below it and bad ones above.
    errors = np.cumsum(good) / good.sum() + 1 - np.cumsum(bad) / bad.sum()
    share = bad.sum() / n.sum()
    near = np.flatnonzero(np.abs(below - share) <= 0.5 * share)
    at = int(near[np.argmin(errors[near])]) if len(near) else int(np.searchsorted(below, share))
    return float((found["most"][at] + found["least"][min(at + 1, len(found) - 1)]) / 2)


def fit_ranking(examples: DataFrame) -> Ranking:
    """Learns from all pairs of a good and a bad text of ``examples(label, x)`` that the good one is preferred.

    Under the Bradley-Terry model the odds that one text is preferred are exp(the difference of
    the scores), so the weights are those of a logistic regression on the differences of features.
    Each step of Newton's method is one pass over the examples: how much a pair counts depends on its two
    scores alone, so texts of like scores (within ``STEP``) are added up, and the pairs are those of
    the sums.  That leaves no pair out, and the work grows with the number of texts, not of pairs.
    """
    d = len(features(""))
    x = [F.col("x")[i] for i in range(d)]
    n, good, *moments = examples.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0)), *map(F.avg, x), *map(F.stddev_pop, x)).first()
    if good in (0, n):
        return Ranking(np.zeros(d), np.ones(d), np.zeros(d), -1.0 if good == n else 1.0)
    model = Ranking(np.array(moments[:d]), np.array(moments[d:]) + 1e-6, np.zeros(d))
    for _ in range(30):
        step = _newton_step(model, *_group_sums(examples, model))
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-3:
            break
    model.cut = _best_cut(examples, model)
    return model


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """``doc_id, score`` of every row of ``docs(doc_id, text)``: above 0.5 where good texts rank.

    The ranking is fitted on every text of ``labelled(doc_id, text)`` that ``labels(doc_id, quality)`` marks;
    only sums over groups of texts reach the driver.
    Null texts count as empty, which is scored like any other text.  With labels of one class
    alone every text is of that class; without labels every text is good.  Repeated rows are scored alike.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [features(t) for t in batch["text"]]})

    texts = labelled.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    # The features are joined, not the texts, which are much larger.
    described = texts.mapInPandas(describe, "doc_id long, x array<double>")
    ranking = fit_ranking(saved(described.join(known_labels(labels, label), "doc_id").select("label", "x")))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": ranking.score(np.array([features(t) for t in batch["text"]]))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(score, "doc_id long, score double")
