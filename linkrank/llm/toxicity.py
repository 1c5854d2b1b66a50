"""Toxicity by the nearest labelled examples: exact TF-IDF cosine over a block-max inverted index."""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.groups import saved
from linkrank.llm.labelled import labelled_sample

EXAMPLES = 3000  #: labelled texts of each class, at most
NEIGHBOURS = 15
WORD = re.compile(r"[^\W\d_]+")


def terms_of(word: str) -> list[str]:
    """The terms of a lower-case word: itself and its first 4 and 5 letters, which inflected forms share."""
    return [word, *(word[:n] + "*" for n in (4, 5) if len(word) >= n)]


def choose_terms(texts: list[str], toxic: list[bool], cover: int = 2) -> list[str]:
    """Terms that tell toxic texts from others: few that together occur ``cover`` times in nearly all of them.

    A candidate is at least ten times as frequent in toxic texts.  The one that occurs in most texts
    that still need terms is chosen next, until it adds under 0.2 % of them (3 at least); so words
    that only the copies of one text share are left out once that text is covered.
    """
    n = max(1, sum(toxic))
    counts = {True: Counter(), False: Counter()}
    found = []
    for text, bad in zip(texts, toxic):
        terms = {t for w in set(WORD.findall(text.lower())) for t in terms_of(w)}
        counts[bad].update(terms)
        if bad:
            found.append(terms)
    least, others = max(3, n // 500), max(1, len(texts) - n)
    candidates = {t for t, c in counts[True].items() if c >= least and c / n >= 10 * counts[False][t] / others}
    where = defaultdict(list)
    for i, terms in enumerate(found):
        for t in terms & candidates:
            where[t].append(i)
    need = np.full(n, cover)
    # At equal gain the longer term is preferred: a whole word to its beginning.
    queue = [(-len(places), -len(t), t) for t, places in where.items()]
    heapq.heapify(queue)
    chosen = []
    while queue:
        old, size, term = heapq.heappop(queue)
        gain = int((need[where[term]] > 0).sum())
        if gain < least:
            continue
        if queue and -gain > queue[0][0]:
            heapq.heappush(queue, (-gain, size, term))
            continue
        chosen.append(term)
        need[where[term]] -= 1
    return sorted(chosen)


class TermCounter:
    """Counts the chosen terms of texts.  Words seen before are known to hold terms or not."""

    def __init__(self, terms: list[str], most: int = 300_000):
        self.ids, self.most = {t: i for i, t in enumerate(terms)}, most
        self.seen: set[str] = set()
        self.having: dict[str, list[int]] = {}

    def count(self, text: str) -> dict[int, int]:
        words = WORD.findall(text.lower())
        distinct = set(words)
        new = distinct - self.seen
        if new:
            if len(self.seen) > self.most:
                self.seen, self.having = set(), {}
                new = distinct
            self.seen |= new
            for w in new:
                if own := [self.ids[t] for t in terms_of(w) if t in self.ids]:
                    self.having[w] = own
        if distinct.isdisjoint(self.having):
            return {}
        return dict(sorted(Counter(i for w in words if w in self.having for i in self.having[w]).items()))


class BlockMaxIndex:
    """Finds the examples of highest cosine, exactly, without scoring all of them.

    Examples are sorted by their terms and cut into blocks.  A term's postings are kept by block
    with their largest weight, so a block's best possible cosine is known before it is opened.
    """

    BLOCK = 64

    def __init__(self, vectors: list[dict[int, int]], idf: np.ndarray):
        self.idf = idf
        self.order = np.array(sorted(range(len(vectors)), key=lambda i: (list(vectors[i]), i)), np.int64)
        n_blocks = -(-len(vectors) // self.BLOCK)
        self.largest = np.zeros((len(idf), n_blocks))
        postings: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        for place, i in enumerate(self.order):
            for term, weight in self.weights(vectors[i]).items():
                block = place // self.BLOCK
                postings[term, block].append((place % self.BLOCK, weight))
                self.largest[term, block] = max(self.largest[term, block], weight)
        self.postings = {k: (np.array([p for p, _ in v]), np.array([w for _, w in v])) for k, v in postings.items()}

    def weights(self, counts: dict[int, int]) -> dict[int, float]:
        """The text's TF-IDF vector, of length 1."""
        raw = {t: (1 + np.log(c)) * self.idf[t] for t, c in counts.items()}
        length = np.sqrt(sum(w * w for w in raw.values()))
        return {t: w / length for t, w in raw.items()}

    def nearest(self, counts: dict[int, int], k: int) -> list[tuple[float, int]]:
        """(cosine, example) of the k nearest that share a term, nearest first; ties by the index's order."""
        query = self.weights(counts)
        bounds = sum(w * self.largest[t] for t, w in query.items())
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == k and bounds[block] < best[0][0] - 1e-12:
                break
            cosine = np.zeros(self.BLOCK)
            for term, weight in query.items():
                if (term, block) in self.postings:
                    places, weights = self.postings[term, block]
                    cosine[places] += weight * weights
            for place in np.flatnonzero(cosine).tolist():
                entry = (float(cosine[place]), -(block * self.BLOCK + place))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(cosine, int(self.order[-place])) for cosine, place in sorted(best, reverse=True)]


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """``doc_id, score, evidence`` of every row of ``docs(doc_id, text)``, by the examples most like it.

    Up to ``EXAMPLES`` texts of each class are drawn from ``labelled(doc_id, text)`` by
    ``labels(doc_id, toxic)``; they give the terms and the index.  How rare each term is comes from all
    of ``docs``.  A text's score is the share of toxic ones among its nearest examples, weighted
    by cosine and by how many labelled rows each stands for: an estimate of the
    probability, from 0 to 1.  ``evidence`` lists the three nearest with their cosine and label.

    A text without any of the terms (also an empty or null one) gets the share of toxic rows among
    labelled texts without them.  Without labels every score is 0.  Repeated rows are scored alike.
    """
    sample, stands_for = labelled_sample(labelled, labels, label, EXAMPLES)
    examples = sample.orderBy("doc_id").toPandas()
    toxic = (examples["label"] == 1).to_numpy()
    terms = choose_terms(examples["text"].tolist(), toxic.tolist())
    weight = examples["label"].map(stands_for).to_numpy(float)
    counter = TermCounter(terms)
    vectors = [counter.count(t) for t in examples["text"]]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TermCounter(terms)
        for batch in batches:
            found = [counter.count(t) if t else {} for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "terms": [list(f) for f in found], "counts": [list(f.values()) for f in found]})

    hits = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                 .mapInPandas(count, "doc_id long, terms array<int>, counts array<int>"))
    frequency = np.zeros(len(terms))
    for term, n in hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    idf = np.log((hits.count() + 1) / (frequency + 1)) + 1

    with_terms = np.array([bool(v) for v in vectors], bool)
    without = weight * ~with_terms
    rest = float((without * toxic).sum() / without.sum()) if without.sum() else 0.0
    kept = np.flatnonzero(with_terms)
    index = BlockMaxIndex([vectors[i] for i in kept], idf)
    ids, toxic, weight = (np.asarray(x)[kept] for x in (examples["doc_id"], toxic, weight))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple, tuple[float, list]] = {}
        for batch in batches:
            out = []
            for found, counts in zip(batch["terms"], batch["counts"]):
                key = (*found, *counts)
                if key not in known:
                    near = index.nearest(dict(zip(found, counts)), NEIGHBOURS) if len(found) else []
                    votes = [(cosine * weight[i], toxic[i]) for cosine, i in near]
                    share = sum(v for v, bad in votes if bad) / sum(v for v, _ in votes) if votes else rest
                    if len(known) > 100_000:
                        known = {}
                    known[key] = share, [(int(ids[i]), cosine, int(toxic[i])) for cosine, i in near[:3]]
                out.append(known[key])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [s for s, _ in out], "evidence": [
                [{"doc_id": d, "cosine": c, "toxic": t} for d, c, t in e] for _, e in out]})

    return hits.mapInPandas(score, "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>")
