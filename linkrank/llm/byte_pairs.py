"""Byte-level BPE: texts to token ids and back, by replaying the merges over all distinct words at once."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A text is split into these matches, each encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = 1 << 31  #: above every rank


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTable:
    """Which two tokens make which: every split of a token into two others, with the token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        find, pairs = ranks.get, []
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (a := find(token[:i])) is not None and (b := find(token[i:])) is not None:
                    pairs.append((a << 32 | b, rank))
        pairs.sort()
        self.keys, self.made = np.array([*pairs, (1 << 62, NONE)], np.int64).T.copy()
        # Tokens that can go on to merge at a lower rank than the one that made them.
        self.goes_back = np.zeros(max(ranks.values()) + 1, bool)
        self.goes_back[[t for key, rank in pairs for t in (key >> 32, key & (1 << 32) - 1) if rank < t]] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of left + right, or NONE, for each pair of tokens."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.made[at], NONE)


def replay_merges(words: list[bytes], table: MergeTable, blocks: int = 32) -> list[bytes]:
    """The token ids of every word (none empty), by applying each merge to the whole collection.

    All words lie one after another in one array of tokens.  An index leads from each possible merge to the
    places where its pair stands, in ``blocks`` of ranks.  The blocks are emptied in order: all words at
    once apply their merge of lowest rank, and only the two pairs that it makes with its neighbours are looked up
    and indexed, in the same block if they rank below its end.  Where places overlap (three equal tokens),
    the left one counts.  If the new token can merge at a still lower rank, only a word's leftmost
    place is taken at a time, since that merge would come before the word's other places.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    token = table.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    n, ends = len(token), np.cumsum(sizes)
    word = np.repeat(np.arange(len(words)), sizes)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    after[ends - 1] = before[ends - sizes] = -1
    merge = np.full(n + 1, NONE)  # by place: the rank of its token with the next; the last entry is spare
    inner = np.flatnonzero(after >= 0)
    merge[inner] = table.rank(token[inner], token[inner + 1])

    limits = np.append(np.unique(np.geomspace(300, len(table.goes_back), blocks).astype(np.int64))[:-1], NONE)
    waiting: list[list[np.ndarray]] = [[] for _ in limits]

    def index(places: np.ndarray) -> None:
        block = np.searchsorted(limits, merge[places], side="right")
        order = np.argsort(block, kind="stable")
        cuts = np.flatnonzero(np.diff(block[order])) + 1
        for part in np.split(places[order], cuts):
            if len(part):
                waiting[int(np.searchsorted(limits, merge[part[0]], side="right"))].append(part)

    index(inner[merge[inner] < NONE])
    for i, limit in enumerate(limits):
        at = np.concatenate([inner[:0], *waiting[i]])
        waiting[i] = []
        while len(at := np.unique(at[merge[at] < limit])):
            first = np.flatnonzero(np.diff(word[at], prepend=-1))
            lowest = np.minimum.reduceat(merge[at], first)
            now = at[merge[at] == np.repeat(lowest, np.diff(first, append=len(at)))]
            go, new_run = np.arange(len(now)), np.ones(len(now), bool)
            new_run[1:] = after[now[:-1]] != now[1:]
            free = (go - np.maximum.accumulate(np.where(new_run, go, 0))) % 2 == 0
            free[1:] &= (word[now[1:]] != word[now[:-1]]) | ~table.goes_back[merge[now[1:]]]
            now = now[free]
            gone = after[now]
            right = after[gone]
            token[now], after[now] = merge[now], right
            token[gone] = merge[gone] = merge[now] = NONE
            has = right >= 0
            before[right[has]] = now[has]
            left = before[now]
            left = left[left >= 0]
            merge[now[has]] = table.rank(token[now[has]], token[right[has]])
            merge[left] = table.rank(token[left], token[after[left]])
            touched = np.concatenate([now, left])
            at = np.concatenate([at, touched])
            index(touched[(merge[touched] >= limit) & (merge[touched] < NONE)])
    kept = token < NONE
    ids, counts = token[kept].astype("<u4").tobytes(), np.cumsum(np.bincount(word[kept], minlength=len(words))) * 4
    return [ids[i:j] for i, j in zip([0, *counts.tolist()], counts.tolist())]


class BytePairs:
    """Encodes and decodes texts; beyond ``most`` distinct words it forgets all but those that came last."""

    def __init__(self, path: str, most: int = 500_000):
        ranks = read_ranks(path)
        self.table, self.find = MergeTable(ranks), regex.compile(PATTERN).findall
        self.most, self.known = most, {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.octets = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.begins = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self.find(text) for text in texts]
        words = set().union(*split)
        if new := [w for w in words if w not in self.known]:
            if len(self.known) + len(new) > self.most:
                self.known = {w: self.known[w] for w in words if w in self.known}
            self.known.update(zip(new, replay_merges([w.encode("utf-8", "replace") for w in new], self.table)))
        return [b"".join(map(self.known.__getitem__, matches)) for matches in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        ids = np.frombuffer(ids, "<u4")
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.octets[np.repeat(self.begins[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ids) else 0)].tobytes()


def _stretches(texts: list[str], most_chars: int = 8_000_000) -> Iterator[slice]:
    """Cuts a batch so that each part has ``most_chars`` characters at most, or one text."""
    start = chars = 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > most_chars:
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


@lru_cache(2)
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_documents(docs: DataFrame, ranks: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs(doc_id, text)``; with ``decode`` also ``decoded``, the ids' bytes.

    ``ranks`` is the path of a rank file.  Ids are little-endian unsigned 32-bit integers.
    Null texts count as empty and have no ids.  Rows are kept as they come, repeated or not.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = byte_pairs(ranks)
        for batch in batches:
            for at in _stretches(batch["text"].tolist()):
                part = batch.iloc[at]
                out = pd.DataFrame({"doc_id": part["doc_id"].array, "ids": coder.encode(part["text"].tolist())})
                if decode:
                    out["decoded"] = [coder.decode(x) for x in out["ids"]]
                yield out

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .mapInPandas(run, "doc_id long, ids binary" + ", decoded binary" * decode))


def decode_ids(rows: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, text`` from ``rows(doc_id, ids)``; null ids give a null text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = byte_pairs(ranks)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [
                None if x is None else coder.decode(x).decode("utf-8", "replace") for x in batch["ids"]]})

    return rows.select(F.col("doc_id").cast("long"), "ids").mapInPandas(run, "doc_id long, text string")
