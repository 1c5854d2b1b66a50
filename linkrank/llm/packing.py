"""Packing tokenised documents into fixed-length sequences, shortest pack first."""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.groups import number_within, saved

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


#: Runs of letters, and what lies between them.
RUNS = re.compile(r"[^\W\d_]+|[\W\d_]+")


class WordIds(dict):
    """Ids of words by a tokenizer, each distinct word encoded once; little-endian unsigned 32-bit integers.

    For byte-level tokenizers files that drop white space, treat runs of letters on their own (but
    for contractions, which begin with an apostrophe) and lower-case them.  Texts can then be cut at
    spaces, and words at the ends of such runs, without a change to their ids.  Beyond ``most`` words a new collection is
    begun, which takes over only those that come again.
    """

    def __init__(self, path: str, most: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize
        self.most, self.before = most, {}
        # Byte-level tokenizers write bytes that aren't visible characters as those from 256 on.
        seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.visible = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in seen)}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        if word.isascii():
            if word.isalpha():
                return array("I", [t.id for t in self.merge(word.lower())]).tobytes()
        elif not is_normalized("NFC", word) or len(word.lower()) != len(word):
            return self._any(word)  # a letter that becomes a letter and a mark moves the ends of its run
        elif word.isalpha():
            small = "".join(map(str.lower, word))
            if small.isalpha():  # no letter turned into several characters
                return array("I", [t.id for t in self.merge(small.encode().decode("latin-1").translate(self.visible))]).tobytes()
        if "'" not in word and len(runs := RUNS.findall(word)) > 1:
            return b"".join(map(self.__getitem__, runs))
        return self._any(word)

    def _any(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if len(self) > self.most:
            self.before = self.copy()
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def encode_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """The token ids of ``docs(doc_id, text)``, each document closed by ``end_id`` and cut at ``capacity``.

    ``tokenizer`` is the path of a tokenizers file whose words end in ``</w>``.  Returns
    ``doc_id, start, length, doc_tokens, ids``: one row per piece, its ids as little-endian
    unsigned 32-bit integers.  Null texts count as empty: a piece that holds ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = word_ids(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                rows = []
                for doc, text in zip(part["doc_id"], part["text"]):
                    ids = coder.encode(text) + end
                    n = len(ids) // 4
                    rows += [(doc, i, min(capacity, n - i), n, ids[4 * i:4 * (i + capacity)]) for i in range(0, n, capacity)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"]).astype({"doc_id": part["doc_id"].dtype})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInPandas(run, PIECE)


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Packs lengths, of which only the counts are known, into sequences of ``capacity``.

    Lengths are placed longest first, each into the packs with the most room (the shortest packs),
    and into new packs once none has room.  Equal packs are one pattern with a count, so the work
    depends on the number of different lengths.  Returns slots: the pieces of a ``length`` that
    rank from ``first`` on, ``count`` of them, lie at ``offset`` of the sequences from
    ``sequence`` on.
    """
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: first sequence, count
    heap: list[int] = []
    slots, n_sequences = [], 0

    def put(room: int, sequence: int, count: int) -> None:
        if not rooms[room]:
            heapq.heappush(heap, -room)
        rooms[room].append((sequence, count))

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = -heap[0] if heap else 0
            if room < length:  # as few new packs as the rest of this length fits into
                new = -(-left // (capacity // length))
                put(capacity, n_sequences, new)
                n_sequences += new
                continue
            sequence, count = rooms[room].pop()
            if not rooms[room]:
                heapq.heappop(heap)
            used = min(left, count)
            slots.append((length, first, used, capacity - room, sequence))
            put(room - length, sequence, used)
            if used < count:
                put(room, sequence + used, count - used)
            first, left = first + used, left - used
    return slots


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Only the histogram of lengths goes to the driver, and only its slots (a few for each length)
    come back; a piece finds its slot by its rank among those of its length.  Within a sequence
    the offsets have no gaps.  ``pieces`` is read three times: save it first.
    """
    spark = pieces.sparkSession
    counts = dict(pieces.groupBy("length").count().toPandas().itertuples(index=False, name=None))
    slots = spark.createDataFrame(pd.DataFrame(
        pack_histogram(counts, capacity) if counts else [], columns=["length", "first", "count", "offset", "sequence"], dtype="int64"),
        "length long, first long, count long, offset long, sequence long")
    slot = F.broadcast(slots.groupBy(F.col("length").alias("slot_length")).agg(
        F.sort_array(F.collect_list(F.struct("first", "count", "offset", "sequence"))).alias("slots")))
    found = F.filter("slots", lambda s: (s["first"] <= F.col("rank")) & (F.col("rank") < s["first"] + s["count"]))[0]
    return (number_within(pieces, "length", order, "rank").join(slot, F.col("length") == F.col("slot_length"))
            .withColumn("slot", found)
            .withColumn("sequence_id", F.col("slot.sequence") + F.col("rank") - F.col("slot.first"))
            .withColumn("offset", F.col("slot.offset"))
            .drop("slot_length", "slots", "slot", "rank"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Packed sequences of ``docs(doc_id, text)``: one row per piece, with its ids and place.

    Columns ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.  A sequence is the
    ids of its pieces in order of ``offset``.  See :func:`encode_pieces` for nulls and empty
    texts; repeated rows are packed as often as they are given.
    """
    pieces = saved(encode_pieces(docs, tokenizer, end_id, capacity))
    return pack_pieces(pieces, ["doc_id", "start", "ids"], capacity)
