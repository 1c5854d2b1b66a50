"""Token counts that follow edits: only the parts of a text that an edit touches are encoded again."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.byte_pairs import PATTERN, read_ranks

SEGMENT = 1000  #: characters that a segment holds, at least
#: A single space between characters that aren't white space: PATTERN begins a match there, whatever surrounds them.
SAFE = re.compile(r"(?<=\S) (?=\S)")


class SegmentTree:
    """A text as a row of segments of whole pre-tokens, with the sums of their lengths and token counts.

    Segments end where a pre-token ends in any context, so their counts add up to the text's.
    ``chars`` and ``tokens`` are binary trees in an array: node i has the sum of nodes 2i and 2i + 1.
    """

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.encoded = count, 0  # characters encoded so far
        self.build(text)

    def build(self, text: str) -> None:
        self.segments = self.cut(text)
        self.width = 1 << max(0, len(self.segments) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, segment in enumerate(self.segments):
            self.chars[self.width + i], self.tokens[self.width + i] = len(segment), self.encode(segment)
        for i in range(self.width - 1, 0, -1):
            self.add_up(i)

    def encode(self, segment: str) -> int:
        self.encoded += len(segment)
        return self.count(segment)

    @staticmethod
    def cut(text: str) -> list[str]:
        segments, start = [], 0
        while safe := SAFE.search(text, start + SEGMENT):
            segments.append(text[start:safe.start()])
            start = safe.start()
        return [*segments, text[start:]]

    def add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds the character at ``place``, and where it begins."""
        i, begins = 1, 0
        while i < self.width:
            i *= 2
            if place >= begins + self.chars[i] and self.chars[i + 1]:
                begins += self.chars[i]
                i += 1
        return i - self.width, begins

    def edit(self, start: int, deleted: int, inserted: str) -> None:
        """Replaces ``deleted`` characters from ``start`` on; both are cut to the text's length.

        The segments from the one before the edit to the one behind it are encoded anew if the
        edit comes within a character of their border, where it could join two pre-tokens.
        """
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(deleted, 0), self.chars[1])
        first, begins = self.find(max(start - 2, 0))
        last, last_begins = self.find(min(end + 2, max(self.chars[1] - 1, 0)))
        old = "".join(self.segments[first:last + 1])
        new = old[:start - begins] + inserted + old[end - begins:]
        if len(new) > 8 * SEGMENT + len(old):  # a long insertion: the tree gets new segments
            self.build("".join([*self.segments[:first], new, *self.segments[last + 1:]]))
            return
        for i in range(first, last + 1):  # the first takes the text, so that the others keep their places
            self.segments[i] = new if i == first else ""
            self.chars[self.width + i] = len(self.segments[i])
            self.tokens[self.width + i] = self.encode(new) if i == first else 0
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for i in range(low, high + 1):
                self.add_up(i)
            low, high = low // 2, high // 2

    @property
    def text(self) -> str:
        return "".join(self.segments)


@lru_cache(2)
def _counter(ranks: str) -> Callable[[str], int]:
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """Token counts of ``docs(doc_id, text, edits)`` before and after each text's edits.

    ``edits`` is an array of structs ``start, deleted, inserted`` (character place, number of characters,
    text), applied in order; null or without elements it changes nothing.  ``ranks`` is the path of a rank file.

    Returns ``doc_id, n_tokens, edited_n_tokens, encoded_again``, the last being the characters that the edits made
    necessary to encode.  Null texts count as empty; edits beyond a text's end append; null fields of an edit
    count as 0 or empty, a null edit as none.  Repeated rows are each counted.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _counter(ranks)
        for batch in batches:
            rows = []
            for doc, text, edits in zip(batch["doc_id"], batch["text"], batch["edits"]):
                tree = SegmentTree(text, count)
                before, encoded = tree.tokens[1], tree.encoded
                for edit in edits:
                    tree.edit(edit["start"], edit["deleted"], edit["inserted"])
                rows.append((doc, before, tree.tokens[1], tree.encoded - encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "edited_n_tokens", "encoded_again"]).astype({"doc_id": batch["doc_id"].dtype})

    whole = F.transform(F.filter(F.coalesce("edits", F.array()), lambda e: e.isNotNull()), lambda e: F.struct(
        F.coalesce(e["start"], F.lit(0)).cast("long").alias("start"), F.coalesce(e["deleted"], F.lit(0)).cast("long").alias("deleted"),
        F.coalesce(e["inserted"], F.lit("")).alias("inserted")))
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), whole.alias("edits")).mapInPandas(
        run, "doc_id long, n_tokens long, edited_n_tokens long, encoded_again long")
