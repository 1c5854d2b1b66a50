"""Document fingerprints from closed syncmers, by built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDE = 2**30  #: an anchor is hash * 2 * SIDE + position; the bit between tells two texts apart
SLACK = 16  #: words by which the shifts of two anchors may differ


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """A text's fingerprint: all its anchors, each with its first position, as numbers sorted by hash.

    Words are runs without white space (longer ones count as several words of 16 characters).
    Three words in a row are an anchor if the smallest of their hashes is the first or the last:
    a closed syncmer.  Whether they are depends on these words alone, so the same passage has the same
    anchors in every text, at positions that differ by one shift.  Equal texts have equal
    fingerprints.  Fewer than three words are one anchor; a text without words has an empty
    fingerprint, and so has null.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S{1,16}"), F.lit(0))
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def placed(value: Column, i: Column) -> Column:
        return F.shiftleft(F.shiftrightunsigned(value, 32), 31) + i

    def triples(h: Column) -> Column:
        def anchor(x: Column, i: Column) -> Column:
            second, third = F.get(h, i + 1), F.get(h, i + 2)
            return F.when(F.least(x, third) <= second, placed(F.xxhash64(x, second, third), i))

        return F.when(F.size(h) > 2, F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), anchor)).when(
            F.size(h) > 0, F.array(placed(F.xxhash64(h), F.lit(0)))).otherwise(F.array().cast("array<bigint>"))

    def first(all_: Column) -> Column:
        return F.filter(all_, lambda a, i: (i == 0) | (_hash(a) != _hash(F.get(all_, i - 1))))

    return _let(F.sort_array(F.array_compact(_let(hashes, triples))), first)


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, 31)


def written(prints: Column) -> Column:
    """A fingerprint as text: ``hash:position`` of each anchor."""
    return F.lower(F.array_join(F.transform(prints, lambda a: F.concat(
        F.lpad(F.hex(_hash(a)), 8, "0"), F.lit(":"), a.bitwiseAND(F.lit(SIDE - 1)).cast("string"))), " "))


def likeness(a: Column, b: Column, slack: int = SLACK) -> Column:
    """How much two fingerprints' texts have in common, from 0 to 1 (equal fingerprints).

    Of the anchors of both texts together, those count that are in both at about the same
    shift, the most common one.  From their share j follows 2j / (1 + j), the share of the two
    texts' anchors that they have in common.
    """

    def shifts(all_: Column) -> Column:
        # An anchor of both texts stands here twice in a row, that of the first text before the other's.
        return F.array_compact(F.transform(all_, lambda x, i: F.when(
            _hash(x) == _hash(F.get(all_, i + 1)), F.get(all_, i + 1) - x - SIDE)))

    def most(s: Column) -> Column:
        # A window over the sorted shifts that grows when the next one fits and else moves on: it ends as large as the fullest.
        left = F.aggregate(s, F.lit(0), lambda start, x: start + F.when(x - F.get(s, start) > 2 * slack, 1).otherwise(0))
        return F.struct((F.size(s) - left).alias("most"), F.size(s).alias("common"))

    def share(found: Column) -> Column:
        return _let(found["most"] / (F.size(a) + F.size(b) - found["common"]), lambda j: 2 * j / (1 + j))

    both = F.sort_array(F.concat(a, F.transform(b, lambda x: x + SIDE)))
    return (F.when(a == b, F.lit(1.0)).when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0))
            .otherwise(_let(_let(F.sort_array(_let(both, shifts)), most), share)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs(doc_id, text)``, repeated or not."""
    return docs.select(F.col("doc_id").cast("long"), written(fingerprint(F.col("text").cast("string"))).alias("fingerprint"))
