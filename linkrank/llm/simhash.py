"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits, found by a trie join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.groups import pair_cells, saved, unite, whole_groups
from linkrank.operators.joins import skew_safe_join

#: A-Z to a-z in UTF-8 bytes; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK = 16  #: bits that two fingerprints must share to meet; four blocks find every pair within 3 bits
FEW = 32  #: pairs of fingerprints below two trie nodes that are compared directly


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words (or null).

    A-Z are lower-cased, words end at ASCII white space, shingles are space-joined and hashed by
    XXH64 with seed 42.  A bit is 1 if it is set in over half of the hashes, repeats included.
    """
    parts = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 8192):
        octets = hashes[i:i + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed BIGINT) of every row of ``docs(doc_id, text)``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, "doc_id long, bits long")


def trie_links(keys: np.ndarray, first: np.ndarray, last: np.ndarray, depth: int, budget: int,
               at_once: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of ``keys`` that differ in at most ``budget`` bits, group by group.

    Each range first[g]:last[g] of the keys, which are sorted and distinct within it, is a binary trie whose keys share their top
    ``depth`` bits; a node is the range of the keys below it.  Pairs of nodes are followed
    down together: (node, node) leads to its children with themselves at no cost and with each
    other at one bit, and a pair is dropped when its differing bits exceed the budget.
    """
    ones: dict[int, np.ndarray] = {}  # by level: how many keys before each place have that bit
    stack = [(depth, np.stack([first, last, first, last, np.zeros_like(first)]))]
    while stack:
        level, nodes = stack.pop()
        a0, a1, b0, b1, errors = nodes
        few = (a1 - a0) * (b1 - b0) <= FEW
        if few.any():
            x0, x1, y0, y1 = a0[few], a1[few], b0[few], b1[few]
            width = y1 - y0
            size = (x1 - x0) * width
            pair = np.repeat(np.arange(len(size)), size)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            i, j = x0[pair] + k // width[pair], y0[pair] + k % width[pair]
            near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= budget)
            yield i[near], j[near]
        nodes = nodes[:, ~few]
        if not nodes.shape[1]:
            continue
        if level not in ones:
            bit = (keys >> np.uint64(63 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        c = ones[level]
        a0, a1, b0, b1, errors = nodes
        am, bm = a1 - (c[a1] - c[a0]), b1 - (c[b1] - c[b0])  # where the keys with a 1 begin
        same = a0 == b0
        below = np.concatenate([
            np.stack([a0, am, b0, bm, errors]), np.stack([am, a1, bm, b1, errors]),
            np.stack([a0, am, bm, b1, errors + 1]),
            np.stack([am, a1, b0, bm, errors + 1])[:, ~same]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
        stack += [(level + 1, below[:, i:i + at_once]) for i in range(0, below.shape[1], at_once)]


def _links(max_bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, ["block", "lo", "hi"]):
            keys, node = batch["turned"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63), batch["node"].to_numpy()
            cell = batch[["block", "lo", "hi"]].to_numpy()
            first = np.concatenate([[0], np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1])
            last = np.append(first[1:], len(batch))
            parent = np.arange(len(batch))
            some = last - first > 1
            for i, j in trie_links(keys, first[some], last[some], BLOCK, max_bits):
                unite(parent, i, j)
            linked = parent != np.arange(len(batch))
            yield pd.DataFrame({"node": node[linked], "other": node[parent[linked]]})

    return run


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` (0 to 3) bits are linked;
    ``component_id`` is the smallest doc_id that can be reached by links, itself included.

    Equal fingerprints are one node.  Two that differ in 3 bits share one of four 16-bit blocks,
    so the fingerprints are turned to begin with each block in turn and joined within each
    block's value: the trie join there begins below 16 equal bits.  A task passes on a spanning
    forest of its links, never all of them.

    Null and empty texts have fingerprint zero, linked like any other.  Repeated rows come back
    as often as they are given.  A row without doc_id gets the component of its fingerprint's
    other rows, or null if there are none.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: four blocks find no pairs beyond")
    marked = saved(fingerprints(docs, words))
    nodes = saved(marked.where("doc_id is not null").groupBy("bits")
                  .agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    n, rows = nodes.agg(F.count(F.lit(1)), F.coalesce(F.sum("copies"), F.lit(0))).first()
    # The bits turned left by a block's place; the top bit is flipped so that signed order is bit order.
    turned = F.explode(F.array(*(F.struct(
        F.lit(i).alias("place"),
        (F.shiftleft("bits", i * BLOCK).bitwiseOR(F.shiftrightunsigned("bits", 64 - i * BLOCK)) if i else F.col("bits"))
        .bitwiseXOR(F.lit(-1 << 63)).alias("turned")) for i in range(4)))).alias("t")
    blocks = nodes.select("node", turned).select(
        "node", "t.turned", (F.shiftrightunsigned("t.turned", 64 - BLOCK) * 4 + F.col("t.place")).alias("block"))
    cells = pair_cells(blocks, "block", "node", 4 * n).select("block", "lo", "hi", "turned", "node")
    links = (cells.repartition("block", "lo", "hi").sortWithinPartitions("block", "lo", "hi", "turned")
             .mapInPandas(_links(max_bits), "node long, other long"))
    groups = nodes.join(connected_components(links), "node", "left").select(
        "bits", F.coalesce("component_id", "node").alias("component_id"), "copies")
    hot = nodes.where(F.col("copies") > rows // 100 + 1000)  # under 100 fingerprints
    return (skew_safe_join(marked, groups.drop("copies"), ["bits"], "left", hot)
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
