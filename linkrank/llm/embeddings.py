"""Near-duplicate embeddings: a forest of random-projection trees, compared within leaves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.groups import pair_cells, saved, unite, whole_groups
from linkrank.operators.joins import skew_safe_join

SAMPLE = 20_000  #: vectors that the trees' splits are fitted on, at most
LEAF = 200  #: vectors that a leaf should hold
TREES = 5
SPILL = 1.0  #: width of the band around a split that goes to both sides, in distances of two vectors just near enough
PLACES = np.linspace(0.25, 0.75, 11)  #: shares of a node left of its split that are tried
WIDEST = 0.25  #: share of a node's vectors that may lie in that band; with more the node isn't split there
TRIES = 8  #: directions in a row that may split no node before the tree is done


class Tree:
    """Random splits of unit vectors of one dimension, fitted on a sample.

    A level has one random direction; each node is split along it where it is emptiest, near its
    middle.  Vectors in a band around the split go to both children.  The band is as wide as near
    vectors lie apart, whatever the node holds, so they seldom part.  A node that is hardly wider than the band, such as a group of
    near copies, isn't split.  Splits go on until the leaves should hold ``LEAF`` of all ``n``
    vectors, too little of the sample is left or no direction splits a node.
    """

    def __init__(self, sample: np.ndarray, n: int, seed: int, near: float):
        draw = np.random.default_rng(seed)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # direction, band of each node, children
        least = max(32, LEAF * len(sample) / max(n, 1))
        nodes, idle = [np.arange(len(sample))], 0
        while idle < TRIES and max(map(len, nodes)) > least:
            direction = draw.standard_normal(sample.shape[1])
            along = sample @ direction
            bands, children, below = np.full((len(nodes), 2), np.inf), np.zeros((len(nodes), 2), np.int64), []
            for k, node in enumerate(nodes):
                own = along[node]
                children[k] = len(below)
                if len(node) > least:
                    ordered = np.sort(own)
                    lows = ordered[(len(own) * PLACES).astype(int)] - SPILL * near / 2
                    inside = np.searchsorted(ordered, lows + SPILL * near, "right") - np.searchsorted(ordered, lows)
                    low = lows[inside.argmin()]
                    high = low + SPILL * near
                    left, right = own <= high, own >= low
                    if inside.min() <= WIDEST * len(own) and not (left.all() or right.all()):
                        bands[k], children[k, 1] = (low, high), len(below) + 1
                        below += [node[left], node[right]]
                        continue
                below.append(node)
            idle = idle + 1 if len(below) == len(nodes) else 0
            if not idle:
                self.levels.append((direction, bands, children))
                nodes = below

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each vector belongs to."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for direction, bands, children in self.levels:
            along = (vectors @ direction)[row]
            left, right = along <= bands[node, 1], along >= bands[node, 0]
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([children[node[left], 0], children[node[right], 1]])
        return row, node


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # very large and very small ones don't overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _to_leaves(forest: dict[int, list[Tree]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                unit, out = _unit(part["vector"]), []
                for t, tree in enumerate(forest.get(size, [None])):
                    row, leaf = tree.leaves(unit) if tree else (np.arange(len(part)), np.zeros(len(part), np.int64))
                    out.append((row, (size * TREES + t) << 32 | leaf))
                row, leaf = (np.concatenate(x) for x in zip(*out))
                order = np.lexsort((leaf, row))
                own = np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(part)))[:-1])
                yield pd.DataFrame({"node": part["node"], "copies": part["copies"], "vector": part["vector"], "leaves": own})

    return run


def _meet_before(a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Whether each row of a and each of b have a leaf in common that is smaller than ``leaf``."""
    shared = np.intersect1d(a, b)
    shared = shared[(shared >= 0) & (shared < leaf)]

    def marks(leaves: np.ndarray) -> np.ndarray:
        out = np.zeros((len(leaves), len(shared)), np.float32)
        row, k = np.nonzero(np.isin(leaves, shared))
        out[row, np.searchsorted(shared, leaves[row, k])] = 1
        return out

    return marks(a) @ marks(b).T > 0


def _compare(least: float, block: int = 1000):
    def links(unit, leaves, leaf, chunk, crossing):
        """Rows i and j with near pairs, which pairs are near, and which of them have no earlier leaf in common.

        The latter are counted here, so each pair counts once over all cells.
        """
        for a in range(0, len(unit), block):
            for b in range(a, len(unit), block):
                near = unit[a:a + block] @ unit[b:b + block].T >= least
                if crossing:
                    near &= chunk[a:a + block, None] != chunk[b:b + block]
                if a == b:
                    near = np.triu(near, 1)
                i, j = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                if len(i):
                    near = near[np.ix_(i, j)]
                    yield i + a, j + b, near, near & ~_meet_before(leaves[i + a], leaves[j + b], leaf)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, ["leaf", "lo", "hi"]):
            for (leaf, lo, hi), cell in batch.groupby(["leaf", "lo", "hi"]):
                if len(cell) < 2:
                    continue
                unit, width = _unit(cell["vector"]), cell["leaves"].map(len).max()
                leaves = np.array([np.pad(x, (0, width - len(x)), constant_values=-1) for x in cell["leaves"]])
                node, copies = cell["node"].to_numpy(), cell["copies"].to_numpy()
                parent, n_links = np.arange(len(cell)), np.zeros(len(cell), np.int64)
                for i, j, near, own in links(unit, leaves, leaf, cell["chunk"].to_numpy(), lo != hi):
                    x, y = np.nonzero(near & (parent[i][:, None] != parent[j]))
                    unite(parent, i[x], j[y])
                    n_links[i] += own @ copies[j]
                    n_links[j] += own.T @ copies[i]
                some = (n_links > 0) | (parent != np.arange(len(cell)))
                yield pd.DataFrame({"node": node[some], "other": node[parent[some]], "n_links": n_links[some]})

    return run


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine, in double precision, is at least ``least``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest vec_id
    that can be reached by links, itself included, and ``kept`` marks the rows of that id.

    Equal vectors are one node with a count.  The others are compared within the leaves of
    ``TREES`` trees whose splits are fitted on at most ``SAMPLE`` vectors, chosen by hash; all
    vectors are put into the trees.  The trees can miss a pair near the threshold, in large groups no
    more than elsewhere; none below it is linked.  A large leaf is spread over many
    tasks, and a task passes on counts and a spanning forest, never all its pairs.

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing,
    and vectors of different lengths don't link with each other.  Each repeated row counts as a
    row of its own.  A row without vec_id is linked with nothing.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = (F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = rows.withColumn("vector", F.when(sound, F.transform("vector", lambda x: x + F.lit(0.0))))
    nodes = saved(rows.where("vector is not null").groupBy("vector")
                  .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    sizes = {r["size"]: r["n"] for r in nodes.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n")).limit(100).collect()}
    sample = nodes.select("vector").orderBy(F.xxhash64("node")).limit(SAMPLE).toPandas()["vector"]
    forest = {}
    for size, n in sizes.items():
        if len(own := sample[sample.map(len) == size]):
            unit = _unit(own)
            forest[size] = [Tree(unit, n, seed, np.sqrt(max(0, 2 - 2 * least))) for seed in range(TREES)]
    placed = saved(nodes.mapInPandas(_to_leaves(forest), "node long, copies long, vector array<double>, leaves array<long>"))
    in_leaves = placed.select("node", "copies", "vector", "leaves", F.explode("leaves").alias("leaf"))
    n = placed.agg(F.coalesce(F.sum(F.size("leaves")), F.lit(0))).first()[0]
    cells = pair_cells(in_leaves, "leaf", "node", n, cell_rows=20_000)
    found = saved(cells.repartition("leaf", "lo", "hi").sortWithinPartitions("leaf", "lo", "hi")
                  .mapInPandas(_compare(least), "node long, other long, n_links long"))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = (nodes.join(counts, "node", "left").join(connected_components(found.select("node", "other")), "node", "left")
              .select("vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "node").alias("component_id")))
    copies = nodes.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    hot = nodes.where(F.col("copies") > copies // 100 + 1000)  # under 100 vectors
    return (skew_safe_join(rows, linked, ["vector"], "left", hot)
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
