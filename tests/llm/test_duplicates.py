"""Near-duplicates, fingerprints and shards against brute force."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkrank.llm import components, embeddings, groups, sharding, simhash, syncmers


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in itertools.combinations(nodes, 2):
            if linked(a, b):
                label[a] = label[b] = min(label[a], label[b])
    return label


def test_components(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 160)}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**12 - 1), min_size=2, max_size=80, unique=True))
def test_trie_finds_exactly_the_near_pairs(low):
    keys = np.sort(np.array([(x >> 6) << 40 | x & 63 for x in low], np.uint64))
    old, simhash.FEW = simhash.FEW, 1
    try:
        found = {(int(a), int(b)) for i, j in simhash.trie_links(keys, np.array([0]), np.array([len(keys)]), 0, 3)
                 for a, b in zip(np.minimum(i, j), np.maximum(i, j))}
    finally:
        simhash.FEW = old
    assert found == {(a, b) for a, b in itertools.combinations(range(len(keys)), 2) if int(keys[a] ^ keys[b]).bit_count() <= 3}


def test_near_duplicate_documents(spark):
    draw = np.random.default_rng(3)
    words = lambda n: " ".join(f"w{x}" for x in draw.integers(0, 5000, n))
    long = words(900)
    texts = [None, "", "one", "ONE", words(300), long, long.replace("w1", "v1", 1), long.upper(), long + " end"] + [words(50) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame([*rows, (4, texts[4]), (None, "one")], "doc_id long, text string")).collect()}
    bits = {i: simhash.fingerprint(t) for i, t in rows}
    want = smallest_reachable(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    assert {i: got[i]["component_id"] for i in bits} == want
    assert got[0]["fingerprint"] == "0" * 16 and got[None]["component_id"] == 2
    assert got[7]["component_id"] == 5


def test_large_keys_are_spread_and_every_pair_meets_once(spark):
    rows = spark.range(40).select(F.lit(1).alias("key"), F.col("id").alias("member")).unionByName(
        spark.createDataFrame([(2, 100), (2, 101)], "key int, member long"))
    cells = groups.pair_cells(rows, "key", "member", 42, cell_rows=10).toPandas()
    assert cells.groupby(["key", "lo", "hi"]).size().max() < 40
    met = []
    for (_, lo, hi), cell in cells.groupby(["key", "lo", "hi"]):
        met += [tuple(sorted((a.member, b.member))) for a, b in itertools.combinations(cell.itertuples(), 2) if lo == hi or a.chunk != b.chunk]
    assert sorted(met) == sorted([*itertools.combinations(range(40), 2), (100, 101)])


def test_embeddings_against_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((60, 32))
    x = np.concatenate([centres, *(centres[:20] + s * draw.standard_normal((20, 32)) for s in (0.05, 0.1, 0.2, 0.3))])
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0], x[3].tolist()]
    vectors = x.tolist() + odd
    got = embeddings.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    unit = np.concatenate([x, x[3:4]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    ids = [*range(len(x)), len(vectors) - 1]
    true = near.sum(axis=1) - 1
    assert (got.loc[ids, "n_links"].to_numpy() <= true).all() and got["n_links"].sum() >= 0.9 * true.sum()
    assert got.loc[len(vectors) - 1, "component_id"] == 3
    assert (got.loc[range(len(x), len(x) + 6), "n_links"] == 0).all()


def test_a_large_group_of_near_copies_keeps_its_links(spark):
    draw = np.random.default_rng(8)
    x = draw.standard_normal((12_000, 32))
    x[:4000] = x[0] + 0.225 * x[:4000]
    got = embeddings.near_duplicates(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).toPandas()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    links = got.sort_values("vec_id")["n_links"].to_numpy()
    assert (links <= true).all() and links.sum() >= 0.99 * true.sum()


def test_fingerprints(spark):
    draw = np.random.default_rng(9)
    words = [f"w{x}" for x in draw.integers(0, 10**6, 600)]
    other = " ".join(f"v{x}" for x in draw.integers(0, 10**6, 600))
    text, moved = " ".join(words), " ".join(["new", "start", *words[:400]])
    rows = spark.createDataFrame([(text, text), (text, moved), (text, other), ("", None), ("", "a"), ("a b", "a b")], "a string, b string")
    near = [r[0] for r in rows.select(syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b")))).collect()]
    assert near[0] == near[3] == near[5] == 1 and near[2] == near[4] == 0
    assert near[1] == pytest.approx(0.8, abs=0.15)


def test_a_passage_shared_by_long_texts_is_found(spark):
    draw = np.random.default_rng(10)
    one, two = ([f"{c}{x}" for x in draw.integers(0, 10**9, 20_000)] for c in "vw")
    two[12_000:12_060] = one[3000:3060]
    rows = spark.createDataFrame([(" ".join(one), " ".join(two))], "a string, b string")
    a, b = syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b"))
    near, n = rows.select("*", a.alias("x"), b.alias("y")).select(syncmers.likeness(F.col("x"), F.col("y")), F.size("x")).first()
    assert n > 12_000 and 25 / n < near < 58 / n


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=8), st.integers(1, 4))
def test_cuts_have_the_smallest_largest_shard(sizes, shards):
    largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts))
    cuts = sharding.minimax_cuts(np.array(sizes), shards)
    assert cuts == sorted(cuts) and cuts[-1] == len(sizes)
    assert largest(cuts) == min(largest([*c, len(sizes)]) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))


def test_shards_keep_equal_texts_together(spark):
    rows = [(i, f"text {i % 150} " + "x" * (i % 7)) for i in range(600)] + [(None, None), (601, ""), (5, "text 5 xxxxx")]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas()
    assert len(got) == len(rows) and got["shard"].nunique() == 4
    assert got.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
