"""Repeated lines, divergence of sources and spelling variants against plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import divergence, line_runs, spelling

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_repeated_lines(rows, least_chars, least_docs):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(SMALL)
    place = lambda doc: -2**63 if doc is None else doc
    holders = defaultdict(list)
    for doc, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(place(doc))
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs or max(holders[key(x)]) == place(doc)]
        yield doc, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_repeated_lines(spark):
    draw = np.random.default_rng(4)
    lines = [f"Line {i} " + "éÉ"[i % 2] * (i % 30) for i in range(60)]
    made = lambda: "\n".join(x.upper() + " \t" if draw.random() < 0.2 else x for x in draw.choice(lines, draw.integers(0, 12)))
    rows = [(int(i), made()) for i in draw.permutation(200)] + [(7, "x\n" + lines[20]), (7, "x\n" + lines[20]), (None, lines[20] + "\n\n"), (None, None), (900, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, id int")
    for batches in (1, 10):  # one run alone, and two levels of merged ones
        got = line_runs.drop_repeated_lines(docs, least_chars=12, batches=batches).collect()
        assert sorted(map(tuple, got), key=str) == sorted(without_repeated_lines(rows, 12, 3), key=str)
    assert line_runs.drop_repeated_lines(docs.limit(0)).count() == 0


def test_source_divergence(spark):
    draw = np.random.default_rng(6)
    words = [f"{a}{b}" for a in ("Ab", "é", "zé", "q") for b in "abcdefgh"]
    rows = [(str(draw.choice(["x", "y"])), str(draw.choice(["s", "t", "ü"])), " 1 ".join(draw.choice(words, draw.integers(0, 9)))) for _ in range(150)]
    rows += [("x", "s", None), (None, "s", "one"), (None, None, "two"), ("y", "only", "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, total int")
    got = {tuple(r) for r in divergence.source_divergence(docs, least_docs=8, top=4).collect()}

    n, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(SMALL))
        n[lang, source].update(terms)
        held[lang].update(set(terms))
    want = set()
    f = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, docs_with in held.items():
        kept = [t for t, c in docs_with.items() if c >= 8]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        own = {s: share(c) for (x, s), c in n.items() if x == lang}
        whole = share(sum((c for (x, _), c in n.items() if x == lang), Counter()))
        for s, p in own.items():
            pairs = [(o, sum(f(p[t], own[o][t]) for t in kept)) for o in own if o != s]
            best = [(t, f(p[t], whole[t])) for t in kept if n[lang, s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", best, 4)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                want |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(ordered, 1)}
    assert got == want and len(want) > 25
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_counts_beyond_64_bits_stay_exact():
    assert divergence.shares(np.array([10**12, 0]), 3 * 10**12, 5).tolist() == [1 + 10**9 * (10**12 + 2) // (3 * 10**12 + 10), 1]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=40))
def test_sums_over_runs_equal_sums_over_terms(counts):
    p, q = (np.array(column) * 1000 + 1 for column in zip(*counts))
    assert divergence.pair_sum(divergence.runs_of(p), divergence.runs_of(q)) == divergence.gap(p, q).sum()


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark):
    draw = np.random.default_rng(12)
    words = {"".join(draw.choice(list("abé"), draw.integers(6, 11))): int(draw.integers(1, 2000)) for _ in range(400)}
    got = {r["word"]: r for r in spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert got.keys() == words.keys()
    for word, n in words.items():
        near = [w for w in words if one_edit(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form = best if near and words[best] >= 5 * n else None
        row = got[word]
        assert (row["n_near"], row["form"], row["form_n"]) == (len(near), form, words.get(form))
        assert row["root"] == (got[form]["root"] if form else word)
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted(spark):
    rows = [(1, "Straße STRASSE, Élan vital×3 naïve-naïve 日本語abc"), (2, None), (None, "naïve"), (1, "Straße")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert dict(spelling.count_words(docs, 4).collect()) == {"straße": 2, "strasse": 1, "Élan": 1, "vital×": 1, "naïve": 3}
    assert sum(dict(spelling.count_words(docs, 1, typo_every=2).collect()).values()) == 9
