"""Accounts with followers in common, against plain Python."""

import itertools
import random

import pytest
from graphs import edges_df

from linkrank.plans import followers


def _sets(edges):
    found = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            found.setdefault(b, set()).add(a)
    return found


@pytest.fixture(scope="module")
def graph():
    """Made-up follows: busy accounts, groups followed by the same or nearly the same people, repeats, gaps and self-loops."""
    draw = random.Random(5)
    edges = [(draw.randrange(300), 1000 + min(int(draw.paretovariate(0.6)), 80)) for _ in range(2500)]
    for group in range(12):
        fans = draw.sample(range(300), 12)
        edges += [(f, 2000 + 10 * group + i) for i in range(6) for f in fans if i < 3 or draw.random() < 0.8]
    return edges + edges[:50] + [(None, 1001), (5, None), (7, 7), (1001, 1002)]


def test_similar_audiences(spark, graph):
    sets = {n: s for n, s in _sets(graph).items() if len(s) >= 3}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if shared / either >= 0.25:
            want[a, b] = (shared, pytest.approx(shared / either))
    rows = followers.similar_audiences(edges_df(spark, graph)).collect()
    got = {(r["node_a"], r["node_b"]): (r["shared"], r["similarity"]) for r in rows}
    assert len(rows) == len(got) >= 0.9 * len(want) > 100
    assert all(want[pair] == values for pair, values in got.items())
    assert {p for p in want if sets[p[0]] == sets[p[1]]} <= set(got)


@pytest.mark.parametrize("candidates", [2, 1000])
def test_widest_reach(spark, graph, candidates):
    sets, reached, want = _sets(graph), set(), []
    for position in range(1, 11):
        node = min(sets, key=lambda n: (-len(sets[n] - reached), n))
        new = len(sets[node] - reached)
        if not new:
            break
        reached |= sets[node]
        want.append((position, node, new, len(reached)))
    assert [tuple(r) for r in followers.widest_reach(edges_df(spark, graph), candidates=candidates).orderBy("position").collect()] == want


def test_widest_reach_stops_when_all_are_reached(spark):
    got = followers.widest_reach(edges_df(spark, [(1, 9), (2, 9), (2, 8), (3, 7), (3, 6)]), candidates=1)
    assert [tuple(r) for r in got.orderBy("position").collect()] == [(1, 9, 2, 2), (2, 6, 1, 3)]


def test_no_edges(spark):
    assert followers.similar_audiences(edges_df(spark, [])).count() == 0
    assert followers.widest_reach(edges_df(spark, [])).count() == 0
