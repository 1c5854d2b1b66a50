"""Regions of small networks made up for the tests, against plain Python."""

import random

import pytest

from linkrank.plans.regions import network_regions


def _reachable(edges, nodes):
    after = {n: {d for s, d in edges if s == n} for n in nodes}
    found = {}
    for n in nodes:
        seen, todo = {n}, [n]
        while todo:
            new = after[todo.pop()] - seen
            seen |= new
            todo += new
        found[n] = seen
    return found


def _expected(edges):
    nodes = {n for e in edges for n in e}
    reach = _reachable(edges, nodes)
    sets = [frozenset(b for b in reach[a] if a in reach[b]) for a in nodes]
    core = max(sets, key=lambda s: (len(s), -min(s)))
    region = lambda n: "core" if n in core else "in" if reach[n] & core else "out" if any(n in reach[c] for c in core) else "other"
    return {n: region(n) for n in nodes}


def _cycle(*nodes):
    return [*zip(nodes, nodes[1:]), (nodes[-1], nodes[0])]


def _random(seed, n=60, m=80):
    draw = random.Random(seed)
    return [(draw.randrange(n), draw.randrange(n)) for _ in range(m)]


@pytest.mark.parametrize("edges", [
    _random(1),
    [(5, 6), (6, 7), (9, 9), (-(2**63), 8)],  # no cycle of two: the smallest node
    # A well connected small set is found before the larger cycle it leads to; two cycles tie.
    [(a, b) for a in range(4) for b in range(4)] + [(3, 10)] + _cycle(*range(10, 17)) + [(16, 20)] + _cycle(*range(20, 27)) + [(2**63 - 1, 10)],
], ids=["random", "no-cycle", "several-cycles"])
def test_regions_match_all_paths(spark, edges):
    table = spark.createDataFrame([*edges, edges[0], (None, 1), (1, None)], "src long, dst long")
    got = network_regions(table).collect()
    want = _expected(edges)
    assert {r["node"]: r["region"] for r in got} == want and len(got) == len(want)


def test_no_edges_have_no_regions(spark):
    assert network_regions(spark.createDataFrame([(None, 1)], "src long, dst long")).collect() == []
