"""A brute-force, single-machine statement of the link score, for tests on small graphs."""

from collections import Counter, defaultdict


def rank(edges, dedupe=True, backlinks=True, reset=0.15, tol=0.001, max_iter=25, initial=None):
    """Returns (final ranks dict, iterations run, list of per-iteration (n_in, max_delta))."""
    e = Counter(edges)
    if dedupe:
        e = Counter({k: 1 for k in e})
    srcs = {s for s, _ in e}
    g = Counter(e)
    if backlinks:
        for (u, s), m in e.items():
            if s not in srcs:
                g[(s, u)] += m
    out = Counter()
    for (u, _), m in g.items():
        out[u] += m
    r = {u: 1.0 for u in out}
    if initial:
        r = {u: initial.get(u, 1.0) for u in out}
    history = []
    i = 0
    while True:
        if i >= max_iter or not r:
            break
        sums = defaultdict(float)
        for (u, v), m in g.items():
            if u in r:
                sums[v] += r[u] * m / out[u]
        new = {v: reset + (1 - reset) * s for v, s in sums.items()}
        shared = [abs(new[v] - r[v]) for v in new if v in r]
        d = max(shared) if shared else None
        history.append((len(r), d))
        r = new
        i += 1
        if tol is not None and (d is None or d < tol):
            break
        if not r:
            break
    return r, i, history
