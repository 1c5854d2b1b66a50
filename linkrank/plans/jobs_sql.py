"""DuckDB SQL stating what the jobs in :mod:`linkrank.plans.jobs` return.

Each constant is a query over the input tables registered as views under their own
names (``edge_lines``, ``follows``, ``follow_events``, ``accounts``).  They are an
independent statement of the results, used by the tests: the ranking is a single
recursive query whose stop test runs inside the recursion, so it shares no code
with the Spark implementation.  Scores are rounded exactly as the jobs round them.
"""

from __future__ import annotations

# Lines that are edges under the strict grammar, with their integers.
_EDGE_LINES = r"""
parsed AS (
  SELECT file_name, line_no, value,
         TRY_CAST(regexp_extract(value, '^([+-]?[0-9]+) ([+-]?[0-9]+)', 1) AS BIGINT) AS s,
         TRY_CAST(regexp_extract(value, '^([+-]?[0-9]+) ([+-]?[0-9]+)', 2) AS BIGINT) AS d,
         coalesce(regexp_full_match(value, '[+-]?[0-9]+ [+-]?[0-9]+( (?s:.*))?'), false) AS shaped
  FROM edge_lines),
keyed AS (SELECT file_name, line_no, s AS src, d AS dst FROM parsed
          WHERE shaped AND s IS NOT NULL AND d IS NOT NULL),
edges AS (SELECT src, dst FROM keyed)"""

_FOLLOW_EDGES = """
edges AS (SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL)"""

# The follows table after the events: per pair the latest action wins; at equal times
# an event beats a snapshot row, then the larger event_id.
_CURRENT_FOLLOWS = """
firsts AS (SELECT * FROM follow_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
actions AS (
  SELECT src, dst, created_at AS ts, 0 AS kind, NULL::BIGINT AS event_id, 'follow' AS action, origin
  FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION ALL
  SELECT src, dst, event_ts, 1, event_id, lower(trim(action)), client FROM firsts
  WHERE src IS NOT NULL AND dst IS NOT NULL AND lower(trim(action)) IN ('follow', 'unfollow')),
winners AS (
  SELECT * FROM actions
  QUALIFY row_number() OVER (PARTITION BY src, dst
          ORDER BY ts DESC, kind DESC, event_id DESC NULLS LAST, coalesce(origin, '') DESC) = 1),
current AS (SELECT src, dst, ts AS followed_at, origin FROM winners WHERE action = 'follow')"""


def _ranking(dedupe: bool, backlinks: bool, tol: float | None, max_iter: int, reset: float = 0.15,
             edges: str = "edges") -> str:
    """CTEs g, w, r: the repaired graph, its weights, and the ranks of every iteration."""
    e = f"SELECT DISTINCT src, dst FROM {edges}" if dedupe else f"SELECT src, dst FROM {edges}"
    back = ("UNION ALL SELECT dst, src FROM e WHERE dst NOT IN (SELECT src FROM e)" if backlinks else "")
    go_on = "true" if tol is None else f"r.max_delta >= {tol!r}"
    return f"""
e AS MATERIALIZED ({e}),
g AS (SELECT src, dst FROM e {back}),
w AS MATERIALIZED (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS weight FROM g),
r(iteration, node, rank, max_delta) AS (
  SELECT DISTINCT 0, src, 1.0::DOUBLE, 'inf'::DOUBLE FROM w
  UNION ALL
  SELECT n.iteration, n.node, n.rank, max(abs(n.rank - p.rank)) OVER ()
  FROM (SELECT r.iteration + 1 AS iteration, w.dst AS node,
               {reset!r}::DOUBLE + {1.0 - reset!r}::DOUBLE * sum(r.rank * w.weight) AS rank
        FROM r JOIN w ON w.src = r.node
        WHERE r.iteration < {max_iter} AND {go_on}
        GROUP BY 1, 2) n
  LEFT JOIN r p ON p.node = n.node),
final AS (SELECT node, rank FROM r WHERE iteration = (SELECT max(iteration) FROM r))"""


_STANDALONE = _ranking(True, True, 0.001, 25)
_MULTIGRAPH_BACKLINKS = _ranking(False, True, 30.0, 25)
_MULTIGRAPH_PLAIN = _ranking(False, False, 30.0, 25)

_ROUND = "round({} + 1e-9, 6)"


def _r(col: str) -> str:
    return _ROUND.format(col)


def _top(k: int) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS position, node, "
            f"{_r('rank')} AS rank FROM final ORDER BY rank DESC, node LIMIT {k}")


# ---- parsing and graph operators -----------------------------------------------------------

PARSED_EDGES = f"WITH {_EDGE_LINES} SELECT src, dst FROM edges"
REVERSED_EDGES = f"WITH {_EDGE_LINES} SELECT dst AS src, src AS dst FROM edges"
DISTINCT_EDGES = f"WITH {_EDGE_LINES} SELECT DISTINCT src, dst FROM edges"
SOURCE_NODES = f"WITH {_EDGE_LINES} SELECT DISTINCT src AS node FROM edges"
DESTINATION_NODES = f"WITH {_EDGE_LINES} SELECT DISTINCT dst AS node FROM edges"
ALL_NODES = f"WITH {_EDGE_LINES} SELECT src AS node FROM edges UNION SELECT dst FROM edges"
SINK_NODES = f"WITH {_EDGE_LINES} SELECT dst AS node FROM edges EXCEPT SELECT src FROM edges"
ONE_SIDED_NODES = f"""WITH {_EDGE_LINES}
(SELECT src AS node, 'src' AS side FROM edges EXCEPT SELECT dst, 'src' FROM edges)
UNION ALL
(SELECT dst AS node, 'dst' AS side FROM edges EXCEPT SELECT src, 'dst' FROM edges)"""
BACKLINK_EDGES = f"""WITH {_EDGE_LINES}
SELECT dst AS src, src AS dst FROM edges WHERE dst NOT IN (SELECT src FROM edges)"""
EDGES_WITH_BACKLINKS = f"""WITH {_EDGE_LINES}
SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges WHERE dst NOT IN (SELECT src FROM edges)"""

_REPAIRED = f"""{_EDGE_LINES},
e AS (SELECT DISTINCT src, dst FROM edges),
g AS (SELECT src, dst FROM e UNION ALL SELECT dst, src FROM e WHERE dst NOT IN (SELECT src FROM e)),
deg AS (SELECT src, count(*) AS out_degree FROM g GROUP BY src),
w AS (SELECT g.src, g.dst, 1.0::DOUBLE / deg.out_degree AS weight FROM g JOIN deg USING (src)),
step AS (SELECT dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(weight) AS rank FROM w GROUP BY dst)"""

REPAIRED_NODE_WEIGHTS = f"WITH {_REPAIRED} SELECT src AS node, out_degree, 1.0::DOUBLE / out_degree AS weight FROM deg"
REPAIRED_EDGE_WEIGHTS = f"WITH {_REPAIRED} SELECT src, dst, weight FROM w"
REPAIRED_INITIAL_RANKS = f"WITH {_REPAIRED} SELECT src AS node, 1.0::DOUBLE AS rank FROM deg"
FIRST_CONTRIBUTIONS = f"WITH {_REPAIRED} SELECT src, dst AS node, weight AS contribution FROM w"
FIRST_RANK_STEP = f"WITH {_REPAIRED} SELECT node, {_r('rank')} AS rank FROM step"
FIRST_RANK_DELTA = f"""WITH {_REPAIRED}
SELECT node, {_r('abs(rank - 1.0)')} AS delta FROM step WHERE node IN (SELECT src FROM deg)"""
FIRST_MAX_DELTA = f"""WITH {_REPAIRED}
SELECT {_r('max(abs(rank - 1.0))')} AS max_delta FROM step WHERE node IN (SELECT src FROM deg)"""

GRAPH_STATS = f"""WITH {_EDGE_LINES},
e AS (SELECT DISTINCT src, dst FROM edges),
s AS (SELECT dst AS node FROM e EXCEPT SELECT src FROM e)
SELECT (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)) AS n_nodes,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM e) AS n_distinct_edges,
       (SELECT count(*) FROM s) AS n_sinks,
       (SELECT count(*) FROM e WHERE dst IN (SELECT node FROM s)) AS n_backlinks"""

GRAPH_LOAD_SUMMARY = f"""WITH {_EDGE_LINES},
e AS (SELECT DISTINCT src, dst FROM edges)
SELECT (SELECT count(*) FROM edge_lines) AS n_lines,
       (SELECT count(*) FROM edge_lines) - (SELECT count(*) FROM edges) AS n_invalid,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM e) AS n_distinct_edges,
       (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)) AS n_nodes,
       (SELECT count(*) FROM (SELECT dst FROM e EXCEPT SELECT src FROM e)) AS n_sinks"""

GRAPH_STATS_PER_FILE = f"""WITH {_EDGE_LINES},
files AS (SELECT file_name, count(*) AS n_lines FROM edge_lines GROUP BY file_name),
ec AS (SELECT file_name, count(*) AS n_edges, count(DISTINCT (src, dst)) AS n_distinct_edges
       FROM keyed GROUP BY file_name),
nd AS (SELECT file_name, count(*) AS n_nodes FROM
         (SELECT file_name, src AS n FROM keyed UNION SELECT file_name, dst FROM keyed) GROUP BY file_name),
sk AS (SELECT file_name, count(*) AS n_sinks FROM
         (SELECT file_name, dst FROM keyed EXCEPT SELECT file_name, src FROM keyed) GROUP BY file_name)
SELECT file_name, n_lines, coalesce(n_edges, 0) AS n_edges, coalesce(n_distinct_edges, 0) AS n_distinct_edges,
       coalesce(n_nodes, 0) AS n_nodes, coalesce(n_sinks, 0) AS n_sinks
FROM files LEFT JOIN ec USING (file_name) LEFT JOIN nd USING (file_name) LEFT JOIN sk USING (file_name)"""

IN_DEGREE_COUNTS = f"""WITH {_EDGE_LINES}
SELECT dst AS node, count(*) AS in_edges, count(DISTINCT src) AS followers FROM edges GROUP BY dst"""

OUT_DEGREE_DISTRIBUTION = f"""WITH {_EDGE_LINES},
n AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
d AS (SELECT src AS node, count(DISTINCT dst) AS out_degree FROM edges GROUP BY src)
SELECT coalesce(out_degree, 0) AS out_degree, count(*) AS n_nodes FROM n LEFT JOIN d USING (node) GROUP BY 1"""

SELF_LOOP_NODES = f"""WITH {_EDGE_LINES}
SELECT src AS node, count(*) AS copies FROM edges WHERE src = dst GROUP BY src"""

REPEATED_EDGES = f"""WITH {_EDGE_LINES}
SELECT src, dst, count(*) AS copies, count(DISTINCT file_name) AS files FROM keyed
GROUP BY src, dst HAVING count(*) >= 2"""

BACKLINK_HUBS = f"""WITH {_EDGE_LINES},
e AS (SELECT DISTINCT src, dst FROM edges),
g AS (SELECT src, dst, 0 AS b FROM e UNION ALL SELECT dst, src, 1 FROM e WHERE dst NOT IN (SELECT src FROM e)),
deg AS (SELECT src AS node, count(*) AS out_degree, sum(b) AS backlinks FROM g GROUP BY src)
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, node) AS INTEGER) AS position, node, out_degree,
       CAST(backlinks AS BIGINT) AS backlinks, out_degree / (SELECT count(*) FROM g)::DOUBLE AS share
FROM deg ORDER BY out_degree DESC, node LIMIT 20"""

KEYED_EDGES = f"WITH {_EDGE_LINES} SELECT file_name, line_no, src, dst FROM keyed"

ANY_DIALECT_EDGES = r"""
WITH t AS (SELECT file_name, line_no, value,
                  string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[ \t]+') AS f
           FROM edge_lines
           WHERE NOT (value = '' OR regexp_matches(value, '^\s*#'))),
p AS (SELECT file_name, line_no,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
             CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
      FROM t)
SELECT file_name, line_no, src, dst FROM p WHERE src IS NOT NULL AND dst IS NOT NULL"""

FOLLOW_EDGES = "SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL"

DANGLING_ACCOUNT_REFERENCES = """
WITH refs AS (SELECT src AS node, 1 AS s, 0 AS d FROM follows WHERE src IS NOT NULL
              UNION ALL SELECT dst, 0, 1 FROM follows WHERE dst IS NOT NULL)
SELECT node, CAST(sum(s) AS BIGINT) AS as_src, CAST(sum(d) AS BIGINT) AS as_dst FROM refs
WHERE node NOT IN (SELECT node_id FROM accounts) GROUP BY node"""

TOP_FOLLOWED_ACCOUNTS = """
WITH f AS (SELECT dst AS node, count(DISTINCT src) AS followers FROM follows
           WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst),
best AS (SELECT CAST(row_number() OVER (ORDER BY followers DESC, node) AS INTEGER) AS position, node, followers
         FROM f ORDER BY followers DESC, node LIMIT 10),
acc AS (SELECT DISTINCT ON (node_id) node_id, handle FROM accounts)
SELECT position, node, followers, handle FROM best LEFT JOIN acc ON acc.node_id = best.node"""

FOLLOWERS_PER_ACCOUNT = """
SELECT dst AS node, count(DISTINCT src)::DOUBLE AS followers_estimate FROM follows
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst"""

CURRENT_FOLLOWS = f"WITH {_CURRENT_FOLLOWS} SELECT src, dst, followed_at, origin FROM current"


# ---- the ranking jobs -------------------------------------------------------------------

STANDALONE_RANKS = f"WITH RECURSIVE {_EDGE_LINES}, {_STANDALONE} SELECT node, {_r('rank')} AS rank FROM final"
STANDALONE_TOP_TEN = f"WITH RECURSIVE {_EDGE_LINES}, {_STANDALONE} {_top(10)}"
STANDALONE_TOP_HUNDRED = f"WITH RECURSIVE {_EDGE_LINES}, {_STANDALONE} {_top(100)}"
STANDALONE_SORTED_RANKS = f"""WITH RECURSIVE {_EDGE_LINES}, {_STANDALONE}
SELECT row_number() OVER (ORDER BY rank DESC, node) AS position, node, {_r('rank')} AS rank FROM final"""
MULTIGRAPH_BACKLINKS_RANKS = (
    f"WITH RECURSIVE {_EDGE_LINES}, {_MULTIGRAPH_BACKLINKS} SELECT node, {_r('rank')} AS rank FROM final")
MULTIGRAPH_BACKLINKS_TOP_TEN = f"WITH RECURSIVE {_EDGE_LINES}, {_MULTIGRAPH_BACKLINKS} {_top(10)}"
MULTIGRAPH_PLAIN_TOP_TEN = f"WITH RECURSIVE {_EDGE_LINES}, {_MULTIGRAPH_PLAIN} {_top(10)}"
STANDALONE_TRACE = (f"WITH RECURSIVE {_EDGE_LINES}, {_STANDALONE} "
                    f"SELECT CAST(iteration AS INTEGER) AS iteration, node, {_r('rank')} AS rank FROM r")
STANDALONE_CONVERGENCE = f"""WITH RECURSIVE {_EDGE_LINES}, {_STANDALONE},
per AS (SELECT iteration, count(*) AS n, max(max_delta) AS max_delta FROM r GROUP BY iteration)
SELECT CAST(a.iteration AS INTEGER) AS iteration, b.n AS n_ranked, {_r('a.max_delta')} AS max_delta,
       coalesce(a.max_delta < 0.001, false) AS converged
FROM per a JOIN per b ON b.iteration = a.iteration - 1 WHERE a.iteration > 0"""
STANDALONE_DROPPED_NODES = f"""WITH RECURSIVE {_EDGE_LINES}, {_STANDALONE}
SELECT node, CAST(max(iteration) AS INTEGER) AS last_iteration FROM r
WHERE node NOT IN (SELECT node FROM final) GROUP BY node"""
STANDALONE_DECILES = f"""WITH RECURSIVE {_EDGE_LINES}, {_STANDALONE},
o AS (SELECT rank, row_number() OVER (ORDER BY rank) AS pos, count(*) OVER () AS n FROM final),
q AS (SELECT j / 10.0 AS quantile, j FROM range(1, 11) t(j))
SELECT q.quantile::DOUBLE AS quantile, {_r('o.rank')} AS rank FROM q JOIN o ON o.pos = (q.j * o.n + 9) // 10"""
FIXED_TEN_ITERATIONS = (f"WITH RECURSIVE {_EDGE_LINES}, {_ranking(True, True, None, 10)} "
                        f"SELECT node, {_r('rank')} AS rank FROM final")
RESUMABLE_STANDALONE = f"""WITH RECURSIVE {_EDGE_LINES}, {_STANDALONE}
SELECT node, {_r('rank')} AS rank, CAST((SELECT max(iteration) FROM r) AS INTEGER) AS iterations FROM final"""
COMPARE_BACKLINKS = f"""
WITH RECURSIVE {_EDGE_LINES}, {_MULTIGRAPH_BACKLINKS}
SELECT true AS backlinks, * FROM ({_top(10)})
UNION ALL
SELECT false, * FROM (WITH RECURSIVE {_EDGE_LINES}, {_MULTIGRAPH_PLAIN} {_top(10)})"""

FOLLOWS_STANDALONE_TOP_TEN = f"WITH RECURSIVE {_FOLLOW_EDGES}, {_STANDALONE} {_top(10)}"
FOLLOWS_STANDALONE_RANKS = f"WITH RECURSIVE {_FOLLOW_EDGES}, {_STANDALONE} SELECT node, {_r('rank')} AS rank FROM final"
FOLLOWS_TOP_TEN_WITH_PROFILES = f"""WITH RECURSIVE {_FOLLOW_EDGES}, {_STANDALONE},
best AS ({_top(10)}),
acc AS (SELECT DISTINCT ON (node_id) node_id, handle, display_name, status FROM accounts)
SELECT position, node, rank, handle, display_name, status FROM best LEFT JOIN acc ON acc.node_id = best.node"""
ACTIVE_ACCOUNTS_TOP_TEN = f"""WITH RECURSIVE
inactive AS (SELECT node_id FROM accounts WHERE status <> 'active'),
edges AS (SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL
          AND src NOT IN (SELECT node_id FROM inactive) AND dst NOT IN (SELECT node_id FROM inactive)),
{_STANDALONE} {_top(10)}"""
CURRENT_GRAPH_TOP_TEN = f"""WITH RECURSIVE {_CURRENT_FOLLOWS},
edges AS (SELECT src, dst FROM current), {_STANDALONE} {_top(10)}"""


# Every file of edge_lines ranked as its own graph in one recursion keyed by file:
# each file stops on its own test, and its final ranks are those of its last iteration.
PER_FILE_TOP_TEN = f"""WITH RECURSIVE {_EDGE_LINES},
e AS MATERIALIZED (SELECT DISTINCT file_name AS f, src, dst FROM keyed),
g AS (SELECT f, src, dst FROM e
      UNION ALL
      SELECT f, dst, src FROM e WHERE NOT EXISTS (SELECT 1 FROM e x WHERE x.f = e.f AND x.src = e.dst)),
w AS MATERIALIZED (SELECT f, src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY f, src) AS weight FROM g),
r(iteration, f, node, rank, max_delta) AS (
  SELECT DISTINCT 0, f, src, 1.0::DOUBLE, 'inf'::DOUBLE FROM w
  UNION ALL
  SELECT n.iteration, n.f, n.node, n.rank, max(abs(n.rank - p.rank)) OVER (PARTITION BY n.f)
  FROM (SELECT r.iteration + 1 AS iteration, w.f, w.dst AS node,
               0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank * w.weight) AS rank
        FROM r JOIN w ON w.f = r.f AND w.src = r.node
        WHERE r.iteration < 25 AND r.max_delta >= 0.001
        GROUP BY 1, 2, 3) n
  LEFT JOIN r p ON p.f = n.f AND p.node = n.node),
last AS (SELECT f, max(iteration) AS iteration FROM r GROUP BY f),
final AS (SELECT r.f, r.node, r.rank FROM r JOIN last USING (f, iteration))
SELECT f AS file_name, CAST(row_number() OVER (PARTITION BY f ORDER BY rank DESC, node) AS INTEGER) AS position,
       node, {_r('rank')} AS rank
FROM final QUALIFY position <= 10"""


# Every rank_runs request ranked with its own source and options in one recursion keyed
# by run_id; each request stops on its own tolerance and cap and keeps its own k.
REQUESTED_RANKINGS = f"""WITH RECURSIVE {_EDGE_LINES},
runs AS (SELECT * FROM rank_runs WHERE source IN ('edge_lines', 'follows')),
src_edges AS (SELECT 'edge_lines' AS source, src, dst FROM edges
              UNION ALL SELECT 'follows', src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL),
e0 AS (SELECT runs.run_id AS f, runs.dedupe, s.src, s.dst FROM runs JOIN src_edges s USING (source)),
e AS MATERIALIZED (SELECT DISTINCT f, src, dst FROM e0 WHERE dedupe
                   UNION ALL SELECT f, src, dst FROM e0 WHERE NOT dedupe),
g AS (SELECT f, src, dst FROM e
      UNION ALL
      SELECT e.f, e.dst, e.src FROM e JOIN runs ON runs.run_id = e.f
      WHERE runs.backlinks AND NOT EXISTS (SELECT 1 FROM e x WHERE x.f = e.f AND x.src = e.dst)),
w AS MATERIALIZED (SELECT f, src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY f, src) AS weight FROM g),
r(iteration, f, node, rank, max_delta) AS (
  SELECT DISTINCT 0, f, src, 1.0::DOUBLE, 'inf'::DOUBLE FROM w
  UNION ALL
  SELECT n.iteration, n.f, n.node, n.rank, max(abs(n.rank - p.rank)) OVER (PARTITION BY n.f)
  FROM (SELECT r.iteration + 1 AS iteration, w.f, w.dst AS node,
               any_value(o.reset_prob) + (1.0 - any_value(o.reset_prob)) * sum(r.rank * w.weight) AS rank
        FROM r JOIN w ON w.f = r.f AND w.src = r.node JOIN runs o ON o.run_id = r.f
        WHERE r.iteration < o.max_iter AND r.max_delta >= o.tol
        GROUP BY 1, 2, 3) n
  LEFT JOIN r p ON p.f = n.f AND p.node = n.node),
last AS (SELECT f, max(iteration) AS iteration FROM r GROUP BY f),
final AS (SELECT r.f, r.node, r.rank FROM r JOIN last USING (f, iteration)),
ranked AS (SELECT f AS run_id, CAST(row_number() OVER (PARTITION BY f ORDER BY rank DESC, node) AS INTEGER) AS position,
                  node, rank FROM final)
SELECT ranked.run_id, position, node, {_r('rank')} AS rank
FROM ranked JOIN runs ON runs.run_id = ranked.run_id WHERE position <= runs.k"""


def _keyed_ranking(opts: str, edges0: str) -> str:
    """CTEs ranking several graphs in one recursion keyed by ``f``.

    ``opts``: a CTE body with columns f, dedupe, backlinks, reset_prob, tol, max_iter.
    ``edges0``: a CTE body with columns f, src, dst (each graph's edges, a bag).
    Yields ``final`` (f, node, rank) and ``last`` (f, iteration).
    """
    return f"""
o AS ({opts}),
e0 AS ({edges0}),
e AS MATERIALIZED (SELECT DISTINCT e0.f, src, dst FROM e0 JOIN o USING (f) WHERE o.dedupe
                   UNION ALL SELECT e0.f, src, dst FROM e0 JOIN o USING (f) WHERE NOT o.dedupe),
g AS (SELECT f, src, dst FROM e
      UNION ALL
      SELECT e.f, e.dst, e.src FROM e JOIN o USING (f)
      WHERE o.backlinks AND NOT EXISTS (SELECT 1 FROM e x WHERE x.f = e.f AND x.src = e.dst)),
w AS MATERIALIZED (SELECT f, src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY f, src) AS weight FROM g),
r(iteration, f, node, rank, max_delta) AS (
  SELECT DISTINCT 0, f, src, 1.0::DOUBLE, 'inf'::DOUBLE FROM w
  UNION ALL
  SELECT n.iteration, n.f, n.node, n.rank, max(abs(n.rank - p.rank)) OVER (PARTITION BY n.f)
  FROM (SELECT r.iteration + 1 AS iteration, w.f, w.dst AS node,
               any_value(o.reset_prob) + (1.0 - any_value(o.reset_prob)) * sum(r.rank * w.weight) AS rank
        FROM r JOIN w ON w.f = r.f AND w.src = r.node JOIN o ON o.f = r.f
        WHERE r.iteration < o.max_iter AND r.max_delta >= o.tol
        GROUP BY 1, 2, 3) n
  LEFT JOIN r p ON p.f = n.f AND p.node = n.node),
last AS (SELECT f, max(iteration) AS iteration FROM r GROUP BY f),
final AS (SELECT r.f, r.node, r.rank FROM r JOIN last USING (f, iteration))"""


_THREE_SETTINGS = """SELECT * FROM (VALUES
  ('standalone', true, true, 0.15::DOUBLE, 0.001::DOUBLE, 25),
  ('job_backlinks', false, true, 0.15::DOUBLE, 30.0::DOUBLE, 25),
  ('job_plain', false, false, 0.15::DOUBLE, 30.0::DOUBLE, 25)) t(f, dedupe, backlinks, reset_prob, tol, max_iter)"""

RANK_MASS_CHECK = f"""WITH RECURSIVE {_EDGE_LINES},
{_keyed_ranking(_THREE_SETTINGS, "SELECT o.f, src, dst FROM edges, o")},
sums AS (SELECT f, count(*) AS n_ranked, sum(rank) AS rank_sum FROM final GROUP BY f)
SELECT o.f AS profile, (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)) AS n_nodes,
       coalesce(n_ranked, 0) AS n_ranked, {_r('coalesce(rank_sum, 0.0)')} AS rank_sum,
       CAST(coalesce(last.iteration, 0) AS INTEGER) AS iterations
FROM o LEFT JOIN sums USING (f) LEFT JOIN last USING (f)"""

_DEDUPE_SETTINGS = """SELECT * FROM (VALUES
  ('distinct', true, true, 0.15::DOUBLE, 0.001::DOUBLE, 25),
  ('repeats', false, true, 0.15::DOUBLE, 0.001::DOUBLE, 25)) t(f, dedupe, backlinks, reset_prob, tol, max_iter)"""

COMPARE_DEDUPE = f"""WITH RECURSIVE {_EDGE_LINES},
{_keyed_ranking(_DEDUPE_SETTINGS, "SELECT o.f, src, dst FROM edges, o")},
a AS (SELECT node, rank FROM final WHERE f = 'distinct'),
b AS (SELECT node, rank FROM final WHERE f = 'repeats')
SELECT coalesce(a.node, b.node) AS node, {_r('a.rank')} AS rank_distinct, {_r('b.rank')} AS rank_repeats
FROM a FULL JOIN b ON a.node = b.node"""

_BEFORE_AFTER = """SELECT * FROM (VALUES
  ('before', true, true, 0.15::DOUBLE, 0.001::DOUBLE, 25),
  ('after', true, true, 0.15::DOUBLE, 0.001::DOUBLE, 25)) t(f, dedupe, backlinks, reset_prob, tol, max_iter)"""

RANK_MOVERS = f"""WITH RECURSIVE {_CURRENT_FOLLOWS},
{_keyed_ranking(_BEFORE_AFTER, '''SELECT 'before' AS f, src, dst FROM follows
    WHERE src IS NOT NULL AND dst IS NOT NULL AND created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    UNION ALL SELECT 'after', src, dst FROM current''')},
moved AS (SELECT b.node, b.rank AS rank_before, a.rank AS rank_after, a.rank - b.rank AS gain
          FROM final b JOIN final a ON a.node = b.node AND b.f = 'before' AND a.f = 'after')
SELECT CAST(row_number() OVER (ORDER BY gain DESC, node) AS INTEGER) AS position, node,
       {_r('rank_before')} AS rank_before, {_r('rank_after')} AS rank_after, {_r('gain')} AS gain
FROM moved ORDER BY gain DESC, node LIMIT 20"""


# Lines the strict grammar rejects, labelled by their first problem in the same order
# as linkrank.functions.grammar.strict_reason.
REJECTED_LINES = r"""
WITH p AS (SELECT file_name, line_no, value,
                  regexp_extract(value, '^([^ \t]*)', 1) AS first_field FROM edge_lines),
q AS (SELECT *, substr(value, length(first_field) + 1) AS after_first FROM p),
t AS (SELECT *, regexp_extract(after_first, '^ ([^ \t]*)', 1) AS second_field FROM q)
SELECT file_name, line_no, value,
  CASE WHEN value IS NULL THEN 'null line'
       WHEN value = '' THEN 'empty'
       WHEN starts_with(value, '#') THEN 'comment'
       WHEN regexp_matches(value, '^\s') THEN 'leading white space'
       WHEN NOT regexp_matches(value, '[ \t]') THEN 'missing second field'
       WHEN regexp_matches(after_first, '^(\t|  )') THEN 'bad separator'
       WHEN second_field = '' THEN 'missing second field'
       WHEN NOT regexp_full_match(first_field, '[+-]?[0-9]+')
            OR NOT regexp_full_match(second_field, '[+-]?[0-9]+') THEN 'not an integer'
       WHEN NOT regexp_full_match(value, '[+-]?[0-9]+ [+-]?[0-9]+( (?s:.*))?') THEN 'bad text after second field'
       ELSE 'out of range' END AS reason
FROM t
WHERE NOT (coalesce(regexp_full_match(value, '[+-]?[0-9]+ [+-]?[0-9]+( (?s:.*))?'), false)
           AND TRY_CAST(first_field AS BIGINT) IS NOT NULL AND TRY_CAST(second_field AS BIGINT) IS NOT NULL)"""
