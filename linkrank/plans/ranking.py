"""The iterative link score, run as a sequence of Spark jobs over persisted state.

Score (the damped form of Brin and Page, 1998, left unnormalised)::

    G      = edges (distinct pairs if dedupe) + one backlink (s, u) per edge (u, s) into a sink s
    w(u)   = 1 / out-degree of u in G (repeated edges counted)
    r0(u)  = 1.0 for every src of G
    r'(v)  = p + (1 - p) * sum of r(u) * w(u) over G-edges (u, v) with u ranked
             (a node that receives nothing gets no row, and stops contributing)
    delta  = max |r'(v) - r(v)| over nodes ranked before and after
    stop once delta < tol, delta is undefined, or after max_iter iterations

Several independent graphs can be ranked in one run: every table carries a ``graph``
key and every join and aggregation is keyed by it, so ranking each input file (or
each queued request) separately costs one loop, not one loop per graph.  Per-graph
options (dedupe, backlinks, reset probability, tolerance, cap) are columns of a
small ``graphs`` table.

Execution plan, chosen for very large graphs:

* The prepared graph (edge multiplicities and per-source out-degrees) is written once
  as Parquet below the session's shared checkpoint folder.  The weighted edges are
  read back, hash-partitioned by ``(graph, src, salt)`` and cached, so iterations
  never shuffle edges -- only the (much smaller) rank table moves to meet them.
* Repeated edges are stored once with a multiplicity, not once per copy.
* A source whose out-degree exceeds the average partition size (a popular sink after
  backlinks, for example) is split over several salt values by a hash of the
  destination; its rank row is replicated to each salt through a broadcast of the
  hot-source table, whose size is bounded by construction (at most one row per
  partition's worth of edges).
* One aggregation per iteration yields both the new rank and the change: the
  contributions and the previous ranks are unioned and grouped once by node, with
  partial aggregation absorbing nodes with a huge in-degree.
* Each iteration's ranks are written as a partition of a Parquet table, which cuts
  the lineage (a lost executor recomputes at most one iteration), gives the per-
  iteration trace for free, and lets a stopped run resume from the last complete
  iteration.  Only a few per-graph numbers ever reach the Python driver.
"""

from __future__ import annotations

import logging
import math
from contextlib import contextmanager
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank import session as S
from linkrank.operators.joins import skew_safe_join

log = logging.getLogger("linkrank")

GRAPH = "graph"


@dataclass(frozen=True)
class RankOptions:
    """Options of one ranking.  ``tol=None`` disables the stop test (fixed work)."""

    dedupe: bool = True
    backlinks: bool = True
    reset_prob: float = 0.15
    tol: float | None = 0.001
    max_iter: int = 25


# The three built-in settings.
STANDALONE = RankOptions()
MULTIGRAPH_BACKLINKS = RankOptions(dedupe=False, backlinks=True, tol=30.0)
MULTIGRAPH_PLAIN = RankOptions(dedupe=False, backlinks=False, tol=30.0)

PROFILES = {
    "standalone": STANDALONE,
    "job_backlinks": MULTIGRAPH_BACKLINKS,
    "job_plain": MULTIGRAPH_PLAIN,
}

_GRAPHS_SCHEMA = "dedupe boolean, backlinks boolean, reset_prob double, tol double, max_iter int"


class StoppedEarly(RuntimeError):
    """Raised when a run is stopped on request after a given iteration (see ``stop_after``)."""


def options_table(spark: SparkSession, options: RankOptions) -> DataFrame:
    """A one-graph ``graphs`` table (graph key 0) for the given options."""
    return spark.createDataFrame(
        [(0, options.dedupe, options.backlinks, float(options.reset_prob),
          None if options.tol is None else float(options.tol), int(options.max_iter))],
        f"{GRAPH} int, {_GRAPHS_SCHEMA}",
    )


def _graph_key_type(df: DataFrame) -> T.DataType:
    return df.schema[GRAPH].dataType


class _CheckpointStore:
    """Keeps each saved table as a reliable checkpoint (in the session's checkpoint folder)."""

    durable = False

    def __init__(self, spark: SparkSession):
        S.checkpoint_root(spark)
        self.spark = spark
        self.tables: dict[tuple[str, int | None], DataFrame] = {}

    def save(self, name: str, i: int | None, df: DataFrame, obs: Observation | None = None,
             *metrics) -> DataFrame:
        if obs is not None:
            df = df.observe(obs, *metrics)
        saved = df.checkpoint(eager=True)
        self.tables[(name, i)] = saved
        return saved

    def get(self, name: str, i: int | None, schema: str) -> DataFrame:
        return self.tables[(name, i)]

    def all(self, name: str, schema: str) -> DataFrame:
        parts = [df.withColumn("iteration", F.lit(i).cast("int"))
                 for (n, i), df in sorted(self.tables.items(), key=lambda kv: (kv[0][0], kv[0][1] or 0))
                 if n == name]
        if not parts:
            return self.spark.createDataFrame([], schema + ", iteration int")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class _ParquetStore:
    """Writes each saved table as Parquet below a folder (``name/iteration=i`` per iteration)."""

    durable = True

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str, i: int | None) -> str:
        return f"{self.root}/{name}" if i is None else f"{self.root}/{name}/iteration={i}"

    def save(self, name: str, i: int | None, df: DataFrame, obs: Observation | None = None,
             *metrics) -> DataFrame:
        if obs is not None:
            df = df.observe(obs, *metrics)
        df.write.mode("overwrite").parquet(self._path(name, i))
        return self.get(name, i, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema))

    def get(self, name: str, i: int | None, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name, i))

    def all(self, name: str, schema: str) -> DataFrame:
        root = f"{self.root}/{name}"
        return self.spark.read.schema(schema + ", iteration int").option("basePath", root).parquet(root)

    def complete_iterations(self, name: str) -> list[int]:
        out = []
        for child in S.list_children(self.spark, f"{self.root}/{name}"):
            if child.startswith("iteration=") and S.path_exists(
                    self.spark, f"{self.root}/{name}/{child}/_SUCCESS"):
                out.append(int(child.split("=", 1)[1]))
        return sorted(out)


class RankRun:
    """Handle on the saved state of one (possibly multi-graph) ranking run.

    Saved tables (checkpoints, or Parquet folders below ``state_dir`` for a resumable run):
      graphs              per-graph options
      edges               graph, src, dst, mult       (the repaired graph G)
      sources             graph, node, out_degree     (every src of G)
      ranks, iteration i  graph, node, rank, delta    (delta NULL if not ranked before)
      status, iteration i graph, n_ranked, max_delta, done
    """

    def __init__(self, spark: SparkSession, store, key_type: T.DataType, single: bool,
                 state_dir: str | None):
        self.spark = spark
        self.store = store
        self.state_dir = state_dir
        self.key_type = key_type
        self.single = single
        self.last_iteration = 0
        self.edge_count = 0
        self.max_out_degree = 0
        self.partitions = 1
        self.reset_prob = 0.15
        self._status_rows: list[tuple] = []

    def _schema(self, cols: str) -> str:
        return f"{GRAPH} {self.key_type.simpleString()}, {cols}"

    def graphs(self) -> DataFrame:
        return self.store.get("graphs", None, self._schema(_GRAPHS_SCHEMA))

    def edges(self) -> DataFrame:
        """The repaired graph G: graph, src, dst, mult (number of copies of the pair)."""
        return self.store.get("edges", None, self._schema("src long, dst long, mult long"))

    def sources(self) -> DataFrame:
        return self.store.get("sources", None, self._schema("node long, out_degree long"))

    def ranks_at(self, i: int) -> DataFrame:
        return self.store.get("ranks", i, self._schema(_RANKS))

    def status(self) -> DataFrame:
        if getattr(self, "in_memory", False):
            return self.spark.createDataFrame(
                self._status_rows, self._schema(_STATUS) + ", iteration int")
        return self.store.all("status", self._schema(_STATUS))

    def trace(self) -> DataFrame:
        """graph, iteration, node, rank for every iteration from 0."""
        return self.store.all("ranks", self._schema(_RANKS)).select(GRAPH, "iteration", "node", "rank")

    def final_ranks(self) -> DataFrame:
        """graph, node, rank: each graph's ranks after its last iteration."""
        if self.single:
            return self.ranks_at(self.last_iteration).select(GRAPH, "node", "rank")
        stops = self.status().where("done").select(GRAPH, "iteration")
        return _keyed_join(self, self.trace(), stops, [GRAPH, "iteration"], "left_semi",
                           getattr(self, "n_graphs", None)).select(GRAPH, "node", "rank")

    def convergence(self) -> DataFrame:
        """graph, iteration (from 1), n_ranked entering it, max_delta, converged."""
        st = self.status()
        entering = st.select(GRAPH, (F.col("iteration") + 1).alias("iteration"),
                             F.col("n_ranked").alias("n_in"))
        ran = st.where("iteration > 0").select(GRAPH, "iteration", "max_delta")
        # A graph that ran an iteration and lost every rank has no status row for it.
        ran_empty = (entering.join(ran, [GRAPH, "iteration"], "left_anti")
                     .join(st.where("not done").select(GRAPH, (F.col("iteration") + 1).alias("iteration")),
                           [GRAPH, "iteration"], "left_semi")
                     .select(GRAPH, "iteration", F.lit(None).cast("double").alias("max_delta")))
        rows = ran.unionByName(ran_empty).join(entering, [GRAPH, "iteration"], "left")
        tol = self.graphs().select(GRAPH, "tol")
        return rows.join(tol, GRAPH, "left").select(
            GRAPH, F.col("iteration").cast("int").alias("iteration"),
            F.col("n_in").cast("long").alias("n_ranked"), "max_delta",
            F.coalesce(F.col("max_delta") < F.col("tol"), F.lit(False)).alias("converged"))



_RANKS = "node long, rank double, delta double"
_STATUS = "n_ranked long, max_delta double, done boolean"


# ---- graph preparation ------------------------------------------------------------

def edge_pairs(edges: DataFrame, with_options) -> DataFrame:
    """graph, src, dst, mult, backlinks: each distinct pair once, with its multiplicity.

    ``with_options(df, *cols)`` attaches per-graph option columns to rows keyed by graph.
    ``mult`` is the number of copies of the pair, or 1 when the graph dedupes.
    """
    return (with_options(edges.groupBy(GRAPH, "src", "dst").agg(F.count(F.lit(1)).alias("copies")),
                         "dedupe", "backlinks")
            .select(GRAPH, "src", "dst",
                    F.when(F.col("dedupe"), F.lit(1)).otherwise(F.col("copies")).cast("long").alias("mult"),
                    "backlinks"))


def node_sides(pairs: DataFrame) -> DataFrame:
    """graph, node, is_src, in_pairs: per node of the pairs, one aggregation over both endpoints."""
    sides = pairs.select(GRAPH, F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
        pairs.select(GRAPH, F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("inn")))
    return sides.groupBy(GRAPH, "node").agg((F.max("out") == 1).alias("is_src"),
                                           F.sum("inn").cast("long").alias("in_pairs"))


def repaired_graph(pairs: DataFrame, sides: DataFrame, hot_dst: DataFrame | None = None) -> DataFrame:
    """G with multiplicities: graph, src, dst, mult.

    ``pairs`` from :func:`edge_pairs`, ``sides`` from :func:`node_sides`.  Backlinks of a
    sink keep the multiplicity of the edge they reverse; they never collide with an
    edge, since a sink is never a source.  ``hot_dst`` (graph, dst; bounded) lists sinks
    with so many followers that their pairs are matched by broadcast, not by shuffle.
    """
    sinks = sides.where("not is_src").select(GRAPH, F.col("node").alias("dst"))
    back = (skew_safe_join(pairs.where("backlinks"), sinks, [GRAPH, "dst"], "left_semi", hot_dst)
            .select(GRAPH, F.col("dst").alias("src"), F.col("src").alias("dst"), "mult"))
    return pairs.select(GRAPH, "src", "dst", "mult").unionByName(back)


def _default_partitions(spark: SparkSession, edge_count: int) -> int:
    """About four million weighted edges per partition, at least one per core, at most Spark's limit of buckets."""
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(most, max(spark.sparkContext.defaultParallelism, math.ceil(edge_count / 4_000_000)))


def _hot_threshold(spark: SparkSession, rows: int, split_rows: int | None) -> int:
    """Rows per key above which a key counts as hot: an average partition's worth."""
    if split_rows:
        return split_rows
    return max(10_000, math.ceil(rows / _default_partitions(spark, rows)))


def _prepare(run: RankRun, edges: DataFrame, graphs: DataFrame, partitions: int | None,
             split_rows: int | None = None) -> None:
    store = run.store
    if run.single and not store.durable:
        # One graph whose options are known here: nothing to save or to measure.
        store.tables[("graphs", None)] = graphs
        run.n_graphs = 1
        run.uniform_options = {c: graphs.first()[c] for c in
                               ("dedupe", "backlinks", "reset_prob", "tol", "max_iter")}
    else:
        store.save("graphs", None, graphs)
        _measure_graphs(run)
    # The input is scanned and parsed once: the distinct pairs are saved, and the
    # repaired graph (which reads them several times) is built from the saved table.
    obs = Observation("pairs")
    pairs = store.save("pairs", None, edge_pairs(edges, lambda df, *cols: _params(run, df, *cols)),
                       obs, F.count(F.lit(1)).alias("n"))
    n_pairs = int(obs.get["n"])
    obs = Observation("sides")
    sides = store.save("sides", None, node_sides(pairs), obs,
                       F.coalesce(F.max("in_pairs"), F.lit(0)).alias("m"), F.count(F.lit(1)).alias("nodes"))
    log.info("input graph: %d nodes, %d distinct edges (per graph, summed)", int(obs.get["nodes"]), n_pairs)
    limit = _hot_threshold(run.spark, n_pairs, split_rows)
    hot_dst = None
    if int(obs.get["m"]) > limit:
        # At most n_pairs / limit rows by construction.
        hot_dst = sides.where(F.col("in_pairs") > limit).select(GRAPH, F.col("node").alias("dst"))
    store.save("edges", None, repaired_graph(pairs, sides, hot_dst))
    obs = Observation("sources")
    src = (run.edges().groupBy(GRAPH, "src").agg(F.sum("mult").alias("out_degree"))
           .select(GRAPH, F.col("src").alias("node"), "out_degree"))
    store.save("sources", None, src, obs, F.count(F.lit(1)).alias("n"),
               F.coalesce(F.sum("out_degree"), F.lit(0)).alias("e"),
               F.coalesce(F.max("out_degree"), F.lit(0)).alias("m"))
    m = obs.get
    run.edge_count = int(m["e"])
    run.max_out_degree = int(m["m"])
    run.partitions = partitions or _default_partitions(run.spark, run.edge_count)
    log.info("prepared graph: %d weighted edges over %d sources, %d partitions",
             run.edge_count, int(m["n"]), run.partitions)


def _split_rows(run: RankRun, split_rows: int | None) -> int:
    """Out-degree above which a source is spread over several salt values."""
    if split_rows:
        return split_rows
    return max(10_000, math.ceil(run.edge_count / run.partitions))


# Weighted graphs at least this large are stored as a bucketed table (see _weighted_edges).
BUCKETED_MIN_EDGES = 2_000_000


def _weighted_edges(run: RankRun, split: int,
                    bucketed_min_edges: int = BUCKETED_MIN_EDGES) -> tuple[DataFrame, DataFrame | None]:
    """Weighted edges, and the hot-source table (None if no source is hot).

    Large graphs: the edges are written once as a table bucketed by (graph, src) --
    plus salt when some source is split -- into ``run.partitions`` buckets.  Reading a
    bucketed table tells the planner how it is partitioned, so every iteration's join
    shuffles only the rank table to meet the edges, never the edges themselves.  Each
    bucket is one sorted file, so they are not sorted again either.
    Small graphs (fewer than ``bucketed_min_edges`` weighted edges, a size measured
    while preparing): the edges are checkpointed instead; re-reading them costs less
    fixed time per iteration, and the planner may broadcast them.
    """
    spark = run.spark
    srcs = run.sources().select(
        GRAPH, F.col("node").alias("src"), "out_degree",
        F.greatest(F.lit(1), F.ceil(F.col("out_degree") / F.lit(split))).cast("int").alias("n_salts"))
    hot = None
    keys = [GRAPH, "src"]
    cols = [GRAPH, "src", "dst", (F.col("mult") / F.col("out_degree")).alias("weight")]
    run.hot_copies = 0
    if run.max_out_degree > split:
        # At most edge_count / split rows by construction, so broadcasting it is safe.
        hot = srcs.where("n_salts > 1").select(GRAPH, F.col("src").alias("node"), "n_salts")
        # Extra rank rows the salting adds: at most edge_count / split.
        run.hot_copies = math.ceil(run.edge_count / split)
        keys.append("salt")
        cols.append(F.when(F.col("n_salts") > 1, F.pmod(F.xxhash64("dst"), F.col("n_salts")))
                    .otherwise(F.lit(0)).cast("int").alias("salt"))
    hot_src = hot.select(GRAPH, F.col("node").alias("src")) if hot is not None else None
    w = skew_safe_join(run.edges(), srcs, [GRAPH, "src"], "inner", hot_src).select(*cols)
    if run.edge_count < bucketed_min_edges:
        return w.repartition(run.partitions, *keys).checkpoint(eager=True), hot
    table = f"linkrank_weights_{uuid.uuid4().hex[:12]}"
    run.weights_table = table
    # A durable run keeps the table with its state, under a name that says how it is laid out.
    layout = f"sorted-weights-{run.partitions}-{split if hot is not None else 0}-"
    parent = run.state_dir or S.new_scratch_dir(spark, "weights")
    for kept in S.list_children(spark, parent) if run.state_dir else []:
        if kept.startswith(layout) and S.path_exists(spark, f"{parent}/{kept}/_SUCCESS"):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in w.schema)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) SORTED BY ({', '.join(keys)}) "
                      f"INTO {run.partitions} BUCKETS LOCATION '{parent}/{kept}'")
            return spark.table(table), hot
    (w.repartition(run.partitions, *keys).write.bucketBy(run.partitions, *keys).sortBy(*keys)
     .option("path", f"{parent}/{layout}{uuid.uuid4().hex[:12]}").saveAsTable(table))
    run.weights_dir = None if run.state_dir else parent
    return spark.table(table), hot


# Bytes a row of a small keyed table (graphs, active graphs, stop iterations) may take.
_KEY_ROW_BYTES = 96


def _measure_graphs(run: RankRun) -> None:
    """Count the graphs and, when every graph has the same options, keep them as literals.

    Rows of one graph share its key, so joining big tables to the graphs table on that
    key would send a whole graph to one task.  Options shared by all graphs therefore
    become literals (no join); otherwise the graphs table is broadcast when its
    measured size fits the session's threshold.
    """
    opts = ["dedupe", "backlinks", "reset_prob", "tol", "max_iter"]
    g = run.graphs()
    distinct = g.select(*opts).distinct().limit(2).collect()
    run.n_graphs = g.count()
    run.uniform_options = distinct[0].asDict() if len(distinct) == 1 else None


class StateMismatch(ValueError):
    """The state folder belongs to a ranking with other options."""


def _same_options(run: RankRun, graphs: DataFrame) -> None:
    saved = run.graphs().select(GRAPH, "dedupe", "backlinks", "reset_prob", "tol", "max_iter")
    asked = graphs.select(*saved.columns)
    if saved.exceptAll(asked).limit(1).count() or asked.exceptAll(saved).limit(1).count():
        raise StateMismatch(f"{run.state_dir} holds a ranking with other options; use a folder of its own")


def _fits(run: RankRun, rows: int | None, row_bytes: int = _KEY_ROW_BYTES) -> bool:
    return rows is not None and rows * row_bytes <= _broadcast_limit(run.spark)


def _keyed_join(run: RankRun, big: DataFrame, small: DataFrame, keys: list[str], how: str,
                small_rows: int | None) -> DataFrame:
    """Join a big table to a small keyed one: broadcast when its measured size allows."""
    if _fits(run, small_rows):
        small = F.broadcast(small)
    return big.join(small, keys, how)


_OPTION_TYPES = {"dedupe": "boolean", "backlinks": "boolean", "reset_prob": "double", "tol": "double",
                 "max_iter": "int"}


def _params(run: RankRun, df: DataFrame, *cols: str) -> DataFrame:
    """Attach per-graph option columns: literals if shared by all graphs, else a keyed join."""
    uniform = getattr(run, "uniform_options", None)
    if uniform is not None:
        return df.select("*", *[F.lit(uniform[c]).cast(_OPTION_TYPES[c]).alias(c) for c in cols])
    return _keyed_join(run, df, run.graphs().select(GRAPH, *cols), [GRAPH], "inner",
                       getattr(run, "n_graphs", None))


def _save_status(run: RankRun, i: int, new: DataFrame | None, fixed: bool) -> int:
    """Save per-graph status of iteration ``i``; return how many graphs go on."""
    if new is None:
        per_graph = run.sources().groupBy(GRAPH).agg(
            F.count(F.lit(1)).alias("n_ranked"), F.lit(None).cast("double").alias("max_delta"))
    else:
        per_graph = new.groupBy(GRAPH).agg(
            F.count(F.lit(1)).alias("n_ranked"), F.max("delta").alias("max_delta"))
    st = _params(run, per_graph, "tol", "max_iter")
    st = st.select(GRAPH, "n_ranked", "max_delta", _done(i, fixed).alias("done"))
    obs = Observation(f"status{i}")
    run.store.save("status", i, st, obs,
                   F.coalesce(F.sum(F.when(~F.col("done"), 1).otherwise(0)), F.lit(0)).alias("go"))
    return int(obs.get["go"])


def _done(i: int, fixed: bool, max_delta: Column | None = None, tol: Column | None = None,
          max_iter: Column | None = None) -> Column:
    max_delta = F.col("max_delta") if max_delta is None else max_delta
    tol = F.col("tol") if tol is None else tol
    max_iter = F.col("max_iter") if max_iter is None else max_iter
    if i == 0:
        return max_iter <= 0
    if fixed:
        return F.lit(i) >= max_iter
    return F.when(tol.isNull(), F.lit(i) >= max_iter).otherwise(
        max_delta.isNull() | (max_delta < tol) | (F.lit(i) >= max_iter))


# Up to this many graphs, per-graph stop statistics are observed in each iteration's
# single action (two conditional aggregates per graph) instead of a status job.
FEW_GRAPHS = 64


def _graph_done(i: int, tol: float | None, max_iter: int, n: int, max_delta) -> bool:
    """The stop test of one graph after iteration ``i`` (``tol`` None: no stop test)."""
    if n == 0:
        return True
    if i == 0:
        return max_iter <= 0
    if i >= max_iter:
        return True
    if tol is None:
        return False
    return max_delta is None or max_delta < tol


def _observe_graphs(keys: list) -> list[Column]:
    """Row count and largest change of each listed graph, as observable aggregates."""
    out = []
    for j, k in enumerate(keys):
        mine = F.col(GRAPH) == F.lit(k)
        out.append(F.count(F.when(mine, 1)).alias(f"n{j}"))
        out.append(F.max(F.when(mine, F.col("delta"))).alias(f"d{j}"))
    return out
_STEP_SQL = """
SELECT graph, node, {p} + {q} * s AS rank, abs({p} + {q} * s - old) AS delta
FROM (SELECT graph, node, sum(c) AS s, count(c) AS n, max(old) AS old
      FROM (SELECT {hint} w.graph, w.dst AS node, r.rank * w.weight AS c, CAST(NULL AS DOUBLE) AS old
            FROM {{w}} w JOIN {ranks} r ON w.graph = r.graph AND w.src = r.src {salt}
            UNION ALL
            SELECT graph, node, CAST(NULL AS DOUBLE) AS c, rank AS old FROM {{prev}})
      GROUP BY graph, node)
WHERE n > 0"""


# Bytes a rank row may take in a broadcast hash table (a generous bound, for the size check).
_RANK_ROW_BYTES = 64


def _broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast-join threshold in bytes (0 when broadcasting is off)."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return max(0, int(float(raw[: -len(suffix)]) * units[suffix]))
    return max(0, int(raw))


def _step(run: RankRun, w: DataFrame, hot: DataFrame | None, prev: DataFrame,
          prev_rows: int | None = None) -> DataFrame:
    """One iteration from ``prev`` (graph, node, rank): graph, node, rank, delta.

    Contributions along the edges and the previous ranks are unioned and grouped once
    by node: the sum gives the new rank, the carried old rank gives the change.

    ``prev_rows`` is the measured size of ``prev``.  When the rank table (with its salt
    copies) provably fits under the session's broadcast threshold it is broadcast, and
    the edges are joined where they lie: one shuffle per iteration.  Otherwise the
    rank table is shuffled to the edges' partitioning (never the edges to it).
    """
    r = prev.select(GRAPH, F.col("node").alias("src"), "rank")
    bound = None if prev_rows is None else prev_rows + (run.hot_copies if hot is not None else 0)
    small = bound is not None and bound * _RANK_ROW_BYTES <= _broadcast_limit(run.spark)
    salt = ""
    if hot is not None:
        r = (r.join(F.broadcast(hot.withColumnRenamed("node", "src")), [GRAPH, "src"], "left")
             .select(GRAPH, "src", "rank",
                     F.explode(F.sequence(F.lit(0), F.coalesce("n_salts", F.lit(1)) - 1)).alias("salt")))
        salt = "AND w.salt = r.salt"
    if small:
        r = F.broadcast(r)
    uniform = getattr(run, "uniform_options", None)
    if uniform is not None:
        # Every graph has the same reset term: one SQL statement, a single parse and
        # analysis per iteration.
        p = float(uniform["reset_prob"])
        if hot is None:
            # The rank table's projection and broadcast hint are part of the statement.
            sql = _STEP_SQL.format(p=repr(p), q=repr(1.0 - p), salt="",
                                   hint="/*+ BROADCAST(r) */" if small else "",
                                   ranks="(SELECT graph, node AS src, rank FROM {prev})")
            return run.spark.sql(sql, w=w, prev=prev)
        sql = _STEP_SQL.format(p=repr(p), q=repr(1.0 - p), salt=salt, hint="", ranks="{r}")
        return run.spark.sql(sql, w=w, r=r, prev=prev)
    keys = [GRAPH, "src"] + (["salt"] if hot is not None else [])
    sent = w.join(r, keys).select(
        GRAPH, F.col("dst").alias("node"), (F.col("rank") * F.col("weight")).alias("c"),
        F.lit(None).cast("double").alias("old"))
    kept = prev.select(GRAPH, "node", F.lit(None).cast("double").alias("c"), F.col("rank").alias("old"))
    agg = (sent.unionByName(kept).groupBy(GRAPH, "node")
           .agg(F.sum("c").alias("s"), F.count("c").alias("n"), F.max("old").alias("old"))
           .where("n > 0"))
    scored = _params(run, agg, "reset_prob")
    p = F.col("reset_prob")
    rank = p + (F.lit(1.0) - p) * F.col("s")
    return scored.select(GRAPH, "node", rank.alias("rank"), F.abs(rank - F.col("old")).alias("delta"))


def run_ranking(
    edges: DataFrame,
    graphs: DataFrame | None = None,
    *,
    options: RankOptions = STANDALONE,
    state_dir: str | None = None,
    initial_ranks: DataFrame | None = None,
    partitions: int | None = None,
    split_rows: int | None = None,
    stop_after: int | None = None,
    bucketed_min_edges: int = BUCKETED_MIN_EDGES,
) -> RankRun:
    """Rank one graph (``edges``: src, dst) or many (``edges``: graph, src, dst + ``graphs``).

    ``graphs``: one row per graph with columns graph, dedupe, backlinks, reset_prob,
    tol, max_iter.  Without it, ``edges`` is one graph ranked with ``options``.
    ``state_dir``: keep the run's tables as Parquet there, so that a stopped run
    resumes after its last complete iteration when called again with the same folder.
    Without it, iterations are reliable checkpoints in the session's checkpoint folder.
    ``initial_ranks`` (node, rank [, graph]): starting ranks instead of 1.0 for the
    sources of G that appear in it (a warm start after the graph changed).
    ``stop_after``: stop (raising :class:`StoppedEarly`) once that iteration is saved.
    ``partitions``, ``split_rows``, ``bucketed_min_edges``: physical layout (see
    :func:`_weighted_edges`); they never change the result.
    """
    spark = edges.sparkSession
    single = graphs is None
    fixed = single and options.tol is None
    if single:
        graphs = options_table(spark, options)
        edges = edges.select(F.lit(0).alias(GRAPH), "src", "dst")
    key_type = _graph_key_type(graphs)
    store = _ParquetStore(spark, state_dir) if state_dir else _CheckpointStore(spark)
    run = RankRun(spark, store, key_type, single, state_dir)
    run.reset_prob = float(options.reset_prob)

    done_iters = store.complete_iterations("status") if state_dir else []
    start = done_iters[-1] if done_iters and S.path_exists(spark, f"{state_dir}/sources/_SUCCESS") else None
    if start is None:
        _prepare(run, edges.select(GRAPH, "src", "dst").where("src is not null and dst is not null"),
                 graphs.select(GRAPH, "dedupe", "backlinks", "reset_prob", "tol", "max_iter"),
                 partitions, split_rows)
    else:
        obs = Observation("resume")
        _same_options(run, graphs)
        run.sources().observe(obs, F.coalesce(F.sum("out_degree"), F.lit(0)).alias("e"),
                              F.coalesce(F.max("out_degree"), F.lit(0)).alias("m")).count()
        run.edge_count, run.max_out_degree = int(obs.get["e"]), int(obs.get["m"])
        run.partitions = partitions or _default_partitions(spark, run.edge_count)
        _measure_graphs(run)
        log.info("resuming %s after iteration %d", state_dir, start)

    w, hot = _weighted_edges(run, _split_rows(run, split_rows), bucketed_min_edges)
    # Without durable state and with few graphs, status is kept in driver memory: every
    # iteration is then a single Spark action whose observed metrics decide the stops.
    run.graph_opts = None
    if not store.durable and getattr(run, "n_graphs", FEW_GRAPHS + 1) <= FEW_GRAPHS:
        run.graph_opts = {r[GRAPH]: (r["tol"], r["max_iter"])
                          for r in run.graphs().select(GRAPH, "tol", "max_iter").collect()}
    in_memory = run.in_memory = run.graph_opts is not None
    try:
        if start is None:
            r0 = run.sources().select(GRAPH, "node", F.lit(1.0).alias("rank"))
            if initial_ranks is not None:
                warm = initial_ranks if GRAPH in initial_ranks.columns else initial_ranks.withColumn(
                    GRAPH, F.lit(0))
                warm = warm.select(GRAPH, "node", F.col("rank").alias("warm"))
                r0 = r0.join(warm, [GRAPH, "node"], "left").select(
                    GRAPH, "node", F.coalesce("warm", "rank").alias("rank"))
            r0 = r0.withColumn("delta", F.lit(None).cast("double"))
            obs = Observation("ranks0")
            if in_memory:
                keys = list(run.graph_opts)
                store.save("ranks", 0, r0, obs, F.count(F.lit(1)).alias("n"), *_observe_graphs(keys))
                m = obs.get
                going = 0
                for j, k in enumerate(keys):
                    n_k = int(m[f"n{j}"])
                    if n_k:
                        stop = _graph_done(0, *run.graph_opts[k], n_k, None)
                        run._status_rows.append((k, n_k, None, stop, 0))
                        going += 0 if stop else 1
                n0 = int(m["n"])
            else:
                store.save("ranks", 0, r0, obs, F.count(F.lit(1)).alias("n"))
                n0 = int(obs.get["n"])
                going = _save_status(run, 0, None, fixed)
            rows = n0
            i = 0
        else:
            i = start
            rows = None
            going = store.get("status", i, run._schema(_STATUS)).where("not done").count()
        with _iteration_conf(spark, run.partitions):
            i, going = _iterate(run, w, hot, i, going, rows, fixed, options, in_memory, stop_after)
        run.last_iteration = i
    finally:
        _drop_weights(run)
    return run


def _iterate(run: RankRun, w: DataFrame, hot: DataFrame | None, i: int, going: int, rows: int | None,
             fixed: bool, options: RankOptions, in_memory: bool, stop_after: int | None) -> tuple[int, int]:
    """Run iterations after ``i`` until no graph goes on; return the last iteration and ``going``."""
    store, single = run.store, run.single
    while going > 0:
        prev = run.ranks_at(i)
        if in_memory:
            active = [k for (k, _, _, done, it) in run._status_rows if it == i and not done]
            if len(active) < len(run.graph_opts):
                prev = prev.where(F.col(GRAPH).isin(*active))
        elif not single:
            active_df = store.get("status", i, run._schema(_STATUS)).where("not done").select(GRAPH)
            prev = _keyed_join(run, prev, active_df, [GRAPH], "left_semi", going)
        i += 1
        new = _step(run, w, hot, prev, rows)
        obs = Observation(f"ranks{i}")
        if in_memory:
            store.save("ranks", i, new, obs, F.count(F.lit(1)).alias("n"), *_observe_graphs(active))
            m = obs.get
            rows, going = int(m["n"]), 0
            for j, k in enumerate(active):
                n_k, d_k = int(m[f"n{j}"]), m[f"d{j}"]
                if n_k:
                    stop = _graph_done(i, *run.graph_opts[k], n_k, d_k)
                    run._status_rows.append((k, n_k, d_k, stop, i))
                    going += 0 if stop else 1
        else:
            saved = store.save("ranks", i, new, obs, F.count(F.lit(1)).alias("n"))
            rows = int(obs.get["n"])
            going = _save_status(run, i, saved, fixed)
        log.info("iteration %d done, %d graph(s) still iterating", i, going)
        if stop_after is not None and i >= stop_after and going > 0:
            run.last_iteration = i
            raise StoppedEarly(f"stopped after iteration {i}")
    return i, going


@contextmanager
def _iteration_conf(spark: SparkSession, partitions: int):
    """Session settings for the iterations, restored afterwards.

    Each iteration's physical plan is fixed from measured sizes: a broadcast of the rank
    table when it provably fits, else a join against edges already partitioned (and
    salted) for it, then one aggregation with map-side combining.  Adaptive execution
    would only re-plan that same plan between its stages, which measured as half of an
    iteration's time on small graphs, so it is off inside the loop; the aggregation's
    shuffle gets the partition count derived from the edge count instead.
    """
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(partitions),
              # Buckets of one sorted file each are joined without sorting them again.
              "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _drop_weights(run: RankRun) -> None:
    """Forget the run's bucketed weights table and remove its files if the run made them."""
    table = getattr(run, "weights_table", None)
    if table:
        run.spark.sql(f"DROP TABLE IF EXISTS {table}")
        run.weights_table = None
    if getattr(run, "weights_dir", None):
        S.remove_own_dir(run.spark, run.weights_dir)
        run.weights_dir = None


def rank_nodes(edges: DataFrame, options: RankOptions = STANDALONE, **kwargs) -> DataFrame:
    """Final ranks (node, rank) of one graph given as (src, dst) edges."""
    run = run_ranking(edges, options=options, **kwargs)
    return run.final_ranks().select("node", "rank")


def with_options(base: RankOptions, **changes) -> RankOptions:
    return replace(base, **changes)
