"""linkrank: link analysis of large directed graphs (follower networks) on Apache Spark.

Load edge lists (text lines or any two-column table), repair dead ends with
backlinks, iterate an unnormalised damped link score to convergence, and report the
best-ranked nodes -- all as DataFrame operators and Spark jobs.
"""

from linkrank.plans.ranking import (
    MULTIGRAPH_BACKLINKS,
    MULTIGRAPH_PLAIN,
    STANDALONE,
    RankOptions,
    RankRun,
    rank_nodes,
    run_ranking,
)

__all__ = [
    "MULTIGRAPH_BACKLINKS",
    "MULTIGRAPH_PLAIN",
    "STANDALONE",
    "RankOptions",
    "RankRun",
    "rank_nodes",
    "run_ranking",
]
