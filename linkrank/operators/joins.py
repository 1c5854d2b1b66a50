"""A join that stays balanced when a few keys hold a large share of the rows.

With a hash (shuffle) join, every row of one key lands in one task; in a follower
graph one account can be followed in a tenth of all edges.  When the hot keys are
known -- a table of them whose size is bounded by construction (keys with more than
``n`` rows, of which there are at most total / ``n``) -- their rows are joined
where they lie against a broadcast of the matching rows of the small side, and only
the remaining rows take the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(big: DataFrame, small: DataFrame, keys: list[str], how: str,
                   hot: DataFrame | None) -> DataFrame:
    """``big.join(small, keys, how)`` with the rows of hot keys joined by broadcast.

    ``hot`` holds the hot key values (bounded size).  ``small`` must have a bounded
    number of rows per key (here: one), so its hot part is as small as ``hot``.
    Works for inner, left outer, left semi and left anti joins.
    """
    if hot is None:
        return big.join(small, keys, how)
    hot = F.broadcast(hot.select(*keys).distinct())
    small_hot = F.broadcast(small.join(hot, keys, "left_semi"))
    big_hot = big.join(hot, keys, "left_semi")
    big_rest = big.join(hot, keys, "left_anti")
    return big_hot.join(small_hot, keys, how).unionByName(big_rest.join(small, keys, how))
