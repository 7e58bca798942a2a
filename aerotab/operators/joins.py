"""Joining a large table with a small, aggregated one.

Broadcasting the small side avoids shuffling the large side at all, but is
only safe when the small side is known to be small.  The small side is
written to the session's checkpoint folder and read back, so Spark knows its
real size and broadcasts it only below the session's limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotab.session import scratch_path


def stored(small: DataFrame) -> DataFrame:
    """``small`` as a table of its own, computed now and read back from its files.

    Nothing stays in memory, later calls compute afresh, and a lost executor
    takes nothing with it.
    """
    path = scratch_path(small.sparkSession, "join_side")
    small.write.parquet(path)
    return small.sparkSession.read.schema(small.schema).parquet(path)


def join_on_keys(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``big`` with ``small`` on equal ``keys``, nulls matching nulls.

    ``small`` is broadcast when its files are below the session's limit,
    otherwise both sides are shuffled on the keys.
    """
    right = stored(small).alias("_r")
    left = big.alias("_l")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = left.join(right, cond, how)
    others = [c for c in small.columns if c not in keys]
    return joined.select(*[F.col(f"_l.{c}") for c in big.columns], *[F.col(f"_r.{c}") for c in others])
