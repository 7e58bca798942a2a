"""Traffic-volume features and reports.

A window ``count(*) OVER (PARTITION BY day)`` would move every row into its
day's partition, and one busy day would land whole in one task.  Instead the
counts are aggregated first (map-side partial counts, so the shuffle carries
one row per key and task) and joined back; the count table has one row per
key and is broadcast when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotab.operators.joins import join_on_keys


def count_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per combination of ``keys``, as column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_group_count(
    df: DataFrame, keys: Sequence[str], name: str, counts: DataFrame | None = None
) -> DataFrame:
    """``df`` plus column ``name``: how many rows share its keys.

    Counted over ``df`` itself, or taken from ``counts`` (the keys and a
    column ``name``) when given; keys missing from ``counts`` get 0.
    """
    counts = counts if counts is not None else count_by(df, keys, name)
    joined = join_on_keys(df, counts, keys, how="left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))


def share_of_total(df: DataFrame, part_keys: Sequence[str], count_col: str, total_name: str) -> DataFrame:
    """``df`` (already one row per fine key) plus the total of ``count_col`` over ``part_keys``."""
    totals = df.groupBy(*part_keys).agg(F.sum(count_col).alias(total_name))
    return join_on_keys(df, totals, part_keys)
