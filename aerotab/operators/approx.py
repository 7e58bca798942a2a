"""Approximate profilers with bounded memory per task.

For columns too large for exact ranks or exact distinct sets, these use
mergeable sketches that Spark combines on the map side: Greenwald-Khanna
quantile summaries (``percentile_approx``, rank error ``1/accuracy``) and
DataSketches HLL sketches (``hll_sketch_agg``).  Sketch size does not grow
with the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotab.operators.joins import stored


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """``(column, n, <quantile names>...)``: approximate quantiles per column.

    Each value is a value of the column whose rank is within ``n/accuracy``
    of the requested rank.  All columns are sketched in one pass.
    """
    names = list(quantiles)
    probs = [float(quantiles[k]) for k in names]
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast(T.DoubleType())
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, probs, accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n{i}").alias("n"),
                *[F.col(f"q{i}")[j].alias(name) for j, name in enumerate(names)],
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, lg_k: int = 14) -> DataFrame:
    """``(column, estimate, has_null)``: estimated distinct non-null values, exact null flag.

    Each column is sketched with a DataSketches HLL sketch of ``2**lg_k``
    buckets (relative standard error about ``1.04 / 2**(lg_k / 2)``, 0.8 %
    at the default); small cardinalities are counted exactly.  The sketch is
    one object per column in the aggregation buffer, merged across tasks.
    Values are compared as stored, via their lossless text form.
    """
    columns = list(columns if columns is not None else df.columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.hll_sketch_agg(F.col(c).cast(T.StringType()), lg_k).alias(f"d{i}"),
            F.max(F.col(c).isNull()).alias(f"z{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.coalesce(F.hll_sketch_estimate(F.col(f"d{i}")), F.lit(0)).cast(T.LongType()).alias("estimate"),
                F.coalesce(F.col(f"z{i}"), F.lit(False)).alias("has_null"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def heavy_hitters(df: DataFrame, key: str, support: float) -> DataFrame:
    """``(key, estimate, n_total)``: keys holding at least ``support`` of the rows.

    Counts are combined per task before the shuffle (hash aggregation with
    partial merge), so the shuffle carries at most one row per distinct key
    and task, and a key holding a third of the rows costs no more than any
    other.  The estimate is the exact count, which meets any error bound.
    The per-key counts are written once; the grand total is summed from them.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("estimate"))
    counts = stored(counts)
    total = counts.agg(F.sum("estimate")).first()[0] or 0
    return counts.where(F.col("estimate") >= F.lit(support * total)).select(
        key, F.col("estimate").cast(T.LongType()), F.lit(total).cast(T.LongType()).alias("n_total")
    )


def outside_counts(df: DataFrame, fences: Mapping[str, tuple[float | None, float | None]]) -> dict[str, int]:
    """Exact count of values strictly outside ``(lower, upper)`` per column, in one pass.

    The fences are literals, so the counts are one wide aggregation inside
    generated code; a column without fences counts 0.
    """
    aggs = []
    names = list(fences)
    for i, c in enumerate(names):
        lo, hi = fences[c]
        if lo is None or hi is None:
            aggs.append(F.lit(0).cast(T.LongType()).alias(f"o{i}"))
        else:
            x = F.col(c).cast(T.DoubleType())
            aggs.append(F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"o{i}"))
    row = df.agg(*aggs).first()
    return {c: int(row[f"o{i}"]) for i, c in enumerate(names)}
