"""Column profiling: distinct values, gaps, moments, frequencies.

Every profiler handles all requested columns in one aggregation pass (wide
aggregates, or an unpivot followed by one grouped count), so the job count
does not grow with the column count and the shuffle carries pre-aggregated
rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotab.functions.numbers import DECIMAL_NUMBER, MISSING_MARKER, ascii_trim


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, n_distinct)``: exact distinct stored values, null counting as one.

    Values are compared as stored: each column is turned into text losslessly
    (ints in decimal, timestamps to the microsecond), unpivoted, and the
    distinct ``(column, value)`` pairs are counted.  The distinct step
    aggregates partially before the shuffle, so a value that fills a third
    of a column costs one row per task, not one per occurrence.
    """
    columns = list(columns if columns is not None else df.columns)
    texts = df.select(*[F.col(c).cast(T.StringType()).alias(c) for c in columns])
    long = texts.unpivot([], columns, "column", "value")
    return (
        long.select("column", "value").distinct()
        .groupBy("column")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, n, mean, stddev, min, max)`` with the sample standard deviation.

    One wide aggregation over the table; ``stddev`` is null when ``n < 2`` and
    every statistic is null when ``n = 0``.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast(T.DoubleType())
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    return wide.select(
        _rows(
            [
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"mean{i}").alias("mean"),
                    F.when(F.col(f"n{i}") > 1, F.col(f"sd{i}")).alias("stddev"),
                    F.col(f"min{i}").alias("min"),
                    F.col(f"max{i}").alias("max"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )


def moment_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, skewness, kurtosis)``: population skewness and excess kurtosis.

    Null when a column has no values or zero variance.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast(T.DoubleType())
        aggs += [
            F.skewness(x).alias(f"sk{i}"),
            F.kurtosis(x).alias(f"ku{i}"),
            F.var_pop(x).alias(f"v{i}"),
        ]
    wide = df.agg(*aggs)

    def finite(name: str, i: int) -> Column:
        v = F.col(f"v{i}")
        return F.when(v.isNotNull() & (v > 0) & ~F.isnan(F.col(name)), F.col(name))

    return wide.select(
        _rows(
            [
                F.struct(
                    F.lit(c).alias("column"),
                    finite(f"sk{i}", i).alias("skewness"),
                    finite(f"ku{i}", i).alias("kurtosis"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )


def null_counts(df: DataFrame, missing: dict[str, Column] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, n_null, n_missing)``.

    ``n_null`` counts true nulls.  ``missing`` maps a column to an expression
    that is true when its value reads as missing (such as a number column
    whose text is ``NA`` or junk); columns without one have
    ``n_missing = n_null``.
    """
    columns = list(columns if columns is not None else df.columns)
    missing = missing or {}
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nul{i}"))
        if c in missing:
            aggs.append(F.count_if(F.col(c).isNull() | missing[c]).alias(f"mis{i}"))
    wide = df.agg(*aggs)
    return wide.select(
        _rows(
            [
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"nul{i}").alias("n_null"),
                    F.col(f"mis{i}" if c in missing else f"nul{i}").alias("n_missing"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )


def number_text_quality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How number-holding text columns fail to read, per column.

    ``n_na`` exact ``NA``; ``n_null`` nulls; ``n_empty`` empty after trimming
    ASCII white space; ``n_unreadable`` neither ``NA``, empty nor a decimal
    number once trimmed; ``n_padded`` readable numbers with white space
    around them; ``n_fraction`` readable numbers with a decimal point.
    """
    aggs = []
    for i, c in enumerate(columns):
        raw = F.col(c)
        t = ascii_trim(raw)
        readable = t.rlike(DECIMAL_NUMBER)
        aggs += [
            F.count_if(raw == F.lit(MISSING_MARKER)).alias(f"na{i}"),
            F.count_if(raw.isNull()).alias(f"nu{i}"),
            F.count_if(t == F.lit("")).alias(f"em{i}"),
            F.count_if(~readable & (t != F.lit(MISSING_MARKER)) & (t != F.lit(""))).alias(f"un{i}"),
            F.count_if(readable & (t != raw)).alias(f"pa{i}"),
            F.count_if(readable & F.instr(t, ".").cast("boolean")).alias(f"fr{i}"),
        ]
    wide = df.agg(*aggs)
    return wide.select(
        _rows(
            [
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"na{i}").alias("n_na"),
                    F.col(f"nu{i}").alias("n_null"),
                    F.col(f"em{i}").alias("n_empty"),
                    F.col(f"un{i}").alias("n_unreadable"),
                    F.col(f"pa{i}").alias("n_padded"),
                    F.col(f"fr{i}").alias("n_fraction"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )


def category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, n_rows, code)`` for each distinct value of each column.

    ``code`` is 0.0 for the most frequent value, then 1.0, ..., ties ordered by
    value (code-point order), null last: the order a frequency-descending
    string indexer assigns.  Counting aggregates partially before the
    shuffle; the ranking window sees one row per distinct value only.
    """
    texts = df.select(*[F.col(c).cast(T.StringType()).alias(c) for c in columns])
    counts = (
        texts.unpivot([], list(columns), "column", "value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    order = Window.partitionBy("column").orderBy(F.col("n_rows").desc(), F.col("value").asc_nulls_last())
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast(T.DoubleType()))


def top_categories(df: DataFrame, columns: Sequence[str], k: int = 20) -> DataFrame:
    """``(column, rank, value, n_rows)``: the ``k`` most frequent values per column.

    Ranked by count descending, ties by value; the limit is the report's
    purpose, not a sampling shortcut.
    """
    freq = category_frequencies(df, columns)
    return freq.select(
        "column",
        (F.col("code") + 1).cast(T.IntegerType()).alias("rank"),
        "value",
        "n_rows",
    ).where(F.col("rank") <= k)
