"""Cleaning operators: leaking and constant columns, cancelled flights, gaps.

All are column-parameterised DataFrame functions.  Detection jobs (constant
columns, row audits) compute every column in a single aggregation pass, so
the number of Spark jobs does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotab import schema as S
from aerotab.operators.joins import join_on_keys, stored


def drop_forbidden(df: DataFrame, names: Iterable[str] = S.FORBIDDEN_COLUMNS) -> DataFrame:
    """Remove columns that leak the outcome; names not present are ignored."""
    return df.drop(*names)


def _beside_first_row(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[Column], list[Column]]:
    """``df`` with one of its rows beside every row, the aggregates that compare them, and one flag per column.

    A column has a single value when no row differs from that one.  Counting differences
    needs no text in the aggregation, so nothing is sorted or copied for it.
    """
    first = df.select(*[F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)]).limit(1)
    differs = [F.count_if(~F.col(c).eqNullSafe(F.col(f"_v{i}"))).alias(f"_d{i}") for i, c in enumerate(columns)]
    flags = [((F.col("_rows") > 0) & (F.col(f"_d{i}") == 0)).alias(f"_c{i}") for i in range(len(columns))]
    return df.crossJoin(F.broadcast(first)), [F.count(F.lit(1)).alias("_rows"), *differs], flags


def constant_column_names(
    df: DataFrame, columns: Iterable[str] | None = None, protect: Iterable[str] = ()
) -> list[str]:
    """Columns of ``df`` holding exactly one distinct value, null counting as one.

    One aggregation; the result is one row whose width is bounded by the
    column count.  Protected columns are never reported.
    """
    protect = set(protect)
    candidates = [c for c in (columns if columns is not None else df.columns) if c not in protect]
    if not candidates:
        return []
    compared, aggs, flags = _beside_first_row(df, candidates)
    row = compared.agg(*aggs).select(*flags).first()
    return [c for i, c in enumerate(candidates) if row[f"_c{i}"]]


def cleaning_facts(
    df: DataFrame, protect: Iterable[str], arr_delay: Column, distance: Column, flag: str = S.FILTER_COLUMN
) -> tuple[list[str], dict[str, int]]:
    """Constant columns and the row counts of the two filters, in one aggregation pass.

    Returns the names of the single-valued columns (protected ones never)
    and the counts ``rows``, ``flown``, ``cancelled`` and ``usable`` (flown
    with ``arr_delay`` and ``distance`` present).
    """
    protect = set(protect)
    candidates = [c for c in df.columns if c not in protect]
    flown = F.col(flag) == 0
    usable = flown & arr_delay.isNotNull() & ~F.isnan(arr_delay) & distance.isNotNull() & ~F.isnan(distance)
    compared, aggs, flags = _beside_first_row(df, candidates)
    aggs += [
        F.count_if(flown).alias("_flown"),
        F.count_if(F.col(flag) == 1).alias("_cancelled"),
        F.count_if(usable).alias("_usable"),
    ]
    row = compared.agg(*aggs).select(*flags, "_rows", "_flown", "_cancelled", "_usable").first()
    removed = [c for i, c in enumerate(candidates) if row[f"_c{i}"]]
    counts = {"rows": row["_rows"], "flown": row["_flown"], "cancelled": row["_cancelled"], "usable": row["_usable"]}
    return removed, counts


AUDIT_SCHEMA = (
    "step string, rows_before bigint, rows_after bigint, removed bigint, cancelled_before bigint, cancelled_after bigint"
)


def audit_rows(counts: dict[str, int]) -> list[tuple]:
    """The two audit rows (cancel filter, missing-value drop) from :func:`cleaning_facts` counts."""
    return [
        ("cancel_filter", counts["rows"], counts["flown"], counts["rows"] - counts["flown"], counts["cancelled"], 0),
        ("missing_drop", counts["flown"], counts["usable"], counts["flown"] - counts["usable"], 0, 0),
    ]


def drop_constant(df: DataFrame, protect: Iterable[str] = (), columns: Iterable[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Remove single-valued columns; returns the table and the removed names."""
    names = constant_column_names(df, columns, protect)
    return df.drop(*names), names


def constant_columns_by_group(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, column, value)`` for each column holding one value within a group.

    ``value`` is the single value as text, null when it is null.  One row of
    each group is looked up, and the rows that differ from it are counted.  The
    aggregations hold numbers only, so no task sorts its rows, and a group holding
    a large share of them is combined on the map side.
    """
    texts = [f"_v{i}" for i in range(len(columns))]
    hashed = df.select(key, *[F.col(c).alias(v) for c, v in zip(columns, texts)], F.xxhash64(*columns).alias("_hash"))
    least = hashed.groupBy(key).agg(F.min("_hash").alias("_least"))
    # Copies of the row are combined first; different rows with one hash leave one of them.
    chosen = join_on_keys(hashed, least, [key]).where(F.col("_hash") == F.col("_least")).select(key, *texts).distinct()
    one = stored(chosen.dropDuplicates([key]))
    differs = [F.count_if(~F.col(c).eqNullSafe(F.col(v))).alias(f"_d{i}") for i, (c, v) in enumerate(zip(columns, texts))]
    grouped = join_on_keys(df.select(*dict.fromkeys([key, *columns])), one, [key]).groupBy(key).agg(*differs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column"), (F.col(f"_d{i}") == 0).alias("single"), F.col(v).cast(T.StringType()).alias("value"))
            for i, (c, v) in enumerate(zip(columns, texts))
        ]
    )
    return (
        join_on_keys(grouped, one, [key]).select(F.col(key), F.inline(entries))
        .where(F.col("single"))
        .select(key, "column", "value")
    )


def filter_cancelled(df: DataFrame, flag: str = S.FILTER_COLUMN, drop_flag: bool = True) -> DataFrame:
    """Keep flown flights (flag = 0; null or other values are removed)."""
    kept = df.where(F.col(flag) == 0)
    return kept.drop(flag) if drop_flag else kept


def drop_missing(df: DataFrame, subset: Sequence[str] = (S.TARGET_COLUMN, "Distance")) -> DataFrame:
    """Drop rows where any column of ``subset`` is null or NaN; nothing is imputed."""
    return df.na.drop(how="any", subset=list(subset))


def row_audit(df: DataFrame, arr_delay: Column, distance: Column, flag: str = S.FILTER_COLUMN) -> DataFrame:
    """Row counts around the two row filters, in one pass.

    Step ``cancel_filter`` keeps ``flag = 0``; step ``missing_drop`` then keeps
    the rows whose ``arr_delay`` and ``distance`` (already read as numbers)
    are present.
    """
    flown = F.col(flag) == 0
    usable = flown & arr_delay.isNotNull() & ~F.isnan(arr_delay) & distance.isNotNull() & ~F.isnan(distance)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flown).alias("flown"),
        F.count_if(F.col(flag) == 1).alias("cancelled"),
        F.count_if(usable).alias("usable"),
    )
    steps = F.array(
        F.struct(
            F.lit("cancel_filter").alias("step"),
            F.col("rows").alias("rows_before"),
            F.col("flown").alias("rows_after"),
            F.col("cancelled").alias("cancelled_before"),
            F.lit(0).cast(T.LongType()).alias("cancelled_after"),
        ),
        F.struct(
            F.lit("missing_drop").alias("step"),
            F.col("flown").alias("rows_before"),
            F.col("usable").alias("rows_after"),
            F.lit(0).cast(T.LongType()).alias("cancelled_before"),
            F.lit(0).cast(T.LongType()).alias("cancelled_after"),
        ),
    )
    return counts.select(F.inline(steps)).select(
        "step",
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("removed"),
        "cancelled_before",
        "cancelled_after",
    )


def fence_filter(df: DataFrame, value: Column, lower: float | None, upper: float | None) -> DataFrame:
    """Rows whose ``value`` lies within ``[lower, upper]``, ends included; nulls removed."""
    if lower is None or upper is None:
        return df.where(F.lit(False))
    return df.where(value.between(F.lit(lower), F.lit(upper)))


def columns_by_role(df: DataFrame) -> dict[str, list[str]]:
    """The columns of ``df`` grouped by their role in the delay model, in column order."""
    roles: dict[str, list[str]] = {}
    for c in df.columns:
        roles.setdefault(S.column_role(c), []).append(c)
    return roles


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Columns of ``df`` whose type is numeric (after reading numbers from text), minus ``exclude``."""
    exclude = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
