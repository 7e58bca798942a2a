"""Reading the flight history.

The history is a Parquet table (or a directory of them) holding the 29 raw
source columns plus ``src_file`` and ``loaded_at``.  It is always read with a
fixed schema, so no scan is spent on inference and a drifting file fails
loudly instead of changing types.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotab import schema as S
from aerotab.functions.numbers import marker_to_null, read_as, read_double, read_int


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def spread_input(df: DataFrame) -> DataFrame:
    """``df`` spread over all task slots when its source has fewer splits than slots.

    A Parquet row group cannot be split, so a small table written as one
    row group scans in a single task and leaves the other cores idle while
    numbers are parsed.  Such an input is redistributed round-robin right
    after the scan (filters and column pruning still reach the scan below
    it).  An input with at least as many splits as slots, as any large
    table has, is returned unchanged, so this never shuffles big data.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_history(spark: SparkSession, location: str | Sequence[str]) -> DataFrame:
    """The stored flight history at ``location`` (a path, glob or list of them)."""
    paths = [location] if isinstance(location, str) else list(location)
    return spread_input(spark.read.schema(S.HISTORY_SCHEMA).parquet(*paths))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Any table of a folder of Parquet tables, with the schema stored in it."""
    return spread_input(spark.read.parquet(table_path(base, name)))


def history(spark: SparkSession, base: str) -> DataFrame:
    """The flight history ``ontime`` of a folder of Parquet tables."""
    return read_history(spark, table_path(base, "ontime"))


def analysis_columns(df: DataFrame, columns: Iterable[str] | None = None) -> list[Column]:
    """Columns of ``df`` with numbers read for analysis.

    ``DepTime`` and ``CRSElapsedTime`` become ints (fraction cut toward zero),
    the other number-text columns doubles; every other column is kept as
    stored.
    """
    names = list(columns) if columns is not None else df.columns
    out = []
    for name in names:
        kind = S.read_type(name)
        if name in S.NUMBER_TEXT_COLUMNS:
            out.append(read_as(df, name, kind).alias(name))
        else:
            out.append(F.col(name))
    return out


def read_numbers(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """``df`` projected to ``columns`` with numbers read from text."""
    return df.select(*analysis_columns(df, columns))


def typed_columns(df: DataFrame) -> list[Column]:
    """The 29 source columns in their typed-table form, then the load columns.

    Codes and identifiers keep their text, ``NA`` becoming null; delays and
    distance are doubles; every other number is an int with any fraction cut
    toward zero.
    """
    out = []
    for name in S.SOURCE_COLUMNS:
        dtype = S.typed_type(name)
        if isinstance(dtype, T.StringType):
            out.append(marker_to_null(F.col(name)).alias(name))
        elif isinstance(dtype, T.DoubleType):
            out.append(read_double(df, name).alias(name))
        else:
            out.append(read_int(df, name).alias(name))
    out.append(F.col("src_file"))
    out.append(F.col("loaded_at").cast(T.TimestampNTZType()).alias("loaded_at"))
    return out


def typed_history(df: DataFrame) -> DataFrame:
    """The stored history converted to the typed flight table layout."""
    return df.select(*typed_columns(df))


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = ("Year", "Month")) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    Dynamic partition overwrite replaces only the partitions this write
    produces, so a rerun over one month leaves the other months alone.  Rows
    are rebalanced by the partition columns first, so each task writes few
    files; adaptive execution splits a partition larger than the advisory
    size across several tasks, so one big month never lands in one task.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_typed_history(df: DataFrame, path: str) -> None:
    """Write the stored history as the typed table partitioned by Year and Month."""
    write_partitioned(typed_history(df), path)


def load_subset(
    spark: SparkSession,
    location: str,
    years: Iterable[int] | None = None,
    months: Iterable[int] | None = None,
    source_schema: T.StructType = S.HISTORY_SCHEMA,
) -> DataFrame:
    """Rows of the history at ``location`` for the chosen years and months.

    ``location`` is either a single Parquet table or a table partitioned by
    ``Year`` and ``Month`` (as ``write_partitioned`` makes it).  The selection
    is a filter on the partition columns, so on a partitioned table Spark
    prunes to the chosen directories and on a flat table the predicate is
    pushed into the Parquet reader.  ``None`` means no restriction; an empty
    set selects nothing.
    """
    df = spark.read.schema(source_schema).parquet(location)
    if years is not None:
        years = sorted(set(int(y) for y in years))
        df = df.where(F.col("Year").isin(years)) if years else df.where(F.lit(False))
    if months is not None:
        months = sorted(set(int(m) for m in months))
        df = df.where(F.col("Month").isin(months)) if months else df.where(F.lit(False))
    return df.select(*[c.name for c in source_schema.fields])
