"""Reading raw on-time CSV files as they are downloaded.

Public on-time files are comma-separated with a header row and mark gaps
with ``NA``.  Two ways to read them:

* :func:`read_flight_csv` with the fixed source schema (the default): the
  same layout as the stored history, numbers that can be missing kept as
  text, ``NA`` included, for the number-reading rules of
  :mod:`aerotab.functions.numbers` to apply; no inference scan.
* ``infer=True``: Spark infers types with ``NA`` as the null marker, the
  behaviour of a quick exploratory read.

Each row gets ``src_file`` (the file it came from) and ``loaded_at`` (the
file's modification time) from the file source's metadata column, so CSV
deliveries carry the same load columns as the history table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotab import schema as S

# Text no field holds (a NUL character), used as the reader's null marker.
UNUSED_NULL_MARKER = "\u0000"

# The 29 source columns as stored: ints for columns never missing, text otherwise.
CSV_SOURCE_SCHEMA = T.StructType([S.HISTORY_SCHEMA[c] for c in S.SOURCE_COLUMNS])


def read_flight_csv(
    spark: SparkSession, location: str | Sequence[str], infer: bool = False, schema: T.StructType = CSV_SOURCE_SCHEMA
) -> DataFrame:
    """Raw on-time CSV files (a path, glob or list of them) with load columns added."""
    paths = [location] if isinstance(location, str) else list(location)
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if infer:
        reader = reader.option("inferSchema", True).option("nullValue", "NA")
    else:
        # An unquoted empty field is a missing value and a quoted "" an empty
        # text; a null marker that never occurs in the data keeps them apart.
        reader = reader.schema(schema).option("nullValue", UNUSED_NULL_MARKER)
    df = reader.csv(paths)
    return df.select(
        *[F.col(c) for c in df.columns],
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()).alias("loaded_at"),
    )


def write_flight_csv(df: DataFrame, path: str) -> None:
    """Write source columns as CSV with a header, ``NA`` kept as text and white space kept."""
    (
        df.select(*S.SOURCE_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_csv_subset(
    spark: SparkSession, location: str | Sequence[str], years: Iterable[int] | None = None,
    months: Iterable[int] | None = None,
) -> DataFrame:
    """Rows of raw CSV files for the chosen years and months (``None``: no restriction)."""
    df = read_flight_csv(spark, location)
    if years is not None:
        df = df.where(F.col("Year").isin(sorted(set(int(y) for y in years))))
    if months is not None:
        df = df.where(F.col("Month").isin(sorted(set(int(m) for m in months))))
    return df


def load_catalog_table(spark: SparkSession, name: str, years: Iterable[int] | None = None) -> DataFrame:
    """A history stored as a catalog (Hive) table, optionally restricted to some years."""
    df = spark.table(name)
    if years is not None:
        df = df.where(F.col("Year").isin(sorted(set(int(y) for y in years))))
    return df
