"""The cleaning job: leaking and constant columns out, cancelled flights out.

Writes the cleaned flight table, the names of the removed constant columns
and the cancelled-flight counts around the filter, then returns the cleaned
table read back from storage.  Values are copied unchanged (text and ``NA``
included); columns later jobs read are never removed as constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotab import schema as S
from aerotab.functions.numbers import read_double
from aerotab.operators import clean
from aerotab.session import scratch_path
from aerotab.sources.history import history

CLEANED_COLUMNS = tuple(c for c in S.HISTORY_COLUMNS if c not in S.FORBIDDEN_COLUMNS and c != S.FILTER_COLUMN)


def clean_flights(raw: DataFrame) -> tuple[DataFrame, list[str], DataFrame]:
    """Cleaned flown rows, the removed constant columns and the row audit of ``raw``."""
    cleaned = clean.drop_forbidden(raw)
    cleaned, removed = clean.drop_constant(cleaned, protect=S.PROTECTED_COLUMNS)
    audit = clean.row_audit(cleaned, read_double(cleaned, "ArrDelay"), read_double(cleaned, "Distance"))
    return clean.filter_cancelled(cleaned), removed, audit


def flight_cleaning(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Remove forbidden and constant columns and cancelled flights; write and return the cleaned table."""
    out_dir = out_dir or scratch_path(spark, "flight_cleaning")
    flown, removed, audit = clean_flights(history(spark, source))
    flown.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    spark.createDataFrame([(c,) for c in removed], "column string").write.mode("overwrite").parquet(
        f"{out_dir}/removed_constant_columns"
    )
    audit.where(F.col("step") == "cancel_filter").write.mode("overwrite").parquet(f"{out_dir}/cancelled_counts")
    return spark.read.parquet(f"{out_dir}/cleaned")


FLIGHT_CLEANING_SQL = f"SELECT {', '.join(CLEANED_COLUMNS)} FROM ontime WHERE Cancelled = 0"
