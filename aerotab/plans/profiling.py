"""Profiling jobs over the flight history.

Each job takes the folder holding the history table (``ontime.parquet``)
and returns a small report DataFrame.  The reports describe the columns the
delay model uses, over non-cancelled flights unless said otherwise, with
numbers read from raw text as :mod:`aerotab.functions.numbers` defines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotab import schema as S
from aerotab.functions.numbers import MISSING_MARKER, lacks_number, read_as, read_double
from aerotab.operators import clean, profile
from aerotab.operators.distribution import QUARTILES, describe_columns, describe_value
from aerotab.plans import sqltext as q
from aerotab.session import scratch_path
from aerotab.sources.history import history, read_numbers


def flown_flights(spark: SparkSession, source: str, columns=S.PROFILE_COLUMNS, keys=()) -> DataFrame:
    """Non-cancelled flights, projected to ``keys`` and ``columns`` with numbers read."""
    h = history(spark, source)
    return read_numbers(h.where(F.col(S.FILTER_COLUMN) == 0), list(keys) + list(columns))


# --- row counts around the two row filters ---------------------------------

def row_audit(spark: SparkSession, source: str) -> DataFrame:
    """Cancelled flights before and after their removal, and rows around the missing-value drop."""
    h = history(spark, source)
    return clean.row_audit(h, read_double(h, "ArrDelay"), read_double(h, "Distance"))


ROW_AUDIT_SQL = f"""
WITH c AS (
  SELECT count(*) AS rows_all,
         count(*) FILTER (WHERE Cancelled = 0) AS flown,
         count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
         count(*) FILTER (WHERE Cancelled = 0 AND {q.as_double('ArrDelay')} IS NOT NULL
                                 AND {q.as_double('Distance')} IS NOT NULL) AS usable
  FROM ontime)
SELECT 'cancel_filter' AS step, rows_all AS rows_before, flown AS rows_after,
       rows_all - flown AS removed, cancelled AS cancelled_before, CAST(0 AS BIGINT) AS cancelled_after FROM c
UNION ALL
SELECT 'missing_drop', flown, usable, flown - usable, CAST(0 AS BIGINT), CAST(0 AS BIGINT) FROM c
"""


# --- distinct values, gaps, constant columns ------------------------------

def distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Exact distinct stored values of every history column, null counting as one."""
    return profile.distinct_counts(history(spark, source))


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS n_distinct FROM ontime"
    for c in S.HISTORY_COLUMNS
)


def missing_conditions() -> dict:
    """Per column, when a stored value reads as missing."""
    out = {c: lacks_number(F.col(c)) for c in S.NUMBER_TEXT_COLUMNS}
    out.update({c: F.col(c) == F.lit(MISSING_MARKER) for c in ("TailNum", "CancellationCode")})
    return out


def null_counts(spark: SparkSession, source: str) -> DataFrame:
    """True nulls per column, and values that read as missing once numbers are read."""
    return profile.null_counts(history(spark, source), missing_conditions())


def _missing_sql(c: str) -> str:
    if c in S.NUMBER_TEXT_COLUMNS:
        return f"count(*) FILTER (WHERE {q.as_double(c)} IS NULL)"
    if c in ("TailNum", "CancellationCode"):
        return f"count(*) FILTER (WHERE {c} IS NULL OR {c} = 'NA')"
    return f"count(*) - count({c})"


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS n_null, {_missing_sql(c)} AS n_missing FROM ontime"
    for c in S.HISTORY_COLUMNS
)


def unparsable_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """How the number-holding text columns fail to read: markers, nulls, junk, padding, fractions."""
    return profile.number_text_quality(history(spark, source), S.NUMBER_TEXT_COLUMNS)


def _quality_sql(c: str) -> str:
    t = q.trimmed(c)
    num = f"regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?')"
    return (
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} = 'NA') AS n_na,"
        f" count(*) FILTER (WHERE {c} IS NULL) AS n_null,"
        f" count(*) FILTER (WHERE {t} = '') AS n_empty,"
        f" count(*) FILTER (WHERE NOT {num} AND {t} <> 'NA' AND {t} <> '') AS n_unreadable,"
        f" count(*) FILTER (WHERE {num} AND {t} <> {c}) AS n_padded,"
        f" count(*) FILTER (WHERE {num} AND contains({t}, '.')) AS n_fraction FROM ontime"
    )


UNPARSABLE_VALUE_COUNTS_SQL = " UNION ALL ".join(_quality_sql(c) for c in S.NUMBER_TEXT_COLUMNS)


def constant_columns(spark: SparkSession, source: str) -> DataFrame:
    """Per delivery file, the source columns holding a single value (null counting as one)."""
    return clean.constant_columns_by_group(history(spark, source), "src_file", S.SOURCE_COLUMNS)


CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT src_file, '{c}' AS \"column\", CAST(min({c}) AS VARCHAR) AS value FROM ontime GROUP BY src_file"
    f" HAVING count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END = 1"
    for c in S.SOURCE_COLUMNS
)


def column_role_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Role and read type of every column of the stored history."""
    cols = history(spark, source).columns
    rows = [(c, S.column_role(c), S.read_type(c)) for c in cols]
    return spark.createDataFrame(rows, "column string, role string, read_type string")


COLUMN_ROLE_CATALOG_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', '{S.column_role(c)}', '{S.read_type(c)}')" for c in S.HISTORY_COLUMNS
) + ") AS t(\"column\", role, read_type)"


# --- statistics of the numeric columns ------------------------------------

def summary_stats(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each profiled column."""
    return profile.summary_stats(flown_flights(spark, source), S.PROFILE_COLUMNS)


SUMMARY_STATS_SQL = f"WITH {q.FLOWN_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean,"
    f" CASE WHEN count({c}) > 1 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS stddev,"
    f" CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM flown"
    for c in S.PROFILE_COLUMNS
)


def moment_stats(spark: SparkSession, source: str) -> DataFrame:
    """Population skewness and excess kurtosis of each profiled column."""
    return profile.moment_stats(flown_flights(spark, source), S.PROFILE_COLUMNS)


_LONG_FLOWN = f"WITH {q.FLOWN_CTE}, long AS ({q.long_form('flown', S.PROFILE_COLUMNS)})"

MOMENT_STATS_SQL = f"""{_LONG_FLOWN},
mu AS (SELECT "column", avg(value) AS mean FROM long GROUP BY "column"),
m AS (SELECT l."column", avg(pow(value - mean, 2)) AS m2, avg(pow(value - mean, 3)) AS m3,
             avg(pow(value - mean, 4)) AS m4
      FROM long l JOIN mu ON l."column" = mu."column" WHERE value IS NOT NULL GROUP BY l."column")
SELECT c."column", CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM (SELECT DISTINCT "column" FROM long) c LEFT JOIN m ON c."column" = m."column"
"""


def exact_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Exact first and third quartiles (data values, nearest rank) of each profiled column."""
    d = describe_columns(flown_flights(spark, source), S.PROFILE_COLUMNS, quantiles=QUARTILES, moments=False)
    return d.select("column", "q1", "q3")


EXACT_QUARTILES_SQL = f"""{_LONG_FLOWN}
SELECT "column", CAST(quantile_disc(value, 0.25) AS DOUBLE) AS q1, CAST(quantile_disc(value, 0.75) AS DOUBLE) AS q3
FROM long GROUP BY "column"
"""


def iqr_outlier_counts(spark: SparkSession, source: str) -> DataFrame:
    """Tukey fences from exact quartiles, with outlier, inlier and null counts per column."""
    d = describe_columns(
        flown_flights(spark, source), S.PROFILE_COLUMNS, quantiles=QUARTILES, moments=False, fences=("q1", "q3")
    )
    return d.select("column", "q1", "q3", "lower", "upper", "n_outliers", "n_inliers", "n_null")


IQR_OUTLIER_COUNTS_SQL = f"""{_LONG_FLOWN},
qs AS (SELECT "column", CAST(quantile_disc(value, 0.25) AS DOUBLE) AS q1,
              CAST(quantile_disc(value, 0.75) AS DOUBLE) AS q3 FROM long GROUP BY "column"),
f AS (SELECT "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM qs)
SELECT f."column", q1, q3, lower, upper,
       count(*) FILTER (WHERE value < lower OR value > upper) AS n_outliers,
       count(*) FILTER (WHERE value >= lower AND value <= upper) AS n_inliers,
       count(*) FILTER (WHERE value IS NULL) AS n_null
FROM long l JOIN f ON l."column" = f."column"
GROUP BY f."column", q1, q3, lower, upper
"""


def inlier_rows(df: DataFrame, value_expr, column_name: str = "value") -> DataFrame:
    """Rows of ``df`` whose value lies within its Tukey fences (exact quartiles).

    The fences are two numbers computed by one aggregation over the value
    counts; they are then applied as literals, so the filter runs inside the
    scan's generated code.
    """
    with_value = df.withColumn(column_name, value_expr)
    fences = describe_value(with_value, F.col(column_name), quantiles=QUARTILES, moments=False, fences=("q1", "q3"))
    row = fences.select("lower", "upper").first()
    lower, upper = (row["lower"], row["upper"]) if row is not None else (None, None)
    return clean.fence_filter(with_value, F.col(column_name), lower, upper)


def iqr_inlier_rows(spark: SparkSession, source: str, column: str = "ArrDelay") -> DataFrame:
    """Non-cancelled flights whose ``column`` lies within that column's Tukey fences."""
    h = history(spark, source)
    flown = h.where(F.col(S.FILTER_COLUMN) == 0)
    kind = S.read_type(column)
    value = read_as(h, column, kind if kind in ("int", "double") else "double").cast(T.DoubleType())
    return inlier_rows(flown, value)


IQR_INLIER_ROWS_SQL = f"""
WITH base AS (SELECT *, {q.as_double('ArrDelay')} AS value FROM ontime WHERE Cancelled = 0),
f AS (SELECT quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3 FROM base)
SELECT base.* FROM base, f
WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)
"""


# --- categories ------------------------------------------------------------

def category_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Rows per carrier, origin and destination value, with the frequency-ordered code."""
    flown = history(spark, source).where(F.col(S.FILTER_COLUMN) == 0)
    return profile.category_frequencies(flown, S.CATEGORICAL_COLUMNS)


_LONG_CATEGORIES = (
    "WITH long AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value FROM ontime WHERE Cancelled = 0" for c in S.CATEGORICAL_COLUMNS
    )
    + "), counts AS (SELECT \"column\", value, count(*) AS n_rows FROM long GROUP BY \"column\", value)"
)

CATEGORY_FREQUENCIES_SQL = f"""{_LONG_CATEGORIES}
SELECT "column", value, n_rows,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n_rows DESC, value ASC NULLS LAST) - 1 AS DOUBLE) AS code
FROM counts
"""


def top_categories(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent carriers, origins and destinations."""
    flown = history(spark, source).where(F.col(S.FILTER_COLUMN) == 0)
    return profile.top_categories(flown, S.CATEGORICAL_COLUMNS, k)


TOP_CATEGORIES_SQL = f"""{_LONG_CATEGORIES}
SELECT "column", rank, value, n_rows FROM (
  SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY n_rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
         value, n_rows FROM counts) WHERE rank <= 20
"""


# --- the profiling job -----------------------------------------------------

PROFILE_REPORT_COLUMNS = (
    "column", "n", "n_null", "mean", "stddev", "min", "max", "skewness", "kurtosis",
    "q1", "q3", "lower_fence", "upper_fence", "n_outliers",
)


def profile_report(flown: DataFrame, columns=S.PROFILE_COLUMNS) -> DataFrame:
    """Summary statistics, moments, exact quartiles, fences and outliers per column.

    One scan and one shuffle of value counts for all columns together.
    """
    d = describe_columns(flown, columns, quantiles=QUARTILES, moments=True, fences=("q1", "q3"))
    return d.select(
        "column", "n", "n_null", "mean", "stddev", "min", "max", "skewness", "kurtosis", "q1", "q3",
        F.col("lower").alias("lower_fence"), F.col("upper").alias("upper_fence"), "n_outliers",
    )


def flight_profile_report(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The profiling job: one report row per profiled column.

    Category frequencies and null counts are written next to the report
    under ``out_dir`` (default: a fresh folder under the session's
    checkpoint folder).  Returns the report read back from storage.
    """
    out_dir = out_dir or scratch_path(spark, "flight_profile_report")
    flown = history(spark, source).where(F.col(S.FILTER_COLUMN) == 0)
    outputs = {
        "report": profile_report(read_numbers(flown, S.PROFILE_COLUMNS)),
        "category_frequencies": profile.category_frequencies(flown, S.CATEGORICAL_COLUMNS),
        "null_counts": profile.null_counts(read_numbers(flown, S.HISTORY_COLUMNS)),
    }
    # The three outputs are independent; their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        done = [pool.submit(df.write.mode("overwrite").parquet, f"{out_dir}/{name}") for name, df in outputs.items()]
        for job in done:
            job.result()
    return spark.read.parquet(f"{out_dir}/report")


FLIGHT_PROFILE_REPORT_SQL = f"""{_LONG_FLOWN},
mu AS (SELECT "column", avg(value) AS mean FROM long GROUP BY "column"),
m AS (SELECT l."column", count(value) AS n, count(*) - count(value) AS n_null, avg(value) AS mean,
             CASE WHEN count(value) > 1 THEN stddev_samp(value) END AS stddev, min(value) AS min, max(value) AS max,
             avg(pow(value - mu.mean, 2)) AS m2, avg(pow(value - mu.mean, 3)) AS m3, avg(pow(value - mu.mean, 4)) AS m4,
             CAST(quantile_disc(value, 0.25) AS DOUBLE) AS q1, CAST(quantile_disc(value, 0.75) AS DOUBLE) AS q3
      FROM long l JOIN mu ON l."column" = mu."column" GROUP BY l."column"),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM m)
SELECT f."column", n, n_null, mean, stddev, min, max,
       CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
       q1, q3, lower_fence, upper_fence,
       (SELECT count(*) FROM long l2 WHERE l2."column" = f."column"
          AND (l2.value < f.lower_fence OR l2.value > f.upper_fence)) AS n_outliers
FROM f
"""
