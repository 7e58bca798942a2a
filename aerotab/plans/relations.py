"""Which numeric inputs of the delay model move together, and with the arrival delay."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotab.operators import clean, encode
from aerotab.operators.distribution import value_counts
from aerotab.operators.joins import join_on_keys, stored
from aerotab.plans.modeling import FLIGHT_FEATURE_BUILD_SQL, feature_rows
from aerotab.sources.history import history

COMPARED_COLUMNS = (
    "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime", "FlightNum",
    "CRSElapsedTime", "DepDelay", "Distance", "IsWeekend", "DailyFlightVolume", "ArrDelay",
)


def correlations(rows: DataFrame, columns=COMPARED_COLUMNS) -> DataFrame:
    """Pearson and Spearman correlation of each pair of ``columns``, over the rows without a null in any of them.

    Ranks come from the counts of distinct values (equal values share their mean rank), so a
    value that most rows hold is one row there.  A column with fewer than two distinct values
    gives null.
    """
    columns = list(columns)
    rows = stored(rows.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna())
    n = rows.count()
    upto = F.sum("cnt").over(Window.partitionBy("column").orderBy("value"))
    # Ranks around 0, which keeps their sums of products exact for long tables.
    ranks = stored(value_counts(rows, columns).select("column", "value", (upto - (F.col("cnt") - 1) / 2 - (n + 1) / 2).alias("rank")))
    varied = {r["column"] for r in ranks.groupBy("column").count().where("count > 1").collect()}
    compared = [c for c in columns if c in varied]

    ranked = rows
    for c in compared:
        ranked = join_on_keys(ranked, ranks.where(F.col("column") == c).select(F.col("value").alias(c), F.col("rank").alias(f"{c}_rank")), [c])
    found = {}
    for kind, suffix in (("pearson", ""), ("spearman", "_rank")):
        if len(compared) > 1:
            vectors = encode.assembler([f"{c}{suffix}" for c in compared], "vector").transform(ranked)
            matrix = Correlation.corr(vectors, "vector").first()[0].toArray()
            found |= {(kind, a, b): float(matrix[i, j]) for i, a in enumerate(compared) for j, b in enumerate(compared)}
    pairs = [(a, b, n, found.get(("pearson", a, b)), found.get(("spearman", a, b))) for a, b in combinations(columns, 2)]
    return rows.sparkSession.createDataFrame(pairs, "column_a string, column_b string, n bigint, pearson double, spearman double")


def model_input_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlations among the numeric inputs of the delay model and its target: one row per pair of columns."""
    features = feature_rows(clean.filter_cancelled(history(spark, source)))
    return correlations(clean.drop_missing(features, ["ArrDelay", "Distance"]))


def _correlation_sql() -> str:
    ranks = ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS r_{c}" for c in COMPARED_COLUMNS)
    pairs = " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, corr({a}, {b}) AS pearson, corr(r_{a}, r_{b}) AS spearman FROM ranked"
        for a, b in combinations(COMPARED_COLUMNS, 2)
    )
    values = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in COMPARED_COLUMNS)
    present = " AND ".join(f"{c} IS NOT NULL" for c in COMPARED_COLUMNS)
    return f"""
WITH features AS ({FLIGHT_FEATURE_BUILD_SQL}),
numbers AS (SELECT {values} FROM features WHERE {present}),
ranked AS MATERIALIZED (SELECT *, {ranks} FROM numbers)
{pairs}"""


MODEL_INPUT_CORRELATIONS_SQL = _correlation_sql()
