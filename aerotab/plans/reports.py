"""Operational reports over the flight history.

Delay distributions per carrier and route, monthly quality drift, calendar
and traffic views, cancellations, late loads and the departure-delay
baseline.  Each job takes the folder holding ``ontime.parquet``.

Grouped statistics aggregate partially on the map side; exact quantiles go
through value counts (:mod:`aerotab.operators.distribution`), so a hub
airport or a big carrier never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotab import schema as S
from aerotab.functions import calendar as cal
from aerotab.functions.numbers import ascii_trim, read_double, read_int
from aerotab.operators import approx
from aerotab.operators.distribution import COUNT, QUARTILES, QUARTILES_AND_MEDIAN, VALUE, describe_counts, describe_value
from aerotab.operators.metrics import regression_metrics
from aerotab.plans import sqltext as q
from aerotab.sources.history import history, read_numbers

DATE_KEYS = ["Year", "Month", "DayofMonth"]


def _is_flown():
    return F.col(S.FILTER_COLUMN) == 0


def _flown(spark: SparkSession, source: str, columns) -> DataFrame:
    h = history(spark, source)
    return read_numbers(h.where(_is_flown()), columns)


# --- delay distributions ---------------------------------------------------

def carrier_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per carrier: flights, cancellations, diversions and the arrival-delay distribution of flown flights.

    One scan: rows are counted per (carrier, cancelled, diverted, delay
    value) with map-side combining, and every figure, quantiles included,
    comes from those counts in one partitioning.
    """
    h = history(spark, source)
    arr = F.when(_is_flown(), read_double(h, "ArrDelay"))
    counts = (
        h.select(
            "UniqueCarrier",
            (F.col("Cancelled") == 1).alias("_c"),
            (F.col("Diverted") == 1).alias("_d"),
            arr.alias(VALUE),
        )
        .groupBy("UniqueCarrier", "_c", "_d", VALUE)
        .agg(F.count(F.lit(1)).alias(COUNT))
    )
    cnt = F.col(COUNT)
    zero = F.lit(0).cast(T.LongType())
    extra = {
        "n_rows": F.sum(cnt),
        "n_cancelled": F.sum(F.when(F.col("_c"), cnt).otherwise(zero)),
        "n_diverted": F.sum(F.when(F.col("_d"), cnt).otherwise(zero)),
        "_late": F.sum(F.when(F.col(VALUE) >= 15, cnt).otherwise(zero)),
    }
    d = describe_counts(counts, ["UniqueCarrier"], quantiles=QUARTILES_AND_MEDIAN, moments=True,
                        by_column=False, extra=extra)
    return d.select(
        "UniqueCarrier", F.col("n_rows").cast(T.LongType()), F.col("n_cancelled").cast(T.LongType()),
        F.col("n_diverted").cast(T.LongType()), F.col("n").alias("n_delay"), F.col("mean").alias("mean_delay"),
        "q1", "median", "q3",
        F.when(F.col("n") > 0, F.col("_late") / F.col("n")).alias("share_late"),
    )


CARRIER_DELAY_PROFILE_SQL = f"""
WITH d AS (SELECT UniqueCarrier, Cancelled, Diverted,
                  CASE WHEN Cancelled = 0 THEN {q.as_double('ArrDelay')} END AS a FROM ontime)
SELECT UniqueCarrier, count(*) AS n_rows, count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS n_diverted, count(a) AS n_delay, avg(a) AS mean_delay,
       CAST(quantile_disc(a, 0.25) AS DOUBLE) AS q1, CAST(quantile_disc(a, 0.5) AS DOUBLE) AS median,
       CAST(quantile_disc(a, 0.75) AS DOUBLE) AS q3,
       CASE WHEN count(a) > 0 THEN (count(*) FILTER (WHERE a >= 15)) / count(a) END AS share_late
FROM d GROUP BY UniqueCarrier
"""


def route_delay_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Exact arrival-delay quartiles, Tukey fences and outlier counts per origin-destination route."""
    flown = _flown(spark, source, ["Origin", "Dest", "ArrDelay"]).where(F.col("ArrDelay").isNotNull())
    d = describe_value(flown, F.col("ArrDelay"), ["Origin", "Dest"], quantiles=QUARTILES, moments=False, fences=("q1", "q3"))
    return d.select("Origin", "Dest", "n", "q1", "q3", "lower", "upper", "n_outliers")


ROUTE_DELAY_QUARTILES_SQL = f"""
WITH {q.FLOWN_CTE}, r AS (SELECT Origin, Dest, ArrDelay AS a FROM flown WHERE ArrDelay IS NOT NULL),
qs AS (SELECT Origin, Dest, count(*) AS n, CAST(quantile_disc(a, 0.25) AS DOUBLE) AS q1,
              CAST(quantile_disc(a, 0.75) AS DOUBLE) AS q3 FROM r GROUP BY Origin, Dest),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM qs)
SELECT f.Origin, f.Dest, n, q1, q3, lower, upper,
       count(*) FILTER (WHERE a < lower OR a > upper) AS n_outliers
FROM r JOIN f ON r.Origin = f.Origin AND r.Dest = f.Dest
GROUP BY f.Origin, f.Dest, n, q1, q3, lower, upper
"""


def origin_taxi_out_profile(spark: SparkSession, source: str) -> DataFrame:
    """Taxi-out minutes per origin airport: count, mean, exact third quartile and maximum."""
    flown = _flown(spark, source, ["Origin", "TaxiOut"]).where(F.col("TaxiOut").isNotNull())
    d = describe_value(flown, F.col("TaxiOut"), ["Origin"], quantiles={"q3": 0.75}, moments=True)
    return d.select("Origin", "n", F.col("mean").alias("mean_taxi_out"), "q3", F.col("max").alias("max_taxi_out"))


ORIGIN_TAXI_OUT_PROFILE_SQL = f"""
WITH {q.FLOWN_CTE}
SELECT Origin, count(*) AS n, avg(TaxiOut) AS mean_taxi_out, CAST(quantile_disc(TaxiOut, 0.75) AS DOUBLE) AS q3,
       max(TaxiOut) AS max_taxi_out
FROM flown WHERE TaxiOut IS NOT NULL GROUP BY Origin
"""


def delay_by_calendar_features(spark: SparkSession, source: str) -> DataFrame:
    """Arrival delay by season, part of day and weekend flag."""
    h = history(spark, source)
    flown = h.where(_is_flown()).select(
        cal.season(F.col("Month")).alias("Season"),
        cal.part_of_day(read_int(h, "DepTime")).alias("PartOfDay"),
        cal.is_weekend(F.col("DayOfWeek")).alias("IsWeekend"),
        read_double(h, "ArrDelay").alias("ArrDelay"),
    ).where(F.col("ArrDelay").isNotNull())
    return flown.groupBy("Season", "PartOfDay", "IsWeekend").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ArrDelay").alias("mean_delay"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("ArrDelay")).alias("stddev_delay"),
        F.max("ArrDelay").alias("max_delay"),
    )


def _sql_part_of_day(c: str) -> str:
    h = f"floor({c} / 100)"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {h} BETWEEN 5 AND 11 THEN 'Morning' "
        f"WHEN {h} BETWEEN 12 AND 17 THEN 'Afternoon' WHEN {h} BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END"
    )


def _sql_season(c: str) -> str:
    return (
        f"CASE WHEN {c} IN (12, 1, 2) THEN 'Winter' WHEN {c} IN (3, 4, 5) THEN 'Spring' "
        f"WHEN {c} IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END"
    )


def _sql_weekend(c: str) -> str:
    return f"CAST(CASE WHEN {c} IN (6, 7) THEN 1 ELSE 0 END AS INTEGER)"


DELAY_BY_CALENDAR_FEATURES_SQL = f"""
WITH {q.FLOWN_CTE}
SELECT {_sql_season('Month')} AS Season, {_sql_part_of_day('DepTime')} AS PartOfDay, {_sql_weekend('DayOfWeek')} AS IsWeekend,
       count(*) AS n, avg(ArrDelay) AS mean_delay, CASE WHEN count(*) > 1 THEN stddev_samp(ArrDelay) END AS stddev_delay,
       max(ArrDelay) AS max_delay
FROM flown WHERE ArrDelay IS NOT NULL GROUP BY ALL
"""


def calendar_features(spark: SparkSession, source: str) -> DataFrame:
    """Part of day, weekend flag, season and month-day key for every flight, cancelled ones too."""
    h = history(spark, source)
    dep = read_int(h, "DepTime")
    return h.select(
        "Year", "Month", "DayofMonth", "DayOfWeek", dep.alias("DepTime"),
        cal.part_of_day(dep).alias("PartOfDay"),
        cal.is_weekend(F.col("DayOfWeek")).alias("IsWeekend"),
        cal.season(F.col("Month")).alias("Season"),
        cal.flight_date_key(F.col("Month"), F.col("DayofMonth")).alias("FlightDate"),
    )


CALENDAR_FEATURES_SQL = f"""
WITH flights AS (SELECT Year, Month, DayofMonth, DayOfWeek, {q.as_int('DepTime')} AS DepTime FROM ontime)
SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, {_sql_part_of_day('DepTime')} AS PartOfDay,
       {_sql_weekend('DayOfWeek')} AS IsWeekend, {_sql_season('Month')} AS Season,
       concat_ws('-', CAST(Month AS VARCHAR), CAST(DayofMonth AS VARCHAR)) AS FlightDate
FROM flights
"""


def yearly_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count, nulls, mean, sample standard deviation, min and max of each profiled column per year.

    One grouped wide aggregation (partial on the map side), then one row per
    column via ``inline``: no per-column jobs and no shuffle of raw rows.
    """
    flown = _flown(spark, source, ["Year", *S.PROFILE_COLUMNS])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(S.PROFILE_COLUMNS):
        x = F.col(c).cast(T.DoubleType())
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = flown.groupBy("Year").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("n"),
            (F.col("_rows") - F.col(f"n{i}")).alias("n_null"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") > 1, F.col(f"s{i}")).alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(S.PROFILE_COLUMNS)
    ])
    return wide.select("Year", F.inline(rows))


YEARLY_COLUMN_PROFILE_SQL = f"WITH {q.FLOWN_CTE} " + " UNION ALL ".join(
    f"SELECT Year, '{c}' AS \"column\", count({c}) AS n, count(*) - count({c}) AS n_null, avg(CAST({c} AS DOUBLE)) AS mean,"
    f" CASE WHEN count({c}) > 1 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS stddev,"
    f" CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM flown GROUP BY Year"
    for c in S.PROFILE_COLUMNS
)


# --- quality drift, cancellations, late loads -----------------------------

def monthly_quality_drift(spark: SparkSession, source: str) -> DataFrame:
    """Per flight month: volume, cancellation and missing-value shares, mean delays, distinct carriers and origins."""
    h = history(spark, source)
    arr, dep, dist = read_double(h, "ArrDelay"), read_double(h, "DepDelay"), read_double(h, "Distance")
    flown = F.col("Cancelled") == 0
    rows = h.select("Year", "Month", "Cancelled", "UniqueCarrier", "Origin",
                    arr.alias("a"), dep.alias("d"), dist.alias("m"))
    return rows.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_if(F.col("Cancelled") == 1) / F.count(F.lit(1))).alias("cancel_share"),
        (F.count_if(flown & (F.col("a").isNull() | F.col("m").isNull()))
         / F.nullif(F.count_if(flown), F.lit(0))).alias("missing_share"),
        F.avg(F.when(flown, F.col("d"))).alias("mean_dep_delay"),
        F.avg(F.when(flown, F.col("a"))).alias("mean_arr_delay"),
        F.count_distinct("UniqueCarrier").alias("n_carriers"),
        F.count_distinct("Origin").alias("n_origins"),
    )


MONTHLY_QUALITY_DRIFT_SQL = f"""
WITH {q.READ_CTE}
SELECT Year, Month, count(*) AS n_rows, (count(*) FILTER (WHERE Cancelled = 1)) / count(*) AS cancel_share,
       (count(*) FILTER (WHERE Cancelled = 0 AND (ArrDelay IS NULL OR Distance IS NULL)))
         / nullif(count(*) FILTER (WHERE Cancelled = 0), 0) AS missing_share,
       avg(DepDelay) FILTER (WHERE Cancelled = 0) AS mean_dep_delay,
       avg(ArrDelay) FILTER (WHERE Cancelled = 0) AS mean_arr_delay,
       count(DISTINCT UniqueCarrier) AS n_carriers, count(DISTINCT Origin) AS n_origins
FROM flights GROUP BY Year, Month
"""


def cancellation_by_reason(spark: SparkSession, source: str) -> DataFrame:
    """Cancelled flights per month and reason code, with their share of the month's flights."""
    h = history(spark, source)
    code = F.upper(ascii_trim(F.col("CancellationCode")))
    reason = F.when(code.isin("A", "B", "C", "D"), code).otherwise(F.lit("unknown"))
    counts = h.groupBy("Year", "Month", F.when(F.col("Cancelled") == 1, reason).alias("reason")).agg(
        F.count(F.lit(1)).alias("n")
    )
    month = Window.partitionBy("Year", "Month")
    return (
        counts.withColumn("month_flights", F.sum("n").over(month))
        .where(F.col("reason").isNotNull())
        .select("Year", "Month", "reason", F.col("n").alias("n_cancelled"), "month_flights",
                (F.col("n") / F.col("month_flights")).alias("share"))
    )


CANCELLATION_BY_REASON_SQL = f"""
WITH m AS (SELECT Year, Month, count(*) AS month_flights FROM ontime GROUP BY Year, Month),
c AS (SELECT Year, Month,
             CASE WHEN upper({q.trimmed('CancellationCode')}) IN ('A', 'B', 'C', 'D')
                  THEN upper({q.trimmed('CancellationCode')}) ELSE 'unknown' END AS reason,
             count(*) AS n_cancelled
      FROM ontime WHERE Cancelled = 1 GROUP BY ALL)
SELECT c.Year, c.Month, reason, n_cancelled, month_flights, n_cancelled / month_flights AS share
FROM c JOIN m ON c.Year = m.Year AND c.Month = m.Month
"""


def late_row_report(spark: SparkSession, source: str, limit_days: float = 60.0) -> DataFrame:
    """Rows loaded more than ``limit_days`` after their flight date, per flight month."""
    h = history(spark, source)
    midnight = F.try_make_timestamp_ntz(F.col("Year"), F.col("Month"), F.col("DayofMonth"), F.lit(0), F.lit(0), F.lit(0))
    lag = F.timestamp_diff("MICROSECOND", midnight, F.col("loaded_at")) / F.lit(86_400_000_000.0)
    rows = h.select("Year", "Month", "src_file", lag.alias("lag"))
    late = F.col("lag") > F.lit(float(limit_days))
    return rows.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max("lag").alias("max_lag_days"),
        F.count_distinct(F.when(late, F.col("src_file"))).alias("late_files"),
    )


LATE_ROW_REPORT_SQL = """
WITH r AS (SELECT Year, Month, src_file,
                  epoch_us(loaded_at - make_timestamp(Year, Month, DayofMonth, 0, 0, 0)) / 86400000000.0 AS lag
           FROM ontime)
SELECT Year, Month, count(*) AS n_rows, count(*) FILTER (WHERE lag > 60) AS n_late, max(lag) AS max_lag_days,
       count(DISTINCT src_file) FILTER (WHERE lag > 60) AS late_files
FROM r GROUP BY Year, Month
"""


# --- traffic volume --------------------------------------------------------

def busiest_flight_days(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` calendar days with the most non-cancelled flights, ties by earlier date."""
    flown = history(spark, source).where(_is_flown())
    daily = flown.groupBy(*DATE_KEYS).agg(F.count(F.lit(1)).alias("flights"))
    top = daily.orderBy(F.col("flights").desc(), *DATE_KEYS).limit(k)
    order = Window.orderBy(F.col("flights").desc(), *DATE_KEYS)
    return top.select(F.row_number().over(order).cast(T.IntegerType()).alias("rank"), *DATE_KEYS, "flights")


BUSIEST_FLIGHT_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, Year, Month, DayofMonth) AS INTEGER) AS rank,
       Year, Month, DayofMonth, flights
FROM (SELECT Year, Month, DayofMonth, count(*) AS flights FROM ontime WHERE Cancelled = 0 GROUP BY ALL)
ORDER BY rank LIMIT 10
"""


def weekday_hour_departures(spark: SparkSession, source: str) -> DataFrame:
    """Non-cancelled flights by day of week and scheduled departure hour, with the share of that weekday."""
    flown = history(spark, source).where(_is_flown())
    counts = flown.groupBy("DayOfWeek", F.expr("CRSDepTime div 100").cast(T.IntegerType()).alias("hour")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    day = Window.partitionBy("DayOfWeek")
    return counts.withColumn("share", F.col("flights") / F.sum("flights").over(day))


WEEKDAY_HOUR_DEPARTURES_SQL = """
WITH c AS (SELECT DayOfWeek, CAST(CRSDepTime // 100 AS INTEGER) AS hour, count(*) AS flights
           FROM ontime WHERE Cancelled = 0 GROUP BY ALL)
SELECT DayOfWeek, hour, flights, flights / sum(flights) OVER (PARTITION BY DayOfWeek) AS share FROM c
"""


def daily_flight_volume(spark: SparkSession, source: str) -> DataFrame:
    """Non-cancelled flights per calendar day, next to the month-day count that pools years."""
    flown = history(spark, source).where(_is_flown())
    daily = flown.groupBy(*DATE_KEYS).agg(F.count(F.lit(1)).alias("flights"))
    key = cal.flight_date_key(F.col("Month"), F.col("DayofMonth"))
    pooled = Window.partitionBy("FlightDate")
    return daily.select(*DATE_KEYS, key.alias("FlightDate"), "flights").withColumn(
        "month_day_flights", F.sum("flights").over(pooled)
    )


DAILY_FLIGHT_VOLUME_SQL = """
WITH d AS (SELECT Year, Month, DayofMonth, concat_ws('-', CAST(Month AS VARCHAR), CAST(DayofMonth AS VARCHAR)) AS FlightDate,
                  count(*) AS flights FROM ontime WHERE Cancelled = 0 GROUP BY ALL)
SELECT Year, Month, DayofMonth, FlightDate, flights, sum(flights) OVER (PARTITION BY FlightDate) AS month_day_flights FROM d
"""


def airport_daily_volume(spark: SparkSession, source: str) -> DataFrame:
    """Departures per origin airport and day, with the airport's share of that day's flights.

    Counting per (airport, day) is partial on the map side, so the hub's
    rows are combined before the shuffle; day totals come from the
    aggregated table, whose day partitions hold one row per airport.
    """
    flown = history(spark, source).where(_is_flown())
    counts = flown.groupBy("Origin", *DATE_KEYS).agg(F.count(F.lit(1)).alias("flights"))
    day = Window.partitionBy(*DATE_KEYS)
    out = counts.withColumn("day_flights", F.sum("flights").over(day))
    return out.select("Origin", *DATE_KEYS, "flights", "day_flights",
                      (F.col("flights") / F.col("day_flights")).alias("share"))


AIRPORT_DAILY_VOLUME_SQL = """
WITH c AS (SELECT Origin, Year, Month, DayofMonth, count(*) AS flights FROM ontime WHERE Cancelled = 0 GROUP BY ALL)
SELECT Origin, Year, Month, DayofMonth, flights,
       sum(flights) OVER (PARTITION BY Year, Month, DayofMonth) AS day_flights,
       flights / sum(flights) OVER (PARTITION BY Year, Month, DayofMonth) AS share
FROM c
"""


# --- the departure-delay baseline -----------------------------------------

def _baseline_rows(spark: SparkSession, source: str) -> DataFrame:
    flown = _flown(spark, source, ["UniqueCarrier", "ArrDelay", "DepDelay", "Distance"])
    return flown.where(F.col("ArrDelay").isNotNull() & F.col("DepDelay").isNotNull() & F.col("Distance").isNotNull())


def departure_delay_baseline_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Error metrics of predicting arrival delay by departure delay alone."""
    return regression_metrics(_baseline_rows(spark, source), "ArrDelay", "DepDelay")


_BASELINE_CTE = f"""WITH {q.FLOWN_CTE},
b AS (SELECT UniqueCarrier, ArrDelay AS y, DepDelay AS p FROM flown
      WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Distance IS NOT NULL)"""

_METRICS_SELECT = """count(*) AS n, sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
       avg((p - y) * (p - y)) AS mse,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) END AS r2"""

DEPARTURE_DELAY_BASELINE_METRICS_SQL = f"{_BASELINE_CTE} SELECT {_METRICS_SELECT} FROM b"


def baseline_metrics_by_carrier(spark: SparkSession, source: str) -> DataFrame:
    """The departure-delay baseline's error metrics per carrier."""
    return regression_metrics(_baseline_rows(spark, source), "ArrDelay", "DepDelay", keys=["UniqueCarrier"])


BASELINE_METRICS_BY_CARRIER_SQL = f"{_BASELINE_CTE} SELECT UniqueCarrier, {_METRICS_SELECT} FROM b GROUP BY UniqueCarrier"


# --- approximate profiles --------------------------------------------------

def approx_quartiles(spark: SparkSession, source: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of each profiled column, rank error at most ``n/accuracy``."""
    flown = _flown(spark, source, S.PROFILE_COLUMNS)
    return approx.approx_quantiles(flown, S.PROFILE_COLUMNS, QUARTILES_AND_MEDIAN, accuracy)


def approx_distinct_counts(spark: SparkSession, source: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values of every history column, with an exact null flag."""
    return approx.approx_distinct(history(spark, source), lg_k=lg_k)


def approx_top_origins(spark: SparkSession, source: str, support: float = 0.02) -> DataFrame:
    """Origin airports holding at least ``support`` of the non-cancelled flights."""
    flown = history(spark, source).where(_is_flown())
    return approx.heavy_hitters(flown, "Origin", support).select(
        "Origin", F.col("estimate"), F.col("n_total")
    )


def approx_outlier_counts(spark: SparkSession, source: str, accuracy: int = 10_000) -> DataFrame:
    """Tukey fences from approximate quartiles, with the exact count of values outside them.

    Two passes: one sketches the quartiles of every column; the fences (two
    numbers per column) are then applied as literals in one wide count.
    """
    flown = _flown(spark, source, S.PROFILE_COLUMNS)
    qs = approx.approx_quantiles(flown, S.PROFILE_COLUMNS, QUARTILES, accuracy).collect()
    fences = {}
    for r in qs:
        if r["q1"] is None:
            fences[r["column"]] = (None, None)
        else:
            spread = r["q3"] - r["q1"]
            fences[r["column"]] = (r["q1"] - 1.5 * spread, r["q3"] + 1.5 * spread)
    counts = approx.outside_counts(flown, fences)
    rows = [
        (r["column"], r["n"], r["q1"], r["q3"], fences[r["column"]][0], fences[r["column"]][1], counts[r["column"]])
        for r in qs
    ]
    return spark.createDataFrame(
        rows, "column string, n bigint, q1 double, q3 double, lower double, upper double, n_outliers bigint"
    )
