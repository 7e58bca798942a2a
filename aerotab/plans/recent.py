"""What was known before a flight: recent delays of its carrier, airports and aircraft, and whether they help the delay model.

Delays are summed per value and day first, so the sliding window runs over days, not
flights: a hub airport has as many rows there as any other airport that is open daily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotab import schema as S
from aerotab.functions import calendar as cal
from aerotab.functions.numbers import read_double
from aerotab.operators import clean, encode, models
from aerotab.operators.joins import join_on_keys
from aerotab.operators.metrics import regression_metrics
from aerotab.plans import sqltext as q
from aerotab.plans.modeling import MODEL_INPUTS, ModelInput, build_model_input, prepare_flights
from aerotab.session import scratch_path
from aerotab.sources.history import history

RECENT_DAYS = 28


def recent_delays(flown: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Mean arrival delay of each carrier, origin and destination over the ``days`` before each of its flight dates.

    Columns column, value, flight_date, n_delay and mean_delay.  Days are calendar days,
    with or without flights; the flight date itself never counts.  Flights without a valid
    date are left out, and a mean over no delays is null.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in S.CATEGORICAL_COLUMNS])
    dated = flown.select("Year", "Month", "DayofMonth", read_double(flown, "ArrDelay").alias("delay"), F.inline(values))
    daily = dated.groupBy("column", "value", "Year", "Month", "DayofMonth").agg(F.count("delay").alias("n"), F.sum("delay").alias("total"))
    daily = daily.withColumn("flight_date", cal.flight_date(F.col("Year"), F.col("Month"), F.col("DayofMonth"))).where("flight_date is not null")
    before = Window.partitionBy("column", "value").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0).cast("long"))
    return daily.select("column", "value", "flight_date", n.alias("n_delay"), (F.sum("total").over(before) / F.nullif(n, F.lit(0))).alias("mean_delay"))


def recent_delay_features(spark: SparkSession, source: str, days: int = RECENT_DAYS, out_dir: str | None = None) -> DataFrame:
    """Write the recent-delay feature table of the history and return it."""
    path = f"{out_dir or scratch_path(spark, 'recent_delay_features')}/recent_delays"
    recent_delays(clean.filter_cancelled(history(spark, source)), days).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def with_recent_delays(rows: DataFrame, recent: DataFrame) -> DataFrame:
    """``rows`` (with a flight_date) and the mean delay of each one's carrier, origin and destination in the days before.

    The added columns are named ``RecentDelay_`` and the column.
    """
    for c in S.CATEGORICAL_COLUMNS:
        own = recent.where(F.col("column") == c).select(F.col("value").alias(c), "flight_date", F.col("mean_delay").alias(f"RecentDelay_{c}"))
        rows = join_on_keys(rows, own, [c, "flight_date"], how="left")
    return rows


def enriched_delay_model_eval(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Held-out error of the delay forest with and without recent delays among its inputs: one row per feature set.

    Both forests see the same training flights.  A flight without a recent mean gets 0,
    a flight on time, and stays.
    """
    out_dir = out_dir or scratch_path(spark, "enriched_delay_model_eval")
    flights = history(spark, source)
    recent = recent_delay_features(spark, source, out_dir=out_dir)
    added = [f"RecentDelay_{c}" for c in S.CATEGORICAL_COLUMNS]
    date = cal.flight_date(F.col("Year"), F.col("Month"), F.col("DayofMonth"))
    prepared = prepare_flights(flights.withColumn("flight_date", date), out_dir, keep=("flight_date",))
    rows = with_recent_delays(prepared.rows, recent).fillna(0.0, added)
    plain = build_model_input(rows, out_dir, carry=added)
    path = f"{out_dir}/enriched_input"
    widened = encode.assembler(["features", *added], "more").transform(spark.read.parquet(plain.path))
    widened.drop("features").withColumnRenamed("more", "features").write.mode("overwrite").parquet(path)
    enriched = ModelInput(spark.read.parquet(path), plain.encoders, (*plain.inputs, *added), path)
    results, n_train = [], plain.table.where("split = 'train'").count()
    for name, mi in (("reference", plain), ("enriched", enriched)):
        scored = models.forest(mi.train()).transform(mi.test())
        results.append(regression_metrics(scored).select(
            F.lit(name).alias("feature_set"), F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), "rmse", "mae", "mse", "r2"
        ))
    return results[0].unionByName(results[1])


# What stands in TailNum when the aircraft is not known.
UNKNOWN_AIRCRAFT = ("NA", "0", "UNKNOW")


def aircraft_rotations(flown: DataFrame) -> DataFrame:
    """How late each flight's aircraft arrived from its previous flight, and whether it arrived where the flight starts.

    One row per TailNum, flight_date, CRSDepTime and Origin present.  An aircraft's flights at
    one date and time count as one stop of its rotation, so repeated rows change nothing; its
    previous flights are those of the stop before.  Flights without a valid date or a known
    aircraft are left out.
    """
    date = cal.flight_date(F.col("Year"), F.col("Month"), F.col("DayofMonth")).alias("flight_date")
    known = flown.where(F.col("TailNum").isNotNull() & ~F.col("TailNum").isin(*UNKNOWN_AIRCRAFT))
    known = known.select("TailNum", date, "CRSDepTime", "Origin", "Dest", read_double(flown, "ArrDelay").alias("delay"))
    stops = known.where("flight_date is not null").groupBy("TailNum", "flight_date", "CRSDepTime").agg(
        F.max("delay").alias("delay"), F.collect_set("Origin").alias("origins"), F.collect_set("Dest").alias("dests")
    )
    stop = F.struct("flight_date", "CRSDepTime", "delay", "dests")
    before = F.lag(stop).over(Window.partitionBy("TailNum").orderBy("flight_date", "CRSDepTime"))
    return stops.withColumn("before", before).select("TailNum", "flight_date", "CRSDepTime", F.explode("origins").alias("Origin"), "before").select(
        "TailNum", "flight_date", "CRSDepTime", "Origin",
        F.col("before.flight_date").alias("previous_date"), F.col("before.CRSDepTime").alias("previous_dep_time"),
        F.col("before.delay").alias("previous_delay"), F.array_contains("before.dests", F.col("Origin")).alias("arrived_here"),
    )


def aircraft_rotation_features(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Write the aircraft rotation feature table of the history and return it."""
    path = f"{out_dir or scratch_path(spark, 'aircraft_rotation_features')}/rotations"
    aircraft_rotations(clean.filter_cancelled(history(spark, source))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


AIRCRAFT_ROTATION_FEATURES_SQL = f"""
WITH flown AS (
  SELECT TailNum, try_cast(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS flight_date,
         CRSDepTime, Origin, Dest, {q.as_double('ArrDelay')} AS delay
  FROM ontime WHERE Cancelled = 0 AND TailNum NOT IN {UNKNOWN_AIRCRAFT}),
f AS (SELECT *, epoch(flight_date) + CRSDepTime AS moment FROM flown WHERE flight_date IS NOT NULL),
own AS (SELECT DISTINCT TailNum, flight_date, CRSDepTime, Origin, moment FROM f),
latest AS (SELECT o.*, max(p.moment) AS before FROM own o LEFT JOIN f p ON p.TailNum = o.TailNum AND p.moment < o.moment GROUP BY ALL)
SELECT l.TailNum, l.flight_date, l.CRSDepTime, l.Origin, min(p.flight_date) AS previous_date, min(p.CRSDepTime) AS previous_dep_time,
       max(p.delay) AS previous_delay, bool_or(p.Dest = l.Origin) AS arrived_here
FROM latest l LEFT JOIN f p ON p.TailNum = l.TailNum AND p.moment = l.before
GROUP BY l.TailNum, l.flight_date, l.CRSDepTime, l.Origin
"""


RECENT_DELAY_FEATURES_SQL = f"""
WITH flown AS (
  SELECT UniqueCarrier, Origin, Dest, {q.as_double('ArrDelay')} AS delay,
         try_cast(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS flight_date
  FROM ontime WHERE Cancelled = 0),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS value, flight_date, delay FROM flown" for c in S.CATEGORICAL_COLUMNS)}),
daily AS (SELECT col, value, flight_date, count(delay) AS n, sum(delay) AS total FROM long WHERE flight_date IS NOT NULL GROUP BY ALL)
SELECT a.col AS "column", a.value, a.flight_date, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS n_delay,
       CASE WHEN sum(b.n) > 0 THEN sum(b.total) / sum(b.n) END AS mean_delay
FROM daily a LEFT JOIN daily b ON a.col = b.col AND a.value = b.value AND b.flight_date BETWEEN a.flight_date - {RECENT_DAYS} AND a.flight_date - 1
GROUP BY a.col, a.value, a.flight_date
"""
