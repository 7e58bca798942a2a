"""Streaming jobs against their batch counterparts, including a restart from the checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerotab import schema as S
from aerotab.plans import profiling, reports
from aerotab.sources.history import history
from aerotab.streaming import jobs
from compare import assert_same_rows
from conftest import data_dir


def _stage_parts(df, order_col, parts):
    """Split ``df`` into ``parts`` slices by ``order_col`` ranges (for feeding a file stream)."""
    cuts = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(order_col) <= F.lit(hi))
        out.append(df.where(cond))
    return out


def _land(part, folder, i):
    tmp = os.path.join(folder, f".tmp-{i}")
    part.coalesce(1).write.mode("overwrite").parquet(tmp)
    name = next(n for n in os.listdir(tmp) if n.endswith(".parquet"))
    os.rename(os.path.join(tmp, name), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def staged(spark):
    base = data_dir("odd")
    h = history(spark, base).withColumn("_t", F.unix_micros(F.col("loaded_at").cast("timestamp")))
    parts = [p.drop("_t") for p in _stage_parts(h, "_t", 3)]
    return base, parts


def _run_with_restart(spark, parts, run):
    landing = tempfile.mkdtemp(prefix="aerotab-landing-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="aerotab-stream-", dir="/tmp")
    ckpt, sink = os.path.join(work, "ckpt"), os.path.join(work, "sink")
    for i, p in enumerate(parts[:2]):
        _land(p, landing, i)
    run(spark, landing, ckpt, sink)
    for i, p in enumerate(parts[2:], start=2):
        _land(p, landing, i)
    return run(spark, landing, ckpt, sink)


def test_daily_volume_stream(spark, staged):
    base, parts = staged
    got = _run_with_restart(spark, parts, jobs.run_daily_volume)
    exp = reports.daily_flight_volume(spark, base).select("Year", "Month", "DayofMonth", "flights")
    assert_same_rows(got.toPandas(), exp.toPandas())


@pytest.mark.parametrize("run", [jobs.run_daily_volume, jobs.run_hourly_departures, jobs.run_missing_audit,
                                 jobs.run_row_audit, jobs.run_summary_stats])
def test_a_backlog_of_files_is_one_batch(spark, tmp_path, run):
    flights = [{"Year": 2005, "Month": 1, "DayofMonth": d, "CRSDepTime": 900, "Origin": "AAA", "Cancelled": 0} for d in range(1, 7)]
    spark.createDataFrame(flights, S.HISTORY_SCHEMA).repartition(6).write.parquet(str(tmp_path / "landing"))
    assert run(spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint"), str(tmp_path / "sink")).count()
    assert [name for name in os.listdir(tmp_path / "checkpoint" / "commits") if name.isdigit()] == ["0"]


def test_a_backlog_of_line_files_is_one_batch(spark, tmp_path):
    lines = spark.range(6).select(F.col("id").alias("line_id"), F.lit("a.csv").alias("src_file"), F.col("id").cast("int").alias("line_no"),
                                  F.lit("no flight").alias("line"), F.lit(None).cast("timestamp_ntz").alias("landed_at"))
    lines.repartition(6).write.parquet(str(tmp_path / "landing"))
    _, rejected = jobs.run_line_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint"), str(tmp_path / "sink"))
    assert rejected.count() == 6
    assert [name for name in os.listdir(tmp_path / "checkpoint" / "commits") if name.isdigit()] == ["0"]


def test_row_audit_stream(spark, staged):
    base, parts = staged
    got = _run_with_restart(spark, parts, jobs.run_row_audit)
    assert_same_rows(got.toPandas(), profiling.row_audit(spark, base).toPandas())


def test_missing_audit_stream(spark, staged):
    base, parts = staged
    got = _run_with_restart(spark, parts, jobs.run_missing_audit)
    exp = profiling.null_counts(spark, base)
    n = history(spark, base).count()
    assert_same_rows(got.drop("n_rows").toPandas(), exp.toPandas())
    assert {r[0] for r in got.select("n_rows").distinct().collect()} == {n}


def test_summary_stats_stream(spark, staged):
    base, parts = staged
    got = _run_with_restart(spark, parts, jobs.run_summary_stats)
    assert_same_rows(got.toPandas(), profiling.summary_stats(spark, base).toPandas(), rel=1e-9)


def test_hourly_departures_stream(spark, staged):
    from aerotab.functions import calendar as cal
    base, parts = staged
    got = _run_with_restart(spark, parts, jobs.run_hourly_departures)
    h = history(spark, base).where(F.col("Cancelled") == 0)
    ev = cal.scheduled_departure(F.col("Year"), F.col("Month"), F.col("DayofMonth"), F.col("CRSDepTime"))
    exp = (h.select("Origin", F.date_trunc("hour", ev).cast("timestamp_ntz").alias("window_start"))
           .where(F.col("window_start").isNotNull()).groupBy("Origin", "window_start").count()
           .withColumnRenamed("count", "flights"))
    assert_same_rows(got.toPandas(), exp.toPandas())
