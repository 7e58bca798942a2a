import pytest

from aerotab.plans import reports as R
from compare import assert_matches_sql, duckdb_result
from conftest import data_dir

CASES = {
    "carrier_delay_profile": (R.carrier_delay_profile, R.CARRIER_DELAY_PROFILE_SQL),
    "route_delay_quartiles": (R.route_delay_quartiles, R.ROUTE_DELAY_QUARTILES_SQL),
    "origin_taxi_out_profile": (R.origin_taxi_out_profile, R.ORIGIN_TAXI_OUT_PROFILE_SQL),
    "delay_by_calendar_features": (R.delay_by_calendar_features, R.DELAY_BY_CALENDAR_FEATURES_SQL),
    "calendar_features": (R.calendar_features, R.CALENDAR_FEATURES_SQL),
    "yearly_column_profile": (R.yearly_column_profile, R.YEARLY_COLUMN_PROFILE_SQL),
    "monthly_quality_drift": (R.monthly_quality_drift, R.MONTHLY_QUALITY_DRIFT_SQL),
    "cancellation_by_reason": (R.cancellation_by_reason, R.CANCELLATION_BY_REASON_SQL),
    "late_row_report": (R.late_row_report, R.LATE_ROW_REPORT_SQL),
    "busiest_flight_days": (R.busiest_flight_days, R.BUSIEST_FLIGHT_DAYS_SQL),
    "weekday_hour_departures": (R.weekday_hour_departures, R.WEEKDAY_HOUR_DEPARTURES_SQL),
    "daily_flight_volume": (R.daily_flight_volume, R.DAILY_FLIGHT_VOLUME_SQL),
    "airport_daily_volume": (R.airport_daily_volume, R.AIRPORT_DAILY_VOLUME_SQL),
    "departure_delay_baseline_metrics": (R.departure_delay_baseline_metrics, R.DEPARTURE_DELAY_BASELINE_METRICS_SQL),
    "baseline_metrics_by_carrier": (R.baseline_metrics_by_carrier, R.BASELINE_METRICS_BY_CARRIER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    base = data_dir(folder)
    assert_matches_sql(job(spark, base), sql, base)


def _exact_sorted(base, column):
    from aerotab.plans import sqltext as q
    sql = f"WITH {q.FLOWN_CTE} SELECT CAST({column} AS DOUBLE) AS v FROM flown WHERE {column} IS NOT NULL ORDER BY v"
    return duckdb_result(sql, base)["v"].tolist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_bound(spark, folder):
    import bisect
    base = data_dir(folder)
    rows = R.approx_quartiles(spark, base).collect()
    assert len(rows) == 11
    for r in rows:
        vals = _exact_sorted(base, r["column"])
        n = len(vals)
        assert r["n"] == n
        assert r["q1"] <= r["median"] <= r["q3"]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = r[name]
            # 1-based positions the value occupies in the sorted column
            lo = bisect.bisect_left(vals, v) + 1
            hi = bisect.bisect_right(vals, v)
            assert lo <= hi, "value not in column"
            assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n, (name, v, lo, hi, p * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, folder):
    from aerotab import schema as S
    base = data_dir(folder)
    got = {r["column"]: (r["estimate"], r["has_null"]) for r in R.approx_distinct_counts(spark, base).collect()}
    sql = " UNION ALL ".join(
        f"SELECT '{c}' AS c, count(DISTINCT {c}) AS d, count(*) > count({c}) AS z FROM ontime" for c in S.HISTORY_COLUMNS)
    exp = {r.c: (r.d, r.z) for r in duckdb_result(sql, base).itertuples()}
    assert set(got) == set(exp)
    for c, (d, z) in exp.items():
        est, has_null = got[c]
        assert has_null == bool(z)
        assert abs(est - d) <= 2 if d < 40 else abs(est - d) <= 0.05 * d, (c, est, d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_origins(spark, folder):
    base = data_dir(folder)
    got = {r["Origin"]: (r["estimate"], r["n_total"]) for r in R.approx_top_origins(spark, base).collect()}
    exp = duckdb_result("SELECT Origin, count(*) AS c FROM ontime WHERE Cancelled = 0 GROUP BY Origin", base)
    n = int(exp["c"].sum())
    for origin, c in zip(exp["Origin"], exp["c"]):
        if c >= 0.02 * n:
            assert origin in got
        if c < 0.01 * n:
            assert origin not in got
        if origin in got:
            assert abs(got[origin][0] - c) <= 0.005 * n
            assert got[origin][1] == n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_outlier_counts_exact_against_returned_fences(spark, folder):
    from aerotab.plans import sqltext as q
    base = data_dir(folder)
    for r in R.approx_outlier_counts(spark, base).collect():
        c = r["column"]
        assert r["lower"] == pytest.approx(r["q1"] - 1.5 * (r["q3"] - r["q1"]))
        sql = (f"WITH {q.FLOWN_CTE} SELECT count(*) FILTER (WHERE {c} < {r['lower']} OR {c} > {r['upper']}) AS o FROM flown")
        assert duckdb_result(sql, base)["o"][0] == r["n_outliers"]
        assert r["n_outliers"] <= r["n"]
