"""Recent delays, tests on later flights, and replacing the delay model."""

import os

import pytest

from aerotab.plans import modeling, recent, relations
from conftest import data_dir

SMALL = "sf0.001"


def test_recent_days_are_calendar_days(spark):
    # Made-up flights: days without flights, a date that does not exist, and delays that are missing.
    rows = [(2004, 2, 27, "10"), (2004, 2, 29, "20"), (2004, 3, 1, None), (2004, 3, 2, "NA"), (2004, 2, 30, "999"), (2004, 3, 28, "7"), (2004, 3, 29, "0")]
    flown = spark.createDataFrame([("C", "A", "B", *r) for r in rows], "UniqueCarrier string, Origin string, Dest string, Year int, Month int, DayofMonth int, ArrDelay string")
    found = {(r.flight_date.month, r.flight_date.day): (r.n_delay, r.mean_delay) for r in recent.recent_delays(flown).where("column = 'Dest'").collect()}
    assert found == {(2, 27): (0, None), (2, 29): (1, 10.0), (3, 1): (2, 15.0), (3, 2): (2, 15.0), (3, 28): (1, 20.0), (3, 29): (1, 7.0)}


def test_correlations_of_constant_and_few_rows(spark):
    # Made-up numbers: b falls as a rises, c is constant, one row lacks a value.
    rows = spark.createDataFrame([(1.0, 9.0, 5), (2.0, 4.0, 5), (3.0, 1.0, 5), (None, 0.0, 5)], "a double, b double, c int")
    found = {(r.column_a, r.column_b): (r.n, r.pearson, r.spearman) for r in relations.correlations(rows, "abc").collect()}
    assert found["a", "b"] == (3, pytest.approx(-0.9897, abs=1e-4), pytest.approx(-1)) and found["a", "c"] == found["b", "c"] == (3, None, None)
    assert {tuple(r)[2:] for r in relations.correlations(rows.limit(0), "abc").collect()} == {(0, None, None)}


def test_recent_delays_join_the_model(spark):
    base = data_dir(SMALL)
    found = {r.feature_set: r for r in recent.enriched_delay_model_eval(spark, base).collect()}
    plain = modeling.random_forest_delay(spark, base).first()
    assert {(r.n_train, r.n_test) for r in found.values()} == {(plain.n_train, plain.n_test)} and len(found) == 2
    assert all(abs(r.rmse**2 - r.mse) < 1e-6 * r.mse and r.mae <= r.rmse for r in found.values())
