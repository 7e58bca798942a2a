"""Sources: raw CSV round trip, subset loads with pruning, typed write round trip."""

import os

from pyspark.sql import functions as F

from aerotab import schema as S
from aerotab.sources import csv as csv_source
from aerotab.sources.history import history, load_subset, write_typed_history
from compare import assert_same_rows
from conftest import data_dir


def test_csv_round_trip_keeps_raw_text(spark, tmp_path):
    h = history(spark, data_dir("odd")).select(*S.SOURCE_COLUMNS)
    path = str(tmp_path / "csv")
    csv_source.write_flight_csv(h, path)
    back = csv_source.read_flight_csv(spark, path)
    assert back.columns == list(S.SOURCE_COLUMNS) + ["src_file", "loaded_at"]
    assert_same_rows(back.select(*S.SOURCE_COLUMNS).toPandas(), h.toPandas())
    assert back.where(F.col("src_file").isNull() | F.col("loaded_at").isNull()).count() == 0


def test_csv_inferred_read_uses_na_marker(spark, tmp_path):
    # A made-up three-row delivery file for the test.
    path = tmp_path / "tiny.csv"
    path.write_text("Year,Month,ArrDelay\n2005,1,NA\n2005,2,5\n2005,3,7\n")
    df = csv_source.read_flight_csv(spark, str(path), infer=True)
    assert dict(df.dtypes)["ArrDelay"] == "int"
    assert [r["ArrDelay"] for r in df.orderBy("Month").collect()] == [None, 5, 7]


def test_subset_load_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "typed")
    write_typed_history(history(spark, data_dir("sf0.01")), path)
    sub = load_subset(spark, path, years=[2004], months=[3, 4], source_schema=S.TYPED_SCHEMA)
    plan = sub._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Year" in plan
    years = {(r["Year"], r["Month"]) for r in sub.select("Year", "Month").distinct().collect()}
    assert years == {(2004, 3), (2004, 4)}
    assert load_subset(spark, path, years=[], source_schema=S.TYPED_SCHEMA).count() == 0


def test_subset_union_law(spark):
    loc = os.path.join(data_dir("sf0.01"), "ontime.parquet")
    a = load_subset(spark, loc, years=[2004]).count()
    b = load_subset(spark, loc, years=[2008]).count()
    assert load_subset(spark, loc, years=[2004, 2008]).count() == a + b


def test_model_rows_are_the_same_from_every_kind_of_source(spark, tmp_path):
    from aerotab.plans.modeling import SUBSET_READERS, feature_rows
    stored = os.path.join(data_dir("sf0.001"), "ontime.parquet")
    flights = load_subset(spark, stored, years=[2004, 2005])
    files = [str(tmp_path / year) for year in ("2004", "2005")]
    for path in files:
        csv_source.write_flight_csv(flights.where(F.col("Year") == int(path[-4:])), path)
    spark.sql(f"CREATE TABLE stored_flights USING parquet LOCATION '{stored}'")
    places = {"csv": files, "parquet": stored, "table": "stored_flights"}
    rows = {kind: feature_rows(SUBSET_READERS[kind](spark, place, years=[2004, 2005])).toPandas()
            for kind, place in places.items()}
    spark.sql("DROP TABLE stored_flights")
    assert len(rows["csv"])
    assert_same_rows(rows["csv"], rows["parquet"])
    assert_same_rows(rows["table"], rows["parquet"])
