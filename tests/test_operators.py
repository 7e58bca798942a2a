"""Edge cases of the column functions and operators, on small frames built here."""

import pytest
from pyspark.sql import functions as F

from aerotab.functions import calendar as cal
from aerotab.functions.numbers import number_text, text_to_double, text_to_int
from aerotab.operators import approx, clean, encode, profile
from aerotab import schema as S


def test_number_reading(spark):
    texts = ["12", " 15", "15 ", "\t-3\n", "12.5", "-12.5", "NA", "", "?", "N/A", "na", "null", "-", "NaN",
             "Infinity", "1e5", None, "\x015", "5\x01", "+-5", "1.", ".5", "--", "1.5.2", "1d", "0x10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(text_to_double(F.col("t")).alias("d"), text_to_int(F.col("t")).alias("i")).collect()
    got = [(r["d"], r["i"]) for r in rows]
    assert got[:6] == [(12.0, 12), (15.0, 15), (15.0, 15), (-3.0, -3), (12.5, 12), (-12.5, -12)]
    assert all(d is None and i is None for d, i in got[6:])
    more = spark.createDataFrame([("+5",), ("007",), ("99999999999999999999",), ("-0.25",)], "t string")
    vals = [r[0] for r in more.select(text_to_double(F.col("t"))).collect()]
    assert vals == [5.0, 7.0, 1e20, -0.25]


def test_part_of_day_boundaries(spark):
    times = [0, 459, 2300, 2400, 500, 1159, 1200, 1759, 1800, 2259, None]
    df = spark.createDataFrame([(t,) for t in times], "t int")
    got = [r[0] for r in df.select(cal.part_of_day(F.col("t"))).collect()]
    assert got == ["Night"] * 4 + ["Morning"] * 2 + ["Afternoon"] * 2 + ["Evening"] * 2 + [None]


def test_weekend_season_and_date_key(spark):
    df = spark.createDataFrame([(5, 12, 10, 5), (6, 2, None, 5), (7, 3, None, None), (None, 5, 1, 1),
                                (1, 6, 1, 1), (1, 8, 1, 1), (1, 9, 1, 1), (1, 11, 1, 1), (1, 13, 1, 1),
                                (1, None, 1, 1)], "d int, m int, mm int, dd int")
    rows = df.select(cal.is_weekend(F.col("d")).alias("w"), cal.season(F.col("m")).alias("s"),
                     cal.flight_date_key(F.col("mm"), F.col("dd")).alias("k")).collect()
    assert [r["w"] for r in rows[:4]] == [0, 1, 1, 0]
    assert [r["s"] for r in rows] == ["Winter", "Winter", "Spring", "Spring", "Summer", "Summer", "Autumn",
                                     "Autumn", "Autumn", "Autumn"]
    assert [r["k"] for r in rows[:3]] == ["10-5", "5", ""]


def test_distinct_counts_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 3, None), (None, 3, 1), (None, 3, 1)], "a int, b int, c int")
    got = {r["column"]: r["n_distinct"] for r in profile.distinct_counts(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 2}
    assert clean.constant_column_names(df) == ["a", "b"]
    assert clean.constant_column_names(df, protect=["b"]) == ["a"]


def test_filter_cancelled_removes_null_flag(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "Cancelled int")
    assert clean.filter_cancelled(df, drop_flag=False).count() == 1


def test_drop_missing_keeps_infinity(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),)], "ArrDelay double")
    kept = [r[0] for r in clean.drop_missing(df, ["ArrDelay"]).collect()]
    assert kept == [1.0, float("inf")]


def test_label_encoder_and_one_hot(spark):
    vals = ["z"] * 3 + ["a"] * 2 + ["b"] * 2 + ["c"]
    df = spark.createDataFrame([(v,) for v in vals], "cat string")
    model = encode.fit_pipeline(df, [encode.label_encoder(["cat"])] + encode.one_hot_stages(["cat"]))
    rows = {r["cat"]: (r["cat_encoded"], tuple(r["catVec"].toArray())) for r in model.transform(df).collect()}
    assert rows["z"] == (0.0, (1.0, 0.0, 0.0))
    assert rows["a"] == (1.0, (0.0, 1.0, 0.0))
    assert rows["b"] == (2.0, (0.0, 0.0, 1.0))
    assert rows["c"] == (3.0, (0.0, 0.0, 0.0))
    one_pass = encode.fit_encoders(df.withColumn("other", F.col("cat")), ["cat"], ["other"])
    again = {r["cat"]: (r["cat_encoded"], tuple(r["otherVec"].toArray())) for r in one_pass.transform(
        df.withColumn("other", F.col("cat"))).collect()}
    assert again == rows


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).withColumn("x", F.col("id") * 7 % 13)
    one = df.coalesce(1).withColumn("s", encode.split_label(["id", "x"], 42)).select("id", "s")
    four = df.repartition(4).withColumn("s", encode.split_label(["id", "x"], 42)).select("id", "s")
    a = {r["id"]: r["s"] for r in one.collect()}
    b = {r["id"]: r["s"] for r in four.collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.17 < share < 0.23
    folds = df.select(encode.fold_index(["id"], 7, 3).alias("f")).groupBy("f").count().collect()
    assert sorted(r["f"] for r in folds) == [0, 1, 2]


def test_columns_by_role_and_numeric_selection(spark):
    from aerotab.sources.history import read_numbers
    df = spark.createDataFrame([], S.HISTORY_SCHEMA)
    roles = clean.columns_by_role(df)
    assert roles["forbidden"] == [c for c in S.HISTORY_COLUMNS if c in S.FORBIDDEN_COLUMNS]
    assert roles["target"] == ["ArrDelay"] and roles["filter"] == ["Cancelled"]
    assert roles["categorical"] == ["UniqueCarrier", "Origin", "Dest"]
    assert set(roles["feature"]) == set(S.NUMERIC_FEATURES)
    read = read_numbers(clean.drop_forbidden(df))
    numeric = clean.numeric_columns(read, exclude=[S.TARGET_COLUMN])
    assert "DepTime" in numeric and "TailNum" not in numeric and "ArrDelay" not in numeric


def test_number_text_ends_where_the_number_does(spark):
    df = spark.createDataFrame([("12",), ("12\u2028",), ("1.5\n\u0085",)], "x string")
    assert [r[0] for r in df.select(number_text(F.col("x"))).collect()] == ["12", None, None]


def test_heavy_hitters_follow_a_replaced_table(spark, tmp_path):
    path = str(tmp_path / "t")
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    for n in (100, 300):
        spark.range(n).selectExpr("'a' AS k").write.mode("overwrite").parquet(path)
        assert approx.heavy_hitters(spark.read.parquet(path), "k", 0.1).first()["n_total"] == n
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before


def test_lacks_number_agrees_with_reading(spark):
    from aerotab.functions.numbers import lacks_number, text_to_double
    texts = ["15", " 15", "12.5\t", "-3", "+4", "NA", "", " ", "1 2", "12.", ".5", "1e3", "15\n", "\x0015", "9" * 30, "NaN", "Infinity", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert rows.where(lacks_number(F.col("t")) != text_to_double(F.col("t")).isNull()).count() == 0
    assert rows.where(lacks_number(F.col("t")).isNull()).count() == 0


def test_constant_columns_per_group_hold_no_text_while_aggregating(spark):
    rows = [("a", 1, "x", None), ("a", 1, "y", None), ("b", 2, None, "z"), ("b", 3, "w", "z"), ("c", 4, "u", None), ("c", 4, "u", "v")]
    found = clean.constant_columns_by_group(spark.createDataFrame(rows * 2, "k string, n int, s string, t string"), "k", ["n", "s", "t"])
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", "n", "1"), ("a", "t", None), ("b", "t", "z"), ("c", "n", "4"), ("c", "s", "u")]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_single_valued_columns_are_found_with_nulls(spark):
    df = spark.createDataFrame([(1, None, "a", None), (1, None, "a", "b")], "w int, x string, y string, z string")
    assert clean.constant_column_names(df) == ["w", "x", "y"]
    assert clean.constant_column_names(df.where("w > 1")) == []


def test_reading_all_numbers_stays_compiled(spark, tmp_path):
    """The JVM interprets generated methods of more than 8,000 bytes."""
    import re
    from aerotab.sources.history import typed_history

    path = str(tmp_path / "history")
    spark.createDataFrame([], S.HISTORY_SCHEMA).write.parquet(path)
    typed = typed_history(spark.read.schema(S.HISTORY_SCHEMA).parquet(path))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", typed._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) <= 8000
