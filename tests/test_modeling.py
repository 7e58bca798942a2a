"""Laws of the delay-model jobs on the small test tables."""


import pytest
from pyspark.sql import functions as F

from aerotab import schema as S
from aerotab.plans import modeling as M
from compare import assert_matches_sql, duckdb_result
from conftest import data_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def model_input(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("model"))
    return M.model_input_for(spark, data_dir(SMALL), out), out


def _metrics_laws(r):
    assert abs(r["rmse"] ** 2 - r["mse"]) < 1e-6 * max(1.0, r["mse"])
    assert r["mae"] <= r["rmse"] + 1e-12


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_table_matches_sql(spark, folder):
    base = data_dir(folder)
    assert_matches_sql(M.flight_feature_build(spark, base), M.FLIGHT_FEATURE_BUILD_SQL, base)


def test_model_input_layout_and_split(spark, model_input):
    mi, _ = model_input
    rows = mi.table.select("split", "label", F.size(M.encode.features_as_array(mi.table)).alias("k")).collect()
    assert {r["k"] for r in rows} == {21}
    n_test = sum(1 for r in rows if r["split"] == "test")
    assert 0.1 < n_test / len(rows) < 0.3
    layout = M.feature_vector_layout(spark, data_dir(SMALL)).orderBy("slot").collect()
    assert [r["slot"] for r in layout] == list(range(21))
    assert [r["source"] for r in layout[:10]] == list(S.NUMERIC_FEATURES)
    assert [r["source"] for r in layout[10:13]] == list(S.CATEGORICAL_COLUMNS)
    assert all(r["n_levels"] and r["n_levels"] > 1 for r in layout[10:13])
    assert layout[20]["source"] == "DailyFlightVolume"


def test_forest_and_boosted_laws(spark, model_input):
    mi, out = model_input
    n_train, n_test = M._split_counts(mi)
    forest = M.fit_forest(mi, out)
    scored = forest.transform(mi.test())
    lo, hi = mi.train().agg(F.min("label"), F.max("label")).first()
    plo, phi = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo - 1e-9 <= plo and phi <= hi + 1e-9
    r = M._evaluate("random_forest", forest, mi, n_train).first()
    assert r["n_test"] == n_test and r["n_train"] == n_train
    _metrics_laws(r)
    curve = M.models.round_curve(M.fit_boosted(mi, out), mi.table, "split").collect()
    gbt = M._evaluate("gbt", M.fit_boosted(mi), mi, n_train).first()
    _metrics_laws(gbt)
    test_curve = {r["round"]: r["rmse"] for r in curve if r["split"] == "test"}
    train_curve = {r["round"]: r["rmse"] for r in curve if r["split"] == "train"}
    assert sorted(test_curve) == list(range(1, 21))
    assert test_curve[20] == pytest.approx(gbt["rmse"], rel=1e-9)
    assert train_curve[20] < train_curve[1]


def test_folds_and_slices(spark):
    base = data_dir(SMALL)
    folds = M.forest_cv_fold_metrics(spark, base).collect()
    sizes = sorted(r["n_rows"] for r in folds)
    assert [r["fold"] for r in sorted(folds, key=lambda r: r["fold"])] == [0, 1, 2]
    assert sizes[-1] - sizes[0] <= 0.1 * sum(sizes)
    slices = M.sliced_error_report(spark, base).collect()
    overall = M.random_forest_delay(spark, base).first()
    assert sum(r["n"] for r in slices) == overall["n_test"]
    mse = sum(r["n"] * r["rmse"] ** 2 for r in slices) / overall["n_test"]
    assert mse == pytest.approx(overall["mse"], rel=1e-9)
    assert sum(r["n_rows"] for r in folds) == overall["n_train"]


def test_label_integrity(spark):
    r = M.label_integrity_check(spark, data_dir(SMALL)).first()
    assert r["n_altered"] == 0 and r["n_forbidden_features"] == 0 and r["n_model_rows"] > 0


def test_year_subsets(spark):
    base = data_dir(SMALL)
    assert M.year_subset_model_eval(spark, base, years=[1990]).count() == 0
    rows = M.year_subset_model_eval(spark, base, years=[2005]).collect()
    assert {r["model"] for r in rows} == {"random_forest", "gbt"}
    model_rows = duckdb_result(
        "SELECT count(*) AS n FROM ontime WHERE Year = 2005 AND Cancelled = 0", base)["n"][0]
    assert rows[0]["n_train"] + rows[0]["n_test"] <= model_rows
    for r in rows:
        _metrics_laws(r)


def test_train_eval_rows(spark):
    rows = M.delay_model_train_eval(spark, data_dir(SMALL)).collect()
    assert sorted(r["model"] for r in rows) == ["gbt", "random_forest"]
    assert len({(r["n_train"], r["n_test"]) for r in rows}) == 1
    for r in rows:
        _metrics_laws(r)


def test_one_month_trains_without_season_slots(spark, tmp_path):
    from aerotab.sources.history import load_subset
    raw = load_subset(spark, f"{data_dir('sf0.01')}/ontime.parquet", years=[2005], months=[7])
    run = M.run_delay_pipeline(raw, str(tmp_path))
    rows = run.metrics.collect()
    assert {r["model"] for r in rows} == {"random_forest", "gbt"}
    assert "Month" not in run.removed_constant and "Year" in run.removed_constant
    mi = spark.read.parquet(f"{tmp_path}/model_input")
    assert {r[0] for r in mi.select(F.size(M.encode.features_as_array(mi))).distinct().collect()} == {18}


def test_grid_search_matches_fold_by_fold_fits(spark, model_input):
    mi, _ = model_input
    grid = {"num_trees": (4,), "max_depth": (2, 3), "max_bins": (32, 64)}
    train = mi.train()
    results, best, point = M.models.tune_forest(train, "fold", grid=grid, parallelism=2)
    assert [p for p, _ in results] == M.models.grid_points(grid)
    assert point == min(results, key=lambda r: r[1])[0]
    for (t, d, b), mean_rmse in results:
        settings = M.models.ForestSettings(t, d, b)
        folds = M.models.fold_metrics(train, "fold", 3, settings).collect()
        assert mean_rmse == pytest.approx(sum(r["rmse"] for r in folds) / 3, rel=1e-9)
    table = M.models.tuning_table(spark, results, point, 1.0).collect()
    assert sum(r["chosen"] for r in table) == 1
    assert all((r["test_rmse"] is None) != r["chosen"] for r in table)


def test_each_tree_count_is_scored_on_its_own_forest(spark, model_input):
    train = model_input[0].train(1)
    assert train.rdd.getNumPartitions() == 1
    results, _, _ = M.models.tune_forest(train, "fold", grid={"num_trees": (2, 4), "max_depth": (2,), "max_bins": (32,)}, parallelism=4)
    for (t, d, b), mean_rmse in results:
        folds = M.models.fold_metrics(train, "fold", 3, M.models.ForestSettings(t, d, b)).collect()
        assert mean_rmse == pytest.approx(sum(r["rmse"] for r in folds) / 3, rel=1e-9)


def test_feature_importance_sums_to_one(spark):
    rows = M.delay_model_feature_importance(spark, data_dir(SMALL)).collect()
    assert [r["slot"] for r in sorted(rows, key=lambda r: r["slot"])] == list(range(21))
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in rows)
    assert not {r["source"] for r in rows} & set(S.FORBIDDEN_COLUMNS)


def test_training_rows_do_not_depend_on_the_input_partitions(spark, model_input):
    table = model_input[0].table.select("label", "features")
    rows = [M.spread(table.repartition(n)).select("label", F.spark_partition_id()).collect() for n in (2, 7)]
    assert rows[0] == rows[1]


def test_subset_with_a_constant_feature_trains(spark, tmp_path):
    flights = spark.read.parquet(f"{data_dir(SMALL)}/ontime.parquet")
    flights.withColumn("CRSElapsedTime", F.lit("90")).withColumn("FlightNum", F.lit(7)).write.parquet(str(tmp_path / "ontime.parquet"))
    found = M.model_input_for(spark, str(tmp_path), str(tmp_path / "work"))
    assert found.table.count() > 0
