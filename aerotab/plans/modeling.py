"""The arrival-delay model: feature table, model input, training and evaluation.

Pipeline (each step a DataFrame or MLlib operator):

1. drop the columns that leak the outcome, then constant columns (except
   those later steps read);
2. count rows around the cancellation filter and the missing-value drop;
3. keep flown flights, read numbers from text, derive calendar features and
   the daily flight volume;
4. fit the category codes and one-hot encoders on those rows (before the
   missing-value drop), drop rows missing the target or distance, assemble
   the 17 inputs, and split 80/20 by a seeded row hash;
5. write the labelled model input and train on the written table, so the
   fits never recompute the feature pipeline;
6. fit the forest and the boosted trees and score the held-out rows.

Every job takes the folder holding ``ontime.parquet`` and an optional
output folder (default: a fresh folder under the session's checkpoint
folder) where tables and fitted models are written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotab import schema as S
from aerotab.functions import calendar as cal
from aerotab.functions.numbers import read_double, read_int, text_to_double
from aerotab.operators import clean, encode, models
from aerotab.operators.metrics import regression_metrics
from aerotab.operators.volume import with_group_count
from aerotab.plans.profiling import profile_report
from aerotab.session import scratch_path
from aerotab.sources.csv import load_catalog_table, load_csv_subset
from aerotab.sources.history import history, load_subset, read_numbers, table_path, write_partitioned

SPLIT_SEED = 42
FOLD_SEED = 7
ONE_HOT_COLUMNS = ("PartOfDay", "Season")
CODE_COLUMNS = tuple(f"{c}_encoded" for c in S.CATEGORICAL_COLUMNS)

# Columns the models read, kept even where a subset of flights has one value in them.
MODEL_COLUMNS = tuple(dict.fromkeys((*S.PROTECTED_COLUMNS, *S.NUMERIC_FEATURES)))

# Partitions of the training rows at least, and rows of each at most beyond that.
TREE_PARTITIONS = 8
TREE_PARTITION_ROWS = 500_000

# The 17 model inputs, in feature-vector order.
MODEL_INPUTS = S.NUMERIC_FEATURES + CODE_COLUMNS + ("PartOfDayVec", "IsWeekend", "SeasonVec", "DailyFlightVolume")

FEATURE_TABLE_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime", "UniqueCarrier",
    "FlightNum", "CRSElapsedTime", "DepDelay", "Origin", "Dest", "Distance", "ArrDelay", "PartOfDay",
    "IsWeekend", "Season", "FlightDate", "DailyFlightVolume",
)

METRIC_COLUMNS = "model string, n_train bigint, n_test bigint, rmse double, mae double, mse double, r2 double"


# --- features ----------------------------------------------------------------

def feature_rows(flown: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns, calendar features and daily volume of flown flights, before the missing-value drop.

    ``flown`` holds stored history rows with ``Cancelled = 0``.  Columns
    removed earlier (a constant ``Year``, say) are simply absent; the daily
    volume is counted over the date keys present.  ``keep`` names extra
    columns to carry along unchanged.
    """
    cols = []
    for c in FEATURE_TABLE_COLUMNS[:15]:
        if c not in flown.columns:
            continue
        if c in ("DepTime", "CRSElapsedTime"):
            cols.append(read_int(flown, c).alias(c))
        elif c in ("DepDelay", "Distance", "ArrDelay"):
            cols.append(read_double(flown, c).alias(c))
        else:
            cols.append(F.col(c))
    rows = flown.select(*cols, *[F.col(k) for k in keep])
    rows = rows.withColumns(
        cal.calendar_columns(F.col("DepTime"), F.col("DayOfWeek"), F.col("Month"), F.col("DayofMonth"))
    )
    date_keys = [k for k in ("Year", "Month", "DayofMonth") if k in rows.columns]
    return with_group_count(rows, date_keys, "DailyFlightVolume")


def flight_feature_build(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Write the model feature table (partitioned by Year and Month) and return it."""
    out_dir = out_dir or scratch_path(spark, "flight_feature_build")
    flown = clean.filter_cancelled(history(spark, source))
    table = clean.drop_missing(feature_rows(flown), ["ArrDelay", "Distance"])
    path = f"{out_dir}/features"
    write_partitioned(table.select(*FEATURE_TABLE_COLUMNS), path)
    return spark.read.parquet(path).select(*FEATURE_TABLE_COLUMNS)


# --- model input -------------------------------------------------------------

@dataclass
class ModelInput:
    """The written, labelled model input and what produced it."""

    table: DataFrame          # split, label, features (vector with metadata) and carried columns
    encoders: PipelineModel
    inputs: tuple[str, ...]
    path: str

    def train(self, partitions: int = TREE_PARTITIONS) -> DataFrame:
        return spread(self.table.where(F.col("split") == "train"), partitions)

    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")


def build_model_input(
    rows: DataFrame,
    out_dir: str,
    carry: Sequence[str] = ("UniqueCarrier", "PartOfDay"),
    seed: int = SPLIT_SEED,
) -> ModelInput:
    """Encode, assemble, split and write the model input.

    ``rows`` are the feature rows before the missing-value drop; the
    encoders are fitted on them, as the codes are defined over those rows.
    The split hashes the feature-table values of each row with ``seed``.
    """
    encoders = encode.fit_encoders(rows, S.CATEGORICAL_COLUMNS, ONE_HOT_COLUMNS)
    usable = clean.drop_missing(rows, ["ArrDelay", "Distance"])
    hashed = [c for c in FEATURE_TABLE_COLUMNS if c in usable.columns]
    labelled = encoders.transform(usable.withColumn("split", encode.split_label(hashed, seed)))
    inputs = tuple(encode.encoded_inputs(encoders, MODEL_INPUTS))
    assembled = encode.assembler(inputs).transform(labelled)
    out = assembled.select(
        "split", F.col(S.TARGET_COLUMN).alias("label"), "features",
        *[F.col(c) for c in carry if c in assembled.columns],
        encode.fold_index(hashed, FOLD_SEED).alias("fold"),
    )
    path = f"{out_dir}/model_input"
    out.write.mode("overwrite").parquet(path)
    encoders.write().overwrite().save(f"{out_dir}/encoders")
    return ModelInput(rows.sparkSession.read.parquet(path), encoders, inputs, path)


def spread(df: DataFrame, least: int = TREE_PARTITIONS) -> DataFrame:
    """Training rows (with a ``features`` vector) dealt out, to ``least`` partitions or more, and ordered by a hash of their contents.

    Bagging draws per partition and row, so equal rows and seeds give the same
    trees on any cluster only when partitions and order depend on the data alone.
    """
    partitions = max(least, -(-df.count() // TREE_PARTITION_ROWS))
    row = F.xxhash64(vector_to_array("features"), *[F.col(c) for c in df.columns if c != "features"])
    hashed = df.withColumn("_row", row)
    return hashed.repartition(partitions, "_row").sortWithinPartitions("_row").drop("_row")


@dataclass
class PreparedFlights:
    """Outputs of the cleaning and feature steps of the delay pipeline."""

    rows: DataFrame                 # written feature rows, before the missing-value drop
    removed_constant: list[str]
    audit: DataFrame


def prepare_flights(raw: DataFrame, out_dir: str, keep: Sequence[str] = ()) -> PreparedFlights:
    """Forbidden and constant columns removed, row audit taken, flown flights featured and written.

    Constant columns and the audit counts come from one aggregation pass.
    The feature rows are written once under ``out_dir`` and read back, so
    the encoders, the profile and the model input never recompute them.
    """
    spark = raw.sparkSession
    cleaned = clean.drop_forbidden(raw)
    removed, counts = clean.cleaning_facts(
        cleaned, MODEL_COLUMNS + tuple(keep), read_double(cleaned, "ArrDelay"), read_double(cleaned, "Distance")
    )
    flown = clean.filter_cancelled(cleaned.drop(*removed))
    path = f"{out_dir}/feature_rows"
    feature_rows(flown, keep).write.mode("overwrite").parquet(path)
    audit = spark.createDataFrame(clean.audit_rows(counts), clean.AUDIT_SCHEMA)
    return PreparedFlights(spark.read.parquet(path), removed, audit)


def model_input_for(spark: SparkSession, source: str, out_dir: str, keep: Sequence[str] = ()) -> ModelInput:
    prepared = prepare_flights(history(spark, source), out_dir, keep)
    return build_model_input(prepared.rows, out_dir, carry=("UniqueCarrier", "PartOfDay", *keep))


def model_input_build(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The labelled model input: split, label and the feature vector as an array."""
    out_dir = out_dir or scratch_path(spark, "model_input_build")
    mi = model_input_for(spark, source, out_dir)
    return mi.table.select("split", "label", encode.features_as_array(mi.table))


def feature_vector_layout(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """What each slot of the feature vector holds: source column, one-hot category, category count."""
    flown = clean.filter_cancelled(history(spark, source))
    rows = feature_rows(flown)
    encoders = encode.fit_encoders(rows, S.CATEGORICAL_COLUMNS, ONE_HOT_COLUMNS)
    sample = encode.assembler(encode.encoded_inputs(encoders, MODEL_INPUTS)).transform(encoders.transform(rows.limit(0)))
    return spark.createDataFrame(slot_layout(sample), "slot int, source string, category string, n_levels int")


# --- training and evaluation -------------------------------------------------

def _split_counts(mi: ModelInput) -> tuple[int, int]:
    counts = {r["split"]: r["n"] for r in mi.table.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return int(counts.get("train", 0)), int(counts.get("test", 0))


def _evaluate(name: str, model, mi: ModelInput, n_train: int) -> DataFrame:
    m = regression_metrics(model.transform(mi.test()), "label", "prediction")
    return m.select(
        F.lit(name).alias("model"), F.lit(n_train).cast(T.LongType()).alias("n_train"),
        F.col("n").alias("n_test"), "rmse", "mae", "mse", "r2",
    )


def _empty_metrics(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], METRIC_COLUMNS)


def fit_forest(
    mi: ModelInput, out_dir: str | None = None, settings: models.ForestSettings = models.ForestSettings(),
):
    model = models.forest(mi.train(), settings)
    if out_dir:
        model.write().overwrite().save(f"{out_dir}/random_forest")
    return model


def fit_boosted(
    mi: ModelInput, out_dir: str | None = None, settings: models.BoostingSettings = models.BoostingSettings(),
):
    model = models.boosted_trees(mi.train(), settings)
    if out_dir:
        model.write().overwrite().save(f"{out_dir}/gbt")
    return model


def random_forest_delay(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Train the 20-tree, depth-5 forest, save it and score the held-out flights."""
    out_dir = out_dir or scratch_path(spark, "random_forest_delay")
    mi = model_input_for(spark, source, out_dir)
    n_train, _ = _split_counts(mi)
    return _evaluate("random_forest", fit_forest(mi, out_dir), mi, n_train).drop("model")


def gradient_boosted_delay(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Train 20 rounds of depth-5 boosted trees, save them and score the held-out flights."""
    out_dir = out_dir or scratch_path(spark, "gradient_boosted_delay")
    mi = model_input_for(spark, source, out_dir)
    n_train, _ = _split_counts(mi)
    return _evaluate("gbt", fit_boosted(mi, out_dir), mi, n_train).drop("model")


def forest_cv_fold_metrics(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Three-fold cross-validated forest error on the training rows, one row per fold."""
    out_dir = out_dir or scratch_path(spark, "forest_cv_fold_metrics")
    mi = model_input_for(spark, source, out_dir)
    return models.fold_metrics(mi.train(), "fold", 3)


def gbt_round_curve(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Train and test RMSE of the boosted trees after each round."""
    out_dir = out_dir or scratch_path(spark, "gbt_round_curve")
    mi = model_input_for(spark, source, out_dir)
    model = fit_boosted(mi, out_dir)
    curve = models.round_curve(model, mi.table, "split")
    return (
        curve.groupBy("round")
        .agg(
            F.max(F.when(F.col("split") == "train", F.col("rmse"))).alias("train_rmse"),
            F.max(F.when(F.col("split") == "test", F.col("rmse"))).alias("test_rmse"),
        )
        .select(F.col("round").cast(T.IntegerType()).alias("round"), "train_rmse", "test_rmse")
    )


def sliced_error_report(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The forest's held-out error per carrier and part of day."""
    out_dir = out_dir or scratch_path(spark, "sliced_error_report")
    mi = model_input_for(spark, source, out_dir)
    scored = fit_forest(mi, out_dir).transform(mi.test())
    err = F.col("prediction") - F.col("label")
    return scored.groupBy("UniqueCarrier", "PartOfDay").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("mean_error"),
    )


def label_integrity_check(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Model labels equal the target read from their own input rows; no forbidden column is an input."""
    out_dir = out_dir or scratch_path(spark, "label_integrity_check")
    raw = history(spark, source).withColumn("_arr_text", F.col(S.TARGET_COLUMN))
    prepared = prepare_flights(raw, out_dir, keep=("_arr_text",))
    mi = build_model_input(prepared.rows, out_dir, carry=("_arr_text",))
    altered = ~F.col("label").eqNullSafe(text_to_double(F.col("_arr_text")))
    n_forbidden = models.forbidden_inputs(mi.inputs, S.FORBIDDEN_COLUMNS)
    return mi.table.agg(
        F.count(F.lit(1)).alias("n_model_rows"),
        F.count_if(altered).alias("n_altered"),
    ).select("n_model_rows", "n_altered", F.lit(n_forbidden).cast(T.LongType()).alias("n_forbidden_features"))


def slot_layout(features_df: DataFrame) -> list[tuple[int, str, str | None, int | None]]:
    """``(slot, source, category, n_levels)`` for each slot of an assembled feature vector."""
    layout = []
    for s in encode.vector_layout(features_df):
        name = s["name"]
        if name in CODE_COLUMNS:
            layout.append((s["slot"], name[: -len("_encoded")], None, len(s["values"])))
        elif s["kind"] == "binary":
            src = next(c for c in ONE_HOT_COLUMNS if name.startswith(f"{c}Vec_"))
            layout.append((s["slot"], src, name[len(f"{src}Vec_"):], None))
        else:
            layout.append((s["slot"], name, None, None))
    return layout


def delay_model_feature_importance(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The delay forest's importance of each feature slot (impurity decrease, summing to 1)."""
    out_dir = out_dir or scratch_path(spark, "delay_model_feature_importance")
    mi = model_input_for(spark, source, out_dir)
    forest = fit_forest(mi, out_dir)
    weights = forest.featureImportances.toArray().tolist()
    rows = [(slot, src, cat, weights[slot]) for slot, src, cat, _ in slot_layout(mi.table)]
    return spark.createDataFrame(rows, "slot int, source string, category string, importance double")


@dataclass
class PipelineRun:
    """Everything the end-to-end delay job produces."""

    metrics: DataFrame
    audit: DataFrame
    profile: DataFrame
    removed_constant: list[str]
    out_dir: str


def run_delay_pipeline(raw: DataFrame, out_dir: str) -> PipelineRun:
    """The end-to-end delay job on stored history rows ``raw``.

    Writes the row audit, the profile report of the cleaned flights, the
    model input, the encoders and both fitted models under ``out_dir``, and
    returns one metrics row per model.
    """
    spark = raw.sparkSession
    prepared = prepare_flights(raw, out_dir)
    prepared.audit.write.mode("overwrite").parquet(f"{out_dir}/row_audit")
    profiled = [c for c in S.PROFILE_COLUMNS if c in prepared.rows.columns]
    profile = profile_report(prepared.rows.select(*profiled), profiled)
    # The profile and the model input both only read the written feature
    # rows, so the profile job runs beside the encoding and assembly.
    with ThreadPoolExecutor(max_workers=1) as pool:
        profiling_job = pool.submit(profile.write.mode("overwrite").parquet, f"{out_dir}/profile")
        mi = build_model_input(prepared.rows, out_dir)
        profiling_job.result()
    n_train, n_test = _split_counts(mi)
    if n_train == 0 or n_test == 0:
        metrics = _empty_metrics(spark)
    else:
        # The two ensembles are independent fits over the written model input.
        with ThreadPoolExecutor(max_workers=2) as pool:
            forest_job = pool.submit(fit_forest, mi, out_dir)
            boosted_job = pool.submit(fit_boosted, mi, out_dir)
            forest_model, boosted_model = forest_job.result(), boosted_job.result()
        metrics = _evaluate("random_forest", forest_model, mi, n_train).unionByName(
            _evaluate("gbt", boosted_model, mi, n_train)
        )
        metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
        metrics = spark.read.parquet(f"{out_dir}/metrics")
    return PipelineRun(
        metrics, spark.read.parquet(f"{out_dir}/row_audit"), spark.read.parquet(f"{out_dir}/profile"),
        prepared.removed_constant, out_dir,
    )


SUBSET_READERS = {"csv": load_csv_subset, "parquet": load_subset, "table": load_catalog_table}


def delay_model_train_eval(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The end-to-end delay job over the whole history: one metrics row per model."""
    out_dir = out_dir or scratch_path(spark, "delay_model_train_eval")
    return run_delay_pipeline(history(spark, source), out_dir).metrics


def year_subset_model_eval(
    spark: SparkSession, source: str, years: Iterable[int] = (2005,), out_dir: str | None = None
) -> DataFrame:
    """The end-to-end delay job restricted to the chosen years, computed on the subset alone."""
    return subset_model_eval(spark, table_path(source, "ontime"), "parquet", years, out_dir)


def subset_model_eval(
    spark: SparkSession, location: str | Sequence[str], kind: str = "csv", years: Iterable[int] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The end-to-end delay job on flights kept anywhere: one metrics row per model.

    ``kind`` says what ``location`` is: ``csv`` for raw files as downloaded (a
    path, glob or list of them), ``parquet`` for a stored history, ``table``
    for the name of a catalog table.  ``years`` restricts the flights.
    """
    raw = SUBSET_READERS[kind](spark, location, years=years)
    return run_delay_pipeline(raw, out_dir or scratch_path(spark, "subset_model_eval")).metrics


def forest_cv_tuning(spark: SparkSession, source: str, out_dir: str | None = None, parallelism: int = 8) -> DataFrame:
    """Three-fold grid search of the forest (trees x depth x bins) on train; the chosen point scored on test."""
    out_dir = out_dir or scratch_path(spark, "forest_cv_tuning")
    mi = model_input_for(spark, source, out_dir)
    results, best, point = models.tune_forest(mi.train(partitions=1), "fold", parallelism=parallelism)
    best.write().overwrite().save(f"{out_dir}/tuned_forest")
    test_rmse = regression_metrics(best.transform(mi.test())).first()["rmse"]
    return models.tuning_table(spark, results, point, test_rmse)


def delay_model_notebook_eval(spark: SparkSession, source: str, out_dir: str | None = None, parallelism: int = 8) -> DataFrame:
    """Codes and profile over all rows before the cancellation filter; then forest, tuned forest and boosted trees."""
    out_dir = out_dir or scratch_path(spark, "delay_model_notebook_eval")
    raw = history(spark, source)
    cleaned = clean.drop_forbidden(raw)
    cleaned, _ = clean.drop_constant(cleaned, protect=MODEL_COLUMNS)
    codes = encode.fit_encoders(cleaned, S.CATEGORICAL_COLUMNS, ())
    profile_report(read_numbers(cleaned, [c for c in S.PROFILE_COLUMNS if c in cleaned.columns])).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/profile")
    rows_path = f"{out_dir}/feature_rows"
    feature_rows(clean.filter_cancelled(cleaned)).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    one_hot = encode.fit_encoders(rows, (), ONE_HOT_COLUMNS)
    usable = clean.drop_missing(rows, ["ArrDelay", "Distance"])
    hashed = [c for c in FEATURE_TABLE_COLUMNS if c in usable.columns]
    labelled = one_hot.transform(codes.transform(usable.withColumn("split", encode.split_label(hashed, SPLIT_SEED))))
    inputs = tuple(encode.encoded_inputs(one_hot, MODEL_INPUTS))
    assembled = encode.assembler(inputs).transform(labelled)
    path = f"{out_dir}/model_input"
    assembled.select(
        "split", F.col(S.TARGET_COLUMN).alias("label"), "features", encode.fold_index(hashed, FOLD_SEED).alias("fold")
    ).write.mode("overwrite").parquet(path)
    mi = ModelInput(spark.read.parquet(path), codes, inputs, path)
    n_train, _ = _split_counts(mi)
    results, tuned, _ = models.tune_forest(mi.train(partitions=1), "fold", parallelism=parallelism)
    tuned.write().overwrite().save(f"{out_dir}/tuned_forest")
    out = (
        _evaluate("random_forest", fit_forest(mi, out_dir), mi, n_train)
        .unionByName(_evaluate("random_forest_tuned", tuned, mi, n_train))
        .unionByName(_evaluate("gbt", fit_boosted(mi, out_dir), mi, n_train))
    )
    out.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


# --- reference SQL -------------------------------------------------------------

def _feature_sql() -> str:
    from aerotab.plans import reports as R
    from aerotab.plans import sqltext as q

    return f"""
WITH flown AS (
  SELECT Year, Month, DayofMonth, DayOfWeek, {q.as_int('DepTime')} AS DepTime, CRSDepTime, CRSArrTime, UniqueCarrier,
         FlightNum, {q.as_int('CRSElapsedTime')} AS CRSElapsedTime, {q.as_double('DepDelay')} AS DepDelay, Origin, Dest,
         {q.as_double('Distance')} AS Distance, {q.as_double('ArrDelay')} AS ArrDelay
  FROM ontime WHERE Cancelled = 0),
v AS (SELECT *, count(*) OVER (PARTITION BY Year, Month, DayofMonth) AS DailyFlightVolume FROM flown)
SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, FlightNum, CRSElapsedTime,
       DepDelay, Origin, Dest, Distance, ArrDelay, {R._sql_part_of_day('DepTime')} AS PartOfDay,
       {R._sql_weekend('DayOfWeek')} AS IsWeekend, {R._sql_season('Month')} AS Season,
       concat_ws('-', CAST(Month AS VARCHAR), CAST(DayofMonth AS VARCHAR)) AS FlightDate, DailyFlightVolume
FROM v WHERE ArrDelay IS NOT NULL AND Distance IS NOT NULL
"""


FLIGHT_FEATURE_BUILD_SQL = _feature_sql()
