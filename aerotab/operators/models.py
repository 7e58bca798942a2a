"""Tree-ensemble regression: forest, boosted trees, cross-validation and tuning.

MLlib trains both ensembles level by level across the cluster: each task
bins its rows and aggregates split statistics, and only those statistics
move.  Category codes carry nominal metadata so trees split them as
categories; ``maxBins`` must then cover the largest category count, so the
configured bins are raised to it instead of failing.  Every estimator gets a
fixed seed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotab.operators.encode import largest_category_count
from aerotab.operators.metrics import regression_metrics

MODEL_SEED = 42
DEFAULT_BINS = 250

# The forest tuning grid: tree count, depth and bins.
FOREST_GRID = {"num_trees": (10, 15, 20), "max_depth": (5, 8, 12), "max_bins": (250, 300, 350)}


# Split-statistics buffer per task.  It decides which tree nodes are grown together and
# so which random features they see; a fixed size gives the same trees on any cluster.
TREE_BUFFER_MB = 64


def bins_for(df: DataFrame, requested: int, features: str = "features") -> int:
    """``requested`` bins, raised to the largest category count of the feature vector."""
    return max(int(requested), largest_category_count(df, features))


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = DEFAULT_BINS
    seed: int = MODEL_SEED


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int = 20
    max_depth: int = 5
    step_size: float = 0.1
    max_bins: int = DEFAULT_BINS
    seed: int = MODEL_SEED


def forest(
    train: DataFrame,
    settings: ForestSettings = ForestSettings(),
    features: str = "features",
    label: str = "label",
):
    """A random forest (variance impurity, bootstrap, automatic feature subsets) fitted on ``train``."""
    est = RandomForestRegressor(
        featuresCol=features,
        labelCol=label,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=bins_for(train, settings.max_bins, features),
        seed=settings.seed,
        maxMemoryInMB=TREE_BUFFER_MB,
    )
    return est.fit(train)


def boosted_trees(
    train: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    features: str = "features",
    label: str = "label",
):
    """Gradient-boosted regression trees (squared loss) fitted on ``train``."""
    est = GBTRegressor(
        featuresCol=features,
        labelCol=label,
        maxIter=settings.rounds,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        lossType="squared",
        maxBins=bins_for(train, settings.max_bins, features),
        seed=settings.seed,
        maxMemoryInMB=TREE_BUFFER_MB,
    )
    return est.fit(train)


def score(model, df: DataFrame) -> DataFrame:
    return model.transform(df)


def metrics_row(predictions: DataFrame, label: str = "label") -> DataFrame:
    """``(n, rmse, mae, mse, r2)`` of scored rows."""
    return regression_metrics(predictions, label, "prediction")


def round_curve(model: GBTRegressionModel, df: DataFrame, group: str, label: str = "label", features: str = "features") -> DataFrame:
    """RMSE after each boosting round, per value of ``group`` (such as train and test).

    The ensemble of the first ``r`` trees predicts ``sum(w_i * tree_i(x))``
    over ``i < r``.  Each tree scores the rows as a JVM-side column, the
    running sums are column arithmetic, and one aggregation gives every
    round's error.  Returns ``(group, round, rmse)``.
    """
    trees = model.trees
    weights = model.treeWeights
    scored = df.select(group, label, features)
    for i, tree in enumerate(trees):
        tree = tree.copy()
        tree.setPredictionCol(f"_t{i}")
        scored = tree.transform(scored)
    running = []
    total = None
    for i, w in enumerate(weights):
        term = F.lit(float(w)) * F.col(f"_t{i}")
        total = term if total is None else total + term
        running.append(total)
    aggs = [F.avg(F.pow(r - F.col(label), F.lit(2))).alias(f"_m{i}") for i, r in enumerate(running)]
    mse = scored.groupBy(group).agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(i + 1).alias("round"), F.sqrt(F.col(f"_m{i}")).alias("rmse")) for i in range(len(running))]
    )
    return mse.select(group, F.inline(rows))


def fold_metrics(
    train: DataFrame, fold_col: str, folds: int, settings: ForestSettings = ForestSettings(), label: str = "label"
) -> DataFrame:
    """Cross-validated forest error: for each fold, fit on the others and score it.

    Returns ``(fold, n_rows, rmse, mae)``.
    """
    parts = []
    for k in range(folds):
        fit_rows = train.where(F.col(fold_col) != k)
        held = train.where(F.col(fold_col) == k)
        model = forest(fit_rows, settings, label=label)
        m = regression_metrics(model.transform(held), label, "prediction")
        parts.append(m.select(F.lit(k).cast(T.IntegerType()).alias("fold"), F.col("n").alias("n_rows"), "rmse", "mae"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grid_points(grid: dict[str, Iterable[int]] = FOREST_GRID) -> list[tuple[int, int, int]]:
    return [(t, d, b) for t in grid["num_trees"] for d in grid["max_depth"] for b in grid["max_bins"]]


def tune_forest(
    train: DataFrame,
    fold_col: str,
    folds: int = 3,
    grid: dict[str, Iterable[int]] = FOREST_GRID,
    seed: int = MODEL_SEED,
    parallelism: int = 4,
    label: str = "label",
) -> tuple[list[tuple[tuple[int, int, int], float]], object, tuple[int, int, int]]:
    """Grid search over forest settings with fixed folds.

    Every point is fitted on the other folds and scored on each fold; the
    lowest mean RMSE wins (ties: first in grid order) and is refitted on all
    of ``train``.  Bins below the largest category count are raised to it,
    so several grid points can share one effective setting, which is fitted
    once per fold.  Fits of all folds run in ``parallelism`` threads.  Returns ``[(point, mean_rmse)]``, the
    refitted best model and the best point.

    Deep trees move split statistics of every node from every partition of
    ``train``, so few partitions are faster here than many small ones.
    """
    points = grid_points(grid)
    need = largest_category_count(train)
    effective = {p: ForestSettings(p[0], p[1], max(p[2], need), seed) for p in points}
    # The deepest forests take longest, so they start first.
    fits = [(u, k) for u in sorted(dict.fromkeys(effective.values()), key=lambda u: -u.max_depth) for k in range(folds)]
    rows = train.persist(StorageLevel.MEMORY_AND_DISK)

    def run(fit: tuple[ForestSettings, int]) -> float:
        settings, k = fit
        model = forest(rows.where(F.col(fold_col) != k), settings, label=label)
        return regression_metrics(model.transform(rows.where(F.col(fold_col) == k)), label, "prediction").first()["rmse"]

    sums = dict.fromkeys(effective.values(), 0.0)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for (settings, _), rmse in zip(fits, pool.map(run, fits)):
            sums[settings] += float(rmse)
    rows.unpersist()
    results = [(p, sums[effective[p]] / folds) for p in points]
    best_index = min(range(len(results)), key=lambda i: results[i][1])
    best_point = points[best_index]
    best_model = forest(train, effective[best_point], label=label)
    return results, best_model, best_point


def tuning_table(spark, results, best_point, test_rmse: float | None) -> DataFrame:
    """``(num_trees, max_depth, max_bins, mean_rmse, chosen, test_rmse)``, one row per grid point."""
    rows = [
        (t, d, b, rmse, (t, d, b) == best_point, test_rmse if (t, d, b) == best_point else None)
        for (t, d, b), rmse in results
    ]
    return spark.createDataFrame(
        rows,
        "num_trees int, max_depth int, max_bins int, mean_rmse double, chosen boolean, test_rmse double",
    )


def forbidden_inputs(inputs: Sequence[str], forbidden: Iterable[str]) -> int:
    """How many assembler inputs are forbidden columns."""
    return len(set(inputs) & set(forbidden))
