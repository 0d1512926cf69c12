"""Regression jobs: daily new cases from the component scores of each day.

Regression rows are one per day: the four component scores and that day's
new cases as the label. Days up to 31 July 2020 train; 1 August 2020 to 28
February 2021 test. The row table is day-sized and checkpointed once per
job, so every model reads the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators import regression as rg
from caseflow.operators import validation as vd
from caseflow.plans import geometry_jobs as geo
from caseflow.plans.feature_jobs import FEATURES, model_features
from caseflow.runtime import checkpoint_dir
from caseflow.sources import tables

SCORES = tuple(f"pc_{j}" for j in range(1, 5))
TRAIN_END, TEST_START, TEST_END = "2020-07-31", "2020-08-01", "2021-02-28"
SEED = 0

# Settings of the final models that are compared on the test days.
KNN_K = 20
TREE_DEPTH = 4
FOREST = {"n_trees": 32, "max_depth": 5, "min_leaf": 2}
ADABOOST = {"n_rounds": 32, "rate": 0.1, "loss": "linear"}
BOOSTING = {"n_rounds": 512, "rate": 0.1, "loss": "huber", "alpha": 0.9, "max_depth": 3}

# Grids searched by cross-validation.
FOREST_GRID = {"n_trees": [32, 64, 128], "max_features": ["all", "sqrt"], "max_depth": [6, 4, 2],
               "min_split": [2, 4, 6], "min_leaf": [8, 12, 16], "bootstrap": [True, False]}
ADABOOST_GRID = {"n_rounds": [8, 16, 32, 64, 128], "rate": [0.01, 0.05, 0.1],
                 "loss": ["linear", "square", "exponential"]}
BOOSTING_GRID = {"n_rounds": [64, 128, 256, 512], "rate": [0.01, 0.05, 0.1],
                 "max_features": ["all", "sqrt"],
                 "loss": ["squared", "absolute", "huber", "quantile"]}
GRID_FOLDS = 5
TOP_RANKS = 5


def regression_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``date``, ``id``, ``split``, ``label`` and the four scores of every train or test day."""
    days = geo.scaled_days(spark, base_dir)
    comps = geo.fitted_components(days)
    scores = comps.scores(days, ["date", "id", F.col("new_cases").alias("label")], 4)
    rows = vd.time_split(scores, "date", TRAIN_END, TEST_START, TEST_END)
    checkpoint_dir(spark)
    return rows.checkpoint()


def _train_test(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = regression_rows(spark, base_dir)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _scored(preds: DataFrame, test: DataFrame) -> DataFrame:
    """Test-day predictions with the label and the model's MAE on every row.

    The MAE is a window over the test days, a table bounded by the calendar.
    """
    out = preds.join(test.select("date", "label"), "date")
    mae = F.avg(vd.abs_error()).over(Window.partitionBy())
    return out.select("date", "label", "prediction", mae.alias("mae"))


def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each regression day with its period (train or test) and label."""
    return regression_rows(spark, base_dir).select("date", "split", "label")


def contiguous_folds(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Training days cut into ``k`` consecutive folds."""
    train, _ = _train_test(spark, base_dir)
    return vd.contiguous_folds(train, "date", k).select("date", "fold")


def _knn(train: DataFrame, test: DataFrame, k: int) -> DataFrame:
    preds = rg.knn_predict(train, test, SCORES, k)
    return preds.join(test.select("id", "date", "label"), "id")


def knn_regression(spark: SparkSession, base_dir: str, k: int = KNN_K) -> DataFrame:
    """Plain and distance-weighted neighbour predictions for the test days."""
    train, test = _train_test(spark, base_dir)
    return _knn(train, test, k).select("date", "label", "uniform", "weighted")


def knn_k_sweep(spark: SparkSession, base_dir: str, max_k: int = 99, folds: int = 10) -> DataFrame:
    """Ten-fold cross-validated MAE of neighbour regression for k = 1..99, both weightings."""
    train, _ = _train_test(spark, base_dir)
    rows = vd.contiguous_folds(train, "date", folds)
    sweep = rg.knn_sweep(rows, SCORES, max_k)
    best = F.row_number().over(Window.partitionBy("weighting").orderBy("mae", "k")) == 1
    return sweep.select("weighting", F.col("k").cast("int").alias("k"), "mae",
                        best.alias("is_best"))


def _tree(train, test):
    return rg.tree_predict(train, test, SCORES, TREE_DEPTH, SEED)


def _forest(train, test):
    return rg.forest_predict(train, test, SCORES, FOREST["n_trees"], FOREST["max_depth"],
                             FOREST["min_leaf"], SEED)


def _adaboost(train, test):
    return rg.ensemble_predict(train, test, SCORES, "adaboost", ADABOOST, SEED)


def _boosting(train, test):
    return rg.ensemble_predict(train, test, SCORES, "boosting", BOOSTING, SEED)


def tree_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """One depth-4 tree with median leaves, scored on the test days."""
    train, test = _train_test(spark, base_dir)
    return _scored(_tree(train, test), test)


def forest_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 32-tree bagged forest, scored on the test days."""
    train, test = _train_test(spark, base_dir)
    return _scored(_forest(train, test), test)


def adaboost_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """AdaBoost.R2 with 32 rounds, scored on the test days."""
    train, test = _train_test(spark, base_dir)
    return _scored(_adaboost(train, test), test)


def gradient_boosting_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Huber-loss gradient boosting with 512 rounds, scored on the test days."""
    train, test = _train_test(spark, base_dir)
    return _scored(_boosting(train, test), test)


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model's test-day predictions beside the label, with each model's MAE."""
    train, test = _train_test(spark, base_dir)
    knn = _knn(train, test, KNN_K).select("date", F.col("weighted").alias("prediction"))
    parts = {"knn": knn, "tree": _tree(train, test), "forest": _forest(train, test),
             "adaboost": _adaboost(train, test), "boosting": _boosting(train, test)}
    out = None
    for name, preds in parts.items():
        part = preds.select(F.lit(name).alias("model"), "date", "prediction")
        out = part if out is None else out.unionByName(part)
    joined = out.join(test.select("date", "label"), "date")
    mae = F.avg(vd.abs_error()).over(Window.partitionBy("model"))
    return joined.select("model", "date", "label", "prediction", mae.alias("mae"))


def model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out mean absolute error and R squared of each model on the test days.

    The same five models as ``model_comparison``; R squared is the score the
    grid searches select on, reported here beside the error they are judged by.
    """
    return vd.regression_metrics(model_comparison(spark, base_dir), by=["model"])


def _grid(spark: SparkSession, base_dir: str, learner: str, grid: dict, name: str) -> DataFrame:
    """Grid search on the training days, with its two side outputs written.

    Writes the best candidates (the five best ranks, ties kept) and the test
    days predicted by the best candidate refitted on all training days.
    """
    train, test = _train_test(spark, base_dir)
    rows = vd.contiguous_folds(train, "date", GRID_FOLDS)
    ranked = rg.grid_search(rows, SCORES, learner, grid, GRID_FOLDS, SEED)
    checkpoint_dir(spark)
    ranked = ranked.checkpoint()
    tables.write_delimited(vd.top_candidates(ranked, TOP_RANKS),
                           tables.job_output_path(spark, base_dir, f"{name}_top"))
    best = ranked.orderBy("rank", "params").first()
    if best is not None:
        params = rg.parse_params(best["params"])
        refit = _scored(rg.ensemble_predict(train, test, SCORES, learner, params, SEED), test)
        tables.write_delimited(refit, tables.job_output_path(spark, base_dir, f"{name}_best"))
    return ranked.select("params", "mean_score", "std_score", "rank")


def forest_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated R squared of every forest setting, ranked."""
    return _grid(spark, base_dir, "forest", FOREST_GRID, "forest_grid_search")


def adaboost_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated R squared of every AdaBoost setting, ranked."""
    return _grid(spark, base_dir, "adaboost", ADABOOST_GRID, "adaboost_grid_search")


def boosting_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated R squared of every gradient-boosting setting, ranked."""
    return _grid(spark, base_dir, "boosting", BOOSTING_GRID, "boosting_grid_search")


def grid_search_leaders(spark: SparkSession, base_dir: str, n_top: int = TOP_RANKS) -> DataFrame:
    """The best-ranked settings of the forest, AdaBoost and boosting searches in one table.

    Each search is the same five-fold contiguous cross-validation as its own
    job; the rows kept are those whose rank is at most ``n_top``, so ties at
    the last place are all kept. Returns ``(search, params, mean_score,
    std_score, rank)``.
    """
    train, _ = _train_test(spark, base_dir)
    folds = vd.contiguous_folds(train, "date", GRID_FOLDS)
    out = None
    for learner, grid in (("forest", FOREST_GRID), ("adaboost", ADABOOST_GRID),
                          ("boosting", BOOSTING_GRID)):
        ranked = rg.grid_search(folds, SCORES, learner, grid, GRID_FOLDS, SEED)
        part = vd.top_candidates(ranked, n_top).select(
            F.lit(learner).alias("search"), "params", "mean_score", "std_score", "rank")
        out = part if out is None else out.unionByName(part)
    return out


def best_candidate_refit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test days predicted by the best setting of each grid search, refitted on all training days.

    Settings and models come from training days alone; of settings that share
    the first rank, the first by name is taken.
    """
    train, test = _train_test(spark, base_dir)
    folds = vd.contiguous_folds(train, "date", GRID_FOLDS)
    out = None
    for learner, grid in (("forest", FOREST_GRID), ("adaboost", ADABOOST_GRID),
                          ("boosting", BOOSTING_GRID)):
        best = rg.grid_search(folds, SCORES, learner, grid, GRID_FOLDS, SEED) \
            .orderBy("rank", "params").first()["params"]
        preds = rg.ensemble_predict(train, test, SCORES, learner, rg.parse_params(best), SEED)
        part = _scored(preds, test).select(F.lit(learner).alias("search"), F.lit(best).alias("params"),
                                           "date", "label", "prediction", "mae")
        out = part if out is None else out.unionByName(part)
    return out


def regression_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune each model family on the training days and report its held-out error.

    Neighbours are tuned by the ten-fold sweep of k; forests, AdaBoost and
    gradient boosting by their five-fold grid searches. Each family's best
    setting is refitted on all training days and scored on the test days.
    One row per family: the chosen setting, its cross-validation metric
    (ten-fold MAE for neighbours, five-fold R squared otherwise) and its test
    MAE.
    """
    train, test = _train_test(spark, base_dir)
    sweep = knn_k_sweep(spark, base_dir).where(F.col("is_best") & (F.col("weighting") == "distance"))
    k_best = sweep.first()["k"]
    rows = [("knn", f"k={k_best};weights=distance", "mae", float(sweep.first()["mae"]),
             _knn(train, test, k_best).select("date", F.col("weighted").alias("prediction")))]
    folds = vd.contiguous_folds(train, "date", GRID_FOLDS)
    for learner, grid in (("forest", FOREST_GRID), ("adaboost", ADABOOST_GRID),
                          ("boosting", BOOSTING_GRID)):
        best = rg.grid_search(folds, SCORES, learner, grid, GRID_FOLDS, SEED) \
            .orderBy("rank", "params").first()
        preds = rg.ensemble_predict(train, test, SCORES, learner,
                                       rg.parse_params(best["params"]), SEED)
        rows.append((learner, best["params"], "r2", float(best["mean_score"]), preds))
    out = None
    for model, params, metric, cv, preds in rows:
        scored = preds.join(test.select("date", "label"), "date").agg(
            F.avg(vd.abs_error()).alias("test_mae")).select(
            F.lit(model).alias("model"), F.lit(params).alias("params"),
            F.lit(metric).alias("cv_metric"), F.lit(cv).alias("cv_score"), "test_mae")
        out = scored if out is None else out.unionByName(scored)
    return out


def feature_importance(spark: SparkSession, base_dir: str, max_depth: int = 10) -> DataFrame:
    """Importance of the 22 features for cumulative cases in one regression tree."""
    table = model_features(spark, base_dir)
    return rg.feature_importance(table, FEATURES, "total_cases", max_depth, SEED)
