"""Reporting jobs over the prediction log of earlier studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.jobs import sql
from fleetlife.operators import scores
from fleetlife.operators.frames import get_latest_per_key, filter_split
from fleetlife.sources.tables import load_table
from fleetlife.storage import resolve_output_dir, write_table

_SCORED_SQL = (
    f"(FROM {sql.distinct('prediction_log')} WHERE prediction - label IS NOT NULL)"
)


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prediction_log = load_table(spark, data_dir, "prediction_log")
    return prediction_log.dropDuplicates(["model_id", "split", "unit_nr", "cycle"])


def rmse_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and bias per model, split and unit to identify poorly predicted units."""
    group_cols = ["model_id", "split", "unit_nr"]
    return scores.rmse(_load_predictions(spark, data_dir), group_cols).drop(
        "mean_prediction"
    )


RMSE_BY_UNIT_SQL = f"""
    SELECT model_id, split, unit_nr, count(*) AS n_rows, {sql.RMSE} AS rmse,
        avg(prediction - label) AS bias
    FROM {_SCORED_SQL} GROUP BY ALL
"""


def error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's held-out RMSE per label to show the error as units approach failure."""
    held_out = _load_predictions(spark, data_dir).filter(
        F.col("split").isin("cv", "test")
    )
    return scores.rmse(held_out, ["model_id", "split", "label"]).drop("bias")


ERROR_CURVE_SQL = f"""
    SELECT model_id, split, label, count(*) AS n_rows, avg(prediction) AS mean_prediction,
        {sql.RMSE} AS rmse
    FROM {_SCORED_SQL} WHERE split IN ('cv', 'test') GROUP BY ALL
"""


def metrics_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of every model's train, cross-validation and test RMSE."""
    models = load_table(spark, data_dir, "study_models").select(
        "model_id", "study_id", "family"
    )
    report = scores.build_metrics_report(_load_predictions(spark, data_dir), models)
    return write_table(report, resolve_output_dir(spark, output, "metrics"))


METRICS_REPORT_SQL = f"""
    WITH pooled AS (SELECT model_id, split, {sql.RMSE} AS rmse FROM {_SCORED_SQL} GROUP BY ALL),
    folds AS (
        SELECT model_id, fold, {sql.RMSE} AS rmse FROM {_SCORED_SQL}
        WHERE split = 'cv' AND fold IS NOT NULL GROUP BY ALL)
    SELECT model_id, study_id, family,
        (SELECT rmse FROM pooled WHERE model_id = m.model_id AND split = 'train') AS train_rmse,
        (SELECT avg(rmse) FROM folds WHERE model_id = m.model_id) AS cv_rmse,
        (SELECT count(*) FROM folds WHERE model_id = m.model_id) AS n_folds,
        (SELECT rmse FROM pooled WHERE model_id = m.model_id AND split = 'test') AS test_rmse
    FROM study_models m
"""


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean fold RMSE and pooled RMSE, which diverge for unbalanced folds."""
    held_out = filter_split(_load_predictions(spark, data_dir), "cv").dropna(
        subset=["fold"]
    )
    return scores.summarize_cv_scores(
        scores.rmse(held_out, ["model_id", "fold"]), ["model_id"]
    )


CV_SUMMARY_SQL = f"""
    WITH held_out AS (FROM {_SCORED_SQL} WHERE split = 'cv' AND fold IS NOT NULL),
    folds AS (SELECT model_id, fold, {sql.RMSE} AS rmse FROM held_out GROUP BY ALL),
    pooled AS (SELECT model_id, count(*) AS n_rows, {sql.RMSE} AS rmse FROM held_out GROUP BY ALL)
    SELECT model_id, count(*) AS n_folds, n_rows, avg(f.rmse) AS rmse, p.rmse AS pooled_rmse
    FROM folds f JOIN pooled p USING (model_id) GROUP BY ALL
"""


def last_cycle_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model at every test unit's last scored cycle, when maintenance is decided."""
    scored_df = filter_split(_load_predictions(spark, data_dir), "test").dropna(
        subset=["label", "prediction"]
    )
    latest_df = get_latest_per_key(scored_df, ["model_id", "unit_nr"], ["cycle"])
    model_metrics = scores.rmse(latest_df, ["model_id"])
    return model_metrics.select(
        "model_id", F.col("n_rows").alias("n_units"), "rmse", "bias"
    )


LAST_CYCLE_RMSE_SQL = f"""
    SELECT model_id, count(*) AS n_units, {sql.RMSE} AS rmse, avg(prediction - label) AS bias
    FROM (
        FROM {_SCORED_SQL} WHERE split = 'test'
        QUALIFY cycle = max(cycle) OVER (PARTITION BY model_id, unit_nr))
    GROUP BY model_id
"""


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cross-validated model with its fold scores, null if it has no predictions."""
    held_out = filter_split(_load_predictions(spark, data_dir), "cv")
    results = scores.build_cv_results(
        scores.rmse(held_out, ["model_id", "fold"]), ["model_id"]
    )
    models = load_table(spark, data_dir, "study_models")
    cv_models = models.join(held_out.select("model_id").distinct(), "model_id")
    return cv_models.join(results, "model_id", "left")


def cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each candidate's fold scores, their mean and standard deviation, and its study rank."""
    return scores.rank_candidates(_candidates(spark, data_dir), by=["study_id"])


CV_RESULTS_SQL = f"""
    WITH per_model AS (
        SELECT model_id,
            {", ".join(f"max(rmse) FILTER (fold = {f}) AS fold_{f}" for f in range(5))},
            if(count(rmse) = 5, avg(rmse), NULL) AS mean_rmse,
            if(count(rmse) = 5, stddev_pop(rmse), NULL) AS std_rmse
        FROM (
            SELECT model_id, fold, if(fold BETWEEN 0 AND 4, {sql.RMSE}, NULL) AS rmse
            FROM {sql.distinct("prediction_log")} WHERE split = 'cv' GROUP BY model_id, fold)
        GROUP BY model_id)
    SELECT *, CASE WHEN mean_rmse IS NOT NULL THEN
        rank() OVER (PARTITION BY study_id ORDER BY round(mean_rmse, 6) NULLS LAST)
        END::INT AS rank_nr
    FROM study_models JOIN per_model USING (model_id)
"""


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's best model and its hyperparameters by cross-validated RMSE."""
    best_models = scores.select_best_params(
        _candidates(spark, data_dir), "model_id", by=["study_id"]
    )
    return best_models.select(
        "study_id", "model_id", "family", "max_depth", "max_features", "mean_rmse"
    )


BEST_PARAMS_SQL = f"""
    SELECT study_id, model_id, family, max_depth, max_features, mean_rmse
    FROM ({CV_RESULTS_SQL}) WHERE rank_nr = 1
    QUALIFY model_id = min(model_id) OVER (PARTITION BY study_id)
"""
