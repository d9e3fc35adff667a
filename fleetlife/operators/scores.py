"""Error metrics and reports for tables with ``label`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.functions.aggregates import root_mean_square
from fleetlife.operators.folds import N_FOLDS

# Scores that are equal when rounded to this many decimal places are treated as tied.
SCORE_DECIMALS = 6


def rmse(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n_rows``, ``mean_prediction``, ``rmse`` and ``bias`` for each group.

    Rows with a null label or prediction are ignored. A positive bias means overestimation.
    """
    error = F.col(prediction) - F.col(label)
    return (
        df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(prediction).alias("mean_prediction"),
            root_mean_square(error).alias("rmse"),
            F.avg(error).alias("bias"),
        )
    )


def summarize_cv_scores(fold_scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_folds``, ``n_rows`` and ``rmse`` (the unweighted mean over folds) per group.

    ``pooled_rmse`` gives equal weight to every row instead of every fold.
    """
    n_rows, score = F.col("n_rows"), F.col("rmse")
    return fold_scores.groupBy(*by).agg(
        F.count("fold").alias("n_folds"),
        F.sum(n_rows).alias("n_rows"),
        F.avg(score).alias("rmse"),
        F.sqrt(F.try_divide(F.sum(n_rows * score * score), F.sum(n_rows))).alias(
            "pooled_rmse"
        ),
    )


def compute_split_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute RMSE per group and ``split``: pooled for train and test, mean over folds for cv."""
    is_cv = F.col("split") == "cv"
    valid_df = predictions.filter(~is_cv | F.col("fold").isNotNull())
    per_fold = rmse(
        valid_df.withColumn("fold", F.when(is_cv, F.col("fold"))),
        [*by, "split", "fold"],
    )
    return summarize_cv_scores(per_fold, [*by, "split"])


def build_metrics_report(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Add train, cross-validation and test RMSE columns to each row of ``models``."""

    def get_split_metric(split: str, column: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(column)))

    scores = (
        compute_split_scores(predictions, ["model_id"])
        .groupBy("model_id")
        .agg(
            get_split_metric("train", "rmse").alias("train_rmse"),
            get_split_metric("cv", "rmse").alias("cv_rmse"),
            get_split_metric("cv", "n_folds").alias("n_folds"),
            get_split_metric("test", "rmse").alias("test_rmse"),
        )
    )
    return models.join(scores, "model_id", "left").fillna({"n_folds": 0})


def build_cv_results(
    fold_scores: DataFrame, by: Sequence[str], k: int = N_FOLDS
) -> DataFrame:
    """Pivot each candidate's scores into ``fold_<i>`` columns, with ``mean_rmse`` and ``std_rmse``.

    The mean and population standard deviation are null unless all ``k`` folds have a score.
    """
    scores = fold_scores.filter(F.col("fold").between(0, k - 1))
    has_all_folds = F.count("rmse") == k
    return scores.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("fold") == f, F.col("rmse"))).alias(f"fold_{f}")
            for f in range(k)
        ),
        F.when(has_all_folds, F.avg("rmse")).alias("mean_rmse"),
        F.when(has_all_folds, F.stddev_pop("rmse")).alias("std_rmse"),
    )


def rank_candidates(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_nr`` by ``mean_rmse`` within each search. Ties share a rank; nulls get none."""
    score = F.round("mean_rmse", SCORE_DECIMALS)
    window_spec = Window.partitionBy(*by).orderBy(score.asc_nulls_last())
    return results.withColumn(
        "rank_nr", F.when(score.isNotNull(), F.rank().over(window_spec))
    )


def select_best_params(
    results: DataFrame, candidate_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each search's lowest ``mean_rmse`` row, breaking ties by lowest ``candidate_col``."""
    value_columns = [name for name in results.columns if name not in by]
    sort_key = F.struct(F.round("mean_rmse", SCORE_DECIMALS), candidate_col)
    return (
        results.filter(F.col("mean_rmse").isNotNull())
        .groupBy(*by)
        .agg(F.min_by(F.struct(*value_columns), sort_key).alias("best"))
        .select(*by, "best.*")
    )
