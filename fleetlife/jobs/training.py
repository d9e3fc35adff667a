"""Jobs that train remaining useful life (RUL) models and score in-service units."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.jobs import sql
from fleetlife.models import ForestModel, LeastSquares, validation
from fleetlife.operators.frames import (
    drop_incomplete_rows,
    get_latest_per_key,
    filter_split,
    create_local_df,
    union_all,
)
from fleetlife.operators.labels import label_rul, label_rul_censored
from fleetlife.operators.pruning import prune_trees
from fleetlife.operators.ranks import add_row_numbers
from fleetlife.operators.rolling import deduplicate_readings
from fleetlife.operators.scores import rmse
from fleetlife.operators.trees import compute_depth_profile
from fleetlife.operators.votes import (
    explain_forest,
    score_forest,
    score_forest_at_depths,
)
from fleetlife.parallel import run_concurrently
from fleetlife.plans import features, presets, scoring
from fleetlife.schema import SENSORS
from fleetlife.sources.tables import (
    load_fleet,
    load_lines,
    load_latest_forest,
    load_readings,
    load_table,
)
from fleetlife.sources.text import parse_trajectories
from fleetlife.stages import store
from fleetlife.storage import materialize, resolve_output_dir, write_table


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares on the screened sensors and return the standardised coefficients."""
    train, _ = _load_steady_splits(spark, data_dir)
    model = LeastSquares(presets.SCREENED_SENSORS).fit(train)
    terms = zip(
        ["intercept", *model.features],
        [model.intercept, *model.coefficients],
        strict=True,
    )
    fit_metrics = {"n_rows": model.n_rows, "train_rmse": model.train_rmse}
    rows = [
        {"term": term, "coefficient": value, **fit_metrics} for term, value in terms
    ]
    return create_local_df(spark, rows)


def predict_linear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the linear model, and score the steady fleet's test readings."""
    train, test = _load_steady_splits(spark, data_dir)
    return _fit_on_sensors(LeastSquares(presets.SCREENED_SENSORS), train, test, output)


def fit_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the tuned random forest, and score the steady fleet's test readings."""
    train, test = _load_steady_splits(spark, data_dir)
    model_input = materialize(
        features.select_model_input(train, presets.SCREENED_SENSORS)
    )
    return _fit_on_sensors(presets.TUNED_FOREST, model_input, test, output)


def fit_boosted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save boosted trees on the smoothed features, and score the test readings."""
    estimator = presets.SMOOTHED_MODELS["boosted"]
    fleet = load_fleet(spark, data_dir, "steady")
    return _fit_on_features(estimator, features.smoothed_features, *fleet, output)


def fit_kernel_svr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a kernel SVR on the smoothed features, and score the test readings."""
    estimator = presets.SMOOTHED_MODELS["svr"]
    fleet = load_fleet(spark, data_dir, "steady")
    return _fit_on_features(estimator, features.smoothed_features, *fleet, output)


def fit_boosted_penalised(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save L1-penalised boosted trees, and score the varied fleet's test readings.

    Returns one row per test reading. Readings in an unseen regime have no features, so their
    prediction is null.
    """

    def materialize_features(
        train: DataFrame, truth: DataFrame
    ) -> tuple[DataFrame, PipelineModel]:
        features_df, feature_pipeline = features.multi_regime_features(train, truth)
        return materialize(features_df), feature_pipeline

    estimator = presets.REGIME_MODELS["boosted"]
    fleet = load_fleet(spark, data_dir, "varied")
    return _fit_on_features(estimator, materialize_features, *fleet, output)


def score_new_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the varied fleet's models, then reload them and write predictions for its raw files."""
    output_dir = resolve_output_dir(spark, output, "scored")
    scoring.save_regime_models(
        load_readings(spark, data_dir, "varied_train"), f"{output_dir}/models"
    )
    readings = materialize(parse_trajectories(load_lines(spark, data_dir, "varied")))
    predictions = scoring.score_with_regime_models(readings, f"{output_dir}/models")
    return write_table(predictions, f"{output_dir}/predictions")


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every steady test reading with the latest saved forest and count the tree votes."""
    readings = load_readings(spark, data_dir, "steady_test")
    predictions = score_forest(readings, load_latest_forest(spark, data_dir), SENSORS)
    return predictions.select("unit_nr", "cycle", "n_votes", "prediction")


SCORE_SAVED_FOREST_SQL = f"""
    WITH RECURSIVE
    nodes AS (FROM forest_nodes QUALIFY forest_id = max(forest_id) OVER ()),
    readings AS (
        SELECT unit_nr, cycle, [{sql.format_columns("{c}", SENSORS)}] AS x
        FROM {sql.distinct("steady_test")}),
    visits AS (
        SELECT *, unnest((SELECT list(DISTINCT tree_id) FROM nodes)) AS tree_id,
            0::BIGINT AS node_pos
        FROM readings
        UNION ALL
        SELECT unit_nr, cycle, x, tree_id, if(x[sensor_nr] <= threshold, left_pos, right_pos)
        FROM visits JOIN nodes USING (tree_id, node_pos)
        WHERE left_pos <> -1 AND x[sensor_nr] IS NOT NULL),
    votes AS (FROM visits JOIN nodes USING (tree_id, node_pos) WHERE left_pos = -1)
    SELECT unit_nr, cycle, count(mean_label) AS n_votes, avg(mean_label) AS prediction
    FROM readings LEFT JOIN votes USING (unit_nr, cycle) GROUP BY unit_nr, cycle
"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the latest saved forest's predictions into per-sensor contributions, in cycles."""
    readings = load_readings(spark, data_dir, "steady_test").select(
        "unit_nr", "cycle", *SENSORS
    )
    return explain_forest(readings, load_latest_forest(spark, data_dir), SENSORS).drop(
        *SENSORS
    )


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest saved forest with newly fitted linear and mean baselines on the same rows."""
    train, test = (
        materialize(
            drop_incomplete_rows(
                features.select_model_input(df, SENSORS), [*SENSORS, "label"]
            )
        )
        for df in _load_steady_splits(spark, data_dir)
    )
    models = {
        "mean": LeastSquares(features=()).fit(train),
        "linear": LeastSquares(presets.SCREENED_SENSORS).fit(train),
        "saved_forest": ForestModel(load_latest_forest(spark, data_dir), SENSORS),
    }
    return validation.evaluate_holdout(models, test)


def holdout_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest saved forest's test RMSE at each depth limit.

    The limits range from 0 to the forest's depth, followed by null for unlimited. Each RMSE covers
    all labelled readings that receive at least one vote at that limit.
    """
    _, test = _load_steady_splits(spark, data_dir)
    nodes = load_latest_forest(spark, data_dir)
    n_levels = compute_depth_profile(nodes).select("depth").distinct().count()
    depths = [*range(n_levels), None]
    depth_metrics = rmse(
        score_forest_at_depths(test, nodes, SENSORS, depths), ["max_depth"]
    )
    return depth_metrics.select("max_depth", "n_rows", "rmse")


def holdout_by_alpha(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = (0.0, 0.5, 2.0, 10.0, 50.0),
) -> DataFrame:
    """Compute the latest saved forest's size and test RMSE after pruning at each of ``alphas``."""
    _, test = _load_steady_splits(spark, data_dir)
    test = materialize(features.select_model_input(test, SENSORS))
    nodes = load_latest_forest(spark, data_dir)

    def prune_and_evaluate(alpha: float) -> DataFrame:
        pruned_nodes = materialize(prune_trees(nodes, alpha))
        return rmse(score_forest(test, pruned_nodes, SENSORS)).select(
            F.lit(float(alpha)).alias("alpha"),
            F.lit(pruned_nodes.count()).cast("bigint").alias("n_nodes"),
            "n_rows",
            "rmse",
        )

    return union_all(run_concurrently(spark, prune_and_evaluate, alphas))


def rank_units_by_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the varied fleet's in-service units by predicted RUL at their latest complete reading."""
    features_df, _ = features.multi_regime_features(
        *load_fleet(spark, data_dir, "varied")
    )
    complete_df = materialize(
        drop_incomplete_rows(features_df, presets.REGIME_FEATURES)
    )
    forest = presets.REGIME_MODELS["forest"].fit(filter_split(complete_df, "train"))
    latest_df = get_latest_per_key(
        filter_split(complete_df, "test"), ["unit_nr"], ["cycle"]
    )
    predictions = forest.transform(latest_df).select(
        "unit_nr", "cycle", "label", "prediction"
    )
    return add_row_numbers(
        materialize(predictions), "rank_nr", order=["prediction", "unit_nr"]
    )


def _load_steady_splits(spark: SparkSession, data_dir: str) -> Sequence[DataFrame]:
    """Load the steady fleet's labelled train readings and all test readings, labelled or not."""
    train = label_rul(load_readings(spark, data_dir, "steady_train"))
    test = load_readings(spark, data_dir, "steady_test")
    return train, label_rul_censored(
        test, load_table(spark, data_dir, "unit_truth"), how="left"
    )


def _fit_on_sensors(
    estimator: Estimator, train: DataFrame, test: DataFrame, output: str | None
) -> DataFrame:
    return _save_and_predict(PipelineModel([estimator.fit(train)]), test, output)


def _fit_on_features(
    estimator: Estimator,
    build_features: Callable[[DataFrame, DataFrame], tuple[DataFrame, PipelineModel]],
    readings: DataFrame,
    truth: DataFrame,
    output: str | None,
) -> DataFrame:
    features_df, feature_pipeline = build_features(
        filter_split(readings, "train"), truth
    )
    test = deduplicate_readings(
        label_rul_censored(filter_split(readings, "test"), truth, how="left")
    )
    return _save_and_predict(
        scoring.for_raw_readings(feature_pipeline, estimator.fit(features_df)),
        test,
        output,
    )


def _save_and_predict(
    pipeline: PipelineModel, test: DataFrame, output: str | None
) -> DataFrame:
    """Save the pipeline and score raw readings with the saved copy, as the ``score`` command does."""
    saved_pipeline = store(
        pipeline, f"{resolve_output_dir(test.sparkSession, output, 'fit')}/model"
    )
    return saved_pipeline.transform(test).select(
        "unit_nr", "cycle", "label", "prediction"
    )
