"""Holdout accuracy tests for jobs that fit full-size forest, boosted tree and kernel models."""

import numpy as np
import pandas as pd
import pytest

from fleetlife import cli
from fleetlife.jobs import diagnostics, ingest, training
from fleetlife.operators.trees import compute_depth_profile
from tests import brute_force as brute
from tests.awkward_fleet import format_lines
from tests.compare import assert_same_rows, run_sql
from tests.job_runs import parametrize_runs

pytestmark = pytest.mark.slow

# Maximum acceptable RMSE, as a fraction of the label standard deviation.
MAX_RELATIVE_RMSE = 0.55

LABELLED_KEY = ["unit_nr", "cycle", "label"]


def compute_rmse_limit(data_dir, fleet="steady"):
    return MAX_RELATIVE_RMSE * brute.labelled(data_dir, f"{fleet}_train").label.std(
        ddof=0
    )


def assert_predicts_complete_rows(predicted, test, features, max_rmse):
    predicted = predicted.to_pandas().sort_values(
        ["unit_nr", "cycle"], ignore_index=True
    )
    assert_same_rows(predicted[LABELLED_KEY], test[LABELLED_KEY])
    assert (
        np.isfinite(predicted.prediction).tolist()
        == test[features].notna().all(axis=1).tolist()
    )
    assert brute.rmse(predicted) < max_rmse


@parametrize_runs(training.fit_forest, training.fit_boosted, training.fit_kernel_svr)
def test_steady_models_predict_unseen_units(run, awkward_dir):
    features = (
        brute.SCREENED_SENSORS if run.name == "fit_forest" else brute.SMOOTHED_FEATURES
    )
    test = brute.smoothed(brute.labelled(awkward_dir, "steady_test"))
    assert_predicts_complete_rows(
        run.table, test, features, compute_rmse_limit(awkward_dir)
    )


@parametrize_runs(training.fit_boosted_penalised)
def test_penalised_boosting_predicts_unseen_units(run, awkward_dir):
    test = brute.labelled(awkward_dir, "varied_test")
    features_df = brute.build_regime_features(
        test, brute.labelled(awkward_dir, "varied_train")
    )
    assert_predicts_complete_rows(
        run.table,
        test.join(features_df[brute.REGIME_FEATURES]),
        brute.REGIME_FEATURES,
        compute_rmse_limit(awkward_dir, "varied"),
    )


@parametrize_runs(
    training.predict_linear,
    training.fit_forest,
    training.fit_boosted,
    training.fit_kernel_svr,
    training.fit_boosted_penalised,
)
def test_score_command_reproduces_job_predictions(run, awkward_dir, tmp_path):
    fleet = "varied" if run.name == "fit_boosted_penalised" else "steady"
    input_path = tmp_path / "readings.txt"
    input_path.write_text(
        "\n".join(format_lines(brute.labelled(awkward_dir, f"{fleet}_test")))
    )
    args = (
        f"--model={run.output}/model",
        f"--readings={input_path}",
        f"--output={tmp_path}/scores",
    )
    cli.main(["score", *args])
    columns = ["unit_nr", "cycle", "prediction"]
    assert_same_rows(
        pd.read_parquet(tmp_path / "scores")[columns], run.table.select(columns)
    )


@parametrize_runs(training.rank_units_by_rul)
def test_units_are_ranked_by_latest_complete_reading(run, awkward_dir):
    ranked = run.table.to_pandas()
    test = brute.labelled(awkward_dir, "varied_test")
    features_df = brute.build_regime_features(
        test, brute.labelled(awkward_dir, "varied_train")
    )
    latest = features_df.dropna(subset=brute.REGIME_FEATURES).groupby("unit_nr").tail(1)
    assert_same_rows(ranked[LABELLED_KEY], latest[LABELLED_KEY])
    sorted_df = ranked.sort_values(["prediction", "unit_nr"])
    assert sorted_df.rank_nr.tolist() == list(range(1, len(latest) + 1))
    assert ranked.prediction.between(0, 125).all()
    assert brute.rmse(ranked) < compute_rmse_limit(awkward_dir, "varied")


@parametrize_runs(diagnostics.tree_nodes)
def test_tree_nodes_form_consistent_trees(run, awkward_dir):
    nodes = run.table.to_pandas().set_index(["tree_id", "node_pos"])
    train = brute.labelled(awkward_dir, "steady_train").dropna(
        subset=brute.SCREENED_SENSORS
    )
    roots = nodes.xs(0, level="node_pos")
    splits = nodes[nodes.left_pos != -1]
    assert sorted(roots.index) == list(range(100))
    assert roots.weight.mean() == pytest.approx(len(train), rel=0.05)
    assert roots.mean_label.nunique() == 100
    assert (
        nodes.drop(splits.index)[["right_pos", "sensor_nr", "threshold"]] == -1
    ).all(axis=None)
    tree_ids = splits.index.get_level_values("tree_id")
    left, right = (
        nodes.loc[list(zip(tree_ids, splits[col]))] for col in ("left_pos", "right_pos")
    )
    assert len(left.index.union(right.index)) == len(nodes) - 100 == 2 * len(splits)

    def sum_moments(df):
        moments = [1, df.mean_label, df.impurity + df.mean_label**2]
        return np.array([df.weight * moment for moment in moments])

    np.testing.assert_allclose(
        sum_moments(splits), sum_moments(left) + sum_moments(right)
    )
    for sensor_nr, thresholds in splits.groupby("sensor_nr").threshold:
        values = train[f"sns_{sensor_nr}"]
        assert thresholds.between(values.min(), values.max()).all()


@parametrize_runs(diagnostics.refit_pruning_path)
def test_refit_pruning_path_ends_at_label_variance(run, awkward_dir):
    path = run.table.sort_by("step_nr").to_pandas()
    smoothed_df = brute.smoothed(brute.labelled(awkward_dir, "steady_train"))
    train = smoothed_df.dropna(subset=brute.SMOOTHED_FEATURES)
    variance = train.label.var(ddof=0)
    assert set(path.n_rows) == {len(train)}
    assert [path.label_variance[0], path.impurity.iloc[-1]] == pytest.approx(
        [variance] * 2
    )
    assert path.impurity[0] < 0.3 * variance
    assert path.alpha[0] == 0 and path.alpha.is_monotonic_increasing
    leaves_removed = -np.diff(path.n_leaves)
    assert leaves_removed.min() > 0 and path.n_leaves.iloc[-1] == 1
    np.testing.assert_allclose(
        np.diff(path.impurity), path.alpha[1:] * leaves_removed, atol=1e-6
    )


def load_delivered_readings(data_dir, fleet):
    """Return labelled train and test readings from raw lines, with unique IDs across deliveries."""
    statement = ingest.LABEL_DELIVERED_FILES_SQL.replace(
        "steady_lines", f"{fleet}_lines"
    )
    readings = run_sql(statement, data_dir).to_pandas()
    readings["unit_nr"] = readings.groupby(["delivery_id", "unit_nr"]).ngroup()
    readings = readings.sort_values(["unit_nr", "cycle"])
    return readings[readings.split == "train"], readings[readings.split == "test"]


@parametrize_runs(training.score_new_deliveries)
def test_every_delivered_reading_has_prediction_or_skip_reason(run, awkward_dir):
    keys = ["delivery_id", "split", "unit_nr", "cycle"]
    readings = (
        run_sql(ingest.READ_TRAJECTORIES_SQL, awkward_dir).to_pandas().sort_values(keys)
    )
    train = brute.labelled(awkward_dir, "varied_train")
    features_df = brute.build_regime_features(
        readings.assign(unit_nr=readings.groupby(keys[:3]).ngroup()), train
    )
    linear_preds = brute.LinearModel(
        brute.build_regime_features(train, train), brute.REGIME_FEATURES
    ).predict(features_df)
    status_column = {
        "status": np.where(np.isnan(linear_preds), "missing_feature", "scored")
    }
    outcomes = pd.DataFrame(
        status_column | {"linear_prediction": linear_preds}, features_df.index
    )
    expected = readings[keys].join(outcomes).fillna({"status": "unseen_regime"})
    scored = run.table.to_pandas()
    assert expected.status.nunique() == 3
    assert_same_rows(scored[expected.columns], expected, 1e-6)
    assert (
        scored.forest_prediction.between(0, 125).tolist()
        == (scored.status == "scored").tolist()
    )
    assert_same_rows(pd.read_parquet(run.output / "predictions"), scored)


def assert_valid_report(report, train, test, features, linear_splits):
    train, test = (df.dropna(subset=[*features, "label"]) for df in (train, test))
    linear_model = brute.LinearModel(train, features)
    expected = pd.DataFrame(
        {
            "split": split,
            "n_rows": len(df),
            "label_dev": df.label.std(ddof=0),
            "linear_rmse": linear_model.rmse(df) if split in linear_splits else None,
        }
        for split, df in {"train": train, "cv": train, "test": test}.items()
    )
    assert_same_rows(report[expected.columns], expected)
    nonlinear_rmse = (
        report.drop(columns="linear_rmse").set_index("split").filter(like="_rmse")
    )
    assert (nonlinear_rmse < MAX_RELATIVE_RMSE * train.label.std(ddof=0)).all(axis=None)
    assert (nonlinear_rmse.loc["train"] < nonlinear_rmse.loc["cv"]).all()
