"""Tests that physical query plans scale to large, skewed data."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fleetlife.cli import available_jobs
from fleetlife.operators.joins import NUM_CYCLE_BUCKETS, get_unit_buckets
from fleetlife.operators.labels import label_rul
from fleetlife.operators.rolling import rolling_mean
from fleetlife.storage import materialize

N_ROWS = 300_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "label_rul",
        "rolling_mean",
        "regime_zscore",
        "multi_regime_features",
        "delivery_audit",
    ],
)
def test_feature_plans_are_parallel_and_jvm_only(spark, awkward_dir, plan_of, name):
    plan = plan_of(available_jobs()[name](spark, awkward_dir))
    assert not re.search("SinglePartition|Python|InArrow|Cartesian|NestedLoop", plan)


def test_labelling_reads_only_key_columns(spark, awkward_dir, plan_of):
    plan = plan_of(available_jobs()["label_rul"](spark, awkward_dir))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<unit_nr:bigint,cycle:bigint>"
    }


def test_unit_filter_is_pushed_down_to_every_scan(spark, awkward_dir, plan_of):
    plan = plan_of(available_jobs()["filter_trajectories"](spark, awkward_dir))
    assert (
        len(re.findall(r"PushedFilters: .*In\(unit_nr", plan))
        == plan.count("ReadSchema")
        > 0
    )


def full_shuffles(plan):
    """Return the IDs of executed exchanges that shuffle unaggregated readings from a scan."""

    def get_children(node):
        if node.nodeName().endswith("QueryStage"):
            return [node.plan()]
        if node.nodeName() == "ReusedExchange":
            return [node.child()]
        return [node.children().apply(i) for i in range(node.children().size())]

    def outputs_raw_readings(node):
        if re.search("Aggregate|Window|BroadcastExchange", node.nodeName()):
            return False
        is_trajectory_scan = (
            "Scan parquet" in node.nodeName() and "cycle" in node.toString()
        )
        return is_trajectory_scan or any(map(outputs_raw_readings, get_children(node)))

    ids = (
        {plan.id()}
        if plan.nodeName() == "Exchange" and outputs_raw_readings(plan)
        else set()
    )
    return ids.union(*map(full_shuffles, get_children(plan)))


@pytest.mark.parametrize("name", ["label_rul", "rolling_mean", "multi_regime_features"])
def test_deduplication_labels_and_windows_share_one_shuffle(
    spark, awkward_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = available_jobs()[name](spark, awkward_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().executedPlan()
    assert len(full_shuffles(plan)) == 1
    post_shuffle_plan = plan.toString().partition("Exchange hash")[0]
    assert post_shuffle_plan.count("Window") == (1 if name == "label_rul" else 2)


def test_bucket_count_is_bounded_for_sparse_unit(one_rig):
    sparse_df = one_rig.withColumn("cycle", F.col("cycle") * 2**30)
    assert get_unit_buckets(sparse_df).count() <= NUM_CYCLE_BUCKETS < N_ROWS / 10


def make_fast_models(models):
    params = {"svr": {"landmarks": 8, "max_passes": 2}, "linear": {}}
    tree_params = {"trees": 1, "max_depth": 1}
    return {
        name: replace(model, **params.get(name, tree_params))
        for name, model in models.items()
    }


@pytest.fixture
def one_rig(spark):
    """Return a fully skewed DataFrame in which every row has the same unit and value."""
    df = spark.range(N_ROWS).select(F.col("id").alias("cycle"))
    return materialize(df.withColumns({"unit_nr": F.lit(1), "x": F.lit(1.0)}))
