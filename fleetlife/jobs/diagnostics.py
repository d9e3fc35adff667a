"""Random forest diagnostics: impurity decrease, feature importance and pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.jobs import sql
from fleetlife.operators import pruning, trees
from fleetlife.operators.frames import drop_incomplete_rows
from fleetlife.operators.labels import label_rul
from fleetlife.plans import presets, studies
from fleetlife.plans.features import select_model_input, build_smoothed_training_table
from fleetlife.schema import SENSORS
from fleetlife.sources.tables import load_readings, load_table
from fleetlife.storage import materialize


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuned forest on the steady fleet and return one row per tree node."""
    labelled_df = label_rul(load_readings(spark, data_dir, "steady_train"))
    forest = presets.TUNED_FOREST.fit(
        materialize(select_model_input(labelled_df, presets.SCREENED_SENSORS))
    )
    sensor_nrs = F.lit([SENSORS.index(name) + 1 for name in forest.features])
    sensor_nr = F.coalesce(
        F.get(sensor_nrs, F.col("feature_nr") - 1), F.lit(trees.LEAF)
    )
    nodes_df = forest.nodes.withColumn("feature_nr", sensor_nr)
    return nodes_df.withColumnRenamed("feature_nr", "sensor_nr")


def impurity_decrease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child node statistics and impurity decrease of each split in the saved forests."""
    return trees.add_impurity_decrease(
        load_table(spark, data_dir, "forest_nodes")
    ).select(
        "forest_id",
        "tree_id",
        "node_pos",
        "left_weight",
        "left_impurity",
        "right_weight",
        "right_impurity",
        "decrease",
    )


IMPURITY_DECREASE_SQL = """
    SELECT n.forest_id, n.tree_id, n.node_pos, l.weight AS left_weight, l.impurity AS left_impurity,
        r.weight AS right_weight, r.impurity AS right_impurity,
        (n.weight * n.impurity - l.weight * l.impurity - r.weight * r.impurity) / root.weight
            AS decrease
    FROM forest_nodes n
    JOIN forest_nodes l ON l.tree_id = n.tree_id AND l.node_pos = n.left_pos
    JOIN forest_nodes r ON r.tree_id = n.tree_id AND r.node_pos = n.right_pos
    JOIN forest_nodes root ON root.tree_id = n.tree_id AND root.node_pos = 0
"""


def impurity_decrease_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an impurity decrease histogram per saved forest, for choosing a minimum decrease."""
    return trees.compute_decrease_histogram(
        load_table(spark, data_dir, "forest_nodes"), by="forest_id"
    )


IMPURITY_DECREASE_HISTOGRAM_SQL = sql.histogram(
    f"(SELECT forest_id, decrease AS x FROM ({IMPURITY_DECREASE_SQL}))",
    "forest_id",
    "n_splits",
)


def sensor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impurity-based feature importance of each sensor in each saved forest."""
    return trees.compute_feature_importance(
        load_table(spark, data_dir, "forest_nodes"), "sensor_nr"
    )


SENSOR_IMPORTANCE_SQL = f"""
    SELECT forest_id, sensor_nr, count(*) AS n_splits, count(DISTINCT tree_id) AS n_trees,
        sum(decrease) AS total_decrease,
        sum(decrease) / nullif(sum(sum(decrease)) OVER (PARTITION BY forest_id), 0) AS importance
    FROM ({IMPURITY_DECREASE_SQL}) JOIN forest_nodes USING (forest_id, tree_id, node_pos)
    GROUP BY forest_id, sensor_nr
"""


def pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved tree's impurity and size along its cost-complexity pruning path."""
    return pruning.pruning_path(load_table(spark, data_dir, "forest_nodes"))


def refit_pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one tree on all complete smoothed training readings and return its pruning path."""
    features_df = build_smoothed_training_table(
        load_readings(spark, data_dir, "steady_train")
    )
    train_df = drop_incomplete_rows(features_df, presets.SMOOTHED_FEATURES)
    n_rows, variance = train_df.agg(F.count("*"), F.var_pop("label")).first()
    return studies.refit_pruning_path(
        presets.SMOOTHED_MODELS["forest"], train_df
    ).withColumns(
        {"n_rows": F.lit(n_rows).cast("bigint"), "label_variance": F.lit(variance)}
    )


def prune_saved_trees(
    spark: SparkSession, data_dir: str, alpha: float = 2.0
) -> DataFrame:
    """Prune each saved tree to its optimal subtree for the complexity parameter ``alpha``."""
    return pruning.prune_trees(
        load_table(spark, data_dir, "forest_nodes"), alpha, "sensor_nr"
    )


def depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved tree's remaining impurity at every depth limit."""
    return trees.compute_depth_profile(load_table(spark, data_dir, "forest_nodes"))


DEPTH_PROFILE_SQL = """
    WITH RECURSIVE placed AS (
        SELECT *, 0 AS depth, weight AS root_weight FROM forest_nodes WHERE node_pos = 0
        UNION ALL
        SELECT n.*, depth + 1, root_weight
        FROM placed p JOIN forest_nodes n
            ON n.tree_id = p.tree_id AND n.node_pos IN (p.left_pos, p.right_pos))
    SELECT *, (
        SELECT sum(p.weight * p.impurity / p.root_weight) FROM placed p
        WHERE p.tree_id = l.tree_id AND (p.depth = l.depth OR p.depth < l.depth AND p.left_pos = -1)
        ) AS impurity
    FROM (
        SELECT forest_id, tree_id, depth, count(*) AS n_nodes,
            count(*) FILTER (left_pos = -1) AS n_leaves
        FROM placed GROUP BY ALL) l
"""
