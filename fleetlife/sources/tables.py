"""Loaders for the Parquet tables in a fleet data directory, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators.frames import union_splits
from fleetlife.parallel import repartition_small_scan
from fleetlife.schema import MEASURES
from fleetlife.sources.text import Deliveries, parse_truth_texts

_MEASURES = ", ".join(f"{name} DOUBLE" for name in MEASURES)

READINGS_SCHEMA = f"unit_nr BIGINT, cycle BIGINT, {_MEASURES}"
LINES_SCHEMA = "delivery_id BIGINT, split STRING, line_nr BIGINT, line STRING"
MESSAGES_SCHEMA = (
    "message_id BIGINT, unit_nr BIGINT, cycle BIGINT, "
    f"recorded_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, {_MEASURES}"
)
NODES_SCHEMA = (
    "forest_id BIGINT, tree_id BIGINT, node_pos BIGINT, left_pos BIGINT, right_pos BIGINT, "
    "sensor_nr INT, threshold DOUBLE, weight DOUBLE, impurity DOUBLE, mean_label DOUBLE"
)

TABLE_SCHEMAS = {
    "steady_train": READINGS_SCHEMA,
    "steady_test": READINGS_SCHEMA,
    "varied_train": READINGS_SCHEMA,
    "varied_test": READINGS_SCHEMA,
    "unit_truth": "unit_nr BIGINT, rul_last BIGINT",
    "steady_lines": LINES_SCHEMA,
    "varied_lines": LINES_SCHEMA,
    "rul_texts": "delivery_id BIGINT, content STRING",
    "live_readings": MESSAGES_SCHEMA,
    "forest_nodes": NODES_SCHEMA,
    "study_models": (
        "model_id BIGINT, study_id BIGINT, family STRING, max_depth INT, max_features STRING"
    ),
    "prediction_log": (
        "model_id BIGINT, split STRING, fold INT, unit_nr BIGINT, cycle BIGINT, "
        "label BIGINT, prediction DOUBLE"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table as stored, including duplicates."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def load_readings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a trajectory table deduplicated by unit and cycle, as the operators expect."""
    return load_table(spark, data_dir, name).dropDuplicates(["unit_nr", "cycle"])


def load_fleet(
    spark: SparkSession, data_dir: str, fleet: str
) -> tuple[DataFrame, DataFrame]:
    """Load a fleet's train and test rows, including duplicates, and the test ground truth."""
    train = load_table(spark, data_dir, f"{fleet}_train")
    test = load_table(spark, data_dir, f"{fleet}_test")
    return union_splits(train, test), load_table(spark, data_dir, "unit_truth")


def load_lines(spark: SparkSession, data_dir: str, fleet: str) -> DataFrame:
    """Load the raw lines of the ``steady`` or ``varied`` fleet's delivered trajectory files."""
    lines = load_table(spark, data_dir, f"{fleet}_lines")
    return repartition_small_scan(lines, "delivery_id", "split", "line_nr")


def load_deliveries(spark: SparkSession, data_dir: str, fleet: str) -> Deliveries:
    """Load the delivered files of the ``steady`` or ``varied`` fleet from their Parquet tables."""
    truth = parse_truth_texts(load_table(spark, data_dir, "rul_texts"))
    return Deliveries(load_lines(spark, data_dir, fleet), truth)


def load_latest_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nodes of the highest ``forest_id``. Its features are all sensors, in order."""
    nodes = load_table(spark, data_dir, "forest_nodes")
    latest_id = nodes.agg(F.max("forest_id")).first()[0]
    return nodes.filter(F.col("forest_id") == latest_id).withColumnRenamed(
        "sensor_nr", "feature_nr"
    )
