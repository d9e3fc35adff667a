"""Streaming backfill jobs. Each replays a stored table in micro-batches and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.jobs import sql
from fleetlife.jobs.normalisation import regime_stats_sql
from fleetlife.operators.labels import label_rul
from fleetlife.operators.regimes import RegimeNormalizer
from fleetlife.plans import presets
from fleetlife.plans.features import build_regime_smoothing_pipeline
from fleetlife.schema import MEASURES, sensor_names
from fleetlife.sources.tables import TABLE_SCHEMAS, load_readings, get_table_path
from fleetlife.storage import resolve_output_dir
from fleetlife.streaming import aggregates, readings
from fleetlife.streaming.runner import replay_table

_MONITORED_SENSORS = sensor_names(4, 11)


def _get_stream_and_output_dir(
    spark: SparkSession, data_dir: str, table: str, output: str | None
) -> tuple[DataFrame, str]:
    """Return ``table`` as a stream and the output directory. Reusing ``output`` resumes the job."""
    output_dir = resolve_output_dir(spark, output, "live")
    path = get_table_path(data_dir, table)
    return (
        replay_table(spark, path, TABLE_SCHEMAS[table], f"{output_dir}/replay"),
        output_dir,
    )


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream trajectory lines into a typed table, quarantining malformed lines."""
    lines, output_dir = _get_stream_and_output_dir(
        spark, data_dir, "steady_lines", output
    )
    return readings.ingest_lines(lines, output_dir).catch_up()


STREAM_INGEST_LINES_SQL = f"SELECT * FROM {sql.parse_readings('steady_lines')}"


def stream_last_observation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest non-null setting and sensor values for each in-service unit."""
    messages, output_dir = _get_stream_and_output_dir(
        spark, data_dir, "live_readings", output
    )
    return aggregates.track_latest_values(messages, output_dir, MEASURES).catch_up()


_LATEST_VALUE_SQL = (
    "last({c} ORDER BY cycle, received_at, message_id) FILTER ({c} IS NOT NULL)"
)
STREAM_LAST_OBSERVATION_SQL = f"""
    SELECT unit_nr, max(cycle) AS last_cycle, {sql.format_columns(_LATEST_VALUE_SQL + " AS {c}", MEASURES)}
    FROM live_readings WHERE unit_nr IS NOT NULL AND cycle IS NOT NULL GROUP BY unit_nr
"""


def stream_rolling_mean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain five-reading rolling means, updating them for late and corrected readings."""
    messages, output_dir = _get_stream_and_output_dir(
        spark, data_dir, "live_readings", output
    )
    means_df = readings.rolling_means(
        messages, output_dir, _MONITORED_SENSORS
    ).catch_up()
    return means_df.withColumn("n_window", F.col("n_window").cast("int"))


STREAM_ROLLING_MEAN_SQL = f"""
    SELECT unit_nr, cycle, n_window::INT AS n_window, roll_4, roll_11
    FROM {sql.smoothed(sql.LATEST_MESSAGES, _MONITORED_SENSORS)}
"""


def stream_regime_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running sensor means and standard deviations for each regime in the stream."""
    messages, output_dir = _get_stream_and_output_dir(
        spark, data_dir, "live_readings", output
    )
    return aggregates.track_regime_stats(
        messages, output_dir, presets.REGIME_SENSORS
    ).catch_up()


STREAM_REGIME_STATS_SQL = regime_stats_sql("live_readings")


def stream_regime_zscore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalise incoming messages with training statistics, quarantining unseen regimes."""
    train_df = load_readings(spark, data_dir, "varied_train")
    normalizer = RegimeNormalizer(presets.REGIME_SENSORS).fit(train_df)
    messages, output_dir = _get_stream_and_output_dir(
        spark, data_dir, "live_readings", output
    )
    return readings.track_regime_zscores(messages, output_dir, normalizer).catch_up()


STREAM_REGIME_ZSCORE_SQL = f"""
    SELECT message_id, unit_nr, cycle, {sql.format_columns("{z}", presets.REGIME_SENSORS)}
    FROM {sql.with_regime_zscores(sql.distinct("live_readings"), presets.REGIME_SENSORS)}
"""


def stream_rul_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest linear-model RUL prediction for each unit in the stream."""
    train_df = load_readings(spark, data_dir, "varied_train")
    feature_pipeline = build_regime_smoothing_pipeline().fit(train_df)
    model = presets.REGIME_MODELS["linear"].fit(
        feature_pipeline.transform(label_rul(train_df))
    )
    normalizer, smoother = feature_pipeline.stages
    messages, output_dir = _get_stream_and_output_dir(
        spark, data_dir, "live_readings", output
    )
    return readings.track_rul_estimates(
        messages, output_dir, normalizer, smoother, model
    ).catch_up()


def stream_daily_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor daily drift in the stream's regimes and sensor values against the training data."""
    train_df = load_readings(spark, data_dir, "varied_train")
    normalizer = RegimeNormalizer(_MONITORED_SENSORS).fit(train_df)
    messages, output_dir = _get_stream_and_output_dir(
        spark, data_dir, "live_readings", output
    )
    return aggregates.track_daily_drift(messages, output_dir, normalizer).catch_up()


STREAM_DAILY_DRIFT_SQL = f"""
    SELECT recorded_at::DATE AS recorded_on, count(*) AS n_messages,
        count(*) - count(seen) AS unseen_messages, avg(z_4) AS mean_z_4, avg(z_11) AS mean_z_11
    FROM {sql.with_regime_zscores(sql.distinct("live_readings"), _MONITORED_SENSORS, how="LEFT")}
    WHERE recorded_at IS NOT NULL GROUP BY recorded_on
"""
