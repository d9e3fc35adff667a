"""Ingestion jobs: load and audit delivered files, and incrementally update stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.jobs import sql
from fleetlife.operators import audits
from fleetlife.operators.labels import label_splits
from fleetlife.operators.rolling import filter_affected_blocks
from fleetlife.plans.stores import LineStore, ReadingStore, RollingMeanStore
from fleetlife.schema import MEASURES, get_reading_keys, sensor_names
from fleetlife.sources import text
from fleetlife.sources.tables import load_deliveries, load_table
from fleetlife.storage import resolve_output_dir, write_table

_ALL_LINES_SQL = sql.split_lines(
    "(FROM steady_lines UNION ALL BY NAME FROM varied_lines)"
)


def _load_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    steady_df = load_table(spark, data_dir, "steady_lines")
    return steady_df.unionByName(load_table(spark, data_dir, "varied_lines"))


def read_trajectories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the varied fleet's text lines into a typed table, quarantining malformed lines.

    The job is idempotent: rerunning it with the same ``output`` writes no new data.
    """
    store = LineStore(spark, resolve_output_dir(spark, output, "trajectories"))
    store.load(load_deliveries(spark, data_dir, "varied").lines)
    return store.readings.read()


READ_TRAJECTORIES_SQL = f"SELECT * FROM {sql.parse_readings('varied_lines')}"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-blank lines that fail to parse as readings, for reporting to the data provider."""
    return text.rejected_lines(_load_all_lines(spark, data_dir))


REJECTED_LINES_SQL = f"""
    SELECT delivery_id, split, line_nr, line FROM {_ALL_LINES_SQL}
    WHERE len(fields) > 0 AND NOT is_reading
"""


def read_rul_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ground-truth RUL files into a keyed table, using line position as the unit number."""
    return text.parse_truth_texts(load_table(spark, data_dir, "rul_texts"))


READ_RUL_TRUTH_SQL = r"""
    SELECT delivery_id, unit_nr,
        CASE WHEN regexp_full_match(line, '[0-9]{1,18}') THEN line::BIGINT END AS rul_last
    FROM (
        SELECT delivery_id, generate_subscripts(lines, 1) AS unit_nr,
            trim(unnest(lines), E' \t\r') AS line
        FROM (SELECT *, regexp_extract_all(content, '[^ \t\r\n][^\n]*') AS lines FROM rul_texts))
"""


def label_delivered_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and label the steady fleet's delivered files and write them partitioned by split."""
    deliveries = load_deliveries(spark, data_dir, "steady")
    labelled_df = label_splits(
        text.parse_trajectories(deliveries.lines), deliveries.truth
    )
    return write_table(
        labelled_df.select(*get_reading_keys(labelled_df), "rul", "label", *MEASURES),
        resolve_output_dir(spark, output, "labelled"),
        partition_by=["split"],
    )


LABEL_DELIVERED_FILES_SQL = f"""
    SELECT delivery_id, split, unit_nr, cycle,
        max(cycle) OVER (PARTITION BY delivery_id, split, unit_nr) - cycle
            + CASE WHEN split = 'train' THEN 0 ELSE rul_last END AS rul,
        {sql.LABEL} AS label, {sql.format_columns("{c}", MEASURES)}
    FROM {sql.parse_readings("steady_lines")} LEFT JOIN ({READ_RUL_TRUTH_SQL}) USING (delivery_id, unit_nr)
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivery for malformed lines, duplicates and ground-truth/test-unit mismatches."""
    rul_texts_df = load_table(spark, data_dir, "rul_texts")
    return audits.delivery_audit(
        _load_all_lines(spark, data_dir),
        text.parse_truth_texts(rul_texts_df),
        rul_texts_df,
    )


DELIVERY_AUDIT_SQL = f"""
    WITH lines AS {_ALL_LINES_SQL},
    files AS (
        SELECT delivery_id, count(*) AS n_lines,
            count(*) FILTER (len(fields) = 0) AS blank,
            count(*) FILTER (len(fields) > 0 AND NOT is_reading) AS rejected,
            count(cycle) - count(DISTINCT (split, unit_nr, cycle)) FILTER (is_reading) AS replaced,
            count(DISTINCT unit_nr) FILTER (split = 'train') AS trained,
            list(DISTINCT unit_nr) FILTER (split = 'test' AND is_reading) AS tested
        FROM lines GROUP BY delivery_id),
    truth AS (
        SELECT delivery_id, count(*) AS n_truth, list(unit_nr) FILTER (rul_last >= 0) AS known
        FROM ({READ_RUL_TRUTH_SQL}) GROUP BY delivery_id)
    SELECT delivery_id, coalesce(n_lines, 0) AS n_lines, coalesce(blank, 0) AS blank_lines,
        coalesce(rejected, 0) AS rejected_lines, coalesce(replaced, 0) AS replaced_lines,
        coalesce(trained, 0) AS train_units, coalesce(len(tested), 0) AS test_units,
        coalesce(n_truth, 0) AS truth_lines,
        test_units - coalesce(len(list_intersect(tested, known)), 0) AS unlabelled_units,
        list_sort(coalesce(tested, [])) = range(1, truth_lines + 1) AS aligned
    FROM files FULL JOIN rul_texts USING (delivery_id) LEFT JOIN truth USING (delivery_id)
"""


def trajectory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, cycle gaps and incomplete readings per varied-fleet training unit."""
    return audits.trajectory_audit(load_table(spark, data_dir, "varied_train"))


TRAJECTORY_AUDIT_SQL = f"""
    SELECT unit_nr, sum(copies)::BIGINT AS n_rows, count(*) AS n_readings,
        min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) FILTER (gap > 0) AS n_gaps,
        coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (incomplete) AS incomplete_readings
    FROM (
        SELECT unit_nr, cycle, count(*) AS copies,
            bool_or({" OR ".join(f"{name} IS NULL" for name in MEASURES)}) AS incomplete,
            cycle - lag(cycle) OVER (PARTITION BY unit_nr ORDER BY cycle) - 1 AS gap
        FROM varied_train GROUP BY unit_nr, cycle)
    GROUP BY unit_nr
"""


def merge_live_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected live readings into the stored trajectories of in-service units.

    The job is idempotent for a given ``output``, even after an interrupted run.
    """
    store = ReadingStore(spark, resolve_output_dir(spark, output, "merged"))
    store.load(load_table(spark, data_dir, "varied_test"))
    store.merge(load_table(spark, data_dir, "live_readings"))
    return store.readings.read().select(
        "unit_nr", "cycle", "origin", "message_id", *MEASURES
    )


MERGE_LIVE_READINGS_SQL = f"""
    SELECT unit_nr, cycle,
        CASE WHEN message_id IS NULL THEN 'kept' WHEN s.cycle IS NULL THEN 'inserted'
            ELSE 'replaced' END AS origin,
        message_id, {sql.format_columns("if(message_id IS NULL, s.{c}, m.{c}) AS {c}", MEASURES)}
    FROM {sql.distinct("varied_test")} s FULL JOIN {sql.LATEST_MESSAGES} m USING (unit_nr, cycle)
"""


def refresh_rolling_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store in-service units' rolling means, then update and return those affected by live data.

    Subsequent runs with the same ``output`` write only the means that have changed.
    """
    output_dir = resolve_output_dir(spark, output, "rolling")
    sensors = sensor_names(4, 11)
    store = ReadingStore(spark, output_dir, sensors)
    feature_store = RollingMeanStore(spark, output_dir, sensors)
    if not store.readings.is_loaded():
        store.load(load_table(spark, data_dir, "varied_test"))
    feature_store.load(store.readings.read())
    store.merge(load_table(spark, data_dir, "live_readings"))
    # Read changes from the store rather than the feed to include rows merged by an interrupted run.
    changed_df = store.readings.versions().filter(F.col("message_id").isNotNull())
    affected_df = store.readings.read_part(
        lambda df: filter_affected_blocks(df, changed_df)
    )
    refreshed_df = feature_store.refresh(affected_df, changed_df)
    is_new = (F.col("origin") == "inserted").alias("is_new")
    return refreshed_df.select("unit_nr", "cycle", is_new, "roll_4", "roll_11")


REFRESH_ROLLING_FEATURES_SQL = f"""
    SELECT unit_nr, cycle, origin = 'inserted' AS is_new,
        avg(sns_4) OVER w AS roll_4, avg(sns_11) OVER w AS roll_11
    FROM ({MERGE_LIVE_READINGS_SQL})
    WINDOW w AS (PARTITION BY unit_nr ORDER BY cycle ROWS 4 PRECEDING)
    QUALIFY count(message_id) OVER w > 0
"""
