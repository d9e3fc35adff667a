"""Tables that are loaded once and then updated incrementally by batch or streaming jobs.

Every method is idempotent: retrying it after a failure yields the same current rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators.frames import all_not_null, get_latest_per_key
from fleetlife.operators.rolling import (
    recompute_affected_means,
    add_rolling_means_with_count,
)
from fleetlife.schema import (
    MEASURES,
    READING_KEY,
    STANDARD_LAYOUT,
    Layout,
    derived_names,
)
from fleetlife.sources.keyed_table import KeyedTable
from fleetlife.sources.text import apply_layout, rejected_lines
from fleetlife.storage import materialize

# Ordering columns that determine the latest message for a reading; the highest takes precedence.
MESSAGE_ORDER = ("received_at", "message_id")


def has_reading_key() -> Column:
    """Return whether a message has a non-null unit and cycle."""
    return all_not_null(READING_KEY)


class LineStore:
    """Typed ``readings`` parsed from trajectory lines, and a ``quarantine`` for rejected lines."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = STANDARD_LAYOUT
    ):
        file_key = ("delivery_id", "split")
        self.layout = layout
        self.readings = KeyedTable(
            spark, f"{folder}/readings", (*file_key, *READING_KEY), ["line_nr"]
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", (*file_key, "line_nr")
        )

    def load(self, lines: DataFrame) -> None:
        """Load complete files, skipping lines that an earlier run already stored."""
        self.readings.upsert_unseen(apply_layout(lines, self.layout))
        self.quarantine.upsert_unseen(rejected_lines(lines))

    def append(self, lines: DataFrame) -> None:
        """Append new lines without reading the existing data."""
        self.readings.upsert(apply_layout(lines, self.layout))
        self.quarantine.upsert(rejected_lines(lines))


class ReadingStore:
    """Trajectories of in-service units, with updates and inserts applied from a message feed.

    ``origin`` records how a reading relates to the initial load: kept, replaced or inserted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, measures: Sequence[str] = MEASURES
    ):
        self.measures = measures
        self.readings = KeyedTable(
            spark, f"{folder}/readings", READING_KEY, MESSAGE_ORDER
        )
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["message_id"])

    def load(self, initial_readings: DataFrame) -> None:
        """Write the initial readings, which any message supersedes. Call this before ``merge``."""
        self.readings.upsert_unseen(
            initial_readings.select(
                *READING_KEY,
                F.lit(None).cast("timestamp_ntz").alias("received_at"),
                F.lit(None).cast("bigint").alias("message_id"),
                *self.measures,
                F.lit("kept").alias("origin"),
            )
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert each reading's latest message, and quarantine messages without unit or cycle."""
        keys = list(READING_KEY)
        valid_messages = messages.filter(has_reading_key()).select(
            *keys, *MESSAGE_ORDER, *self.measures
        )
        incoming_keys = valid_messages.select(*keys).distinct()
        current = self.readings.read_part(
            lambda df: df.drop(*self.measures).join(incoming_keys, keys, "semi")
        )
        version = F.struct(*MESSAGE_ORDER)
        stored_version = F.col("stored_version")
        in_initial_load = F.col("origin").isin("kept", "replaced")
        self.readings.upsert_unique(
            get_latest_per_key(valid_messages, keys, MESSAGE_ORDER)
            .join(
                current.select(*keys, "origin", version.alias("stored_version")),
                keys,
                "left",
            )
            .filter(stored_version.isNull() | (version > stored_version))
            .withColumn(
                "origin", F.when(in_initial_load, "replaced").otherwise("inserted")
            )
            .drop("stored_version")
        )
        self.quarantine.upsert_unseen(messages.filter(~has_reading_key()))


class RollingMeanStore:
    """Persisted rolling ``means`` of selected sensors, recomputed only where readings change."""

    def __init__(self, spark: SparkSession, folder: str, sensors: Sequence[str]):
        self.sensors = sensors
        self.means = KeyedTable(
            spark, f"{folder}/rolling_means", READING_KEY, ["revision"]
        )
        self._values = ("n_window", *derived_names("roll", sensors))

    def load(self, readings: DataFrame) -> None:
        """Compute and store the means of all ``readings``, unless the table is already loaded."""
        if not self.means.is_loaded():
            self.store(add_rolling_means_with_count(readings, self.sensors), revision=0)

    def refresh(self, nearby_readings: DataFrame, changed: DataFrame) -> DataFrame:
        """Recompute and return the windows with a ``changed`` reading, upserting any that differ.

        ``nearby_readings`` holds the current readings in the blocks around the changes.
        """
        recomputed = materialize(
            recompute_affected_means(nearby_readings, changed, self.sensors)
        )
        stored = self.means.read_part(
            lambda df: df.join(recomputed, list(READING_KEY), "semi")
        )
        row_struct = F.struct(*READING_KEY, *self._values).alias("content")
        updates = recomputed.select("*", row_struct).join(
            stored.select(row_struct), "content", "anti"
        )
        last_revision = (
            self.means.versions().agg(F.zeroifnull(F.max("revision"))).first()[0]
        )
        self.store(updates, last_revision + 1)
        return recomputed

    def store(self, smoothed: DataFrame, revision: int) -> None:
        """Upsert computed windows, superseding those with a lower ``revision``."""
        means = smoothed.select(*READING_KEY, *self._values)
        self.means.upsert_unique(
            means.withColumn("revision", F.lit(revision).cast("bigint"))
        )
