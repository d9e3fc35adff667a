"""Message feed history, stored so that each batch reads back only the rows it needs."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.operators.frames import get_latest_per_key, union_all
from fleetlife.operators.joins import lookup_join
from fleetlife.plans.stores import MESSAGE_ORDER
from fleetlife.schema import READING_KEY
from fleetlife.sources.keyed_table import KeyedTable
from fleetlife.storage import find_last_path, materialize


class FeedHistory:
    """Store the latest message per reading, and snapshot each unit's *tail* after every batch.

    A tail is a unit's last ``context`` readings. In-order messages need only the latest snapshot.
    A late or corrected message needs the latest tail that ends before it, found by exponential
    search, plus all batches since. The number of rows read therefore depends on how late a message
    is and on the number of units, but not on how long the feed has run.
    """

    def __init__(self, spark: SparkSession, folder: str, context: int):
        self.spark = spark
        self.folder = folder
        self.context = context
        self.readings = KeyedTable(
            spark,
            f"{folder}/readings",
            READING_KEY,
            MESSAGE_ORDER,
            ("batch_nr", *READING_KEY),
        )

    def add(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its units' current readings around and after the changes.

        Batches are numbered from 0, and the last one may be retried. A unit's result starts at
        least ``context`` readings before its ``first_change``, unless it is the full history
        (``is_whole``). ``is_late`` is true if that change is at or before its last stored cycle.
        """
        latest_df = get_latest_per_key(messages, READING_KEY, MESSAGE_ORDER)
        batch_df = materialize(
            latest_df.withColumn("batch_nr", F.lit(batch_id).cast("bigint"))
        )
        self.readings.upsert_unique(batch_df)
        self._store_tails(batch_df, batch_id)

        snapshot_ids, delta_df = [batch_id - 1], batch_df
        starts_df = self._starts(batch_df, snapshot_ids)
        if not starts_df.filter("steps_back > 0").isEmpty():
            snapshot_ids = [
                batch_id - 2**power for power in range(batch_id.bit_length())
            ] + [-1]
            starts_df = self._starts(batch_df, snapshot_ids)
            snapshot_ids = snapshot_ids[
                : starts_df.agg(F.max("steps_back")).first()[0] + 1
            ]
            delta_df = self.readings.versions().filter(
                F.col("batch_nr") > snapshot_ids[-1]
            )

        candidates_df = self._tails(batch_df, snapshot_ids).unionByName(
            delta_df, allowMissingColumns=True
        )
        is_full_history = F.col("floor").isNull()
        steps_back = F.col("steps_back")
        is_after_snapshot = (F.col("batch_nr") > F.lit(snapshot_ids)[steps_back]) & (
            is_full_history | (F.col("cycle") >= F.col("floor"))
        )
        required_df = (
            lookup_join(candidates_df, starts_df, ["unit_nr"])
            .filter(F.coalesce(F.col("step") == steps_back, is_after_snapshot))
            .withColumns({"is_whole": is_full_history, "is_late": steps_back > 0})
            .select(*latest_df.columns, "first_change", "is_whole", "is_late")
        )
        return get_latest_per_key(required_df, READING_KEY, MESSAGE_ORDER)

    def of_units(self, units: DataFrame) -> DataFrame:
        """Return all current readings of ``units``, which must already be stored."""
        return self.readings.read_part(
            lambda df: lookup_join(df, units, ["unit_nr"], "semi")
        )

    def _starts(self, batch_df: DataFrame, snapshot_ids: Sequence[int]) -> DataFrame:
        """Find each unit's latest tail that ends before its first changed cycle.

        ``steps_back`` is that tail's index in ``snapshot_ids``. ``floor`` is its first cycle, or
        null if it has fewer than ``context`` readings, in which case no reading precedes it.
        """
        first_changes_df = batch_df.groupBy("unit_nr").agg(
            F.min("cycle").alias("first_change")
        )
        lower_bound = F.when(F.count("*") >= self.context, F.min("cycle")).alias(
            "floor"
        )
        grouped_tails = self._tails(batch_df, snapshot_ids).groupBy("unit_nr", "step")
        is_usable = F.col("end") < F.col("first_change")
        return materialize(
            first_changes_df.join(
                grouped_tails.agg(F.max("cycle").alias("end"), lower_bound),
                "unit_nr",
                "left",
            )
            .groupBy("unit_nr", "first_change")
            .agg(
                F.count_if(~is_usable).alias("steps_back"),
                F.min_by("floor", F.when(is_usable, F.col("step"))).alias("floor"),
            )
        )

    def _store_tails(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            self._tails(batch_df, [batch_id - 1]).drop("step").unionByName(batch_df)
        )
        # Spark applies the rank limit within each task before the shuffle, so a hot key adds no cost.
        cycle_rank = F.dense_rank().over(
            Window.partitionBy("unit_nr").orderBy(F.desc("cycle"))
        )
        recent_df = candidates_df.withColumn("place", cycle_rank).filter(
            F.col("place") <= self.context
        )
        tails_df = get_latest_per_key(
            recent_df.drop("place"), READING_KEY, MESSAGE_ORDER
        )
        tails_df.write.parquet(f"{self.folder}/tails/{batch_id}/{uuid.uuid4().hex}")

    def _tails(self, template_df: DataFrame, snapshot_ids: Sequence[int]) -> DataFrame:
        """Read the tail snapshot of each batch in ``snapshot_ids``, adding its index as ``step``."""

        def read_snapshot(batch_id: int) -> DataFrame:
            if batch_id < 0:
                return template_df.limit(0)
            success_path = find_last_path(
                self.spark, f"{self.folder}/tails/{batch_id}/*/_SUCCESS"
            )
            if success_path is None:
                raise FileNotFoundError(
                    f"{self.folder} has no tails for batch {batch_id}"
                )
            return self.spark.read.schema(template_df.schema).parquet(
                success_path.removesuffix("/_SUCCESS")
            )

        return union_all(
            read_snapshot(batch_id).withColumn("step", F.lit(i))
            for i, batch_id in enumerate(snapshot_ids)
        )
