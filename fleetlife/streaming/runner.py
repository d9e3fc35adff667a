"""Utilities for running streaming jobs and replaying stored data through them."""

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlife.sources.keyed_table import KeyedTable
from fleetlife.storage import find_last_path, get_stored_bytes

REPLAY_BATCHES = 3
MAX_REPLAY_BATCH_BYTES = 64 * 2**30

# Compaction runs before this batch and each time the batch ID doubles, which amortizes the cost of
# rewriting a job's tables over the batches.
FIRST_COMPACTION_THRESHOLD = 64

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_session_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A stream of ``updates`` with callbacks to write each batch to ``tables`` and read the result.

    Progress is checkpointed in ``folder``, alongside the job's tables. On restart Spark retries the
    unfinished batch with the same batch ID, so ``apply_batch`` must be idempotent.
    """

    updates: DataFrame
    folder: str
    apply_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    tables: Sequence[KeyedTable] = ()

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, for example with ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id >= FIRST_COMPACTION_THRESHOLD and batch_id.bit_count() == 1:
                self.compact()
            self.apply_batch(batch_df, batch_id)

        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
        )
        with _use_rocksdb_state_store(self.updates.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def compact(self) -> None:
        """Compact the files of all batches into one generation per table. The job must be stopped."""
        for table in self.tables:
            if table.is_loaded():
                table.compact()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured."""
    with _session_settings_lock:
        is_configured = spark.conf.get(STATE_STORE_SETTING, None) is not None
        if not is_configured:
            spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            if not is_configured:
                spark.conf.unset(STATE_STORE_SETTING)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str,
    staging_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Read a stored Parquet table as a stream to backfill a streaming job.

    Produces about ``num_batches`` batches, or more if needed to keep each within the size limit.
    Batches consist of whole files, so a table with too few files is first repartitioned into
    ``staging_dir``. A resumed job reuses the committed files there.
    """
    source_df = spark.read.schema(schema).parquet(path)
    if len(source_df.inputFiles()) < max(2, num_batches):
        success_glob = f"{staging_dir}/*/_SUCCESS"
        if find_last_path(spark, success_glob) is None:
            repartitioned_df = source_df.repartition(
                num_batches * max(1, source_df.rdd.getNumPartitions())
            )
            repartitioned_df.write.parquet(f"{staging_dir}/{uuid.uuid4().hex}")
        path = find_last_path(spark, success_glob).removesuffix("/_SUCCESS")
        source_df = spark.read.schema(schema).parquet(path)
    num_batches = max(
        num_batches, 1 + get_stored_bytes(spark, path) // MAX_REPLAY_BATCH_BYTES
    )
    return read_parquet_stream(
        spark, path, schema, max(1, len(source_df.inputFiles()) // num_batches)
    )
