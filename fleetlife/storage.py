"""Persist intermediate and final results to shared storage, so they survive executor loss.

These helpers never overwrite or delete: writing to an existing path raises an error.
"""

import logging
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetlife-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/fleetlife/{name}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a new scratch path."""
    output_dir = output or make_scratch_path(spark, name)
    logger.info("storing %s in %s", name, output_dir)
    return output_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, freezing its rows and truncating lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns) if partition_by else stored


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Use this instead of ``materialize`` in loops: the optimizer sees the actual size rather than an
    estimate that compounds with each iteration.
    """
    return write_table(df, make_scratch_path(df.sparkSession, "scratch"))


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last match of a glob ``pattern`` on a Hadoop file system."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[-1].getPath().toString() if matches else None


def get_stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the total size of a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
