"""Helpers for loading corpus Parquet tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlife.parallel import repartition_small_scan
from fleetlife.sources.tables import get_table_path


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the raw ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, repartitioning small inputs so that all cores are used."""
    return repartition_small_scan(load_table(spark, data_dir, "documents"), "doc_id")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(tokenizer_dir, name)
