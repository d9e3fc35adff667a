"""Tests that shard assignment is complete, balanced and locality-preserving."""

import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fleetlife.llm import jobs
from fleetlife.llm.sharding import assign_shards, write_shards
from tests.compare import rows


@pytest.fixture(scope="module")
def metadata():
    """Return skewed metadata: a third of the rows share one key and source, the rest are paired by key."""
    rng = np.random.default_rng(3)
    ids = np.arange(12_000)
    is_duplicate = ids % 3 == 0
    return pd.DataFrame(
        {
            "doc_id": ids,
            "size": np.where(is_duplicate, 100, rng.integers(1, 200, len(ids))),
            "source": np.where(
                is_duplicate, "hot", rng.choice(list("abcdef"), len(ids))
            ),
            "age": np.where(is_duplicate, 0.5, ids // 3 / 4000),
            "key": np.where(is_duplicate, -1, ids // 3),
        }
    )


def assert_slots_are_contiguous(assignments):
    sorted_assignments = assignments.sort_values("doc_id")
    assert (
        sorted_assignments.slot.tolist()
        == sorted_assignments.groupby("shard").cumcount().tolist()
    )


def test_shards_are_balanced_despite_hot_key(spark, metadata, many_partitions):
    docs = spark.createDataFrame(pa.table(metadata))
    assignments_df = assign_shards(
        docs, "size", ["source", "age"], shards=7, together="key"
    )
    assignments = assignments_df.toPandas().merge(metadata, validate="1:1")
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert len(assignments) == len(metadata) and shard_sizes.index.tolist() == list(
        range(7)
    )
    assert shard_sizes.tolist() == pytest.approx([shard_sizes.mean()] * 7, 0.01)
    assert assignments[assignments.key >= 0].groupby("key").shard.nunique().max() == 1
    assert_slots_are_contiguous(assignments)


def test_splits_alternate_along_widest_dimension(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id", "id div 8 AS x", "id % 8 AS y", "5 AS size"
    )
    assignments_df = assign_shards(grid_df, "size", ["size", "x", "y"], target_bytes=80)
    quadrants = [(i, 2 * (i // 8 > 3) + (i % 8 > 3)) for i in range(64)]
    assert rows(assignments_df, "doc_id", "shard") == quadrants


def test_edge_case_rows_are_assigned_once_and_written_in_order(spark, tmp_path):
    edge_case_rows = [
        (1, None, None),
        (2, -5, np.nan),
        (3, 0, np.inf),
        (4, 9, 1e308),
        (5, 9, -1e308),
    ]
    docs = spark.createDataFrame(
        edge_case_rows, "doc_id BIGINT, size INT, shard DOUBLE"
    )
    null_id_df = spark.createDataFrame([(None, 1, 1.0)], docs.schema)
    assignments_df = assign_shards(
        docs.union(docs).union(null_id_df), "size", ["shard"], shards=8
    )
    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written = pd.read_parquet(tmp_path / "shards").astype({"shard": int})
    assert (
        sorted(written.doc_id) == [1, 2, 3, 4, 5] and written.shard.between(0, 7).all()
    )
    assert written[written["size"] == 9].shard.is_unique
    assert written.slot.tolist() == written.groupby("shard").cumcount().tolist()


def test_assign_shards_handles_empty_table_and_rejects_invalid_arguments(spark):
    empty_df = spark.createDataFrame([], "doc_id BIGINT, size INT")
    assert (
        assign_shards(empty_df, "size", ["size"], shards=3, together="size").collect()
        == []
    )
    for kwargs in ({}, {"shards": 0}, {"shards": 2, "target_bytes": 9}):
        with pytest.raises(ValueError, match="either"):
            assign_shards(empty_df, "size", ["size"], **kwargs)


def test_shard_plan_job_on_sample_data(spark, sample_dir, sample_documents, capsys):
    assignments_df = jobs.shard_plan(spark, sample_dir)
    assignments_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assignments = assignments_df.toPandas().sort_values("doc_id")
    encoded = sample_documents.text.str.encode("utf-8")
    assert assignments["size"].tolist() == (encoded.map(len) + 16).tolist()
    assert assignments.text_crc32.tolist() == encoded.map(zlib.crc32).tolist()
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()
    assert_slots_are_contiguous(assignments)
