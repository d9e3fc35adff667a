"""Tests for the batching, join and connected components helpers."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlife.llm import batches, components, joins
from tests.compare import rows
from tests.llm import corpora


def test_batch_by_size_respects_limits_and_isolates_oversized_items():
    actual = batches.batch_by_size(
        [4, 4, 4, 30, 1, 1, 1, 1], lambda size: size, 10, max_items=3
    )
    assert list(actual) == [[4, 4], [4], [30], [1, 1, 1], [1]]


def test_batched_udf_limits_bytes_per_batch(spark, monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 100)
    batch_size_udf = batches.make_batched_udf(
        lambda: lambda texts: pa.repeat(len(texts), len(texts)), "BIGINT"
    )
    docs = corpora.documents(spark, ["x" * 40] * 4 + ["x" * 500] + ["x"] * 3).coalesce(
        1
    )
    batch_sizes_df = docs.withColumn("n", batch_size_udf(batches.sanitized_text()))
    assert corpora.column(batch_sizes_df, "n") == [2, 2, 2, 2, 1, 3, 3, 3]


def test_sanitized_text_replaces_invalid_utf8(spark):
    # Synthetic text containing a byte that is not valid UTF-8.
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    assert malformed_df.select(batches.sanitized_text()).first()[0] == "a�b"


@pytest.mark.parametrize("limit", [0, 10])
def test_drop_documents_preserves_columns_and_null_id_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    docs = corpora.documents(spark, list("abbc"), doc_id=[None, 1, 1, 2]).select(
        "text", "doc_id"
    )
    assert rows(joins.drop_documents(docs, docs.filter("text = 'b'"))) == [
        ("a", None),
        ("c", 2),
    ]


@pytest.mark.parametrize("task_links", [10_000, 60])
def test_connected_components_of_chain_star_and_pairs(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", task_links)
    ids = random.Random(1).sample(range(-500, 500), 300)
    chain = list(zip(ids[:149], ids[1:150], strict=True))
    star = [(node, ids[150]) for node in ids[151:280]]
    edges = chain + star + list(zip(ids[280:290], ids[290:], strict=True))
    edges_df = spark.createDataFrame(
        [*edges, *star, (777, 777)], "id BIGINT, other BIGINT"
    )
    expected = sorted(
        zip(ids, corpora.find_connected_components(ids, edges), strict=True)
    )
    assert rows(components.connected_components(edges_df)) == expected
