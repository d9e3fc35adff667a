"""Tests that SimHash deduplication matches brute-force pairwise fingerprint comparison."""

import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fleetlife.llm import jobs, simhash, vantage_tree
from fleetlife.llm.components import connected_components
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    find_connected_components,
    documents,
    make_random_text,
)


def reference_fingerprint(text, shingle_size=3):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]), seed=42)
        for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def brute_force_close_pairs(points, radius=3):
    points = np.array(points, np.uint64)
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    return set(map(tuple, np.argwhere(is_close).tolist()))


def flip_random_bits(values, n_flips, rng):
    masks = np.uint64(1) << rng.integers(
        64, size=(n_flips, len(values)), dtype=np.uint64
    )
    return values ^ np.bitwise_xor.reduce(masks)


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints, chains of neighbours one to four bits apart, and a dense cluster."""
    rng = np.random.default_rng(5)
    layers = [rng.integers(2**64, size=700, dtype=np.uint64)]
    for n_flips in (3, 1, 4, 3):
        layers.append(flip_random_bits(layers[-1], n_flips, rng))
    return np.unique(
        np.concatenate([*layers, flip_random_bits(layers[0][:1].repeat(1000), 3, rng)])
    )


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_are_independent_of_chunking(monkeypatch, length):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 4)
    for text in [
        *EDGE_CASE_TEXTS[1:],
        make_random_text(0),
        "a" + " " * 30 + "b",
        "la la la la",
    ]:
        assert simhash.fingerprint(text.encode(), length) == reference_fingerprint(
            text, length
        )


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_vantage_tree_pairs_match_brute_force(points, radius):
    pair_batches = (
        batch
        for half in (0, 1)
        for batch in vantage_tree.find_close_pairs(points, half, radius)
    )
    actual = {
        tuple(pair) for batch in pair_batches for pair in np.transpose(batch).tolist()
    }
    assert actual == brute_force_close_pairs(points, radius)


def test_sharding_preserves_connected_components(spark, points):
    table = pa.table(
        {"id": np.arange(len(points)), "fingerprint": points.view(np.int64)}
    )
    links_df = simhash.link_fingerprints(
        spark.createDataFrame(table), max_distance=3, shard_size=500
    )
    pairs = brute_force_close_pairs(points)
    linked_ids = sorted({node for pair in pairs for node in pair})
    expected = list(
        zip(linked_ids, find_connected_components(linked_ids, pairs), strict=True)
    )
    assert rows(connected_components(links_df)) == expected


def test_near_duplicate_cluster_is_split_across_shards():
    """Only a cluster within the radius of its centre stays unsplit, and its size is bounded."""
    rng = np.random.default_rng(6)
    random_points = rng.integers(2**64, size=6000, dtype=np.uint64)
    points = np.unique(
        np.concatenate(
            [random_points, flip_random_bits(random_points[:1].repeat(3000), 6, rng)]
        )
    )
    tree = vantage_tree.ShardTree.fit(points[::3], half=0, radius=3, shard_share=0.1)
    assert max(len(members) for _, members in tree.route(points)) < 0.15 * len(points)


def test_replication_stays_low_with_many_shards():
    sample, held_out = np.random.default_rng(7).integers(
        2**64, size=(2, 64_000), dtype=np.uint64
    )
    tree = vantage_tree.ShardTree.fit(sample, half=1, radius=3, shard_share=1 / 1000)
    shard_sizes = [len(members) for _, members in tree.route(held_out)]
    assert sum(shard_sizes) < 6 * len(held_out) and max(shard_sizes) < 2 / 1000 * len(
        held_out
    )


def expected_groups(texts):
    fingerprints = [reference_fingerprint(text) for text in texts]
    return fingerprints, find_connected_components(
        range(len(texts)), brute_force_close_pairs(fingerprints)
    )


def test_group_by_simhash_handles_edge_case_long_and_heavily_duplicated_texts(spark):
    long_text = make_random_text(1, 45_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"Changed {long_text}",
        *[make_random_text(2)] * 30,
        make_random_text(3),
    ]
    docs = documents(spark, texts, fingerprint=texts, id=texts, component_id=texts)
    actual = rows(simhash.group_by_simhash(docs.union(docs.limit(5))))
    assert (
        [f % 2**64 for _, f, _ in actual],
        [c for _, _, c in actual],
    ) == expected_groups(texts)
    assert actual[len(EDGE_CASE_TEXTS) + 1][2] == len(EDGE_CASE_TEXTS)


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    docs = documents(
        spark, ["a b c", "A  b c", "other", "a b c"], doc_id=[7, -2, 9, None]
    )
    assert column(simhash.drop_near_duplicates(docs), "doc_id") == [-2, 9, None]
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_near_dedup_job_on_sample_data(spark, sample_dir, sample_documents):
    fingerprints, groups = expected_groups(sample_documents.text.tolist())
    ids = sample_documents.index
    expected = list(
        zip(ids, map("{:016x}".format, fingerprints), ids[groups], strict=True)
    )
    result_df = jobs.simhash_near_dedup(spark, sample_dir)
    assert rows(result_df, "doc_id", "fingerprint", "component_id") == expected


def test_drop_near_duplicates_keeps_one_row_per_duplicate_id(spark):
    texts = [
        "stored twice",
        "stored twice",
        "Stored twice",
        "b",
        "a",
        None,
        None,
        "once",
        "once",
    ]
    docs = documents(
        spark, texts, doc_id=[1, 1, 2, 3, 3, 4, 4, 5, None], row=texts, n_rows=texts
    )
    deduplicated_df = simhash.drop_near_duplicates(
        docs.select("row", "text", "doc_id", "n_rows")
    )
    assert deduplicated_df.columns == ["row", "text", "doc_id", "n_rows"]
    assert column(deduplicated_df, "n_rows") == [
        "stored twice",
        "a",
        None,
        "once",
        "once",
    ]
