"""Tests that embedding deduplication matches brute-force pairwise cosine similarity."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fleetlife.llm import jobs
from fleetlife.llm.binary_codes import Quantiser, l2_normalise_rows
from fleetlife.llm.embedding_dedup import SimilarityConfig, group_by_embedding
from fleetlife.llm.sphere_cells import NO_CORE, Cells, Cores
from tests.compare import rows
from tests.llm.corpora import find_connected_components


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    """Return, for each unit vector, a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalise_rows(
        noise - unit_vectors * np.sum(noise * unit_vectors, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    columns = {
        "vec_id": ids,
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(
        pa.table({**columns, "id": ids, "n_links": ids})
    ).coalesce(3)


def brute_force_cosine_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    groups = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(is_similar, 1)).tolist()
    )
    return [
        (i, is_similar[i].sum() - 1, group, group == i)
        for i, group in enumerate(groups)
    ]


def test_cosine_estimates_are_unbiased_and_match_standard_errors():
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalise_rows(rng.normal(size=(2000, 60)))
    quantiser = Quantiser.draw(60, rng)
    codes, factors = quantiser.encode(unit_vectors)
    estimates = np.diag(
        quantiser.estimate(
            codes, factors, make_vectors_at_cosine(unit_vectors, 0.9, rng)
        )
    )
    z_scores = (estimates - 0.9) / quantiser.standard_errors(factors, 0.9)
    assert codes.shape == (2000, 8)
    assert [z_scores.mean(), z_scores.std()] == pytest.approx([0, 1], abs=0.07)


@pytest.mark.parametrize("cells", [1, 50, 100_000])
def test_cells_reach_target_recall_at_similarity_threshold(cells):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalise_rows(rng.normal(size=(3000, 64)))
    partitioner = Cells.draw(cells, 64, cosine=0.9, recall=0.95, rng=rng)
    same_cell = partitioner.locate(unit_vectors) == partitioner.locate(
        make_vectors_at_cosine(unit_vectors, 0.9, rng)
    )
    assert same_cell.any(axis=1).mean() > 0.93


@pytest.fixture(scope="module")
def mixed():
    """Return pairs on both sides of the threshold, chains, duplicates and a dense cluster with outliers."""
    rng = np.random.default_rng(2)
    base = l2_normalise_rows(rng.normal(size=(150, 32)))
    above_threshold = make_vectors_at_cosine(base[:60], 0.9001, rng)
    cluster = [
        make_vectors_at_cosine(base[:1].repeat(100, axis=0), c, rng)
        for c in (0.999, 0.98, 0.95)
    ]
    parts = (
        base,
        above_threshold,
        make_vectors_at_cosine(above_threshold, 0.93, rng),
        make_vectors_at_cosine(base[60:], 0.8999, rng),
        *cluster,
    )
    return rng.permutation(np.vstack([*parts, base[:5], 3 * base[:5], cluster[0][:20]]))


def test_core_members_are_pairwise_similar(mixed):
    unit_vectors = l2_normalise_rows(mixed)
    members = unit_vectors[
        Cores.find(unit_vectors[::4], 0.9).locate(unit_vectors) != NO_CORE
    ]
    assert len(members) > 200 and (members @ members.T).min() >= 0.9


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(),
        SimilarityConfig(cell_size=100, block_size=60, target_recall=0.99999),
    ],
)
def test_links_are_counted_once_across_tables_blocks_and_cores(spark, mixed, rule):
    assert rows(
        group_by_embedding(table(spark, mixed), rule)
    ) == brute_force_cosine_groups(mixed)


def test_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
        [2.0],
        [3.0],
    ]
    vectors_df = table(
        spark, [*invalid, *valid, valid[0], valid[0]], [*range(18), 12, None]
    )
    actual = rows(group_by_embedding(vectors_df), "vec_id", "n_links", "component_id")
    assert actual[:12] == [(i, 0, i) for i in range(12)]
    assert [n_links for _, n_links, _ in actual[12:]] == [1, 1, 0, 0, 1, 1]
    assert [component for *_, component in actual[12:]] == [12, 12, 14, 15, 16, 16]


def test_group_by_embedding_handles_empty_table(spark):
    result_df = group_by_embedding(table(spark, []))
    assert (result_df.columns, result_df.collect()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        [],
    )


def test_embedding_near_dedup_job_on_sample_data(spark, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    result_df = jobs.embedding_near_dedup(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert rows(result_df) == brute_force_cosine_groups(
        np.stack(embeddings.embedding).astype(float)
    )
