"""Tests that run every job and the pipeline on empty tables and on edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from itertools import cycle, islice, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetlife.llm import jobs
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text

JOBS = [
    jobs.token_counts,
    jobs.bpe_round_trip,
    jobs.language_id,
    jobs.simhash_near_dedup,
    jobs.quality_grades,
    jobs.benchmark_leaks,
    jobs.embedding_near_dedup,
    jobs.shard_plan,
    jobs.line_dedup,
    jobs.substring_dedup,
]
IDS = [-(2**63), *range(-2, 60), 2**63 - 1]
INTERNAL_COLUMN_NAMES = (
    "id other count size key kept grade draw score line start end digest shard slot held_out"
    " fingerprint component_id occurrences n_tokens token_ids features found edit_distance"
).split()


def make_edge_case_table(id_column, **columns):
    """Build a table from cycled values, with duplicate rows, a null id and colliding column names."""
    ids = [*IDS, None]
    cycled_columns = {
        name: list(islice(cycle(values), len(ids))) for name, values in columns.items()
    }
    table = pa.table(
        {
            id_column: ids,
            **cycled_columns,
            **dict.fromkeys(INTERNAL_COLUMN_NAMES, ["stale"] * len(ids)),
        }
    )
    return pa.concat_tables([table, table.slice(0, 20)])


def make_edge_case_tables():
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 20_000),
        f"Menu\n{make_random_text(2)}",
        f"Menu\n{make_random_text(3)}",
        make_random_text(4),
    ]
    sources = [None, *(f"site{i}" for i in range(22))]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, 2.0],
        [1.0, 2.1],
    ]
    return {
        "documents": make_edge_case_table(
            "doc_id",
            text=texts,
            lang=["xx", None, "yy"],
            source=sources,
            n_chars=[None, 7],
        ),
        "labels": make_edge_case_table(
            "doc_id", quality=[1, 1, 1, 0, None], toxic=[0, 0, 0, 0, 0, 1, None]
        ),
        "benchmark": make_edge_case_table(
            "item_id", text=[*EDGE_CASE_TEXTS, make_random_text(4, 30)]
        ),
        "embeddings": make_edge_case_table("vec_id", embedding=vectors),
    }


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dirs = {
        dataset: tmp_path_factory.mktemp(dataset) for dataset in ("odd", "empty")
    }
    for name, table in make_edge_case_tables().items():
        pq.write_table(table, data_dirs["odd"] / f"{name}.parquet")
        pq.write_table(table.slice(0, 0), data_dirs["empty"] / f"{name}.parquet")

    def run_job(job, dataset):
        return job(spark, str(data_dirs[dataset])).toArrow()

    with ThreadPoolExecutor(6) as pool:
        cases = product([corpus_pipeline.run, *reversed(JOBS)], data_dirs)
        return {case: pool.submit(run_job, *case) for case in cases}


@pytest.mark.parametrize("job", JOBS)
def test_job_output_covers_every_id(results, job):
    assert set(results[job, "odd"].result().column(0).drop_null().to_pylist()) == set(
        IDS
    )


def test_pipeline_encodes_each_retained_text_once(results):
    encoded = results[corpus_pipeline.run, "odd"].result().drop_null().to_pandas()
    assert len(encoded) > 0 and encoded.round_trips.all()
    assert encoded.doc_id.is_unique and encoded.token_ids.map(tuple).is_unique


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows_and_same_columns(results, job):
    empty_result, edge_case_result = (
        results[job, dataset].result() for dataset in ("empty", "odd")
    )
    assert (
        empty_result.num_rows == 0
        and empty_result.column_names == edge_case_result.column_names
    )
