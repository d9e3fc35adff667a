"""Helpers for running a test module's jobs concurrently, since small Spark jobs are mostly idle."""

import inspect
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest

ALL_DATA_FIXTURES = ("sample_dir", "awkward_dir")


@dataclass(frozen=True)
class Run:
    """The result table and output path from running the job ``name`` on ``data_dir``."""

    name: str
    data_dir: str
    output: Path
    table: pa.Table


def parametrize_runs(*jobs, on=("awkward_dir",)):
    """Parametrize the ``run`` fixture with every combination of ``jobs`` and data fixtures in ``on``."""
    cases = list(product(jobs, on))
    ids = [f"{job.__name__}-{data_fixture}" for job, data_fixture in cases]
    return pytest.mark.parametrize("run", cases, indirect=True, ids=ids)


def execute(spark, job, data_dir: str, output: Path) -> Run:
    job_kwargs = (
        {"output": str(output)} if "output" in inspect.signature(job).parameters else {}
    )
    return Run(
        job.__name__, data_dir, output, job(spark, data_dir, **job_kwargs).toArrow()
    )
