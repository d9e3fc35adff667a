"""Command-line interface to run a study on text files, score with a saved model, or run a job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from fleetlife import jobs
from fleetlife.plans import studies
from fleetlife.schema import get_reading_keys
from fleetlife.session import build_session
from fleetlife.sources.text import parse_trajectories, read_deliveries, read_lines

STUDIES = {
    "smoothed": studies.smoothed_model_study,
    "multi-regime": studies.multi_regime_study,
    "tuned-forest": studies.tuned_forest_study,
}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``fleetlife.jobs`` that accept ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_api = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_api and "data_dir" in inspect.signature(function).parameters:
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("fleetlife").setLevel(logging.INFO)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetlife", description=__doc__)
    commands = parser.add_subparsers(required=True)

    study = commands.add_parser(
        "study", help="train and compare models on delivered text files"
    )
    study.add_argument("name", choices=STUDIES)
    study.add_argument("--train", required=True, help="run-to-failure trajectories")
    study.add_argument(
        "--test", required=True, help="trajectories cut off before failure"
    )
    study.add_argument(
        "--truth", required=True, help="cycles left per test unit, one to a line"
    )
    study.add_argument(
        "--output", required=True, help="new folder for tables and models"
    )
    study.set_defaults(run=_run_study)

    score = commands.add_parser(
        "score", help="predict remaining life with a saved model"
    )
    score.add_argument(
        "--model", required=True, help="a model that a study or job saved"
    )
    score.add_argument("--readings", required=True, help="trajectory files")
    score.add_argument(
        "--output", required=True, help="new Parquet table for the predictions"
    )
    score.set_defaults(run=_run_score)

    job = commands.add_parser("job", help="run one job on a folder of Parquet tables")
    job.add_argument(
        "name", choices=available_jobs(), metavar="name", help="see the jobs command"
    )
    job.add_argument("--data", required=True, help="the folder of tables")
    job.add_argument(
        "--output", help="where a job that stores tables or models puts them"
    )
    job.add_argument(
        "--result", help="new Parquet table for the result; shown if omitted"
    )
    job.set_defaults(run=_run_job)

    commands.add_parser("jobs", help="list the jobs").set_defaults(run=_list_jobs)
    return parser


def _run_study(arguments: argparse.Namespace) -> None:
    deliveries = read_deliveries(
        build_session(), arguments.train, arguments.test, arguments.truth
    )
    studies.run_study(STUDIES[arguments.name], deliveries, arguments.output)


def _run_score(arguments: argparse.Namespace) -> None:
    lines = read_lines(build_session(), arguments.readings).withColumnRenamed(
        "file", "delivery_id"
    )
    scored_df = PipelineModel.load(arguments.model).transform(parse_trajectories(lines))
    scored_df.select(*get_reading_keys(scored_df), "prediction").write.parquet(
        arguments.output
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = available_jobs()[arguments.name]
    job_kwargs = {"output": arguments.output} if arguments.output else {}
    if job_kwargs and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{arguments.name} stores nothing; use --result to keep what it returns"
        )
    result_df = job(build_session(), arguments.data, **job_kwargs)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in available_jobs().items():
        print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
