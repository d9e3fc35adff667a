"""Run one corpus job on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from fleetlife.llm import jobs
from fleetlife.session import build_session

JOBS = {
    job.__name__: job
    for job in (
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
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m fleetlife.llm",
        description=__doc__,
        epilog="\n".join(f"{name:<22}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument("--data", required=True, help="the folder of tables")
    parser.add_argument(
        "--result", help="new Parquet table for the result; shown if omitted"
    )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(), args.data)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


if __name__ == "__main__":
    main()
