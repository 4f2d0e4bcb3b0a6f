"""Run one job on a corpus: `python -m tickloom.llm JOB --corpus FOLDER [--output FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import jobs
from tickloom.session import build_session

JOBS = (
    jobs.quality_verdicts,
    jobs.line_dedup,
    jobs.near_copies,
    jobs.passage_dedup,
    jobs.benchmark_leaks,
    jobs.secret_spans,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.token_round_trip,
    jobs.archive_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tickloom.llm", description=jobs.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--corpus", required=True, help="folder of the corpus's tables"
        )
        job_parser.add_argument(
            "--output", help="new folder for the result; else a preview is printed"
        )
    args = parser.parse_args(argv)

    result = args.job(
        SparkSession.getActiveSession() or build_session("tickloom-llm"), args.corpus
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
