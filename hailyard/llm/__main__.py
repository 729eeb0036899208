"""Run a corpus job on the tables in a data folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hailyard.llm import jobs
from hailyard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m hailyard.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            job_parser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            job_parser.set_defaults(job=job)
            job_parser.add_argument("data_dir")
            job_parser.add_argument("output", help="new folder for the result")
            job_parser.add_argument(
                "--cores",
                type=int,
                help="local cores to run on instead of the submitted master",
            )
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(args.cores), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
