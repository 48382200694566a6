"""Command-line interface for the corpus jobs: ``python -m hangarlake.llm <job> --data-dir <corpus folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hangarlake.cli import add_job_commands, discover_jobs, run_cli_command
from hangarlake.llm import jobs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hangarlake.llm")
    add_job_commands(
        parser.add_subparsers(required=True, metavar="JOB"), discover_jobs(jobs)
    )
    run_cli_command(parser, argv, spark)


if __name__ == "__main__":
    main()
