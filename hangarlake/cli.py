"""Command-line interface: ``python -m hangarlake <job> --data-dir <lake folder>``."""

import argparse
import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from hangarlake import plans
from hangarlake.operators.scoped_urls import SECRET_SETTING
from hangarlake.operators.views import Period
from hangarlake.plans.intake import build_document_intake
from hangarlake.session import build_session
from hangarlake.sources.pdf import read_with_pypdf
from hangarlake.streaming.stage import FolderStage, ScopedFolderStage


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hangarlake")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    _add_ingest_command(subparsers)
    add_job_commands(subparsers, jobs())
    run_cli_command(parser, argv, spark)


def run_cli_command(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    options = vars(parser.parse_args(argv))
    options.pop("run")(spark or build_session(), **options)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all modules in :mod:`hangarlake.plans`, sorted by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs_by_name |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs_by_name.items()))


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's public queries that require only ``spark`` and ``data_dir``, excluding ``read_*``."""
    jobs_by_name = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        required = [
            key
            for key, parameter in signature.parameters.items()
            if parameter.default is parameter.empty
        ]
        is_query = (
            required == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        )
        if is_query and not name.startswith(("_", "read_")):
            jobs_by_name[name] = function
    return jobs_by_name


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def quarter(text: str) -> Period:
    if not re.fullmatch(r"\d{4}Q[1-4]", text):
        raise ValueError(text)
    return int(text[:4]), text[4:]


# Maps a job parameter's annotation to its argparse type and metavar. Parameters of other types keep their default.
_OPTION_TYPES = {
    int: (int, "N"),
    float: (float, "X"),
    str: (str, "TEXT"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "ISO-TIME"),
    timedelta: (seconds, "SECONDS"),
    Period: (quarter, "2019Q1"),
}


def add_job_commands(
    subparsers: argparse._SubParsersAction,
    registry: Mapping[str, Callable[..., DataFrame]],
) -> None:
    """Add one subcommand per job, with an option for each parameter of a supported type."""
    for name, job in registry.items():
        command = _add_command(subparsers, name, job, partial(_run_job, job))
        command.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for key, parameter in list(inspect.signature(job).parameters.items())[2:]:
            if key == "out_dir":
                command.add_argument(
                    "--out-dir", help="where the job keeps its tables between runs"
                )
            elif parameter.annotation in _OPTION_TYPES:
                converter, metavar = _OPTION_TYPES[parameter.annotation]
                help_text = f"default: {parameter.default}".replace("%", "%%")
                command.add_argument(
                    f"--{key.replace('_', '-')}",
                    type=converter,
                    metavar=metavar,
                    help=help_text,
                )


def _add_ingest_command(subparsers: argparse._SubParsersAction) -> None:
    command = _add_command(subparsers, "intake", _run_intake, _run_intake)
    command.add_argument(
        "--out-dir",
        required=True,
        help="where the catalogs, positions and run log are kept",
    )
    command.add_argument(
        "--folder",
        help="watch this folder of PDF files instead of the lake's change table",
    )
    command.add_argument(
        "--pypdf",
        action="store_true",
        help="read the folder's files with the pypdf package",
    )
    command.add_argument(
        "--url-lifetime",
        type=seconds,
        metavar="SECONDS",
        help=f"reach the folder's files through URLs that are signed with {SECRET_SETTING} and last this long",
    )
    command.add_argument(
        "--set-up",
        action="store_true",
        help="first empty the catalogs and skip all earlier changes",
    )
    command.add_argument(
        "--every", type=seconds, metavar="SECONDS", help="keep running at this interval"
    )


def _add_command(
    subparsers: argparse._SubParsersAction,
    name: str,
    doc_source: Callable,
    handler: Callable,
) -> argparse.ArgumentParser:
    summary = inspect.getdoc(doc_source).splitlines()[0].replace("``", "")
    command = subparsers.add_parser(
        name, help=summary, description=summary, argument_default=argparse.SUPPRESS
    )
    command.add_argument(
        "--data-dir", required=True, help="the folder that holds the input tables"
    )
    command.set_defaults(run=handler)
    return command


def _run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    result: str | None = None,
    **parameters,
) -> None:
    df = job(spark, **parameters)
    if result:
        df.write.parquet(result)
    else:
        df.show()


def _run_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    folder: str | None = None,
    pypdf: bool = False,
    url_lifetime: timedelta | None = None,
    set_up: bool = False,
    every: timedelta | None = None,
) -> None:
    """Ingest new PDFs, once or at an interval, and show the latest entries of the run log."""
    reader = read_with_pypdf if pypdf else None
    changes_path = f"{out_dir}/stage_changes"
    stage = None
    if folder and url_lifetime:
        stage = ScopedFolderStage(
            spark,
            folder,
            changes_path,
            spark.conf.get(SECRET_SETTING),
            url_lifetime,
            reader,
        )
    elif folder:
        stage = FolderStage(spark, folder, changes_path, reader)
    pipeline = build_document_intake(spark, data_dir, out_dir, stage)
    if set_up:
        pipeline.set_up()
    if every:
        pipeline.run_every(every)
    else:
        pipeline.catch_up()
    pipeline.log.read().orderBy("run_id", ascending=False).show()
