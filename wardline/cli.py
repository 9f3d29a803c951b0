"""Command-line interface. Each job is a subcommand, and its parameters of supported types become options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from types import NoneType, UnionType
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardline.errors import WardlineError
from wardline.jobs import BATCH_JOBS, STREAM_JOBS
from wardline.plans.stages import publish_views
from wardline.session import build_session
from wardline.sources.dataset import Dataset, Source
from wardline.sources.scratch import scratch_scope, stage
from wardline.study import OVERDOSE_STUDY, Study
from wardline.validation.verdicts import FAIL

log = logging.getLogger(__name__)

# Exit codes. Python also uses 1 for an uncaught exception, and argparse uses 2 for invalid arguments.
JOB_STOPPED, CHECK_FAILED = 1, 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    spark = build_session(options["master"])
    try:
        with scratch_scope():
            return _report_result(_run_command(spark, options), options)
    except WardlineError as error:
        log.error("%s stopped: %s", options["command"], error)
        return JOB_STOPPED


def sql(
    spark: SparkSession, source: Source, query: str, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Run a SQL query against the published source and stage views."""
    publish_views(spark, source, study)
    return spark.sql(query)


COMMANDS: dict[str, Callable] = {**BATCH_JOBS, "sql": sql, **STREAM_JOBS}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="wardline", description="Clinical cohort studies on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_parameters(subparser, job)
        if name in STREAM_JOBS:
            subparser.add_argument(
                "--inbox",
                nargs=len(job.feed_schemas),
                required=True,
                help="the folder of each feed",
            )
            subparser.add_argument(
                "--every",
                help="keep running and look for files this often, e.g. '1 minute'",
            )
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument("--state-partitions", type=int)
        subparser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print this many rows of the result",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to this new path",
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("source", "root"):
            parser.add_argument(name, help="the root folder of a delivery")
            if name == "source":
                parser.add_argument(
                    "--single-line-csv",
                    action="store_true",
                    help="no value holds a line break, so files can be split",
                )
        elif name == "study":
            _add_parameters(parser, Study)
        elif type_kwargs := _get_argparse_kwargs(parameter.annotation):
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            extra_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else default_kwargs
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **type_kwargs, **extra_kwargs
            )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` kwargs for a type annotation, or ``None`` if the CLI does not support the type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Literal:
        return {"choices": type_args}
    if origin is tuple:
        return {"nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is date:
        return {"type": date.fromisoformat}
    return {"type": annotation} if annotation in (str, int, float) else None


def _run_command(spark: SparkSession, options: dict[str, Any]) -> DataFrame:
    job = COMMANDS[options["command"]]
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: options[name] for name in parameters if name in options}
    if "source" in parameters:
        job_kwargs["source"] = Dataset.open(
            spark, options["source"], multiline_csv=not options["single_line_csv"]
        )
    if "study" in parameters:
        settings = {field.name: options[field.name] for field in fields(Study)}
        job_kwargs["study"] = Study(
            **settings | {"keywords": tuple(options["keywords"])}
        )
    if options["command"] not in STREAM_JOBS:
        return job(spark, **job_kwargs)
    stream = job(spark, **job_kwargs)
    stream_options = {
        name: options[name] for name in ("every", "files_per_batch", "state_partitions")
    }
    stream.start(*options["inbox"], **stream_options).awaitTermination()
    return stream.result()


def _report_result(result: DataFrame, options: dict[str, Any]) -> int:
    has_check_status = options["command"] in BATCH_JOBS and "status" in result.columns
    if options["save"]:
        result.write.parquet(options["save"])
        result = result.sparkSession.read.parquet(options["save"])
    elif has_check_status:
        result = stage(result)
    result.show(options["show"], truncate=60)
    return (
        CHECK_FAILED
        if has_check_status and not result.where(col("status") == FAIL).isEmpty()
        else 0
    )
