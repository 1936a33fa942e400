"""CLI entry point: ``searchlens JOB SOURCE OUTPUT [options]``. Options are derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from searchlens.plans import (
    adjudication,
    collection,
    dashboards,
    evaluation,
    housekeeping,
    journeys,
    judge_replies,
    judging,
    learning,
    log_diagnostics,
    log_estimates,
    log_loading,
    log_reports,
    pooling,
    report_store,
    retrieval,
    review,
    verification,
    workflows,
)
from searchlens.session import build_session
from searchlens.sources.tables import Folder
from searchlens.streaming import index_and_picks, search_log

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    workflows,
    log_loading,
    log_reports,
    report_store,
    log_diagnostics,
    journeys,
    log_estimates,
    collection,
    retrieval,
    evaluation,
    pooling,
    judging,
    verification,
    judge_replies,
    review,
    adjudication,
    dashboards,
    learning,
    housekeeping,
    search_log,
    index_and_picks,
)
_COMMON_PARAMETERS = ("spark", "source_dir", "output_dir")
_CONVERTERS = {int: int, float: float, str: str, date: date.fromisoformat}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions whose first parameters are ``spark`` and ``source_dir``, excluding ``read_*``."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(func).parameters)[:2] == ["spark", "source_dir"]
    }


def _get_argument_options(type_hint: object) -> dict | None:
    """Return the ``add_argument`` options for a type hint, or None if the type can only be passed from Python."""
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type = next(iter(typing.get_args(type_hint)), type_hint)
    if not isinstance(value_type, type) or value_type not in _CONVERTERS:
        return None
    return {
        "type": _CONVERTERS[value_type],
        "nargs": "+" if typing.get_origin(type_hint) is Sequence else None,
    }


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "source_dir", metavar="SOURCE", help="folder of the input tables"
    )
    subparser.add_argument(
        "output_dir", metavar="OUTPUT", help="folder for the tables and reports"
    )
    subparser.add_argument(
        "--show", type=int, metavar="ROWS", help="print this many rows of the result"
    )
    subparser.add_argument(
        "--csv", action="store_true", help="also export the result as JOB_result.csv"
    )
    subparser.set_defaults(function=job)
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        options = _get_argument_options(type_hints[name])
        if options and name not in _COMMON_PARAMETERS:
            required = parameter.default is parameter.empty
            flag = "--" + name.replace("_", "-")
            help_text = None if required else "default: %(default)s"
            subparser.add_argument(
                flag,
                required=required,
                default=parameter.default,
                help=help_text,
                **options,
            )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="searchlens", description="Search-quality analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job. If it has no ``output_dir`` parameter, write its result to a table named after the job."""
    options = dict(vars(args))
    name = options.pop("job")
    rows_to_show = options.pop("show")
    export_csv = options.pop("csv")
    job = options.pop("function")
    output_folder = Folder(spark, options.pop("output_dir"))
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, output_dir=output_folder.path, **options)
    else:
        result = output_folder.write(name, job(spark, **options))
    if export_csv:
        output_folder.export(f"{name}_result", result)
    if rows_to_show:
        result.show(rows_to_show)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("searchlens").setLevel(logging.INFO)
    run(build_session(f"searchlens {args.job}"), args)
