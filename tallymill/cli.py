"""Command-line interface: ``python -m tallymill JOB --data-dir TABLES [--target OUT] [options]``.

Each job's options are generated from its function signature, which keeps the two in sync.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallymill.plans import (
    catalog,
    csv_import,
    dashboard,
    digits,
    files,
    merges,
    outliers,
    publishing,
    reports,
    sales,
    saved_models,
    series,
    sheet_archive,
    sheet_dates,
    shop_folders,
    warehouse,
)
from tallymill.session import build_session
from tallymill.streaming import catalog as catalog_streams
from tallymill.streaming import digits as digit_streams
from tallymill.streaming import files as file_streams
from tallymill.streaming import sales as sales_streams
from tallymill.streaming import series as series_streams

_SHEET_MODULES = (sheet_archive, sheet_dates, series, outliers, reports, dashboard)
_TABLE_MODULES = (csv_import, publishing, catalog, merges)
_BATCH_MODULES = (
    sales,
    warehouse,
    shop_folders,
    *_TABLE_MODULES,
    files,
    *_SHEET_MODULES,
    digits,
    saved_models,
)
_STREAMING_MODULES = (
    sales_streams,
    catalog_streams,
    file_streams,
    series_streams,
    digit_streams,
)
JOB_MODULES = (*_BATCH_MODULES, *_STREAMING_MODULES)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(f"--{name.replace('_', '-')}", action="store_true")
        elif name != "spark":
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=param_type,
                required=required,
                default=None if required else parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )


def _build_kwargs(function: Callable, options: argparse.Namespace) -> dict[str, object]:
    hints = typing.get_type_hints(function)
    return {
        name: (
            hints[name](**_build_kwargs(hints[name], options))
            if dataclasses.is_dataclass(hints[name])
            else getattr(options, name)
        )
        for name in inspect.signature(function).parameters
        if name != "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--result", help="write the job's result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = build_parser(modules).parse_args(argv)
    job = discover_jobs(modules)[options.job]
    try:
        kwargs = _build_kwargs(job, options)
        result_df = job(build_session(), **kwargs)
    except (ValueError, FileExistsError, NotADirectoryError) as error:
        raise SystemExit(f"{options.job}: {error}") from error
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(options.show, truncate=40)
