"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from cuadre.jobs import Job, all_jobs
from cuadre.plans.warehouse.loads import redefine_views
from cuadre.plans.warehouse.reload import LoadRefused
from cuadre.session import create_session
from cuadre.sources.books import Books, Source
from cuadre.sources.jdbc import JdbcDatabase
from cuadre.sources.normalized import NormalizedBooks
from cuadre.streaming.runner import StreamOptions


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write its result to Parquet or print it."""
    args = build_parser().parse_args(argv)
    spark = create_session()
    if args.job == redefine_views.__name__:
        redefine_views(spark, args.database).show(truncate=False)
        return
    job = all_jobs()[args.job]
    try:
        result_df = job(
            spark, _open_source(spark, job, args), **_build_job_kwargs(job, args)
        )
    except LoadRefused as exc:
        raise SystemExit(f"{args.job}: {exc}") from exc
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="cuadre", description="Accounting analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--source", help="folder of <table>.parquet source tables"
        )
        if _is_batch_job(job):
            source_group.add_argument(
                "--source-database", help="database in Spark's catalog"
            )
            source_group.add_argument(
                "--jdbc", type=Path, help="file of url=, user= and password= lines"
            )
            subparser.add_argument(
                "--normalized",
                action="store_true",
                help="the source has the nineteen-table form",
            )
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        _add_options(subparser, job)
    subparser = subparsers.add_parser(
        redefine_views.__name__, help=inspect.getdoc(redefine_views)
    )
    subparser.add_argument(
        "--database", required=True, help="warehouse database in Spark's catalog"
    )
    return parser


def _is_batch_job(job: Job) -> bool:
    """Return whether the job accepts any ``Source``. Streaming jobs need a folder to watch."""
    return inspect.get_annotations(job, eval_str=True)["source"] == Source


def _get_parameter_defaults(func: Callable) -> dict[str, Any]:
    parameters = inspect.signature(func).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, default in _get_parameter_defaults(func).items():
        flag = "--" + name.replace("_", "-")
        if isinstance(default, StreamOptions):
            _add_options(parser, StreamOptions)
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif default is None:
            parser.add_argument(flag)
        else:
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )


def _build_job_kwargs(func: Callable, args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for name, default in _get_parameter_defaults(func).items():
        if isinstance(default, StreamOptions):
            kwargs[name] = StreamOptions(**_build_job_kwargs(StreamOptions, args))
        else:
            kwargs[name] = getattr(args, name)
    return kwargs


def _open_source(spark: SparkSession, job: Job, args: argparse.Namespace) -> Source:
    if not _is_batch_job(job):
        return args.source
    if args.jdbc:
        lines = args.jdbc.read_text(encoding="utf-8").splitlines()
        options = dict(
            line.split("=", 1) for line in lines if line and not line.startswith("#")
        )
        books = Books(JdbcDatabase(spark, options.pop("url"), options).read)
    elif args.source_database:
        books = Books.in_database(spark, args.source_database)
    else:
        books = Books.in_folder(spark, args.source)
    return NormalizedBooks(books.raw) if args.normalized else books
