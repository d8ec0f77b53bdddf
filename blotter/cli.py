"""Run the jobs from a shell, or under spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from blotter.figures import LOGGER
from blotter.jobs import Job, discover_jobs, get_job_options
from blotter.schema import SCHEMAS
from blotter.session import build_session
from blotter.sources.tables import Source, available_tables
from blotter.sources.views import run_sql


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs(jobs)
        return
    if args.command != "sql" and args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see `blotter list`")
    if args.command == "describe":
        _describe_job(jobs[args.job])
        return

    if not args.data and not args.table:
        parser.error("give the input with --data, --table or both")
    if args.command == "run":
        _reject_unknown(parser, "table", dict(args.table), SCHEMAS)
        _reject_unknown(
            parser, "option", dict(args.set), get_job_options(jobs[args.job])
        )

    logging.basicConfig(format="%(message)s")
    LOGGER.setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    source = _resolve_source(spark, args.data, dict(args.table))
    if args.command == "sql":
        _output_result(run_sql(spark, source, args.text), args)
    else:
        job = jobs[args.job]
        options = {
            name: _parse_option_value(text, get_job_options(job)[name])
            for name, text in args.set
        }
        _output_result(job(spark, source, **options), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    subparsers.add_parser(
        "describe", help="explain a job and its options"
    ).add_argument("job")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    sql_parser = subparsers.add_parser("sql", help="query the input tables by name")
    sql_parser.add_argument("text")

    kv_kwargs = {"action": "append", "default": [], "type": _pair}
    run_parser.add_argument(
        "--set", metavar="OPTION=VALUE", help="an option of the job", **kv_kwargs
    )
    for subparser in (run_parser, sql_parser):
        add_arg = subparser.add_argument
        add_arg(
            "--data", metavar="FOLDER", help="a folder with NAME.parquet for each table"
        )
        add_arg(
            "--table",
            metavar="NAME=PATH",
            help="one table as CSV, GeoJSON or Parquet",
            **kv_kwargs,
        )
        add_arg(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        add_arg(
            "--show",
            metavar="N",
            type=int,
            default=50,
            help="rows to print (default: 50)",
        )
        add_arg(
            "--explain",
            action="store_true",
            help="print the result's plan instead of its rows",
        )
        add_arg("--master", help="the Spark master, unless spark-submit supplies it")
        add_arg("--conf", metavar="KEY=VALUE", help="a Spark setting", **kv_kwargs)
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _reject_unknown(
    parser: argparse.ArgumentParser, kind: str, provided: dict, allowed: dict
) -> None:
    for name in provided.keys() - allowed.keys():
        parser.error(
            f"unknown {kind} {name!r}; choose from: {', '.join(allowed) or 'none'}"
        )


def _parse_option_value(text: str, default: object) -> object:
    """Parse a value as JSON, keeping the raw text if that fails or the default is a string."""
    try:
        return text if isinstance(default, str) else json.loads(text)
    except json.JSONDecodeError:
        return text


def _resolve_source(
    spark: SparkSession, data_dir: str | None, table_paths: dict[str, str]
) -> Source:
    if not (data_dir and table_paths):
        return data_dir or table_paths
    return {
        name: f"{data_dir}/{name}.parquet" for name in available_tables(spark, data_dir)
    } | table_paths


def _list_jobs(jobs: dict[str, Job]) -> None:
    for module, module_jobs in groupby(jobs.values(), lambda job: job.__module__):
        print(module)
        for job in module_jobs:
            print(f"  {job.__name__}: {inspect.getdoc(job).splitlines()[0]}")


def _describe_job(job: Job) -> None:
    print(inspect.getdoc(job), end="\n\n")
    for name, default in get_job_options(job).items():
        print(f"  --set {name}=...  (default: {default!r})")


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.explain:
        result_df.explain("formatted")
    elif args.save:
        result_df.write.parquet(args.save, mode="errorifexists")
    else:
        result_df.show(args.show, truncate=False)
