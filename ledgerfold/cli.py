"""Command-line interface for the file-based report jobs and the built-in queries."""

import argparse
from collections.abc import Sequence
from functools import partial
from inspect import signature

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    SparkRuntimeException,
    StreamingQueryException,
)

from ledgerfold.plans.file_reports import VARIANTS, run_reports
from ledgerfold.plans.ordinary_csv import run_ordinary_report
from ledgerfold.queries.catalog import all_queries
from ledgerfold.session import session_builder
from ledgerfold.storage.commits import publish

SPARK_ERRORS = (
    AnalysisException,
    ArithmeticException,
    SparkRuntimeException,
    StreamingQueryException,
)
INPUT_ERRORS = (ValueError, FileNotFoundError, FileExistsError, *SPARK_ERRORS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input, print an error message and exit with code 1."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    try:
        command(**options)
    except INPUT_ERRORS as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerfold", description="Subtotal reports over invoice ledgers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    report_parser = subparsers.add_parser(
        "report", help="turn invoice and tier files into report files"
    )
    report_parser.add_argument(
        "inputs", nargs="+", help="files, folders or globs, in any order"
    )
    report_parser.add_argument(
        "-o",
        "--output",
        required=True,
        help="folder that gets one subfolder per variant",
    )
    report_parser.add_argument(
        "--variant",
        help=f"{' or '.join(VARIANTS)} runs only that report, anything else both",
    )
    report_parser.add_argument(
        "--terminator", type=_unescape, help=r"record terminator, such as '\r' or '||'"
    )
    report_parser.add_argument(
        "--single-file", action="store_true", help="write each report as one file"
    )
    report_parser.set_defaults(command=_run_report)

    csv_parser = subparsers.add_parser(
        "csv-report", help="report on CSV with decimal amounts or quoted line breaks"
    )
    csv_parser.add_argument(
        "inputs", nargs="+", help="files, folders or globs, in any order"
    )
    csv_parser.add_argument(
        "-o",
        "--output",
        required=True,
        help="folder of the report, or with --single-file its path",
    )
    csv_parser.add_argument(
        "--single-file", action="store_true", help="write the report as one file"
    )
    csv_parser.set_defaults(command=_run_csv_report)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of Parquet tables"
    )
    query_parser.add_argument("name", help="one of the names that 'list' prints")
    query_parser.add_argument(
        "data_dir", help="folder with invoices.parquet, tiers.parquet and so on"
    )
    query_parser.add_argument(
        "-o",
        "--output",
        help="folder for the Parquet rows, in result/, and the job's files, in job/",
    )
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser(
        "list", help="print the ready-made queries and what each gives"
    ).set_defaults(command=_list_queries)
    return parser


def _run_report(
    inputs: list[str],
    output: str,
    variant: str | None,
    terminator: str | None,
    single_file: bool,
) -> None:
    reports = run_reports(
        session_builder().getOrCreate(),
        inputs,
        output,
        variant,
        terminator,
        single_file,
    )
    for name, report in reports.items():
        print(f"{name}\t{report.path}")


def _run_csv_report(inputs: list[str], output: str, single_file: bool) -> None:
    run_ordinary_report(session_builder().getOrCreate(), inputs, output, single_file)


def _run_query(name: str, data_dir: str, output: str | None) -> None:
    query = all_queries().get(name)
    if query is None:
        raise ValueError(f"there is no query {name!r}; 'list' prints them all")
    spark = session_builder().getOrCreate()
    if output is None:
        query(spark, data_dir).show()
        return
    if "folder" in signature(query).parameters:
        query = partial(query, folder=f"{output}/job")
    with publish(spark, f"{output}/result") as path:
        query(spark, data_dir).write.parquet(path, mode="append")
    print(f"{name}\t{output}/result")


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:<30}{query.__doc__}")


def _unescape(terminator: str) -> str:
    return terminator.replace(r"\r", "\r").replace(r"\n", "\n")
