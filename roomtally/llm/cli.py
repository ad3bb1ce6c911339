"""Run a corpus operator on the documents in a directory."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from roomtally.jobs import summary
from roomtally.llm import queries
from roomtally.session import build_session

JOBS = {
    name: func
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and preview or write its result. The exit code is 2 for invalid input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = build_session(
        settings=dict(setting.partition("=")[::2] for setting in options.conf)
    )
    try:
        result_df = JOBS[options.job](spark, options.input)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=False)
    except AnalysisException as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="roomtally.llm",
        description=__doc__,
        epilog="\n".join(f"{name:23}{summary(job)}" for name, job in JOBS.items()),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--input", required=True, help="folder with documents.parquet")
    parser.add_argument("--output", help="new folder for the whole result")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser
