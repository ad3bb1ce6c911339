"""Hotel reservation and paid-ad analytics on Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roomtally.functions.times import to_aware_datetime
from roomtally.jobs import (
    discover_jobs,
    manages_output_tables,
    get_job_defaults,
    summary,
)
from roomtally.plans.daily import run_daily
from roomtally.plans.incremental import merge_late_data, merge_recent_days
from roomtally.plans.loading import load_deliveries
from roomtally.plans.marts import rebuild_fact
from roomtally.plans.staging import RAW_TABLES, RawTables
from roomtally.plans.views import register_views
from roomtally.session import build_session
from roomtally.sources.inputs import InputError
from roomtally.sources.messages import Topic, stream_log, stream_message_files
from roomtally.sources.store import TableStore
from roomtally.streaming.consumers import (
    SERVICES,
    read_service_metrics,
    run_services,
    start_live_services,
)
from roomtally.streaming.sinks import await_all

FACT_BUILDS = {
    "full": rebuild_fact,
    "recent": merge_recent_days,
    "late": merge_late_data,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 after a failed check and 2 after unusable input."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roomtally").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (InputError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def load(options: Namespace) -> None:
    """Load the delivered feeds into the raw tables."""
    load_deliveries(
        TableStore(_create_session(options), options.output),
        options.input,
        options.tables,
    )


def daily(options: Namespace) -> int:
    """Check the raw tables, then build and check the marts."""
    spark = _create_session(options)
    steps = run_daily(
        RawTables.verified(spark, options.input),
        TableStore(spark, options.output),
        value_severity="warn" if options.warn_only else "error",
        build_fact=FACT_BUILDS[options.fact],
    )
    for step in steps:
        print(
            f"{step.status:8}{'' if step.n is None else step.n:>12}  {step.step_name}"
        )
    return int(any(step.status == "fail" for step in steps))


def services(options: Namespace) -> None:
    """Run the booking services over a message log."""
    spark = _create_session(options)
    chosen = [
        service
        for service in SERVICES
        if not options.only or service.name in options.only
    ]
    dead_letter_topic = None
    if options.servers:
        log = Topic(options.servers, options.topic).stream(spark)
        dead_letter_topic = Topic(options.servers, f"{options.topic}-dlq")
    elif options.messages:
        log = stream_message_files(spark, options.messages)
    else:
        log = stream_log(spark, options.input, options.files_per_batch)
    if options.every:
        live = start_live_services(
            log, options.output, options.every, chosen, dead_letter_topic
        )
        await_all(live)
    else:
        run_services(log, options.output, chosen, dead_letter_topic)
    read_service_metrics(spark, options.output, chosen).show(truncate=False)


def jobs(options: Namespace) -> None:
    """List the jobs, reports and audits."""
    for name, job in discover_jobs().items():
        print(f"{name:33}{summary(job)}")
        if get_job_defaults(job):
            print(f"{'':33}settings: {', '.join(get_job_defaults(job))}")


def run(options: Namespace) -> None:
    """Run one job, report or audit."""
    job = discover_jobs()[options.job]
    settings = dict(_parse_setting(text, get_job_defaults(job)) for text in options.set)
    configured = partial(job, _create_session(options), options.input, **settings)
    if manages_output_tables(job):
        configured(output=options.output).show(options.rows, truncate=False)
    else:
        _write_or_show(configured(), options)


def sql(options: Namespace) -> None:
    """Query input tables, staged views and published tables."""
    spark = _create_session(options)
    register_views(spark, *options.input)
    _write_or_show(spark.sql(options.statement), options)


def unused(options: Namespace) -> None:
    """List the folders at a location that no published table uses any more."""
    for folder in TableStore(
        _create_session(options), options.location
    ).unused_folders():
        print(folder)


def _create_session(options: Namespace) -> SparkSession:
    return build_session(
        settings=dict(text.partition("=")[::2] for text in options.conf)
    )


def _parse_setting(text: str, defaults: Mapping[str, Any]) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    if name not in defaults:
        raise InputError(f"this job has no setting {name}, only {list(defaults)}")
    try:
        return name, _parse_as_type_of(defaults[name], value)
    except ValueError as error:
        raise InputError(f"cannot set {name}: {error}") from error


def _parse_as_type_of(example: Any, text: str) -> Any:
    """Lists are separated by commas, and times are ISO 8601, in UTC unless they name a zone."""
    if isinstance(example, tuple):
        return tuple(
            _parse_as_type_of(example[0], part) for part in text.split(",") if part
        )
    if isinstance(example, datetime):
        return to_aware_datetime(datetime.fromisoformat(text))
    return (
        date.fromisoformat(text) if isinstance(example, date) else type(example)(text)
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="roomtally", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(function: Callable[[Namespace], int | None]) -> ArgumentParser:
        purpose = function.__doc__
        command = commands.add_parser(
            function.__name__, help=purpose, description=purpose
        )
        command.set_defaults(command=function)
        return command

    command = add(load)
    command.add_argument("--input", required=True, help="folder with the feeds")
    command.add_argument("--output", required=True, help="location of the raw tables")
    command.add_argument("--tables", nargs="+", choices=RAW_TABLES, default=RAW_TABLES)

    command = add(daily)
    command.add_argument(
        "--input", required=True, help="input folder, or the output of load"
    )
    command.add_argument("--output", required=True, help="location of the marts")
    command.add_argument(
        "--warn-only", action="store_true", help="let dirty values through"
    )
    command.add_argument(
        "--fact",
        choices=FACT_BUILDS,
        default="full",
        help="rebuild the fact table, merge its recent days, or correct all days with late rows",
    )

    command = add(services)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder with the booking_events table")
    source.add_argument(
        "--messages", help="folder of text files with one message per line"
    )
    source.add_argument("--servers", help="addresses of a message broker")
    command.add_argument(
        "--topic", default="booking-events", help="topic to read on the broker"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="for input files in log order"
    )
    command.add_argument("--output", required=True, help="root of the services' tables")
    command.add_argument(
        "--only", nargs="+", choices=[service.name for service in SERVICES]
    )
    command.add_argument(
        "--every", help="keep running by the wall clock, such as '1 minute'"
    )

    add(jobs)

    command = add(run)
    command.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name from the job list"
    )
    command.add_argument("--input", required=True, help="folder of input tables")
    command.add_argument(
        "--output", help="location of the job's tables, or a new result folder"
    )
    command.add_argument("--set", action="append", default=[], metavar="SETTING=VALUE")
    command.add_argument("--rows", type=int, default=30, help="rows to show")

    command = add(sql)
    command.add_argument("statement")
    command.add_argument(
        "--input", required=True, nargs="+", help="folders or output locations"
    )
    command.add_argument("--output", help="new folder for the whole result")
    command.add_argument("--rows", type=int, default=30, help="rows to show")

    add(unused).add_argument("location")
    return parser
