"""The daily pipeline: validate the staged tables, then build and validate the marts on success."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators.union import union_all
from roomtally.plans.gates import (
    mart_check_names,
    build_mart_suite,
    build_staging_suite,
)
from roomtally.plans.incremental import merge_recent_days
from roomtally.plans.loading import IngestConfig, load_deliveries
from roomtally.plans.marts import FACT, MARTS, FactBuild, publish_marts, rebuild_fact
from roomtally.plans.staging import RAW_TABLES, RawTables
from roomtally.quality import Check, run_checks
from roomtally.session import run_concurrently, create_small_dataframe
from roomtally.sources.store import Snapshot, TableStore

DELIVERY_CUTOFFS = (datetime(2024, 3, 12, tzinfo=UTC),)

# A zero-length time window that matches no deliveries.
_EMPTY_DELIVERY_WINDOW = (datetime(1970, 1, 1, tzinfo=UTC),) * 2

_STEP_SCHEMA = "step_name STRING, n BIGINT, status STRING"


class StepResult(NamedTuple):
    """The result of one pipeline step.

    For a check, ``n`` is the failure count and ``status`` is ``pass``, ``warn`` or ``fail``. For a
    mart, ``n`` is the row count and ``status`` is ``built``. If the run aborts, the remaining steps
    are ``skipped``.
    """

    step_name: str
    n: int | None
    status: str


def run_daily(
    raw: RawTables,
    store: TableStore,
    value_severity: str = "error",
    build_fact: FactBuild = rebuild_fact,
) -> list[StepResult]:
    """Run the daily pipeline and return the result of each step.

    If a staging check fails, nothing is written and the existing marts are unchanged. A failed
    mart check is reported but does not roll back the build.
    """
    steps = _run_check_steps(build_staging_suite(raw, value_severity))
    build_step_names = [f"build.{name}" for name in MARTS]
    if any(step.status == "fail" for step in steps):
        return steps + [
            StepResult(name, None, "skipped")
            for name in build_step_names + mart_check_names()
        ]

    publish_marts(store, raw, build_fact)
    snapshot = store.snapshot()
    marts = {name: snapshot.read(name) for name in MARTS}
    *row_counts, mart_steps = run_concurrently(
        store.spark,
        [
            *(mart.count for mart in marts.values()),
            lambda: _run_check_steps(build_mart_suite(marts)),
        ],
    )
    return (
        steps
        + [
            StepResult(name, count, "built")
            for name, count in zip(build_step_names, row_counts)
        ]
        + mart_steps
    )


def load_and_merge(
    spark: SparkSession,
    data_dir: str,
    output: str,
    ingest_config: IngestConfig = IngestConfig(),
) -> list[StepResult]:
    """Load the deliveries in ``data_dir``, then run the pipeline with an incremental fact merge.

    Raw tables and marts are both stored at ``output``. A failed check does not roll back the load.
    """
    store = TableStore(spark, output)
    load_deliveries(store, data_dir, intake=ingest_config)
    return run_daily(
        RawTables.verified(spark, output), store, build_fact=merge_recent_days
    )


def daily_run_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_at: Sequence[datetime] = DELIVERY_CUTOFFS,
    table_prefix: str = "vetted_",
    feed_prefix: str = "next_",
) -> DataFrame:
    """Execute consecutive daily runs and return their step results and post-run stored totals.

    The first run loads only the initial tables. Later runs load the feeds in batches split at the
    ``cut_at`` timestamps.
    """
    store, rows = TableStore(spark, output), []
    for run_no, window in enumerate(
        [_EMPTY_DELIVERY_WINDOW, *pairwise([None, *sorted(cut_at), None])], 1
    ):
        ingest_config = IngestConfig(table_prefix, feed_prefix, *window)
        steps = load_and_merge(spark, data_dir, store.location, ingest_config)
        totals = _compute_stored_totals(store.snapshot())
        rows += [(run_no, *step, *totals) for step in steps]
    totals_schema = (
        "raw_rows BIGINT, fact_spend DECIMAL(20, 4), fact_revenue DECIMAL(20, 2)"
    )
    return create_small_dataframe(
        spark, rows, f"run_no INT, {_STEP_SCHEMA}, {totals_schema}"
    )


def daily_run_gated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline from ``data_dir`` to ``output``, aborting if any staging check fails."""
    return _run_daily_from_dir(spark, data_dir, output, value_severity="error")


def daily_run_warn_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline from ``data_dir`` to ``output``, treating invalid values as warnings.

    Primary key violations still abort the run.
    """
    return _run_daily_from_dir(spark, data_dir, output, value_severity="warn")


def _run_daily_from_dir(
    spark: SparkSession, data_dir: str, output: str | None, value_severity: str
) -> DataFrame:
    raw = RawTables.verified(spark, data_dir)
    steps = run_daily(raw, TableStore(spark, output), value_severity)
    return create_small_dataframe(spark, steps, _STEP_SCHEMA)


def _compute_stored_totals(snapshot: Snapshot) -> tuple[int, Decimal, Decimal]:
    """Return the total raw row count and the fact table's total spend and revenue."""
    raw_row_count = union_all(
        snapshot.read(name).select() for name in RAW_TABLES
    ).count()
    if FACT not in snapshot:
        return raw_row_count, Decimal(), Decimal()
    fact_totals = snapshot.read(FACT).selectExpr(
        "zeroifnull(sum(spend))", "zeroifnull(sum(revenue))"
    )
    return raw_row_count, *fact_totals.first()


def _run_check_steps(checks: Sequence[Check]) -> list[StepResult]:
    steps_by_name = {
        name: StepResult(name, failures, "fail" if status == "error" else status)
        for name, failures, status in run_checks(checks).collect()
    }
    return [steps_by_name[check.name] for check in checks]
