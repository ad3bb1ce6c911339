"""Tests for the physical plan properties required to scale to large tables."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from roomtally.jobs import discover_jobs, manages_output_tables
from roomtally.operators.joins import BROADCAST_KEY_LIMIT
from roomtally.plans.attribution import click_attribution
from roomtally.plans.gates import mart_checks, staging_checks, build_staging_suite
from roomtally.plans.marts import ad_performance
from roomtally.plans.staging import RawTables
from roomtally.quality import run_checks
from roomtally.reports.audits import check_accepted_range, check_relationships_where
from roomtally.reports.returns import partner_ctr_roas
from roomtally.reports.warehouse import stream_batch_reconciliation
from tests.records import click, impression, raw_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    collect_sorted_rows,
    session_with,
)

REPORTS = [
    name for name, job in discover_jobs().items() if not manages_output_tables(job)
]

FORCE_SKEW_JOIN_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan, table):
    return [node for node in plan.split("\n\n") if f"{table}.parquet" in node]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_unpartitioned_windows(
    spark, messy_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, messy_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"windowspecdefinition\([^,]+ (ASC|DESC)", plan)


def test_impression_scans_use_predicate_pushdown_and_column_pruning(
    spark, messy_dir, plan_of
):
    scans = find_table_scans(
        plan_of(partner_ctr_roas(spark, messy_dir)), "ad_impressions"
    )
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(bid_amount_usd" in scan and "hotel_name" not in scan


def test_range_audit_pushes_filter_down_to_scan(spark, messy_dir, plan_of):
    (scan,) = find_table_scans(
        plan_of(check_accepted_range(spark, messy_dir)), "ad_impressions"
    )
    assert "LessThan(bid_amount_usd" in scan


def test_no_broadcast_above_size_thresholds(as_if_large, messy_dir, plan_of):
    for job in (click_attribution, staging_checks, mart_checks):
        assert "Broadcast" not in plan_of(job(as_if_large, messy_dir))


def test_staging_checks_scan_impressions_once(spark, messy_dir, plan_of):
    assert (
        len(
            find_table_scans(
                plan_of(staging_checks(spark, messy_dir)), "ad_impressions"
            )
        )
        == 1
    )


def test_mart_checks_compute_each_mart_once(spark, messy_dir, plan_of):
    fact_and_hotel_dim_scans = 2
    plan = plan_of(mart_checks(spark, messy_dir))
    assert len(find_table_scans(plan, "bookings")) == fact_and_hotel_dim_scans


def test_bucketed_impressions_are_joined_and_checked_without_a_shuffle(
    as_if_large, messy_dir, plan_of
):
    unbucketed = RawTables.read(as_if_large, messy_dir)
    unbucketed.ad_impressions.write.bucketBy(8, "impression_id").saveAsTable(
        "bucketed_impressions"
    )
    bucketed = replace(
        unbucketed, ad_impressions=as_if_large.table("bucketed_impressions")
    )

    def count_shuffles_saved(query):
        before, after = (
            plan_of(query(raw)).count(") Exchange") for raw in (unbucketed, bucketed)
        )
        return before - after

    assert count_shuffles_saved(ad_performance) == 1
    assert count_shuffles_saved(lambda raw: run_checks(build_staging_suite(raw))) == 1
    assert_rows(
        ad_performance(bucketed), collect_sorted_rows(ad_performance(unbucketed))
    )


def test_message_json_is_parsed_once(spark, messy_dir, plan_of):
    assert (
        plan_of(stream_batch_reconciliation(spark, messy_dir)).count("from_json(") == 1
    )


@pytest.mark.parametrize("job", [click_attribution, check_relationships_where])
@pytest.mark.parametrize("broadcast_keys", ["0", "1000"])
def test_skewed_join_partitions_are_split(
    spark, messy_dir, plan_of, job, broadcast_keys
):
    session = session_with(
        spark, FORCE_SKEW_JOIN_SETTINGS | {BROADCAST_KEY_LIMIT.setting: broadcast_keys}
    )
    result = job(session, messy_dir)
    result.collect()
    assert "skew=true" in plan_of(result)


def test_totals_scan_impressions_once(either_size, messy_dir, plan_of):
    assert (
        len(
            find_table_scans(
                plan_of(partner_ctr_roas(either_size, messy_dir)), "ad_impressions"
            )
        )
        == 1
    )


def test_fact_uses_skew_join_for_impression_with_many_bookings(spark, plan_of):
    clicks = [click(f"c{n}", f"i{n % 3 and n}", f"b{n}") for n in range(600)]
    impressions = [impression(f"i{n}") for n in range(600)]
    fact = ad_performance(
        raw_tables(
            session_with(spark, FORCE_SKEW_JOIN_SETTINGS), [], impressions, clicks
        )
    )
    assert [(row.impressions, row.clicks, row.bookings) for row in fact.collect()] == [
        (600,) * 3
    ]
    assert "Join(skew=true) Inner" in plan_of(fact)
