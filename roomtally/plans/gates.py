"""Data quality checks for the raw, staging and mart tables, named ``table.column.rule_type``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roomtally.operators.union import union_tables
from roomtally.plans.marts import FACT, HOTELS, PARTNERS, Marts
from roomtally.plans.staging import STAGING_FILTERS, RawTables
from roomtally.quality import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    Rule,
    Unique,
    run_checks,
)
from roomtally.sources.schemas import PAYMENT_METHODS, PRIMARY_KEYS, ROOM_TYPES

MART_RULES = {
    FACT: [
        NotNull("performance_key"),
        Unique("performance_key"),
        AcceptedRange("ctr", 0, 1),
        AcceptedRange("revenue", 0),
        AcceptedRange("roas", 0),
    ],
    HOTELS: [NotNull("hotel_id"), Unique("hotel_id"), NotNull("hotel_name")],
    PARTNERS: [NotNull("partner_id"), Unique("partner_id")],
}

_RULE_TYPE_NAMES = {
    NotNull: "not_null",
    Unique: "unique",
    AcceptedValues: "accepted_values",
    AcceptedRange: "accepted_range",
    Relationships: "relationships",
}


def build_staging_suite(raw: RawTables, value_severity: str = "error") -> list[Check]:
    """Build the checks that gate the mart build.

    Primary key violations would cause join fan-out, so they always abort a run. Unexpected values
    and orphan clicks only reduce report accuracy, so ``value_severity`` can downgrade them to
    warnings.
    """
    checks = []
    for name, table in raw.by_name().items():
        key_rules = [NotNull(PRIMARY_KEYS[name]), Unique(PRIMARY_KEYS[name])]
        checks += _build_checks(name, table, key_rules)
        # Staging filters rows without changing keys, so both layers can share one key shuffle.
        checks += _build_checks(
            f"stg_{name}", table, key_rules, where=STAGING_FILTERS[name]
        )
    value_rules = [
        AcceptedValues("payment_method", PAYMENT_METHODS),
        AcceptedValues("room_type", ROOM_TYPES),
    ]
    has_impression = Relationships(
        "impression_id",
        raw.ad_impressions,
        "impression_id",
        parent_condition=STAGING_FILTERS["ad_impressions"],
    )
    return [
        *checks,
        *_build_checks("bookings", raw.bookings, [NotNull("total_price_usd")]),
        *_build_checks(
            "stg_bookings", raw.stg_bookings, value_rules, severity=value_severity
        ),
        *_build_checks(
            "stg_ad_clicks",
            raw.stg_ad_clicks,
            [has_impression],
            severity=value_severity,
        ),
    ]


def build_mart_suite(marts: Marts | Mapping[str, DataFrame]) -> list[Check]:
    """Build the checks for the fact and dimension tables."""
    return [
        check
        for name in MART_RULES
        for check in _build_checks(name, marts[name], MART_RULES[name])
    ]


def mart_check_names() -> list[str]:
    """Return the mart check names without requiring the marts to exist."""
    return [
        _check_name(table_name, rule)
        for table_name, rules in MART_RULES.items()
        for rule in rules
    ]


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each staging check on the input tables in ``data_dir``."""
    return _get_check_results(build_staging_suite(RawTables.read(spark, data_dir)))


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each check on the stored marts, or on marts derived from the inputs."""
    return _get_check_results(build_mart_suite(Marts.at(spark, data_dir)))


def repeated_mart_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that fail the marts' uniqueness checks, with their row counts."""
    duplicates_by_check = {
        check.name: check.failing_rows().toDF("key", "n_records")
        for check in build_mart_suite(Marts.at(spark, data_dir))
        if isinstance(check.rule, Unique)
    }
    return union_tables(duplicates_by_check, source_column="check_name")


def _check_name(table_name: str, rule: Rule) -> str:
    return f"{table_name}.{rule.column}.{_RULE_TYPE_NAMES[type(rule)]}"


def _build_checks(
    table_name: str, df: DataFrame, rules: Iterable[Rule], **options: Any
) -> list[Check]:
    return [Check(_check_name(table_name, rule), df, rule, **options) for rule in rules]


def _get_check_results(checks: list[Check]) -> DataFrame:
    return run_checks(checks).selectExpr(
        "check_name", "failures", "status = 'pass' AS passed"
    )
