"""Register tables and models as temporary views for querying with Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roomtally.plans.attribution import attribute_clicks
from roomtally.plans.staging import RAW_TABLES, RawTables
from roomtally.sources.inputs import has_table, read_table
from roomtally.sources.schemas import TABLES
from roomtally.sources.store import TableStore


def register_views(spark: SparkSession, *locations: str) -> list[str]:
    """Register a temporary view per input or published table at ``locations``; return the names.

    Later locations take precedence on name conflicts. A location with all three raw tables also
    provides their staged views and ``click_attribution``, none of which is materialized.
    """
    views = {}
    for location in locations:
        snapshot = TableStore(spark, location).snapshot()
        input_names = [name for name in TABLES if has_table(spark, location, name)]
        tables = {name: read_table(spark, location, name) for name in input_names}
        tables |= {name: snapshot.read(name) for name in snapshot.tables}
        if all(name in tables for name in RAW_TABLES):
            raw = RawTables.of(tables.get)
            tables |= {
                "stg_bookings": raw.stg_bookings,
                "stg_ad_impressions": raw.stg_ad_impressions,
                "stg_ad_clicks": raw.stg_ad_clicks,
                "click_attribution": attribute_clicks(raw),
            }
        views |= tables
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return sorted(views)
