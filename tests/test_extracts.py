"""Tests for reports that discover their columns or tables at runtime."""

from __future__ import annotations

from roomtally.reports.extracts import union_click_logs
from roomtally.reports.feed import find_country_mismatches, pivot_discovered_values
from tests.support import NOON, assert_rows, append_records, create_dataframe


def test_pivot_assigns_unique_column_names_to_discovered_values(spark, tmp_path):
    countries = [
        "Nor land",
        "Nor land",
        "nor-land",
        "",
        "Room Type",
        "nor_land_5",
        None,
    ]
    rows = [{"room_type": "Suite", "country": country} for country in countries] + [{}]
    append_records(
        tmp_path,
        "booking_feed",
        [row | {"feed_id": 1, "delivered_at": NOON} for row in rows],
    )
    columns = [
        (1, "nor_land", "Nor land", 2),
        (2, "_2", "", 1),
        (3, "room_type_3", "Room Type", 1),
        (4, "nor_land_4", "nor-land", 1),
        (5, "nor_land_5", "nor_land_5", 1),
    ]
    expected = [("Suite", *cell) for cell in columns] + [
        (None, *cell[:3], 0) for cell in columns
    ]
    assert_rows(pivot_discovered_values(spark, str(tmp_path)), expected)


def test_pivot_returns_no_rows_for_empty_input(spark, empty_dir):
    pivot_df = pivot_discovered_values(spark, empty_dir)
    assert pivot_df.collect() == [] and pivot_df.dtypes[-1] == ("n_rows", "bigint")


def test_reports_country_mismatches_only_for_hotels_unique_in_seed(spark, tmp_path):
    seed_path = tmp_path / "hotels.csv"
    seed_path.write_text(
        "hotel_no,hotel_name,country,latitude,longitude\n"
        '007," The ""Old"" Mill, Dale ",Éastmark,1,\n'
        "2,Twin,Norland,0,0\n3,Twin,Éastmark,0,0\n4,Nowhere,,0,0\n",
        "utf-8",
    )
    hotel = ' The "Old" Mill, Dale '
    rows = [(1, hotel, "éastmark")] * 2 + [(2, hotel, "Éastmark"), (3, hotel, None)]
    rows += [
        (4, name, "Elsewhere") for name in (hotel.strip(), "Twin", "Nowhere", None)
    ]
    feed_df = create_dataframe(
        spark, "feed_id BIGINT, hotel_name STRING, country STRING", *rows
    )
    expected = [(1, "007", hotel, 1.0, None, "éastmark", "Éastmark")] * 2
    assert_rows(find_country_mismatches(feed_df, str(seed_path)), expected)


def test_union_click_logs_excludes_backup_tables(spark):
    spark.sql("CREATE SCHEMA monthly_logs")
    tables = {"click_log_01": "1 AS a", "click_log_02": "2 AS a, 'x' AS b"}
    for name, columns in (
        tables | {"click_log_backup": "3 AS a", "other": "4 AS a"}
    ).items():
        spark.sql(f"SELECT {columns}").write.saveAsTable(f"monthly_logs.{name}")
    expected = [("click_log_01", 1, None), ("click_log_02", 2, "x")]
    assert_rows(union_click_logs(spark, "monthly_logs"), expected)
