"""Test that loads deduplicate new ids, quarantine invalid rows and are idempotent."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from roomtally.plans import loading
from roomtally.plans.loading import (
    load_deliveries,
    load_raw_bookings,
    load_raw_clicks,
    rejects_table,
)
from roomtally.plans.staging import RAW_TABLES
from roomtally.sources.store import TableStore
from tests.records import booking, impression
from tests.support import assert_rows, at, append_records, collect_sorted_rows


def offered(feed_id, hour_offset, row):
    return row | {"feed_id": feed_id, "delivered_at": at(hours=hour_offset)}


def test_load_inserts_earliest_valid_record_and_never_overwrites(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "raw")
    append_records(tmp_path, "bookings", [booking("stored", "1")])
    invalid_record = offered(2, 1, booking("new", None))
    feed = [
        offered(1, 1, booking("stored", "2")),
        invalid_record,
        invalid_record,
        offered(3, 3, booking("new", "3")),
        offered(5, 2, booking("new", "5")),
        offered(4, 2, booking("new", "4")),
    ]
    append_records(tmp_path, "booking_feed", feed)
    load_raw_bookings(spark, data_dir, output_dir)
    append_records(
        tmp_path,
        "booking_feed",
        [offered(6, 0, booking("new")), offered(7, 9, booking(""))],
    )

    loaded_df = load_raw_bookings(spark, data_dir, output_dir)
    expected = [("stored", 1, at()), ("new", 4, at(hours=2)), ("", 100, at(hours=9))]
    assert_rows(
        loaded_df.select("booking_id", "total_price_usd", "loaded_at"), expected
    )
    rejects_df = TableStore(spark, output_dir).read(rejects_table("bookings"))
    assert_rows(
        rejects_df.select("feed_id", "reject_reason"), [(2, "total_price_usd is null")]
    )


def test_load_deliveries_is_idempotent(spark, messy_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table_names = [*RAW_TABLES, *map(rejects_table, RAW_TABLES)]
    load_deliveries(store, messy_dir)
    before = {name: collect_sorted_rows(store.read(name)) for name in table_names}
    load_deliveries(store, messy_dir)
    assert all(before.values())
    assert {
        name: collect_sorted_rows(store.read(name)) for name in table_names
    } == before


def test_initial_load_accepts_click_delivered_before_its_impression(spark, tmp_path):
    lines = [
        ("clicks", "c1,i1,2024-01-10T12:00:00Z,guest,"),
        ("clicks", "c2,i2,2024-01-10T12:00:00Z,guest,"),
        (
            "impressions",
            "i1,2024-01-10T12:00:00Z,P1,Adwise,map_pin,Harbour Inn,Norland,1.5",
        ),
    ]
    records = [
        {
            "line_id": n,
            "feed": feed,
            "file_name": "a.csv",
            "delivered_at": at(days=n),
            "line": line,
        }
        for n, (feed, line) in enumerate(lines)
    ]
    append_records(tmp_path, "ad_feed_lines", records)
    assert_rows(
        load_raw_clicks(spark, str(tmp_path)), [("c1", "i1", at(), "guest", None, at())]
    )


def test_impression_and_click_loads_share_one_lookup(
    either_size, tmp_path, monkeypatch
):
    # Synthetic edge cases: null and duplicate ids, a malformed bid and a null line.
    existing_ids = ["old", "old", "again", "unnamed", None]
    bids = [("again", 2), ("new", 3), ("new", 4), ("bad", "x"), ("", 5)]
    clicked_ids = ["old", "old", "again", "new", "bad", "absent", ""]
    common_fields = "2024-01-10T12:00:00Z,P1,Adwise,map_pin,Harbour Inn,Norland"
    lines = [
        *(("impressions", f"{key},{common_fields},{bid}") for key, bid in bids),
        *(
            ("clicks", f"c{n},{key},2024-01-10T12:00:00Z,guest,")
            for n, key in enumerate(clicked_ids)
        ),
        ("clicks", None),
    ]
    records = [
        {
            "line_id": n,
            "feed": feed,
            "file_name": "a.csv",
            "delivered_at": at(),
            "line": line,
        }
        for n, (feed, line) in enumerate(lines)
    ]
    append_records(tmp_path, "ad_impressions", map(impression, existing_ids))
    append_records(tmp_path, "ad_feed_lines", records * 2)
    lookup_spy = Mock(wraps=loading.narrow_to_keys)
    monkeypatch.setattr(loading, "narrow_to_keys", lookup_spy)

    store = TableStore(either_size, str(tmp_path / "raw"))
    for load_count in (1, 2):
        load_deliveries(store, str(tmp_path), ["ad_clicks"])
        impressions_df = store.read("ad_impressions").select(
            "impression_id", "bid_amount_usd"
        )
        assert_rows(impressions_df, [*((key, 1) for key in existing_ids), ("new", 3)])
        assert_rows(
            store.read("ad_clicks").select("impression_id"), zip(clicked_ids[:4])
        )
        assert_rows(
            store.read(rejects_table("ad_clicks")).select("line_id"), zip(range(9, 13))
        )
        assert [call.args[1] for call in lookup_spy.call_args_list].count(
            "impression_id"
        ) == load_count


def test_impressions_are_not_committed_if_click_load_fails(spark, tmp_path):
    append_records(tmp_path, "ad_impressions", [impression("i1")])
    append_records(tmp_path, "ad_feed_lines", [])
    # Simulate a corrupt Parquet file.
    (tmp_path / "ad_clicks.parquet").write_text("this is not Parquet")
    store = TableStore(spark, str(tmp_path / "raw"))
    with pytest.raises(Py4JJavaError, match="ad_clicks"):
        load_deliveries(store, str(tmp_path), ["ad_clicks"])
    assert not store.snapshot().tables
