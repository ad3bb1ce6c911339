"""Tests that the table store commits multi-table updates atomically."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roomtally.sources.filesystem import FileSystem
from roomtally.sources.store import FOLDERS_PER_MERGE, DayPartitioning, TableStore
from tests.support import assert_rows, create_dataframe, session_with

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
BY_DAY = DayPartitioning("day")


@pytest.fixture
def store(spark, tmp_path):
    session = session_with(spark, {FOLDERS_PER_MERGE.setting: "3"})
    return TableStore(session, str(tmp_path / "odd name, v1"))


def days(store, *rows):
    return create_dataframe(store.spark, "day DATE, n INT", *rows)


def test_uncommitted_writes_are_invisible_to_other_readers(store):
    with store.update() as update:
        update.append("sales", days(store, (MONDAY, 1)))
        assert_rows(update.read("sales"), [(MONDAY, 1)])
        with pytest.raises(LookupError, match="sales"):
            store.read("sales")
    assert_rows(store.read("sales"), [(MONDAY, 1)])


def test_failed_write_leaves_all_tables_unchanged(store):
    with store.update() as update:
        update.replace("sales", days(store, (MONDAY, 1)))
    with pytest.raises(PySparkException), store.update() as update:
        update.replace("sales", days(store, (MONDAY, 2)))
        update.replace(
            "costs", store.spark.range(1).selectExpr("int(raise_error('lost')) AS n")
        )
    assert_rows(store.read("sales"), [(MONDAY, 1)])
    assert "costs" not in store.snapshot()


def test_reader_keeps_its_snapshot_when_table_is_replaced(store):
    with store.update() as update:
        update.replace("sales", days(store, (MONDAY, 1)))
    original_df = store.read("sales")
    with store.update() as update:
        update.replace("sales", original_df.selectExpr("day", "n + 1 AS n"))
    assert_rows(original_df, [(MONDAY, 1)])
    assert_rows(store.read("sales"), [(MONDAY, 2)])
    assert [Path(path).name[:8] for path in store.unused_folders()] == ["write=v1"]


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.update() as slow_update:
        slow_update.notes["by"] = "slow"
        with store.update() as quick_update:
            quick_update.notes["by"] = "quick"
    assert store.snapshot().notes == {"by": "quick"}


def test_replace_days_does_not_rewrite_other_partitions(store):
    with store.update() as update:
        df = days(store, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4))
        update.append("sales", df, BY_DAY)
    monday_files = store.read("sales", [MONDAY]).inputFiles()
    with store.update() as update:
        update.replace_days(
            "sales", days(store, (TUESDAY, 5)), BY_DAY, [TUESDAY, WEDNESDAY]
        )

    assert_rows(store.read("sales"), [(MONDAY, 1), (TUESDAY, 5), (None, 4)])
    assert_rows(store.read("sales", [WEDNESDAY]), [])
    assert store.read("sales", [MONDAY]).inputFiles() == monday_files
    assert store.snapshot().days("sales") == ["2024-01-01", "2024-01-02"]
    unused = [Path(path).name for path in store.unused_folders()]
    assert unused == ["day=2024-01-02", "day=2024-01-03"]


def test_write_parallelism_scales_with_partition_size(store):
    store.spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000")
    ids_df = store.spark.range(9000, numPartitions=8)
    df = ids_df.selectExpr("DATE'2024-01-01' + int(id > 0) AS day", "id")
    with store.update() as update:
        update.append("sales", df, BY_DAY)
    assert len(store.read("sales", [MONDAY]).inputFiles()) == 1
    assert len(store.read("sales", [TUESDAY]).inputFiles()) == 8


@pytest.mark.parametrize("by_day", [BY_DAY, DayPartitioning("day", writers=4)])
def test_small_day_partitions_have_one_file_regardless_of_shuffle_partitions(
    store, by_day
):
    store.spark.conf.set("spark.sql.shuffle.partitions", "2000")
    df = store.spark.range(900).selectExpr(
        "DATE'2024-01-01' + int(id % 3) AS day", "id"
    )
    with store.update() as update:
        update.append("sales", df, by_day)
    assert len(store.read("sales").inputFiles()) == 3


def test_append_rejects_schema_or_partitioning_mismatch(store):
    with store.update() as update:
        update.append("sales", days(store, (MONDAY, 1)))
        with pytest.raises(ValueError, match="does not fit"):
            update.append("sales", days(store).selectExpr("day", "string(n)"))
        with pytest.raises(ValueError, match="does not fit"):
            update.append("sales", days(store), BY_DAY)


@pytest.mark.parametrize("by_day", [None, BY_DAY])
def test_compaction_merges_folders_and_preserves_rows(store, by_day):
    with store.update() as update:
        for n in range(10):
            update.append("sales", days(store, (MONDAY, n)), by_day)
            update.compact("sales")
    assert [folder.merges for folder in store.snapshot().tables["sales"].folders] == [
        2,
        0,
    ]
    assert_rows(store.read("sales"), [(MONDAY, n) for n in range(10)])


def test_compacted_rows_share_latest_expiry_time(store):
    with store.update() as update:
        for now in (0, 1, 2, 11):
            update.append_expiring(
                "seen", days(store, (MONDAY, now)), now, expires_us=now + 10
            )
            update.compact("seen")
        assert update.read("seen").count() == 4
        update.append_expiring("seen", days(store), now_us=12, expires_us=22)
    assert_rows(store.read("seen"), [(MONDAY, 11)])


def test_large_partition_is_compacted_in_parallel_after_small_write(store):
    store.spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000")
    monday = F.lit(MONDAY)
    with store.update() as update:
        for num_rows, num_writers in [(9000, None), (9000, None), (1, 4)]:
            update.append(
                "sales",
                store.spark.range(num_rows),
                DayPartitioning("day", num_writers, of=monday),
            )
        update.compact("sales")
    compacted_df = store.read("sales", [MONDAY])
    assert (
        len(store.snapshot().tables["sales"].folders)
        == 1
        < len(compacted_df.inputFiles())
    )
    assert (compacted_df.columns, compacted_df.count()) == (["id"], 18_001)


def test_compaction_preserves_sort_order(store):
    with store.update() as update:
        for start in (2, 1, 0):
            update.append("ids", store.spark.range(start, 30, 3), sorted_by="id")
        update.compact("ids")
    assert [row.id for row in store.read("ids").collect()] == list(range(30))


def test_latest_version_is_found_without_directory_listing(store, monkeypatch):
    monkeypatch.delattr(FileSystem, "_entries")
    for version in range(1, 40):
        with store.update() as update:
            update.notes["count"] = version
        assert TableStore(store.spark, store.location).snapshot().version == version
