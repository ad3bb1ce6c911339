"""Test the skew-aware operators against naive reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from roomtally.operators.components import connected_components
from roomtally.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    running_max,
    running_sum,
    with_row_number,
    with_rank,
)
from roomtally.operators.skew import HotKeys, salted_join, split_hot_groups
from roomtally.operators.suppression import deduplicate_within_period
from roomtally.operators.velocity import with_sliding_count, with_session_count
from tests.support import assert_rows, at, create_dataframe, collect_sorted_rows

DDL = "key STRING, at TIMESTAMP, id INT, amount INT"
ORDER = {"key": "key", "clock": "at", "tie_breakers": ["id"]}
PERIOD = timedelta(seconds=10)


def timed_rows(seed: int, span_seconds: int) -> list[tuple]:
    """Generate skewed rows sorted by time and id. Keys "hot" and null each get about a third."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["hot", None, f"key{rng.randrange(20)}"]),
            at(seconds=rng.randrange(span_seconds)),
            row_id,
            rng.choice([None, -3, 1, row_id]),
        )
        for row_id in range(600)
    ]
    return sorted(rows, key=lambda row: row[1:3])


@pytest.fixture(params=[1, 25, 400, 4000], ids=lambda seconds: f"within_{seconds}s")
def rows(request) -> list[tuple]:
    return timed_rows(request.param, request.param)


def test_split_hot_groups_keeps_groups_intact(as_if_large):
    rows = timed_rows(0, 100)
    regular_df, hot_df = split_hot_groups(
        create_dataframe(as_if_large, DDL, *rows), ["key"]
    )
    assert_rows(hot_df, [row for row in rows if row[0] in ("hot", None)])
    assert_rows(regular_df, [row for row in rows if row[0] not in ("hot", None)])


def test_small_or_uniform_data_has_no_hot_groups(spark, as_if_large):
    assert (
        split_hot_groups(create_dataframe(spark, DDL, *timed_rows(0, 100)), ["key"])[1]
        is None
    )
    assert (
        split_hot_groups(
            create_dataframe(as_if_large, DDL, *timed_rows(0, 100)), ["id"]
        )[1]
        is None
    )


@pytest.mark.parametrize(("order", "many_ties"), [("id", False), ("constant", True)])
def test_hot_group_is_distributed_across_partitions(as_if_large, order, many_ties):
    df = as_if_large.range(8000).selectExpr("id", "1 AS key", "1 AS constant")
    groups = OrderedGroups.of(df, ["key"], [order], many_ties=many_ties)
    scanned_df = groups.scan(count=running_sum("constant")).rows()
    result_rows = collect_sorted_rows(
        scanned_df.select("count", F.spark_partition_id())
    )
    assert [count for count, _ in result_rows] == list(range(1, 8001))
    assert max(Counter(partition_id for _, partition_id in result_rows).values()) < 1500


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("copies", [0, 2])
def test_with_row_number_avoids_extra_shuffle(as_if_large, capsys, keys, copies):
    rows = timed_rows(0, 100) * copies
    group_counts = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: row[2]):
        group_key = row[: len(keys)]
        group_counts[group_key] += 1
        expected.append((*row, group_counts[group_key]))
    numbered_df = with_row_number(
        create_dataframe(as_if_large, DDL, *rows), ["id"], keys
    )
    assert_rows(numbered_df, expected)
    numbered_df.explain()
    assert not re.search(r"Sort \[.*_place", capsys.readouterr().out)


def test_scan_carries_state_across_slices(either_size):
    rows = timed_rows(0, 100)
    groups = defaultdict(list)
    expected = []
    for row in rows:
        groups[row[0]].append(row)
    for group in groups.values():
        ids = [None, *(row[2] for row in group), None]
        for index, row in enumerate(group):
            amounts = [
                amount for *_, amount in group[: index + 1] if amount is not None
            ]
            total, maximum = (sum(amounts), max(amounts)) if amounts else (None, None)
            expected.append((row[2], total, maximum, ids[index], ids[index + 2]))

    scanned_df = OrderedGroups.of(
        create_dataframe(either_size, DDL, *rows), ["key"], ["at", "id"]
    ).scan(
        total=running_sum("amount"),
        peak=running_max("amount"),
        before=previous_row("id"),
        after=next_row("id"),
    )
    assert_rows(
        scanned_df.rows().select("id", "total", "peak", "before.id", "after.id"),
        expected,
    )


def test_global_rank_and_row_number(either_size):
    scores = [row_id % 7 if row_id % 3 else 0 for row_id in range(200)]
    df = create_dataframe(either_size, "id INT, score INT", *enumerate(scores))
    ranks = [
        (n, score, 1 + sum(s > score for s in scores)) for n, score in enumerate(scores)
    ]
    assert_rows(with_rank(df, "score", ["id"]), ranks)
    numbered_df = with_row_number(df, [F.desc("id")]).select("id", "position")
    assert_rows(numbered_df, [(row_id, 200 - row_id) for row_id in range(200)])


def test_deduplication_period_starts_at_last_accepted_row(either_size, rows):
    last_accepted_at, expected = {}, []
    for row in rows:
        key, ts = row[:2]
        if key not in last_accepted_at or ts - last_accepted_at[key] >= PERIOD:
            last_accepted_at[key] = ts
            expected.append(row)
    deduped_df = deduplicate_within_period(
        create_dataframe(either_size, DDL, *reversed(rows)), "key", "at", PERIOD, ["id"]
    )
    assert_rows(deduped_df, expected)


def test_deduplication_skips_python_loop_for_keys_within_one_period(
    either_size, rows, monkeypatch
):
    captured_rows = []
    monkeypatch.setattr(
        "roomtally.operators.suppression._keep_due",
        lambda df, *_, **__: captured_rows.extend(df.collect()) or df,
    )
    deduped_df = deduplicate_within_period(
        create_dataframe(either_size, DDL, *rows), "key", "at", 100_000 * PERIOD, ["id"]
    )
    assert deduped_df.count() == len({row[0] for row in rows}) and not captured_rows


def test_session_count_resets_after_inactivity_gap(either_size, rows):
    state_by_key, expected = {}, []
    for key, ts, row_id, _ in rows:
        prev_ts, count = state_by_key.get(key, (ts, 0))
        state_by_key[key] = ts, count + 1 if ts - prev_ts < PERIOD else 1
        expected.append((row_id, state_by_key[key][1]))
    counts_df = with_session_count(
        create_dataframe(either_size, DDL, *rows), "n", pause=PERIOD, **ORDER
    )
    assert_rows(counts_df.select("id", "n"), expected)


def test_sliding_count_excludes_window_lower_bound(either_size, rows):
    expected = [
        (
            row_id,
            sum(
                prev_key == key and ts - prev_ts < PERIOD
                for prev_key, prev_ts, *_ in rows[: index + 1]
            ),
        )
        for index, (key, ts, row_id, _) in enumerate(rows)
    ]
    counts_df = with_sliding_count(
        create_dataframe(either_size, DDL, *rows), "n", span=PERIOD, **ORDER
    )
    assert_rows(counts_df.select("id", "n"), expected)


def test_connected_components_handles_chain_star_cycle_and_degenerate_edges(
    either_size,
):
    chain = [(node + 1, node) for node in range(100, 160)]
    star = [(250, leaf) for leaf in range(200, 250)]
    cycle = [(1, 2), (2, 3), (3, 1), (2, 1), (1, 1)]
    edges_df = create_dataframe(
        either_size, "a INT, b INT", *chain, *star, *cycle, (7, 7), (8, None)
    )
    components = [range(100, 161), range(200, 251), range(1, 4)]
    expected = [(node, nodes[0], len(nodes)) for nodes in components for node in nodes]
    assert_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(either_size, how):
    skewed_df = create_dataframe(either_size, DDL, *timed_rows(0, 100)).repartition(8)
    notes = [
        ("hot", "first"),
        ("hot", "second"),
        (None, "null"),
        ("key1", "rare"),
        ("no", "idle"),
    ]
    lookup_df = create_dataframe(either_size, "key STRING, note STRING", *notes)
    assert_rows(
        salted_join(skewed_df, lookup_df, "key", how),
        collect_sorted_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_identical_rows_across_partitions(as_if_large):
    skewed_df = as_if_large.range(0, 9000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0L, id) AS key"
    )
    joined_df = salted_join(skewed_df, as_if_large.range(9000).toDF("key"), "key")
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    partition_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert partition_counts.total() == 3000 and max(partition_counts.values()) <= 1500


@pytest.mark.parametrize(("key_type", "how"), [("INT", "inner"), ("BIGINT", "full")])
def test_salted_join_rejects_mismatched_key_types_and_full_join(spark, key_type, how):
    with pytest.raises(ValueError):
        HotKeys(["key"], {}).join(
            create_dataframe(spark, "key BIGINT"),
            create_dataframe(spark, f"key {key_type}"),
            how,
        )
