"""Skew-tolerant window functions over groups of any size, including a whole table as one group.

A standard window sorts each group in a single task. Here, hot groups are instead range-partitioned
into consecutive slices. The window runs within each slice, and a one-row summary per slice supplies
the contribution of the other slices. The results match those of a standard window, which is still
used for all other groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName, as_column
from roomtally.operators.skew import split_hot_groups
from roomtally.operators.union import union_all
from roomtally.session import checkpoint


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed slice by slice.

    ``within`` computes a row's local value within its slice, and ``summary`` aggregates a slice.
    ``across`` computes each slice's carry value from the ordered summaries, and ``combine`` merges
    the local and carry values into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> WindowScan:
    """Build a scan for the sum of ``value`` up to and including each row."""
    return _cumulative_scan(
        F.sum, value, lambda local, carry: F.coalesce(carry + local, local, carry)
    )


def running_max(value: ColumnOrName) -> WindowScan:
    """Build a scan for the maximum ``value`` up to and including each row."""
    return _cumulative_scan(F.max, value, F.greatest)


def row_number() -> WindowScan:
    """Build a scan for the 1-based row number, as a 64-bit integer."""
    return running_sum(F.lit(1))


def previous_row(*columns: ColumnOrName) -> WindowScan:
    """Build a scan for the previous row's ``columns`` as a struct; null for a group's first row."""
    return _offset_scan(F.lag, F.max_by, F.struct(*columns))


def next_row(*columns: ColumnOrName) -> WindowScan:
    """Build a scan for the next row's ``columns`` as a struct; null for a group's last row."""
    return _offset_scan(F.lead, F.min_by, F.struct(*columns))


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped and ordered rows, ready for window scans. Create with ``OrderedGroups.of``."""

    window: WindowSpec
    ordinary: DataFrame | None
    sliced: DataFrame | None
    slices: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        *,
        many_ties: bool = False,
        row_count: int | None = None,
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``, or treat it as a single group if ``keys`` is empty.

        Set ``many_ties`` if many rows in a group may share an ``order_by`` value, so that tied rows
        are also distributed across slices. Pass an approximate ``row_count`` to avoid a count.
        """
        ordinary_df, hot_df = (
            split_hot_groups(df, keys, row_count) if keys else (None, df)
        )
        window = Window.partitionBy(*keys).orderBy(*order_by)
        if hot_df is None:
            return cls(window, ordinary_df, None, 0)
        sliced_df = _slice(hot_df, keys, order_by, many_ties)
        return cls(
            window, ordinary_df, sliced_df, max(sliced_df.rdd.getNumPartitions(), 1)
        )

    def scan(self, **scans: WindowScan) -> OrderedGroups:
        """Add one column per scan. Later calls can reference columns added by earlier ones."""
        ordinary, sliced = self.ordinary, self.sliced
        if ordinary is not None:
            ordinary = _scan_within_slices(ordinary, self.window, scans)
        if sliced is not None:
            slice_window = Window.partitionBy("_slice", "_group").orderBy("_place")
            scanned = _scan_within_slices(
                sliced.repartitionById(self.slices, "_slice"), slice_window, scans
            )
            sliced = (
                _combine_across_slices(scanned, sliced, scans)
                if self.slices > 1
                else scanned
            )
        return replace(self, ordinary=ordinary, sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by scans."""
        dfs = [df for df in (self.ordinary, self.sliced) if df is not None]
        return union_all(df.drop("_group", "_slice", "_place") for df in dfs)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``, within each group or over the whole table."""
    groups = OrderedGroups.of(df, keys, order_by)
    numbered = replace(groups, sliced=None).scan(position=row_number())
    if groups.sliced is not None:
        numbered = replace(
            numbered, sliced=_add_row_numbers_from_offsets(groups.sliced)
        )
    return numbered.rows()


def with_rank(df: DataFrame, measure: str, tie_breakers: Sequence[str]) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a higher ``measure``.

    ``tie_breakers`` must uniquely identify a row. They only distribute tied rows across tasks.
    """
    previous = F.col("_previous")
    is_new_rank = previous.isNull() | ~previous[measure].eqNullSafe(F.col(measure))
    return (
        OrderedGroups.of(df, [], [F.desc(measure), *tie_breakers])
        .scan(_position=row_number(), _previous=previous_row(measure))
        .scan(rank=running_max(F.when(is_new_rank, F.col("_position"))))
        .rows()
        .drop("_position", "_previous")
    )


def _cumulative_scan(
    aggregate: Callable[[Column], Column],
    value: ColumnOrName,
    combine: Callable[[Column, Column], Column],
) -> WindowScan:
    agg_expr = aggregate(as_column(value))
    start = Window.unboundedPreceding
    return WindowScan(
        within=lambda window: agg_expr.over(
            window.rowsBetween(start, Window.currentRow)
        ),
        summary=agg_expr,
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=combine,
    )


def _offset_scan(
    shift: Callable[[Column], Column],
    boundary_agg: Callable[[Column, str], Column],
    row: Column,
) -> WindowScan:
    return WindowScan(
        within=lambda window: shift(row).over(window),
        summary=boundary_agg(row, "_place"),
        across=lambda summary, window: shift(summary).over(window),
        combine=F.coalesce,
    )


def _slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    many_ties: bool,
) -> DataFrame:
    """Sort into balanced range partitions and add ``_group``, ``_slice`` and ``_place``.

    Row and partition IDs could change if a lost task were recomputed, so each is checkpointed
    before anything depends on it.
    """
    if many_ties:
        df = checkpoint(df.withColumn("_tie", F.monotonically_increasing_id()))
        order_by = [*order_by, "_tie"]
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    slice_columns = {
        "_group": F.struct(*keys) if keys else F.lit(0),
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(slice_columns).drop("_tie"))


def _add_row_numbers_from_offsets(df: DataFrame) -> DataFrame:
    """Add ``position`` without shuffling and sorting the slices again.

    ``_place`` is consecutive within a slice, and the last row's position is the cumulative count.
    """
    row_id = F.col("_place")
    scan = WindowScan(
        within=lambda window: row_id,
        summary=F.struct(F.count("*").alias("rows"), F.max(row_id).alias("last")),
        across=lambda summary, window: F.sum(summary["rows"]).over(window)
        - summary["last"],
        combine=lambda local, carry: local + carry,
    )
    return _combine_across_slices(
        df.withColumn("position", row_id), df, {"position": scan}
    )


def _scan_within_slices(
    df: DataFrame, window: WindowSpec, scans: Mapping[str, WindowScan]
) -> DataFrame:
    return df.withColumns({name: scan.within(window) for name, scan in scans.items()})


def _combine_across_slices(
    scanned: DataFrame, sliced: DataFrame, scans: Mapping[str, WindowScan]
) -> DataFrame:
    summaries = sliced.groupBy("_group", "_slice").agg(
        *(scan.summary.alias(name) for name, scan in scans.items())
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    carry_columns = [
        scan.across(F.col(name), window).alias(name) for name, scan in scans.items()
    ]
    # Always safe to broadcast: at most one row per shuffle partition plus one per hot group.
    carry_df = summaries.select(
        "_group", "_slice", F.struct(*carry_columns).alias("_carried")
    )
    result_columns = {
        name: scan.combine(F.col(name), F.col("_carried")[name]).cast(
            scanned.schema[name].dataType
        )
        for name, scan in scans.items()
    }
    joined_df = scanned.join(F.broadcast(carry_df), ["_group", "_slice"])
    return joined_df.withColumns(result_columns).drop("_carried")
