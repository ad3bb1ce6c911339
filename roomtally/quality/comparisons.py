"""Rules that compare a table with another table or with an expected set of columns."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from roomtally.functions.text import quoted
from roomtally.operators.columns import columns_except
from roomtally.operators.joins import find_unmatched_rows
from roomtally.quality.rule import Rule
from roomtally.session import create_small_dataframe


@dataclass(frozen=True)
class Relationships(Rule):
    """Check referential integrity: every non-null value exists in ``parent_column`` of ``parent``.

    The conditions filter the child and parent tables. Failing rows are the orphaned child rows,
    with all their columns.
    """

    column: str
    parent: DataFrame
    parent_column: str
    child_condition: Column | str = "true"
    parent_condition: Column | str = "true"

    def children(self, df: DataFrame) -> DataFrame:
        """Return the rows that match ``child_condition`` and have a non-null foreign key."""
        return df.filter(self.child_condition).filter(F.isnotnull(self.column))

    def evidence(self, df: DataFrame) -> DataFrame:
        parent_keys = self.parent.filter(self.parent_condition).select(
            self.parent_column
        )
        return find_unmatched_rows(self.children(df), self.column, parent_keys)

    def violation(self) -> Column:
        return F.lit(True)


@dataclass(frozen=True)
class _RowCountComparison(Rule):
    """Compare the row count of the table (``count_a``) with that of ``other`` (``count_b``).

    With ``group_by``, a group missing from one side has a null count there and passes. Groups with
    a null in their key also pass, because null keys never match.
    """

    other: DataFrame
    group_by: Sequence[str] = ()

    def evidence(self, df: DataFrame) -> DataFrame:
        if not self.group_by:
            return _count_rows_per_side(df.select(), self.other.select())
        has_null_key = F.array_contains(F.array(*map(F.isnull, self.group_by)), True)
        df_a, df_b = (
            side_df.select(
                *self.group_by, F.when(has_null_key, label).alias("_only_in")
            )
            for label, side_df in (("a", df), ("b", self.other))
        )
        counts = _count_rows_per_side(df_a, df_b).drop("_only_in")
        return counts.withColumns(
            {name: F.nullifzero(name) for name in ("count_a", "count_b")}
        )

    @abstractmethod
    def excess(self) -> Column:
        """Return the number of rows by which a group violates the rule."""

    def violation(self) -> Column:
        return self.excess() > 0

    def measure(self) -> Column:
        return F.sum(self.excess())


class EqualRowCount(_RowCountComparison):
    """Check that group row counts match ``other``. The failure count sums absolute differences."""

    def excess(self) -> Column:
        return F.abs(F.col("count_a") - F.col("count_b"))


class FewerRowsThan(_RowCountComparison):
    """Check that each group has fewer rows than in ``other``.

    The failure count is the number of excess rows, with equal row counts contributing 1.
    """

    def excess(self) -> Column:
        count_diff = F.col("count_a") - F.col("count_b")
        return F.when(count_diff >= 0, F.greatest(count_diff, F.lit(1))).otherwise(0)


@dataclass(frozen=True)
class CardinalityEquality(Rule):
    """Check that the column has the same value counts as ``other_column``, including nulls.

    Failing rows contain a ``side`` label from ``sides``, a value and its ``num_rows`` on that side.
    """

    column: str
    other: DataFrame
    other_column: str
    sides: tuple[str, str] = ("a", "b")

    def evidence(self, df: DataFrame) -> DataFrame:
        counts = _count_rows_per_side(
            df.select(self.column), self.other.select(self.other_column)
        )
        label_a, label_b = map(F.lit, self.sides)
        unpivoted = F.stack(
            F.lit(2), label_a, "count_a", "count_b", label_b, "count_b", "count_a"
        )
        return counts.select(
            self.column, unpivoted.alias("side", "num_rows", "other_rows")
        )

    def violation(self) -> Column:
        return (F.col("num_rows") > 0) & (F.col("num_rows") != F.col("other_rows"))


@dataclass(frozen=True)
class Equality(Rule):
    """Check that the table and ``other`` contain the same rows, using null-safe equality.

    Compares the columns in ``compare``, or else all columns except ``exclude``, in which case both
    tables must have the same remaining columns. Fractional columns are rounded to ``decimals`` if
    set. Duplicates are ignored unless ``count_repeats`` is set. Failing rows are distinct and
    include ``which_diff`` (``a_minus_b`` or ``b_minus_a``) and their count on each side.
    """

    other: DataFrame
    compare: Sequence[str] = ()
    exclude: Sequence[str] = ()
    decimals: int | None = None
    count_repeats: bool = False

    def __post_init__(self) -> None:
        if self.compare and self.exclude:
            raise ValueError("give either compare or exclude, not both")

    def evidence(self, df: DataFrame) -> DataFrame:
        columns = self.compare or self._shared_columns(df)
        df_a, df_b = (
            self._rounded(side_df.select(*map(quoted, columns)))
            for side_df in (df, self.other)
        )
        in_a, in_b = F.col("count_a"), F.col("count_b")
        if not self.count_repeats:
            in_a, in_b = in_a > 0, in_b > 0
        diff_direction = F.when(in_a > in_b, "a_minus_b").when(in_b > in_a, "b_minus_a")
        return _count_rows_per_side(df_a, df_b).select(
            diff_direction.alias("which_diff"), "*"
        )

    def violation(self) -> Column:
        return F.isnotnull("which_diff")

    def measure(self) -> Column:
        """Count differing rows plus the imbalance between sides, i.e. twice the larger diff."""
        is_a_minus_b = F.col("which_diff") == "a_minus_b"
        return 2 * F.greatest(F.count_if(is_a_minus_b), F.count_if(~is_a_minus_b))

    def _shared_columns(self, df: DataFrame) -> list[str]:
        columns_a, columns_b = (
            columns_except(side_df, self.exclude) for side_df in (df, self.other)
        )
        unmatched = {name.lower() for name in columns_a} ^ {
            name.lower() for name in columns_b
        }
        if unmatched:
            raise ValueError(
                f"only one of the tables has the columns {sorted(unmatched)}"
            )
        return columns_a

    def _rounded(self, df: DataFrame) -> DataFrame:
        if self.decimals is None:
            return df
        return df.withColumns(
            {
                field.name: F.round(quoted(field.name), self.decimals)
                for field in df.schema
                if isinstance(field.dataType, FractionalType)
            }
        )


@dataclass(frozen=True)
class ColumnSet(Rule):
    """Check that column names exactly match ``expected`` after ``normalise``, ignoring order.

    Failing rows contain a ``column_name`` and its ``problem``: ``missing`` or ``unexpected``.
    """

    expected: Sequence[str]
    normalise: Callable[[str], str] = str.upper

    def evidence(self, df: DataFrame) -> DataFrame:
        actual = set(map(self.normalise, df.columns))
        expected = set(map(self.normalise, self.expected))
        mismatches = [
            (name, "unexpected" if name in actual else "missing")
            for name in sorted(actual ^ expected)
        ]
        return create_small_dataframe(
            df.sparkSession, mismatches, "column_name STRING, problem STRING"
        )

    def violation(self) -> Column:
        return F.lit(True)


def _count_rows_per_side(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    """Count each distinct row of two union-compatible tables as ``count_a`` and ``count_b``.

    Uses one scan per table and one pre-aggregated shuffle instead of a set difference in each
    direction or a full outer join.
    """
    tagged = df_a.withColumn("_in_a", F.lit(True)).union(
        df_b.withColumn("_in_a", F.lit(False))
    )
    return tagged.groupBy(*map(quoted, df_a.columns)).agg(
        F.count_if("_in_a").alias("count_a"),
        F.count_if(~F.col("_in_a")).alias("count_b"),
    )
