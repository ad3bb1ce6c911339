"""Data skew handling: detect hot keys and distribute their rows across tasks by salting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.session import PlanThreshold, shuffle_partitions

# Groups with fewer rows than this are not worth splitting.
HOT_GROUP_ROWS = PlanThreshold("spark.roomtally.hotGroupRows", 50_000)

# Expected number of sampled rows for a group exactly at the hot threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 100


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame. ``tasks`` maps each key's hash to the number of tasks it needs.

    A key is hot if its rows would fill half a shuffle partition, so there are at most twice as many
    hot keys as partitions. Group sizes are estimates, which affect the plan but not the results.
    """

    keys: Sequence[str]
    tasks: Mapping[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling. Pass an approximate ``row_count`` to avoid a count."""
        spark = df.sparkSession
        min_rows = HOT_GROUP_ROWS.of(spark)
        row_count = df.count() if row_count is None else row_count
        if row_count <= min_rows:
            return cls(keys, {})

        max_groups = 2 * shuffle_partitions(spark)
        limit = max(min_rows, row_count / max_groups)
        sampled_limit = min(limit, _SAMPLE_ROWS_AT_THRESHOLD)
        key_hashes = df.select(F.xxhash64(*keys).alias("group"))
        sizes = (
            key_hashes.sample(sampled_limit / limit, seed=0).groupBy("group").count()
        )
        hot = (
            sizes.filter(F.col("count") > sampled_limit)
            .orderBy(F.desc("count"))
            .take(max_groups)
        )
        return cls(
            keys, {key_hash: math.ceil(size / sampled_limit) for key_hash, size in hot}
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.keys).isin(list(self.tasks))

    def salt(self, *columns: str) -> Column:
        """Compute a row's salt from its partition ID, its key and ``columns``.

        The partition ID distributes even identical rows. Unlike a random salt, it stays the same
        when a retried task receives its rows in a different order.
        """
        if not self.tasks:
            return F.lit(0)
        row_hash = F.spark_partition_id().cast("bigint") + F.hash(*self.keys, *columns)
        return F.pmod(row_hash, self._tasks())

    def every_salt(self) -> Column:
        """Replicate each row on the non-skewed side of a join once per salt value of its key."""
        return (
            F.explode(F.sequence(F.lit(0), self._tasks() - 1))
            if self.tasks
            else F.lit(0)
        )

    def join(
        self, skewed_df: DataFrame, other_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner or left join on the keys, where ``skewed_df`` has the hot keys."""
        if skewed_df.select(*self.keys).dtypes != other_df.select(*self.keys).dtypes:
            raise ValueError(
                f"{list(self.keys)} must have the same types on both sides"
            )
        if how not in ("inner", "left"):
            raise ValueError(f"a salted join is inner or left, not {how}")
        salted_df = skewed_df.withColumn("_salt", self.salt())
        replicated_df = other_df.withColumn("_salt", self.every_salt())
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def _tasks(self) -> Column:
        arrays = (
            F.lit(list(values)).cast("array<bigint>")
            for values in zip(*self.tasks.items())
        )
        task_count = F.map_from_arrays(*arrays)[F.xxhash64(*self.keys)]
        return F.when(self.is_hot(), task_count).otherwise(1)


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialised DataFrame that may be skewed on ``key`` to one with few rows per key."""
    return HotKeys.of(skewed_df, [key]).join(skewed_df, other_df, how)


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into ordinary and hot groups. The second result is None if no group is hot.

    Each group appears in full in exactly one of the results.
    """
    hot_keys = HotKeys.of(df, keys, row_count)
    if not hot_keys.tasks:
        return df, None
    return df.filter(~hot_keys.is_hot()), df.filter(hot_keys.is_hot())
