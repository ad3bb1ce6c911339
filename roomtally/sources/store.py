"""Versioned output tables with atomic multi-table commits.

Overwriting Parquet in place deletes the old rows before the new ones are durable. Instead, every
write goes to a new folder, and a job commits by publishing a small JSON manifest that lists the
folders of each table::

    <location>/<table>/write=<id>/[<day column>=<day>/]*.parquet
    <location>/_published/<version>.json

Readers use the latest manifest, so they never see output from a failed or unfinished job. Nothing
is deleted; ``unused_folders`` lists what a retention policy may remove. Each location supports
only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtally.functions.text import quoted
from roomtally.session import PlanThreshold, overriding, scratch_dir
from roomtally.sources.filesystem import FileSystem

# Number of appends to a table or day partition at which they are compacted into one folder.
FOLDERS_PER_MERGE = PlanThreshold("spark.roomtally.foldersPerMerge", 32)

# Expiry column: a row is filtered out on read once the table's clock reaches this timestamp.
EXPIRES_AT = "expires_at"

# Sorted tables use small Parquet pages because a point lookup reads a whole page per value.
_SORTED_PAGE_ROWS = 1000

# Listing a season's day partitions on the driver is faster than launching a Spark job.
_PARALLEL_LISTING_THRESHOLD = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold",
    "256",
)

# The folder name Spark uses for a null partition value.
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"

Day = date | str

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayPartitioning:
    """Partitioning by a date column, so that individual days can be read and overwritten.

    Adaptive execution splits a skewed day across many tasks. If every day has few rows, a single
    task would write all the files; set ``writers`` to fix the task count instead. If ``of`` derives
    the day from other columns, it is only used in partition paths and is not read back.
    """

    column: str
    writers: int | None = None
    of: Column | None = None

    def arrange(self, rows: DataFrame) -> DataFrame:
        rows = rows if self.of is None else rows.withColumn(self.column, self.of)
        if self.writers:
            return rows.repartition(self.writers, self.column)
        return rows.hint("rebalance", self.column)


@dataclass(frozen=True)
class Folder:
    """A Parquet folder, relative to the table root. ``merges`` is its compaction level."""

    path: str
    day: str | None = None
    expires_us: int | None = None
    merges: int = 0


@dataclass(frozen=True)
class Table:
    """Table metadata: the schema in Spark's JSON format, the layout and the data folders."""

    schema: dict[str, Any]
    day_column: str | None
    sorted_by: str | None
    folders: list[Folder]
    clock_us: int | None = None

    @classmethod
    def from_listing(cls, entry: dict[str, Any]) -> Table:
        return cls(
            **entry | {"folders": [Folder(**folder) for folder in entry["folders"]]}
        )

    @property
    def column_types(self) -> dict[str, Any]:
        return {column["name"]: column["type"] for column in self.schema["fields"]}

    def accepts(self, other: Table) -> bool:
        """Return whether ``other`` has a compatible schema and the same partition column."""
        return (
            self.column_types == other.column_types
            and self.day_column == other.day_column
        )

    def only(self, predicate: Callable[[Folder], bool]) -> Table:
        """Return a copy containing only the folders that match ``predicate``."""
        return replace(self, folders=list(filter(predicate, self.folders)))


@dataclass
class Snapshot:
    """The tables at a location as of one version, with job metadata in ``notes``."""

    spark: SparkSession
    location: str
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def days(self, name: str) -> list[str]:
        """Return the sorted partition dates of a day-partitioned table."""
        return sorted(
            {folder.day for folder in self.tables[name].folders if folder.day}
        )

    def read(self, name: str, days: Collection[Day] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions in ``days``."""
        if name not in self:
            raise LookupError(f"no table {name} has been published at {self.location}")
        if days is None:
            return self._scan(name, self.tables[name])
        selected_days = set(map(str, days))
        return self._scan(
            name, self.tables[name].only(lambda folder: folder.day in selected_days)
        )

    def _scan(self, name: str, table: Table, day_col: str | None = None) -> DataFrame:
        root = f"{self.location}/{name}"
        schema = StructType.fromJson(table.schema)
        reader = self.spark.read.schema(
            schema.add(day_col, "date") if day_col else schema
        )
        if not table.folders:
            return reader.parquet().limit(0)
        paths = [f"{root}/{folder.path}" for folder in table.folders]
        with overriding(self.spark, *_PARALLEL_LISTING_THRESHOLD):
            rows = reader.option("basePath", root).parquet(*paths)
        if table.clock_us is not None and EXPIRES_AT in schema.names:
            rows = rows.filter(f"{EXPIRES_AT} > timestamp_micros({table.clock_us})")
        return rows.selectExpr(*map(quoted, schema.names))


class Update(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to others until commit.

    Each write returns a snapshot of only the rows it added. Different tables may be written from
    different threads.
    """

    def append(
        self,
        name: str,
        rows: DataFrame,
        partitioning: DayPartitioning | None = None,
        sorted_by: str | None = None,
    ) -> Snapshot:
        """Append rows to a table, creating it if it does not exist.

        Filters on the ``sorted_by`` column can skip most of the table's data.
        """
        return self._write(
            name, rows, partitioning, lambda folder: True, sorted_by=sorted_by
        )

    def replace(
        self, name: str, rows: DataFrame, partitioning: DayPartitioning | None = None
    ) -> Snapshot:
        """Overwrite the entire table with ``rows``."""
        return self._write(name, rows, partitioning, keep=lambda folder: False)

    def replace_days(
        self,
        name: str,
        rows: DataFrame,
        partitioning: DayPartitioning,
        days: Collection[Day],
    ) -> Snapshot:
        """Drop the partitions in ``days`` and append ``rows``. Other days' files are untouched."""
        replaced = set(map(str, days))
        return self._write(
            name, rows, partitioning, keep=lambda folder: folder.day not in replaced
        )

    def append_expiring(
        self, name: str, rows: DataFrame, now_us: int, expires_us: int
    ) -> Snapshot:
        """Append rows that expire by ``expires_us``, and evict those expired as of ``now_us``."""
        added = self._write(
            name, rows, None, lambda folder: folder.expires_us > now_us, expires_us
        )
        self.tables[name] = replace(self.tables[name], clock_us=now_us)
        return added

    def compact(self, name: str) -> None:
        """Compact appended folders so that a long-running stream does not accumulate small files.

        Only folders at the same compaction level are merged, which limits write amplification.
        """
        table = self.tables[name]
        threshold = FOLDERS_PER_MERGE.of(self.spark)
        folder_counts = Counter((folder.day, folder.merges) for folder in table.folders)
        candidates = [
            f for f in table.folders if folder_counts[f.day, f.merges] >= threshold
        ]
        if not candidates:
            return
        level = min(folder.merges for folder in candidates)
        to_compact = {folder for folder in candidates if folder.merges == level}
        expiries = [
            folder.expires_us for folder in to_compact if folder.expires_us is not None
        ]
        day_col = table.day_column
        derived_day_col = None if day_col in table.column_types else day_col
        self._write(
            name,
            self._scan(
                name, table.only(lambda folder: folder in to_compact), derived_day_col
            ),
            day_col and DayPartitioning(day_col, of=derived_day_col and F.col(day_col)),
            keep=lambda folder: folder not in to_compact,
            expires_us=max(expiries, default=None),
            merges=level + 1,
            sorted_by=table.sorted_by,
        )
        self.tables[name] = replace(table, folders=self.tables[name].folders)
        self.compact(name)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partitioning: DayPartitioning | None,
        keep: Callable[[Folder], bool],
        expires_us: int | None = None,
        merges: int = 0,
        sorted_by: str | None = None,
    ) -> Snapshot:
        metadata = Table(
            rows.schema.toNullable().jsonValue(),
            partitioning and partitioning.column,
            sorted_by,
            [],
        )
        retained = self.tables[name].only(keep).folders if name in self else []
        if retained and not merges and not self.tables[name].accepts(metadata):
            raise ValueError(
                f"{rows.schema.simpleString()} does not fit the stored table {name}"
            )

        write_dir = f"write=v{self.version}-{uuid.uuid4().hex[:12]}"
        partitions = _write_parquet(
            rows, f"{self.location}/{name}/{write_dir}", partitioning, sorted_by
        )
        added = [
            Folder(write_dir + path, day, expires_us, merges)
            for path, day in partitions.items()
        ]
        self.tables[name] = replace(metadata, folders=retained + added)
        return Snapshot(
            self.spark, self.location, tables={name: replace(metadata, folders=added)}
        )


class TableStore:
    """The tables one job publishes at ``location``, which defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = (location or scratch_dir(spark)).rstrip("/")
        self._files = FileSystem(spark, self.location)
        self._newest_seen = 0

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot, or an empty one if nothing has been published."""
        latest_version = self._newest_version()
        if not latest_version:
            return Snapshot(self.spark, self.location)
        manifest = json.loads(self._files.read_text(self._listing_path(latest_version)))
        tables = {
            name: Table.from_listing(entry)
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(
            self.spark, self.location, manifest["version"], tables, manifest["notes"]
        )

    def read(self, name: str, days: Collection[Day] | None = None) -> DataFrame:
        """Read a table from the latest snapshot, optionally pruned to ``days``."""
        return self.snapshot().read(name, days)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a transaction on tables and notes; commit it atomically unless the block raises."""
        base = self.snapshot()
        version = base.version + 1
        update = Update(
            self.spark, self.location, version, dict(base.tables), dict(base.notes)
        )
        yield update
        if (update.tables, update.notes) != (base.tables, base.notes):
            tables = {name: asdict(table) for name, table in update.tables.items()}
            manifest = json.dumps(
                {"version": version, "tables": tables, "notes": update.notes}
            )
            self._files.create_text(self._listing_path(version), manifest)
            logger.info("published version %d at %s", version, self.location)

    def unused_folders(self) -> list[str]:
        """List the folders no table references: replaced, expired or orphaned by a failed job."""
        snapshot = self.snapshot()
        unused = []
        for name, table in snapshot.tables.items():
            root, used_paths = f"{self.location}/{name}", {
                folder.path for folder in table.folders
            }
            used_write_dirs = {path.partition("/")[0] for path in used_paths}
            for write_dir in self._files.list_names(root, "write=v*"):
                if write_dir in used_write_dirs:
                    partition_dirs = self._files.list_names(
                        f"{root}/{write_dir}", "*=*"
                    )
                    paths = [
                        f"{write_dir}/{partition_dir}"
                        for partition_dir in partition_dirs
                    ]
                    unused += [
                        f"{root}/{path}" for path in paths if path not in used_paths
                    ]
                elif (
                    int(write_dir.removeprefix("write=v").partition("-")[0])
                    <= snapshot.version
                ):
                    unused.append(f"{root}/{write_dir}")
        return unused

    def _listing_path(self, version: int) -> str:
        return f"{self.location}/_published/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous."""
        version, step = self._newest_seen, 1
        while step:
            if self._files.exists(self._listing_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._newest_seen = version
        return version


def _write_parquet(
    rows: DataFrame,
    path: str,
    partitioning: DayPartitioning | None,
    sorted_by: str | None,
) -> dict[str, str | None]:
    """Write a new Parquet folder and return a mapping of relative partition path to day."""
    partition_cols = [partitioning.column] if partitioning else []
    rows = partitioning.arrange(rows) if partitioning else rows
    writer = rows.write
    if sorted_by:
        partitioned_df = rows if partitioning else rows.repartitionByRange(sorted_by)
        writer = partitioned_df.sortWithinPartitions(*partition_cols, sorted_by).write
        writer = writer.option("parquet.page.row.count.limit", _SORTED_PAGE_ROWS)
    writer.parquet(path, partitionBy=partition_cols or None)
    if partitioning is None:
        return {"": None}
    subdirs = FileSystem(rows.sparkSession, path).list_names(
        path, f"{partitioning.column}=*"
    )
    day_by_subdir = {f"/{subdir}": subdir.partition("=")[2] for subdir in subdirs}
    return {
        subdir: None if day == _NULL_DAY else day
        for subdir, day in day_by_subdir.items()
    }
