"""Atomic commits across multiple Spark writes.

Each write goes to its own folder. A small numbered commit file lists the folders that make up each
table, and readers open only those::

    root/_commits/0000000002.json
    root/_data/hit_log/write=<id>/dt=2024-03-01/part-*.parquet
    root/_data/load_hist/write=<id>/part-*.parquet

A job that fails before committing leaves only unreferenced folders, so it is safe to retry.
Nothing is overwritten or deleted, and earlier versions stay readable. A single writer is assumed;
if two start from the same version, the second to commit fails.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources.files import StoragePath

# Small enough for a task to sort in memory, where rows take many times their Parquet size.
ROW_GROUP_BYTES = 16 * 2**20

_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(ROW_GROUP_BYTES)}
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@dataclass(frozen=True)
class Table:
    """Name and layout of a Parquet table. The schema includes the partition column.

    Attributes:
        partition_by: The partition column. Partitions can be read and replaced individually.
    """

    name: str
    schema: StructType
    partition_by: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """The state of the tables under a root as of one commit. Version 0 is the empty state.

    Attributes:
        folders: Data folders by table name, relative to the table path.
        notes: Commit metadata that jobs persist for their next run, such as stream progress.
    """

    root: StoragePath
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def paths(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> list[str]:
        """Return a table's folder paths, optionally filtered to the given partition values."""
        folders = self.folders.get(table.name, [])
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return [
            f"{_get_table_path(self.root, table.name)}/{folder}" for folder in folders
        ]

    def partitions(self, table: Table) -> list[str]:
        """Return the partition value of each of a table's folders, as sorted strings."""
        return sorted(
            _parse_partition_value(folder)
            for folder in self.folders.get(table.name, [])
        )

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a table with its declared schema. Passing partitions avoids listing the others."""
        spark = self.root.spark
        paths = self.paths(table, partitions)
        if not paths:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in table.schema
            )
            return spark.range(1).select(*null_columns).limit(0)
        reader = spark.read.option("basePath", _get_table_path(self.root, table.name))
        return reader.schema(table.schema).parquet(*paths).select(*table.schema.names)

    def file_sizes(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Return the ``files`` count and total ``bytes`` per partition without opening any file."""
        if paths := self.paths(table, partitions):
            reader = self.root.spark.read.format("binaryFile")
            files_df = reader.load(
                paths, basePath=_get_table_path(self.root, table.name)
            )
        else:
            files_df = self.read(table, []).withColumn("length", F.lit(0))
        aggregates = F.count("*").alias("files"), F.sum("length").alias("bytes")
        return files_df.groupBy(table.partition_by).agg(*aggregates)

    def added_since(self, earlier: Snapshot) -> Snapshot:
        """Return a snapshot containing only the folders added since an earlier snapshot."""
        added_folders = {
            name: sorted(set(folders) - set(earlier.folders.get(name, [])))
            for name, folders in self.folders.items()
        }
        return Snapshot(self.root, self.number, added_folders, self.notes)

    def emptied(self) -> Snapshot:
        """Return an empty base snapshot for a transaction that replaces all tables and metadata."""
        return Snapshot(self.root, self.number)

    def unused_paths(self) -> list[str]:
        """List the folders of aborted or superseded writes, for external cleanup."""
        unreferenced_paths = []
        for name in (self.root / "_data").children():
            table_path = StoragePath(self.root.spark, _get_table_path(self.root, name))
            live_folders = set(self.folders.get(name, []))
            live_write_dirs = {folder.partition("/")[0] for folder in live_folders}
            for write_dir in set(table_path.children()) - live_folders:
                if write_dir in live_write_dirs:
                    partition_dirs = {
                        f"{write_dir}/{child}"
                        for child in (table_path / write_dir).children()
                    }
                    unreferenced_paths += [
                        f"{table_path.path}/{folder}"
                        for folder in partition_dirs - live_folders
                    ]
                else:
                    unreferenced_paths.append(f"{table_path.path}/{write_dir}")
        return sorted(unreferenced_paths)


class Transaction:
    """Writes staged on top of a snapshot, invisible to readers until :meth:`commit`."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.notes = dict(base.notes)
        self._folders = dict(base.folders)

    def append(self, table: Table, df: DataFrame, prefix: str = "w") -> None:
        """Append rows to a table in a new folder whose write ID starts with ``prefix``."""
        write_dir = f"write={prefix}{uuid.uuid4().hex}"
        target = StoragePath(
            df.sparkSession,
            f"{_get_table_path(self.base.root, table.name)}/{write_dir}",
        )
        writer = df.select(*table.schema.names).write.options(**_PARQUET_OPTIONS)
        writer.parquet(target.path, partitionBy=table.partition_by)
        new_folders = (
            [f"{write_dir}/{name}" for name in target.children()]
            if table.partition_by
            else [write_dir]
        )
        self._folders[table.name] = self._folders.get(table.name, []) + new_folders

    def clear(self, table: Table, partitions: Iterable[object] | None = None) -> None:
        """Remove a table's rows, or only the given partitions, from the pending snapshot."""
        folders = self._folders.pop(table.name, [])
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            self._folders[table.name] = [
                f for f in folders if _parse_partition_value(f) not in partition_values
            ]

    def withdraw(self, table: Table, folders: Iterable[str]) -> None:
        """Remove folders, as returned by :func:`source_folder_column`, from a table."""
        removed_folders = set(folders)
        self._folders[table.name] = [
            f for f in self._folders[table.name] if f not in removed_folders
        ]

    def merge_pieces(self, table: Table, max_pieces: int, *sort_columns: str) -> None:
        """Compact an unpartitioned table, or each partition, with over ``max_pieces`` folders."""
        pending = self.draft()
        if table.partition_by:
            folder_counts = Counter(pending.partitions(table))
            if days := [
                day for day, count in folder_counts.items() if count > max_pieces
            ]:
                self.replace(
                    table,
                    rebalance_by_day(pending.read(table, days), *sort_columns),
                    days,
                )
        elif len(pending.paths(table)) > max_pieces:
            self.replace(table, pending.read(table).hint("rebalance"))

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[object] | None = None
    ) -> None:
        """Overwrite a whole table, or only the given partitions."""
        self.clear(table, partitions)
        self.append(table, df)

    def draft(self) -> Snapshot:
        """Return the pending snapshot, so the writer can read its own uncommitted changes."""
        return Snapshot(
            self.base.root, self.base.number + 1, dict(self._folders), dict(self.notes)
        )

    def commit(self) -> Snapshot:
        """Publish all writes atomically."""
        snapshot = self.draft()
        manifest = {"folders": snapshot.folders, "notes": snapshot.notes}
        _get_commit_file(snapshot.root, snapshot.number).create(
            json.dumps(manifest).encode()
        )
        return snapshot


def get_latest_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Return the latest snapshot under a root, or version 0 if there are no commits."""
    root_path = StoragePath(spark, root)

    def is_missing(version: int) -> bool:
        return not _get_commit_file(root_path, version).exists()

    # Versions are contiguous, so exponential search finds the latest without listing all commits.
    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = bisect_left(range(1, upper_bound), True, key=is_missing)
    return _load(root_path, version) if version else Snapshot(root_path)


def open_version(
    spark: SparkSession, root: str, version: int | None = None
) -> Snapshot:
    """Load the given snapshot version, or the latest by default. Raise if it does not exist."""
    snapshot = (
        _load(StoragePath(spark, root), version)
        if version
        else get_latest_snapshot(spark, root)
    )
    if not snapshot.number:
        raise FileNotFoundError(f"nothing is stored at {root}")
    return snapshot


def rebalance_by_day(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Rebalance and sort rows for a write partitioned by ``dt``.

    Rebalancing produces one file for a small partition and splits a skewed one across many tasks.
    Sorting makes the Parquet statistics of the sort columns selective.
    """
    return df.hint("rebalance", "dt").sortWithinPartitions("dt", *sort_columns)


@contextmanager
def sortable_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the input split size so that each task can sort its rows in memory.

    A partitioned write sorts each task's rows. If these come directly from a scan with the default
    split size, the sort spills several times the size of the table.
    """
    original_max_bytes = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, ROW_GROUP_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_max_bytes)


def source_folder_column() -> Column:
    """Return each row's source folder, for a direct scan of a table partitioned by ``dt``."""
    return F.regexp_extract(F.input_file_name(), r"(write=[^/]+/[^/]+)/[^/]+$", 1)


def collect_partition_dates(df: DataFrame) -> list[str]:
    """Collect the distinct non-null ``dt`` partition values as sorted strings."""
    dates_df = df.select("dt").distinct().select(F.col("dt").cast("string"))
    return sorted(row.dt for row in dates_df.collect() if row.dt)


def _load(root: StoragePath, version: int) -> Snapshot:
    return Snapshot(
        root, version, **json.loads(_get_commit_file(root, version).read_text())
    )


def _get_commit_file(root: StoragePath, version: int) -> StoragePath:
    return root / f"_commits/{version:010d}.json"


def _get_table_path(root: StoragePath, name: str) -> str:
    return f"{root.path}/_data/{name}"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
