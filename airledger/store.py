"""Parquet tables with atomic multi-table commits.

Plain Parquet cannot update two tables atomically, and an interrupted overwrite loses rows. Each change
is therefore written to a new folder, and a small JSON manifest then lists the folders that make up
every table::

    <root>/_versions/0000000007.json
    <root>/packets/write=3f9c0a1b2c4d/event_date=2024-03-29/part-00000.parquet

A job that fails before writing the manifest has no visible effect. Commits never overwrite or delete
files, so a DataFrame read from the store stays valid while later jobs run. A store supports only one
writer at a time.
"""

import json
import time
import uuid
from collections import Counter
from collections.abc import Collection
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.concurrency import run_concurrently
from airledger.files import Directory
from airledger.session import OPEN_FILES_PER_TASK, configure
from airledger.tables import Table

# Spark's name for the partition of null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each partition's rows are salted across this many tasks, before Spark coalesces or splits them by size.
WRITERS_PER_PARTITION = 16

# Metadata key for the number of hash buckets in bucketed tables.
N_BUCKETS = "n_buckets"

# Partition names: a date, a bucket id, or both, as in "2024-03-29/7". A date or bucket id on its own
# matches every partition with that value. None selects the whole table.
Partitions = Collection[str] | None


@dataclass(frozen=True)
class Change:
    """Rows to write to a table, and the partitions they replace.

    Rows are shuffled by partition unless `in_bulk` is set, in which case each task writes its own rows
    with zstd compression. Bulk mode suits large changes where each task touches few partitions.
    """

    table: Table
    rows: DataFrame
    replaced: Partitions
    in_bulk: bool = False


@dataclass(frozen=True)
class MetadataEntry:
    """A small JSON value committed alongside a job's data, such as its progress."""

    name: str
    value: Any


def append(table: Table, df: DataFrame, in_bulk: bool = False) -> Change:
    """Return a change that appends `df` to a table."""
    return Change(table, df, replaced=(), in_bulk=in_bulk)


def replace(
    table: Table, df: DataFrame, partitions: Partitions = None, in_bulk: bool = False
) -> Change:
    """Return a change that overwrites the given partitions, or the whole table, with `df`."""
    return Change(table, df, replaced=partitions, in_bulk=in_bulk)


def can_write_in_bulk(partitions: Collection[str]) -> bool:
    """Return whether there are few enough partitions to write unsorted rows with `in_bulk`."""
    return len(partitions) <= OPEN_FILES_PER_TASK


def collect_partition_names(
    date_col: Column | str, where: Column | None = None
) -> Column:
    """Aggregate dates into distinct partition names. The result stays small, with one entry per day."""
    return F.collect_set(
        _date_partition_name(date_col)
        if where is None
        else F.when(where, _date_partition_name(date_col))
    )


def list_partitions(df: DataFrame, table: Table) -> list[str]:
    """Return the date partitions of `table` that the rows of `df` belong to."""
    return df.agg(collect_partition_names(table.partition)).first()[0]


class Store:
    """A snapshot of the tables under `root`, taken on opening and updated by this instance's commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._versions = Directory(spark, f"{self.root}/_versions")
        self._written: set[tuple[str, str]] = set()
        self._unused_since: dict[tuple[str, str], float] = {}
        self._has_views = False
        self.version = 0
        self.reload()

    def reload(self) -> None:
        """Load the latest version, picking up commits made by other jobs."""
        # Versions are contiguous, so exponential search finds the latest quickly even after many commits.
        step = 1
        while step:
            if self._versions.has(_format_version_filename(self.version + step)):
                self.version, step = self.version + step, step * 2
            else:
                step //= 2
        self._adopt(self.version, self._state_at(self.version))

    @property
    def tables(self) -> dict[str, Table]:
        """The existing tables, keyed by name."""
        return {
            name: Table(**definition)
            for name, definition in self._state["tables"].items()
        }

    @property
    def n_buckets(self) -> int:
        """The number of hash buckets in bucketed tables."""
        return self.note(N_BUCKETS, 1)

    def note(self, name: str, default: Any = None) -> Any:
        """Return the value of the latest `MetadataEntry` committed under `name`."""
        return self._state["notes"].get(name, default)

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read the given partitions, or the whole table. A missing table yields an empty DataFrame."""
        base_path = f"{self.root}/{table.name}"
        paths = [
            f"{base_path}/{folder}"
            for folder in _filter_folders(self._folders(table), partitions)
        ]
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(
            f"{table.schema}, write string, bucket int"
        ).option("basePath", base_path)
        return reader.parquet(*paths).drop("write", "bucket")

    def is_empty(self, table: Table) -> bool:
        """Return whether a table has no rows."""
        return not self._folders(table) or self.read(table).isEmpty()

    def partitions(self, table: Table) -> set[str]:
        """Return a table's partition names."""
        return {_parse_partition(folder) for folder in self._folders(table)}

    def partition_name(self, table: Table) -> Column:
        """Return an expression for each row's partition name in `table`."""
        date_cols = [_date_partition_name(table.partition)] if table.partition else []
        return F.concat_ws(
            "/",
            *date_cols,
            *([_bucket_id(table, self.n_buckets)] if table.bucket_by else []),
        )

    def changed_partitions(self, table: Table, since: int) -> set[str]:
        """Return the partitions that were appended to, rewritten or dropped after version `since`."""
        previous_folders = self._state_at(since)["folders"].get(table.name, [])
        return {
            _parse_partition(folder)
            for folder in set(previous_folders) ^ set(self._folders(table))
        }

    def create(self, *tables: Table, reset: bool = False) -> None:
        """Create any missing tables. With `reset`, first drop all tables and metadata entries."""
        base_state = self._state_at(0) if reset else self._state
        definitions = {table.name: asdict(table) for table in tables} | base_state[
            "tables"
        ]
        if reset or definitions != base_state["tables"]:
            self._publish(definitions, base_state["folders"], base_state["notes"])

    def commit(self, *updates: Change | MetadataEntry) -> None:
        """Write the changes concurrently, then publish them atomically with the metadata entries."""
        if not updates:
            return
        changes = [update for update in updates if isinstance(update, Change)]
        metadata = {
            update.name: update.value
            for update in updates
            if isinstance(update, MetadataEntry)
        }
        n_buckets = metadata.get(N_BUCKETS, self.n_buckets)
        written_folders = run_concurrently(
            self.spark, *(partial(self._write, change, n_buckets) for change in changes)
        )
        definitions = dict(self._state["tables"])
        folders = dict(self._state["folders"])
        for change, new_folders in zip(changes, written_folders):
            name = change.table.name
            previous_folders = folders.get(name, [])
            replaced_folders = set(_filter_folders(previous_folders, change.replaced))
            folders[name] = [
                folder for folder in previous_folders if folder not in replaced_folders
            ] + new_folders
            definitions[name] = asdict(change.table)
            self._written.update((name, folder) for folder in new_folders)
        self._publish(definitions, folders, self._state["notes"] | metadata)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition that appends have fragmented into more than `max_folders` folders."""
        changes = []
        for table in self.tables.values():
            folder_counts = Counter(
                _parse_partition(folder) for folder in self._folders(table)
            )
            if fragmented := [
                name for name, count in folder_counts.items() if count > max_folders
            ]:
                changes.append(replace(table, self.read(table, fragmented), fragmented))
        self.commit(*changes)

    def rebucket(self, n_buckets: int) -> None:
        """Rewrite all bucketed tables with `n_buckets` hash buckets."""
        changes = (
            replace(table, self.read(table))
            for table in self.tables.values()
            if table.bucket_by
        )
        self.commit(*changes, MetadataEntry(N_BUCKETS, n_buckets))

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and interrupted jobs, safe to delete while the store is idle."""
        unused = []
        for name in Directory(self.spark, self.root).names():
            base_path = f"{self.root}/{name}"
            referenced = set(self._state["folders"].get(name, []))
            for write_folder in Directory(self.spark, base_path).names():
                if write_folder.startswith("write="):
                    leaves = self._leaves(base_path, write_folder)
                    unused += [
                        f"{base_path}/{leaf}"
                        for leaf in leaves
                        if leaf not in referenced
                    ]
        return unused

    def remove_own_unused(self, grace_seconds: float = 0) -> None:
        """Delete the `unused_folders` that this instance wrote.

        Deleting a folder invalidates DataFrames read before it was replaced, so it is retained for
        `grace_seconds` after it is first seen to be unused. Folders written by other runs are never deleted.
        """
        referenced = {
            (name, folder)
            for name, folders in self._state["folders"].items()
            for folder in folders
        }
        now = time.monotonic()
        for name, folder in self._written - referenced:
            if (
                now - self._unused_since.setdefault((name, folder), now)
                >= grace_seconds
            ):
                Directory(self.spark, f"{self.root}/{name}").remove(folder)
                self._written.remove((name, folder))
                del self._unused_since[name, folder]

    def register_views(self) -> None:
        """Register each table as a temp view of the same name, refreshed after every later commit."""
        self._has_views = True
        for table in self.tables.values():
            self.read(table).createOrReplaceTempView(table.name)

    def _state_at(self, version: int) -> dict[str, dict]:
        if version == 0:
            return {"tables": {}, "folders": {}, "notes": {}}
        return json.loads(self._versions.read(_format_version_filename(version)))

    def _folders(self, table: Table) -> list[str]:
        return self._state["folders"].get(table.name, [])

    def _leaves(self, base_path: str, folder: str) -> list[str]:
        """List the leaf partition folders at or below `folder`."""
        subfolders = [
            name
            for name in Directory(self.spark, f"{base_path}/{folder}").names()
            if "=" in name
        ]
        return [
            leaf
            for name in subfolders
            for leaf in self._leaves(base_path, f"{folder}/{name}")
        ] or [folder]

    def _write(self, change: Change, n_buckets: int) -> list[str]:
        table = change.table
        base_path = f"{self.root}/{table.name}"
        write_folder = f"write={uuid.uuid4().hex[:12]}"
        df, partition_cols = table.conform(change.rows), (
            [table.partition] if table.partition else []
        )
        if table.bucket_by:
            df, partition_cols = df.withColumn(
                "bucket", _bucket_id(table, n_buckets)
            ), [*partition_cols, "bucket"]
        if not change.in_bulk and (
            table.partition or (table.bucket_by and n_buckets > 1)
        ):
            # Rebalancing coalesces a small partition into a few files and splits a large one across many tasks.
            leading_cols = list(table.columns)[:3]
            salt = F.pmod(F.hash(*leading_cols), WRITERS_PER_PARTITION)
            df = (
                df.withColumn("_salt", salt)
                .hint("rebalance", *partition_cols, "_salt")
                .drop("_salt")
            )
            # The writer already sorts by partition. The extra sort keys let id filters skip row groups.
            df = df.sortWithinPartitions(*partition_cols, *leading_cols)
        codec = "zstd" if change.in_bulk else None
        df.write.partitionBy(*partition_cols).parquet(
            f"{base_path}/{write_folder}", compression=codec
        )
        return Directory(self.spark, base_path).matching(
            "/".join([write_folder, *(f"{column}=*" for column in partition_cols)])
        )

    def _publish(self, tables: dict, folders: dict, metadata: dict) -> None:
        version = self.version + 1
        state = {"tables": tables, "folders": folders, "notes": metadata}
        try:
            self._versions.write(_format_version_filename(version), json.dumps(state))
        except FileExistsError as error:
            raise RuntimeError(
                f"another job has changed {self.root}; run again"
            ) from error
        self._adopt(version, state)

    def _adopt(self, version: int, state: dict[str, dict]) -> None:
        self.version, self._state = version, state
        if self._has_views:
            self.register_views()


def _format_version_filename(version: int) -> str:
    return f"{version:010}.json"


def _date_partition_name(date_col: Column | str) -> Column:
    return F.coalesce(F.to_date(date_col).cast("string"), F.lit(NULL_PARTITION))


def _bucket_id(table: Table, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(table.bucket_by), n_buckets)


def _parse_partition(folder: str) -> str:
    """Parse the partition name from `write=<id>/<column>=<value>/...`; empty for an unpartitioned table."""
    return "/".join(segment.partition("=")[2] for segment in folder.split("/")[1:])


def _filter_folders(folders: list[str], partitions: Partitions) -> list[str]:
    if partitions is None:
        return folders
    requested = set(partitions)
    names = map(_parse_partition, folders)
    return [
        folder
        for folder, name in zip(folders, names)
        if requested & {name, *name.split("/")}
    ]
