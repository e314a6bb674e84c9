"""Transactional storage for the raw and mart layers, as Parquet folders partitioned by month.

Overwriting a Parquet partition in place loses rows if the job fails midway, and loads must
update several tables atomically. Spark therefore always writes to a new folder, and a job
commits by publishing a small manifest that lists the current folders of each table::

    <root>/raw/raw_listings/<write id>/month=202601/part-*.parquet
    <root>/_versions/0000000042.json

A job that fails before committing leaves the store unchanged. Files are never deleted or modified
in place, so a DataFrame keeps the snapshot it was read from. Only one writer at a time is allowed.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod

from shelfgauge.operators.sizing import (
    TRIVIAL_BYTES,
    WRITE_TASK_BYTES,
    estimate_input_bytes,
    is_input_within_limit,
)
from shelfgauge.sources.files import Location
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.tables import DEFAULT_MONTH_PARTITION, Table

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "month"
# Enough to divide a 128 MB input split into blocks of about the advisory partition size or less.
_SALTS_PER_MONTH = 16
# Enough to keep a machine's cores busy when the input is just above TRIVIAL_BYTES.
_MIN_RANGE_PARTITIONS = 16
# Size estimates that imply more partitions than this may be unreliable, e.g. for a checkpoint.
_MAX_ESTIMATED_RANGE_PARTITIONS = 10_000


class ConcurrentWriteError(RuntimeError):
    """Another job modified the store concurrently. Nothing was committed; retry the job."""


class _TablePart(NamedTuple):
    """A data folder of a table. If ``month`` is ``None``, it may hold rows from any month."""

    path: str
    month: str | None = None
    attached: bool = False


class Store:
    """Reads and writes the tables under one root. A table that was never written is empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._versions = Location(spark, f"{self.root}/{_VERSIONS_DIR}")
        self._in_transaction = False
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        manifests = [name for name in self._versions.names() if name.endswith(".json")]
        manifest = (
            json.loads(self._versions.child(manifests[-1]).read_text())
            if manifests
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self._marks: dict[str, Any] = manifest.get("marks", {})
        self._tables = {
            name: [_TablePart(**part) for part in parts]
            for name, parts in manifest.get("tables", {}).items()
        }

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes atomically. Reads inside it see its uncommitted writes.

        A nested transaction joins the outer one.
        """
        if self._in_transaction:
            yield
            return
        if self._next_version().exists():
            self.refresh()
        snapshot = dict(self._tables), dict(self._marks)
        self._in_transaction = True
        try:
            yield
            if (self._tables, self._marks) != snapshot:
                self._publish()
        except BaseException:
            self._tables, self._marks = snapshot
            raise
        finally:
            self._in_transaction = False

    def exists(self) -> bool:
        """Return whether any version has been committed under the root."""
        return self.version > 0

    def has(self, table: Table) -> bool:
        """Return whether the table has any data files."""
        return bool(self._parts(table))

    def months(self, table: Table) -> list[str]:
        """Return the table's calendar month partitions, oldest first."""
        return sorted(
            {part.month for part in self._parts(table)}
            - {None, DEFAULT_MONTH_PARTITION}
        )

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only ``months``. Other partitions are pruned before file listing."""
        parts = self._parts(table, months)
        df = self._scan(table, parts)
        if months is not None and any(part.month is None for part in parts):
            return df.filter(table.month().isin(list(months)))
        return df

    def read_newest(self, table: Table, month_count: int = 1) -> DataFrame:
        """Read the latest ``month_count`` months, the default partition and unpartitioned data."""
        months = {None, DEFAULT_MONTH_PARTITION, *self.months(table)[-month_count:]}
        return self._scan(
            table, [part for part in self._parts(table) if part.month in months]
        )

    def take_unseen(self, table: Table, consumer: str) -> DataFrame:
        """Return rows new to ``consumer``, plus all attached rows, and record its progress."""
        with self.transaction():
            marker_name = f"seen/{table.name}/{consumer}"
            parts = self._parts(table)
            seen_paths = set(self.mark(marker_name) or ())
            if unseen_parts := [part for part in parts if part.path not in seen_paths]:
                self.set_mark(
                    marker_name, [part.path for part in parts if not part.attached]
                )
        return self._scan(table, unseen_parts)

    def create(self, table: Table) -> None:
        """Register the table in the store, keeping any existing rows."""
        with self.transaction():
            self._swap(table, [], [])

    def attach(self, table: Table, path: str) -> None:
        """Add external Parquet data to the table by reference. Its files are never modified."""
        part = _TablePart(Location(self.spark, path).absolute(), attached=True)
        with self.transaction():
            self._swap(table, [part], [part])

    def append(
        self, table: Table, df: DataFrame, *, in_ranges: bool = False
    ) -> DataFrame:
        """Append rows and return them as stored.

        Set ``in_ranges`` to skip the shuffle when ``df`` is already partitioned into time ranges
        small enough for one task to sort.
        """
        with self.transaction():
            new_parts = self._write(table, df, in_ranges)
            self._swap(table, [], new_parts)
        return self._scan(table, new_parts)

    def insert_absent(
        self, table: Table, df: DataFrame, months: Collection[str] | None = None
    ) -> DataFrame:
        """Insert the rows whose key is not in ``months`` of the table and return them as stored.

        Keys must be unique within ``df``.
        """
        with self.transaction():
            existing_keys_df = self.read(table, months).select(*table.key).distinct()
            return self.append(
                table, df.join(existing_keys_df, list(table.key), "left_anti")
            )

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows by key and return them as stored. Keys must be unique within ``df``."""
        with self.transaction():
            new_parts = self._write(table, df)
            upserted_df = self._scan(table, new_parts)
            key_determines_month = table.month_of in table.key
            months = (
                {part.month for part in new_parts}
                if key_determines_month or not new_parts
                else None
            )
            self.delete(table, upserted_df.select(*table.key), months)
            self._swap(table, [], new_parts)
        return upserted_df

    def replace(self, table: Table, df: DataFrame, months: Collection[str]) -> None:
        """Upsert in a single write. ``months`` must cover all the rows being replaced."""
        with self.transaction():
            old_parts = self._parts(table, months)
            retained_df = self._scan(table, old_parts).join(
                df, list(table.key), "left_anti"
            )
            self._swap(
                table,
                old_parts,
                self._write(table, retained_df.unionByName(table.conform(df))),
            )

    def delete(
        self, table: Table, keys_df: DataFrame, months: Collection[str] | None = None
    ) -> None:
        """Delete the rows in ``months`` that match a row of ``keys_df`` on all of its columns.

        Only partitions with matching rows are rewritten.
        """
        with self.transaction():
            old_parts = self._parts(table, months)
            if old_parts and table.month_of:
                matched_df = self._scan(table, old_parts).join(
                    keys_df, keys_df.columns, "left_semi"
                )
                old_parts = self._parts(table, table.months_in(matched_df))
            if old_parts:
                retained_df = self._scan(table, old_parts).join(
                    keys_df, keys_df.columns, "left_anti"
                )
                self._swap(table, old_parts, self._write(table, retained_df))

    def drop_months(self, table: Table, months: Collection[str]) -> None:
        """Drop the given month partitions without rewriting the others."""
        with self.transaction():
            old_parts = self._parts(table, months)
            if any(part.month is None for part in old_parts):
                raise ValueError(
                    f"{table.name} has rows that are not partitioned by month"
                )
            self._swap(table, old_parts, [])

    def replace_months(
        self, table: Table, months: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the ``months`` partitions with the rows of ``df`` that belong to them."""
        with self.transaction():
            self.drop_months(table, months)
            self.append(table, df.filter(table.month().isin(list(months))))

    def compact(self, table: Table, min_folders: int = 2) -> int:
        """Compact each month that has at least ``min_folders`` folders into a single folder.

        Return the number of folders replaced. Folders that a ``take_unseen`` consumer has not yet
        read are left for a later compaction.
        """
        with self.transaction():
            marker_names = [
                name for name in self._marks if name.startswith(f"seen/{table.name}/")
            ]
            paths = {part.path for part in self._parts(table) if not part.attached}
            paths.intersection_update(*(self._marks[name] for name in marker_names))
            candidates = [part for part in self._parts(table) if part.path in paths]
            folder_counts = Counter(part.month for part in candidates)
            if old_parts := [
                part for part in candidates if folder_counts[part.month] >= min_folders
            ]:
                new_parts = self._write(table, self._scan(table, old_parts))
                self._swap(table, old_parts, new_parts)
                for name in marker_names:
                    seen_paths = set(self._marks[name]).difference(
                        part.path for part in old_parts
                    )
                    self.set_mark(
                        name, [*sorted(seen_paths), *(part.path for part in new_parts)]
                    )
        return len(old_parts)

    def unused_folders(self, table: Table) -> list[str]:
        """List table folders this version does not reference: replaced, dropped or uncommitted."""
        referenced_paths = {self._resolve(part) for part in self._parts(table)}
        table_dir = f"{table.layer}/{table.name}"
        write_ids = Location(self.spark, f"{self.root}/{table_dir}").names()
        parts = (
            part
            for name in write_ids
            for part in self._parts_in(table, f"{table_dir}/{name}")
        )
        return [
            path for path in map(self._resolve, parts) if path not in referenced_paths
        ]

    def mark(self, name: str) -> Any:
        """Return the value of a job's progress marker, or ``None`` if it is not set."""
        return deepcopy(self._marks.get(name))

    def set_mark(self, name: str, value: Any) -> None:
        """Set a progress marker: a small JSON value committed with the transaction's writes."""
        with self.transaction():
            self._marks[name] = deepcopy(value)

    def _parts(
        self, table: Table, months: Collection[str] | None = None
    ) -> list[_TablePart]:
        parts = self._tables.get(table.name, [])
        if months is None:
            return parts
        return [
            part
            for part in parts
            if months and (part.month is None or part.month in months)
        ]

    def _parts_in(self, table: Table, folder: str) -> list[_TablePart]:
        if not table.month_of:
            return [_TablePart(folder)]
        names = Location(self.spark, f"{self.root}/{folder}").names()
        partitions = [
            name for name in names if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return [
            _TablePart(f"{folder}/{name}", name.partition("=")[2])
            for name in partitions
        ]

    def _resolve(self, part: _TablePart) -> str:
        return part.path if part.attached else f"{self.root}/{part.path}"

    def _scan(self, table: Table, parts: list[_TablePart]) -> DataFrame:
        return table.scan(self.spark, *map(self._resolve, parts))

    def _swap(
        self, table: Table, old_parts: list[_TablePart], new_parts: list[_TablePart]
    ) -> None:
        to_remove = set(old_parts)
        self._tables[table.name] = [
            p for p in self._parts(table) if p not in to_remove
        ] + new_parts

    def _write(
        self, table: Table, df: DataFrame, in_ranges: bool = False
    ) -> list[_TablePart]:
        folder = (
            f"{table.layer}/{table.name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        )
        df = table.conform(df)
        partition_cols = [_PARTITION_COLUMN] if table.month_of else []
        if partition_cols:
            df = df.withColumn(_PARTITION_COLUMN, table.month())
            if not in_ranges:
                df = _rebalance_for_write(table, df)
            df = df.sortWithinPartitions(_PARTITION_COLUMN, *table.sort_by)
        df.write.partitionBy(*partition_cols).parquet(f"{self.root}/{folder}")
        return self._parts_in(table, folder)

    def _next_version(self) -> Location:
        return self._versions.child(f"{self.version + 1:010d}.json")

    def _publish(self) -> None:
        tables = {
            name: [p._asdict() for p in parts] for name, parts in self._tables.items()
        }
        manifest = {"version": self.version + 1, "marks": self._marks, "tables": tables}
        temp_file = self._versions.child(f"{uuid.uuid4().hex}.draft")
        temp_file.write_text(json.dumps(manifest))
        if not temp_file.rename_to(self._next_version()):
            raise ConcurrentWriteError(
                f"version {manifest['version']} of {self.root} already exists"
            )
        self.version += 1


def _rebalance_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Limit how much data each write task sorts, regardless of input size and order.

    Unlike a repartition, a rebalance splits a large month across many tasks. However, it cannot
    split one map task's output for a single key, which for date-ordered input is everything the
    task read. Large input is therefore also salted. The salt is a hash rather than a random value,
    so it is deterministic across task retries.

    Spark ignores the rebalance hint when adaptive query execution is disabled, so large input then
    falls back to range partitioning. Large input for a bulk table is always range partitioned.
    """
    if is_input_within_limit(df, TRIVIAL_BYTES):
        return df if table.bulk else df.hint("rebalance", _PARTITION_COLUMN)
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    if table.bulk or not aqe_enabled:
        return _repartition_by_range(table, df)
    salt = pmod(table.spread(), _SALTS_PER_MONTH)
    return (
        df.withColumn("salt", salt)
        .hint("rebalance", _PARTITION_COLUMN, "salt")
        .drop("salt")
    )


def _repartition_by_range(table: Table, df: DataFrame) -> DataFrame:
    """Range partition by the table's sort order, scaling the partition count with input size.

    For a bulk table, source file size approximates data size. Other input, and input with an
    implausibly large size estimate, is materialized first to measure it. The hash acts as a
    tiebreaker, so rows with equal sort keys can be split across partitions.
    """
    target_bytes = WRITE_TASK_BYTES.of(df)
    if (
        not table.bulk
        or estimate_input_bytes(df) > _MAX_ESTIMATED_RANGE_PARTITIONS * target_bytes
    ):
        df = materialize(df)
    num_partitions = max(
        _MIN_RANGE_PARTITIONS, math.ceil(estimate_input_bytes(df) / target_bytes)
    )
    return df.repartitionByRange(
        num_partitions, _PARTITION_COLUMN, *table.sort_by, table.spread()
    )
