"""Atomic multi-table commits for Parquet outputs.

Every table write goes to a new folder. A numbered manifest under ``_commits`` then lists the folders that
make up each table, so readers see all of a job's tables or none, and a failed job leaves the previous
version readable. Nothing is overwritten or deleted. Each root supports only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import takewhile
from typing import Any, Self
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lotwise.plans.concurrency import run_concurrently
from lotwise.sources import files

# Number of folders at the same compaction level that triggers a merge into one.
COMPACTION_FAN_IN = 8


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """A version of the tables under ``root``, with metadata (``notes``) recorded for later runs.

    Methods that make changes return a staged snapshot, which is not visible to other readers until :meth:`commit`.
    """

    spark: SparkSession
    root: str
    version: int = 0
    folders: Mapping[str, Sequence[str]] = dataclasses.field(default_factory=dict)
    schemas: Mapping[str, Any] = dataclasses.field(default_factory=dict)
    notes: Mapping[str, Any] = dataclasses.field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest committed snapshot, or an empty version 0 if there are no commits."""
        # Versions are contiguous, so exponential search finds the latest without listing every commit.
        version, stride = 0, 1
        while stride:
            if files.exists(spark, f"{root}/_commits/{version + stride}.json"):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if not version:
            return cls(spark, root)
        manifest = json.loads(files.read_text(spark, f"{root}/_commits/{version}.json"))
        return cls(spark, root, version, **manifest)

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or a subset of its folders, using the schema of its latest write."""
        if table not in self.folders:
            raise LookupError(f"{self.root} holds no table {table}")
        schema = StructType.fromJson(self.schemas[table])
        selected_folders = self.folders[table] if folders is None else folders
        # Managed folders use relative paths so that the root can be moved; external folders use full URIs.
        paths = [
            folder if urlparse(folder).scheme else f"{self.root}/{folder}"
            for folder in selected_folders
        ]
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", len(paths) > 1
        )
        return reader.parquet(*paths).select(*schema.names)

    def read_newest(self, table: str) -> DataFrame:
        """Read only the most recently written folder of a table."""
        return self.read(table, self.folders.get(table, [])[-1:])

    def append(self, tables: Mapping[str, DataFrame]) -> Self:
        """Append rows to the named tables concurrently, creating any that do not exist."""
        return self._write(tables, filed_by={})

    def replace(
        self, tables: Mapping[str, DataFrame], filed_by: Mapping[str, str] | None = None
    ) -> Self:
        """Like :meth:`append`, but replace the full contents of each table.

        ``filed_by`` maps table names to their partition columns.
        """
        unchanged_folders = {
            name: folders
            for name, folders in self.folders.items()
            if name not in tables
        }
        return dataclasses.replace(self, folders=unchanged_folders)._write(
            tables, filed_by or {}
        )

    def compact(
        self, table: str, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> Self:
        """Compact a table's appended folders once enough accumulate. ``reduce_fn`` can drop stale rows.

        Only folders at the same compaction level are merged. After n appends, a table has O(log n) folders and each
        row has been rewritten O(log n) times. The first folder, which may be a large import, is never rewritten.
        """
        delta_folders = self.folders.get(table, [])[1:]
        candidates = list(
            takewhile(
                lambda folder: _get_compaction_level(folder)
                == _get_compaction_level(delta_folders[-1]),
                reversed(delta_folders),
            )
        )
        if len(candidates) < COMPACTION_FAN_IN:
            return self
        compacted_df = (
            reduce_fn(self.read(table, candidates))
            if reduce_fn
            else self.read(table, candidates).hint("rebalance")
        )
        staged = self.keep(table, self.folders[table][: -len(candidates)])
        return staged._write(
            {table: compacted_df},
            {},
            f"-merged{_get_compaction_level(candidates[0]) + 1}",
        ).compact(table, reduce_fn)

    def adopt(self, table: str, path: str, schema: StructType) -> Self:
        """Register external Parquet data as a table without copying it. The data must not change afterwards."""
        return self._with_table(table, [files.qualify_path(self.spark, path)], schema)

    def keep(self, table: str, folders: Sequence[str]) -> Self:
        """Restrict a table to the given folders."""
        return dataclasses.replace(self, folders={**self.folders, table: list(folders)})

    def note(self, **notes: Any) -> Self:
        """Stage JSON-serializable metadata to be committed with the tables."""
        return dataclasses.replace(self, notes={**self.notes, **notes})

    def commit(self) -> Self:
        """Commit the staged snapshot as the next version. Fails if another writer has committed in the meantime."""
        version = self.version + 1
        manifest = json.dumps(
            {"folders": self.folders, "schemas": self.schemas, "notes": self.notes}
        )
        files.write_text_atomic(
            self.spark, f"{self.root}/_commits", f"{version}.json", manifest
        )
        return dataclasses.replace(self, version=version)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from older versions or failed runs, for cleanup by a retention policy.

        Call this only when no job is writing, since uncommitted folders are also reported as unused.
        """
        return [
            f"{self.root}/{table}/{name}"
            for table, referenced_folders in self.folders.items()
            for name in files.list_names(self.spark, f"{self.root}/{table}")
            if f"{table}/{name}" not in referenced_folders
        ]

    def _write(
        self,
        tables: Mapping[str, DataFrame],
        filed_by: Mapping[str, str],
        suffix: str = "",
    ) -> Self:
        folders = {
            name: f"{name}/v{self.version + 1}-{uuid4().hex[:12]}{suffix}"
            for name in tables
        }

        def write_table(name: str) -> None:
            writer = (
                create_partitioned_writer(tables[name], filed_by[name])
                if name in filed_by
                else tables[name].write
            )
            writer.parquet(f"{self.root}/{folders[name]}")

        run_concurrently(self.spark, *(partial(write_table, name) for name in tables))
        staged = self
        for name, df in tables.items():
            staged = staged._with_table(
                name, [*self.folders.get(name, []), folders[name]], df.schema
            )
        return staged

    def _with_table(
        self, table: str, folders: Sequence[str], schema: StructType
    ) -> Self:
        return dataclasses.replace(
            self.keep(table, folders),
            schemas={**self.schemas, table: schema.jsonValue()},
        )


def _get_compaction_level(folder: str) -> int:
    level_match = re.search(r"-merged(\d+)$", folder)
    return int(level_match[1]) if level_match else 0


def create_partitioned_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    """Create a partitioned writer, rebalancing to avoid small files and split large partitions across tasks."""
    return df.hint("rebalance", partition_col).write.partitionBy(partition_col)


def publish_table(
    df: DataFrame, root: str, table: str, filed_by: str | None = None
) -> DataFrame:
    """Replace a table under ``root``, commit it and read it back."""
    staged = Snapshot.latest(df.sparkSession, root).replace(
        {table: df}, {table: filed_by} if filed_by else None
    )
    return staged.commit().read(table)


def read_published_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the latest committed version of a table under ``root``."""
    return Snapshot.latest(spark, root).read(table)
