"""Output tables with atomic writes that are safe to retry after a failure.

Spark's `overwrite` deletes a table before its replacement exists, and its `append` duplicates a
retried batch. Here each write goes to its own directory (a part) and is committed only once a
manifest references it. A table supports one writer process at a time and any number of readers.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swaptally.sources.folders import Folder, VersionLog

MAX_PARTS = 16

# Hive-style directory names let Spark discover date partitions across multiple parts.
_PART_COLUMN = "part"

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
}

# Maps each sender to inclusive [first, last] ranges of consecutive batch numbers.
CommittedBatches = dict[str, list[list[int]]]


@dataclass(frozen=True)
class Batch:
    """A batch identifier, made up of a sender and a per-sender batch number."""

    sender: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    """A table's schema, active parts and committed batches."""

    schema: dict | None = None
    parts: list[str] = field(default_factory=list)
    batches: CommittedBatches = field(default_factory=dict)

    def holds(self, batch: Batch) -> bool:
        ranges = self.batches.get(batch.sender, [])
        return any(first <= batch.number <= last for first, last in ranges)

    def batches_with(self, batch: Batch) -> CommittedBatches:
        ranges: list[list[int]] = []
        for first, last in sorted(
            [*self.batches.get(batch.sender, []), [batch.number] * 2]
        ):
            if ranges and first == ranges[-1][1] + 1:
                ranges[-1][1] = last
            else:
                ranges.append([first, last])
        return {**self.batches, batch.sender: ranges}


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


class Table:
    """A Parquet or JSON Lines table with atomic overwrites and exactly-once appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._format = file_format
        self._partition_by = list(partition_by)
        self._folder = Folder(spark, path)
        self._manifests = VersionLog(spark, self._folder.child("_manifests"))
        self._lock = threading.RLock()
        self._folding = threading.Lock()
        self._manifest = _Manifest()
        self._next_version = 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().schema is not None

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has been committed."""
        return self._current().holds(batch)

    def batches(self) -> CommittedBatches:
        """Return all committed batches."""
        return self._current().batches

    def version(self) -> int:
        """Return the number of commits."""
        with self._lock:
            self._current()
            return self._next_version

    def parts(self) -> list[str]:
        """Return the directory names of the active parts, oldest first."""
        return self._current().parts

    def locations(self) -> list[str]:
        """Return the paths of the active parts, for external readers."""
        return [self._folder.child(part) for part in self.parts()]

    def obsolete_locations(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete while no job uses them."""
        active = set(self.parts())
        pruned = {part.partition("/")[0] for part in active if "/" in part}
        folders = [
            *self._folder.names(),
            *(name for part in pruned for name in self._below(part)),
        ]
        return [
            self._folder.child(name) for name in sorted(set(folders) - active - pruned)
        ]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current version, or only `parts`. Later writes do not affect the result."""
        manifest = self._current()
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been written to {self._folder.path}")
        schema = StructType.fromJson(manifest.schema)
        paths = [
            self._folder.child(part)
            for part in (manifest.parts if parts is None else parts)
        ]
        reader = self._spark.read.schema(
            StructType([*schema]).add(_PART_COLUMN, "string")
        )
        reader = reader.options(
            basePath=self._folder.path, **FORMAT_OPTIONS[self._format]
        )
        return reader.load(paths, self._format).select(schema.names)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        with self._lock:
            if not self.exists():
                self._commit(_Manifest(schema.jsonValue()))

    def replace(self, rows: DataFrame, batches: CommittedBatches | None = None) -> None:
        """Overwrite the table with `rows` and reset its committed batches to `batches`."""
        part = self._write(rows)
        with self._lock:
            self._current()
            self._commit(_Manifest(rows.schema.jsonValue(), [part], batches or {}))

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append `rows` without modifying existing files. No-op if `batch` is already committed."""
        if self.holds(batch):
            return
        self._require_same_columns(rows.schema)
        part = self._write(rows)
        with self._lock:
            current = self._current()
            if not current.holds(batch):
                parts = [*current.parts, part]
                self._commit(
                    _Manifest(
                        rows.schema.jsonValue(), parts, current.batches_with(batch)
                    )
                )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        parts: Sequence[str] | None = None,
    ) -> None:
        """Rewrite the table, or only `parts`, with `transform`. Batches remain committed."""
        replaced = self.parts() if parts is None else parts
        rows = transform(self.read(replaced))
        part = self._write(rows)
        with self._lock:
            current = self._current()
            if not set(replaced) <= set(current.parts):
                raise RuntimeError(
                    f"Another writer replaced parts of {self._folder.path}"
                )
            retained = [name for name in current.parts if name not in replaced]
            self._commit(
                _Manifest(rows.schema.jsonValue(), [*retained, part], current.batches)
            )

    def keep_partitions(self, predicate: Callable[[str], bool]) -> None:
        """Keep only partitions whose value matches `predicate`. This is a metadata-only change."""
        with self._lock:
            current = self._current()
            partitions = [name for part in current.parts for name in self._below(part)]
            retained = [
                name for name in partitions if predicate(name.rpartition("=")[2])
            ]
            self._commit(_Manifest(current.schema, retained, current.batches))

    def fold_recent(
        self, transform: Callable[[DataFrame], DataFrame] = _rebalance
    ) -> None:
        """Compact the newest parts into one when the table has more than `MAX_PARTS`.

        To limit write amplification, compaction stops at a part that is more than twice the size
        of all newer parts combined.
        """
        with self._folding:
            parts = self.parts()
            if len(parts) <= MAX_PARTS:
                return
            sizes = [self._folder.size(part) for part in parts]
            start = len(parts) - 2
            while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self.rewrite(transform, parts[start:])

    def _require_same_columns(self, schema: StructType) -> None:
        stored = self._current().schema
        if (
            stored
            and StructType.fromJson(stored).simpleString() != schema.simpleString()
        ):
            raise ValueError(
                f"The batch's columns differ from those of {self._folder.path}"
            )

    def _write(self, rows: DataFrame) -> str:
        part = f"{_PART_COLUMN}={uuid4().hex}"
        writer = rows.write.format(self._format).options(**FORMAT_OPTIONS[self._format])
        writer.partitionBy(self._partition_by).save(self._folder.child(part))
        return part

    def _below(self, part: str) -> list[str]:
        """List a part's partition directories, or the part itself if it is already a partition."""
        if "/" in part:
            return [part]
        return [
            f"{part}/{name}"
            for name in Folder(self._spark, self._folder.child(part)).names()
        ]

    def _current(self) -> _Manifest:
        with self._lock:
            if (version_count := self._manifests.count()) > self._next_version:
                self._manifest = _Manifest(
                    **json.loads(self._manifests.read(version_count - 1))
                )
                self._next_version = version_count
            return self._manifest

    def _commit(self, manifest: _Manifest) -> None:
        """Commit `manifest` as the version after the last one read. Fails on a write conflict."""
        self._manifests.add(self._next_version, json.dumps(asdict(manifest)))
        self._manifest = manifest
        self._next_version += 1


def publish(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the stored rows."""
    table = Table(rows.sparkSession, path, file_format)
    table.replace(rows)
    return table.read()
