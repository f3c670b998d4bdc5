"""Atomic publishing of multiple tables as plain directories for external consumers."""

from __future__ import annotations

import json
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swaptally.concurrency import map_concurrently
from swaptally.sources.folders import Folder, VersionLog
from swaptally.sources.tables import FORMAT_OPTIONS


class Releases:
    """Versioned releases, each stored in a subdirectory with one plain directory per table.

    A release becomes current once the latest manifest in `_releases/` references it, so an
    interrupted publish leaves the previous release in place. The subdirectories avoid Hive-style
    partition names so that other tools do not read them all as one table.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self._spark = spark
        self._format = file_format
        self._folder = Folder(spark, path)
        self._notes = VersionLog(spark, self._folder.child("_releases"))

    def exists(self) -> bool:
        """Return whether any release has been published."""
        return self._notes.count() > 0

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all tables, then atomically make them the current release."""
        version = self._notes.count()
        release_dir = f"release-{version}-{uuid4().hex}"

        def write_table(name: str) -> None:
            writer = (
                tables[name]
                .write.format(self._format)
                .options(**FORMAT_OPTIONS[self._format])
            )
            writer.save(self._folder.child(f"{release_dir}/{name}"))

        map_concurrently(self._spark, write_table, tables)
        manifest = {
            name: {"folder": f"{release_dir}/{name}", "schema": df.schema.jsonValue()}
            for name, df in tables.items()
        }
        self._notes.add(version, json.dumps(manifest))

    def locations(self) -> dict[str, str]:
        """Return the path of each table in the current release."""
        return {
            name: self._folder.child(entry["folder"])
            for name, entry in self._current().items()
        }

    def read(self) -> dict[str, DataFrame]:
        """Read the tables of the current release, using the schemas they were written with."""

        def load_table(entry: dict) -> DataFrame:
            reader = self._spark.read.schema(StructType.fromJson(entry["schema"]))
            reader = reader.options(**FORMAT_OPTIONS[self._format])
            return reader.load(self._folder.child(entry["folder"]), self._format)

        return {name: load_table(entry) for name, entry in self._current().items()}

    def _current(self) -> dict[str, dict]:
        if not self.exists():
            raise FileNotFoundError(
                f"Nothing has been published to {self._folder.path}"
            )
        return json.loads(self._notes.read(self._notes.count() - 1))
