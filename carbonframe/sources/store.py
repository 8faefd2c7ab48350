"""A versioned Parquet store with atomic multi-table commits.

Every write goes to a new folder. Each commit adds a small JSON version file that lists the folders
of each table, and readers use only the latest version. A job that fails before committing
therefore leaves no visible rows, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from carbonframe.sources import files
from carbonframe.sources.lookups import BLOOM_FILTER_ON_ID
from carbonframe.sources.tables import SCHEMAS, create_local_df, write_table


class Store:
    """The latest committed snapshot of a store folder, plus this instance's uncommitted changes.

    ``notes`` is free-form JSON metadata committed with the tables; jobs use it to track progress.
    A store supports one writer at a time: a commit fails if another writer has committed first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions_dir = files.join(path, "versions")
        self.version = 0
        state: dict[str, Any] = {"tables": {}, "notes": {}}
        if version_files := files.list_names(spark, self._versions_dir):
            self.version = int(version_files[-1].removesuffix(".json"))
            state = json.loads(
                files.read_text(
                    spark, files.join(self._versions_dir, version_files[-1])
                )
            )
        self._tables: dict[str, dict[str, Any]] = state["tables"]
        self.notes: dict[str, Any] = state["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def paths(self, name: str) -> list[str]:
        """Return the table's data folders and files, relative to the store root."""
        return self._tables[name]["folders"] if name in self else []

    def read(self, name: str) -> DataFrame:
        """Read a table. One that is declared in ``SCHEMAS`` but not yet written is empty."""
        if name not in self:
            if name not in SCHEMAS:
                raise LookupError(f"The store {self.path} has no table {name}.")
            return create_local_df(self.spark, [], SCHEMAS[name])
        paths = [files.join(self.path, path) for path in self.paths(name)]
        return self.spark.read.schema(self._tables[name]["schema"]).parquet(*paths)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return a DataFrame that reads the new rows back."""
        return self.replace(name, rows, self.paths(name))

    def replace(
        self, name: str, rows: DataFrame, kept: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's data, except the ``kept`` paths. ``rows`` may read from the table."""
        folder = f"{name}/{self.version + 1:08}-{uuid.uuid4().hex}"
        written_df = write_table(
            rows, files.join(self.path, folder), **BLOOM_FILTER_ON_ID
        )
        self._tables[name] = {
            "schema": written_df.schema.toDDL(),
            "folders": [*kept, folder],
        }
        return written_df

    def commit(self) -> None:
        """Atomically commit all table changes and ``notes`` as a new version."""
        state = json.dumps({"tables": self._tables, "notes": self.notes}, indent=1)
        files.write_text_atomically(
            self.spark, self._versions_dir, f"{self.version + 1:08}.json", state
        )
        self.version += 1
