"""Versioned storage for result tables, with atomic replacement.

Every write goes to a new numbered subdirectory, and readers use the latest version with a
``_SUCCESS`` marker. A table can therefore be replaced by a result derived from itself, and data
written by an earlier job is never deleted. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from statloom.runtime import parallel_map, new_shared_path
from statloom.sources.delimited import delimited_writer
from statloom.sources.filesystem import OwnedDirectories, exists, list_dir, rename
from statloom.sources.tables import literal_table

# A version is either a full snapshot or one of the runs (deltas) that make up a merged table.
WHOLE, RUN = "whole", "run"

# Directory name for the latest export.
CURRENT = "current"

# Number of runs at one level that triggers compaction into a single run at the next level.
RUNS_PER_LEVEL = 8

_VERSION_NAME_PATTERN = re.compile(rf"v(\d+)-({WHOLE}|{RUN}\d+)-[0-9a-f]+")
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Version(NamedTuple):
    """A committed version of a table."""

    number: int
    kind: str
    path: str

    @property
    def level(self) -> int:
        """The compaction level of a run."""
        return int(self.kind.removeprefix(RUN))


class TableStore:
    """A store of named result tables under ``root``, which defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark, "tables")

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot of a table. Use :meth:`MergedTable.read` for merged tables."""
        return self.spark.read.parquet(self.location(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a new snapshot of ``name`` and return a DataFrame that reads it back."""
        path = self.publish(name, df.write.format("parquet").partitionBy(*partition_by))
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def replace_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent reports in parallel."""
        results = parallel_map(
            self.spark, lambda name: self.replace(name, builders[name]()), builders
        )
        return dict(zip(builders, results))

    def export(self, name: str, df: DataFrame, separator: str = ",") -> str:
        """Write ``df`` as delimited text to ``<name>/current`` and return that path.

        External tools see only the latest export there. The previous export is archived as a
        numbered version, but only after the new one has been fully written.
        """
        staging_path = self.publish(name, delimited_writer(df, separator))
        current_path = f"{self.root}/{name}/{CURRENT}"
        if exists(self.spark, f"{current_path}/_SUCCESS"):
            rename(
                self.spark,
                current_path,
                self._new_path(name, self.versions(name)[-1].number, WHOLE),
            )
        rename(self.spark, staging_path, current_path)
        return current_path

    def publish(
        self,
        name: str,
        writer: DataFrameWriter,
        kind: str = WHOLE,
        version_number: int | None = None,
    ) -> str:
        """Write a new table version with ``writer`` and return its path."""
        if version_number is None:
            version_number = max(
                (version.number + 1 for version in self.versions(name)), default=0
            )
        path = self._new_path(name, version_number, kind)
        writer.option(_SUCCESS_MARKER_KEY, "true").mode("errorifexists").save(path)
        return path

    def versions(self, name: str) -> list[Version]:
        """Return the committed versions of a table, oldest first."""
        table_dir = f"{self.root}/{name}"
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, list_dir(self.spark, table_dir))
        )
        candidates = (
            Version(int(match[1]), match[2], f"{table_dir}/{match[0]}")
            for match in matches
        )
        return sorted(v for v in candidates if exists(self.spark, f"{v.path}/_SUCCESS"))

    def location(self, name: str) -> str:
        """Return the path of a table's current export or latest snapshot."""
        if exists(self.spark, export_path := f"{self.root}/{name}/{CURRENT}"):
            return export_path
        versions = self.versions(name)
        if not versions or versions[-1].kind != WHOLE:
            raise LookupError(f"no folder in {self.root} holds the whole of {name}")
        return versions[-1].path

    def runs(self, name: str) -> list[Version]:
        """Return the active runs of a merged table. A run supersedes earlier lower-level runs."""
        active_runs: list[Version] = []
        for version in self.versions(name):
            if version.kind != WHOLE:
                active_runs = [
                    *(run for run in active_runs if run.level >= version.level),
                    version,
                ]
        return active_runs

    def superseded(self, name: str) -> list[str]:
        """Return the paths of superseded versions, which the table's owner may delete."""
        paths = [version.path for version in self.versions(name)]
        active_paths = paths and (
            [run.path for run in self.runs(name)] or [self.location(name)]
        )
        return [path for path in paths if path not in active_paths]

    def _new_path(self, name: str, version_number: int, kind: str) -> str:
        return (
            f"{self.root}/{name}/v{version_number:06d}-{kind}-{uuid.uuid4().hex[:12]}"
        )


class MergedTable:
    """A merge-on-read table that is updated incrementally from batches of changes.

    ``combine`` reduces any mix of changes and its own output to one row per key. A merge reduces
    only its batch and appends it as a run, and reads combine the runs. Runs of similar size are
    periodically compacted, so a row is rewritten about log(n) times over n batches.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        if any(
            "-merge-" in entry
            for entry in list_dir(store.spark, f"{store.root}/{name}")
        ):
            raise ValueError(
                f"{name} has the sharded layout of version 0.1; use a new folder"
            )
        self.store = store
        self.name = name
        self._schema = schema
        self._combine = combine
        self._own_versions = OwnedDirectories(store.spark)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first merge."""
        runs = self.store.runs(self.name)
        stored_df = self._scan(self.store.spark, runs)
        return self._combine(stored_df) if len(runs) > 1 else stored_df

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> bool:
        """Atomically merge ``changes`` into the table.

        Streaming callers pass ``batch_id``, which becomes the version number and makes the merge
        idempotent: a batch replayed after a restart is skipped, and the method returns False.
        """
        runs = self.store.runs(self.name)
        if batch_id is not None and runs and runs[-1].number >= batch_id:
            return False
        level = 0
        while sum(run.level == level for run in runs) + 1 >= RUNS_PER_LEVEL:
            level += 1
        if runs_to_compact := [run for run in runs if run.level < level]:
            stored_df = self._scan(changes.sparkSession, runs_to_compact)
            changes = changes.unionByName(stored_df.select(*changes.columns))
        writer = self._combine(changes).write.format("parquet")
        path = self.store.publish(self.name, writer, f"{RUN}{level}", batch_id)
        # Retain the runs that were active before this merge, as readers may still be scanning them.
        self._own_versions.remove_all_but(run.path for run in runs)
        self._own_versions.add(path)
        return True

    def _scan(self, spark: SparkSession, runs: list[Version]) -> DataFrame:
        if not runs:
            return literal_table(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(*(run.path for run in runs))
