"""Versioned Parquet tables, with one directory per version number.

Rewriting a version overwrites it, so retrying a batch after a restart creates no duplicates.
A version is visible only once its commit marker exists, so partial writes are never read.
"""

import datetime as dt
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatesight.operators.multisets import union_all
from gatesight.sources import files
from gatesight.sources.output import overwrite_table

VERSION = "version"

_SCHEMA_FILE = "_schema.json"
_LAYERS_FILE = "_layers.json"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionedTable:
    """An append-only table made up of the union of all its versions."""

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions in ascending order."""
        folders = files.folders_with(self.spark, self.path, _COMMIT_MARKER)
        committed = sorted(
            int(folder.removeprefix(f"{VERSION}=")) for folder in folders
        )
        return [version for version in committed if before is None or version < before]

    def latest(self, before: int | None = None) -> list[int]:
        """Return the last of `versions`, if any. Skips the listing if `before - 1` is committed."""
        if before and files.exists(self.spark, self.note(before - 1, _COMMIT_MARKER)):
            return [before - 1]
        return self.versions(before)[-1:]

    def commit(self, version: int, df: DataFrame) -> DataFrame:
        """Write one version and return a scan of it."""
        written_df = overwrite_table(df, self._folder(version), self.partition_by)
        files.write_note(self.spark, self.note(version, _SCHEMA_FILE), df.schema.json())
        files.write_note(self.spark, self.note(version, _COMMIT_MARKER), "")
        return written_df

    def scan(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the `version` column."""
        if not versions:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        schema_json = files.read_text_file(
            self.spark, self.note(versions[-1], _SCHEMA_FILE)
        )
        schema = StructType.fromJson(json.loads(schema_json)).add(VERSION, "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.scan(self.versions()).drop(VERSION)

    def note(self, version: int, name: str) -> str:
        """Return the path of a metadata file, which lasts until its version is overwritten."""
        return files.join(self._folder(version), name)

    def _folder(self, version: int) -> str:
        return files.join(self.path, f"{VERSION}={version}")


class MergeOnReadTable:
    """A table that is read by applying `merge_fn` to all changes, each tagged with its `version`.

    Write cost is proportional to the size of the changes. The merged state is snapshotted
    periodically, so a read merges at most one snapshot and `snapshot_every` deltas.
    Versions are committed in ascending order. Each writes a manifest of its snapshot and deltas,
    so the next consecutive version can find them without listing every version directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 20,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.changes = VersionedTable(spark, files.join(path, "changes"), partition_by)
        self.snapshots = VersionedTable(
            spark, files.join(path, "snapshots"), partition_by
        )
        self.fold = merge_fn
        self.snapshot_every = snapshot_every

    def commit(self, version: int, changes: DataFrame) -> DataFrame:
        """Write the changes of one version and return a scan of them."""
        written_df = self.changes.commit(version, changes)
        snapshot, deltas = self._layers(before=version)
        deltas.append(version)
        if len(deltas) >= self.snapshot_every:
            self.snapshots.commit(version, self._folded(self._scan(snapshot, deltas)))
            snapshot, deltas = [version], []
        manifest = json.dumps([snapshot, deltas])
        files.write_note(
            self.spark, self.changes.note(version, _LAYERS_FILE), f"{manifest}\n"
        )
        return written_df

    def unfolded(self, before: int | None = None) -> DataFrame | None:
        """Return the unmerged rows before a version, or None if nothing was committed before it."""
        snapshot, deltas = self._layers(before)
        return self._scan(snapshot, deltas) if snapshot or deltas else None

    def content(self, before: int | None = None) -> DataFrame | None:
        """Return the merged state before a version, or None if nothing was committed before it."""
        df = self.unfolded(before)
        return None if df is None else self._folded(df)

    def read(self) -> DataFrame:
        """Read the current merged state."""
        df = self.content()
        if df is None:
            raise FileNotFoundError(
                f"nothing has been committed to {self.changes.path}"
            )
        return df

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.fold(df).drop(VERSION)

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        if before:
            manifest = files.read_text_file(
                self.spark, self.changes.note(before - 1, _LAYERS_FILE)
            )
            if manifest.endswith("\n"):
                return tuple(json.loads(manifest))
        snapshot = self.snapshots.latest(before)
        deltas = [
            v for v in self.changes.versions(before) if not snapshot or v > snapshot[0]
        ]
        return snapshot, deltas

    def _scan(self, snapshot: list[int], deltas: list[int]) -> DataFrame:
        layers = ((self.snapshots, snapshot), (self.changes, deltas))
        return union_all(table.scan(versions) for table, versions in layers if versions)


def date_to_version(date: dt.date) -> int:
    """Convert a date to a version number, such as 20250630."""
    return int(date.strftime("%Y%m%d"))


def version_date(version: int) -> dt.date:
    """Convert a version number from `date_to_version` back to a date."""
    return dt.datetime.strptime(str(version), "%Y%m%d").date()


def latest_per_key(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that upserts by `key_columns`, keeping the latest version."""

    def deduplicate(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key_columns).orderBy(F.desc(VERSION))
        ranked_df = df.withColumn("_age", F.row_number().over(window))
        return ranked_df.filter("_age = 1").drop("_age", VERSION)

    return deduplicate
