"""Versioned outputs, stored as numbered folders that are complete and immutable once published."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabletree.operators.grouping import get_latest_per_key
from tabletree.sources.storage import exists, list_names, publishing

_VERSION_PREFIX = "version="


@dataclass(frozen=True)
class VersionStore:
    """A store of models, loads or micro-batches in the folders `version=0`, `version=1`, ... under `path`.

    If every version contains Parquet files, `path` can be read as a regular table partitioned by `version`.
    """

    spark: SparkSession
    path: str

    def numbers(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        suffixes = (
            name.removeprefix(_VERSION_PREFIX)
            for name in list_names(self.spark, self.path)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def __contains__(self, version: int) -> bool:
        return exists(self.spark, self.folder(version))

    def folder(self, version: int) -> str:
        """Return the folder path for `version`."""
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def folders(self) -> list[str]:
        """Return all version folders, oldest first. Raise `FileNotFoundError` if there are none."""
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return [self.folder(version) for version in versions]

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        return max(self.numbers(), default=-1) + 1

    def adding(self, version: int | None = None) -> AbstractContextManager[str]:
        """Yield a staging path that is published on success as `version`, which defaults to the next version."""
        version = self.next_number() if version is None else version
        return publishing(self.spark, self.folder(version), replace=False)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key, for storage that does not support in-place updates.

    Each upsert writes only its own rows as a new version. Reads deduplicate by key, keeping the row with the greatest
    `newest` values and breaking ties by latest version. Every `snapshot_every` versions, the table is compacted
    into a full snapshot, which bounds the number of versions a read has to merge.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    newest: Sequence[str] = ()
    snapshot_every: int = 16

    @property
    def versions(self) -> VersionStore:
        """The table's version history."""
        return VersionStore(self.spark, self.path)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Merge `df` into the table. Readers see the previous state until the merge is complete."""
        version = self.versions.next_number() if version is None else version
        df = df.withColumn("_version", lit(version).cast("long"))
        subfolder = "changes"
        active_paths = self._live_parts()
        if len(active_paths) >= self.snapshot_every:
            df = df.unionByName(self.spark.read.parquet(*active_paths))
            subfolder = "snapshot"
        with self.versions.adding(version) as staging_path:
            self._current(df).write.parquet(f"{staging_path}/{subfolder}")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to match `only`, a DataFrame with a subset of the key columns."""
        active_paths = self._live_parts()
        if not active_paths:
            raise FileNotFoundError(f"nothing has been merged into {self.path}")
        df = self.spark.read.parquet(*active_paths)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        return self._current(df).drop("_version")

    def _current(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.key, [*self.newest, "_version"])

    def _live_parts(self) -> list[str]:
        change_paths = []
        for version in reversed(self.versions.numbers()):
            folder = self.versions.folder(version)
            if exists(self.spark, f"{folder}/snapshot"):
                return [*change_paths, f"{folder}/snapshot"]
            change_paths.append(f"{folder}/changes")
        return change_paths
