"""Upserts on plain Parquet for incrementally updated tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tillhouse.operators.joins import anti_join
from tillhouse.sources.folders import get_commit_time, list_partition_values
from tillhouse.sources.layers import read_folders, overwrite_writer


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key (null-safe). Partition columns must be non-null.

    An upsert writes only its changed rows, to a new ``changes=<version>`` folder. Readers ignore
    uncommitted folders, so an interrupted write leaves the previous state readable. After
    ``snapshot_every`` upserts the table is compacted into ``snapshot=<version>``, which bounds
    read cost. Folders older than the latest snapshot are no longer read, and cleanup is left to
    the storage retention policy. ``reader`` scans the selected folders using ``schema``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    snapshot_every: int = 20
    reader: Callable[..., DataFrame] = read_folders

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to version ``before``."""
        return self._assemble(*self._versions(before))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys.

        Streams pass their batch ID as ``version``, which makes replays idempotent.
        """
        snapshot, changes = self._versions(version)
        if version is None:
            version = max(snapshot + changes, default=-1) + 1
        self._write(df, "changes" if snapshot else "snapshot", version)
        if snapshot and len(changes) + 1 >= self.snapshot_every:
            self._write(
                self._assemble(snapshot, [*changes, version]), "snapshot", version
            )

    def is_empty(self, before: int | None = None) -> bool:
        """Return ``True`` if no upsert has been committed yet."""
        return not self._versions(before)[0]

    def _assemble(self, snapshot: list[int], changes: list[int]) -> DataFrame:
        """Apply changes to the snapshot with an anti join, aggregating only the changes."""
        snapshot_df = self._scan("snapshot", snapshot).select(self.schema.names)
        if not changes:
            return snapshot_df
        changes_df = self._scan("changes", changes)
        # The key determines the partition columns. Joining on them too enables pruning both sides.
        keys = list(dict.fromkeys([*self.keys, *self.partition_by]))
        unchanged_df = anti_join(
            snapshot_df, changes_df, keys, never_null=self.partition_by
        )
        if len(changes) > 1:
            row = struct(
                "changes", *(name for name in self.schema.names if name not in keys)
            )
            changes_df = changes_df.groupBy(keys).agg(
                max_by(row, "changes").alias("newest")
            )
            changes_df = changes_df.select(*keys, "newest.*")
        return unchanged_df.unionByName(changes_df.select(self.schema.names))

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        writer = overwrite_writer(df.select(self.schema.names)).partitionBy(
            *self.partition_by
        )
        writer.parquet(self._folder(kind, version))

    def _versions(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest committed snapshot version, if any, and later committed changes."""
        for snapshot in reversed(self._listed("snapshot", before)):
            if self._is_complete("snapshot", snapshot):
                later_versions = (
                    v for v in self._listed("changes", before) if v > snapshot
                )
                return [snapshot], [
                    v for v in later_versions if self._is_complete("changes", v)
                ]
        return [], []

    def _listed(self, kind: str, before: int | None) -> list[int]:
        versions = sorted(map(int, list_partition_values(self.spark, self.path, kind)))
        return [version for version in versions if before is None or version < before]

    def _is_complete(self, kind: str, version: int) -> bool:
        return get_commit_time(self.spark, self._folder(kind, version)) is not None

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}={version}"

    def _scan(self, kind: str, versions: list[int]) -> DataFrame:
        folders = [self._folder(kind, version) for version in versions]
        return self.reader(self.spark, self.path, folders, self.schema)
