"""An append-only streaming sink with one Parquet folder per micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.folders import get_commit_time, list_partition_values
from tillhouse.sources.layers import read_folders, overwrite_writer

MERGE_EVERY = 8


@dataclass(frozen=True)
class BatchTable:
    """A table with exactly-once appends: a replayed batch overwrites its ``batch=<id>`` folder.

    Compaction is tiered: every ``MERGE_EVERY`` batches are copied into one folder, every
    ``MERGE_EVERY`` of those into a larger one, and so on, so a read opens O(log n) folders.
    Superseded folders are no longer read, and cleanup is left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, batch_id, batch_id + 1)
        if (merge_size := _num_batches_to_merge(batch_id + 1)) > 1:
            first = batch_id + 1 - merge_size
            merged_df = self.read(first, batch_id).unionByName(
                self.read(batch_id, batch_id + 1)
            )
            self._write(
                merged_df.hint("rebalance", *self.partition_by), first, batch_id + 1
            )

    def read(self, first: int = 0, before: int | None = None) -> DataFrame:
        """Read committed batches with IDs in ``[first, before)``, by default through the latest."""
        if before is None:
            before = (
                max(
                    map(int, list_partition_values(self.spark, self.path, "batch")),
                    default=-1,
                )
                + 1
            )
        batch_folders, merged_folders = [], []
        while before > first:
            merge_size = _num_batches_to_merge(before)
            if (
                merge_size > 1
                and before - merge_size >= first
                and self._is_complete(before - merge_size, before)
            ):
                merged_folders.append(self._folder(before - merge_size, before))
                before -= merge_size
                continue
            if self._is_complete(before - 1, before):
                batch_folders.append(self._folder(before - 1, before))
            before -= 1
        return self._scan(batch_folders).unionByName(self._scan(merged_folders))

    def _scan(self, folders: list[str]) -> DataFrame:
        return read_folders(self.spark, self.path, folders, self.schema).select(
            self.schema.names
        )

    def _write(self, rows: DataFrame, first: int, before: int) -> None:
        writer = overwrite_writer(rows.select(self.schema.names)).partitionBy(
            *self.partition_by
        )
        writer.parquet(self._folder(first, before))

    def _is_complete(self, first: int, before: int) -> bool:
        return get_commit_time(self.spark, self._folder(first, before)) is not None

    def _folder(self, first: int, before: int) -> str:
        name = (
            f"batch={first}" if before == first + 1 else f"merged={first}to{before - 1}"
        )
        return f"{self.path}/{name}"


def _num_batches_to_merge(batch_count: int) -> int:
    """Return how many of the latest batches to compact once ``batch_count`` have been written."""
    return (
        MERGE_EVERY * _num_batches_to_merge(batch_count // MERGE_EVERY)
        if batch_count % MERGE_EVERY == 0
        else 1
    )
