"""Run a streaming query that writes to a table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State grows with history, so keep it on disk in RocksDB rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a ``read`` callable that returns its output so far.

    The checkpoint is stored in ``<folder>/progress``. Rebuilding the same job with the same
    folder resumes from that checkpoint.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``"1 minute"``, or by default run until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.trigger(**trigger)
        with _with_default_conf(self.spark, STATE_DEFAULTS):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self) -> DataFrame:
        """Process all available input, then return the output table."""
        self.start().awaitTermination()
        return self.read()


@contextmanager
def _with_default_conf(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream copies them when it starts."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
