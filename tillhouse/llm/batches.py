"""Helpers for operators that process Arrow record batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterable[pa.RecordBatch]


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add the driver's Tillhouse path to the workers' PYTHONPATH, in case it is not installed."""
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parents[2])
    if import_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def chunk_text_batches(
    batches: Batches, max_bytes: int, max_rows: int = 2**15 - 1
) -> Batches:
    """Split batches into chunks of up to ``max_bytes`` of ``text``, or a single oversized row.

    Unused memory is released after each chunk because Arrow's allocator would otherwise retain it.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slices(
            np.maximum(sizes, -(-max_bytes // max_rows)), max_bytes
        ):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    change_mask = np.ones(len(columns[0]), bool)
    change_mask[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return change_mask


def to_list_array(
    values: np.ndarray | pa.Array, counts: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_to_numpy(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy()


def lengths(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(list_array).to_numpy()
