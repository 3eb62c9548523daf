"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Only hashes are shuffled. They are range-partitioned by hash, document and position, which avoids
skew by spreading very frequent lines across tasks. Each task streams its partition once and buffers
only the first few documents for the current line. The result is a run-length encoded bitmap per
document, which can be stored and applied to the text later.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    flatten,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.errors import ConfigError
from tillhouse.llm.batches import Batches, changes, map_batches, chunk_text_batches
from tillhouse.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    key_by_document,
    evaluate_once,
    text_or_empty,
)
from tillhouse.sources.scratch import materialize

_CHUNK_BYTES = 2 * 2**20
_OCCURRENCE_SCHEMA = (
    f"high bigint, low bigint, document {DOCUMENT_KEY_TYPE}, position int, n_lines int"
)
_SORT_COLUMNS = ("high", "low", "document", "position")


def keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_key_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``(document, n_dropped, keep_runs)`` for each document with dropped lines.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; keys are compared by 128-bit hash. If a key has at least ``min_key_length`` code
    points and appears in at least ``min_documents`` documents, all its occurrences are dropped.
    ``keep_first`` retains the first occurrence, ordered by doc_id (nulls first) and position.

    ``keep_runs`` lists runs of retained lines as zero-based ``(start, length)``. A null or empty
    text is one empty line. Duplicate rows count as one document. Empty input returns no rows.
    """
    if min_documents < 1:
        raise ConfigError("min_documents must be at least 1")
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    line_hashes = map_batches(
        texts, partial(_hash_lines, min_key_length=min_key_length), _OCCURRENCE_SCHEMA
    )
    sorted_hashes = (
        materialize(line_hashes, "line-hashes")
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
        .withColumn("holder", xxhash64("document"))
    )
    scan_partition = partial(
        _scan_sorted_partition, min_documents=min_documents, keep_first=keep_first
    )
    candidates = materialize(
        map_batches(
            sorted_hashes, scan_partition, f"{_OCCURRENCE_SCHEMA}, is_open boolean"
        ),
        "lines",
    )
    dropped_lines = candidates.filter(~col("is_open")).unionByName(
        _resolve_partition_boundaries(
            candidates.filter("is_open"), min_documents, keep_first
        )
    )
    keep_runs = _compute_keep_runs(
        sort_array(collect_list("position")), F.max("n_lines")
    )
    bitmaps = dropped_lines.groupBy("document").agg(
        count("*").alias("n_dropped"), keep_runs.alias("keep_runs")
    )
    return materialize(bitmaps, "keep-bitmaps")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``(row, n_lines, n_dropped, keep_runs, kept_text)`` per row; null text stays null."""
    text = col("row.text")
    n_lines = size(split(coalesce(text, lit("")), "\n"))
    default_runs = array(struct(lit(0).alias("start"), n_lines.alias("length")))

    def rebuild_text(lines: Column) -> Column:
        runs = transform(
            "keep_runs", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return array_join(flatten(runs), "\n")

    filtered_text = evaluate_once(split(text, "\n"), rebuild_text)
    # Avoid a broadcast: bitmaps grow with the corpus but compress so well they look small to Spark.
    return (
        key_by_document(docs)
        .join(bitmaps.hint("shuffle_hash"), "document", "left")
        .select(
            "row",
            n_lines.cast("bigint").alias("n_lines"),
            coalesce("n_dropped", lit(0)).alias("n_dropped"),
            coalesce("keep_runs", default_runs).alias("keep_runs"),
            when(col("keep_runs").isNull(), text)
            .otherwise(filtered_text)
            .alias("kept_text"),
        )
    )


def drop_repeated_lines(docs: DataFrame, **rules) -> DataFrame:
    """Remove repeated lines from each row's text, passing ``rules`` to ``keep_bitmaps``.

    A document whose lines are all dropped is kept with empty text. Other columns are unchanged.
    """
    deduplicated = apply_bitmaps(docs, keep_bitmaps(docs, **rules))
    updated_row = col("row").withField("text", col("kept_text"))
    return deduplicated.select(inline(array(updated_row)))


def _hash_lines(batches: Batches, min_key_length: int) -> Batches:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        digests, occurrences = bytearray(), []
        doc_ids, texts = (
            chunk["document"].field("doc_id").to_pylist(),
            chunk["text"].to_pylist(),
        )
        unique_docs = {
            document: row
            for row, document in enumerate(zip(doc_ids, texts, strict=True))
        }
        for (_, text), row in unique_docs.items():
            lines = text.lower().split(b"\n")
            for position, line in enumerate(lines):
                key = line.strip()
                if len(key.decode(errors="replace")) >= min_key_length:
                    digests += xxhash.xxh3_128_digest(key)
                    occurrences += (row, position, len(lines))
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        rows, positions, n_lines = np.array(occurrences, np.int32).reshape(-1, 3).T
        columns = [high, low, chunk["document"].take(rows), positions, n_lines]
        yield pa.record_batch(columns, [*_SORT_COLUMNS, "n_lines"])


def _scan_sorted_partition(
    batches: Batches, min_documents: int, keep_first: bool
) -> Batches:
    """Yield a sorted partition's dropped lines and the unresolved lines at its boundaries.

    The first and last keys may span partitions, so their first ``min_documents`` documents are
    flagged ``is_open``. Occurrences in later documents are dropped regardless of other partitions.
    """
    buffered, is_first_key = None, True
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        rows = rows.filter(
            _detect_key_changes(rows, "high", "low", "holder", "position")
        )
        is_new_key = _detect_key_changes(rows, "high", "low")
        key_index = np.cumsum(is_new_key) - 1
        running_doc_count = np.cumsum(is_new_key | _detect_key_changes(rows, "holder"))
        doc_rank = running_doc_count - running_doc_count[is_new_key][key_index] + 1
        is_frequent = (
            np.maximum.reduceat(doc_rank, np.flatnonzero(is_new_key)) >= min_documents
        )

        within_threshold = doc_rank <= min_documents
        should_buffer = within_threshold & (key_index == key_index[-1])
        is_open = within_threshold & (key_index == 0) & is_first_key
        should_drop = is_frequent[key_index] & ~(is_new_key & keep_first)
        yield _with_open_flag(rows, is_open).filter(
            (is_open | should_drop) & ~should_buffer
        )
        buffered = rows.filter(should_buffer)
        is_first_key = is_first_key and key_index[-1] == 0
    if buffered is not None:
        yield _with_open_flag(buffered, np.ones(len(buffered), bool))


def _detect_key_changes(rows: pa.RecordBatch, *columns: str) -> np.ndarray:
    return changes(*(rows[name].to_numpy() for name in columns))


def _with_open_flag(rows: pa.RecordBatch, is_open: np.ndarray) -> pa.RecordBatch:
    return rows.drop_columns("holder").append_column("is_open", pa.array(is_open))


def _resolve_partition_boundaries(
    boundary_lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the boundary lines to drop.

    The input has at most ``min_documents`` documents per key from each range partition.
    """
    key_window = Window.partitionBy("high", "low")
    ranked = boundary_lines.withColumns(
        {
            "nth_document": dense_rank().over(key_window.orderBy("document")),
            "nth_line": row_number().over(key_window.orderBy("document", "position")),
        }
    ).withColumn("documents", F.max("nth_document").over(key_window))
    should_drop = (col("documents") >= min_documents) & (
        col("nth_line") > int(keep_first)
    )
    return ranked.filter(should_drop).select(boundary_lines.columns)


def _compute_keep_runs(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the runs of lines before, between and after the sorted dropped positions."""

    def build_run(prev_drop: Column, next_drop: Column) -> Column:
        return struct(
            (prev_drop + 1).alias("start"), (next_drop - prev_drop - 1).alias("length")
        )

    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        build_run,
    )
    return F.filter(runs, lambda run: run["length"] > 0)
