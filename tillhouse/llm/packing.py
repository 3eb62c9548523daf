"""Build length-bucketed training batches with minimal padding.

Every sequence is padded to its bucket boundary, so a model sees only a few tensor shapes.
Boundaries are computed from the exact length histogram, which has at most ``max_length`` rows and
is the only data collected to the driver. Sequences are then ranked within each bucket in evenly
sized slices, which avoids skew when one bucket holds most of the corpus.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.errors import ConfigError
from tillhouse.llm.batches import (
    Batches,
    lengths,
    map_batches,
    counts_to_offsets,
    chunk_text_batches,
)
from tillhouse.llm.documents import DOCUMENT_KEY_TYPE, document_key
from tillhouse.llm.tokens import CHUNK_BYTES, Vocabulary, encodable_text
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.scratch import materialize


def token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(document, n_tokens)`` per row, including EOS; null or empty text has only EOS."""
    texts = docs.select(document_key(), encodable_text())
    count_tokens = partial(_count_tokens, vocabulary=vocabulary)
    return map_batches(
        texts, count_tokens, f"document {DOCUMENT_KEY_TYPE}, n_tokens int"
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket boundaries that minimise total padding.

    Uses dynamic programming: the optimum for the shortest j lengths with one more bucket is the
    optimum for some i < j of them, plus the rest padded to the j-th. Ties use the smallest i.
    """
    sizes = sorted(histogram)
    cum_counts = counts_to_offsets(np.array([histogram[size] for size in sizes]))
    costs = cum_counts * np.array([0, *sizes])
    splits = []
    for n_used in range(1, min(n_buckets, len(sizes))):
        split, next_costs = np.zeros_like(cum_counts), costs.copy()
        for end in range(n_used + 1, len(sizes) + 1):
            split_costs = costs[n_used:end] + sizes[end - 1] * (
                cum_counts[end] - cum_counts[n_used:end]
            )
            split[end], next_costs[end] = (
                n_used + split_costs.argmin(),
                split_costs.min(),
            )
        splits.append(split)
        costs = next_costs
    ends = accumulate(
        reversed(splits), lambda end, split: split[end], initial=len(sizes)
    )
    return sorted(sizes[end - 1] for end in ends if end)


def plan_batches(
    counts: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token in ``counts``, the output of ``token_counts``, to a batch.

    Documents are split into sequences of ``max_length`` plus a remainder, without truncation. Each
    sequence gets a row ``(document, token_start, n_tokens, bucket, padded_length, batch_id, slot)``.
    Batch IDs are consecutive from 0. Each batch holds ``token_budget // padded_length`` sequences
    in seeded random order; only a bucket's last batch may hold fewer.

    Duplicate rows are assigned separately. Null or zero counts produce no sequences, and empty
    input returns no rows.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ConfigError(
            "packing needs a bucket, and a max_length from 1 to the token budget"
        )
    n_tokens = col("n_tokens")
    start = col("token_start")
    # "number" breaks ties between duplicate rows. Materializing first keeps it stable on retries.
    sequences = (
        materialize(counts.select("document", "n_tokens"), "token-counts")
        .filter(n_tokens > 0)
        .withColumn(
            "token_start", explode(sequence(lit(0), n_tokens - 1, lit(max_length)))
        )
        .withColumn("n_tokens", least(n_tokens - start, lit(max_length)))
        .withColumn("shuffled", xxhash64(lit(seed), "document", start))
        .withColumn("number", monotonically_increasing_id())
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, n_buckets) or [max_length]
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_counts = [
        sum(count for size, count in histogram.items() if low < size <= high)
        for low, high in pairwise([0, *boundaries])
    ]
    batch_offsets = counts_to_offsets(
        -(-np.array(bucket_counts) // batch_sizes)
    ).tolist()

    bucket = sum(
        ((n_tokens > boundary).cast("int") for boundary in boundaries[:-1]), lit(0)
    )
    sort_cols = ["shuffled", "document", "token_start", "number"]
    ranked = with_running_totals(
        sequences.withColumn("bucket", bucket), ["bucket"], sort_cols, n=lit(1)
    )
    rank = col("n_before")
    batch_size = _lookup_by_bucket(batch_sizes)
    return ranked.select(
        "document",
        "token_start",
        "n_tokens",
        "bucket",
        _lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (
            _lookup_by_bucket(batch_offsets) + call_function("div", rank, batch_size)
        ).alias("batch_id"),
        (rank % batch_size).cast("int").alias("slot"),
    )


def fill_batches(
    plan: DataFrame, docs: DataFrame, vocabulary: Vocabulary, pad_id: int = 0
) -> DataFrame:
    """Return ``(batch_id, lengths, input_ids)`` per batch, with padded sequences in slot order."""
    texts = docs.select(document_key(), encodable_text()).dropDuplicates(["document"])
    encode = partial(_encode_documents, vocabulary=vocabulary)
    encoded = map_batches(
        texts, encode, f"document {DOCUMENT_KEY_TYPE}, ids array<int>"
    )
    padded_ids = concat(
        F.slice("ids", col("token_start") + 1, col("n_tokens")),
        array_repeat(lit(pad_id), col("padded_length") - col("n_tokens")),
    )
    rows = sort_array(collect_list(struct("slot", "n_tokens", padded_ids.alias("ids"))))
    return (
        plan.join(encoded, "document")
        .groupBy("batch_id")
        .agg(rows["n_tokens"].alias("lengths"), rows["ids"].alias("input_ids"))
    )


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return array(*(lit(value).cast("bigint") for value in values))[col("bucket")]


def _encode_documents(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for chunk in chunk_text_batches(batches, CHUNK_BYTES):
        ids = vocabulary.encode(chunk["text"])
        yield pa.record_batch({"document": chunk["document"], "ids": ids})


def _count_tokens(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in _encode_documents(batches, vocabulary):
        yield pa.record_batch(
            {"document": batch["document"], "n_tokens": lengths(batch["ids"])}
        )
