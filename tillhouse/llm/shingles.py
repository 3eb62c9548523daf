"""Build each document's set of word n-grams (shingles), sorted by ascending document frequency.

Frequencies are counted over the whole corpus. One row per n-gram would be many times larger than
the text, so n-grams are shuffled as arrays of 64-bit hashes in a request/response exchange:

1. Each chunk of documents sends every distinct n-gram once to the bucket for its hash range, with
   the row index if one document contains it, or the document count if several do. An n-gram that
   occurs in every document therefore costs one entry per chunk.
2. Each bucket sums the counts and responds only for n-grams that occur in multiple documents.
3. The responses are grouped by chunk to build the sets.

An n-gram that is unique to one document cannot match anything, so it counts towards the set size
but is not stored. In typical text this applies to nearly every n-gram.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillhouse.llm.batches import (
    Batches,
    changes,
    flatten_to_numpy,
    lengths,
    to_list_array,
    map_batches,
    counts_to_offsets,
    concat_ranges,
    chunk_text_batches,
)
from tillhouse.llm.documents import DOCUMENT_KEY_TYPE, document_key, text_or_empty
from tillhouse.operators.parallel import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# Bytes of input text per chunk and per bucket. These bound the memory used by a task.
CHUNK_BYTES = 4 * 2**20
BUCKET_BYTES = 8 * 2**20

# A token packs a frequency class (high bits) and an n-gram hash (low bits) to sort rarest first.
_HASH_BITS = 55
_CLASSES_PER_DOUBLING = 4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SET_FIELDS = f"document: {DOCUMENT_KEY_TYPE}, set_key: binary, n_shingles: bigint"
_MESSAGE_SCHEMA = (
    "bucket int, chunk bigint, hashes array<bigint>, holders array<smallint>, "
    f"classes array<smallint>, roster array<struct<{_SET_FIELDS}>>"
)


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Materialize ``(document, set_key, n_shingles, tokens, anchor)`` for every input row.

    Identical sets have the same 128-bit ``set_key``. ``tokens`` lists the n-grams shared with other
    rows, in ascending order. If they make up less than ``threshold`` of the set, it cannot be
    similar to any other, so ``tokens`` is empty and ``anchor`` is null. Otherwise the anchor is a
    MinHash of the rarer tokens, so similar sets usually have the same anchor.
    """
    spark = docs.sparkSession
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(get_shuffle_partitions(spark), text_bytes // BUCKET_BYTES)

    def assemble_chunk(messages: pa.Table) -> pa.Table:
        return _assemble_sets(messages, threshold)

    # Responses are routed by chunk ID. Sort the input so a retried task produces the same chunks.
    build_requests = partial(_build_bucket_requests, width=width, n_buckets=n_buckets)
    requests = map_batches(
        texts.sortWithinPartitions("document"), build_requests, _MESSAGE_SCHEMA
    )
    partitioned = requests.repartitionById(n_buckets, "bucket")
    responses = partitioned.groupBy("bucket").applyInArrow(
        _build_bucket_responses, _MESSAGE_SCHEMA
    )
    sets = responses.groupBy("chunk").applyInArrow(
        assemble_chunk, f"struct<{_SET_FIELDS}, tokens: array<bigint>, anchor: bigint>"
    )
    with _eager_shuffle_cleanup(spark):
        return materialize(sets, "shingle-sets")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    product = hashes * _ODD_MULTIPLIER
    return product ^ (product >> 32)


def _hash_shingles(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes and their row indices, sorted by hash."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    rows = np.repeat(np.arange(len(texts)), lengths(word_lists))[is_word]
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    # Zero-pad each text so windows never span two texts and a short text still fills one window.
    n_words = np.bincount(rows, minlength=len(texts))
    offsets = counts_to_offsets(n_words + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(rows)) + width * rows] = word_hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    windows = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        windows = _mix_hashes(windows + padded[shift : shift + len(windows)])

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    hashes = windows[concat_ranges(offsets[:-1], n_windows)]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rows = np.repeat(np.arange(len(texts), dtype=np.int16), n_windows)[order]
    distinct_mask = changes(hashes, rows)
    return hashes[distinct_mask], rows[distinct_mask]


def _build_bucket_requests(batches: Batches, width: int, n_buckets: int) -> Batches:
    """Emit one request per chunk and bucket. A ``holders`` value of ``-n`` means n documents.

    Each chunk also emits a metadata message, which its bucket passes through unchanged. It lists
    the chunk's documents (``roster``) and the row indices for each n-gram sent as a count.
    """
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, chunk in enumerate(
        chunk_text_batches(batches, CHUNK_BYTES), first_chunk_id
    ):
        hashes, rows = _hash_shingles(chunk["text"], width)
        run_starts = np.flatnonzero(changes(hashes))
        counts = np.diff(run_starts, append=len(hashes))
        doc_refs = np.where(counts == 1, rows[run_starts], -counts).astype(np.int16)
        is_shared = np.repeat(counts > 1, counts)

        buckets = ((hashes[run_starts] >> 32) * np.uint64(n_buckets) >> 32).astype(
            np.int64
        )
        bucket_starts = np.flatnonzero(changes(buckets))
        sizes = np.append(np.diff(bucket_starts, append=len(buckets)), is_shared.sum())
        metadata = to_list_array(_build_set_metadata(chunk, hashes, rows), [len(chunk)])
        metadata_bucket = (
            -1 - xxhash.xxh3_64_intdigest(chunk_id.to_bytes(8, "little")) % n_buckets
        )
        yield pa.record_batch(
            {
                "bucket": np.append(buckets[bucket_starts], metadata_bucket).astype(
                    np.int32
                ),
                "chunk": np.full(len(sizes), chunk_id),
                "hashes": to_list_array(
                    np.append(hashes[run_starts], hashes[is_shared]).view(np.int64),
                    sizes,
                ),
                "holders": to_list_array(np.append(doc_refs, rows[is_shared]), sizes),
                "classes": pa.nulls(len(sizes), pa.list_(pa.int16())),
                "roster": pa.concat_arrays(
                    [pa.nulls(len(bucket_starts), metadata.type), metadata]
                ),
            }
        )


def _build_set_metadata(
    chunk: pa.RecordBatch, hashes: np.ndarray, rows: np.ndarray
) -> pa.StructArray:
    hash_sums = np.zeros((2, len(chunk)), np.uint64)
    np.add.at(hash_sums[0], rows, hashes)
    np.add.at(hash_sums[1], rows, _mix_hashes(hashes))
    set_keys = pa.array([pair.tobytes() for pair in hash_sums.T], pa.binary())
    sizes = pa.array(np.bincount(rows, minlength=len(chunk)))
    return pa.StructArray.from_arrays(
        [chunk["document"], set_keys, sizes], ["document", "set_key", "n_shingles"]
    )


def _build_bucket_responses(messages: pa.Table) -> pa.Table:
    """Filter a bucket's messages to the shared n-grams and add their frequency classes."""
    if messages["roster"][0].is_valid:
        return messages
    hashes = flatten_to_numpy(messages["hashes"])
    doc_refs = flatten_to_numpy(messages["holders"])
    order = np.argsort(hashes, kind="stable")
    group_ids = np.empty(len(hashes), np.int32)
    group_ids[order] = np.cumsum(changes(hashes[order]), dtype=np.int32)
    frequencies = np.bincount(group_ids, np.maximum(-doc_refs, 1))[group_ids]

    is_shared = frequencies > 1
    freq_classes = (_CLASSES_PER_DOUBLING * np.log2(frequencies[is_shared])).astype(
        np.int16
    )
    sizes = np.add.reduceat(
        is_shared, counts_to_offsets(lengths(messages["hashes"]))[:-1], dtype=np.int64
    )
    responses = {
        "bucket": messages["bucket"],
        "chunk": messages["chunk"],
        "hashes": to_list_array(hashes[is_shared], sizes),
        "holders": to_list_array(doc_refs[is_shared], sizes),
        "classes": to_list_array(freq_classes, sizes),
        "roster": messages["roster"],
    }
    return pa.table(responses).filter(sizes > 0)


def _assemble_sets(messages: pa.Table, threshold: Fraction) -> pa.Table:
    metadata = messages.filter(messages["roster"].is_valid())
    sets = pa.Table.from_struct_array(metadata["roster"][0].values)
    tokens, rows = _extract_shared_tokens(
        messages.filter(messages["roster"].is_null()), metadata
    )

    n_shared = np.bincount(rows, minlength=len(sets))
    min_overlap = -(
        -sets["n_shingles"].to_numpy() * threshold.numerator // threshold.denominator
    )
    is_candidate = (n_shared >= min_overlap) & (n_shared > 0)
    tokens = tokens[is_candidate[rows]]
    anchors = np.zeros(len(sets), np.int64)
    anchors[is_candidate] = _compute_minhash_anchors(
        tokens, n_shared[is_candidate], min_overlap[is_candidate]
    )
    return sets.append_column(
        "tokens", to_list_array(tokens.view(np.int64), n_shared * is_candidate)
    ).append_column("anchor", pa.array(anchors, mask=~is_candidate))


def _extract_shared_tokens(
    responses: pa.Table, metadata: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk's shared n-gram tokens and their row indices, sorted by row and token."""
    hashes = flatten_to_numpy(responses["hashes"]).view(np.uint64)
    doc_refs = flatten_to_numpy(responses["holders"])
    tokens = flatten_to_numpy(responses["classes"]).astype(
        np.uint64
    ) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
    hash_order = np.argsort(hashes)
    token_indices = hash_order[
        np.searchsorted(
            hashes[hash_order], flatten_to_numpy(metadata["hashes"]).view(np.uint64)
        )
    ]
    tokens = np.append(tokens[doc_refs >= 0], tokens[token_indices])
    rows = np.append(doc_refs[doc_refs >= 0], flatten_to_numpy(metadata["holders"]))
    order = np.lexsort((tokens, rows))
    return tokens[order], rows[order]


def _compute_minhash_anchors(
    tokens: np.ndarray, counts: np.ndarray, min_overlap: np.ndarray
) -> np.ndarray:
    """Compute each set's MinHash over the tokens close in frequency to its last prefix token.

    This excludes small document-specific edits, which are rarer, and more frequent boilerplate.
    """
    offsets = counts_to_offsets(counts)
    freq_classes = (tokens >> _HASH_BITS).astype(np.int16)
    reference_classes = np.repeat(freq_classes[offsets[1:] - min_overlap], counts)
    hashes = _mix_hashes(tokens).view(np.int64)
    hashes[abs(freq_classes - reference_classes) > _CLASSES_PER_DOUBLING] = np.iinfo(
        np.int64
    ).max
    return np.minimum.reduceat(hashes, offsets[:-1])
