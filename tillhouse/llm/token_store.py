"""Compressed binary store of token ids with random access to individual documents.

Each document is a separate zstandard frame. Short frames compress poorly, so all frames share a
dictionary trained on serialized id arrays. A store is a directory with three parts:

``dictionary``
    One Parquet row: the dictionary, its SHA-256, the tokenizer's SHA-256 and the EOS token id.
``shards``
    Binary files, each containing a ``HEADER`` with the dictionary hash, an offset index with one
    ``INDEX_ENTRY`` per document, the frames, and a line feed. Spark's text writer passes the bytes
    through unchanged, so shards are committed like any other table, on any file system.
``catalogue``
    One Parquet row per shard: its file name, doc_id range and global token offset. It is written
    last and marks the store as complete.
"""

import hashlib
import struct
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    left,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from tillhouse.errors import TillhouseError
from tillhouse.llm.batches import (
    Batches,
    flatten_to_numpy,
    map_batches,
    counts_to_offsets,
    slices,
    chunk_text_batches,
)
from tillhouse.llm.tokens import CHUNK_BYTES, Vocabulary, encodable_text
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe

MAGIC = b"TKS1"
HEADER = struct.Struct("<4s32sIIII")
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u4"),
        ("n_bytes", "<u4"),
        ("n_tokens", "<u4"),
    ]
)

_COMPRESSION_LEVEL = 3
_SAMPLE_CHARS = 2048
_CATALOGUE_SCHEMA = (
    "file string, part bigint, number bigint, first_doc_id bigint, last_doc_id bigint, "
    "n_documents bigint, n_tokens bigint"
)


class CorruptStoreError(TillhouseError):
    """Raised when a shard has an unknown format or was written with a different dictionary."""


class _Header(NamedTuple):
    magic: bytes
    dictionary_hash: bytes
    id_bytes: int
    part: int
    number: int
    n_documents: int


def write_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sample_size: int = 2048,
    dictionary_bytes: int = 110 * 1024,
    shard_bytes: int = 32 * 2**20,
) -> None:
    """Tokenize each text in full and write the ids sorted by doc_id. ``path`` must be new.

    The dictionary is trained on the prefixes of up to ``sample_size`` texts, sampled by hash.
    Null or empty text is stored as just the EOS id. All rows are stored, including duplicates;
    doc_id ties are broken by text hash and null doc_ids sort last. Empty input produces an empty
    store. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    dictionary = _train_dictionary(texts, vocabulary, sample_size, dictionary_bytes)
    create_local_dataframe(
        spark,
        [(dictionary, _digest(dictionary).hex(), vocabulary.sha256, vocabulary.end_id)],
        "content binary, sha256 string, tokenizer_sha256 string, end_id bigint",
    ).write.parquet(f"{path}/dictionary")

    # Use the input partition id as the last key so even identical rows spread across partitions.
    sort_keys = [asc_nulls_last("doc_id"), "tie", "origin"]
    sorted_docs = (
        texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", encodable_text())
    )
    pack = partial(
        _pack_shards, vocabulary=vocabulary, dictionary=dictionary, limit=shard_bytes
    )
    shards = map_batches(sorted_docs, pack, "shard binary").select(
        col("shard").cast("string")
    )
    shards.write.options(maxRecordsPerFile=1, compression="none").text(f"{path}/shards")

    describe = partial(_describe_shards, dictionary=dictionary)
    shard_stats = materialize(
        map_batches(_read_shard_files(spark, path), describe, _CATALOGUE_SCHEMA),
        "shards",
    )
    with_offsets = with_running_totals(
        shard_stats, [], ["part", "number"], ids=col("n_tokens")
    )
    catalogue = with_offsets.select(
        *shard_stats.columns, col("ids_before").alias("start")
    )
    catalogue.write.parquet(f"{path}/catalogue")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids, stored_bytes)`` for each document in a store.

    ``start`` is the document's global token offset, ``ids`` holds little-endian unsigned 32-bit
    integers, and ``stored_bytes`` is the compressed frame size.
    """
    catalogue = spark.read.parquet(f"{path}/catalogue")
    shard_offsets = Lookup(
        catalogue.select("file", col("start").alias("shard_start")), "file"
    )
    unpack = partial(_unpack_shards, dictionary=_read_dictionary(spark, path))
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids binary, stored_bytes bigint"
    )
    return map_batches(
        shard_offsets.join(_read_shard_files(spark, path)), unpack, schema
    )


def fetch_ids(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """Return the first matching document's token ids, reading only its shard index and frame."""
    shard = (
        spark.read.parquet(f"{path}/catalogue")
        .filter(lit(doc_id).between(col("first_doc_id"), col("last_doc_id")))
        .orderBy("part", "number")
        .first()
    )
    if shard is None:
        return None
    dictionary = _read_dictionary(spark, path)
    shard_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/shards/{shard.file}")
    with closing(
        shard_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(shard_path)
    ) as stream:
        header, index = _read_index(
            lambda size: bytes(stream.readNBytes(size)), dictionary
        )
        entries = index[index["has_id"] & (index["doc_id"] == doc_id)]
        if not len(entries):
            return None
        stream.seek(int(entries[0]["offset"]))
        frame = stream.readNBytes(int(entries[0]["n_bytes"]))
    serialized = _create_decompressor(dictionary).decompress(frame)
    return np.frombuffer(serialized, f"<u{header.id_bytes}").tolist()


def _train_dictionary(
    texts: DataFrame, vocabulary: Vocabulary, sample_size: int, dictionary_bytes: int
) -> bytes:
    text_hash = xxhash64("text")
    hash_and_prefix = F.struct(
        text_hash, left("text", lit(_SAMPLE_CHARS)).alias("opening")
    )
    sample = (
        texts.groupBy(pmod(text_hash, lit(sample_size)).alias("slot"))
        .agg(F.min(hash_and_prefix)["opening"].alias("text"))
        .select("slot", encodable_text())
        .collect()
    )
    prefixes = pa.array([text for _, text in sorted(sample)], pa.string())
    serialized = [ids.tobytes() for ids in _encode_and_serialize(prefixes, vocabulary)]
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, serialized, k=256, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Training fails on too little sample data; use the samples as a raw-content dictionary.
        return b"".join(serialized)[:dictionary_bytes]
    return dictionary.as_bytes()


def _id_bytes(vocabulary: Vocabulary) -> int:
    return 2 if vocabulary.size <= 2**16 else 4


def _encode_and_serialize(
    texts: pa.StringArray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    ids = vocabulary.encode(texts)
    flat_ids = flatten_to_numpy(ids).astype(f"<u{_id_bytes(vocabulary)}")
    return np.split(flat_ids, ids.offsets.to_numpy()[1:])[:-1]


def _pack_shards(
    batches: Batches, vocabulary: Vocabulary, dictionary: bytes, limit: int
) -> Batches:
    """Pack a partition's sorted documents into shards, yielding one binary row per shard."""
    compressor = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )

    def iter_shard_buffers() -> Iterator[tuple[list[tuple], bytearray]]:
        entries, frames = [], bytearray()
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            id_arrays = _encode_and_serialize(chunk["text"], vocabulary)
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), id_arrays, strict=True):
                frame = compressor.compress(ids)
                entries.append(
                    (doc_id or 0, doc_id is not None, len(frames), len(frame), len(ids))
                )
                frames += frame
                if len(frames) + len(entries) * INDEX_ENTRY.itemsize >= limit:
                    yield entries, frames
                    entries, frames = [], bytearray()
        if entries:
            yield entries, frames

    header_prefix = (
        MAGIC,
        _digest(dictionary),
        _id_bytes(vocabulary),
        TaskContext.get().partitionId(),
    )
    for shard_number, (entries, frames) in enumerate(iter_shard_buffers()):
        index = np.array(entries, INDEX_ENTRY)
        index["offset"] += HEADER.size + index.nbytes
        shard = b"".join(
            [
                HEADER.pack(*header_prefix, shard_number, len(index)),
                index.tobytes(),
                frames,
            ]
        )
        yield pa.record_batch({"shard": [shard]})


def _describe_shards(batches: Batches, dictionary: bytes) -> Batches:
    for batch in batches:
        for file, content in zip(
            batch["file"].to_pylist(), batch["content"], strict=True
        ):
            header, index = _read_index(
                pa.BufferReader(content.as_buffer()).read, dictionary
            )
            doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
            stats = {
                "part": header.part,
                "number": header.number,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "n_documents": header.n_documents,
                "n_tokens": int(index["n_tokens"].sum()),
            }
            columns = {
                name: pa.array([value], pa.int64()) for name, value in stats.items()
            }
            yield pa.record_batch({"file": [file], **columns})


def _unpack_shards(batches: Batches, dictionary: bytes) -> Batches:
    for batch in batches:
        for shard_start, content in zip(
            batch["shard_start"].to_pylist(), batch["content"], strict=True
        ):
            yield from _unpack_shard(content.as_buffer(), shard_start, dictionary)


def _unpack_shard(content: pa.Buffer, shard_start: int, dictionary: bytes) -> Batches:
    header, index = _read_index(pa.BufferReader(content).read, dictionary)
    decompressor = _create_decompressor(dictionary)
    view = memoryview(content)
    token_offsets = shard_start + counts_to_offsets(index["n_tokens"])

    def decompress_to_uint32(offset: int, n_bytes: int) -> bytes:
        serialized = decompressor.decompress(view[offset : offset + n_bytes])
        return np.frombuffer(serialized, f"<u{header.id_bytes}").astype("<u4").tobytes()

    for doc_slice in slices(index["n_tokens"], CHUNK_BYTES // 4):
        entries = index[doc_slice]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].astype(np.int64), mask=~entries["has_id"]
                ),
                "start": token_offsets[doc_slice],
                "n_tokens": entries["n_tokens"].astype(np.int64),
                "ids": [
                    decompress_to_uint32(*span)
                    for span in entries[["offset", "n_bytes"]].tolist()
                ],
                "stored_bytes": entries["n_bytes"].astype(np.int64),
            }
        )


def _read_index(
    read: Callable[[int], bytes], dictionary: bytes
) -> tuple[_Header, np.ndarray]:
    header = _Header(*HEADER.unpack(read(HEADER.size)))
    if (header.magic, header.dictionary_hash) != (MAGIC, _digest(dictionary)):
        raise CorruptStoreError("a shard does not belong to the store's dictionary")
    return header, np.frombuffer(
        read(header.n_documents * INDEX_ENTRY.itemsize), INDEX_ENTRY
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").load(f"{path}/shards").filter(col("length") > 0)
    )
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def _read_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first()["content"])


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _digest(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest()
