"""Fast corpus tokenization using a ``tokenizers`` vocabulary file.

A tokenizer spends nearly all of its time on repeated words. With byte-level BPE, text can be split
wherever the pre-tokenizer regex is guaranteed to split, and each distinct piece encoded once per
worker and cached. The resulting ids are identical to those from encoding the whole text.
"""

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tillhouse.errors import ConfigError
from tillhouse.llm.batches import (
    flatten_to_numpy,
    lengths,
    to_list_array,
    counts_to_offsets,
)
from tillhouse.llm.documents import text_or_empty

CHUNK_BYTES = 4 * 2**20
CACHE_BYTES = 24 * 2**20
_PIECES_PER_CALL = 128


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the EOS token id appended to each document."""

    definition: Broadcast
    sha256: str
    size: int
    end_id: int
    specials_as_text: bool

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's token ids followed by the EOS id. Texts must not be null."""
        ids, counts = _get_encoder(self.definition.value, self.specials_as_text).encode(
            texts
        )
        return to_list_array(np.insert(ids, np.cumsum(counts), self.end_id), counts + 1)


def load_vocabulary(
    spark: SparkSession,
    file_name: str,
    end_id: int,
    folder: str | None = None,
    specials_as_text: bool = False,
) -> Vocabulary:
    """Load a tokenizer from ``folder`` (default ``$TOKENIZER_DIR``) and broadcast it to executors.

    If ``specials_as_text`` is set, special tokens in the input are encoded as ordinary text.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigError("name the tokenizer's folder, or set TOKENIZER_DIR")
    content = Path(folder, file_name).read_bytes()
    size = max(Tokenizer.from_buffer(content).get_vocab_size(), end_id + 1)
    broadcast = spark.sparkContext.broadcast(content.decode())
    return Vocabulary(
        broadcast, hashlib.sha256(content).hexdigest(), size, end_id, specials_as_text
    )


def encodable_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(text_or_empty()).alias("text")


class _WholeTextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text."""
        encodings = (
            self.tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids = pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))
        return flatten_to_numpy(ids), lengths(ids)


class _PieceEncoder:
    """Encoder that caches ids per piece and resets once cached pieces exceed ``CACHE_BYTES``."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if self.pieces.nbytes > CACHE_BYTES:
            self._forget()
        pieces, text_offsets = _split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return flatten_to_numpy(ids), np.diff(ids.offsets.to_numpy()[text_offsets])

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, distinct: pa.StringArray) -> pa.ListArray:
        # Look up cached pieces in the chunk so the hash table is built on the smaller side.
        chunk_indices = pc.index_in(self.pieces, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        cache_misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.pieces) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self.ids, self._encode_new(cache_misses)])
        self.pieces, self.ids = pa.concat_arrays([self.pieces, cache_misses]), ids
        return ids.take(cache_indices)

    def _encode_new(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode pieces in batches, then split the ids by piece using token byte lengths."""
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        id_batches = (
            self.tokenizer.encode_batch_fast(
                [texts[i : i + _PIECES_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0].ids
            for i in range(0, len(texts), _PIECES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        byte_offsets = counts_to_offsets(pc.binary_length(pieces).to_numpy())
        token_offsets = np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]), byte_offsets
        )
        return to_list_array(ids, np.diff(token_offsets))


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str, specials_as_text: bool
) -> _PieceEncoder | _WholeTextEncoder:
    """Return the worker process's cached encoder, single-threaded because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder_cls = (
        _PieceEncoder
        if _is_plain_byte_level(json.loads(definition))
        else _WholeTextEncoder
    )
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return encoder_cls(tokenizer)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether ``_split_into_pieces`` is safe and each token character maps to one byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and not set(token["content"]) & set(" \n.,")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _split_into_pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts without copying; return the pieces and the piece offsets delimiting each text.

    The pre-tokenizer regex always splits between a visible character and whitespace, and between
    a letter and a period or comma. All non-ASCII whitespace has a UTF-8 lead byte of C2 or E1-E3.
    """
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_visible = data > ord(" ")
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    next_byte = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)
