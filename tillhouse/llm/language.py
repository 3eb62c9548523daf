"""Compression-based language identification.

Each language gets a zstandard raw-content dictionary: plain sample text that the compressor can
reference. A text is assigned the language whose dictionary compresses it best, and is rejected if
the margin over the runner-up is too small. Prediction takes one scan and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tillhouse.errors import ConfigError
from tillhouse.llm.batches import ship_package_to_workers

UNDETERMINED = "und"
MIN_MARGIN = 0.02
MAX_LANGUAGES = 400

# Compress long texts in chunks so back-references into the text don't outweigh the dictionary.
_CHUNK_BYTES = 4096
_COMPRESSION_LEVEL = 5
_LETTER_PATTERN = regex.compile(r"\p{L}")
_NON_LETTER_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("margin", pa.float64()), ("rejected", pa.bool_())]
)


def train_dictionaries(
    labelled_docs: DataFrame,
    sample_size: int = 256,
    excerpt_chars: int = 1024,
    dictionary_bytes: int = 128 * 1024,
) -> dict[str, bytes]:
    """Build a compression dictionary per language from the ``text`` and ``lang`` columns.

    Each language uses up to ``sample_size`` distinct texts, with an excerpt of ``excerpt_chars``
    from each. Texts and excerpts are sampled by hash, so row order and duplicates have no effect.
    Rows with no label or no letters are ignored. Empty input returns no dictionaries.
    """
    text_hash = xxhash64("text")
    start = 1 + pmod(
        F.hash("text"), greatest(length("text") - excerpt_chars + 1, lit(1))
    )
    ranked_excerpt = struct(
        text_hash, substring("text", start, excerpt_chars).alias("excerpt")
    )
    sample = (
        labelled_docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .groupBy("lang", pmod(text_hash, lit(sample_size)).alias("slot"))
        .agg(F.min(ranked_excerpt)["excerpt"].cast("binary"))
        .take(MAX_LANGUAGES * sample_size + 1)
    )
    excerpts = defaultdict(list)
    for lang, _, excerpt in sorted(sample):
        words = _words(excerpt.decode(errors="replace"))
        excerpts[lang].append(b" ".join(dict.fromkeys(words)))
    if len(excerpts) > MAX_LANGUAGES:
        raise ConfigError(f"lang has more than {MAX_LANGUAGES} values")
    return {
        lang: b" ".join(parts)[:dictionary_bytes] for lang, parts in excerpts.items()
    }


def predict_language(
    spark: SparkSession,
    text: Column,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Predict a ``(lang, margin, rejected)`` struct from the full text, regardless of length.

    The margin, from 0 to 1, is the fraction of bytes the best dictionary saves over the runner-up,
    or over no dictionary if there is only one language. Ties are broken by language name and have
    margin 0. Null texts and texts without letters are labelled ``und`` and rejected, as are all
    texts when there are no dictionaries.
    """
    ship_package_to_workers(spark)
    broadcast_dicts = spark.sparkContext.broadcast(dict(sorted(dictionaries.items())))

    @arrow_udf("lang string, margin double, rejected boolean")
    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _create_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        for texts in batches:
            predictions = (
                _classify(value.as_py() or b"", compressors) for value in texts
            )
            yield pa.array(
                [
                    (
                        (UNDETERMINED, 0.0, True)
                        if lang is None
                        else (lang, margin, margin < min_margin)
                    )
                    for lang, margin in predictions
                ],
                _PREDICTION_TYPE,
            )

    return classify_batches(text.cast("binary"))


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return rows with an accepted prediction, unchanged. Duplicate rows get the same result."""
    prediction = predict_language(
        docs.sparkSession, col("text"), dictionaries, min_margin
    )
    return docs.filter(~prediction["rejected"])


def _classify(
    encoded: bytes, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str | None, float]:
    text = encoded.decode(errors="replace")
    if not compressors or not _LETTER_PATTERN.search(text):
        return None, 0.0
    normalized = memoryview(b" ".join(_words(text)))
    chunks = [
        normalized[i : i + _CHUNK_BYTES]
        for i in range(0, len(normalized), _CHUNK_BYTES)
    ]

    def get_compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(len(compressor.compress(chunk)) for chunk in chunks)

    (best_size, lang), *others = sorted(
        (get_compressed_size(compressor), lang)
        for lang, compressor in compressors.items()
    )
    runner_up_size = (
        others[0][0] if others else get_compressed_size(_create_compressor(b""))
    )
    return lang, max(0.0, 1 - best_size / runner_up_size)


def _words(text: str) -> list[bytes]:
    """Tokenize text, discarding case, ASCII digits and punctuation as weak language signals."""
    return text.lower().encode().translate(_NON_LETTER_TO_SPACE).split()


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)
