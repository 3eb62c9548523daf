"""Detect benchmark contamination in training text, tolerating word substitutions.

A spaced seed hashes the words at the 1s of a fixed mask and ignores those at its 0s. The default
masks are lossless: for any two substitutions in 13 words, some mask placement avoids both. Document
seeds are joined to benchmark seeds, and each match is verified by comparing the surrounding words.

The search scans the documents once and shuffles no text. A bounded-size Bloom filter prefilters the
seeds, so only likely matches reach the join, regardless of benchmark size.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.errors import ConfigError
from tillhouse.llm.documents import document_key, key_by_document
from tillhouse.operators.joins import Lookup, materialize_if_reused

# Maximum number of 64-bit cells in the Bloom filter, which bounds its broadcast size.
FILTER_CELLS = 2**21


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration for matching ``window`` words with at most ``substitutions`` replaced."""

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if self.tolerance(self.window) < self.substitutions:
            raise ConfigError(f"the masks of {self} would miss some overlaps")

    def tolerance(self, length: int) -> int:
        """Return the substitutions always tolerated in ``length`` words, or -1 if no mask fits."""
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for replaced in combinations(range(length), count):
                if not any(placement.isdisjoint(replaced) for placement in placements):
                    return count - 1
        return self.substitutions


DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``(document, item_id, first_word, end_word, substitutions)`` per document-item match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters
    and digits, compared by 64-bit hash. The zero-based, end-exclusive word range spans all overlaps
    with the item; ``substitutions`` is the minimum across those overlaps.

    An item shorter than the window must match in full, within the masks' substitution tolerance at
    that length. Items shorter than every mask are too short to indicate contamination and never
    match, nor do null or empty texts. Duplicate rows and items count once.
    """
    item_seeds = _explode_seeds(benchmark.select("item_id", _word_hashes()), seeds)
    index = Lookup(
        item_seeds.select(
            "seed",
            "item_id",
            least(F.size("words"), lit(seeds.window)).alias("length"),
            *_context_columns("item", seeds.window),
        ).distinct(),
        "seed",
    )
    candidates = _apply_bloom_filter(
        _explode_seeds(docs.select(document_key(), _word_hashes()), seeds), index
    )
    probes = candidates.select(
        "seed", "document", "position", *_context_columns("doc", seeds.window)
    )
    start = col("position") - col("shift")
    return (
        _verify_candidate_windows(
            index.join(materialize_if_reused(probes, index)), seeds
        )
        .groupBy("document", "item_id")
        .agg(
            F.min(start).alias("first_word"),
            F.max(start + col("length")).alias("end_word"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``(row, contaminated, n_items, closest)`` for every row of ``docs``.

    ``closest`` is the overlap with the fewest substitutions, with ties broken by lowest item_id, or
    null if there is no overlap. An empty benchmark flags no rows.
    """
    closest = F.min(struct("substitutions", "item_id", "first_word", "end_word"))
    overlap_summary = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("document")
        .agg(F.count("*").alias("n_items"), closest.alias("closest"))
    )
    return (
        Lookup(overlap_summary, "document")
        .join(key_by_document(docs), "left")
        .select(
            "row",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "closest",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Drop rows that overlap a benchmark item and return the rest unchanged."""
    return (
        flag_contaminated(docs, benchmark, seeds)
        .filter(~col("contaminated"))
        .select("row.*")
    )


def _word_hashes() -> Column:
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Emit a row per word position and mask; ``seed`` is null if the mask runs past the end."""
    words = col("words")
    position = col("position")
    hashes = [
        when(
            position + len(mask) <= F.size(words),
            xxhash64(
                lit(mask_id),
                *(get(words, position + offset) for offset in _mask_offsets(mask)),
            ),
        )
        for mask_id, mask in enumerate(seeds.masks)
    ]
    # Use an outer explode: an inner one would add a filter that recomputes the words array.
    positions = texts.select("*", posexplode_outer(words).alias("position", "word"))
    return positions.withColumn("seed", explode(array(*hashes)))


def _apply_bloom_filter(doc_seeds: DataFrame, index: Lookup) -> DataFrame:
    """Keep seeds that may be in the index. Each seed maps to three bits in one filter cell."""
    cell = col("seed").bitwiseAND(FILTER_CELLS - 1)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in (32, 40, 48)
        )
    )
    bloom_filter = index.table.groupBy(cell.alias("cell")).agg(
        bit_or(bitmask).alias("set_bits")
    )
    all_bits_set = col("set_bits").bitwiseAND(bitmask) == bitmask
    return doc_seeds.join(
        broadcast(bloom_filter), (cell == col("cell")) & all_bits_set, "left_semi"
    )


def _context_columns(side: str, window: int) -> list[Column]:
    """Return the slice covering all windows that contain ``position``, and its offset within it."""
    offset = least(col("position"), lit(window - 1))
    words = F.slice("words", col("position") - offset + 1, offset + window)
    return [words.alias(f"{side}_words"), offset.alias(f"{side}_place")]


def _verify_candidate_windows(candidates: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep windows within the substitution limit, each starting ``shift`` words before a match."""
    shift, length = col("shift"), col("length")

    def get_word(side: str, offset: int) -> Column:
        return get(f"{side}_words", col(f"{side}_place") - shift + offset)

    def is_in_bounds(side: str) -> Column:
        return col(f"{side}_place") - shift + length <= F.size(f"{side}_words")

    max_shift = length - min(map(len, seeds.masks))
    shifts = sequence(lit(0), least("doc_place", "item_place", max_shift))
    mismatches = (
        (
            (length > offset)
            & ~get_word("doc", offset).eqNullSafe(get_word("item", offset))
        ).cast("int")
        for offset in range(seeds.window)
    )
    max_substitutions = lit(
        [seeds.tolerance(size) for size in range(seeds.window + 1)]
    )[length]
    return (
        candidates.withColumn("shift", explode(shifts))
        .withColumn("substitutions", reduce(operator.add, mismatches))
        .filter(
            is_in_bounds("doc")
            & is_in_bounds("item")
            & (col("substitutions") <= max_substitutions)
        )
    )
