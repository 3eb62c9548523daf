"""Document-level text statistics, computed as column expressions without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.documents import evaluate_once

REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"[\p{Lu}\p{Lt}]"
_LOWERCASE_OR_SPACE_PATTERN = r"[\p{Ll}\s\p{Lo}\p{Lm}\p{M}]+"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Words are split on ASCII whitespace.

    ``n_words``, ``word_chars``
        The number of words and their total length in code points.
    ``n_symbols``, ``n_capitals``, ``n_non_letters``
        The number of those code points that are in ``#*$%&|<>``, uppercase, or not letters.
    ``n_lines``, ``n_dup_lines``
        The number of non-blank lines, and how many of them duplicate an earlier line.
    ``n_repeat_words``
        The number of words covered by a repeated eight-word window, including its first occurrence.
    """
    text = coalesce(text, lit(""))
    parts = struct(
        array_remove(split(text, r"\s"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, _LOWERCASE_OR_SPACE_PATTERN, "").alias("unusual"),
    )
    return evaluate_once(
        parts,
        lambda fields: _compute_counts(
            fields["words"], fields["lines"], fields["unusual"]
        ),
    )


def _compute_counts(
    words: Column, lines: Column, upper_and_non_letters: Column
) -> Column:
    n_non_letters = length(
        regexp_replace(upper_and_non_letters, _UPPERCASE_PATTERN, "")
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(upper_and_non_letters, lit(_SYMBOL_PATTERN)),
        "n_capitals": length(upper_and_non_letters) - n_non_letters,
        "n_non_letters": n_non_letters,
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are compared by 64-bit hash and are sorted only if there are duplicates.
    """
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    window_hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def count_from_hashes(hashes: Column) -> Column:
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            evaluate_once(_find_duplicate_positions(hashes), _count_covered_words),
        ).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW, evaluate_once(window_hashes, count_from_hashes)
    ).otherwise(0)


def _find_duplicate_positions(hashes: Column) -> Column:
    """Return the positions of hashes that occur more than once, in ascending order."""

    def select_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            previous = get(sorted_windows, i - 1)
            following = get(sorted_windows, i + 1)
            return (window["hash"] == previous["hash"]) | (
                window["hash"] == following["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    windows = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    return evaluate_once(sort_array(windows), select_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)
