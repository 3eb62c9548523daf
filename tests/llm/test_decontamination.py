"""Tests for spaced-seed search, checked against a brute-force sliding window comparison."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    make_edge_case_rows,
    prose,
    words,
)
from tillhouse.errors import ConfigError
from tillhouse.llm import decontamination
from tillhouse.sources.tables import create_local_dataframe


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def get_contaminated_ids(spark, rows, items) -> set:
    flagged_df = decontamination.flag_contaminated(
        create_docs_df(spark, rows), benchmark(spark, items)
    )
    results = flagged_df.select("row.doc_id", "contaminated").collect()
    assert len(results) == len(rows)
    return {doc_id for doc_id, contaminated in results if contaminated}


def brute_force_overlaps(rows, items) -> list[tuple]:
    overlaps = []
    for doc_id, text in rows:
        for item_id, item_text in items:
            doc_words, item_words = (
                re.findall(r"\w+", content) for content in (text, item_text)
            )
            windows = [
                (doc_start, distance)
                for doc_start in range(len(doc_words) - 12)
                for item_start in range(len(item_words) - 12)
                if (
                    distance := sum(
                        doc_words[doc_start + n] != item_words[item_start + n]
                        for n in range(13)
                    )
                )
                <= 2
            ]
            if windows:
                starts, distances = zip(*windows, strict=True)
                overlaps.append(
                    (doc_id, item_id, min(starts), max(starts) + 13, min(distances))
                )
    return overlaps


@pytest.mark.parametrize("large", [False, True])
def test_overlaps_match_brute_force(spark, request, monkeypatch, large):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "FILTER_CELLS", 2)
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["tic", "toc"], k=rng.randint(13, 30))) for _ in range(46)
    ]
    rows = list(enumerate(texts[:40]))
    items = list(enumerate(texts[40:]))
    overlaps_df = decontamination.find_overlaps(
        create_docs_df(spark, rows), benchmark(spark, items * 2)
    )
    expected = brute_force_overlaps(rows, items)
    assert 20 < len(expected) < 200
    assert to_multiset(
        overlaps_df.select("document.doc_id", *overlaps_df.columns[1:])
    ) == to_multiset(expected)


def test_matches_with_two_substitutions_but_not_three(spark):
    item_words = words(1, 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            n,
            " ".join(
                "other" if pos in edit_positions else word
                for pos, word in enumerate(item_words)
            ),
        )
        for n, edit_positions in enumerate(edits)
    ]
    assert get_contaminated_ids(spark, rows, [(1, " ".join(item_words))]) == set(
        range(78)
    )


def test_detects_overlap_regardless_of_case_punctuation_and_text_length(spark):
    obfuscated_text = prose(1, 20).upper().replace(" ", "!!\n| ")
    rows = [
        (1, f"{prose(2, 30_000)} {obfuscated_text}"),
        (None, obfuscated_text),
        *make_edge_case_rows(),
    ]
    assert get_contaminated_ids(
        spark, rows, [(None, prose(1, 20)), (2, None), (3, "")]
    ) == {1, None}


def test_short_items_require_full_match_and_minimum_length(spark):
    rows = [
        (1, f"a {prose(1, 8)} b"),
        (2, f"a {prose(1, 7)}"),
        (3, f"a {prose(2, 6)} b"),
    ]
    assert get_contaminated_ids(spark, rows, [(1, prose(1, 8)), (2, prose(2, 6))]) == {
        1
    }


def test_empty_tables(spark):
    docs = create_docs_df(spark, make_edge_case_rows())
    assert to_multiset(
        decontamination.drop_contaminated(docs, benchmark(spark, []))
    ) == to_multiset(docs)
    assert get_contaminated_ids(spark, [], [(1, prose(1))]) == set()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ConfigError):
        decontamination.SpacedSeeds(masks=("111111",))
