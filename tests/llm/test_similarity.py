"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    create_docs_df,
    make_edge_case_rows,
    prose,
    split_words,
    words,
)
from tillhouse.llm import similarity
from tillhouse.llm.pair_filters import Tile


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = split_words(ascii_lower(text or ""))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def jaccard(left: frozenset, right: frozenset) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-duplicate clusters sharing a header, a transitive chain and threshold edge cases."""
    rng, texts = random.Random(2), []
    for cluster in range(12):
        for _ in range(40 if cluster == 0 else rng.randint(1, 5)):
            edited = words(cluster, 120 - 9 * cluster)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(["x", "y", ""])
            texts.append(" ".join([prose(99, 12), *edited]))
    texts += [
        " ".join(words(50, 200)[start : start + 60]) for start in range(0, 140, 5)
    ]
    texts += [prose(60, 14), prose(60, 12), prose(61, 103), prose(61, 83)]
    texts += [
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "spam " * 50,
        "spam " * 9,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, "one two"), *make_edge_case_rows()]


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(row[1]) for row in rows]
    groups = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if jaccard(shingle_sets[left], shingle_sets[right]) >= Fraction(4, 5):
            n_links[left] += 1
            n_links[right] += 1
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return [
        (row[0], len(shingle_sets[n]), min(ids[n], default=None), n_links[n])
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize("large", [False, True])
def test_similarity_groups_match_brute_force(spark, request, monkeypatch, large):
    if large:
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("in_small_pieces")
        monkeypatch.setattr(similarity, "BLOCK_SETS", 4)
    rows = make_near_duplicate_rows()
    groups_df = similarity.find_similarity_groups(create_docs_df(spark, rows))
    actual_df = groups_df.select(
        "document.doc_id", "n_shingles", "leader.doc_id", "n_links"
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_groups(rows))


@pytest.mark.parametrize("block_sets", [2, 256])
def test_group_leaders_match_brute_force(spark, request, monkeypatch, block_sets):
    if block_sets < similarity.BLOCK_SETS:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(similarity, "BLOCK_SETS", block_sets)
    rows = make_near_duplicate_rows()
    actual_df = similarity.find_group_leaders(create_docs_df(spark, rows)).select(
        "document.doc_id", "leader.doc_id"
    )
    assert to_multiset(actual_df) == to_multiset(
        (row[0], row[2]) for row in brute_force_groups(rows)
    )


def test_large_group_avoids_comparing_all_block_pairs(spark, monkeypatch):
    # A unique last word makes all 400 shingle sets distinct, yet all 79,800 pairs meet the threshold.
    rows = [(n, f"{prose(1, 60)} ending{n}") for n in range(400)]
    original_tiles = similarity._tiles
    block_pair_counts = []

    def tiles_spy(members, pairs):
        block_pair_counts.append(pairs.count())
        return original_tiles(members, pairs)

    monkeypatch.setattr(similarity, "BLOCK_SETS", 10)
    monkeypatch.setattr(similarity, "_tiles", tiles_spy)
    leaders_df = similarity.find_group_leaders(create_docs_df(spark, rows)).select(
        "leader.doc_id"
    )
    assert to_multiset(leaders_df) == to_multiset([(0,)] * 400)
    assert sum(block_pair_counts) < 40


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.35)])
def test_each_similar_pair_is_found_exactly_once(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(similarity, "BLOCK_SETS", 6)
    rows = [row for row in make_near_duplicate_rows() if len(row) == 2]
    pairs_df, membership_df = similarity.similar_pairs(
        create_docs_df(spark, rows), width, threshold
    )
    shingle_sets = {
        key: shingles(dict(rows)[doc.doc_id], width)
        for doc, key in membership_df.collect()
    }
    expected = [
        (frozenset(pair), float(jaccard(*pair)))
        for pair in combinations(shingle_sets.values(), 2)
        if jaccard(*pair) >= Fraction(str(threshold))
    ]
    actual = [
        (frozenset([shingle_sets[left], shingle_sets[right]]), score)
        for left, right, score in pairs_df.collect()
    ]
    assert len(expected) > 100 and to_multiset(actual) == to_multiset(expected)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 14), min_size=1), min_size=2, max_size=9),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
    st.integers(0, 2),
)
def test_tile_filters_have_no_false_negatives(sets, threshold, split):
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    tile = Tile(
        np.concatenate([sorted(shingle_set) for shingle_set in sets]), sizes, sizes
    )
    assert sorted(zip(*tile.similar_pairs(threshold, split), strict=True)) == [
        (x, y, len(sets[x] & sets[y]))
        for x, y in combinations(range(len(sets)), 2)
        if jaccard(sets[x], sets[y]) >= threshold and (not split or x < split <= y)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(1, 60)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, ""),
        (8, ""),
    ]
    docs_df = create_docs_df(spark, rows)
    deduped_df = similarity.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 7, 8]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_similar_pairs(spark, rows):
    groups_df = similarity.find_similarity_groups(create_docs_df(spark, rows))
    assert to_multiset(groups_df.select("leader.doc_id", "n_shingles")) == to_multiset(
        (row[0], 0) for row in rows
    )


def test_drop_near_duplicates_shuffles_text_once(spark, sample_dir, capsys):
    similarity.drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)
