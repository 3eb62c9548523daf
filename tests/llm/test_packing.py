"""Test bucket boundaries against brute force and batch contents against the reference tokenizer."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, create_docs_df, make_edge_case_rows, prose
from tillhouse.errors import ConfigError
from tillhouse.llm import packing


def count_padded_tokens(histogram: dict, boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 99), min_size=1),
    st.integers(1, 4),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    choices = combinations(shorter, min(n_buckets - 1, len(shorter)))
    min_tokens = min(
        count_padded_tokens(histogram, [*choice, longest]) for choice in choices
    )
    actual = packing.find_optimal_boundaries(histogram, n_buckets)
    assert (
        len(set(actual)) == len(actual) <= n_buckets
        and count_padded_tokens(histogram, actual) == min_tokens
    )


def test_batches_preserve_all_tokens_within_budget(
    spark, vocabulary, plain_ids, in_small_pieces
):
    rows = [
        *((n, prose(n, n)) for n in range(120)),
        *[(7, "the same")] * 90,
        *make_edge_case_rows(),
    ]
    docs_df = create_docs_df(spark, rows)
    plan_df = packing.plan_batches(
        packing.token_counts(docs_df, vocabulary), 200, 4, token_budget=900
    )
    batches = {
        row.batch_id: row
        for row in packing.fill_batches(plan_df, docs_df, vocabulary).collect()
    }
    assignments = plan_df.collect()
    slots = defaultdict(list)
    sequences = []
    for row in assignments:
        ids = batches[row.batch_id].input_ids[row.slot]
        assert ids[row.n_tokens :] == [0] * (row.padded_length - row.n_tokens)
        sequences.append((row.document.doc_id, row.token_start, *ids[: row.n_tokens]))
        slots[row.batch_id, row.padded_length].append(row.slot)

    encoded = [(row[0], plain_ids(row[1])) for row in rows]
    assert to_multiset(sequences) == to_multiset(
        (doc_id, start, *ids[start : start + 200])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 200)
    )
    assert sorted(batch_id for batch_id, _ in slots) == list(range(len(batches)))
    assert all(
        sorted(slot_ids) == list(range(len(slot_ids))) for slot_ids in slots.values()
    )
    assert all(len(slot_ids) * length <= 900 for (_, length), slot_ids in slots.items())
    partial_batch_lengths = [
        length
        for (_, length), slot_ids in slots.items()
        if len(slot_ids) < 900 // length
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))
    histogram = Counter(row.n_tokens for row in assignments)
    assert sorted({length for _, length in slots}) == packing.find_optimal_boundaries(
        histogram, 4
    )


def test_empty_input_has_no_batches_and_budget_below_max_length_raises(
    spark, vocabulary
):
    counts_df = packing.token_counts(create_docs_df(spark, []), vocabulary)
    assert packing.plan_batches(counts_df).count() == 0
    with pytest.raises(ConfigError):
        packing.plan_batches(counts_df, max_length=100, token_budget=99)
