"""Test line deduplication against a Python reference, with keys spanning partitions and batches."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    create_docs_df,
    make_edge_case_rows,
)
from tillhouse.llm import lines


def make_multiline_rows() -> list[tuple]:
    rng = random.Random(1)

    def make_line() -> str:
        key = f"line é{int(rng.paretovariate(0.5))}"
        return rng.choice(
            [key, key, f" {key}\r", key.replace("line", "LINE"), key.upper(), ""]
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 9))) for _ in range(150)
    ]
    return [
        *enumerate(texts),
        (500, "line é1\n" * 300),
        (None, "line é1\nx"),
        *make_edge_case_rows(),
    ]


def reference_line_dedup(
    rows, min_documents, min_key_length, keep_first
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_key = defaultdict(set)
    first_occurrence = {}
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        for position, line in enumerate((text or "").split("\n")):
            docs_by_key[normalize_line(line)].add((doc_id, text))
            first_occurrence.setdefault(normalize_line(line), (doc_id, text, position))

    def should_keep(occurrence: tuple, key: str) -> bool:
        is_frequent = (
            len(key) >= min_key_length and len(docs_by_key[key]) >= min_documents
        )
        return not is_frequent or (keep_first and first_occurrence[key] == occurrence)

    def deduplicate_lines(doc_id, text: str) -> str:
        indexed_lines = enumerate(text.split("\n"))
        return "\n".join(
            line
            for pos, line in indexed_lines
            if should_keep((doc_id, text, pos), normalize_line(line))
        )

    return [
        (doc_id, text and deduplicate_lines(doc_id, text)) for doc_id, text, *_ in rows
    ]


@pytest.mark.parametrize(
    "rules", [(10, 1, False), (3, 8, False), (1, 1, True), (4, 1, True)]
)
def test_deduplicated_text_matches_reference(spark, in_small_pieces, rules):
    rows = make_multiline_rows()
    dedup_kwargs = dict(
        zip(("min_documents", "min_key_length", "keep_first"), rules, strict=True)
    )
    docs = create_docs_df(spark, rows)
    result_df = lines.drop_repeated_lines(docs, **dedup_kwargs)
    assert result_df.dtypes == docs.dtypes
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        reference_line_dedup(rows, *rules)
    )


def test_threshold_counts_distinct_documents(spark):
    rows = [(n, "ten\nown\nnine\nnine\nten".replace("own", str(n))) for n in range(9)]
    bitmaps_df = lines.keep_bitmaps(
        create_docs_df(spark, [*rows, rows[0], (9, "ten"), (10, "untouched")])
    )
    actual = {
        row.document.doc_id: (row.n_dropped, row.keep_runs)
        for row in bitmaps_df.collect()
    }
    assert actual == {**dict.fromkeys(range(9), (2, [(1, 3)])), 9: (1, [])}


def test_empty_input_returns_no_rows(spark):
    assert lines.drop_repeated_lines(create_docs_df(spark, [])).count() == 0
