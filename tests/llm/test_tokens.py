"""Test piecewise encoding against the reference tokenizer, and token store round trips."""

import os
import shutil
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset, create_docs_df, make_edge_case_rows, prose
from tillhouse.llm import token_store, tokens

FRAGMENTS = [
    *"abZ1.,'!é日\U0001f600 \n\t\r\x00\x1f\x85\xa0\u1680\u2003\u2028\u3000",
    *("  ", "'s", "'ll", " the", "...", "<|endoftext|>"),
]


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_piecewise_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert vocabulary.encode(sliced).to_pylist() == [plain_ids(text) for text in texts]


def test_full_cache_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 600)
    for text in (prose(seed % 4) for seed in range(9)):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_other_tokenizers_encode_special_tokens_as_text(spark, file_name):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    tokenizer.encode_special_tokens = True
    text = "Two  words.<|endoftext|> More"
    vocabulary = tokens.load_vocabulary(spark, file_name, 7, specials_as_text=True)
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
    assert vocabulary.encode(pa.array([text])).to_pylist() == [expected]


def test_store_round_trips_all_rows_in_doc_id_order(
    spark, vocabulary, plain_ids, in_small_pieces, tmp_path
):
    rows = [*((2 * n, prose(n, n % 50)) for n in range(300)), *make_edge_case_rows()]
    token_store.write_store(
        create_docs_df(spark, rows), str(tmp_path), vocabulary, shard_bytes=2000
    )
    stored_rows = (
        token_store.read_store(spark, str(tmp_path)).orderBy("start").collect()
    )

    assert len(list((tmp_path / "shards").glob("part-*"))) > 10
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ) == to_multiset((row[0], *plain_ids(row[1])) for row in rows)
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    assert token_store.fetch_ids(spark, str(tmp_path), 246) == plain_ids(rows[123][1])
    assert token_store.fetch_ids(spark, str(tmp_path), 247) is None


def test_dictionary_improves_compression_of_short_documents(
    spark, vocabulary, plain_ids, tmp_path
):
    rows = [(n, f"{prose(n % 5, 30)} {n}") for n in range(400)]
    token_store.write_store(create_docs_df(spark, rows), str(tmp_path), vocabulary)
    stored_bytes = sum(
        row.stored_bytes
        for row in token_store.read_store(spark, str(tmp_path)).collect()
    )
    baseline_bytes = sum(
        len(zstandard.compress(np.array(plain_ids(text), "<u2"))) for _, text in rows
    )
    assert stored_bytes < baseline_bytes / 2


def test_rejects_shards_with_mismatched_dictionary(spark, vocabulary, tmp_path):
    for name in ("one", "other"):
        token_store.write_store(
            create_docs_df(spark, [(1, name)]), str(tmp_path / name), vocabulary
        )
    for name, subdir in (
        ("one", "shards"),
        ("one", "catalogue"),
        ("other", "dictionary"),
    ):
        shutil.copytree(tmp_path / name / subdir, tmp_path / "mixed" / subdir)
    with pytest.raises(token_store.CorruptStoreError):
        token_store.fetch_ids(spark, str(tmp_path / "mixed"), 1)


def test_empty_input_writes_empty_store(spark, vocabulary, tmp_path):
    token_store.write_store(create_docs_df(spark, []), str(tmp_path), vocabulary)
    assert token_store.read_store(spark, str(tmp_path)).count() == 0
