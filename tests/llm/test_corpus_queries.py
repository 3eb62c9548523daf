"""Test corpus queries on sample data against SQL or library references, and test the pipeline."""

import zlib

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import to_multiset, create_docs_df, make_edge_case_rows, prose
from tillhouse.llm import queries
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sql_files import load_sql
from tillhouse.sources.tables import read_table, create_local_dataframe


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> list:
    return sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("name", ["line_dedup", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(load_sql("llm", name))
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_stored_token_ids_match_reference_tokenizer(
    spark, sample_dir, texts, plain_ids
):
    expected, offset = [], 0
    for doc_id, text in texts:
        token_ids = plain_ids(text)
        checksum = zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )
        expected.append((doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    assert to_multiset(
        queries.stored_token_ids(spark, sample_dir).drop("stored_bytes")
    ) == to_multiset(expected)


def test_shards_cover_every_document(spark, sample_dir, texts):
    assignments = queries.mixture_shards(spark, sample_dir).collect()
    assert {row.shard for row in assignments} == set(range(40))
    assert to_multiset(row[:3] for row in assignments) == to_multiset(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )


def test_flags_documents_containing_benchmark_items(spark, sample_dir, texts):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    results = queries.benchmark_contamination(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in results if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(texts)
    )


def write_benchmark(spark, data_dir, *items: str) -> None:
    items_df = create_local_dataframe(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    write_benchmark(spark, tmp_path, prose(5, 20))
    rows = [(n, f"{prose(n, 80)}\nAll rights reserved") for n in range(12)]
    rows += [
        (20, f"{prose(3, 80)} again"),
        (21, prose(1, 80, "zz"), "zz", None),
        *make_edge_case_rows(),
    ]
    docs = create_docs_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path)), name))

    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    ids = [
        {row.doc_id for row in output.select("doc_id").collect()} for output in outputs
    ]
    assert ids[0] - ids[1] >= {9000, 9001, 9002, 9003} and ids[1] >= {
        *range(12),
        20,
        21,
        9006,
    }
    assert [ids[n] - ids[n + 1] for n in range(1, 5)] == [set(), {20}, {5}, set()]
    cleaned_doc = outputs[4].filter("doc_id = 0").first()
    assert (cleaned_doc.text, cleaned_doc.n_chars) == (prose(0, 80), len(prose(0, 80)))
    planned_token_count = sum(row.n_tokens for row in outputs[5].collect())
    assert planned_token_count == sum(
        len(plain_ids(row.text)) for row in outputs[4].collect()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    create_docs_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
