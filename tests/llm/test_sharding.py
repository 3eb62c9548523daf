"""Test that shards are balanced, contiguous, deterministic and stratified by source."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.corpus import to_multiset, create_docs_df, make_edge_case_rows
from tillhouse.llm import sharding

SOURCE_COUNTS = {"hot": 600, "mid": 290, None: 100, "rare": 13}
ROWS = [
    (n, "", "aa", source) for n, source in enumerate(Counter(SOURCE_COUNTS).elements())
]


def collect_shard_assignments(docs_df, n_shards: int, **kwargs) -> list:
    assigned_df = sharding.assign_shards(docs_df, n_shards, **kwargs)
    return assigned_df.select("shard", "slot", "row.doc_id", "row.source").collect()


def assert_balanced_and_contiguous(assignments: list, n_shards: int) -> None:
    slots = defaultdict(list)
    for row in assignments:
        slots[row.shard].append(row.slot)
    sizes = [len(slots[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slot_ids) == list(range(len(slot_ids))) for slot_ids in slots.values()
    )


def test_shards_are_stratified_and_independent_of_input_order(spark, in_small_pieces):
    assignments = collect_shard_assignments(create_docs_df(spark, ROWS), 7)
    assert_balanced_and_contiguous(assignments, 7)
    counts = Counter((row.shard, row.source) for row in assignments)
    for source, total in SOURCE_COUNTS.items():
        assert all(abs(counts[shard, source] - total / 7) < 2 for shard in range(7))
    assert to_multiset(
        collect_shard_assignments(create_docs_df(spark, ROWS[::-1], 5), 7)
    ) == to_multiset(assignments)
    assert to_multiset(
        collect_shard_assignments(create_docs_df(spark, ROWS), 7, seed=1)
    ) != to_multiset(assignments)


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [(n, "", "aa", "hot" if n % 2 else f"site{n}") for n in range(1000)]
    hot_counts = Counter(
        row.shard
        for row in collect_shard_assignments(create_docs_df(spark, rows), 4)
        if row.source == "hot"
    )
    assert all(100 < hot_counts[shard] < 150 for shard in range(4))


def test_edge_case_and_duplicate_rows_are_written_in_slot_order(
    spark, in_small_pieces, tmp_path
):
    docs_df = create_docs_df(spark, [*make_edge_case_rows(), *[(1, "again")] * 30])
    sharding.write_shards(sharding.assign_shards(docs_df, 3), str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("part-*"))
    assert [s for file in files for s in pq.read_table(file)["slot"].to_pylist()] == [
        *range(14)
    ]


def test_fewer_rows_than_shards(spark):
    assert_balanced_and_contiguous(
        collect_shard_assignments(create_docs_df(spark, ROWS[:3]), 40), 40
    )
    assert collect_shard_assignments(create_docs_df(spark, []), 40) == []
