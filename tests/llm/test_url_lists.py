"""Test point-in-time blocklist and allowlist matching. All URLs and list entries are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import lit

from tests.llm.corpus import to_multiset
from tillhouse.llm import url_lists
from tillhouse.sources.tables import create_local_dataframe

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"


def day(offset: int | None) -> datetime | None:
    return (
        None if offset is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(offset)
    )


def create_url_tables(spark, captures: list[tuple], entries: list[tuple]) -> tuple:
    capture_rows = [
        (n, url, day(offset)) for n, (url, offset, *_) in enumerate(captures)
    ]
    entry_rows = [(*entry[:3], day(entry[3]), day(entry[4])) for entry in entries]
    extra_columns = dict.fromkeys(("verdict", "pattern", "row", "capture"), lit("own"))
    return (
        create_local_dataframe(
            spark, capture_rows, "n int, url string, fetched_at timestamp"
        ).withColumns(extra_columns),
        create_local_dataframe(spark, entry_rows, ENTRY_SCHEMA),
    )


def collect_verdicts(spark, captures: list[tuple], entries: list[tuple]) -> list[str]:
    classified_df = url_lists.classify_captures(
        *create_url_tables(spark, captures, entries)
    )
    return [
        verdict
        for _, verdict in sorted(classified_df.select("row.n", "verdict").collect())
    ]


def test_captures_match_expected_verdicts(spark):
    entries = [
        ("a", "Bad.test", "block", 10, None),
        ("a", "bad.test", "remove", 20, None),
        ("a", "bad.test", "block", 30, 40),
        ("b", "ok.bad.test", "allow", 0, None),
        (None, "site.test/private/", "block", 0, None),
        ("a", "*.tie.test", "allow", 0, None),
        ("a", "tie.test", "BLOCK", 0, None),
        ("b", "tie.test", "allow", 0, None),
        ("a", "2.1", "block", 0, None),
        ("a", "[::1]", "block", 0, None),
        ("a", "site.test", "block", None, None),
        ("a", "site.test", "frown", 0, None),
        ("a", None, None, 0, None),
    ]
    captures = [
        ("http://bad.test/", 9, "unlisted"),
        ("http://bad.test/", 10, "blocked"),
        ("http://bad.test/", 10, "blocked"),
        ("HTTPS://name@WWW.BAD.TEST.:8080?q", 19, "blocked"),
        ("http://bad.test/", 20, "unlisted"),
        ("bad.test/" + "deep/" * 20_000, 39, "blocked"),
        ("http://bad.test/", 40, "unlisted"),
        ("http://notbad.test/bad.test", 15, "unlisted"),
        ("http://bad.test@fine.test/", 15, "unlisted"),
        ("http://x.ok.bad.test/", 15, "allowed"),
        ("http://site.test/private#top", 1, "blocked"),
        ("http://site.test/private/a/b", 1, "blocked"),
        ("http://site.test/privateer", 1, "unlisted"),
        ("http://tie.test", 1, "blocked"),
        ("http://192.0.2.1/", 1, "unlisted"),
        ("http://[::1]:80/", 1, "blocked"),
        ("http://bad.test/", None, "undated"),
        *((url, 15, "invalid_url") for url in (None, "", "http:///path", "two words")),
    ]
    assert collect_verdicts(spark, captures, entries) == [
        capture[2] for capture in captures
    ]


def test_hot_key_with_long_history_matches_sequential_replay(spark, as_if_large):
    rng = random.Random(4)
    entries = [
        (
            "a",
            "hot.test",
            rng.choice(url_lists.ACTIONS),
            offset,
            rng.choice([None, offset + 2]),
        )
        for offset in sorted(rng.sample(range(400), 70))
    ]

    def get_expected_verdict(offset: int) -> str:
        _, _, action, _, expiry = [
            (None,) * 5,
            *(entry for entry in entries if entry[3] <= offset),
        ][-1]
        active_action = action if expiry is None or offset < expiry else None
        return {"block": "blocked", "allow": "allowed"}.get(active_action, "unlisted")

    captures = [(f"http://hot.test/{offset}", offset) for offset in range(400)]
    assert collect_verdicts(spark, captures, entries) == [
        get_expected_verdict(offset) for offset in range(400)
    ]


def test_empty_tables(spark):
    captures_df, empty_entries_df = create_url_tables(
        spark, [("http://a.test/", 1)], []
    )
    assert to_multiset(
        url_lists.drop_blocked(captures_df, empty_entries_df)
    ) == to_multiset(captures_df)
    assert collect_verdicts(spark, [], [("a", "a.test", "block", 0, None)]) == []
