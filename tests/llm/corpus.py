"""Helpers for building small synthetic test documents, including deliberate edge cases."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka len mi sta ber do nim pra til ge".split(),
    "zz": "ox zuw qu yol vo shu wyx oz fu jor".split(),
}

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = "row document words position seed tokens shard slot number distance verdict nth".split()


def words(seed: int, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def prose(seed: int, count: int = 40, lang: str = "aa") -> str:
    return " ".join(words(seed, count, lang))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (9000, None, "aa", "web"),
        (9001, "", "aa", "web"),
        (9002, " \t\r\n\x0b\x0c\n", None, None),
        (9003, "12 34 ?!", "aa", None),
        (None, prose(9004), "aa", "web"),
        (None, prose(9005), None, "web"),
        (None, None, None, None),
        (9006, prose(9006), "aa", "web"),
        (9006, prose(9006), "aa", "web"),
        (9006, prose(9007), "aa", "web"),
        (-9008, "Ünï\u00a0côdé İß 日本語 \U0001f600 a\x00b\r\n", "aa", "web"),
        (
            2**62,
            "\n".join(prose(9100 + line_no, 300) for line_no in range(100)),
            "aa",
            "web",
        ),
    ]


def create_docs_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns. Rows may omit both language and source."""
    padded_rows = [(*row, "aa", "web")[:4] if len(row) == 2 else row for row in rows]
    docs = create_local_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
