"""Document keys and helpers for joining per-document results back to input rows.

IDs may be null or duplicated, so a document is identified by both its ``doc_id`` and its text. Rows
that match on both are the same document and get the same result. Operators use that composite key
and never see the caller's other columns, so column names cannot collide.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Build the ``document`` join key. It is never null, and null IDs inside it compare equal.

    The type must match stored keys exactly, or joining to them would add a cast and a shuffle.
    """
    return struct("doc_id", xxhash64("text")).cast(DOCUMENT_KEY_TYPE).alias("document")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return ``(document, row)``, nesting all input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it.

    The optimizer otherwise inlines a column into the lambda, which recomputes it per element.
    """
    return transform(array(value), lambda x: func(x))[0]
