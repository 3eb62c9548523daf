"""Normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)


def upper_trim(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to uppercase."""
    return upper(trim(text))


def normalize_text(text: Column | str) -> Column:
    """Trim, convert to uppercase and collapse consecutive spaces."""
    return regexp_replace(upper_trim(text), " {2,}", " ")


def words(text: Column | str) -> Column:
    """Tokenize text into an array of distinct uppercase words."""
    return array_distinct(regexp_extract_all(upper(text), lit(r"[\p{L}\p{M}']++"), 0))
