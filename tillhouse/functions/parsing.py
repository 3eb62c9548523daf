"""Type casting for source values. Unparseable strings become null, with or without ANSI mode.

Casts from strings are guarded by a regex. This rejects extra formats that Spark's casts accept
(such as ``12D`` as a number) and avoids the cost of a JVM exception for each invalid value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
NUMBER_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?\d++)?"

# M/d/yyyy H:mm
_POS_TIMESTAMP_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d\d)\z"
_TIME_TYPES = (TimestampNTZType, TimestampType, DateType)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_invoice_time(value: Column, stored: DataType) -> Column:
    """Parse ``M/d/yyyy H:mm`` as ``timestamp_ntz``; dates and timestamps are cast directly.

    Strings are parsed without a time zone, so times in a daylight saving gap are preserved.
    """
    if isinstance(stored, _TIME_TYPES):
        return value.cast("timestamp_ntz")
    text = value.cast("string")
    iso_text = regexp_replace(text, _POS_TIMESTAMP_PATTERN, "$3-$1-$2 $4")
    return when(text.rlike(_POS_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz"))


def to_quantity(value: Column, stored: DataType) -> Column:
    """Cast to a 32-bit integer, truncating toward zero. Scientific notation strings become null."""
    if isinstance(stored, NumericType):
        return value.try_cast("int")
    text = value.cast("string")
    integer_part = substring_index(text, ".", 1).try_cast("int")
    has_integer_part = is_full_match(text, r"\s*+[+-]?\d++(?:\.\d*+)?\s*+")
    return when(has_integer_part, integer_part).when(
        is_full_match(text, rf"\s*+{DECIMAL_PATTERN}\s*+"), 0
    )


def to_price(value: Column, stored: DataType) -> Column:
    """Cast to a double, accepting decimal or scientific notation, ``NaN`` and ``Infinity``."""
    if isinstance(stored, NumericType):
        return value.cast("double")
    text = value.cast("string")
    is_parseable = is_full_match(
        text, rf"\s*+(?:{NUMBER_PATTERN}|(?i:NaN|[+-]?Infinity))\s*+"
    )
    return when(is_parseable, text.try_cast("double"))


def to_identifier(value: Column, stored: DataType) -> Column:
    """Cast an ID to a string, restoring the integer format of IDs inferred as doubles."""
    if isinstance(stored, FractionalType):
        integer_value = value.try_cast("bigint")
        return when(integer_value == value, integer_value.cast("string")).otherwise(
            value.cast("string")
        )
    return value.cast("string")
