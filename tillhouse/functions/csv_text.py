"""Parsing for the source CSV dialect: comma-delimited, doubled quotes, one record per line."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_csv, left, length, lit, when

from tillhouse.functions.parsing import is_full_match
from tillhouse.schema import LINE_COLUMNS, TEXT_SCHEMA

# Override Spark's default escape character because product names contain literal backslashes.
CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "mode": "PERMISSIVE"}

LINE_CLASSES = ("blank", "bad_quote", "short", "long", "good")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_OPEN_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?>{_OPEN_QUOTED_PATTERN}"|[^",][^,]*+|)'


def strip_line_ending(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    return is_full_match(line, r"\s*+")


def has_unclosed_quote(line: Column) -> Column:
    return is_full_match(line, rf"(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_PATTERN}")


def normalize_csv_line(line: Column) -> Column:
    """Normalize a line so that Spark's CSV parser reads it according to the source dialect.

    The parser reads an unclosed quoted field to the end of the line, but appends an extra quote
    if the line ends in one. Closing the field first avoids this.
    """
    record = strip_line_ending(line)
    ends_in_quote = line.endswith('"') | line.endswith('"\r')
    needs_closing_quote = ends_in_quote & has_unclosed_quote(record)
    return when(needs_closing_quote, concat(record, lit('"'))).otherwise(record)


def split_fields(line: Column, schema: str = TEXT_SCHEMA) -> Column:
    """Parse a line into string fields. Missing or empty fields are null; extras are dropped."""
    return from_csv(normalize_csv_line(line), schema, CSV_OPTIONS)


def line_class(line: Column, num_fields: int = len(LINE_COLUMNS)) -> Column:
    """Classify a data line as one of ``LINE_CLASSES``. Valid lines need only one regex match."""
    num_delimiters = num_fields - 1

    def has_delimiter_count(quantifier: str) -> Column:
        return is_full_match(
            line, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{quantifier}}}+"
        )

    return (
        when(has_delimiter_count(f"{num_delimiters}"), "good")
        .when(is_blank(line), "blank")
        .when(has_delimiter_count(f"0,{num_delimiters}"), "short")
        .when(has_delimiter_count(f"{num_delimiters},"), "long")
        .otherwise("bad_quote")
    )
