"""Expectation types that a suite can declare. Each is an aggregate that counts violations.

Row-level expectations count failing rows. Uniqueness expectations count duplicates beyond the
first occurrence. Aggregate expectations count 1 if the statistic is out of bounds.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from hashlib import sha256
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

Arguments = Mapping[str, Any]

NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"

BOUNDS = ("min_value", "strict_min", "max_value", "strict_max")


@dataclass(frozen=True)
class Expectation:
    """An expectation type. ``violations`` takes the declared arguments, then the columns.

    ``columns`` lists the arguments that name one or more columns. If ``of_schema`` is set, each
    column's data type is passed instead, or ``None`` if the column is missing. Row-level
    expectations define ``breaks``, a predicate with the same signature that flags failing rows.
    ``distinct``, if set, builds a key from the columns; its distinct count is passed before them.
    """

    violations: Callable[..., Column]
    columns: tuple[str, ...] = ("column",)
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    numeric: bool = False
    of_schema: bool = False
    breaks: Callable[..., Column] | None = None
    distinct: Callable[..., Column] | None = None


def _row_expectation(
    is_violation: Callable[..., Column],
    *optional: str,
    judges_null: bool = False,
    **kwargs,
) -> Expectation:
    """Build a row-level expectation. With ``mostly``, only failures over the tolerance count."""

    def count_violations(arguments: Arguments, *values: Column) -> Column:
        failed_count = count_if(is_violation(arguments, *values))
        if arguments.get("mostly") is None:
            return failed_count
        all_non_null = reduce(operator.and_, map(isnotnull, values))
        evaluated_count = count("*") if judges_null else count_if(all_non_null)
        allowed_failures = floor(
            evaluated_count * lit(1 - Decimal(str(arguments["mostly"])))
        )
        meets_threshold = (
            try_divide(evaluated_count - failed_count, evaluated_count)
            >= arguments["mostly"]
        )
        return when(meets_threshold, 0).otherwise(
            greatest(failed_count - allowed_failures, lit(0))
        )

    return Expectation(
        count_violations, optional=(*optional, "mostly"), breaks=is_violation, **kwargs
    )


def _aggregate_expectation(statistic: Callable[..., Column], **kwargs) -> Expectation:
    def count_violations(bounds: Arguments, *values: Column) -> Column:
        return when(_is_out_of_bounds(bounds, statistic(*values)), 1).otherwise(0)

    return Expectation(count_violations, optional=BOUNDS, **kwargs)


def _is_out_of_bounds(bounds: Arguments, value: Column) -> Column:
    """Flag out-of-range values. Null is never a violation; NaN is greater than any number."""
    conditions = []
    if (min_value := bounds.get("min_value")) is not None:
        conditions.append(
            value <= min_value if bounds.get("strict_min") else value < min_value
        )
    if (max_value := bounds.get("max_value")) is not None:
        conditions.append(
            value >= max_value if bounds.get("strict_max") else value > max_value
        )
    return reduce(operator.or_, conditions)


def _has_invalid_length(bounds: Arguments, value: Column) -> Column:
    return _is_out_of_bounds(bounds, length(value))


def _is_null(_: Arguments, value: Column) -> Column:
    return value.isNull()


def membership_column(arguments: Arguments) -> str:
    """Return the name of the marker column that is non-null for values in ``value_table``."""
    lookup_id = f"{arguments['column']} in {arguments['value_table']}"
    return f"listed_{sha256(lookup_id.encode()).hexdigest()}"


def _in_set(arguments: Arguments, value: Column) -> Column:
    if arguments.get("value_table"):
        return when(value.isNotNull(), isnotnull(membership_column(arguments)))
    members = [member for member in arguments["value_set"] if member is not None]
    return when(value.isNotNull(), value.isin(members))


def _matches_regex(arguments: Arguments, value: Column) -> Column:
    return value.rlike(arguments["regex"])


def _not_greater(arguments: Arguments, first: Column, second: Column) -> Column:
    return first < second if arguments.get("or_equal") else first <= second


def _negate(predicate: Callable[..., Column]) -> Callable[..., Column]:
    return lambda arguments, value: ~predicate(arguments, value)


def _key(*values: Column) -> Column:
    """Build a composite key in which nulls compare equal, or null if every column is null."""
    return when(reduce(operator.or_, map(isnotnull, values)), struct(*values))


def _count_duplicates(_: Arguments, keys: Column, *values: Column) -> Column:
    return count(_key(*values)) - keys


def _is_column_missing(_: Arguments, stored: DataType | None) -> Column:
    return lit(int(stored is None))


def _has_type_mismatch(arguments: Arguments, stored: DataType | None) -> Column:
    """Return 1 on a mismatch. Accepts Spark class names (``LongType``) or SQL types (``bigint``)."""
    type_names = (
        set() if stored is None else {type(stored).__name__, stored.simpleString()}
    )
    return lit(
        int(type_names.isdisjoint(arguments.get("type_list") or [arguments["type_"]]))
    )


EXPECTATIONS = {
    "expect_column_to_exist": Expectation(_is_column_missing, of_schema=True),
    "expect_column_values_to_be_of_type": Expectation(
        _has_type_mismatch, required=("type_",), of_schema=True
    ),
    "expect_column_values_to_be_in_type_list": Expectation(
        _has_type_mismatch, required=("type_list",), of_schema=True
    ),
    NOT_NULL: _row_expectation(_is_null, judges_null=True),
    BETWEEN: _row_expectation(_is_out_of_bounds, *BOUNDS, numeric=True),
    "expect_column_values_to_be_null": _row_expectation(
        _negate(_is_null), judges_null=True
    ),
    IN_SET: _row_expectation(_negate(_in_set), "value_table", required=("value_set",)),
    "expect_column_values_to_not_be_in_set": _row_expectation(
        _in_set, "value_table", required=("value_set",)
    ),
    "expect_column_values_to_match_regex": _row_expectation(
        _negate(_matches_regex), required=("regex",)
    ),
    "expect_column_values_to_not_match_regex": _row_expectation(
        _matches_regex, required=("regex",)
    ),
    "expect_column_value_lengths_to_be_between": _row_expectation(
        _has_invalid_length, *BOUNDS
    ),
    "expect_column_pair_values_A_to_be_greater_than_B": _row_expectation(
        _not_greater, "or_equal", columns=("column_A", "column_B")
    ),
    "expect_column_values_to_be_unique": Expectation(_count_duplicates, distinct=_key),
    "expect_compound_columns_to_be_unique": Expectation(
        _count_duplicates, columns=("column_list",), distinct=_key
    ),
    "expect_table_row_count_to_be_between": _aggregate_expectation(
        lambda: count("*"), columns=()
    ),
    "expect_column_unique_value_count_to_be_between": _aggregate_expectation(
        lambda keys, _: keys, distinct=_key
    ),
    "expect_column_min_to_be_between": _aggregate_expectation(F.min, numeric=True),
    "expect_column_max_to_be_between": _aggregate_expectation(F.max, numeric=True),
    "expect_column_mean_to_be_between": _aggregate_expectation(avg, numeric=True),
    "expect_column_sum_to_be_between": _aggregate_expectation(F.sum, numeric=True),
}
