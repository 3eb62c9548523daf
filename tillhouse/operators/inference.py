"""Schema inference over all values of an input batch, in a single aggregation.

Spark's ``inferSchema`` parses ``1,200`` and the stock code ``20012D`` as numbers, and converts
timestamps to the session time zone. The patterns here accept only values that cast safely.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, col, when

from tillhouse.functions.parsing import NUMBER_PATTERN, is_full_match
from tillhouse.schema import exactly

# One bit per candidate type, narrowest first. A column that matches none remains a string.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp_ntz": 8}


def infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits each column's non-null values, or string if all null."""
    if not columns:
        return {}
    type_masks = [_compatible_type_mask(col(exactly(name))) for name in columns]
    common_masks = raw_df.agg(*map(bit_and, type_masks)).first()
    return {
        name: next(
            (dtype for dtype, bit in _TYPE_BITS.items() if bit & (mask or 0)), "string"
        )
        for name, mask in zip(columns, common_masks, strict=True)
    }


def apply_types(raw_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    casts = {name: col(exactly(name)).cast(dtype) for name, dtype in types.items()}
    return raw_df.withColumns(casts)


def _compatible_type_mask(text: Column) -> Column:
    def to_mask(*dtypes: str) -> int:
        return sum(_TYPE_BITS[dtype] for dtype in dtypes)

    integer = text.try_cast("bigint")
    integer_mask = (
        when(integer.between(-(2**31), 2**31 - 1), to_mask("int", "bigint", "double"))
        .when(integer.isNotNull(), to_mask("bigint", "double"))
        .otherwise(to_mask("double"))
    )
    ts_mask = when(text.try_cast("timestamp_ntz").isNull(), 0).otherwise(
        to_mask("timestamp_ntz")
    )
    return (
        when(is_full_match(text, r"[+-]?\d++"), integer_mask)
        .when(is_full_match(text, NUMBER_PATTERN), to_mask("double"))
        .when(is_full_match(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"), ts_mask)
        .when(text.isNotNull(), 0)
    )
