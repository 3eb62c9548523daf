"""Helpers to select one row per group by aggregating, which pre-aggregates before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType, VariantType


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort by this data type. Maps and variants are not orderable."""
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)


def nulls_last_key(*column_names: str) -> Column:
    """Build a struct sort key that orders by the given columns, ascending with nulls last."""
    return struct(
        *(expr for name in column_names for expr in (isnull(name), col(name)))
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = when(
        value.isNotNull(), struct((-count).alias("rank"), value.alias("value"))
    )
    return F.min(sort_key)["value"]
