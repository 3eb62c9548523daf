"""Bronze-to-silver cleaning: type casting, validation and deduplication."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructType

from tillhouse.config import COMPARISONS, CleaningRules, Constraint
from tillhouse.errors import ConfigError
from tillhouse.functions.money import line_value
from tillhouse.functions.ordering import is_orderable, nulls_last_key
from tillhouse.functions.parsing import (
    to_identifier,
    to_invoice_time,
    to_price,
    to_quantity,
)
from tillhouse.schema import exactly

STAGES = (
    "read_bronze",
    "after_standardize",
    "after_drop_nulls",
    "after_numeric_rules",
    "after_dedup",
)

_COLUMN_CONVERTERS = {
    "invoice_no": to_identifier,
    "stock_code": to_identifier,
    "description": to_identifier,
    "quantity": to_quantity,
    "invoice_date": to_invoice_time,
    "unit_price": to_price,
    "country": to_identifier,
}


def standardize(bronze: DataFrame, customer_id_as_text: bool = False) -> DataFrame:
    """Cast string or already typed columns and add ``total_price``. No rows are dropped."""
    return cast_line_columns(bronze, customer_id_as_text).withColumn(
        "total_price", line_value()
    )


def cast_line_columns(lines: DataFrame, customer_id_as_text: bool = False) -> DataFrame:
    """Cast sales line columns to their standard types, regardless of the source types.

    Strings are never trimmed or case-folded, and unknown columns pass through unchanged.
    """
    converters = _COLUMN_CONVERTERS | (
        {"customer_id": to_identifier} if customer_id_as_text else {}
    )
    casts = {
        field.name: converters[field.name](col(field.name), field.dataType)
        for field in lines.schema
        if field.name in converters
    }
    return lines.withColumns(casts)


def union_with_common_types(
    dfs: Sequence[DataFrame], customer_id_as_text: bool = False
) -> DataFrame:
    """Cast DataFrames with different schemas to common types and union them.

    Customer IDs keep their type if it matches across all inputs, and become strings otherwise.
    """
    id_types = {dict(df.dtypes).get("customer_id") for df in dfs}
    as_text = customer_id_as_text or len(id_types) > 1
    return union_by_name(cast_line_columns(df, as_text) for df in dfs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def validate_rules(rules: CleaningRules, schema: StructType) -> None:
    """Raise ``ConfigError`` for unknown columns or thresholds on non-numeric columns."""
    constrained_cols = [constraint.column for constraint in rules.constraints]
    for name in (*rules.required, *constrained_cols, *rules.dedup_keys):
        if name not in schema.names:
            raise ConfigError(f"a cleaning rule names the unknown column {name!r}")
    for name in constrained_cols:
        if not isinstance(schema[name].dataType, NumericType):
            raise ConfigError(
                f"a numeric constraint is on {name!r}, which is not a number"
            )


def has_required(rules: CleaningRules) -> Column:
    return _all(col(name).isNotNull() for name in rules.required)


def meets(constraint: Constraint) -> Column:
    """Return a non-null predicate for the constraint. Nulls fail; NaN exceeds every threshold."""
    value = col(constraint.column)
    return value.isNotNull() & COMPARISONS[constraint.op](value, constraint.threshold)


def passes(rules: CleaningRules) -> Column:
    """Return a predicate for typed rows that have all required values and meet all constraints."""
    return has_required(rules) & _all(map(meets, rules.constraints))


def get_dedup_keys(rules: CleaningRules, *extra_keys: str) -> list[str]:
    """Return the dedup keys, scoped by run date so a line ingested on two dates is kept in both."""
    keys = [*rules.dedup_keys, "ingest_date", *extra_keys] if rules.dedup_keys else []
    return list(dict.fromkeys(keys))


def deduplicate(
    lines: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep one whole row per key, treating nulls as equal. With no keys, keep all rows.

    For deterministic reruns, the retained row is the first when sorted by the non-key columns,
    nulls last. Map-side aggregation collapses any number of duplicates before the shuffle.
    ``count_as`` names an optional output column with the number of input rows per retained row.
    """
    if not keys:
        return lines.withColumn(count_as, lit(1)) if count_as else lines
    keys = [name for name in lines.columns if name in keys]
    aggregates = dedup_aggregates(lines.schema, keys)
    aggregates += [F.count("*").alias(count_as)] if count_as else []
    if not aggregates:
        return lines.distinct()
    deduplicated = lines.groupBy(*map(exactly, keys)).agg(*aggregates)
    return deduplicated.select(
        [exactly(name) for name in (*lines.columns, count_as) if name]
    )


def dedup_aggregates(schema: StructType, keys: Sequence[str]) -> list[Column]:
    """Build aggregates that select the non-key columns of the row ``deduplicate`` retains."""
    non_key_fields = [field for field in schema if field.name not in keys]
    orderable_cols = [
        field.name for field in non_key_fields if is_orderable(field.dataType)
    ]
    unorderable_cols = [
        field.name for field in non_key_fields if field.name not in orderable_cols
    ]
    sort_key = nulls_last_key(*map(exactly, orderable_cols))
    retained_values = min_by(struct(*map(exactly, unorderable_cols)), sort_key)
    aggregates = [F.min(sort_key)[name].alias(name) for name in orderable_cols]
    return aggregates + [retained_values[name].alias(name) for name in unorderable_cols]


def get_valid_rows(
    bronze: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the typed rows that pass the rules, including duplicates."""
    typed = standardize(bronze)
    validate_rules(rules, typed.schema)
    return typed.select(_inline_struct(when(passes(rules), struct("*"))))


def clean(bronze: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Clean bronze rows into silver rows. The input must include ``ingest_date``."""
    return deduplicate(get_valid_rows(bronze, rules), get_dedup_keys(rules))


def clean_with_counts(
    typed: DataFrame, rules: CleaningRules, counts: Observation
) -> DataFrame:
    """Clean typed rows into silver. Writing the result populates ``counts`` for all ``STAGES``.

    Spark only avoids double-counting retried tasks in a job's final stage. Rejected rows are
    therefore nulled out rather than dropped: they reach that stage aggregated into one count per
    rule stage, so the counts stay exact when an executor is lost.
    """
    validate_rules(rules, typed.schema)
    flags = {"_complete": has_required(rules), "_kept": passes(rules)}
    is_complete = col("_complete")
    is_valid = col("_kept")
    count = col("_copies")
    value_cols = [name for name in typed.columns if name != "ingest_date"]
    masked = typed.withColumns(flags).withColumns(
        {name: when(is_valid, col(exactly(name))) for name in value_cols}
    )
    weights = [
        count,
        count,
        when(is_complete, count),
        when(is_valid, count),
        when(is_valid, 1),
    ]
    totals = [
        coalesce(F.sum(weight), lit(0)).alias(stage)
        for stage, weight in zip(STAGES, weights, strict=True)
    ]
    deduplicated = deduplicate(
        masked, get_dedup_keys(rules, *flags), count_as="_copies"
    )
    return (
        deduplicated.observe(counts, *totals).filter(is_valid).drop(*flags, "_copies")
    )


def get_rejected_rows(
    bronze: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return rejected rows with their raw values, plus ``failed_column`` and ``reason``.

    The reason describes the first failed rule: ``missing`` if the raw value is null,
    ``unreadable`` if it could not be cast, and ``out_of_range`` otherwise.
    """
    typed = standardize(bronze.withColumn("delivered", struct("*")))
    validate_rules(rules, typed.schema)

    def build_failure(name: str, passed: Column) -> Column:
        raw_value = col("delivered")[name] if name in bronze.columns else col(name)
        reason = (
            when(raw_value.isNull(), "missing")
            .when(col(name).isNull(), "unreadable")
            .otherwise("out_of_range")
        )
        return when(
            ~passed, struct(lit(name).alias("failed_column"), reason.alias("reason"))
        )

    failures = [build_failure(name, col(name).isNotNull()) for name in rules.required]
    failures += [build_failure(rule.column, meets(rule)) for rule in rules.constraints]
    failures.append(lit(None).cast("struct<failed_column: string, reason: string>"))
    return typed.select("delivered.*", _inline_struct(coalesce(*failures)))


def _inline_struct(struct_col: Column) -> Column:
    """Expand a struct into columns, dropping rows where the struct is null.

    A filter would be pushed down below the casts and parse each value several times.
    """
    return inline(when(struct_col.isNotNull(), array(struct_col)))


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))
