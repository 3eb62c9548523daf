"""Measure the impact of the cleaning rules without writing to silver."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.config import CleaningRules, Constraint
from tillhouse.errors import ConfigError
from tillhouse.functions.money import is_finite, line_value, round_to_cents
from tillhouse.functions.ordering import nulls_last_key
from tillhouse.operators import cleaning
from tillhouse.schema import LINE_COLUMNS, LINE_KEY
from tillhouse.sources.tables import collect_settings_rows

_RESULT_SCHEMA = (
    "struct<rule_set: string, valid: boolean, "
    "after_drop_nulls: bigint, after_numeric_rules: bigint, after_dedup: bigint>"
)


def stage_counts(
    bronze: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count the rows remaining after each cleaning stage per run date, in a single scan."""
    has_required = cleaning.has_required(rules)
    is_valid = cleaning.passes(rules)
    counts = [F.count("*"), F.count("*"), count_if(has_required), count_if(is_valid)]
    distinct_count = count_distinct(when(is_valid, struct(*rules.dedup_keys)))
    counts.append(distinct_count if rules.dedup_keys else counts[-1])
    return (
        cleaning.standardize(bronze)
        .groupBy("ingest_date")
        .agg(
            *(
                count.alias(stage)
                for stage, count in zip(cleaning.STAGES, counts, strict=True)
            )
        )
        .unpivot("ingest_date", list(cleaning.STAGES), "stage", "row_count")
        .select(lit("silver").alias("layer"), "stage", "ingest_date", "row_count")
    )


def compare_rule_sets(bronze: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Count the rows each rule set would keep per run date, flagging invalid rule sets.

    Bronze is read and cast once, and rule sets with the same dedup keys share a shuffle.
    """
    typed_df = cleaning.standardize(bronze)
    rules_by_name = {
        row.rule_set: _try_parse_rules(row, typed_df.schema)
        for row in collect_settings_rows(rule_sets)
    }
    helper_columns: dict[str, Column] = {}
    key_aliases: dict[frozenset, str] = {}
    results = []
    for index, (name, rules) in enumerate(rules_by_name.items()):
        counts = [lit(None)] * 3
        if rules is not None:
            helper_columns[f"kept_{index}"] = cleaning.passes(rules)
            valid_count = distinct_count = count_if(f"kept_{index}")
            if keys := frozenset(rules.dedup_keys):
                key_alias = key_aliases.setdefault(keys, f"key_{index}")
                helper_columns[key_alias] = struct(*sorted(keys))
                distinct_count = F.expr(
                    f"count(DISTINCT {key_alias}) FILTER (WHERE kept_{index})"
                )
            counts = [
                count_if(cleaning.has_required(rules)),
                valid_count,
                distinct_count,
            ]
        results.append(
            struct(lit(name), lit(rules is not None), *counts).cast(_RESULT_SCHEMA)
        )
    return (
        typed_df.withColumns(helper_columns)
        .groupBy("ingest_date")
        .agg(array(*results).cast(f"array<{_RESULT_SCHEMA}>").alias("outcomes"))
        .select("ingest_date", inline("outcomes"))
        .select("rule_set", "ingest_date", "valid", *cleaning.STAGES[2:])
    )


def duplicate_groups(
    typed_bronze: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Deduplicate valid lines, counting each line's ``copies`` and distinct text ``variants``."""
    keys = [*LINE_KEY, "ingest_date"]
    text_columns = ("description", "country")
    return (
        typed_bronze.filter(cleaning.passes(rules))
        .groupBy(*keys, *text_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(keys)
        .agg(
            min_by(struct(*text_columns), nulls_last_key(*text_columns)).alias(
                "survivor"
            ),
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select("*", "survivor.*")
        .select(*LINE_COLUMNS, "ingest_date", "copies", "variants")
    )


def reconciliation(
    bronze: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Aggregate row counts, units and amounts by run date and cleaning outcome (``fate``).

    A rejected row is labeled with the first rule it violates. Valid rows are labeled ``kept``
    if silver retains them and ``duplicate`` if deduplication drops them.
    """
    typed_df = cleaning.standardize(bronze)
    keys = cleaning.get_dedup_keys(rules)
    outcome = when(~cleaning.has_required(rules), "missing_value")
    for rule in rules.constraints:
        outcome = outcome.when(
            ~cleaning.meets(rule), f"{rule.column.removeprefix('unit_')}_rule"
        )
    if not keys:
        outcome = outcome.otherwise("kept")
        keys = ["ingest_date"]

    row_metrics = {
        "row_count": lit(1),
        "units": coalesce("quantity", lit(0)),
        "amount": when(is_finite(line_value()), line_value()).otherwise(0.0),
    }
    group_metrics = {name: col("totals")[name] for name in row_metrics}
    duplicate_metrics = {
        name: group_metrics[name] - row_metrics[name] for name in row_metrics
    }

    def to_entry(label: Column, metrics: dict[str, Column]) -> Column:
        return struct(
            label.alias("fate"), *(expr.alias(name) for name, expr in metrics.items())
        )

    totals = struct(*(F.sum(expr).alias(name) for name, expr in row_metrics.items()))
    valid_entries = array(
        to_entry(lit("kept"), row_metrics),
        to_entry(lit("duplicate"), duplicate_metrics),
    )
    entries = when(isnull("fate"), valid_entries).otherwise(
        array(to_entry(col("fate"), group_metrics))
    )
    return (
        typed_df.groupBy(*keys, outcome.alias("fate"))
        .agg(totals.alias("totals"), *cleaning.dedup_aggregates(typed_df.schema, keys))
        .select("ingest_date", inline(entries))
        .filter(col("row_count") > 0)
        .groupBy("ingest_date", "fate")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("units").alias("units"),
            round_to_cents(F.sum("amount")).alias("amount"),
        )
    )


def _try_parse_rules(row: Row, schema: StructType) -> CleaningRules | None:
    constraint_specs = row.numeric_constraints or ()
    if None in constraint_specs:
        return None
    try:
        constraints = tuple(
            Constraint(spec.col_name, spec.op, spec.threshold)
            for spec in constraint_specs
        )
        required_columns = tuple(row.drop_if_null or ())
        keys = tuple(row.dedup_keys or ())
        rules = CleaningRules(required_columns, constraints, keys)
        cleaning.validate_rules(rules, schema)
    except ConfigError:
        return None
    return rules
