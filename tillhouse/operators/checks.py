"""Declarative data quality checks. Each suite runs as one aggregation in a single scan.

Only distinct key counts on large tables are precomputed, to bound per-task memory.
"""

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    forall,
    inline,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import NumericType, StructType

from tillhouse.config import has_scheme
from tillhouse.errors import ConfigError
from tillhouse.functions.expectations import (
    BETWEEN,
    EXPECTATIONS,
    NOT_NULL,
    Arguments,
    Expectation,
    membership_column,
)
from tillhouse.operators.distinct import count_distinct_keys, estimate_task_count
from tillhouse.operators.joins import Lookup
from tillhouse.schema import exactly, lake_name
from tillhouse.sources.folders import read_text
from tillhouse.sources.tables import collect_settings_rows

_ARGUMENT_TYPES = {
    **dict.fromkeys(
        ["column", "column_A", "column_B", "regex", "type_", "value_table"], (str,)
    ),
    **dict.fromkeys(["column_list", "value_set", "type_list"], (list,)),
    **dict.fromkeys(["min_value", "max_value", "mostly"], (int, float)),
    **dict.fromkeys(["strict_min", "strict_max", "or_equal"], (bool,)),
}
# Metadata and display options in suite files. They appear in the report but do not affect results.
_IGNORED_ARGUMENTS = {"meta", "result_format", "include_config", "catch_exceptions"}


@dataclass(frozen=True)
class Check:
    """A single data quality check. ``kwargs`` are preserved verbatim for the report.

    ``expectation`` is ``None`` if the declared type is unknown.
    """

    number: int
    expectation_type: str
    kwargs: Arguments
    expectation: Expectation | None
    columns: tuple[str | None, ...]

    def __str__(self) -> str:
        return f"{self.expectation_type}({self.subject or ''})"

    @property
    def subject(self) -> str | None:
        """Comma-separated column names, or ``None`` for a table-level check."""
        return ", ".join(filter(None, self.columns)) or None

    @property
    def distinct_key(self) -> Column:
        return self.expectation.distinct(*(col(exactly(name)) for name in self.columns))

    @property
    def count_column(self) -> str:
        """Name of the column holding the distinct key count, if it was precomputed."""
        return f"distinct_{sha256(repr(self.columns).encode()).hexdigest()}"

    def obstacle(self, schema: StructType) -> str | None:
        """Return the reason the check cannot be applied to ``schema``, or ``None`` if it can."""
        if self.expectation is None:
            return "its type is unknown"
        if self.expectation.of_schema:
            return None
        for name in self.columns:
            if name not in schema.names:
                return f"the column {name!r} is unknown"
            if self.expectation.numeric and not isinstance(
                schema[name].dataType, NumericType
            ):
                return f"the column {name!r} is not a number"
        bounds = self.kwargs.get("min_value"), self.kwargs.get("max_value")
        if "min_value" in self.expectation.optional and bounds == (None, None):
            return "it has no bounds"
        return None

    def violations(self, schema: StructType) -> Column:
        if self.expectation.of_schema:
            values = map(
                {field.name: field.dataType for field in schema}.get, self.columns
            )
        else:
            values = (col(exactly(name)) for name in self.columns)
        if self.expectation.distinct and self.count_column in schema.names:
            values = (coalesce(F.max(self.count_column), lit(0)), *values)
        elif self.expectation.distinct:
            values = (count_distinct(self.distinct_key), *values)
        return self.expectation.violations(self.kwargs, *values).cast("bigint")


@dataclass(frozen=True)
class Suite:
    """A named, ordered list of checks."""

    name: str
    checks: tuple[Check, ...] = ()

    def require_usable(self, schema: StructType) -> None:
        for check in self.checks:
            if reason := check.obstacle(schema):
                raise ConfigError(f"suite {self.name!r} cannot apply {check}: {reason}")

    def with_memberships(self, df: DataFrame) -> DataFrame:
        """Add a membership flag for each check that references a ``value_table``.

        A value table is a single-column Parquet table holding a set too large for a suite file.
        If the suite references none, ``df`` is returned unchanged.
        """
        for check in self.checks:
            if not check.kwargs.get("value_table") or check.obstacle(df.schema):
                continue
            if (flag_col := membership_column(check.kwargs)) not in df.columns:
                values = df.sparkSession.read.parquet(
                    check.kwargs["value_table"]
                ).distinct()
                members = values.toDF(*check.columns).withColumn(flag_col, lit(True))
                df = Lookup(members, *check.columns).join(df, "left")
        return df

    def prepared(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Add the helper columns that ``violations`` needs when grouping by ``group_cols``.

        Adds membership flags and, if the keys do not fit in one task, per-group distinct counts.
        """
        keys_to_count = {
            check.count_column: check.distinct_key
            for check in self.checks
            if not check.obstacle(df.schema)
            and check.expectation.distinct
            and check.count_column not in df.columns
        }
        prepared = self.with_memberships(df)
        if (
            not keys_to_count
            or df.isStreaming
            or (tasks := estimate_task_count(df)) <= 1
        ):
            return prepared
        aliases = [f"counted_{name}" for name in group_cols]
        join_on = [
            col(name).eqNullSafe(col(alias)) for name, alias in zip(group_cols, aliases)
        ]
        for name, key in keys_to_count.items():
            counts = broadcast(
                count_distinct_keys(df, group_cols, key, tasks).toDF(*aliases, name)
            )
            prepared = prepared.join(counts, join_on or lit(True), "left").drop(
                *aliases
            )
        return prepared

    def accepts(self, schema: StructType) -> Column:
        """Return a predicate that is true when a row violates no row-level check."""
        self.require_usable(schema)
        failures = (
            check.expectation.breaks(
                check.kwargs, *(col(exactly(n)) for n in check.columns)
            )
            for check in self.checks
            if check.expectation.breaks
        )
        return ~reduce(operator.or_, failures, lit(False)).eqNullSafe(True)

    def violations(self, schema: StructType) -> Column:
        """Aggregate violation counts into an array, with null for checks that cannot be applied."""
        counts = [
            lit(None) if check.obstacle(schema) else check.violations(schema)
            for check in self.checks
        ]
        return array(*counts).cast("array<bigint>")

    def results(self, violations: Column) -> Column:
        """Convert an array of violation counts to one result struct per check, for ``inline``."""
        check_numbers = lit([check.number for check in self.checks]).cast(
            "array<bigint>"
        )
        columns = lit([check.subject for check in self.checks]).cast("array<string>")
        all_passed = forall(violations, lambda count: count.eqNullSafe(0))
        return transform(
            violations,
            lambda count, index: struct(
                lit(self.name).alias("suite_name"),
                check_numbers[index].alias("check_no"),
                columns[index].alias("col_name"),
                count.alias("violations"),
                count.eqNullSafe(0).alias("success"),
                all_passed.alias("suite_success"),
            ),
        )

    def report(
        self, dataset: str, run_date: date, violations: Sequence[int | None]
    ) -> dict:
        """Build the validation report for one run date from the checks' violation counts."""
        return {
            "dataset": dataset,
            "ingest_date": run_date.isoformat(),
            "suite_name": self.name,
            "success": all(count == 0 for count in violations),
            "results": [
                {
                    "expectation_type": check.expectation_type,
                    "kwargs": dict(check.kwargs),
                    "success": count == 0,
                }
                for check, count in zip(self.checks, violations, strict=True)
            ],
        }


def evaluate_suites(lines: DataFrame, suites: Sequence[Suite]) -> DataFrame:
    """Evaluate all suites in one aggregation, returning a row per run date, suite and check.

    Supports streaming DataFrames, except for checks that count distinct values.
    """
    suites = suites or [Suite("none")]
    suite_cols = [f"suite_{index}" for index in range(len(suites))]
    for suite in suites:
        lines = suite.prepared(lines, "ingest_date")
    counts = lines.groupBy("ingest_date").agg(
        F.count("*").alias("row_count"),
        *(
            suite.violations(lines.schema).alias(name)
            for suite, name in zip(suites, suite_cols)
        ),
    )
    results = [suite.results(col(name)) for suite, name in zip(suites, suite_cols)]
    return counts.select("ingest_date", "row_count", inline(concat(*results)))


def load_suite(path: Path | str) -> Suite:
    """Load ``<suite name>.json``, raising ``ConfigError`` on an unknown check type or argument.

    A suite that ``extends`` another in the same directory starts with the base suite's checks.
    Paths with a URI scheme are read through the active session, so suites can be in the lake.
    """
    specs = enumerate(_load_check_definitions(str(path)), start=1)
    return Suite(
        Path(path).stem,
        tuple(_build_check(path, number, *spec) for number, spec in specs),
    )


def suites_from_table(quality_suites: DataFrame) -> dict[str, Suite]:
    """Build suites from a table with one row per not-null or range check.

    Checks that cannot be applied are retained so that they appear in the results.
    """
    supported = {
        check_type: EXPECTATIONS[check_type] for check_type in (NOT_NULL, BETWEEN)
    }
    checks: dict[str, dict[int, Check]] = {}
    for row in sorted(
        collect_settings_rows(quality_suites), key=lambda row: row.check_no
    ):
        fields = row.kwargs.asDict() if row.kwargs else {}
        fields = {"column": fields.pop("col_name", None), **fields}
        kwargs = {name: value for name, value in fields.items() if value is not None}
        check_type = row.expectation_type
        check = Check(
            row.check_no,
            check_type,
            kwargs,
            supported.get(check_type),
            (fields["column"],),
        )
        checks.setdefault(row.suite_name, {})[row.check_no] = check
    return {
        name: Suite(name, tuple(by_number.values()))
        for name, by_number in checks.items()
    }


def _load_check_definitions(
    path: str, visited: tuple[str, ...] = ()
) -> list[tuple[str, dict]]:
    if path in visited:
        raise ConfigError(f"suite {path} extends itself")
    try:
        if has_scheme(path):
            document = json.loads(read_text(SparkSession.active(), path))
        else:
            document = json.loads(Path(path).read_text(encoding="utf-8"))
        entries = document["expectations"]
        definitions = [
            (entry["expectation_type"], dict(entry["kwargs"])) for entry in entries
        ]
    except (OSError, ValueError, KeyError, TypeError) as error:
        raise ConfigError(f"cannot read suite {path}: {error!r}") from error
    if base := document.get("extends"):
        base_path = f"{path.removesuffix(Path(path).name)}{base}.json"
        return _load_check_definitions(base_path, (*visited, path)) + definitions
    return definitions


def _build_check(path: Path | str, number: int, check_type: str, kwargs: dict) -> Check:
    location = f"check {number} of {path}"
    if (expectation := EXPECTATIONS.get(check_type)) is None:
        raise ConfigError(f"{location} has the unknown type {check_type!r}")
    arguments = {
        name: value for name, value in kwargs.items() if name not in _IGNORED_ARGUMENTS
    }
    provided = {
        name: value for name, value in arguments.items() if value not in (None, [])
    }
    required = {*expectation.columns, *expectation.required}
    if unknown := sorted(arguments.keys() - required - set(expectation.optional)):
        raise ConfigError(f"{location} has unknown arguments {unknown}")
    if "value_table" in provided:
        required.discard("value_set")
    if missing := sorted(required - provided.keys()):
        raise ConfigError(f"{location} lacks the arguments {missing}")
    for name, value in provided.items():
        if type(value) not in _ARGUMENT_TYPES[name] or (
            name == "mostly" and not 0 <= value <= 1
        ):
            raise ConfigError(f"{location} cannot take {value!r} as {name}")
    columns = kwargs.get("column_list") or [
        kwargs[argument] for argument in expectation.columns
    ]
    return Check(
        number, check_type, kwargs, expectation, tuple(map(lake_name, columns))
    )
