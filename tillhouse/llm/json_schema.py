"""Checking JSON values against JSON Schemas that differ from row to row, both as variants.

The keywords are those that tool definitions use: ``type``, ``enum``, ``minimum``, ``maximum``,
``minLength``, ``maxLength``, ``minItems``, ``maxItems``, ``required``, ``properties``,
``additionalProperties`` and ``items``. Any other keyword is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    map_entries,
    map_keys,
    map_values,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from tillhouse.llm.documents import evaluate_once

_OBJECT_TYPE = "map<string, variant>"
_ARRAY_TYPE = "array<variant>"
_BOUND_KEYWORDS = (
    ("minimum", "maximum"),
    ("minLength", "maxLength"),
    ("minItems", "maxItems"),
)


def schema_depth(schemas: DataFrame, schema: Column) -> int:
    """How many levels of nested schemas the deepest one has below itself."""
    inner = col("schema")
    properties = map_values(try_variant_get(inner, "$.properties", _OBJECT_TYPE))
    others = array(
        _get_keyword(inner, "items"), _get_keyword(inner, "additionalProperties")
    )
    nested = explode(_concat_non_null(properties, others)).alias("schema")
    level = schemas.select(schema.alias("schema"))
    depth = 0
    while not (level := level.select(nested)).isEmpty():
        depth += 1
    return depth


def parse_schema_rules(schema: Column, depth: int) -> Column:
    """A schema read into plain fields, so that it is parsed once however many values it checks.

    ``inner`` holds the rules for items, for undeclared members, and then for each of ``names``.
    """
    types = coalesce(
        _get_keyword(schema, "type", "array<string>"),
        array(_get_keyword(schema, "type", "string")),
    )
    fields = {
        "forbidden": to_json(schema) == "false",
        "types": types,
        "choices": transform(
            _get_keyword(schema, "enum", _ARRAY_TYPE), lambda choice: to_json(choice)
        ),
        "required": _get_keyword(schema, "required", "array<string>"),
        **{
            bound: _get_keyword(schema, bound, "double")
            for pair in _BOUND_KEYWORDS
            for bound in pair
        },
    }
    if depth:
        properties = _get_keyword(schema, "properties", _OBJECT_TYPE)
        others = array(
            _get_keyword(schema, "items"), _get_keyword(schema, "additionalProperties")
        )
        inner = concat(others, coalesce(map_values(properties), array()))
        fields["names"] = map_keys(properties)
        fields["inner"] = transform(
            inner, lambda each: parse_schema_rules(each, depth - 1)
        )
    rules = struct(*(field.alias(name) for name, field in fields.items()))
    return when(schema.isNotNull(), rules)


def violations(value: Column, rules: Column, depth: int) -> Column:
    """An array of ``<path>: <keyword>`` for each broken rule of ``rules_of(schema, depth)``."""
    return _find_violations(lit("$"), value, rules, depth)


def _find_violations(path: Column, value: Column, rules: Column, depth: int) -> Column:
    def check(opened: Column) -> Column:
        members = opened["members"]
        items = opened["items"]
        kind = (
            when(members.isNotNull(), "object")
            .when(items.isNotNull(), "array")
            .otherwise(_scalar_type(value))
        )
        broken = evaluate_once(
            kind, lambda known: _find_violated_keywords(value, known, items, rules)
        )
        missing = array_except(rules["required"], map_keys(members))
        found = [
            transform(broken, lambda keyword: concat(path, lit(": "), keyword)),
            transform(
                missing, lambda key: concat(path, lit("."), key, lit(": required"))
            ),
        ]
        if depth:
            below = transform(
                _get_children(path, members, items, rules),
                lambda child: _find_violations(
                    child["path"], child["value"], child["rules"], depth - 1
                ),
            )
            found.append(flatten(below))
        return _concat_non_null(*found)

    parts = struct(
        _try_cast_variant(value, _OBJECT_TYPE).alias("members"),
        _try_cast_variant(value, _ARRAY_TYPE).alias("items"),
    )
    return when(rules.isNotNull(), evaluate_once(parts, check)).otherwise(array())


def _find_violated_keywords(
    value: Column, kind: Column, items: Column, rules: Column
) -> Column:
    """A rule whose keyword is absent, or is meant for another type, is null and so not broken."""
    types = rules["types"]
    is_number = kind.isin("integer", "number")
    broken = {
        "not allowed": rules["forbidden"],
        "type": ~(
            array_contains(types, kind) | (is_number & array_contains(types, "number"))
        ),
        "enum": ~array_contains(rules["choices"], to_json(value)),
    }
    measures = (
        when(is_number, _try_cast_variant(value, "double")),
        when(kind == "string", length(_try_cast_variant(value, "string"))),
        array_size(items),
    )
    for (least, most), measure in zip(_BOUND_KEYWORDS, measures, strict=True):
        # With the bound on the left, the measure is only taken where there is a bound.
        broken[least], broken[most] = rules[least] > measure, rules[most] < measure
    return array_compact(
        array(*(when(holds, keyword) for keyword, holds in broken.items()))
    )


def _get_children(
    path: Column, members: Column, items: Column, rules: Column
) -> Column:
    """``(path, value, rules)`` for each member of an object or item of an array; else null."""

    def child(step: Column, value: Column, place: Column) -> Column:
        return struct(
            concat(path, step).alias("path"),
            value.alias("value"),
            get(rules["inner"], place).alias("rules"),
        )

    def member(entry: Column) -> Column:
        declared = coalesce(array_position(rules["names"], entry["key"]), lit(0))
        return child(
            concat(lit("."), entry["key"]), entry["value"], declared.cast("int") + 1
        )

    def item(element: Column, at: Column) -> Column:
        return child(concat(lit("["), at.cast("string"), lit("]")), element, lit(0))

    return coalesce(transform(map_entries(members), member), transform(items, item))


def _scalar_type(value: Column) -> Column:
    def json_name(kind: Column) -> Column:
        return (
            when(kind.isin("STRING", "BOOLEAN"), lower(kind))
            .when(kind == "VOID", "null")
            .when(
                (kind == "BIGINT") | (_try_cast_variant(value, "double") % 1 == 0),
                "integer",
            )
            .when(kind.isNotNull(), "number")
        )

    return evaluate_once(schema_of_variant(value), json_name)


def _get_keyword(schema: Column, name: str, kind: str = "variant") -> Column:
    return try_variant_get(schema, f"$.{name}", kind)


def _try_cast_variant(value: Column, kind: str) -> Column:
    return try_variant_get(value, "$", kind)


def _concat_non_null(*arrays: Column) -> Column:
    """The non-null elements of the non-null arrays."""
    return array_compact(flatten(array_compact(array(*arrays))))
