"""Strict JSON parsing: truncated documents and fields of the wrong type become null.

``from_json`` returns partial results for malformed documents and coerces numbers to strings, so
these functions use the variant type instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    coalesce,
    concat,
    format_string,
    get,
    json_array_length,
    json_object_keys,
    length,
    lit,
    regexp_extract_all,
    reverse,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

# Matches a string (with its trailing colon if it is a key), a run of other text, or a brace.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"{}]++|["{}]'


def parse_json_object(text: Column) -> Column:
    """Parse exactly one complete JSON object as a variant, returning null for anything else.

    Spark's parser ignores content after the first value. No trailing content is valid in both an
    array and an object, so the text is validated inside each. Duplicate keys take the last value.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped_json = concat(lit('{"member":'), text, lit("}"))
    parsed = coalesce(
        try_parse_json(wrapped_json),
        try_parse_json(_rename_duplicate_keys(wrapped_json)),
    )
    document = try_variant_get(parsed, "$.member", "variant")
    return when(text.rlike(r"\A\s*+\{") & is_single_value, document)


def _rename_duplicate_keys(text: Column) -> Column:
    """Rename all but the last occurrence of a key in each object, as variants reject duplicates.

    Tokens are scanned in reverse, with a stack of the keys seen in each enclosing object.
    """

    def make_state(suffix: Column, key_stack: Column) -> Column:
        return struct(suffix.alias("rest"), key_stack.alias("seen"))

    def process_token(acc: Column, token: Column) -> Column:
        suffix, key_stack = acc["rest"], acc["seen"]
        current_keys = get(key_stack, 0)
        outer_stack = F.slice(key_stack, 2, size(key_stack))
        is_key = token.startswith('"') & token.endswith(":")
        key = json_object_keys(concat(lit("{"), token, lit("0}")))
        renamed_key = format_string('"repeated key %d":', length(suffix))
        new_suffix = concat(token, suffix)
        return (
            when(token == "}", make_state(new_suffix, concat(empty_scope, key_stack)))
            .when(token == "{", make_state(new_suffix, outer_stack))
            .when(
                is_key & arrays_overlap(current_keys, key),
                make_state(concat(renamed_key, suffix), key_stack),
            )
            .when(
                is_key,
                make_state(
                    new_suffix, concat(array(concat(current_keys, key)), outer_stack)
                ),
            )
            .otherwise(make_state(new_suffix, key_stack))
        )

    empty_scope = array(array()).cast("array<array<string>>")
    tokens = reverse(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0))
    return aggregate(tokens, make_state(lit(""), empty_scope), process_token)["rest"]


def get_json_field(document: Column, path: str, type_name: str) -> Column:
    """Return the value at ``path`` if it has the given type (string, bigint or boolean), or null."""
    value = try_variant_get(document, path, "variant")
    return when(
        schema_of_variant(value) == type_name.upper(), value.try_cast(type_name)
    )


def get_json_array(document: Column, path: str) -> Column:
    """Return the array at ``path`` as an array of variants, or null if there is no array."""
    return try_variant_get(document, path, "array<variant>")
