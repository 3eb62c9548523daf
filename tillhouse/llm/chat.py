"""Convert conversation logs with tool calls to canonical JSON for training.

Logs record calls and results in arrival order. Each call is joined to its result by ID, sorted
after its dependencies, validated against its tool's schema and immediately followed by its result.
Invalid messages are retained, with their validation errors listed in ``problems``.

Linking uses message metadata only. Message text is read in a second scan and shuffled directly to
its transcript. Long conversations are never collected into one row, so their length is unbounded.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from tillhouse.errors import ConfigError
from tillhouse.llm.documents import evaluate_once
from tillhouse.llm.json_schema import parse_schema_rules, schema_depth, violations
from tillhouse.operators.joins import Lookup, materialize_if_reused
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.scratch import materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"


def link_messages(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Link calls to results, returning ``(conv_id, place, position, kind, problems)`` per message.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (``TOOL_CALLS_TYPE``)
    and, for the ``tool`` role, the ``tool_call_id`` being answered. ``tools`` has ``name`` and
    ``parameters``, a JSON Schema string; for duplicate names, the greatest string is used.

    Each turn produces a ``text`` or ``result`` message, unless it contains only calls, plus one
    ``call`` message per tool call. ``place`` is the message's location in the log, and ``position``
    is its sort key within the conversation. Possible problems are ``missing_call_id``,
    ``duplicate_call_id``, ``unanswered_call``, ``cyclic_dependency``, ``unknown_dependency`` (no
    matching call in this or an earlier turn), ``unknown_tool``, ``malformed_arguments``, any schema
    violations, ``orphan_result`` and ``duplicate_result``. When calls or results share an ID, the
    first of each is linked and the rest keep their log positions.

    Identical rows are deduplicated, and distinct rows of the same turn are ordered by a hash. Null
    turns sort first, and rows with a null ``conv_id`` form one conversation. Empty input returns an
    empty DataFrame; extra columns are ignored.
    """
    metadata = materialize(
        _extract_message_metadata(_explode_messages(turns), tools).distinct(), "outline"
    )
    calls = _find_first_occurrences(metadata, "call")
    results = _find_first_occurrences(metadata, "result")
    call_lookup = Lookup(
        calls.join(results.hint("shuffle_hash"), "link", "left"), "link"
    )
    unmet_lookup = Lookup(
        _find_unmet_dependencies(metadata, call_lookup), "message_key"
    )
    keyed = metadata.select("*", _call_join_key("call_id"), _message_key())
    joined = unmet_lookup.join(
        materialize_if_reused(call_lookup.join(keyed, "left"), unmet_lookup), "left"
    )

    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    is_first_call = col("place") == col("call_place")
    is_linked_result = col("place").eqNullSafe(col("result_place"))
    is_orphan = col("call_place").isNull()
    problems = _true_condition_names(
        missing_call_id=is_call & col("call_id").isNull(),
        duplicate_call_id=is_call & ~is_first_call,
        unanswered_call=is_first_call & col("result_place").isNull(),
        cyclic_dependency=col("cyclic"),
        unknown_dependency=col("unmet"),
        orphan_result=is_result & is_orphan,
        duplicate_result=is_result & ~is_orphan & ~is_linked_result,
    )
    exchange_key = when(is_linked_result, col("call_place")).otherwise(col("place"))
    linked = joined.select(
        "conv_id",
        "place",
        struct(
            exchange_key.alias("exchange"), is_linked_result.alias("follows_call")
        ).alias("position"),
        "kind",
        concat(problems, "argument_problems").alias("problems"),
    )
    return materialize(linked, "linked-messages")


def build_transcripts(
    turns: DataFrame, tools: DataFrame, max_exchanges: int = 1024
) -> DataFrame:
    """Build JSON transcripts from linked messages.

    Returns ``(conv_id, part, n_messages, n_calls, problems, valid, transcript)``. See
    ``link_messages`` for input schemas and edge cases. Each transcript is compact JSON of the form
    ``{"messages":[...]}``, with sorted keys and null fields omitted. An exchange is a call with its
    result, or any other single message. Conversations longer than ``max_exchanges`` are split into
    parts at exchange boundaries, so a call is never separated from its result.
    """
    if max_exchanges < 1:
        raise ConfigError("max_exchanges must be at least 1")
    linked = link_messages(turns, tools)
    part_lookup = Lookup(
        _split_long_conversations(linked, max_exchanges), "message_key"
    )

    def group_by_part(messages: DataFrame) -> GroupedData:
        part_key = struct("conv_id", coalesce("part", lit(0)).alias("part")).alias(
            "piece"
        )
        return part_lookup.join(messages.select("*", _message_key()), "left").groupBy(
            part_key
        )

    def collect_in_log_order(column_name: str) -> Column:
        return sort_array(collect_set(struct("place", column_name)))[column_name].alias(
            column_name
        )

    part_metadata = group_by_part(linked).agg(
        count("*").alias("n_messages"),
        count_if(col("kind") == "call").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
        collect_in_log_order("position"),
    )
    serialized = _explode_messages(turns).select(
        "conv_id", "place", _to_canonical_json().alias("message")
    )
    part_messages = group_by_part(serialized).agg(collect_in_log_order("message"))
    sorted_messages = sort_array(arrays_zip("position", "message"))["message"]
    transcript = concat(
        lit('{"messages":['), array_join(sorted_messages, ","), lit("]}")
    )
    return part_messages.join(part_metadata.hint("shuffle_hash"), "piece").select(
        "piece.*",
        "n_messages",
        "n_calls",
        "problems",
        (size("problems") == 0).alias("valid"),
        transcript.alias("transcript"),
    )


def _explode_messages(turns: DataFrame) -> DataFrame:
    """Explode turns into one row per message. ``step`` is 0 for the text or result; calls follow."""
    tiebreaker = xxhash64(
        to_json(struct("role", "tool_calls", "tool_call_id", xxhash64("text")))
    )
    turn_columns = ("conv_id", "turn", "role", "text", "tool_call_id")
    sort_result = _sort_calls_topologically(
        coalesce("tool_calls", array().cast(TOOL_CALLS_TYPE))
    )
    steps = posexplode(concat(array(lit(None)), "done", "waiting")).alias(
        "step", "call"
    )
    turn_call_ids = concat("done.id", "waiting.id")
    is_call = col("step") > 0
    is_result = col("role").eqNullSafe("tool")
    call_id = when(is_call, col("call.id")).when(is_result, col("tool_call_id"))
    return (
        turns.select(*turn_columns, "tool_calls", tiebreaker.alias("tie"))
        .select(*turn_columns, "tie", inline(array(sort_result)))
        .select("*", steps)
        .filter(is_call | is_result | (size(turn_call_ids) == 0) | (col("text") != ""))
        .select(
            "conv_id",
            struct("turn", "tie", "step").alias("place"),
            when(is_call, "call")
            .when(is_result, "result")
            .otherwise("text")
            .alias("kind"),
            call_id.alias("call_id"),
            (col("step") > size("done")).alias("cyclic"),
            array_except(_get_dependencies(col("call")), turn_call_ids).alias(
                "earlier_needs"
            ),
            "call",
            "role",
            "text",
        )
    )


def _sort_calls_topologically(calls: Column) -> Column:
    """Topologically sort a turn's calls with Kahn's algorithm, returning ``(done, waiting)``.

    Each iteration moves calls with no pending dependencies to ``done``, in log order. Calls left
    in ``waiting`` are part of a cycle or depend on one.
    """

    def make_state(sorted_calls: Column, pending_calls: Column) -> Column:
        return struct(sorted_calls.alias("done"), pending_calls.alias("waiting"))

    def move_ready_calls(acc: Column, _: Column) -> Column:
        def split_pending(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(_get_dependencies(call), pending_ids)

            ready_calls = F.filter(acc["waiting"], lambda call: ~is_blocked(call))
            return make_state(
                concat(acc["done"], ready_calls), F.filter(acc["waiting"], is_blocked)
            )

        return evaluate_once(array_compact(acc["waiting"]["id"]), split_pending)

    return aggregate(calls, make_state(F.slice(calls, 1, 0), calls), move_ready_calls)


def _extract_message_metadata(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Drop message content and replace call arguments with their validation errors."""
    deduplicated_tools = tools.groupBy(col("name").alias("tool")).agg(
        F.max("parameters").alias("parameters")
    )
    schema = try_parse_json("parameters")
    rules = col("rules")
    depth = schema_depth(tools, schema)
    parsed_rules = evaluate_once(
        schema, lambda parsed: parse_schema_rules(parsed, depth)
    )
    schema_lookup = Lookup(
        deduplicated_tools.select("tool", parsed_rules.alias("rules")), "tool"
    )

    def validate_arguments(arguments: Column) -> Column:
        input_problems = _true_condition_names(
            unknown_tool=rules.isNull(), malformed_arguments=arguments.isNull()
        )
        return concat(input_problems, violations(arguments, rules, depth))

    argument_problems = evaluate_once(
        try_parse_json("call.arguments"), validate_arguments
    )
    problems = when(col("kind") == "call", argument_problems).otherwise(array())
    metadata = messages.drop("role", "text")
    return schema_lookup.join(
        metadata.withColumn("tool", col("call.name")), "left"
    ).select(*metadata.drop("call").columns, problems.alias("argument_problems"))


def _find_first_occurrences(metadata: DataFrame, kind: str) -> DataFrame:
    messages_with_id = metadata.filter(
        (col("kind") == kind) & col("call_id").isNotNull()
    )
    return messages_with_id.groupBy(_call_join_key("call_id")).agg(
        F.min("place").alias(f"{kind}_place")
    )


def _find_unmet_dependencies(metadata: DataFrame, call_lookup: Lookup) -> DataFrame:
    dependencies = metadata.select(
        "conv_id", "place", explode("earlier_needs").alias("need")
    )
    return (
        call_lookup.join(dependencies.select("*", _call_join_key("need")), "left")
        .filter(col("call_place").isNull() | (col("call_place") > col("place")))
        .select(_message_key(), lit(True).alias("unmet"))
        .distinct()
    )


def _split_long_conversations(linked: DataFrame, max_exchanges: int) -> DataFrame:
    """Return ``(message_key, part)`` for messages after part 0, numbering only long conversations."""
    starts_exchange = (~col("position.follows_call")).cast("int")
    messages = linked.select(
        struct("conv_id").alias("conversation"), "position", _message_key()
    )
    exchange_counts = messages.groupBy("conversation").agg(
        F.sum(starts_exchange).alias("exchanges")
    )
    long_conversations = Lookup(
        exchange_counts.filter(col("exchanges") > max_exchanges), "conversation"
    )
    numbered = with_running_totals(
        long_conversations.join(messages, "left_semi"),
        ["conversation"],
        ["position"],
        exchanges=starts_exchange,
    )
    part = floor((col("exchanges_before") + starts_exchange - 1) / max_exchanges)
    return numbered.select("message_key", part.alias("part")).filter(col("part") > 0)


def _to_canonical_json() -> Column:
    """Serialize a message to canonical JSON.

    Struct fields are declared in alphabetical order; variants sort their keys automatically.
    """
    is_call = col("kind") == "call"
    arguments = try_parse_json("call.arguments")
    depends_on = sort_array(array_distinct(_get_dependencies(col("call"))))
    call = struct(
        arguments.alias("arguments"),
        when(size(depends_on) > 0, depends_on).alias("depends_on"),
        "call.id",
        "call.name",
        when(arguments.isNull(), col("call.arguments")).alias("raw_arguments"),
    )
    call_message = struct(lit("assistant").alias("role"), call.alias("tool_call"))
    content_message = struct(
        col("text").alias("content"), "role", col("call_id").alias("tool_call_id")
    )
    options = {"ignoreNullFields": "true"}
    return when(is_call, to_json(call_message, options)).otherwise(
        to_json(content_message, options)
    )


def _call_join_key(call_id_column: str) -> Column:
    return struct("conv_id", col(call_id_column).alias("call_id")).alias("link")


def _message_key() -> Column:
    return struct("conv_id", "place").alias("message_key")


def _get_dependencies(call: Column) -> Column:
    return array_compact(coalesce(call["depends_on"], array()))


def _true_condition_names(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that evaluate to true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
