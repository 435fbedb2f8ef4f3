"""Format conversations with tool calls as canonical JSON using only built-in Spark functions.

Calls and results are matched by a hash join on the call id. Messages are then sorted topologically:
turns are in order, calls within a message follow their dependencies, and each result directly
follows its call, regardless of its position in the log. Arguments are validated against the tool's
schema. Invalid rows are retained, with each problem reported in ``errors``.

Linking runs without the message text and produces small annotations, which are merged with their
messages in the single shuffle that groups a conversation. Long conversations are first split into
parts by range partitioning, so no single task processes one whole; only their text shuffles twice.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskwatch.llm.json_schema import Schema, matches_schema, parse_json_strict
from riskwatch.llm.tables import evaluate_once, lookup, materialize, text_or_empty
from riskwatch.operators.joins import null_safe_join

# Listed in the sort order for messages within the same turn.
ROLES = ("system", "user", "assistant", "tool")

# ``after`` lists the ids of the calls whose results a call depends on.
MESSAGES = (
    "conv_id long, turn long, role string, text string, tool_call_id string, "
    "tool_calls array<struct<id string, name string, arguments string, after array<string>>>"
)

MESSAGES_PER_PART = 1000

_MESSAGE_COLUMNS = ("turn", "role", "text", "tool_call_id", "tool_calls")
_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}


def link_messages(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Link tool calls to their results, then order, validate and serialise each message.

    Returns ``conv_id``, ``part``, ``position``, ``turn``, ``role``, ``errors`` and ``json``.
    Positions are zero-based within a conversation, with ``messages_per_part`` positions per part.
    ``messages`` follows the ``MESSAGES`` schema; the last two columns and ``after`` are optional,
    and extra columns are ignored. ``tools`` maps each tool name to the JSON Schema of its
    arguments. The output JSON has recursively sorted keys, no whitespace and no null fields.

    Identical rows are deduplicated. Null text is treated as empty. Null turns sort last, ties are
    broken by role and then by message hash, and rows with a null ``conv_id`` form one conversation.
    If calls or results share an id, only the first is linked. A result without a call stays at its
    own turn. The error codes are ``missing_field``, ``unknown_role``, ``unknown_tool``,
    ``malformed_arguments``, ``invalid_arguments``, ``dependency_cycle``, ``unmet_dependency``,
    ``unanswered_call``, ``duplicate_call``, ``orphan_result`` and ``duplicate_result``.
    """
    normalised = _normalise_messages(messages)
    annotated = (
        _assign_parts(
            normalised,
            _resolve_call_links(materialize(_extract_call_references(normalised))),
            messages_per_part,
        )
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "key")
        .agg(
            *[
                F.first(name, ignorenulls=True).alias(name)
                for name in (*_MESSAGE_COLUMNS, "moved_to", "tool")
            ],
            F.collect_set("link_error").alias("link_errors"),
        )
    )
    rank_in_part = F.row_number().over(
        Window.partitionBy("conv_id", "part").orderBy(_final_sort_key())
    )

    calls = F.col("tool_calls")
    message_errors = F.array(
        F.when(F.col("conv_id").isNull() | F.col("turn").isNull(), "missing_field"),
        F.when(F.col("role").isin(*ROLES), None).otherwise("unknown_role"),
    )
    call_errors = F.flatten(F.transform(calls, lambda call: _call_errors(call, tools)))
    errors = F.flatten(
        F.array_compact(F.array(message_errors, call_errors, "link_errors"))
    )
    message = F.struct(
        F.col("text").alias("content"),
        F.col("tool").alias("name"),
        "role",
        "tool_call_id",
        F.when(F.size(calls) > 0, F.transform(calls, _canonical_call)).alias(
            "tool_calls"
        ),
    )
    return annotated.select(
        *("conv_id", "part"),
        (F.col("part") * messages_per_part + rank_in_part - 1).alias("position"),
        *("turn", "role"),
        F.sort_array(F.array_distinct(F.array_compact(errors))).alias("errors"),
        F.to_json(message, _IGNORE_NULLS_OPTIONS).alias("json"),
    )


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Return ``n_messages``, ``errors``, ``valid`` and ``json`` per ``conv_id`` and ``part``.

    The JSON is ``{"messages":[...]}``, built from ``link_messages``; see that function for edge
    cases. A conversation longer than ``messages_per_part`` is split into consecutive parts.
    """
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    errors = F.sort_array(F.array_distinct(F.flatten(F.collect_set("errors"))))
    return (
        link_messages(messages, tools, messages_per_part)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_messages"),
            errors.alias("errors"),
            (F.size(errors) == 0).alias("valid"),
            F.format_string('{"messages":[%s]}', F.array_join(sorted_json, ",")).alias(
                "json"
            ),
        )
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Conform to the ``MESSAGES`` schema, add a content hash as ``key`` and sort the tool calls."""
    return (
        messages.to(StructType.fromDDL(MESSAGES))
        .withColumn("text", text_or_empty())
        .withColumn("key", F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).substr(1, 16))
        .withColumn("tool_calls", F.array_compact("tool_calls"))
        .withColumn("tool_calls", _topological_sort_calls(F.col("tool_calls")))
    )


def _turn_sort_key() -> Column:
    """Build a sort key that orders messages by turn (nulls last), role and content hash."""
    role = F.array_position(F.lit(list(ROLES)), F.col("role")).alias("role")
    return F.struct(F.col("turn").isNull().alias("lacks_turn"), "turn", role, "key")


def _final_sort_key() -> Column:
    """Build a sort key that puts linked results after their calls and the rest in turn order."""
    return F.coalesce(
        "moved_to", F.struct(_turn_sort_key().alias("anchor"), F.lit(-1).alias("slot"))
    )


def _topological_sort_calls(calls: Column) -> Column:
    """Sort calls by their dependencies within the message, using Kahn's algorithm.

    Calls blocked by a dependency cycle come last and are flagged as ``stuck``.
    """

    def place_ready_calls(state: Column, _: Column) -> Column:
        waiting = state["waiting"]

        def is_blocked(call: Column) -> Column:
            return F.coalesce(
                F.arrays_overlap(call["after"], waiting["id"]), F.lit(False)
            )

        ready = F.filter(waiting, lambda call: ~is_blocked(call))
        return build_state(
            F.concat(state["placed"], ready), F.filter(waiting, is_blocked)
        )

    def build_state(placed: Column, waiting: Column) -> Column:
        return F.struct(placed.alias("placed"), waiting.alias("waiting"))

    def with_stuck_flag(call_array: Column, stuck: bool) -> Column:
        return F.transform(
            call_array, lambda call: call.withField("stuck", F.lit(stuck))
        )

    return F.aggregate(
        calls,
        build_state(F.slice(calls, 1, 0), calls),
        place_ready_calls,
        lambda state: F.concat(
            with_stuck_flag(state["placed"], False),
            with_stuck_flag(state["waiting"], True),
        ),
    )


def _extract_call_references(messages: DataFrame) -> DataFrame:
    """Return one row for each call, result and dependency on a call outside the message.

    References to the same call share the join key ``link``. A reference with no id gets its own.
    """

    def build_reference(
        kind: str,
        call_id: Column,
        slot: Column | None = None,
        name: Column | None = None,
    ) -> Column:
        fields = F.struct(F.lit(kind), call_id, F.lit(slot), F.lit(name))
        return fields.cast("struct<kind string, id string, slot int, name string>")

    calls = F.col("tool_calls")
    result_call_id = F.col("tool_call_id")
    dependencies = F.flatten(F.array_compact(calls["after"]))
    external_dependencies = F.array_except(dependencies, F.array_compact(calls["id"]))
    is_result = (F.col("role") == "tool") | result_call_id.isNotNull()
    references_by_kind = F.array(
        F.transform(
            calls,
            lambda call, slot: build_reference("call", call["id"], slot, call["name"]),
        ),
        F.transform(
            external_dependencies, lambda call_id: build_reference("need", call_id)
        ),
        F.when(is_result, F.array(build_reference("result", result_call_id))),
    )
    exploded = F.inline(F.flatten(F.array_compact(references_by_kind)))
    fallback_id = F.when(F.col("id").isNull(), F.concat("kind", F.hex("place.key")))
    join_key = F.struct("conv_id", "id", fallback_id.alias("own")).alias("link")
    references = messages.select("conv_id", _turn_sort_key().alias("place"), exploded)
    return references.select(join_key, "kind", "place", "slot", "name")


def _resolve_call_links(references: DataFrame) -> DataFrame:
    """Match calls to results and return annotations keyed by ``conv_id`` and ``key``.

    Each annotation holds a ``link_error``, or a result's ``tool`` and ``moved_to`` sort key. Links
    with exactly one call and one result are resolved by the join. Only references to the remaining
    links need a second pass.
    """
    kind, sort_key, call, result = map(F.col, ("kind", "place", "call", "result"))
    first_call = F.min(F.when(kind == "call", F.struct("place", "slot", "name"))).alias(
        "call"
    )
    call_refs = references.filter(kind != "result")
    result_refs = references.filter(kind == "result")
    calls = call_refs.groupBy("link").agg(first_call, F.count("*").alias("asks"))
    results = result_refs.groupBy("link").agg(
        F.min(sort_key).alias("result"), F.count("*").alias("n")
    )
    is_resolved = call.isNotNull() & (F.col("asks") + F.col("n")).eqNullSafe(2)
    joined = calls.join(results.hint("shuffle_hash"), "link", "full")
    pairs = materialize(
        joined.select("link", call, result, is_resolved.alias("is_settled"))
    )

    def build_annotations(
        df: DataFrame, message_sort_key: Column, is_linked_result: Column, error: Column
    ) -> DataFrame:
        after_call = F.struct(call["place"].alias("anchor"), call["slot"].alias("slot"))
        return df.filter(is_linked_result | error.isNotNull()).select(
            "link.conv_id",
            message_sort_key["key"].alias("key"),
            error.cast("string").alias("link_error"),
            F.when(is_linked_result, after_call).alias("moved_to"),
            F.when(is_linked_result, call["name"]).alias("tool"),
        )

    is_first_call = (call["place"] == sort_key) & (call["slot"] == F.col("slot"))
    error = (
        F.when(
            (kind == "need") & (call.isNull() | (call["place"] > sort_key)),
            "unmet_dependency",
        )
        .when((kind == "call") & ~is_first_call, "duplicate_call")
        .when((kind == "call") & result.isNull(), "unanswered_call")
        .when((kind == "result") & call.isNull(), "orphan_result")
        .when((kind == "result") & (result != sort_key), "duplicate_result")
    )
    is_linked_result = (kind == "result") & (result == sort_key) & call.isNotNull()
    unresolved = lookup(references, pairs.filter("NOT is_settled"), "link")
    resolved = build_annotations(
        pairs.filter("is_settled"), result, F.lit(True), F.lit(None)
    )
    return resolved.unionByName(
        build_annotations(unresolved, sort_key, is_linked_result, error).distinct()
    )


def _assign_parts(
    messages: DataFrame, annotations: DataFrame, messages_per_part: int
) -> DataFrame:
    """Union the messages and annotations, tagging each row with its message's ``part``."""
    message_counts = messages.groupBy("conv_id").count()
    long_conv_ids = materialize(
        message_counts.filter(F.col("count") > messages_per_part).select("conv_id")
    )

    def join_long_conversations(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return null_safe_join(df, long_conv_ids, ["conv_id"], how)

    messages_to_split = join_long_conversations(messages).dropDuplicates(["key"])
    moved_results = (
        join_long_conversations(annotations)
        .select("key", "moved_to")
        .filter(F.col("moved_to").isNotNull())
    )
    sort_keys = messages_to_split.join(moved_results, "key", "left").select(
        "conv_id", "key", _final_sort_key().alias("order")
    )
    part = F.expr(f"position div {messages_per_part}").alias("part")
    parts = materialize(_with_positions(sort_keys).select("key", part))
    dfs = (
        join_long_conversations(messages, "left_anti"),
        messages_to_split.join(parts, "key"),
        annotations.join(parts, "key", "left"),
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.fillna(0, "part")


def _with_positions(df: DataFrame) -> DataFrame:
    """Number each conversation's rows by ``order``, using row numbers plus partition offsets."""
    partitioned = df.repartitionByRange("conv_id", "order").withColumn(
        "range", F.spark_partition_id()
    )
    range_key = F.to_json(F.struct("conv_id", "range")).alias("stretch")
    partitioned = materialize(partitioned)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("range")
    )
    counts = partitioned.groupBy("conv_id", "range").count()
    offsets = counts.select(
        range_key, (cumulative_count - F.col("count")).alias("earlier")
    )
    rank_in_range = F.row_number().over(Window.partitionBy("stretch").orderBy("order"))
    joined = partitioned.select("*", range_key).join(offsets, "stretch")
    return joined.withColumn("position", F.col("earlier") + rank_in_range - 1)


def _call_errors(call: Column, tools: Mapping[str, Schema]) -> Column:
    def validate_arguments(arguments: Column) -> Column:
        error_code = F.when(arguments.isNull(), "malformed_arguments")
        for name, schema in tools.items():
            schema_error = F.when(
                ~matches_schema(arguments, schema), "invalid_arguments"
            )
            error_code = error_code.when(call["name"] == name, schema_error)
        return error_code.otherwise("unknown_tool")

    error = evaluate_once(parse_json_strict(call["arguments"]), validate_arguments)
    return F.array(error, F.when(call["stuck"], "dependency_cycle"))


def _canonical_call(call: Column) -> Column:
    """Canonicalise a call by parsing its arguments as a variant, which sorts their keys.

    Malformed arguments are kept as a JSON string.
    """
    arguments = F.coalesce(
        parse_json_strict(call["arguments"]), call["arguments"].cast("variant")
    )
    return F.struct(
        arguments.alias("arguments"), *[call[key].alias(key) for key in ("id", "name")]
    )
