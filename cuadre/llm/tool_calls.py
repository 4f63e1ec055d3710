"""Format tool-use conversations: link, order and validate tool calls with DataFrame operations.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. An assistant turn
may contain any number of calls, and a turn with the role ``tool`` contains one result::

    <tool_call>{"id": "b", "name": "add", "arguments": {"x": 1}, "depends_on": ["a"]}</tool_call>
    {"tool_call_id": "b", "content": 3}

No step collects a whole conversation, so conversations can be arbitrarily long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.corpus import clean_text, bind_once, store
from cuadre.llm.json_values import (
    canonical,
    get_json_path,
    parse_strict_json,
    schema_violations,
)
from cuadre.operators.dedup import first_per_key
from cuadre.operators.joins import skew_join, union_by_name
from cuadre.operators.sequences import PrecedingAggregate, OrderedGroups
from cuadre.sources.scratch import release

_CALL_BLOCK_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_CALL_KEY = ["conv_id", "call_id"]
_ORDER_COLUMNS = ["at", "level", "nth", "is_result"]


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message: ``conv_id``, ``position``, ``kind``, ``problems`` and ``json``.

    ``tools`` has each tool's ``name`` and the JSON schema of its ``parameters``. A turn's text
    comes first, then its calls in dependency order, with ties kept in source order. Each call is
    followed by the first later result with the same id. Invalid messages are flagged, not dropped:

    - A call can be flagged with ``malformed_call``, ``repeated_id``, ``unknown_tool``,
      ``no_result``, ``unknown_dependency`` (missing, or in a later turn), ``circular_dependency``
      (in or downstream of a cycle; these calls sort last), and any argument schema violations.
    - A result that matches no call keeps its position and is flagged with ``unlinked_result``.

    A null text is treated as empty and a null role as ``unknown``. Rows with a null ``conv_id``
    form one conversation, and a null turn sorts last. Distinct rows of the same turn are ordered
    by content hash, and exact duplicates are removed. Texts are never truncated, other columns
    are ignored, and empty input produces no messages.
    """
    turns = store(_deduplicate_turns(turns), "turns")
    calls = store(_validate_calls(_extract_calls(turns), tools), "calls")
    first_calls = first_per_key(
        calls.where("call_id IS NOT NULL"), _CALL_KEY, "at", "nth"
    )
    first_calls = store(
        first_calls.select(*_CALL_KEY, F.struct("at", "level", "nth").alias("owner")),
        "owners",
    )
    results = store(_join_first_call(_extract_results(turns), first_calls), "results")
    first_results = (
        results.where("at > owner.at")
        .groupBy(_CALL_KEY)
        .agg(F.min("at").alias("answer"))
    )

    messages = union_by_name(
        [
            _build_text_messages(turns),
            _build_call_messages(calls, first_calls, first_results),
            _build_result_messages(
                skew_join(results, first_results, _CALL_KEY, match_nulls=True)
            ),
        ]
    )
    messages = store(messages, "messages")
    numbered = OrderedGroups.of(messages, ["conv_id"], *_ORDER_COLUMNS).with_earlier(
        position=PrecedingAggregate.count()
    )
    release(turns, calls, first_calls, results, messages)
    return numbered.rows.select("conv_id", "position", "kind", "problems", "json")


def serialize_conversations(messages: DataFrame, part_size: int = 1000) -> DataFrame:
    """Serialize each conversation to canonical ``json``, with counts and distinct ``problems``.

    Conversations longer than ``part_size`` messages are split across rows numbered by ``part``.
    """
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    part = F.floor(F.col("position") / part_size).alias("part")
    return messages.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_json, ","), F.lit("]}")
        ).alias("json"),
    )


def _deduplicate_turns(turns: DataFrame) -> DataFrame:
    """Normalize and deduplicate turns, and add ``at``, their sort key within a conversation."""
    distinct_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        clean_text(turns).alias("text"),
    ).distinct()
    sort_key = "struct(turn IS NULL AS last, ifnull(turn, 0) AS turn, xxhash64(role, text) AS tie) AS at"
    return distinct_turns.selectExpr("conv_id", sort_key, "role", "text")


def _extract_calls(turns: DataFrame) -> DataFrame:
    """Return one row per call, with its index ``nth`` and dependency ``level`` within its turn."""

    def build_call_struct(raw: Column, call: Column) -> Column:
        arguments = F.coalesce(
            get_json_path(call, ".arguments"), F.parse_json(F.lit("{}"))
        )
        # Some logs store the arguments as a JSON-encoded string.
        decoded_arguments = parse_strict_json(get_json_path(arguments, "", "string"))
        dependencies = F.coalesce(
            get_json_path(call, ".depends_on", "array<string>"), F.array()
        )
        return F.struct(
            raw.alias("raw"),
            get_json_path(call, ".id", "string").alias("call_id"),
            get_json_path(call, ".name", "string").alias("name"),
            canonical(F.coalesce(decoded_arguments, arguments)).alias("arguments"),
            F.sort_array(F.array_distinct(F.array_compact(dependencies))).alias(
                "needs"
            ),
        )

    blocks = F.regexp_extract_all("text", F.lit(_CALL_BLOCK_PATTERN), 1)
    parsed_calls = F.transform(
        blocks,
        lambda raw: bind_once(
            parse_strict_json(raw), lambda c: build_call_struct(raw, c)
        ),
    )
    calls_with_levels = bind_once(
        parsed_calls,
        lambda calls: F.arrays_zip(calls.alias("call"), _levels(calls).alias("level")),
    )
    call_turns = turns.where(
        (F.col("role") == "assistant") & F.col("text").contains("<tool_call>")
    )
    exploded_df = call_turns.select(
        "conv_id",
        "at",
        F.size(blocks).alias("count"),
        F.posexplode(calls_with_levels).alias("nth", "entry"),
    )
    is_circular = (F.col("entry.level") == F.col("count")).alias("circular")
    return exploded_df.select(
        "conv_id", "at", "nth", "entry.level", is_circular, "entry.call.*"
    )


def _levels(calls: Column) -> Column:
    """Compute the topological level of each call in a turn using Kahn's algorithm.

    A call's level increases while it depends on a pending call. Calls from earlier turns count as
    resolved, so only calls in or downstream of a cycle reach a level equal to the number of calls.
    """

    def advance_level(levels: Column, level: Column) -> Column:
        def increment_blocked(pending_ids: Column) -> Column:
            def update_call_level(call: Column, call_level: Column) -> Column:
                return F.when(
                    F.arrays_overlap(call["needs"], pending_ids), level + 1
                ).otherwise(call_level)

            return F.zip_with(calls, levels, update_call_level)

        return bind_once(
            F.filter(calls["call_id"], lambda _, i: levels[i] == level),
            increment_blocked,
        )

    num_calls = F.size(calls)
    return F.aggregate(
        F.sequence(F.lit(0), num_calls - 1),
        F.array_repeat(F.lit(0), num_calls),
        advance_level,
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate each call in isolation and add ``problems``. Tools are deduplicated by name."""
    schemas = tools.groupBy("name").agg(
        F.coalesce(F.min("parameters"), F.lit("{}")).alias("schema")
    )
    violations = bind_once(
        F.struct(
            F.parse_json("arguments").alias("value"),
            F.parse_json("schema").alias("schema"),
        ),
        lambda parsed: schema_violations(parsed["value"], parsed["schema"]),
    )
    problems = (
        F.when(F.expr("call_id IS NULL OR name IS NULL"), F.lit(["malformed_call"]))
        .when(F.col("schema").isNull(), F.lit(["unknown_tool"]))
        .otherwise(violations)
    )
    return (
        skew_join(calls, schemas, "name")
        .withColumn("problems", problems)
        .drop("schema")
    )


def _extract_results(turns: DataFrame) -> DataFrame:
    """Extract each result's ``call_id`` and canonical ``content``, falling back to the raw text."""
    parsed_df = turns.where("role = 'tool'").withColumn(
        "result", parse_strict_json(F.col("text"))
    )
    content = F.coalesce(
        get_json_path(F.col("result"), ".content"), F.col("text").cast("variant")
    )
    call_id = get_json_path(F.col("result"), ".tool_call_id", "string")
    return parsed_df.select(
        "conv_id", "at", call_id.alias("call_id"), canonical(content).alias("content")
    )


def _join_first_call(df: DataFrame, first_calls: DataFrame) -> DataFrame:
    """Hash-join each row to the first call with its id. ``first_calls`` has one row per key."""
    return skew_join(df, first_calls.hint("shuffle_hash"), _CALL_KEY, match_nulls=True)


def _build_text_messages(turns: DataFrame) -> DataFrame:
    has_calls = (F.col("role") == "assistant") & F.col("text").contains("<tool_call>")
    text_without_calls = F.btrim(
        F.regexp_replace("text", _CALL_BLOCK_PATTERN, ""), F.lit(" \t\r\n")
    )
    text_turns = turns.withColumn(
        "content", F.when(has_calls, text_without_calls).otherwise(F.col("text"))
    )
    text_turns = text_turns.where(
        (F.col("role") != "tool") & (~has_calls | (F.col("content") != ""))
    )
    return text_turns.select(
        "conv_id", "at", *_message_columns("text", _problem_flags(), "content", "role")
    )


def _build_call_messages(
    calls: DataFrame, first_calls: DataFrame, first_results: DataFrame
) -> DataFrame:
    row_key = ["conv_id", "at", "nth"]
    dependencies = _join_first_call(
        calls.select(*row_key, F.explode("needs").alias("call_id")), first_calls
    )
    unresolved_df = (
        dependencies.where("owner IS NULL OR owner.at > at").select(row_key).distinct()
    )
    linked_df = skew_join(
        _join_first_call(calls, first_calls), first_results, _CALL_KEY, match_nulls=True
    )
    linked_df = skew_join(
        linked_df,
        unresolved_df.withColumn("unmet", F.lit(True)),
        row_key,
        match_nulls=True,
    )

    is_first_call = F.expr("at = owner.at AND nth = owner.nth")
    problems = _problem_flags(
        repeated_id=~is_first_call,
        no_result=is_first_call & F.col("answer").isNull(),
        unknown_dependency=F.col("unmet"),
        circular_dependency=F.col("circular"),
    )
    is_malformed = F.array_contains("problems", "malformed_call")
    call = F.expr(
        "struct(parse_json(arguments) AS arguments, needs AS depends_on, call_id AS id, name)"
    )
    fields = [
        F.when(is_malformed, F.col("raw")).alias("content"),
        F.lit("assistant").alias("role"),
        F.when(~is_malformed, call).alias("tool_call"),
    ]
    message_cols = _message_columns("call", F.concat("problems", problems), *fields)
    return linked_df.select("conv_id", "at", "level", "nth", *message_cols)


def _build_result_messages(results: DataFrame) -> DataFrame:
    is_linked = F.col("at").eqNullSafe(F.col("answer"))
    fields = [
        F.parse_json("content").alias("content"),
        F.lit("tool").alias("role"),
        F.col("call_id").alias("tool_call_id"),
    ]
    return results.select(
        "conv_id",
        F.when(is_linked, F.col("owner.at")).otherwise(F.col("at")).alias("at"),
        *(
            F.when(is_linked, F.col("owner")[name]).alias(name)
            for name in ("level", "nth")
        ),
        F.lit(True).alias("is_result"),
        *_message_columns(
            "result", _problem_flags(unlinked_result=~is_linked), *fields
        ),
    )


def _message_columns(
    kind: str, problems: Column, *fields: Column | str
) -> list[Column]:
    """Build the message columns. Pass ``fields`` sorted by name; null fields are omitted."""
    json = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return [
        F.lit(kind).alias("kind"),
        F.sort_array(problems).alias("problems"),
        json.alias("json"),
    ]


def _problem_flags(**conditions: Column) -> Column:
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.array_compact(names.cast("array<string>"))
