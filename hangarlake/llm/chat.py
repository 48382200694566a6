"""Convert logged chat messages into training transcripts in which every tool result follows its call."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hangarlake.llm.tool_arguments import (
    to_canonical_json,
    parse_json,
    find_result_references,
    require_supported_schema,
    find_schema_violations,
)
from hangarlake.operators.joins import lookup
from hangarlake.sources.scratch import materialize

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
_PREPARED_SCHEMA = (
    "conv_id bigint, turn bigint, message bigint, json string, problems array<string>,"
    " calls array<string>, needs array<string>, answers string"
)
_MESSAGE_BATCH_SIZE = 1024


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping] | None = None,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build one canonical JSON ``transcript`` per ``conv_id`` and ``part``, with counts, ``problems`` and ``valid``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, and may have ``tool_calls`` (of
    :data:`CALLS_TYPE`) and, on tool results, ``tool_call_id``. ``tools`` maps each tool name to the JSON
    Schema of its arguments. In arguments, ``{"$result": id}`` references the result of another call.

    Results are joined to their calls on conversation and call id, regardless of log position. The calls in a
    message are sorted in dependency order, and their results follow the message in the same order.
    Invalid messages are never dropped. Validation errors are reported in ``problems`` as ``unknown_role``,
    ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments``, ``missing_call_id``,
    ``duplicate_call_id``, ``circular_dependency``, ``unresolved_reference`` (no matching earlier call),
    ``unanswered_call``, ``orphan_result``, ``repeated_result`` or ``unplaced_message``.

    Each part covers ``turns_per_part`` turns, so long conversations are distributed across tasks. A result
    is always assigned to the same part as its call. A message with a null ``conv_id`` or ``turn`` gets its own
    part with a negative number. Identical rows are deduplicated, distinct messages in the same turn are ordered
    by content hash, and null text is treated as empty. Other columns are ignored; empty input gives empty output.
    """
    tools = dict(tools or {})
    for schema in tools.values():
        require_supported_schema(schema)
    typed_messages = _typed(messages)
    uses_tools = F.expr("tool_calls is not null or tool_call_id is not null")
    # Messages without tool calls or results skip the join, so their text is shuffled only once, during aggregation.
    plain_messages = _prepare_messages(typed_messages.where(~uses_tools), tools)
    tool_messages = materialize(
        _prepare_messages(typed_messages.where(uses_tools).distinct(), tools)
    )
    calls = tool_messages.selectExpr(
        "conv_id", "turn", "message", "posexplode(calls) as (step, id)"
    ).selectExpr(
        "'call' as kind", "conv_id", "id", "struct(turn, message, step) as place"
    )
    first_calls = calls.groupBy("conv_id", "id").agg(F.min("place").alias("call"))

    position_expr = (
        "named_struct('turn', turn, 'message', message, 'step', -1) as place"
    )
    message_exprs = (
        "'message' as kind",
        "conv_id",
        "answers as id",
        position_expr,
        "json",
        "problems",
        "calls",
    )
    dependencies = tool_messages.selectExpr(
        "'need' as kind", "conv_id", "explode(needs) as id", position_expr
    )
    call_refs = _union_by_name(
        tool_messages.selectExpr(*message_exprs), dependencies, calls
    ).where("id is not null")
    joined = _union_by_name(
        lookup(call_refs, first_calls.hint("shuffle_hash"), ["conv_id", "id"]),
        plain_messages.union(tool_messages.where("answers is null")).selectExpr(
            *message_exprs
        ),
    )

    reference_problem_expr = """case
        when kind = 'message' and call is null then 'orphan_result: ' || id
        when kind = 'call' and place != call then 'duplicate_call_id: ' || id
        when kind = 'need' and (call is null or call > place) then 'unresolved_reference: ' || id end"""
    positioned = joined.selectExpr(
        "conv_id",
        "if(kind = 'message', coalesce(call, place), place) as place",
        "place as logged_at",
        "json",
        f"array_compact(array_append(coalesce(problems, array()), {reference_problem_expr})) as problems",
        "calls",
        "if(kind = 'message' and call is not null, id, null) as answered",
    )
    return _assemble_transcripts(positioned, turns_per_part)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _typed(messages: DataFrame) -> DataFrame:
    columns = {name.lower() for name in messages.columns}
    calls_expr = (
        "transform(tool_calls, c -> struct(c.id, c.name, c.arguments))"
        if "tool_calls" in columns
        else "null"
    )
    return messages.selectExpr(
        "bigint(conv_id) as conv_id",
        "bigint(turn) as turn",
        "string(role) as role",
        "coalesce(make_valid_utf8(text), '') as text",
        f"nullif(cast({calls_expr} as {CALLS_TYPE}), array()) as tool_calls",
        f"string({'tool_call_id' if 'tool_call_id' in columns else 'null'}) as tool_call_id",
    )


def _prepare_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Parse, validate and serialize each message independently. ``message`` holds its content hash."""
    schema = to_arrow_schema(StructType.fromDDL(_PREPARED_SCHEMA))

    def prepare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MESSAGE_BATCH_SIZE):
                rows = batch[start : start + _MESSAGE_BATCH_SIZE].to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row | _parse_message(row, tools) for row in rows], schema
                )

    content_hash = F.xxhash64(
        F.to_json(F.struct("role", "text", "tool_calls", "tool_call_id"))
    )
    return messages.withColumn("message", content_hash).mapInArrow(
        prepare_batches, _PREPARED_SCHEMA
    )


def _parse_message(row: dict, tools: Mapping[str, Mapping]) -> dict:
    problems, message = [], {"role": row["role"], "content": row["text"]}
    if row["role"] not in ("system", "developer", "user", "assistant", "tool"):
        problems.append(f"unknown_role: {to_canonical_json(row['role'])}")
    if row["tool_call_id"] is not None:
        message["tool_call_id"] = row["tool_call_id"]
    elif row["role"] == "tool":
        problems.append("missing_call_id")

    calls = [
        _parse_tool_call(call, tools, problems) for call in row["tool_calls"] or ()
    ]
    ids = [call["id"] for call in calls]
    dependencies = [find_result_references(call["arguments"]) for call in calls]
    order = topological_sort(ids, dependencies)
    blocked_by_cycle = sorted(set(range(len(calls))) - set(order))
    problems += [f"circular_dependency: {ids[index]}" for index in blocked_by_cycle]
    if calls:
        message["tool_calls"] = [calls[index] for index in order + blocked_by_cycle]
    return {
        "json": to_canonical_json(message),
        "problems": problems,
        "calls": [ids[index] for index in order + blocked_by_cycle] or None,
        "needs": sorted(set().union(*dependencies) - set(ids)),
        "answers": row["tool_call_id"],
    }


def _parse_tool_call(
    call: dict, tools: Mapping[str, Mapping], problems: list[str]
) -> dict:
    """Return the call with parsed JSON arguments, or unchanged if they are malformed. Append errors to ``problems``."""
    if call["id"] is None:
        problems.append("missing_call_id")
    if call["name"] not in tools:
        problems.append(f"unknown_tool: {call['id']}")
    try:
        arguments = parse_json(call["arguments"] or "{}")
    except ValueError:
        problems.append(f"malformed_arguments: {call['id']}")
        return call
    violations = find_schema_violations(arguments, tools.get(call["name"], True))
    problems += [
        f"invalid_arguments: {call['id']}: {violation}" for violation in violations
    ]
    return call | {"arguments": arguments}


def topological_sort(
    ids: Sequence[str | None], dependencies: Sequence[set[str]]
) -> list[int]:
    """Return call indices in topological order, with ties in input order. Omit calls in or downstream of a cycle."""
    index_by_id = {call_id: index for index, call_id in reversed(list(enumerate(ids)))}
    dependents = defaultdict(list)
    in_degree = [0] * len(ids)
    for index, dependency_ids in enumerate(dependencies):
        for call_id in dependency_ids & index_by_id.keys():
            dependents[index_by_id[call_id]].append(index)
            in_degree[index] += 1
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    return order


def _assemble_transcripts(positioned: DataFrame, turns_per_part: int) -> DataFrame:
    part_expr = f"""if(
        conv_id is null or place.turn is null,
        -1 - shiftrightunsigned(xxhash64(place.turn, place.message), 1),
        greatest(place.turn, 0) div {turns_per_part})"""
    aggregated = positioned.groupBy("conv_id", F.expr(part_expr).alias("part")).agg(
        F.expr(
            "sort_array(collect_set(if(json is null, null, struct(place, logged_at, json)))).json as messages"
        ),
        F.expr("flatten(collect_set(problems)) as problems"),
        F.expr("flatten(collect_list(calls)) as calls"),
        F.expr("sort_array(collect_list(answered)) as answered"),
    )
    problems_expr = """sort_array(array_distinct(concat(
        problems,
        transform(array_except(array_compact(calls), answered), id -> 'unanswered_call: ' || id),
        transform(filter(answered, (id, i) -> id = get(answered, i + 1)), id -> 'repeated_result: ' || id),
        if(part < 0, array('unplaced_message'), array()))))"""
    return aggregated.selectExpr(
        "conv_id",
        "part",
        "size(messages) as n_messages",
        "size(calls) as n_calls",
        "size(array_distinct(answered)) as n_answered",
        f"{problems_expr} as problems",
        """'{"messages":[' || array_join(messages, ',') || ']}' as transcript""",
    ).withColumn("valid", F.size("problems") == 0)
