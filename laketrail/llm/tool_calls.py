"""Convert chat logs with tool calls into validated, canonical JSON.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Assistant turns may
contain calls, and tool turns may contain their results:

    <tool_call>{"id": "b", "name": "open", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_response>{"id": "b", "content": ...}</tool_response>

Each turn is parsed in Python, and results are matched to calls with a hash join on the id. A small
conversation is joined in memory by the task that collects it, so its text is shuffled once and
never materialized. A large one uses a distributed join, so it never has to fit in a single task.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from laketrail.llm.batches import ROW_OVERHEAD, batched_udf
from laketrail.llm.documents import identity, sanitize_text
from laketrail.llm.json_values import (
    Schema,
    canonical,
    check_schema,
    parse_object,
    iter_violations,
)
from laketrail.relational.joins import join_lookup
from laketrail.relational.windows import with_exclusive_prefix_sum
from laketrail.sources.scratch import materialize, materialize_and_count

MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"

# The tag parsed for each role. Under any other role, the tag is treated as plain text.
TAG_BY_ROLE = {"assistant": "tool_call", "tool": "tool_response"}

# Conversations are split into parts of about this size to keep row size bounded.
PART_BYTES = 2**22

# Maximum total size of a conversation's turns that a single task may collect.
GATHER_BYTES = 2**22

_ITEMS_SCHEMA = """array<struct<
    type: string, call_id: string, name: string, level: int, index: int, awaited: array<string>,
    json: string, errors: array<string>
>>"""
_PARTS_SCHEMA = """array<struct<
    part: long, json: string, n_messages: long, n_calls: long, n_results: long,
    errors: array<string>, valid: boolean
>>"""


def format_conversations(
    turns: DataFrame,
    tools: Mapping[str, Schema],
    part_bytes: int = PART_BYTES,
    gather_bytes: int = GATHER_BYTES,
) -> DataFrame:
    """Run a cheaper equivalent of ``link_tool_calls`` followed by ``render_conversations``.

    The output is identical, including edge cases. ``gather_bytes`` controls where a conversation
    is linked but does not affect the result. Computing conversation sizes takes one extra scan.
    """
    for schema in tools.values():
        check_schema(schema)
    normalized = _normalize_turns(turns)
    turn_bytes = (
        F.octet_length("text").cast("long") + F.octet_length("role") + ROW_OVERHEAD
    )
    conv_sizes = normalized.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    large_convs, n_large = materialize_and_count(
        conv_sizes.where(F.col("size") > gather_bytes).select(
            F.struct("conv_id").alias("conv")
        )
    )
    if n_large == 0:
        return _format_small_conversations(normalized, tools, part_bytes)
    items = link_tool_calls(
        join_lookup(normalized, large_convs, ["conv"], "left_semi"), tools
    )
    small_convs = _format_small_conversations(
        join_lookup(normalized, large_convs, ["conv"], "left_anti"), tools, part_bytes
    )
    return small_convs.unionByName(render_conversations(items, part_bytes))


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message, call and result, with ``position`` as a topological sort key.

    The columns are ``conv_id``, ``position``, ``type``, ``call_id``, the tool's ``name``, canonical
    ``json`` and ``errors``. A turn's text sorts first, then its calls with no dependencies, their
    results (wherever they were logged), the calls that depend on those, and so on. ``tools`` maps
    each tool name to the JSON Schema of its arguments.

    Invalid items are kept and flagged in ``errors``: malformed_tag, unknown_tool,
    invalid_arguments, dependency_cycle, unknown_dependency (no such call in this or an earlier
    turn), duplicate_call, missing_result, duplicate_result and orphan_result.

    Null text is treated as empty and a null role as "unknown". Rows with a null ``conv_id`` form one
    conversation. Null turns sort last, ties are broken by a hash of role and text, and duplicate
    rows become duplicate turns. Extra columns are ignored, and empty input produces empty output.
    """
    for schema in tools.values():
        check_schema(schema)
    keyed_turns = _normalize_turns(turns).withColumn(
        "turn", _turn_key(F.struct("turn", "role", "text"))
    )
    has_tag = F.col("role").isin(*TAG_BY_ROLE) & F.col("text").contains("<tool_")
    tagged_items = materialize(_extract_items(keyed_turns.where(has_tag), tools))
    is_message = F.col("type") == MESSAGE
    messages = _extract_items(keyed_turns.where(~has_tag), tools).union(
        tagged_items.where(is_message)
    )
    linked_items = _link_items(tagged_items.where(~is_message))
    columns = ["conv.conv_id", "position", "type", "call_id", "name", "json", "errors"]
    return messages.select(*columns).union(linked_items.select(*columns))


def render_conversations(items: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Aggregate ``link_tool_calls`` rows into a canonical ``json`` array per ``conv_id`` and ``part``.

    Parts ascend from 0, and only conversations larger than ``part_bytes`` are split. Each row has
    ``n_messages``, ``n_calls`` and ``n_results`` counts, lists its distinct ``errors``, and is
    ``valid`` if there are none. The input is scanned twice.
    """
    keyed_items = items.withColumn("conv", F.struct("conv_id"))
    item_bytes = F.octet_length("json").cast("long")
    conv_sizes = keyed_items.groupBy("conv").agg(F.sum(item_bytes).alias("size"))
    large_convs, n_large = materialize_and_count(
        conv_sizes.where(F.col("size") > part_bytes).select("conv")
    )
    items_with_part = keyed_items.withColumn("part", F.lit(0).cast("long"))
    if n_large:
        split_convs = with_exclusive_prefix_sum(
            join_lookup(keyed_items, large_convs, ["conv"], "left_semi"),
            ["conv"],
            ["position"],
            item_bytes,
            "part",
        ).withColumn("part", F.floor(F.col("part") / part_bytes))
        items_with_part = join_lookup(
            items_with_part, large_convs, ["conv"], "left_anti"
        ).unionByName(split_convs)
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    errors = F.sort_array(F.array_distinct(F.flatten(F.collect_set("errors"))))
    return items_with_part.groupBy("conv_id", "part").agg(
        F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias("json"),
        F.count_if(F.col("type") == MESSAGE).alias("n_messages"),
        F.count_if(F.col("type") == CALL).alias("n_calls"),
        F.count_if(F.col("type") == RESULT).alias("n_results"),
        errors.alias("errors"),
        (F.size(errors) == 0).alias("valid"),
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    """Select the input columns, fill null roles and text, and add the non-null join key ``conv``."""
    return turns.select(
        "conv_id",
        F.struct("conv_id").alias("conv"),
        "turn",
        F.coalesce(F.make_valid_utf8("role"), F.lit("unknown")).alias("role"),
        sanitize_text("text").alias("text"),
    )


def _turn_key(turn: Column) -> Column:
    return identity(turn["turn"], F.struct(turn["role"], turn["text"]))


def _rowwise_udf(
    row_fn: Callable[..., list[dict]], return_type: str
) -> Callable[..., Column]:
    """Build a ``batched_udf`` that applies ``row_fn`` to each row's values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(row_fn, *[column.to_pylist() for column in columns])), arrow_type
        )

    return batched_udf(lambda: process_batch, return_type)


def _format_small_conversations(
    turns: DataFrame, tools: Mapping[str, Schema], part_bytes: int
) -> DataFrame:
    """Build the output parts for conversations known to fit in a single task."""
    collected_turns = F.collect_list(F.struct("turn", "role", "text"))
    keyed_turns = F.transform(
        collected_turns, lambda turn: F.struct(_turn_key(turn), turn.alias("turn"))
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(keyed_turns)["turn"].alias("turns")
    )
    format_udf = _rowwise_udf(
        partial(_format_turns, tools=dict(tools), part_bytes=part_bytes), _PARTS_SCHEMA
    )
    columns = map(F.col, ["turns.text", "turns.role", "turns.turn"])
    return conversations.select("conv_id", F.inline(format_udf(*columns)))


def _extract_items(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Explode each turn into items. ``position`` holds the logical order, then the log order."""
    parse_udf = _rowwise_udf(partial(_parse_turn, tools=dict(tools)), _ITEMS_SCHEMA)
    parsed = parse_udf(F.col("text"), F.col("role"))
    log_position = F.struct(
        "turn", "level", (F.col("type") == RESULT).alias("answers"), "index"
    )
    position = F.struct(log_position.alias("belongs"), log_position.alias("logged"))
    items = turns.select("conv", "turn", F.inline(parsed))
    return items.withColumn("position", position).drop("turn", "level", "index")


def _link_items(items: DataFrame) -> DataFrame:
    """Position each result after the first call with its id, and add cross-turn validation errors."""
    is_call = F.col("type") == CALL
    join_keys = ["conv", "call_id"]
    call = F.struct(F.col("position.logged").alias("at"), "name")
    call_stats = items.groupBy(*join_keys).agg(
        F.min(F.when(is_call, call)).alias("call"),
        F.count_if(is_call).alias("n_calls"),
        F.count_if(~is_call).alias("n_results"),
    )
    call_lookup = materialize(call_stats).hint("shuffle_hash")

    dependencies = items.select(
        "conv", "position", F.explode("awaited").alias("call_id")
    )
    is_resolved = F.col("call.at.turn") < F.col("position.logged.turn")
    unresolved = join_lookup(dependencies, call_lookup, join_keys, "left").where(
        ~is_resolved.eqNullSafe(True)
    )
    blocked_calls = materialize(
        unresolved.select("conv", "position", F.lit(True).alias("stuck")).distinct()
    )

    def flag_error(name: str, condition: Column) -> Column:
        return F.when(condition, name)

    link_errors = F.array(
        flag_error("unknown_dependency", F.col("stuck")),
        flag_error("duplicate_call", is_call & (F.col("n_calls") > 1)),
        flag_error("missing_result", is_call & (F.col("n_results") == 0)),
        flag_error("duplicate_result", ~is_call & (F.col("n_results") > 1)),
        flag_error("orphan_result", ~is_call & (F.col("n_calls") == 0)),
    )
    result_position = F.when(
        ~is_call, F.col("call.at").withField("answers", F.lit(True))
    )
    logical_position = F.coalesce(result_position, F.col("position.belongs"))
    joined = join_lookup(
        join_lookup(items, blocked_calls, ["conv", "position"], "left"),
        call_lookup,
        join_keys,
    )
    return joined.withColumns(
        {
            "position": F.col("position").withField("belongs", logical_position),
            "name": F.coalesce("name", "call.name"),
            "errors": F.concat("errors", F.array_compact(link_errors)),
        }
    )


def _format_turns(
    texts: list[str],
    roles: list[str],
    numbers: list,
    tools: Mapping[str, Schema],
    part_bytes: int,
) -> list[dict]:
    """Build one conversation's parts from its sorted turns. Duplicate turns share a rank."""
    items = [
        item | {"logged": (rank, item["level"], item["type"] == RESULT, item["index"])}
        for rank, (_, identical_turns) in enumerate(
            groupby(zip(texts, roles, numbers, strict=True))
        )
        for text, role, _ in identical_turns
        for item in _parse_turn(text, role, tools)
    ]
    _link_items_in_memory(items)
    parts, byte_offset = defaultdict(list), 0
    for item in sorted(items, key=itemgetter("belongs", "logged")):
        parts[byte_offset // part_bytes].append(item)
        byte_offset += len(item["json"].encode())
    return [
        _build_part(part_number, part_items)
        for part_number, part_items in parts.items()
    ]


def _link_items_in_memory(items: list[dict]) -> None:
    """Link one conversation in place like ``_link_items``, using an in-memory hash join."""
    calls = defaultdict(list)
    for item in sorted(items, key=itemgetter("logged")):
        item["belongs"] = item["logged"]
        if item["type"] == CALL:
            calls[item["call_id"]].append(item["logged"])
    result_counts = Counter(item["call_id"] for item in items if item["type"] == RESULT)
    for item in (item for item in items if item["type"] != MESSAGE):
        call_positions = calls.get(item["call_id"], [])
        n_results = result_counts[item["call_id"]]
        if item["type"] == CALL:
            turn_start = item["logged"][:1]
            resolved = (
                dep_id in calls and calls[dep_id][0] < turn_start
                for dep_id in item["awaited"]
            )
            error_flags = {
                "unknown_dependency": not all(resolved),
                "duplicate_call": len(call_positions) > 1,
                "missing_result": n_results == 0,
            }
        else:
            error_flags = {
                "duplicate_result": n_results > 1,
                "orphan_result": not call_positions,
            }
            if call_positions:
                rank, level, _, index = call_positions[0]
                item["belongs"] = rank, level, True, index
        item["errors"] += [name for name, has_error in error_flags.items() if has_error]


def _build_part(part_number: int, items: list[dict]) -> dict:
    types = [item["type"] for item in items]
    errors = sorted({error for item in items for error in item["errors"]})
    return {
        "part": part_number,
        "json": f"[{','.join(item['json'] for item in items)}]",
        "n_messages": types.count(MESSAGE),
        "n_calls": types.count(CALL),
        "n_results": types.count(RESULT),
        "errors": errors,
        "valid": not errors,
    }


def _parse_turn(text: str, role: str, tools: Mapping[str, Schema]) -> list[dict]:
    parse_item = (
        partial(_parse_call, tools=tools) if role == "assistant" else _parse_result
    )
    text_segments = []
    items = []
    has_malformed_tag = False
    for segment, body in (
        _split_at_tags(text, TAG_BY_ROLE[role])
        if role in TAG_BY_ROLE
        else [(text, None)]
    ):
        if body is not None and (item := parse_item(parse_object(body) or {})):
            items.append(item | {"index": len(items)})
        else:
            text_segments.append(segment)
            has_malformed_tag |= body is not None
    if role == "assistant":
        _assign_levels(items)
    content = "".join(text_segments).strip() if items else text
    if not content and items:
        return items
    message = {
        "type": MESSAGE,
        "level": -1,
        "index": 0,
        "json": canonical({"type": MESSAGE, "role": role, "content": content}),
        "errors": ["malformed_tag"] if has_malformed_tag else [],
    }
    return [message, *items]


def _split_at_tags(text: str, tag: str) -> Iterator[tuple[str, str | None]]:
    """Yield (raw segment, tag body) pairs. The body is None for plain text."""
    open_tag, close_tag = f"<{tag}>", f"</{tag}>"
    leading_text, *sections = text.split(open_tag)
    yield leading_text, None
    for section in sections:
        body, matched_close_tag, trailing_text = section.rpartition(close_tag)
        yield open_tag + body + matched_close_tag, body
        yield trailing_text, None


def _parse_call(fields: dict, tools: Mapping[str, Schema]) -> dict | None:
    call_id = fields.get("id")
    name = fields.get("name")
    arguments, dependencies = fields.get("arguments", {}), fields.get("depends_on", [])
    if isinstance(arguments, str):
        arguments = parse_object(arguments)
    if not (isinstance(arguments, dict) and isinstance(dependencies, list)):
        return None
    if not all(isinstance(value, str) for value in [call_id, name, *dependencies]):
        return None
    dependencies = sorted(set(dependencies))
    errors = [
        f"invalid_arguments {violation}"
        for violation in iter_violations(arguments, tools.get(name, True))
    ]
    return {
        "type": CALL,
        "call_id": call_id,
        "name": name,
        "awaited": dependencies,
        "json": canonical(
            fields | {"type": CALL, "arguments": arguments, "depends_on": dependencies}
        ),
        "errors": errors if name in tools else ["unknown_tool"],
    }


def _parse_result(fields: dict) -> dict | None:
    if not isinstance(fields.get("id"), str):
        return None
    result_json = canonical({"content": None} | fields | {"type": RESULT})
    return {
        "type": RESULT,
        "call_id": fields["id"],
        "level": 0,
        "json": result_json,
        "errors": [],
    }


def _assign_levels(calls: list[dict]) -> None:
    """Assign topological levels to one turn's calls in place, using Kahn's algorithm.

    Calls in or downstream of a cycle come last. Only ids from outside the turn remain in ``awaited``.
    """
    turn_call_ids = {call["call_id"] for call in calls}
    dependents, in_degree = defaultdict(list), []
    for call in calls:
        local_deps = turn_call_ids.intersection(call["awaited"])
        call["awaited"] = [
            call_id for call_id in call["awaited"] if call_id not in local_deps
        ]
        in_degree.append(len(local_deps))
        for call_id in local_deps:
            dependents[call_id].append(call)
    level = 0
    ready = [call for call in calls if in_degree[call["index"]] == 0]
    while ready:
        next_ready = []
        for call in ready:
            call["level"] = level
            for dependent in dependents.pop(call["call_id"], []):
                in_degree[dependent["index"]] -= 1
                if in_degree[dependent["index"]] == 0:
                    next_ready.append(dependent)
        level, ready = level + 1, next_ready
    for call in calls:
        if "level" not in call:
            call["level"] = level
            call["errors"].append("dependency_cycle")
