"""Format tool-calling chats: link calls to results, order and validate them, and emit canonical JSON.

Assistant messages contain calls and tool messages contain results, in any order and any number of turns apart::

    <tool_call>{"id": "b", "name": "convert", "arguments": {"to": "EUR"}, "depends_on": ["a"]}</tool_call>
    <tool_response>{"id": "b", "content": 9.3}</tool_response>

A call can depend on calls in the same or an earlier message. Reordering and cycles are therefore local to one
message, whose calls are topologically sorted into layers. Cross-message references are resolved by a hash join on
the call id, so a conversation never has to fit in one task. Plain text is shuffled only once, to assign positions.
"""

import graphlib
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowsteward.llm.json_values import (
    canonical,
    prepare_schema,
    parse_object,
    iter_violations,
)
from rowsteward.llm.words import split_batches, map_text_batches
from rowsteward.operators.joins import lookup_join, salted_join
from rowsteward.operators.ordered import RunningSum, with_running_aggregates
from rowsteward.plans.checkpoints import write_scratch_table

# A truncated block with no closing tag extends to the end of its message.
_BLOCK_PATTERNS = {
    "assistant": re.compile(r"<tool_call>(.*?)(?:</tool_call>|\Z)", re.DOTALL),
    "tool": re.compile(r"<tool_response>(.*?)(?:</tool_response>|\Z)", re.DOTALL),
}

_EVENT_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "turn", "message", "layer", "slot"], pa.int64())
    | dict.fromkeys(["role", "kind", "call_id", "tool", "json"], pa.string())
    | dict.fromkeys(["needs", "problems"], pa.list_(pa.string()))
)

# Call ids can be reused, so a call's key also includes the number of earlier calls with the same id.
_CALL_ID_KEYS = ("conversation", "call_id")
_CALL_USE_KEYS = (*_CALL_ID_KEYS, "use")

_MAX_CACHED_MESSAGES = 200_000


def format_chats(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per text, call and result, with its 0-based conversation ``position`` and canonical ``json``.

    ``tools`` maps each tool name to the JSON Schema of its arguments. A message's text comes first, then each
    layer of its calls, followed by that layer's results. The other columns are ``conv_id``, ``turn``, ``role``,
    ``kind``, ``call_id``, ``tool`` and ``problems``. Invalid records are kept and flagged in ``problems`` with
    ``malformed``, ``unknown_tool``, ``path:keyword`` (argument schema violation), ``dependency_cycle``,
    ``missing_dependency``, ``duplicate_id``, ``unanswered``, ``orphan`` or ``duplicate_result``. A result is matched
    to the latest preceding call with its id, falling back to the first call with that id. JSON nested more than
    64 levels deep is malformed, and schemas with unsupported keywords are rejected.

    Input rows are deduplicated. Messages within a turn are identified and ordered by a 64-bit content hash, and
    null turns sort last. Rows with a null ``conv_id`` form their own conversation, and a null role or text is
    serialized as JSON null. Empty input yields no rows. Processing time is linear in message length.
    """
    schemas = {name: prepare_schema(schema) for name, schema in tools.items()}
    key_cols = (col(name).cast("bigint") for name in ("conv_id", "turn"))
    hashed = messages.select(
        *key_cols,
        "role",
        "text",
        xxhash64(isnull("role"), "role", "text").alias("message"),
    )
    events = write_scratch_table(
        map_text_batches(
            hashed,
            partial(_parse_message_batches, schemas),
            from_arrow_schema(_EVENT_SCHEMA),
        )
    )
    sort_key = struct(
        isnull("turn").alias("is_last"), "turn", "message", "layer", "slot"
    )
    events = events.withColumns({"conversation": struct("conv_id"), "place": sort_key})

    unlinked = events.where(col("call_id").isNull()).withColumn("anchor", col("place"))
    anchored = unlinked.unionByName(
        write_scratch_table(
            _link_calls_and_results(events.where(col("call_id").isNotNull()))
        )
    )
    position_agg = {"position": RunningSum(lit(1))}
    numbered = with_running_aggregates(
        anchored, ["conversation"], ["anchor", "place"], position_agg, drop_copies=True
    )
    return numbered.select(
        "conv_id",
        "position",
        "turn",
        "role",
        "kind",
        "call_id",
        "tool",
        "problems",
        "json",
    )


def _link_calls_and_results(events: DataFrame) -> DataFrame:
    """Join each event to its call and first result, flag linkage errors, and anchor results after their call."""
    is_call = col("kind") == "call"
    sort_key = col("place")
    columns = events.columns
    counted = with_running_aggregates(
        events,
        _CALL_ID_KEYS,
        ["place"],
        {"use": RunningSum(is_call.cast("int"))},
        drop_copies=True,
    )
    events = write_scratch_table(
        counted.withColumn("use", greatest(col("use") - (~is_call).cast("int"), lit(0)))
    )
    call_lookup = events.groupBy(*_CALL_USE_KEYS).agg(
        F.min(when(is_call, struct("place", "tool"))).alias("call"),
        F.min(when(~is_call, sort_key)).alias("answer"),
    )
    call_lookup = write_scratch_table(call_lookup).hint("shuffle_hash")
    call_sort_key = col("call.place")
    first_use = lit(0).cast("bigint").alias("use")
    deps = events.select(
        "conversation", "place", explode("needs").alias("call_id"), first_use
    )
    missing_deps = salted_join(deps, call_lookup, _CALL_USE_KEYS, "left").where(
        call_sort_key.isNull() | (call_sort_key > sort_key)
    )
    blocked = missing_deps.select(
        "conversation", "place", lit(True).alias("is_blocked")
    ).distinct()

    error_conditions = {
        "missing_dependency": col("is_blocked"),
        "duplicate_id": is_call & (col("use") > 0),
        "unanswered": is_call & col("answer").isNull(),
        "orphan": call_sort_key.isNull(),
        "duplicate_result": ~is_call & (sort_key != col("answer")),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    result_anchor = when(
        ~is_call, call_sort_key.withField("layer", call_sort_key["layer"] + 1)
    )
    return (
        lookup_join(
            salted_join(events, call_lookup, _CALL_USE_KEYS),
            blocked,
            ["conversation", "place"],
            "left",
            like=events,
        )
        .withColumns(
            {
                "tool": when(is_call, col("tool")).otherwise(col("call.tool")),
                "problems": concat("problems", problems),
            }
        )
        .select(*columns, coalesce(result_anchor, sort_key).alias("anchor"))
    )


def _parse_message_batches(
    tools: dict, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse messages into events, with best-effort per-task deduplication to limit skew from heavily repeated rows."""
    seen = set()
    for chunk in split_batches(batches):
        messages = {
            (row["conv_id"], row["turn"], row["message"]): row
            for row in chunk.to_pylist()
        }
        events = [
            {**message, "layer": 0, "slot": slot, "needs": [], "problems": [], **event}
            for key, message in messages.items()
            if key not in seen
            for slot, event in enumerate(
                _parse_message_events(message["role"], message["text"], tools)
            )
        ]
        if len(seen) > _MAX_CACHED_MESSAGES:
            seen.clear()
        seen.update(messages)
        yield pa.RecordBatch.from_pylist(events, _EVENT_SCHEMA)


def _parse_message_events(
    role: str | None, text: str | None, tools: dict
) -> Iterator[dict]:
    parts = (
        _BLOCK_PATTERNS[role].split(text)
        if text and role in _BLOCK_PATTERNS
        else [text]
    )
    blocks = parts[1::2]
    content = " ".join(filter(None, map(str.strip, parts[::2]))) if blocks else text
    if content or not blocks:
        yield {"kind": "text", "json": canonical({"role": role, "content": content})}
    yield from (
        map(_parse_result, blocks)
        if role == "tool"
        else _assign_dependency_layers([_parse_call(block, tools) for block in blocks])
    )


def _parse_call(block: str, tools: dict) -> dict:
    payload = parse_object(block) or {}
    call_id = payload.get("id")
    name = payload.get("name")
    deps = payload.get("depends_on", [])
    if not isinstance(deps, list) or not all(
        isinstance(value, str) for value in (call_id, name, *deps)
    ):
        return _build_malformed_event("call", "assistant", block)
    arguments = payload.get("arguments", {})
    # Some chat logs store the arguments as a JSON-encoded string.
    if isinstance(arguments, str) and (decoded := parse_object(arguments)) is not None:
        arguments = decoded
    call = {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": sorted(set(deps)),
    }
    return {
        "kind": "call",
        "call_id": call_id,
        "tool": name,
        "needs": call["depends_on"],
        "problems": (
            list(iter_violations(arguments, tools[name]))
            if name in tools
            else ["unknown_tool"]
        ),
        "json": canonical({"role": "assistant", "tool_call": call}),
    }


def _parse_result(block: str) -> dict:
    payload = parse_object(block) or {}
    if not isinstance(payload.get("id"), str):
        return _build_malformed_event("result", "tool", block)
    result = {
        "role": "tool",
        "tool_call_id": payload["id"],
        "content": payload.get("content"),
    }
    return {"kind": "result", "call_id": payload["id"], "json": canonical(result)}


def _build_malformed_event(kind: str, role: str, block: str) -> dict:
    return {
        "kind": kind,
        "needs": [],
        "problems": ["malformed"],
        "json": canonical({"role": role, "content": block}),
    }


def _assign_dependency_layers(calls: list[dict]) -> Iterator[dict]:
    """Assign a message's calls to odd layers using Kahn's algorithm, reserving even layers for their results.

    Calls in or downstream of a cycle sort last. Each call's ``needs`` is filtered to ids outside this message.
    """
    index_by_id = {
        call.get("call_id"): index for index, call in reversed(list(enumerate(calls)))
    }
    sorter = graphlib.TopologicalSorter(
        {
            index: [index_by_id[dep] for dep in call["needs"] if dep in index_by_id]
            for index, call in enumerate(calls)
        }
    )
    with suppress(graphlib.CycleError):
        sorter.prepare()
    layers = {}
    for depth, ready in enumerate(iter(sorter.get_ready, ())):
        layers |= dict.fromkeys(ready, depth)
        sorter.done(*ready)
    for index, call in enumerate(calls):
        yield call | {
            "layer": 2 * layers.get(index, len(calls)) + 1,
            "needs": [dep for dep in call["needs"] if dep not in index_by_id],
            "problems": call["problems"]
            + ([] if index in layers else ["dependency_cycle"]),
        }
