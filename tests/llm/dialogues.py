"""Synthetic conversation helpers and pure-Python reference implementations of the conversation operators."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import table, with_conflicting_columns

_TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
_WHITESPACE = " \t\n\v\f\r"
WELL_FORMED_PATTERN = re.compile("(s?(ua)+)?")

Message = tuple[str, str]


def make_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, _TURN_SCHEMA, rows).repartition(3))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Group (turn, role, text) tuples by conversation and sort them, with null turn numbers first."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in grouped.items()
    }


def reference_trie(conversations: Mapping[int, Sequence[Message]]) -> list[tuple]:
    """Return one row per conversation prefix, computing each statistic directly from its definition."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, messages in sorted(conversations.items()):
        prefixes = [tuple(messages[:depth]) for depth in range(len(messages) + 1)]
        for prefix in prefixes:
            members[prefix].append(conv_id)
        for parent, child in pairwise(prefixes):
            children[parent].add(child)

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def count_saved_tokens(node: tuple) -> int:
        return (
            (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        )

    return sorted(
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(map(count_saved_tokens, get_subtree(node))),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(node)
                )
            ),
        )
        for node, ids in members.items()
    )


def find_faults(messages: Sequence[Message]) -> list[str | None]:
    def classify_fault(index: int, role: str, text: str) -> str | None:
        if not text.strip(_WHITESPACE):
            return "blank"
        if (role, text) in messages[:index]:
            return "duplicate"
        return None if text.rstrip(_WHITESPACE)[-1] in ".!?" else "truncated"

    return [classify_fault(index, *message) for index, message in enumerate(messages)]


def _iter_edit_options(
    messages: Sequence[Message],
) -> Iterator[list[tuple[int, str, list[Message]]]]:
    """Yield the possible edits for each gap and message in order, as (cost, audit codes, output messages)."""
    roles = ["user", "assistant"]
    insertions = [(), *product(roles), roles, roles[::-1]]
    gap_options = [
        (2 * len(new_roles), "I" * len(new_roles), [(role, "") for role in new_roles])
        for new_roles in insertions
    ]
    for (role, text), fault in zip(messages, find_faults(messages)):
        penalty = fault == "truncated"
        keep_options = [
            (penalty, "K", [(role, text)]),
            *((2 + penalty, "R", [(new_role, text)]) for new_role in roles),
        ]
        yield gap_options
        yield [(3, "D", []), *(keep_options if fault in (None, "truncated") else [])]
    yield gap_options


def _role_initials(messages: Iterable[Message]) -> str:
    return "".join(role[:1] or "?" for role, _ in messages)


def brute_force_repair(messages: Sequence[Message]) -> tuple[int, str, list[Message]]:
    """Find the minimum-cost repair by enumerating all edit scripts. Only practical for short conversations."""
    scripts = (list(zip(*script)) for script in product(*_iter_edit_options(messages)))
    repairs = (
        (sum(costs), "".join(codes), sum(outputs, []))
        for costs, codes, outputs in scripts
    )
    return min(
        repair
        for repair in repairs
        if WELL_FORMED_PATTERN.fullmatch(_role_initials(repair[2]))
    )


def reference_repair(messages: Sequence[Message]) -> tuple[int, str, list[Message]]:
    """Find the minimum-cost repair by backward dynamic programming, tracking the best suffix per valid prefix state."""
    equivalent_states = {"su": "u", "sua": "ua", "uau": "u", "uaua": "ua"}
    best = {"": (0, "", []), "ua": (0, "", [])}
    for edits in reversed(list(_iter_edit_options(messages))):
        candidates = defaultdict(list)
        for state, (cost, codes, output) in product(["", "s", "u", "ua"], edits):
            next_state = state + _role_initials(output)
            if suffix := best.get(equivalent_states.get(next_state, next_state)):
                candidates[state].append(
                    (cost + suffix[0], codes + suffix[1], output + suffix[2])
                )
        best = {state: min(repairs) for state, repairs in candidates.items()}
    return best[""]


def reference_report(conv_id: int, rows: Sequence[tuple]) -> tuple:
    messages = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired = reference_repair(messages)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_faults(messages).count, ["blank", "duplicate", "truncated"]),
        sum(
            first + second not in ("su", "ua", "au")
            for first, second in pairwise(_role_initials(messages))
        ),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )
