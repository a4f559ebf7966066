"""Tests for conversation repair. All chat turns are synthetic."""

from itertools import batched, product
from random import Random

import pytest

from rowsteward.llm import queries
from rowsteward.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from rowsteward.llm.derivations import (
    END,
    Costs,
    choose_repairs,
    find_min_weight_derivations,
    repairs_of_span,
)
from tests.llm.dialogues import (
    WELL_FORMED_PATTERN,
    brute_force_repair,
    group_sorted_turns,
    reference_repair,
    reference_report,
    sha256,
    make_turns_df,
)
from tests.support import collect_sorted

# Maps each symbol to a (role, text suffix) pair that produces it.
ROWS = {
    "s": ("system", "."),
    "u": ("user", "?"),
    "a": ("assistant", "!"),
    "A": ("assistant", ""),
    "o": ("tool", "."),
}


def messages_from_symbols(symbols: str) -> list[tuple[str, str]]:
    return [
        (
            (ROWS[symbol][0], f"{index}{ROWS[symbol][1]}")
            if symbol in ROWS
            else ("user", " ")
        )
        for index, symbol in enumerate(symbols)
    ]


def test_hyperedge_fires_only_when_all_premises_are_finalized():
    rules = [("a", ["start", "x"]), ("b", ["a", "y"]), ("c", ["a", "never"])]
    rules += [("goal", ["a", "b"]), ("goal", ["start", "z"])]
    axioms = {"x": (1, "X"), "y": (2, "Y"), "z": (5, "A")}
    actual = find_min_weight_derivations(
        "start",
        axioms,
        lambda item: [rule for rule in rules if item in rule[1]],
        {"goal", "c"},
    )
    assert actual == {"goal": (4, "XXY")}


def test_agenda_search_matches_brute_force():
    short_sequences = [
        "".join(symbols)
        for length in range(3)
        for symbols in product("suaAo-", repeat=length)
    ]
    for symbols in [*short_sequences, "uuu", "sAu", "a-s", "oao"]:
        (repair,) = repairs_of_span(symbols + END, True, Costs())
        expected = brute_force_repair(messages_from_symbols(symbols))
        assert (repair.cost, repair.audit) == expected[:2]
        assert reference_repair(messages_from_symbols(symbols)) == expected


@pytest.mark.parametrize("span_rows", [1, 2, 5, 1000])
def test_combined_span_repairs_match_full_conversation_repair(span_rows):
    rng = Random(span_rows)
    for length in [*range(40), 400]:
        symbols = "".join(rng.choices("suaAo-", [1, 5, 5, 2, 1, 2], k=length))
        spans = enumerate(batched(symbols + END, span_rows))
        repairs = [
            repairs_of_span("".join(span), index == 0, Costs()) for index, span in spans
        ]
        summaries = [
            [
                {"cost": repair.cost, "entry": repair.entry, "exit": repair.exit}
                for repair in candidates
            ]
            for candidates in repairs
        ]
        chosen = [
            candidates[choice]
            for candidates, choice in zip(
                repairs, choose_repairs(summaries), strict=True
            )
        ]
        actual = sum(repair.cost for repair in chosen), "".join(
            repair.audit for repair in chosen
        )
        assert actual == reference_repair(messages_from_symbols(symbols))[:2]


def make_edge_case_rows(rng: Random) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [None, "", " \t\n", "Same.", "Same. \v", " ", "Done! ", "Two\nlines?"]

    def make_row(conv_id: int, turn_limit: int) -> tuple:
        text = rng.choice(
            [rng.choice(texts), f"Said {rng.random()}", *[f"Said {rng.random()}."] * 3]
        )
        return (
            conv_id,
            rng.choice([None, *range(-2, turn_limit)]),
            rng.choice(roles),
            text,
        )

    rows = [
        make_row(conv_id, 12) for conv_id in range(80) for _ in range(rng.randint(1, 8))
    ]
    return [
        *rows,
        *rows[:15],
        *(make_row(99, 300) for _ in range(300)),
        (98, 0, "user", "long " * 300_000),
    ]


@pytest.mark.parametrize(("span_rows", "is_huge"), [(256, False), (3, True)])
def test_edge_case_repairs_match_reference(spark, request, span_rows, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rows = make_edge_case_rows(Random(span_rows))
    turns_df = make_turns_df(spark, [*rows, (None, 0, "user", "Nobody's.")])
    spans_df = repair_conversations(
        turns_df, make_turns_df(spark, [(200,), (1,)]), span_rows=span_rows
    )
    conversations = sorted((group_sorted_turns(rows) | {200: []}).items())
    report = collect_sorted(queries.get_repairs_with_digests(spans_df))
    assert report == [
        reference_report(conv_id, turns) for conv_id, turns in conversations
    ]
    assert report[-1] == (200, 0, 0, 0, 0, 0, 0, "", sha256(""))
    assert collect_sorted(
        get_repaired_turns(spans_df), "conv_id", "turn", "role", "text"
    ) == [
        (conv_id, turn, *message)
        for conv_id, turns in conversations
        for turn, message in enumerate(reference_repair([row[1:] for row in turns])[2])
    ]


def test_hand_computed_repair_with_default_and_custom_costs(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Still there"),
        ("assistant", "Yes."),
    ]
    turns_df = make_turns_df(
        spark, [(1, 2 * index, *message) for index, message in enumerate(messages)]
    )
    # Inserting a turn to keep the truncated one costs the same as deleting it, but its audit string sorts later.
    assert collect_sorted(build_repair_report(repair_conversations(turns_df))) == [
        (1, 4, 0, 1, 1, 2, 6, "KKDDK")
    ]
    spans_df = repair_conversations(turns_df, costs=Costs(delete=9))
    assert collect_sorted(build_repair_report(spans_df), "cost", "audit") == [
        (12, "KKDIKK")
    ]
    assert collect_sorted(get_repaired_turns(spans_df))[2:4] == [
        (1, 2, "assistant", "", "I", None),
        (1, 3, *messages[3], "K", 6),
    ]
    with pytest.raises(ValueError, match="free"):
        repair_conversations(turns_df, costs=Costs(insert=0))


def test_empty_input_returns_no_rows(spark):
    assert queries.get_repairs_with_digests(
        repair_conversations(make_turns_df(spark, []))
    ).isEmpty()


def test_sample_repairs_match_reference_and_are_well_formed(spark, medium_dir):
    conversations = group_sorted_turns(
        collect_sorted(spark.read.parquet(f"{medium_dir}/conversations.parquet"))
    )
    assert collect_sorted(queries.conversation_repairs(spark, medium_dir)) == [
        reference_report(*item) for item in conversations.items()
    ]
    repaired = group_sorted_turns(
        collect_sorted(
            queries.repaired_conversations(spark, medium_dir),
            "conv_id",
            "turn",
            "role",
            "text",
        )
    )
    assert all(
        WELL_FORMED_PATTERN.fullmatch(
            "".join(role[0] for _, role, _ in repaired[conv_id])
        )
        for conv_id in conversations
    )
