"""Repair conversations so that user and assistant alternate, after at most one system turn.

Rows are ordered and their faults flagged with built-in expressions. Each conversation is then split into *spans* of
bounded size, and the search in ``derivations`` finds a span's minimum-cost repair from one symbol per row; no text
is sent to Python. Almost every conversation fits in one span, which takes a single shuffle. The spans of a longer
one are solved in parallel for every possible entry state, and a second search chooses among those repairs.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_subtract,
    try_sum,
    upper,
    when,
)

from rowsteward.llm.derivations import (
    ASKED,
    END,
    OTHER_ROLE,
    UNUSABLE,
    Costs,
    choose_repairs,
    repairs_of_span,
)
from rowsteward.llm.expressions import text_or_empty
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.ordered import (
    LastNonNull,
    RunningSum,
    with_running_aggregates,
)
from rowsteward.plans.checkpoints import scratch_table_and_count
from rowsteward.plans.shaping import union_all

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal")

# Valid pairs of consecutive role initials, sentence-ending punctuation, and ASCII whitespace.
_VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
_SENTENCE_TERMINATORS = ".!?"
_WHITESPACE = " \t\n\v\f\r"

_SPAN_CACHE_SIZE = 1 << 15
_REPAIRS_SCHEMA = "array<struct<audit string, cost bigint, entry int, exit int>>"


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    costs: Costs = Costs(),
    span_rows: int = 256,
) -> DataFrame:
    """Return the minimum-cost repair of each conversation in ``turns`` (conv_id, turn, role, text), one row per span.

    A row gets the first fault that applies: *blank*, a *duplicate* of an earlier role and text, or *truncated* if it
    lacks a sentence terminator. A row is kept (K), reassigned to user or assistant (R) or deleted (D), and empty turns
    can be inserted (I). Blank and duplicate rows are always deleted. Cost ties are broken by the lexicographically
    smallest ``audit``, the string of edit codes. Each span has its index ``span``, an ``is_whole`` flag, fault
    counts, ``cost``, ``audit`` and ``repaired`` turns; see ``build_repair_report`` and ``get_repaired_turns``.
    ``conversations`` may supply additional conv_id values, which have no turns and stay empty.

    A null role or text is treated as empty, and null turn numbers sort first. Rows with the same turn number are
    ordered by role and text, so a repeated row is a duplicate. Rows with a null conv_id are dropped. Empty input
    returns no rows. Runtime is linear in text length, and a task holds ``span_rows`` texts in memory at once.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError("Costs cannot be negative, and inserting cannot be free")
    spans = _group_into_spans(_flag_faults(turns, conversations), span_rows)
    solved = spans.withColumn(
        "repairs", _make_repair_udf(costs)("symbols", col("span") == 0)
    ).drop("symbols")
    solved, partial_span_count = scratch_table_and_count(solved, ~col("is_whole"))
    with_choice = solved.withColumn("choice", lit(0))
    if partial_span_count:
        partial_spans = solved.filter(~col("is_whole"))
        with_choice = with_choice.filter("is_whole").unionByName(
            lookup_join(
                partial_spans, _select_span_repairs(partial_spans), ["conv_id", "span"]
            )
        )
    with_repair = with_choice.withColumn(
        "repair", get("repairs", col("choice"))
    ).select("*", "repair.*")
    return with_repair.select(
        "conv_id",
        "span",
        "is_whole",
        *COUNT_COLUMNS,
        "cost",
        "audit",
        _apply_edits().alias("repaired"),
    )


def build_repair_report(spans: DataFrame) -> DataFrame:
    """Aggregate skipped turn numbers, faults, invalid role transitions, ``cost`` and ``audit`` per conversation."""
    totals = (try_sum(name).alias(name) for name in (*COUNT_COLUMNS, "cost"))
    audit = array_join(sort_array(collect_list(struct("span", "audit")))["audit"], "")
    return spans.groupBy("conv_id").agg(*totals, audit.alias("audit"))


def get_repaired_turns(spans: DataFrame) -> DataFrame:
    """Return the repaired rows with ``turn`` renumbered from 0, along with their ``edit`` and ``old_turn``."""
    with_offsets = with_running_aggregates(
        spans, ["conv_id"], ["span"], {"earlier": RunningSum(size("repaired"))}
    )
    exploded = with_offsets.select(
        "conv_id", "earlier", posexplode("repaired").alias("place", "row")
    )
    return exploded.select(
        "conv_id", (col("earlier") + col("place")).alias("turn"), "row.*"
    )


def _flag_faults(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Add each row's position, ``fault`` and previous turn and role. A sentinel row ends each conversation."""
    conv_ids = union_all(
        df.select("conv_id") for df in (turns, conversations) if df is not None
    ).distinct()
    messages = turns.select(
        "conv_id",
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    rows = union_all(
        [
            messages.withColumn("is_end", lit(False)),
            conv_ids.withColumn("is_end", lit(True)),
        ]
    )
    # Exact duplicates are interchangeable, so any unique id works as a tiebreaker to spread them across slices.
    rows = rows.dropna(subset=["conv_id"]).withColumn(
        "copy", monotonically_increasing_id()
    )
    context_aggs = {
        "place": RunningSum(lit(1)),
        "last_turn": LastNonNull(col("turn")),
        "last_initial": LastNonNull(_role_initial()),
    }
    with_context = with_running_aggregates(
        rows, ["conv_id"], ["is_end", "turn", "role", "text", "copy"], context_aggs
    )
    duplicate_aggs = {"repeats": RunningSum(lit(1))}
    with_duplicate_counts = with_running_aggregates(
        with_context,
        ["conv_id", "role", "text"],
        ["turn", "copy"],
        duplicate_aggs,
        like=rows,
    )
    trimmed_text = rtrim("text", lit(_WHITESPACE))
    fault = (
        when(col("is_end"), None)
        .when(col("ending") == "", "blank")
        .when(col("repeats") > 0, "duplicate")
        .when(
            ~greatest(
                *(
                    col("ending").endswith(terminator)
                    for terminator in _SENTENCE_TERMINATORS
                )
            ),
            "truncated",
        )
    )
    return with_duplicate_counts.withColumn("ending", trimmed_text).withColumn(
        "fault", fault
    )


def _group_into_spans(flagged_turns: DataFrame, span_rows: int) -> DataFrame:
    fault = col("fault")
    initial = when(_role_initial().isin(*"sua"), _role_initial()).otherwise(OTHER_ROLE)
    symbol = (
        when(col("is_end"), END)
        .when(fault.isNull(), initial)
        .when(fault == "truncated", upper(initial))
        .otherwise(UNUSABLE)
    )
    gap_size = greatest(try_subtract("turn", "last_turn") - 1, lit(0))
    spans = flagged_turns.groupBy(
        "conv_id", floor(col("place") / span_rows).alias("span")
    ).agg(
        sort_array(
            collect_list(
                struct("place", symbol.alias("symbol"), "turn", "role", "text")
            )
        ).alias("rows"),
        (bool_or("is_end") & (F.min("place") == 0)).alias("is_whole"),
        try_sum(gap_size).alias("gaps"),
        *(count_if(fault == name).alias(name) for name in FAULT_TYPES),
        count_if(
            ~concat("last_initial", _role_initial()).isin(_VALID_ROLE_TRANSITIONS)
        ).alias("illegal"),
    )
    return spans.withColumn("symbols", array_join("rows.symbol", ""))


def _make_repair_udf(costs: Costs) -> Callable[..., Column]:
    """Build a UDF mapping a span's symbols to its repairs. Most spans share a pattern, so each task caches results."""
    arrow_type = pa.list_(
        pa.struct(
            {
                "audit": pa.string(),
                "cost": pa.int64(),
                "entry": pa.int32(),
                "exit": pa.int32(),
            }
        )
    )

    def solve_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        find_repairs = lru_cache(_SPAN_CACHE_SIZE)(
            partial(repairs_of_span, costs=costs)
        )
        for symbols, is_first in batches:
            batch_repairs = map(find_repairs, symbols.to_pylist(), is_first.to_pylist())
            yield pa.array(
                [
                    [repair._asdict() for repair in span_repairs]
                    for span_repairs in batch_repairs
                ],
                arrow_type,
            )

    return arrow_udf(solve_spans, _REPAIRS_SCHEMA)


def _select_span_repairs(partial_spans: DataFrame) -> DataFrame:
    """Select a repair index (``choice``) for each span of a multi-span conversation, using only costs and states."""

    def select_repairs(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [choose_repairs(spans.as_py()) for spans in conversations],
            pa.list_(pa.int32()),
        )

    summary = transform("repairs", lambda repair: repair.dropFields("audit")).alias(
        "repairs"
    )
    grouped = partial_spans.groupBy("conv_id").agg(
        sort_array(collect_list(struct("span", summary))).alias("spans")
    )
    choices = arrow_udf(select_repairs, "array<int>")("spans.repairs")
    return grouped.select("conv_id", posexplode(choices).alias("span", "choice"))


def _apply_edits() -> Column:
    """Apply the edits in ``audit`` to a span's ``rows``. New roles alternate backwards from the span's exit state."""

    def count_edits_except(edit_code: str, audit: Column) -> Column:
        return length(replace(audit, lit(edit_code)))

    def apply_edit(edit: Column, index: Column) -> Column:
        row = when(
            edit != "I", get("rows", count_edits_except("I", left("audit", index)))
        )
        turns_after = count_edits_except("D", substr("audit", index + 2))
        new_role = when(
            (turns_after % 2 == 0) == (col("exit") == ASKED), "user"
        ).otherwise("assistant")
        return struct(
            when(edit == "K", row["role"]).otherwise(new_role).alias("role"),
            coalesce(row["text"], lit("")).alias("text"),
            edit.alias("edit"),
            row["turn"].alias("old_turn"),
        )

    edits = regexp_extract_all("audit", lit("."), 0)
    return F.filter(transform(edits, apply_edit), lambda turn: turn["edit"] != "D")


def _role_initial() -> Column:
    return substring("role", 1, 1)
