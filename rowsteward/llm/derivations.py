"""Find the minimum-cost edits that make a dialogue's roles alternate, as lightest derivations (Knuth, 1977).

A dialogue is well formed if its role initials match ``(s?(ua)+)?``. A *state* tracks how much of that pattern a
repaired prefix has matched. The deduction system has edits as axioms, repaired prefixes as items, and one rule:

    Prefix(end, state), Edit(state -> next state, over width rows)  |-  Prefix(end + width, next state)

A weight is a pair of cost and audit (the string of edit codes). A rule sums the costs and concatenates the audits.
That function is *superior*, since cost never decreases and extending an audit makes it sort later. It is also
*monotone*: equal-cost audits of the same rows are never prefixes of each other, so appending preserves their order.
The minimum-weight item on the agenda (a priority queue) therefore cannot be improved, and is final.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import batched
from typing import NamedTuple

EMPTY, PROMPTED, ASKED, ANSWERED, DONE = range(5)
OPEN_PHASES = (EMPTY, PROMPTED, ASKED, ANSWERED)

# Valid transitions, as (state, role initial, next state).
_TRANSITIONS = (
    (EMPTY, "s", PROMPTED),
    (EMPTY, "u", ASKED),
    (PROMPTED, "u", ASKED),
    (ASKED, "a", ANSWERED),
    (ANSWERED, "u", ASKED),
)

# Each row is encoded as one symbol: its role initial or OTHER_ROLE (uppercase if truncated), UNUSABLE or END.
OTHER_ROLE, UNUSABLE, END = "o", "-", "$"

# Limit the number of spans combined per search to avoid quadratic copying of audit strings.
_SPANS_PER_AGENDA = 64

Weight = tuple[int, str]
Rule = tuple[Hashable, Sequence[Hashable]]


class Costs(NamedTuple):
    """The cost of each edit type, and the penalty for keeping a truncated row. Keeping a row is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Edit(NamedTuple):
    """A state transition that consumes ``width`` rows, or spans of rows."""

    audit: str
    cost: int
    entry: int
    exit: int
    width: int = 1


def find_min_weight_derivations(
    start: Hashable,
    axioms: Mapping[Hashable, Weight],
    get_rules: Callable[[Hashable], Iterable[Rule]],
    goals: set,
) -> dict[Hashable, Weight]:
    """Return the minimum derivation weight of each derivable goal.

    ``get_rules`` lists the hyperedges that use an item, each as a conclusion and its premises. A hyperedge fires
    once all its premises are finalized. Axioms are finalized from the outset, and ``start`` has zero weight.
    """
    finalized = dict(axioms)
    agenda = [((0, ""), start)]
    remaining_goals = set(goals)
    while agenda and remaining_goals:
        weight, item = heappop(agenda)
        if item not in finalized:
            finalized[item] = weight
            remaining_goals.discard(item)
            for conclusion, premises in get_rules(item):
                if conclusion not in finalized and None not in (
                    weights := list(map(finalized.get, premises))
                ):
                    costs, audits = zip(*weights)
                    heappush(agenda, ((sum(costs), "".join(audits)), conclusion))
    return {goal: finalized[goal] for goal in goals - remaining_goals}


def repairs_of_span(symbols: str, is_first: bool, costs: Costs) -> list[Edit]:
    """Return a span's minimum-cost repair for each feasible pair of entry and exit states, sorted by audit."""
    candidates = {
        symbol: list(_candidate_edits(symbol, costs)) for symbol in set(symbols)
    }
    return _combine_edits(
        [candidates[symbol] for symbol in symbols],
        (EMPTY,) if is_first else OPEN_PHASES,
    )


def choose_repairs(spans: Sequence[Sequence[Mapping[str, int]]]) -> list[int]:
    """Return, for each span, the index of the repair (cost, entry, exit) that minimizes the dialogue's total cost.

    A span's repairs are sorted by audit, so a repair's index can replace its audit as the tiebreaker.
    """
    candidates = [
        [Edit(chr(index), **repair) for index, repair in enumerate(repairs)]
        for repairs in spans
    ]
    while len(candidates) > _SPANS_PER_AGENDA:
        candidates = [
            _combine_edits(group, OPEN_PHASES)
            for group in batched(candidates, _SPANS_PER_AGENDA)
        ]
    (best_repair,) = _combine_edits(candidates, (EMPTY,))
    return list(map(ord, best_repair.audit))


def _combine_edits(
    candidates: Sequence[Sequence[Edit]], entry_states: Iterable[int]
) -> list[Edit]:
    """Combine the candidate edits at each position into a minimum-cost path per entry and exit state."""
    axioms = {
        (pos, edit): (edit.cost, edit.audit)
        for pos, edits in enumerate(candidates)
        for edit in edits
    }
    goals = {(len(candidates), edit.exit) for edit in candidates[-1] if edit.width}

    def get_rules(prefix: tuple[int, int]) -> list[Rule]:
        end, state = prefix
        edits = candidates[end] if end < len(candidates) else ()
        return [
            ((end + edit.width, edit.exit), (prefix, (end, edit)))
            for edit in edits
            if edit.entry == state
        ]

    return sorted(
        Edit(audit, cost, entry_state, exit_state)
        for entry_state in entry_states
        for (_, exit_state), (cost, audit) in find_min_weight_derivations(
            (0, entry_state), axioms, get_rules, goals
        ).items()
    )


def _candidate_edits(symbol: str, costs: Costs) -> Iterator[Edit]:
    """Yield the possible insertions before a row and the possible edits to the row itself."""
    yield from (
        Edit("I", costs.insert, state, next_state, width=0)
        for state, role, next_state in _TRANSITIONS
        if role != "s"
    )
    if symbol == END:
        yield from (Edit("", 0, state, DONE) for state in (EMPTY, ANSWERED))
        return
    yield from (Edit("D", costs.delete, state, state) for state in OPEN_PHASES)
    if symbol != UNUSABLE:
        penalty = costs.truncated * symbol.isupper()
        for state, role, next_state in _TRANSITIONS:
            if role == symbol.lower():
                yield Edit("K", penalty, state, next_state)
            elif role != "s":
                yield Edit("R", costs.rerole + penalty, state, next_state)
