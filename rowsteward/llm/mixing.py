"""Temperature mixing of sources, with built-in expressions only.

A source's weight is its token share raised to an exponent: 1 keeps the corpus as it is, and 0 makes all sources
equal. The exponent is bisected until the weights reach a target entropy, or until the smallest source would be
repeated too often. Each source is then hashed into blocks, and every epoch reads the blocks in a new
permutation until the source's token budget is spent.

All of this is planned on token counts. The plan has one row per source, so texts are not shuffled unless the
sources are too many to broadcast.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    regexp_count,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from rowsteward.functions.draws import uniform
from rowsteward.llm.expressions import WORD_PATTERN, text_or_empty
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.ordered import RunningSum, with_running_aggregates
from rowsteward.plans.checkpoints import write_scratch_table

# One pass over the sources evaluates every midpoint that five halvings could visit.
_BISECTIONS_PER_PASS = 5
_SEARCH_PASSES = 4


@dataclass(frozen=True)
class MixtureConfig:
    """What the mixture should be.

    ``size`` is its tokens as a multiple of the corpus's, and no source is read more than ``max_epochs`` times.
    ``target_bits`` is the entropy wanted of the weights; by default it lies ``evenness`` of the way from the
    corpus's own entropy to that of equal weights.

    A mixture that ``grows`` takes ``size`` as its least, and becomes as large as its weights and ``max_epochs`` allow.
    With one epoch, sources that already have their weights then come through whole.
    """

    size: float = 1.0
    max_epochs: float = 4.0
    target_bits: float | None = None
    evenness: float = 0.8
    block_documents: int = 256
    seed: int = 0
    grows: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.size <= self.max_epochs:
            raise ValueError("size must be positive and cannot exceed max_epochs")


def mix_sources(
    documents: DataFrame,
    recipe: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """One row per use of a document: the input row as ``document``, and where it stands in the mixture.

    The other columns are ``n_tokens``, ``epoch`` (from 0), ``block``, its source's ``weight``, the ``exponent``
    and ``position``. That runs from 0 to 1 in every source, so ordering by it interleaves their blocks by
    weight. ``tokens`` counts a row's tokens, by default as words. A source misses its budget by at most half
    a document.

    A null source is a source of its own. A null text or count is zero tokens, and a source with no tokens at all
    gets no weight and no rows. Rows that share an id and a length, repeated rows among them, are drawn together.
    An empty table gives no rows. A very long text is only counted, and is taken whole or not at all.
    """
    counted = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    rows = documents.select(
        struct("*").alias("document"),
        struct("source").alias("origin"),
        greatest(counted.cast("bigint"), lit(0)).alias("n_tokens"),
    ).withColumn("draw", xxhash64(lit(recipe.seed), "document.doc_id", "n_tokens"))
    sizes = write_scratch_table(rows.drop("document"))
    budgets = write_scratch_table(_compute_token_budgets(sizes, recipe))
    plan = write_scratch_table(
        budgets.join(
            _find_partial_epoch_cutoffs(sizes, budgets, recipe), "origin", "left"
        )
    )

    planned = lookup_join(rows, plan, ["origin"], like=sizes).withColumn(
        "block", _block()
    )
    turn = struct(_shuffle_position(col("whole_epochs"), recipe).alias("place"), "draw")
    uses = col("whole_epochs") + when(turn <= col("last"), 1).otherwise(0)
    used = planned.select(
        "*", posexplode(array_repeat(lit(True), uses)).alias("epoch", "is_used")
    )
    end = col("whole_epochs") + coalesce("last.place", lit(0.0))
    position = try_divide(col("epoch") + _shuffle_position(col("epoch"), recipe), end)
    return used.select(
        "document",
        "n_tokens",
        "epoch",
        "block",
        position.alias("position"),
        "weight",
        "exponent",
    )


def _compute_token_budgets(sizes: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Per source: its weight, and its token budget as whole epochs and a ``rest``."""
    totals = sizes.groupBy("origin").agg(
        F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
    )
    sources = write_scratch_table(totals.filter(col("tokens") > 0))
    chosen = _bisect_exponent(sources, recipe)
    weight = F.pow("tokens", chosen.exponent) / chosen.scale
    size = (
        recipe.size * recipe.max_epochs / chosen.epochs if recipe.grows else recipe.size
    )
    budget = F.round(weight * (size * chosen.tokens)).cast("bigint")
    return sources.select(
        "origin",
        lit(chosen.exponent).alias("exponent"),
        weight.alias("weight"),
        call_function("div", budget, col("tokens")).cast("int").alias("whole_epochs"),
        (budget % col("tokens")).alias("rest"),
        ceil(col("documents") / recipe.block_documents).alias("blocks"),
    )


def _bisect_exponent(sources: DataFrame, recipe: MixtureConfig) -> Row:
    """The outcome of the highest exponent that reaches the entropy, or else of the lowest that repetition allows.

    Entropy and repetition both rise as the exponent falls. Only a fixed number of sums is collected.
    """
    steps = 1 << _BISECTIONS_PER_PASS
    low, high, target = 0.0, 1.0, recipe.target_bits
    for _ in range(_SEARCH_PASSES):
        outcomes = _evaluate_exponents(
            sources,
            [low + (high - low) * step / steps for step in range(steps + 1)],
            recipe,
        )
        if not outcomes:
            return Row(exponent=1.0, scale=1.0, tokens=0, epochs=recipe.size)
        if target is None:
            target = outcomes[-1].bits + recipe.evenness * (
                outcomes[0].bits - outcomes[-1].bits
            )
        if outcomes[-1].bits >= target or math.isclose(
            outcomes[-1].bits, target, rel_tol=1e-12, abs_tol=1e-12
        ):
            return outcomes[-1]
        while len(outcomes) > 2:
            half = len(outcomes) // 2
            can_flatten = (
                outcomes[half].bits < target
                and outcomes[half].epochs <= recipe.max_epochs
            )
            outcomes = outcomes[: half + 1] if can_flatten else outcomes[half:]
        flatter, steeper = outcomes
        low, high = flatter.exponent, steeper.exponent
    return flatter if flatter.epochs <= recipe.max_epochs else steeper


def _evaluate_exponents(
    sources: DataFrame, exponents: list[float], recipe: MixtureConfig
) -> list[Row]:
    """For each exponent in order: the entropy of its weights, and the epochs of the most repeated source."""
    tried = sources.withColumn("exponent", explode(lit(exponents)))
    raised = F.pow("tokens", "exponent")
    scale = F.sum(raised)
    summary = tried.groupBy("exponent").agg(
        scale.alias("scale"),
        F.sum("tokens").alias("tokens"),
        (log2(scale) - F.sum(raised * log2(raised)) / scale).alias("bits"),
        (F.max(raised / col("tokens")) / scale * F.sum("tokens") * recipe.size).alias(
            "epochs"
        ),
    )
    return sorted(summary.collect())


def _find_partial_epoch_cutoffs(
    sizes: DataFrame, budgets: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """Where each source's unfinished epoch stops: in which block, and after which document of that block."""
    placed = lookup_join(sizes, budgets.filter(col("rest") > 0), ["origin"]).withColumn(
        "block", _block()
    )
    placed = placed.withColumn("place", _shuffle_position(col("whole_epochs"), recipe))
    last_blocks = write_scratch_table(
        _find_budget_cutoff(placed, ["origin"], "place").drop("n_tokens")
    )
    inside = lookup_join(placed.drop("rest"), last_blocks, ["origin", "place"])
    last_documents = _find_budget_cutoff(inside, ["origin", "place"], "draw")
    # The document that straddles the budget is taken if at least half of it fits.
    draw = when(2 * col("rest") >= col("n_tokens"), col("draw")).otherwise(
        try_subtract("draw", lit(1))
    )
    return last_documents.select(
        "origin", struct("place", draw.alias("draw")).alias("last")
    )


def _find_budget_cutoff(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per key, the value of ``order`` at which the running tokens reach ``rest``, and the ``rest`` left for it."""
    steps = write_scratch_table(
        rows.groupBy(*keys, order, "rest").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    spent = with_running_aggregates(
        steps, keys, [order], {"spent": RunningSum(col("n_tokens"))}
    )
    left = spent.withColumn("rest", col("rest") - col("spent")).drop("spent")
    return left.filter(col("rest").between(1, col("n_tokens")))


def _block() -> Column:
    return pmod("draw", "blocks")


def _shuffle_position(epoch: Column, recipe: MixtureConfig) -> Column:
    """A block's place in one epoch's permutation, from 0 to 1."""
    return uniform(struct("origin", epoch, "block"), recipe.seed, "block order")
