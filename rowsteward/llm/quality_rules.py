"""Quality rules whose limits are learned per language and source, with built-in expressions only.

Texts are read once, into a narrow table of counts. Quantile sketches of each signal then tell what is usual for
each language and source, and a document is rejected if it lies far outside that. So a source of code keeps its
symbols and a language keeps its long words, where one fixed cutoff would remove them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    create_map,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rowsteward.functions.arrays import array_sum, bind_once
from rowsteward.llm import quantiles
from rowsteward.llm.expressions import WORD_PATTERN, map_sliding_windows, text_or_empty
from rowsteward.operators.joins import lookup_join
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.plans.shaping import with_pushdown_barrier

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Signal:
    """The ratio of two counts. ``resolution`` is the least spread assumed, for groups that hardly vary in it."""

    name: str
    count: str
    per: str
    resolution: float
    can_be_too_low: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", resolution=0.3, can_be_too_low=True),
    Signal("symbols", "n_symbols", "n_words", resolution=0.02),
    Signal("capitals", "n_capitals", "word_chars", resolution=0.04),
    Signal("non_letters", "n_non_letters", "word_chars", resolution=0.06),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", resolution=0.075),
    Signal("stutters", "n_stutters", "n_words", resolution=0.04),
)


@dataclass(frozen=True)
class QualityRules:
    """A signal may lie up to ``fence`` interquartile ranges beyond its group's quartiles.

    A language and source with fewer than ``min_documents`` is judged by its whole language, and such a
    language by the whole corpus.
    """

    signals: Sequence[Signal] = SIGNALS
    fence: float = 6.0
    min_documents: int = 50


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per input row with its counts, ``base_failed``, its ``outliers`` by signal name, and ``kept``.

    A null text has no words, so it fails the base rules. A null language or source is a group like any other.
    Repeated rows each count and get the same verdict, and a value exactly on a limit is kept. An empty table gives
    no rows, and a task holds the words of one text at a time.
    """
    measured = write_scratch_table(compute_text_metrics(documents))
    return apply_limits(
        measured, learn_limits(sketch_signals(measured, rules), rules), rules
    )


def keep_good_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with all their columns, even if ids are null or repeat."""
    rejected = evaluate_documents(documents, rules).filter(~col("kept"))
    keys = rejected.select(struct("doc_id", "content_hash").alias("key")).distinct()
    keyed = documents.select(
        struct("doc_id", _content_hash()).alias("key"), struct("*").alias("row")
    )
    return lookup_join(keyed, keys, ["key"], "left_anti").select("row.*")


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """The counts of each whole text, and whether it fails the base rules: too short, or mostly repetition."""
    text, words = text_or_empty(), col("words")
    split = with_pushdown_barrier(
        documents.select("doc_id", "lang", "source", "text"),
        "words",
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
    )
    split = with_pushdown_barrier(
        split,
        "lines",
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size("lines"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_stutters": size(
            F.filter(words, lambda word, index: word == get(words, index - 1))
        ),
    }
    measured = split.select(
        "doc_id",
        "lang",
        "source",
        _content_hash(),
        *(n.cast("bigint").alias(name) for name, n in counts.items())
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return measured.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch_signals(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """A sketch per language, source and signal of all documents that pass the base rules.

    The sketches of separate runs can be stored, stacked and given to ``learn_limits`` together.
    """
    values = create_map(
        *(part for signal in rules.signals for part in (lit(signal.name), signal.value))
    )
    cells = measured.filter(~col("base_failed")).select(
        "lang", "source", explode(values).alias("signal", "value")
    )
    return quantiles.build_sketches(cells, ["lang", "source", "signal"], "value")


def learn_limits(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per ``lang`` and ``source``, its ``limits``: a ``low`` and a ``high`` for each signal."""
    sketches = write_scratch_table(sketches)
    corpus = lit("corpus")
    scopes = array(to_json(array("lang", "source")), to_json(array("lang")), corpus)
    merged = quantiles.merge(
        sketches.withColumn("scope", explode(scopes)), ["scope", "signal"]
    )
    quartiles = quantiles.estimate_quantiles(
        merged, ["scope", "signal"], {"lower": 0.25, "upper": 0.75}
    )

    def fences(signal: Signal) -> Column:
        margin = rules.fence * greatest(
            col("upper") - col("lower"), lit(signal.resolution)
        )
        low = col("lower") - margin if signal.can_be_too_low else lit(0.0)
        both = struct(low.alias("low"), (col("upper") + margin).alias("high"))
        return F.max(when(col("signal") == signal.name, both)).alias(signal.name)

    trusted = (
        quartiles.filter((col("n") >= rules.min_documents) | (col("scope") == corpus))
        .groupBy("scope")
        .agg(struct(*map(fences, rules.signals)).alias("limits"))
    )
    choices = (
        sketches.select("lang", "source")
        .distinct()
        .select("*", posexplode(scopes).alias("width", "scope"))
    )
    offered = lookup_join(choices, trusted, ["scope"])
    return offered.groupBy("lang", "source").agg(
        min_by("limits", "width").alias("limits")
    )


def apply_limits(
    measured: DataFrame, limits: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``outliers`` and ``kept``. A group without limits is judged by the base rules alone."""
    group = struct("lang", "source").alias("group")
    joined = lookup_join(
        measured.select("*", group), limits.select(group, "limits"), ["group"], "left"
    )

    def if_outside(signal: Signal) -> Column:
        allowed = col("limits")[signal.name]
        return when(~signal.value.between(allowed["low"], allowed["high"]), signal.name)

    outliers = array_compact(array(*map(if_outside, rules.signals)))
    judged = joined.select(*measured.columns, outliers.alias("outliers"))
    return judged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def _content_hash() -> Column:
    """Tells apart rows that share an id. A hash skips nulls, so it is told whether the language is one."""
    return xxhash64("text", isnull("lang"), "lang", "source").alias("content_hash")


def _count_repeated_words(words: Column) -> Column:
    """The number of words that lie in a window which occurs more than once, its first occurrence included."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(ordered, index - 1)["hash"], get(ordered, index + 1)["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        return array_sum(
            transform(
                starts, lambda at, index: least(at - get(starts, index - 1), width)
            )
        )

    def count(windows: Column) -> Column:
        ordered = sort_array(
            transform(
                windows, lambda key, at: struct(key.alias("hash"), at.alias("start"))
            )
        )
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(
            bind_once(bind_once(ordered, repeated_starts), covered)
        )

    width = lit(REPEAT_WINDOW)
    return bind_once(
        map_sliding_windows(
            transform(words, lambda word: xxhash64(word)), REPEAT_WINDOW, xxhash64
        ),
        count,
    )
