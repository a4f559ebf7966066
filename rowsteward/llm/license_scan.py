"""Detect license notices anywhere in a text using only built-in Spark expressions.

Texts and templates are split into three-word shingles, ignoring case, punctuation and line breaks. MinHash LSH over
sliding windows of each text retrieves candidate templates that have a similar window. Each candidate is then
verified by exact string comparison: enough of its shingles must occur around that window. Both steps run
map-side, so texts are never shuffled and only the templates are broadcast.

The LSH parameters are derived automatically. For each template, ``_similarity_lower_bound`` computes the similarity
guaranteed for the best window of a worst-case acceptable copy, and enough bands are used to retrieve that window.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    bool_or,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    first,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from rowsteward.llm.expressions import map_sliding_windows, text_or_empty
from rowsteward.llm.license_templates import TEMPLATES, Template
from rowsteward.plans.shaping import with_pushdown_barrier, union_all
from rowsteward.settings import BROADCAST_BYTES

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Uses a lookahead at the start of each word so that matches can overlap.
_SHINGLE_PATTERN = rf"(?<!\S)(?=(\S++(?: \S++){{{SHINGLE_WORDS - 1}}}))"

# Window widths in shingles, widest first. Windows overlap by half.
_WINDOW_WIDTHS = (8, 4, 1)

# Each template uses the widest window that guarantees this similarity; a lower value would need too many bands.
_MIN_USEFUL_SIMILARITY = 0.55

_INDEX_ROW_BYTES = 48

# Matches are bucketed into regions of this size to avoid all-pairs overlap checks in texts with many notices.
_REGION_WORDS = 64

# The SPDX tag, and a pattern matching the next operand in its expression along with the following operator.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_OPERAND_PATTERN = rf"({_SPDX_TAG}|\G(?!\A))[ (]*+([\w.+-]++)(?: ++WITH ++[\w.+-]++)?[ )]++(?:OR|AND)\b"


@dataclass(frozen=True, order=True)
class Banding:
    """LSH parameters for one window width, sized to retrieve windows with at least the given ``similarity``."""

    width: int
    similarity: float
    bands: int

    @property
    def miss_probability(self) -> float:
        return (1 - self.similarity**ROWS_PER_BAND) ** self.bands


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with ``terms``, ``containment`` and ``near_word``.

    ``containment`` is the fraction of the template's shingles found around word offset ``near_word``. The false
    negative rate for copies that meet ``min_containment`` is at most ``miss_probability``. A partial match is dropped
    if it overlaps a match of the same family with more shingles; ties keep both. Every license in an SPDX expression
    is considered. Empty input and texts that are null, empty or shorter than a shingle produce no rows. Rows with the
    same ID, including null, count as one document. Runtime is linear in text length. Templates need at least three words.

    If the template index is too large to broadcast, templates are batched and the texts are scanned once per batch.
    """
    bandings = dict(
        zip(templates, plan_bands(templates, min_containment, miss_probability))
    )
    text = col("text")
    spdx_expanded = when(
        text.contains(_SPDX_TAG),
        regexp_replace(text, _SPDX_OPERAND_PATTERN, f"$1 $2 {_SPDX_TAG}"),
    )
    texts_df = documents.select(
        "doc_id",
        xxhash64(text).alias("content"),
        spdx_expanded.otherwise(text).alias("text"),
    )
    template_batches = _batch_templates(
        bandings, BROADCAST_BYTES.of(documents.sparkSession)
    )
    candidates_df = union_all(
        _compute_containment(_find_candidates(texts_df, batch))
        for batch in template_batches
    )
    return _select_best_matches(
        candidates_df.filter(col("containment") >= min_containment)
    )


def plan_bands(
    templates: Sequence[Template], min_containment: float, miss_probability: float
) -> list[Banding]:
    """Choose LSH parameters for each template. Templates with the same window width share the most conservative ones."""
    if not templates or min(map(_count_shingles, templates)) < 1:
        raise ValueError(
            f"Give at least one template, each of at least {SHINGLE_WORDS} words"
        )
    selected_options = []
    for template in templates:
        options = (
            (
                width,
                _similarity_lower_bound(
                    _count_shingles(template), width, min_containment
                ),
            )
            for width in _WINDOW_WIDTHS
        )
        selected_options.append(
            next(option for option in options if option[1] >= _MIN_USEFUL_SIMILARITY)
        )
    bandings = {}
    for width, similarity in sorted(selected_options, reverse=True):
        band_miss_probability = 1 - similarity**ROWS_PER_BAND
        num_bands = (
            math.ceil(math.log(miss_probability, band_miss_probability))
            if band_miss_probability
            else 1
        )
        bandings[width] = Banding(width, similarity, num_bands)
    return [bandings[width] for width, _ in selected_options]


def _similarity_lower_bound(
    num_shingles: int, width: int, min_containment: float
) -> float:
    """Return a lower bound on the best Jaccard similarity between windows of a template and any acceptable copy.

    Each edit inside a copy breaks at least ``SHINGLE_WORDS - 1`` shingles. This bounds the number of edits and
    guarantees an intact run of known length, most of which falls within one of the text's windows.
    """
    min_matched = max(math.ceil(min_containment * num_shingles - 1e-9), 1)
    run_length = math.ceil(
        min_matched / ((num_shingles - min_matched) // (SHINGLE_WORDS - 1) + 1)
    )
    overlap = min(
        run_length, width, math.ceil((run_length + width - _stride(width)) / 2)
    )
    return overlap / (width + min(width, num_shingles) - overlap)


def _stride(width: int) -> int:
    return max(width // 2, 1)


def _count_shingles(template: Template) -> int:
    """Return the number of shingles in a template."""
    return len(regex.findall(_TOKEN_PATTERN, template.text)) - SHINGLE_WORDS + 1


def _batch_templates(
    bandings: Mapping[Template, Banding], max_bytes: int
) -> Iterator[dict[Template, Banding]]:
    """Yield batches of templates whose index fits in ``max_bytes``. An oversized template gets its own batch."""
    batch, batch_bytes = {}, 0
    for template, banding in bandings.items():
        index_bytes = _count_shingles(template) * (banding.bands + 1) * _INDEX_ROW_BYTES
        if batch and batch_bytes + index_bytes > max_bytes:
            yield batch
            batch, batch_bytes = {}, 0
        batch[template] = banding
        batch_bytes += index_bytes
    yield batch


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)


def _extract_shingles(tokens: Column) -> Column:
    """Extract shingles with a regex, since a lambda would break whole-stage codegen and copy the text for every hit."""
    return regexp_extract_all(array_join(tokens, " "), lit(_SHINGLE_PATTERN), 1)


def _build_templates_df(
    spark: SparkSession, bandings: Mapping[Template, Banding]
) -> DataFrame:
    """Build the templates DataFrame from a single JSON literal, so the executors need no Python workers."""
    rows = [
        {
            "template": template_id,
            "length": _count_shingles(template),
            **asdict(template),
            **asdict(banding),
        }
        for template_id, (template, banding) in enumerate(bandings.items())
    ]
    schema = (
        "template int, license string, family string, terms string, text string, required array<string>, "
        "length int, width int, bands int"
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )


def _generate_band_keys(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Generate an LSH ``key`` for each band of each window over ``hashes``, along with the window's ``start``.

    Windows and bands are exploded into rows and the MinHash expressions are unrolled, so everything runs in one
    codegen stage and nothing is materialized per window. Narrow or truncated windows repeat their last shingle.
    """
    size = F.size("hashes")
    width = col("width")
    stride = col("stride")
    last_start = greatest(size - width + stride - 1, lit(0))
    windows_df = df.withColumn(
        "start", explode(when(size > 0, sequence(lit(0), last_start, stride)))
    )
    last_index = least(col("start") + width, size) - 1
    shingle_cols = {
        f"shingle_{k}": get("hashes", least(col("start") + k, last_index))
        for k in range(max(_WINDOW_WIDTHS))
    }
    bands_df = windows_df.withColumns(shingle_cols).withColumn(
        "band", explode(sequence(lit(1), "bands"))
    )
    seeds = [xxhash64(lit(row), "band") for row in range(ROWS_PER_BAND)]
    minhashes = [
        least(*(xxhash64(seed.bitwiseXOR(col(name))) for name in shingle_cols))
        for seed in seeds
    ]
    return bands_df.select(
        *passthrough_cols, "start", xxhash64(width, *minhashes).alias("key")
    )


def _with_shingle_hashes(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``tokens`` and the ``hashes`` of its shingles."""
    tokenized_df = with_pushdown_barrier(df, "tokens", _tokenize(text_or_empty()))
    return with_pushdown_barrier(
        tokenized_df.drop("text"),
        "hashes",
        map_sliding_windows(col("tokens"), SHINGLE_WORDS, xxhash64),
    )


def _find_candidates(
    texts_df: DataFrame, bandings: Mapping[Template, Banding]
) -> DataFrame:
    """Return one row per band collision between the window at ``start`` and a template, with the contents of both."""
    templates_df = _with_shingle_hashes(
        _build_templates_df(texts_df.sparkSession, bandings)
    )
    index_df = (
        _generate_band_keys(templates_df.withColumn("stride", lit(1)), "template")
        .drop("start")
        .distinct()
    )
    template_shingles = array_distinct(_extract_shingles(col("tokens"))).alias("wanted")
    required_shingles = flatten(
        transform("required", lambda phrase: _extract_shingles(_tokenize(phrase)))
    ).alias("required")
    template_details_df = templates_df.select(
        "template",
        "length",
        "license",
        "family",
        "terms",
        template_shingles,
        required_shingles,
    )
    window_configs = [
        struct(
            *(
                lit(value)
                for value in (banding.width, _stride(banding.width), banding.bands)
            )
        )
        for banding in sorted(set(bandings.values()))
    ]
    shingled_df = _with_shingle_hashes(texts_df).select(
        "*", inline(array(*window_configs)).alias("width", "stride", "bands")
    )
    return (
        _generate_band_keys(shingled_df, "doc_id", "content", "tokens")
        .join(broadcast(index_df), "key")
        .join(broadcast(template_details_df), "template")
    )


def _compute_containment(hits_df: DataFrame) -> DataFrame:
    """Compute template containment around each text segment that has hits, with padding for inserted words.

    Segments are as long as the template. All hits in a segment share the same context, so only the first is scored.
    """
    start, length = col("start"), col("length")
    segment_start = start - start % length
    padding = 2 * length + max(_WINDOW_WIDTHS)
    context_start = greatest(segment_start - padding, lit(0))
    context_shingles = _extract_shingles(
        F.slice(
            "tokens",
            context_start + 1,
            segment_start + length + padding + SHINGLE_WORDS - 1 - context_start,
        )
    )
    matched_shingles = array_intersect("wanted", context_shingles)
    match_bounds = [
        context_start
        + array_position(context_shingles, try_element_at(matched_shingles, lit(index)))
        for index in (1, -1)
    ]
    matches_df = hits_df.groupBy(
        "doc_id", "content", "template", "license", "family", "terms", segment_start
    ).agg(
        F.min("start").alias("start"),
        first(F.size("wanted")).alias("shingles"),
        first(F.size(matched_shingles)).alias("matched"),
        first(F.size(array_except("required", context_shingles))).alias("lacking"),
        first(least(*match_bounds)).alias("first_word"),
        first(greatest(*match_bounds)).alias("last_word"),
    )
    return matches_df.filter(col("lacking") == 0).withColumn(
        "containment", col("matched") / col("shingles")
    )


def _select_best_matches(verified_df: DataFrame) -> DataFrame:
    """Select the best match per document and license, dropping partial matches that overlap a larger one in their family."""

    def is_superseded_by(other: Column) -> Column:
        overlaps = (other["first_word"] <= col("last_word")) & (
            other["last_word"] >= col("first_word")
        )
        return overlaps & (other["matched"] > col("matched")) & (col("containment") < 1)

    match_cols = [
        "license",
        "terms",
        "containment",
        "matched",
        "start",
        "first_word",
        "last_word",
    ]
    regions = sequence(
        *(floor(col(name) / _REGION_WORDS) for name in ("first_word", "last_word"))
    )
    return (
        verified_df.withColumn("region", explode(regions))
        .groupBy("doc_id", "content", "family", "region")
        .agg(collect_list(struct(*match_cols)).alias("rivals"))
        .select("*", inline("rivals"))
        .groupBy("doc_id", "content", *match_cols)
        .agg(bool_or(exists("rivals", is_superseded_by)).alias("is_beaten"))
        .filter(~col("is_beaten"))
        .groupBy("doc_id", "license", "terms")
        .agg(
            F.max("containment").alias("containment"),
            min_by("start", struct(-col("containment"), "start"))
            .cast("bigint")
            .alias("near_word"),
        )
    )
