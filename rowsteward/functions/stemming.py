"""The Porter2 ("Snowball English") stemmer, based on Martin Porter's published description.

Each step is a single projection of column expressions, so stemming runs inside Spark's generated code.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    str_to_map,
    try_element_at,
    when,
)

from rowsteward.plans.shaping import with_pushdown_barrier

# Exceptions to the stemming rules. Irregular stems match the input word; invariant words match after plural removal.
_IRREGULAR_STEMS = {
    "andes": "andes",
    "atlas": "atlas",
    "bias": "bias",
    "cosmos": "cosmos",
    "dying": "die",
    "early": "earli",
    "gently": "gentl",
    "howe": "howe",
    "idly": "idl",
    "lying": "lie",
    "news": "news",
    "only": "onli",
    "singly": "singl",
    "skies": "sky",
    "skis": "ski",
    "sky": "sky",
    "tying": "tie",
    "ugly": "ugli",
}
_INVARIANT_WORDS = (
    "canning",
    "earring",
    "exceed",
    "herring",
    "inning",
    "outing",
    "proceed",
    "succeed",
)

# Suffix-to-replacement mappings for Porter2 steps 2, 3 and 4.
_STEP_2_SUFFIXES = {
    "abli": "able",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "anci": "ance",
    "ation": "ate",
    "ational": "ate",
    "ator": "ate",
    "biliti": "ble",
    "bli": "ble",
    "enci": "ence",
    "entli": "ent",
    "fulli": "ful",
    "fulness": "ful",
    "iveness": "ive",
    "iviti": "ive",
    "ization": "ize",
    "izer": "ize",
    "lessli": "less",
    "li": "",
    "ogi": "og",
    "ousli": "ous",
    "ousness": "ous",
    "tional": "tion",
}
_STEP_3_SUFFIXES = {
    "alize": "al",
    "ational": "ate",
    "ative": "",
    "ful": "",
    "ical": "ic",
    "icate": "ic",
    "iciti": "ic",
    "ness": "",
    "tional": "tion",
}
_STEP_4_SUFFIXES = dict.fromkeys(
    "able al ance ant ate ement ence ent er ible ic ion ism iti ive ize ment ous".split(),
    "",
)

# Syllable patterns. A "y" that acts as a consonant is marked as "Y" during stemming.
_SYLLABLE = "[^aeiouy]*+[aeiouy]*+.?"
_FIRST_SYLLABLE = f"^(?>arsen|commun|gener|{_SYLLABLE})"
_SHORT_SYLLABLE = "(?:^[aeiouy][^aeiouy]|[^aeiouy][aeiouy][^aeiouywxY])"


def with_stems(df: DataFrame, word: str, output_col: str) -> DataFrame:
    """Stem the lowercase words in column ``word`` and add the result as ``output_col``."""
    stem = col(output_col)
    stemmed = df.withColumn(output_col, regexp_replace(word, "(^|[aeiouy])y", "$1Y"))
    stemmed = stemmed.withColumns(
        {
            "_region_1": length(regexp_extract(stem, _FIRST_SYLLABLE, 0)),
            "_region_2": length(regexp_extract(stem, _FIRST_SYLLABLE + _SYLLABLE, 0)),
            output_col: _strip_plural_suffix(stem),
        }
    ).withColumn("_singular", stem)
    for step in (
        _strip_tense_suffix,
        _replace_final_y,
        _replace_step_2_suffix,
        _replace_step_3_suffix,
        _strip_step_4_suffix,
        _strip_final_e_or_l,
    ):
        stemmed = with_pushdown_barrier(stemmed, output_col, step(stem))
    final_stem = coalesce(
        when(length(word) <= 2, col(word)),
        try_element_at(_table(_IRREGULAR_STEMS), col(word)),
        when(col("_singular").isin(*_INVARIANT_WORDS), col("_singular")),
        replace(stem, lit("Y"), lit("y")),
    )
    return stemmed.select(*df.columns, final_stem.alias(output_col))


def _table(mapping: Mapping[str, str]) -> Column:
    return str_to_map(lit(",".join(f"{key}:{value}" for key, value in mapping.items())))


def _drop_last_chars(word: Column, num_chars: Column | int) -> Column:
    return left(word, length(word) - num_chars)


def _is_in_region(base: Column, region: int) -> Column:
    """Return whether the suffix following ``base`` is in the given Porter2 region (R1 or R2)."""
    return length(base) >= col(f"_region_{region}")


def _strip_plural_suffix(word: Column) -> Column:
    return (
        when(word.endswith("sses"), _drop_last_chars(word, 2))
        .when(
            word.endswith("ies") | word.endswith("ied"),
            _drop_last_chars(word, when(length(word) > 4, 2).otherwise(1)),
        )
        .when(
            word.endswith("s") & word.rlike("^[^aeiouy]*+[aeiouy].*[^su]s$"),
            _drop_last_chars(word, 1),
        )
        .otherwise(word)
    )


def _strip_tense_suffix(word: Column) -> Column:
    base = regexp_replace(word, "(?:ed|ing)(?:ly)?$", "")
    eed_base = regexp_replace(word, "eed(?:ly)?$", "")
    is_short = (length(base) == col("_region_1")) & base.rlike(f"{_SHORT_SYLLABLE}$")
    return (
        when(~right(word, lit(2)).isin("ed", "ly", "ng") | (base == word), word)
        .when(
            eed_base != word,
            when(_is_in_region(eed_base, 1), concat(eed_base, lit("ee"))).otherwise(
                word
            ),
        )
        .when(~base.rlike("[aeiouy]"), word)
        .when(base.rlike("(?:at|bl|iz)$") | is_short, concat(base, lit("e")))
        .otherwise(regexp_replace(base, r"([bdfgmnprt])\1$", "$1"))
    )


def _replace_final_y(word: Column) -> Column:
    ends_in_y = right(word, lit(1)).isin("y", "Y")
    return when(ends_in_y, regexp_replace(word, "(.[^aeiouy]).$", "$1i")).otherwise(
        word
    )


def _replace_suffix(
    word: Column,
    suffixes: Mapping[str, str],
    region: int,
    conditions: Mapping[str, Column],
) -> Column:
    """Replace the longest matching suffix if it is in ``region`` and satisfies its condition, if any."""
    suffix = regexp_extract(word, f"(?:{'|'.join(suffixes)})$", 0)
    base = _drop_last_chars(word, length(suffix))
    should_replace = right(word, lit(2)).isin(
        sorted({ending[-2:] for ending in suffixes})
    ) & (suffix != "")
    should_replace &= _is_in_region(base, region)
    for ending, condition in conditions.items():
        should_replace &= condition | (suffix != ending)
    return when(should_replace, concat(base, _table(suffixes)[suffix])).otherwise(word)


def _replace_step_2_suffix(word: Column) -> Column:
    return _replace_suffix(
        word,
        _STEP_2_SUFFIXES,
        1,
        {"li": word.rlike("[cdeghkmnrt]li$"), "ogi": word.endswith("logi")},
    )


def _replace_step_3_suffix(word: Column) -> Column:
    return _replace_suffix(
        word,
        _STEP_3_SUFFIXES,
        1,
        {"ative": _is_in_region(_drop_last_chars(word, 5), 2)},
    )


def _strip_step_4_suffix(word: Column) -> Column:
    return _replace_suffix(
        word,
        _STEP_4_SUFFIXES,
        2,
        {"ion": word.endswith("sion") | word.endswith("tion")},
    )


def _strip_final_e_or_l(word: Column) -> Column:
    base = _drop_last_chars(word, 1)
    should_strip_e = word.endswith("e") & (
        _is_in_region(base, 2)
        | (_is_in_region(base, 1) & ~base.rlike(f"{_SHORT_SYLLABLE}$"))
    )
    return when(
        should_strip_e | (word.endswith("ll") & _is_in_region(base, 2)), base
    ).otherwise(word)
