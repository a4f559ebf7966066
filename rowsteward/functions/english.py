"""English text analysis for full-text search: tokenization, stop word removal and normalization to lexemes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    col,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring_index,
    when,
)

from rowsteward.functions.stemming import with_stems

# The Snowball list of English stop words, without contractions, in alphabetical order.
STOP_WORDS = """
a about above after again against all am an and any are as at be because been before being below between both but
by can did do does doing don down during each few for from further had has have having he her here hers herself him
himself his how i if in into is it its itself just me more most my myself no nor not now of off on once only or
other our ours ourselves out over own s same she should so some such t than that the their theirs them themselves
then there these they this those through to too under until up very was we were what when where which while who
whom why will with you your yours yourself yourselves
""".split()

# Regexes for tokens of any length in lowercased text. Matching runs in linear time because the quantifiers are
# possessive and the address and path patterns are only tried at a token boundary.
_TOKEN_START = r"(?<![a-z0-9])(?<![a-z0-9._-][._-])"
_WORD = r"[0-9]*+\p{L}[\p{L}\p{M}0-9]*+"
_HOST = r"(?:[a-z0-9][a-z0-9_-]*+\.(?=[a-z0-9]))++[a-z]{2,}+(?![\p{L}0-9])(?::[0-9]++)?"
_PATH_SEGMENT = r"[a-z0-9_](?:[a-z0-9_-]|\.(?=[a-z0-9_]))*+"
_MARKUP = r"</?[a-z][^<>]*+>|&#?[a-z0-9]++;|(?<![a-z])[a-z]++://"
_TOKEN_PATTERNS = {
    "plain word": r"\p{L}++(?=[.,]?\s)",
    "e-mail address": rf"{_TOKEN_START}[a-z0-9][a-z0-9._-]*+@{_HOST}",
    "host or URL": rf"{_TOKEN_START}{_HOST}(?:/[^\s\"<>]++)?",
    "file path": rf"(?:{_TOKEN_START}{_PATH_SEGMENT})?(?:/{_PATH_SEGMENT})++",
    "version": r"[0-9]++(?:\.[0-9]++){2,}+",
    "decimal number": r"[+-]?[0-9]++(?:\.[0-9]++(?:e[+-]?[0-9]++)?|e[+-]?[0-9]++)",
    "word, perhaps with digits or hyphens": rf"{_WORD}(?:-{_WORD})*+",
    "integer": r"[+-]?[0-9]++",
}


def tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a text column into one row per lowercased ``token``, dropping stop words and the original column.

    Addresses, paths and numbers are not split, and markup is stripped. A hyphenated word also yields its parts,
    and a URL its host and path; only these subtokens can produce duplicates within a text.
    """
    lowercased = lower(text_col)
    may_have_markup = (
        col(text_col).contains("<")
        | col(text_col).contains("&")
        | col(text_col).contains("://")
    )
    plain_text = when(
        may_have_markup, regexp_replace(lowercased, _MARKUP, " ")
    ).otherwise(lowercased)
    stop_words = split(lit(" ".join(STOP_WORDS)), " ")
    matches = array_except(
        regexp_extract_all(plain_text, lit("|".join(_TOKEN_PATTERNS.values())), 0),
        stop_words,
    )
    token = col("token")
    host = substring_index(token, "/", 1)
    is_url = token.contains("/") & host.rlike(f"^{_HOST}$")
    is_hyphenated = token.contains("-") & token.rlike(rf"^{_WORD}(?:-{_WORD})++$")
    expanded_tokens = (
        when(is_url, array(token, host, substr(token, length(host) + 1)))
        .when(
            is_hyphenated,
            array_except(array_prepend(split(token, "-"), token), stop_words),
        )
        .otherwise(array(token))
    )
    return (
        df.withColumn("token", explode(matches))
        .drop(text_col)
        .withColumn("token", explode(expanded_tokens))
    )


def with_lexemes(df: DataFrame) -> DataFrame:
    """Add a ``lexeme`` column: the stem of ``token`` for words without digits, otherwise the token unchanged."""
    token = col("token")
    lexeme = when(token.rlike(r"^[\p{L}\p{M}-]++$"), col("lexeme")).otherwise(token)
    return with_stems(df, "token", "lexeme").withColumn("lexeme", lexeme)
