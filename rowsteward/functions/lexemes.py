"""Simple lexeme extraction for text in any language: lowercase, remove stop words and strip English plurals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

# Words too common to be useful search terms.
STOP_WORDS = "a an and are as at be by for from in is it of on or some that the this to was with".split()

_WORD = r"[\p{L}\p{Nd}]+"
_MIN_PLURAL_LENGTH = 4


def extract_lexemes(text: Column) -> Column:
    """Return the distinct lexemes in ``text`` in no particular order, or null for null input."""
    words = array_except(
        regexp_extract_all(lower(text), lit(_WORD), 0), lit(STOP_WORDS)
    )
    return array_distinct(transform(words, singular))


def singular(word: Column) -> Column:
    """Singularize a word: replace a trailing "ies" with "y", or strip a trailing "s" not preceded by "s" or "u"."""
    length = F.length(word)
    return (
        when(
            ~word.endswith("s")
            | (length < _MIN_PLURAL_LENGTH)
            | word.endswith("ss")
            | word.endswith("us"),
            word,
        )
        .when(word.endswith("ies"), concat(left(word, length - 3), lit("y")))
        .otherwise(left(word, length - 1))
    )
