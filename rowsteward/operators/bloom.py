"""A Bloom filter that prunes most unmatched rows before a join shuffles them.

All bits for a key fall in one 64-bit word, so a probe is one array access and one comparison. The filter is built
with an aggregation and probed with a broadcast join, using only built-in expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from rowsteward.functions.bits import bit_mask
from rowsteward.plans.checkpoints import checkpoint

# The false positive rate is about 0.4% at the maximum bits per key and about 17% at the minimum.
_MOST_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 16, 4
_WORDS_PER_PAGE = 256
_PAGE_BYTES = 8 * _WORDS_PER_PAGE


@dataclass(frozen=True)
class BloomFilter:
    keys: Sequence[str]
    pages: DataFrame
    word: Column
    mask: Column

    @classmethod
    def of(
        cls, lookup: DataFrame, keys: Sequence[str], num_keys: int, max_bytes: int
    ) -> "BloomFilter | None":
        """Build a filter of at most ``max_bytes`` for ``num_keys`` lookup keys, or return None if it would saturate."""
        num_pages = min(
            math.ceil(num_keys * _MOST_BITS_PER_KEY / 8 / _PAGE_BYTES),
            max_bytes // _PAGE_BYTES,
        )
        bits_per_key = 8 * _PAGE_BYTES * num_pages / max(num_keys, 1)
        if bits_per_key < _FEWEST_BITS_PER_KEY:
            return None
        # Hashes are type-dependent, so cast probe keys to the lookup's types. A key that fails the cast has no match.
        key_hash = xxhash64(
            *(col(key).try_cast(lookup.schema[key].dataType) for key in keys)
        )
        word_index = pmod(key_hash, lit(num_pages * _WORDS_PER_PAGE))
        probes = range(round(0.4 * min(bits_per_key, _MOST_BITS_PER_KEY)))
        bit_positions = (
            shiftrightunsigned(key_hash, 58 - 6 * probe).bitwiseAND(63)
            for probe in probes
        )
        mask = reduce(
            lambda acc, pos: acc.bitwiseOR(bit_mask(pos)), bit_positions, lit(0)
        )

        zero_words = lookup.sparkSession.range(num_pages * _WORDS_PER_PAGE).select(
            "id", lit(0)
        )
        by_word = (
            lookup.select(word_index.alias("word"), mask.alias("bits"))
            .union(zero_words)
            .groupBy("word")
        )
        page_words = sort_array(collect_list(struct("word", "bits")))["bits"]
        by_page = by_word.agg(bit_or("bits").alias("bits")).groupBy(
            _page_index(col("word")).alias("_page")
        )
        return cls(
            keys, checkpoint(by_page.agg(page_words.alias("_words"))), word_index, mask
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the lookup, plus any false positives."""
        return self._probe(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed to have no match."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        stored_word = get("_words", (self.word % _WORDS_PER_PAGE).cast("int"))
        not_null_conditions = [col(key).isNotNull() for key in self.keys]
        match_conditions = [
            _page_index(self.word) == col("_page"),
            stored_word.bitwiseAND(self.mask) == self.mask,
        ]
        return df.join(
            broadcast(self.pages), not_null_conditions + match_conditions, how
        )


def _page_index(word_index: Column) -> Column:
    return call_function("div", word_index, lit(_WORDS_PER_PAGE))
