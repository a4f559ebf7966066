"""Task-side text tokenization. Token ids are serialized as little-endian unsigned 32-bit integers."""

import os
import re
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowsteward.llm.words import TokenizedTexts

ID_BYTES = 4

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_WORD_CACHE_BYTES = 4 << 20

# Latin and Cyrillic letters, which are normalized per character, and punctuation that often follows a letter.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]"
_PUNCTUATION_PATTERN = "[.,;:!?*#$%&]"

# Synthetic text that exercises every fast path of word-level encoding.
_PROBE_TEXT = " The  QUICK, unheardofwordling's\tfox.\n\nGröße: 12 Été; Ёжик?! a*** b#$%& it's\r\nOver. "


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, falling back to the default tokenizer in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def build_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as token ids without adding special tokens. Null texts yield no ids.

    Uses word-level encoding, which is about 10x faster, if it matches full-text encoding on a probe input.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = _CachingEncoder(tokenizer)
    probe = pa.array(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    return (
        encoder.by_words
        if encoder.by_words(probe) == encoder.by_texts(probe)
        else encoder.by_texts
    )


def ids_to_bytes(id_lists: Iterable[list[int]]) -> pa.Array:
    """Serialize each list of token ids to one binary value."""
    flat_ids, offsets = array("I"), array("i", [0])
    for id_list in id_lists:
        flat_ids.fromlist(id_list)
        offsets.append(len(flat_ids) * ID_BYTES)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.asarray(flat_ids, "<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids for the first words seen, which include the most frequent ones."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = ids_to_bytes([])
        letters = re.findall(_LETTER_PATTERN, "".join(map(chr, range(0x500))))
        self._spellings = {
            ord(letter): self._as_the_model_sees(letter) for letter in letters
        }

    def by_texts(self, texts: pa.Array) -> pa.Array:
        return ids_to_bytes(
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        )

    def by_words(self, texts: pa.Array) -> pa.Array:
        """Encode each distinct word once, splitting off punctuation that follows a letter."""
        words = TokenizedTexts(texts.cast(pa.string()))
        parts = TokenizedTexts(
            pc.replace_substring_regex(
                words.vocabulary,
                f"({_LETTER_PATTERN})({_PUNCTUATION_PATTERN})",
                r"\1 \2",
            )
        )
        return _gather_ids_per_text(
            words, _gather_ids_per_text(parts, self._look_up(parts.vocabulary))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        ids = self._ids.take(pc.index_in(words, self._words))
        is_cache_miss = ids.is_null()
        is_alpha_miss = pc.and_(
            is_cache_miss, pc.match_substring_regex(words, f"^{_LETTER_PATTERN}+$")
        )
        ids = pc.replace_with_mask(
            ids, is_alpha_miss, self._by_model(words.filter(is_alpha_miss))
        )
        ids = pc.replace_with_mask(
            ids, ids.is_null(), self.by_texts(words.filter(ids.is_null()))
        )
        if self._ids.nbytes < _WORD_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, words.filter(is_cache_miss)])
            self._ids = pa.concat_arrays([self._ids, ids.filter(is_cache_miss)])
        return ids

    def _by_model(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words directly with the model, skipping pre-tokenization, which dominates run time."""
        normalized = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spellings)
            .split()
        )
        return ids_to_bytes(
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, normalized)
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )


def _gather_ids_per_text(words: TokenizedTexts, token_ids: pa.Array) -> pa.Array:
    """Concatenate the token ids of each text's words, given the token ids of each vocabulary entry."""
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.append(0, np.cumsum(words.per_row)), token_ids.take(words.ids)
        ),
        b"",
    )
