"""Token ids from a public tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lensmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_hashes,
    row_sums,
)
from lensmill.llm.tasks import apply_text_udf
from lensmill.llm.words import TokenizedTexts

_TEXTS_PER_CALL = 2_000

# A tokenizer that spells this like its words, one by one, is taken to drop white space.
_PROBE_TEXT = " It's  4\t2,\r\n\x0bnaïve\x0c 'll "

# A plain word is made of Latin-1 letters, and may end in one of these marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"


class WordTokenCache:
    """Words and their spellings in about 90 MB, half of what a dictionary would take for as many.

    A word has one slot, by its hash, and is compared with the word found there. Frequent words turn up early,
    so a slot is never given up and a full cache simply stays as it is.
    """

    def __init__(self, slot_bits: int = 23, max_bytes: int = 48 * 2**20):
        self._shift = 64 - slot_bits
        self._slots = np.zeros(1 << slot_bits, np.int32)
        # Words and spellings alternate. The first pair, to which free slots point, is empty.
        self._data = np.zeros(max_bytes, np.uint8)
        self._offsets = np.zeros(max_bytes // 8, np.int32)
        self._size = 2

    def spellings(
        self, words: pa.Array, spell: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """The spellings of non-empty words; ``spell`` is asked for those that the cache lacks."""
        slots = row_hashes(*flatten_bytes(words)) >> self._shift
        entries = self._slots[slots]
        known = to_binary_array(self._data, self._offsets[: self._size + 1])
        is_missing = pc.not_equal(known.take(entries), words)
        missing = np.flatnonzero(is_missing)
        found = pc.replace_with_mask(
            known.take(entries + 1), is_missing, spell(words.take(missing))
        )
        new = missing[entries[missing] == 0]
        self._add(
            slots[new],
            pa.concat_arrays([words, found]).take(
                np.column_stack((new, new + len(words))).ravel()
            ),
        )
        return found

    def _add(self, slots: np.ndarray, pairs: pa.Array) -> None:
        data, offsets = flatten_bytes(pairs)
        used = self._offsets[self._size]
        size = self._size + len(pairs)
        if len(data) <= len(self._data) - used and size < len(self._offsets):
            self._data[used : used + len(data)] = data
            self._offsets[self._size : size + 1] = used + offsets
            self._slots[slots] = np.arange(self._size, size, 2)
            self._size = size


class PlainWordEncoder:
    """Hands plain words straight to a tokenizer's model, as normalising and splitting cost four times as much.

    What these two steps make of each letter is asked of the tokenizer once.
    """

    def __init__(self, tokenizer: Tokenizer):
        def prepared(letter: str) -> str:
            letter = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer is not None
                else letter
            )
            return "".join(
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
            )

        self._tokenize = tokenizer.model.tokenize
        self._letters = {
            ord(letter): prepared(letter) for letter in _LETTERS
        } | dict.fromkeys(map(ord, _PUNCTUATION))
        self._marks = {
            mark: tokenizer.encode(mark, add_special_tokens=False).ids
            for mark in _PUNCTUATION
        }

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> PlainWordEncoder | None:
        """A speller, unless the tokenizer treats some pair of letters, a mark or a plain word in its own way."""
        added = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if tokenizer.pre_tokenizer is None or any(
            set(token) <= set(_LETTERS + _PUNCTUATION) for token in added
        ):
            return None
        probes = [first + first.join(_LETTERS) for first in _LETTERS] + [
            f"It{mark}" for mark in _PUNCTUATION
        ]
        speller = cls(tokenizer)
        encodings = tokenizer.encode_batch_fast(probes, add_special_tokens=False)
        expected = [array("I", encoding.ids).tobytes() for encoding in encodings]
        return (
            speller
            if speller.spelled(pa.array(probes)).to_pylist() == expected
            else None
        )

    def spelled(self, words: pa.Array) -> pa.Array:
        """Each word's ids, as the bytes of 32-bit integers."""
        ids, offsets = [], [0]
        for word in words.view(pa.string()).to_numpy(zero_copy_only=False):
            ids += [token.id for token in self._tokenize(word.translate(self._letters))]
            ids += self._marks.get(word[-1], ())
            offsets.append(len(ids))
        return to_binary_array(
            np.array(ids, np.uint32).view(np.uint8), 4 * np.array(offsets)
        )


class TextEncoder:
    """Encodes texts without special tokens, exactly as the tokenizer does.

    If the tokenizer drops white space, a word's ids don't depend on its neighbours. Each distinct word is then
    encoded once and remembered, which is several times as fast. Other tokenizers are given whole texts.
    """

    def __init__(self, tokenizer_file: str):
        # A task has one core, whereas the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole, *words = self._spelled(
            pa.array([_PROBE_TEXT.encode(), *_PROBE_TEXT.encode().split()])
        ).to_pylist()
        self.by_word = whole == b"".join(words)
        self._plain = PlainWordEncoder.of(self._tokenizer) if self.by_word else None
        self._cache = WordTokenCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ragged array of each text's ids. A null text has none."""
        units, ids, offsets = self._units(texts)
        lengths = np.diff(offsets)[units.codes]
        return (
            ids[concat_ranges(offsets[units.codes], lengths)],
            lengths_to_offsets(lengths)[units.offsets],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of each text's ids."""
        units, _, offsets = self._units(texts)
        return row_sums(np.diff(offsets)[units.codes], units.offsets)

    def _units(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """The texts as words or as wholes, and the ragged array of the ids of each distinct one."""
        if self.by_word:
            units = TokenizedTexts.of(texts)
            spellings = self._cache.spellings(units.vocabulary, self._spelled_words)
        else:
            units = TokenizedTexts(
                texts.fill_null("").cast(pa.binary()),
                np.arange(len(texts)),
                np.arange(len(texts) + 1),
            )
            spellings = self._spelled(units.vocabulary)
        data, offsets = flatten_bytes(spellings)
        return units, data.view(np.uint32), offsets // 4

    def _spelled_words(self, words: pa.Array) -> pa.Array:
        if self._plain is None:
            return self._spelled(words)
        is_plain = pc.match_substring_regex(words.view(pa.string()), _PLAIN_WORD)
        is_other = pc.invert(is_plain)
        spellings = pc.replace_with_mask(
            words, is_plain, self._plain.spelled(words.filter(is_plain))
        )
        return pc.replace_with_mask(
            spellings, is_other, self._spelled(words.filter(is_other))
        )

    def _spelled(self, texts: pa.Array) -> pa.Array:
        """Each text's ids, as the bytes of 32-bit integers."""
        spellings = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            some = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            spellings += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return pa.array(spellings, pa.binary())


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process, which a worker keeps from task to task."""
    return TextEncoder(tokenizer_file)


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``n_tokens``: the ids of the whole ``text``, none if it is null, plus one end mark."""
    counts = apply_text_udf(
        docs,
        lambda texts: pa.array(text_encoder(tokenizer_file).count(texts)),
        "bigint",
    )
    return docs.withColumn("n_tokens", counts + 1)
