"""Token ids for whole batches of texts, from the definition of a ``tokenizers`` tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from linkset.llm.arrays import (
    RaggedArray,
    WordHashes,
    counts_to_offsets,
    concat_ranges,
    iter_text_slices,
)

#: Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The words and the ids that a worker remembers at most, which takes 128 MB.
_CACHE_WORDS = 1 << 22
_CACHE_IDS = 1 << 24
# The tokenizer has a fixed cost per text, so new words are joined into texts of this many.
_WORDS_PER_TEXT = 32

# After a letter, these marks begin a word of their own, so that "end" and "end." share an entry.
_PUNCTUATION = ".,;:!?)"
_IS_MARK, _IS_LETTER = (
    np.isin(range(256), [*text.encode()]) for text in (_PUNCTUATION, ascii_letters)
)

# Texts are encoded word by word only if that gives the right ids for this one.
_PROBE_TEXT = (
    " The  end of\tthe line,\r\nisn't it?\n\n1 22\x0b333\x0c(New York) état , ж 日本 "
)


class TextEncoder:
    """Encodes texts without adding special tokens, padding or truncation.

    If the tokenizer drops white space and splits off punctuation, a text's ids are those of its
    words. Then each word is encoded once and remembered under a 64-bit hash, which is far faster.
    """

    def __init__(self, definition: str):
        self._definition = definition

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text."""
        encode = self._encode_by_word if self._works_by_word else self._encode_whole
        ids, counts = zip(*(encode(texts[part]) for part in iter_text_slices(texts)))
        return RaggedArray(
            np.concatenate(ids), counts_to_offsets(np.concatenate(counts))
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, np.array([*map(len, encodings)])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordHashes(_separate_punctuation(texts), lower_case=False)
        ids = self._cache.look_up(
            words.values, lambda new: self._encode_words(words.spelt(new))
        )
        return ids.values, np.diff(ids.bounds[words.bounds])

    def _encode_words(self, words: list[str]) -> RaggedArray:
        ids, starts, done = [], [], 0
        for first in range(0, len(words), _WORDS_PER_TEXT):
            text = " ".join(words[first : first + _WORDS_PER_TEXT])
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            starts += [done + start for start, _ in encoding.offsets]
            done += len(text) + 1
        word_starts = counts_to_offsets([len(word) + 1 for word in words])
        return RaggedArray(np.array(ids, ID_TYPE), np.searchsorted(starts, word_starts))

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache()

    @cached_property
    def _works_by_word(self) -> bool:
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array(
            [_PROBE_TEXT, *(f"word{mark}" for mark in _PUNCTUATION), *added]
        )
        return np.array_equal(
            self._encode_whole(probes)[0], self._encode_by_word(probes)[0]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the tokenizer must not start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """The texts with a blank between a letter and a punctuation mark that follows it."""
    data = RaggedArray.from_binary(texts, np.uint8)
    marks = np.flatnonzero(_IS_MARK.take(data.values[1:])) + 1
    marks = marks[_IS_LETTER[data.values[marks - 1]]]
    offsets = data.bounds + np.searchsorted(marks, data.bounds)
    buffers = map(pa.py_buffer, (offsets, np.insert(data.values, marks, ord(" "))))
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


class _WordCache:
    """The ids of recent words. Each word has one slot, which a later word may take over."""

    def __init__(self) -> None:
        self._clear()

    def look_up(
        self, hashes: np.ndarray, encode: Callable[[np.ndarray], RaggedArray]
    ) -> RaggedArray:
        """The ids of each word. ``encode`` is given one position of each word that is not known."""
        if self._n_ids > _CACHE_IDS:
            self._clear()
        slots = (hashes % _CACHE_WORDS).view(np.int64)
        entries = self._entries.take(slots)
        missing = np.flatnonzero(entries["hash"] != hashes)
        new, first, which, _ = np.unique_all(hashes[missing])
        encoded = encode(missing[first])
        start = self._n_ids
        self._n_ids += len(encoded.values)
        if self._n_ids > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids)
        self._ids[start : self._n_ids] = encoded.values
        columns = new, start + encoded.bounds[:-1], encoded.lengths
        entries[missing] = np.rec.fromarrays(columns, entries.dtype)[which]
        self._entries[slots[missing]] = entries[missing]
        ids = self._ids.take(concat_ranges(entries["start"], entries["count"]))
        return RaggedArray(ids, counts_to_offsets(entries["count"]))

    def _clear(self) -> None:
        self._entries = np.zeros(
            _CACHE_WORDS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids, self._n_ids = np.empty(_CACHE_IDS, ID_TYPE), 0
