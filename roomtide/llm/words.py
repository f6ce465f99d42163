"""Vectorised word tokenisation and hashing of words and n-grams."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtide.llm import arrays

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _make_translation_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


# Byte translation tables that map separators to spaces and optionally lowercase A-Z.
VERBATIM_TABLE = _make_translation_table(string.whitespace)
LOWERCASE_TABLE = VERBATIM_TABLE.lower()
ALPHANUMERIC_TABLE = _make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
).lower()


class Words:
    """A tokenised text column, with words indexed consecutively across all texts.

    Text ``i`` has ``counts[i]`` words, starting at index ``bounds[i]``. Word ``j`` is
    ``raw[starts[j]:ends[j]]``. Text ``i`` begins in ``raw`` at ``text_starts[i]`` and is
    followed by one inserted space.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = VERBATIM_TABLE
    ) -> None:
        data, byte_offsets = arrays.flatten_bytes(texts)
        # Pad the last text with spaces so that every word can be read eight bytes at a time.
        self.raw = np.insert(data, np.pad(byte_offsets, (0, 8), "edge"), SPACE)
        self.text_starts = byte_offsets + np.arange(1, len(byte_offsets) + 1)
        self._spelt = np.frombuffer(
            self.raw.tobytes().translate(translation_table), np.uint8
        )
        is_word_byte = self._spelt != SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        uint64_view = np.ndarray(len(self._spelt) - 7, "<u8", self._spelt, strides=(1,))
        lengths = (self.ends - self.starts).clip(max=max_bytes)
        hashes = arrays.mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_chunk_counts)
        offsets = 8 * arrays.concat_ranges(1, tail_chunk_counts)
        mask = _LOW_BYTE_MASKS.take(lengths[word_indices] - offsets, mode="clip")
        tail_hashes = arrays.mix64(
            uint64_view[self.starts[word_indices] + offsets] & mask
        ) + offsets.view(np.uint64)
        hashes[long_words] += arrays.segment_sums(
            arrays.mix64(tail_hashes), arrays.lengths_to_offsets(tail_chunk_counts)
        )
        return hashes + lengths.view(np.uint64) * arrays.GOLDEN_GAMMA

    def take(self, word_indices: np.ndarray) -> pa.Array:
        """Return the normalised bytes of the words at the given indices."""
        return arrays.to_binary_array(self._spelt, np.append(0, self._edges)).take(
            2 * word_indices + 1
        )

    def joined(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words of each span with single spaces."""
        spans = arrays.to_list_array(
            arrays.lengths_to_offsets(lengths),
            self.take(arrays.concat_ranges(start_indices, lengths)),
        )
        return pc.binary_join(spans, pa.scalar(b" ", pa.large_binary()))

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that lies within one text."""
        return arrays.concat_ranges(
            self.bounds[:-1], (self.counts - size + 1).clip(min=0)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``size`` words, ignoring text boundaries."""
    num_ngrams = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, size):
        hashes *= arrays.GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_ngrams]
    return arrays.mix64(hashes)
