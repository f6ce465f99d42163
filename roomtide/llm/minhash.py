"""Shingle sets and MinHash LSH half keys, computed for one chunk of texts at a time."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roomtide.llm import arrays
from roomtide.llm.words import LOWERCASE_TABLE, Words, ngram_hashes


class ShingleSets:
    """Each text's distinct shingles of ``size`` lower-cased words, as sorted 64-bit hashes.

    A non-empty text with fewer than ``size`` words is padded to form a single shingle.
    """

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = Words(texts, LOWERCASE_TABLE)
        pad_lengths = np.where(words.counts > 0, size - words.counts, 0).clip(min=0)
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0
        )
        text_starts = arrays.lengths_to_offsets(words.counts + pad_lengths)[:-1]
        shingle_counts = (words.counts + pad_lengths - size + 1).clip(min=0)
        hashes = ngram_hashes(padded_hashes, size)[
            arrays.concat_ranges(text_starts, shingle_counts)
        ]
        offsets = arrays.lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_distinct = arrays.run_start_mask(hashes)
        is_distinct[offsets[:-1][shingle_counts > 0]] = True
        self.hashes = hashes[is_distinct]
        self.sizes = arrays.segment_sums(is_distinct, offsets)
        self.bounds = arrays.lengths_to_offsets(self.sizes)

    def digests(self) -> np.ndarray:
        """Return one 64-bit hash per shingle set."""
        return arrays.segment_sums(self.hashes, self.bounds).view(np.int64)

    def overlaps(self, other: ShingleSets) -> np.ndarray:
        """Return the size of each set's intersection with the corresponding set in ``other``."""
        sides = (np.split(side.hashes, side.bounds[1:-1]) for side in (self, other))
        return np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in zip(*sides)]
        )


@dataclass(frozen=True)
class TensoredLsh:
    """Tensored LSH with ``halves`` half keys of ``rows`` MinHash values each.

    Each pair of half keys forms the key of one hash table. The defaults give 276 tables with
    six-value keys from 72 MinHash functions instead of 1,656.
    """

    halves: int = 24
    rows: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in no table."""
        match_prob = similarity**self.rows
        return (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )

    def half_keys(self, shingle_sets: ShingleSets) -> pa.ListArray:
        """Return the half keys of each shingle set, or an empty list for an empty set."""
        non_empty = shingle_sets.sizes > 0
        starts = shingle_sets.bounds[:-1][non_empty]
        hashes = shingle_sets.hashes.astype(np.uint32)
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.halves, self.rows)
        )
        keys = np.empty((len(starts), self.halves), np.uint64)
        for half_idx, multipliers in enumerate(coefficients.astype(np.uint32) | 1):
            key = np.full(len(starts), half_idx, np.uint64)
            for multiplier in multipliers:
                key = arrays.mix64(key) + np.minimum.reduceat(
                    hashes * multiplier, starts
                )
            keys[:, half_idx] = key
        return arrays.to_list_array(
            arrays.lengths_to_offsets(non_empty * self.halves),
            keys.ravel().view(np.int64),
        )
