"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Both sides keep only the minimum k-gram hash of each window. Identical windows select the same
k-gram, so joining on these fingerprints and extending each hit word by word finds every shared
window.

The benchmark is the query set. It is split by size into bounded blocks that are broadcast to the
executors, so the join runs map-side and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm import arrays
from roomtide.llm.expressions import text_or_empty
from roomtide.llm.staging import broadcast_if_small, materialize
from roomtide.llm.tasks import Columns, iter_chunks, select_id_and_text, map_batches
from roomtide.llm.words import ALPHANUMERIC_TABLE, Words, ngram_hashes
from roomtide.operators.joins import null_safe_join, union_all

BLOCK_BYTES = 16 * 1024 * 1024
_HITS_AT_ONCE = 1 << 19
_FILTER_BITS = 24

# ``version`` is a hash of the text that distinguishes rows with the same ``doc_id``.
_DOCUMENT_KEY = ["doc_id", "version"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the spans where documents share ``window`` consecutive words with a benchmark item.

    Shorter items must match in full, and items without words match nothing. Words are runs of
    letters, digits and non-ASCII characters, with A-Z lower-cased.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``, with
    ``n_words``, the matched half-open ``spans`` of word indices, the matched word count ``n_hit``,
    and the distinct ``item_id`` values as sorted strings in ``items``. Items with a null id still
    match but are not listed.

    Texts are never truncated, and null text has no words. An empty benchmark matches nothing,
    empty input returns no rows, and other columns are not read.
    """
    return _find_benchmark_matches(
        documents, benchmark, window, gram, block_bytes
    ).select(
        "doc_id",
        "n_words",
        _count_covered_words(F.col("spans")).alias("n_hit"),
        "spans",
        F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop contaminated rows, keeping all columns. Rows sharing an id are checked independently."""
    contaminated = _find_benchmark_matches(
        documents, benchmark, window, gram, BLOCK_BYTES
    ).filter(F.size("spans") > 0)
    drop_keys = broadcast_if_small(contaminated.select(_DOCUMENT_KEY))
    same_id = documents["doc_id"].eqNullSafe(drop_keys["doc_id"])
    same_text = F.xxhash64(F.make_valid_utf8(documents["text"])) == drop_keys["version"]
    return documents.join(drop_keys, same_id & same_text, "left_anti")


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int, block_bytes: int
) -> DataFrame:
    """Return each row's matched ``spans`` and ``items`` across all benchmark blocks."""
    texts = select_id_and_text(documents).withColumn("version", F.xxhash64("text"))
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", *items.columns)) + 8)
    ).first()[0]
    n_blocks = (total_bytes or 0) // block_bytes + 1
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks))
    matches, *other_matches = [
        _match_block(
            texts, items.filter(block_id == i).distinct(), window, min(gram, window)
        )
        for i in range(n_blocks)
    ]
    return (
        _merge_block_matches(matches, union_all(other_matches))
        if other_matches
        else matches
    )


def winnow(
    gram_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the positions of the rightmost minimum in each given window of ``width`` hashes."""
    minima = arrays.sliding_minimum(gram_hashes, width)
    pending = np.zeros(len(minima), bool)
    pending[window_starts] = True
    selected = np.zeros(len(gram_hashes), bool)
    for offset in reversed(range(width)):
        is_min = pending & (gram_hashes[offset : offset + len(minima)] == minima)
        selected[offset : offset + len(minima)] |= is_min
        pending ^= is_min
    return np.flatnonzero(selected)


class _HashedTexts(Words):
    """Texts split into words, with precomputed word hashes."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts, ALPHANUMERIC_TABLE)
        self.hashed = self.hashes()

    def room(self, positions: np.ndarray, step: int) -> np.ndarray:
        """Return the distance in words from each position to its text's boundary along ``step``."""
        text_idx = self.text_of(positions)
        return (
            positions - self.bounds[text_idx]
            if step < 0
            else self.bounds[text_idx + 1] - 1 - positions
        )


class _Fingerprints:
    """A sorted fingerprint index over benchmark item windows of ``window`` words."""

    def __init__(
        self, items: _HashedTexts, window_starts: np.ndarray, window: int, gram: int
    ) -> None:
        self.items = items
        self.window = window
        self.gram = min(gram, window)
        hashes, positions = self._of(items, window_starts)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.places = positions[order]
        self.present = np.zeros(
            1 << min(_FILTER_BITS, len(hashes).bit_length() + 6), bool
        )
        self.present[self._slot(hashes)] = True

    def shared_spans(
        self, texts: _HashedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (starts, ends, item indices) for spans shared with benchmark items."""
        hashes, positions = self._of(texts, texts.windows(self.window))
        is_candidate = self.present[self._slot(hashes)]
        hashes = hashes[is_candidate]
        positions = positions[is_candidate]
        first_match = np.searchsorted(self.hashes, hashes)
        offsets = arrays.lengths_to_offsets(
            np.searchsorted(self.hashes, hashes, "right") - first_match
        )
        for batch_start in range(0, offsets[-1], _HITS_AT_ONCE):
            hits = np.arange(batch_start, min(batch_start + _HITS_AT_ONCE, offsets[-1]))
            probe = np.searchsorted(offsets, hits, "right") - 1
            text_pos = positions[probe]
            item_pos = self.places[first_match[probe] + hits - offsets[probe]]
            starts = text_pos - self._agreement(texts, text_pos, item_pos, -1) + 1
            ends = text_pos + self._agreement(texts, text_pos, item_pos, 1)
            is_match = ends - starts >= self.window
            yield starts[is_match], ends[is_match], self.items.text_of(
                item_pos[is_match]
            )

    def _of(
        self, texts: _HashedTexts, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        gram_hashes = ngram_hashes(texts.hashed, self.gram)
        positions = winnow(gram_hashes, window_starts, self.window - self.gram + 1)
        return gram_hashes[positions], positions

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.present) - 1)

    def _agreement(
        self, texts: _HashedTexts, text_pos: np.ndarray, item_pos: np.ndarray, step: int
    ) -> np.ndarray:
        """Count consecutive matching words from each hit along ``step``, capped at one window."""
        max_distance = np.minimum(
            texts.room(text_pos, step), self.items.room(item_pos, step)
        )
        match_lengths = np.zeros(len(text_pos), np.int64)
        active = np.arange(len(text_pos))
        for distance in range(self.window):
            active = active[max_distance[active] >= distance]
            word_hashes = texts.hashed[text_pos[active] + step * distance]
            active = active[
                word_hashes == self.items.hashed[item_pos[active] + step * distance]
            ]
            match_lengths[active] += 1
        return match_lengths


def _fingerprint_items(texts: pa.Array, window: int, gram: int) -> list[_Fingerprints]:
    """Build one fingerprint index for full windows and one for each shorter item length."""
    items = _HashedTexts(texts)
    starts_by_size = {
        size: items.bounds[:-1][items.counts == size] for size in range(1, window)
    }
    starts_by_size[window] = items.windows(window)
    return [
        _Fingerprints(items, starts, size, gram)
        for size, starts in starts_by_size.items()
        if len(starts)
    ]


def _match_block(
    texts: DataFrame, items: DataFrame, window: int, gram: int
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items.toArrow())

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        item_ids, item_texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        fingerprint_indexes = _fingerprint_items(item_texts, window, gram)
        return (
            _match_chunk(chunk, fingerprint_indexes, item_ids)
            for chunk in iter_chunks(batches)
        )

    schema = (
        "doc_id long, version long, n_words long, "
        "spans array<struct<start: long, end: long>>, items array<string>"
    )
    matches = materialize(map_batches(texts, match_partition, schema), "contamination")
    broadcast_items.destroy()
    return matches


def _match_chunk(
    chunk: pa.RecordBatch, fingerprint_indexes: list[_Fingerprints], item_ids: pa.Array
) -> Columns:
    texts = _HashedTexts(chunk["text"])
    starts = ends = text_item_keys = np.zeros(0, np.int64)
    for index in fingerprint_indexes:
        for new_starts, new_ends, items in index.shared_spans(texts):
            text_item_keys = np.union1d(
                text_item_keys, texts.text_of(new_starts) << 32 | items
            )
            starts = np.append(starts, new_starts)
            ends = np.append(ends, new_ends)
            starts, ends = arrays.merge_overlapping_spans(starts, ends)
    text_starts = texts.bounds[texts.text_of(starts)]
    spans = pa.record_batch(
        {"start": starts - text_starts, "end": ends - text_starts}
    ).to_struct_array()
    item_offsets = np.searchsorted(text_item_keys >> 32, np.arange(len(chunk) + 1))
    return {
        **{name: chunk[name] for name in _DOCUMENT_KEY},
        "n_words": texts.counts,
        "spans": arrays.to_list_array(np.searchsorted(starts, texts.bounds), spans),
        "items": arrays.to_list_array(
            item_offsets, item_ids.take(text_item_keys & 0xFFFFFFFF)
        ),
    }


def _merge_block_matches(matches: DataFrame, other_matches: DataFrame) -> DataFrame:
    """Merge the other blocks' matches into the first block's rows. Resulting spans may overlap."""
    array_cols = ("spans", "items")
    extra_matches = other_matches.filter(F.size("spans") > 0).groupBy(_DOCUMENT_KEY)
    extra_matches = extra_matches.agg(
        *[F.flatten(F.collect_set(name)).alias(f"more_{name}") for name in array_cols]
    )
    merged_cols = {
        name: F.coalesce(F.array_union(name, f"more_{name}"), name)
        for name in array_cols
    }
    return null_safe_join(matches, extra_matches, _DOCUMENT_KEY, "left").withColumns(
        merged_cols
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        n_covered = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(max_end.alias("reach"), n_covered.alias("words"))

    initial = F.expr("named_struct('reach', 0L, 'words', 0L)")
    return F.aggregate(F.sort_array(spans), initial, add_span)["words"]
