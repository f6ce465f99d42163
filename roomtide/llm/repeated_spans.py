"""Remove repeated passages using one FM-index per shard.

Matching every document against every shard would be quadratic in the corpus size, so the data is
partitioned by content. The *anchor* of a window is its minimum word n-gram hash (a minimizer), so
identical windows have the same anchor. Consecutive windows that share an anchor form a *passage*.
Passages are shuffled to their anchor's shard, which indexes its distinct passages and reports the
positions where the matching statistics reach the window length.

A passage whose anchor occurs only once cannot contain a repeat and is not sent to a shard. Skewed
anchors are salted across multiple shards. The first occurrences of each window in those shards are
compared in another round, partitioned by the full window and salted again if still skewed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm import arrays
from roomtide.llm.fm_index import FmIndex
from roomtide.llm.repeated_rows import drop_duplicate_rows
from roomtide.llm.staging import ScratchTables, materialize
from roomtide.llm.tasks import Columns, select_id_and_text, map_chunks, map_groups
from roomtide.llm.words import Words, ngram_hashes
from roomtide.operators.joins import null_safe_join, union_all

# ``version`` is a hash of the text that distinguishes rows with the same ``doc_id``.
_DOCUMENT_KEY = ["doc_id", "version"]
_SPAN_SCHEMA = "doc_id long, version int, start int, length int"
_MAX_PASSAGE_WINDOWS = 40


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They do not affect the result.

    ``anchor_words`` is the anchor n-gram size, ``shard_words`` is the target number of words per
    shard, and ``crowd`` is the target number of passages per salt bucket of an anchor.
    """

    anchor_words: int = 7
    shard_words: int = 500_000
    crowd: int = 2_000

    def __post_init__(self) -> None:
        if self.crowd < 2:
            raise ValueError("a crowd has at least 2 passages")

    def routing(self, key: str, passages: str) -> dict[str, Column]:
        """Return the ``route`` (salted hash of ``key``) and ``salts`` (salt bucket count) columns.

        ``passages`` names the column that holds the number of passages sharing the key.
        """
        n_salts = F.ceil(F.col(passages) / self.crowd)
        salt = F.pmod(F.xxhash64(*_DOCUMENT_KEY, "start", n_salts), n_salts)
        return {"route": F.hash(key, salt), "salts": n_salts}


def remove_repeated_spans(
    documents: DataFrame, window: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text. For each document, returns
    ``n_words``, ``n_removed``, the ``removed`` half-open spans of word indices and the remaining
    ``text`` with its original whitespace. Rows with a null ``doc_id`` are dropped. Duplicate rows
    count as one document and get the same result; different texts with one id are ordered by hash.

    Texts are never truncated. A null text is returned as an empty string with zero words. Empty
    input produces no rows, and other columns are not read.
    """
    texts_df = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    version_column = {"version": F.hash("text")}
    spans_df = _find_repeated_spans(
        drop_duplicate_rows(texts_df).withColumns(version_column), window, sharding
    )
    texts_with_spans_df = texts_df.withColumns(version_column).join(
        spans_df, _DOCUMENT_KEY, "left"
    )
    schema = (
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>, text string"
    )
    return map_chunks(texts_with_spans_df, _remove_spans, schema)


def _find_repeated_spans(
    texts_df: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the repeated ``spans`` of each document that has any. Spans may overlap."""
    with ScratchTables(texts_df.sparkSession, "repeats") as scratch:
        pending_df = _find_candidate_passages(texts_df, window, sharding, scratch)
        passages_df, span_dfs = _with_passage_text(pending_df, texts_df), [
            pending_df.limit(0)
        ]
        while n_words := pending_df.agg(F.sum("length")).first()[0]:
            results_df = scratch.table(
                _searched(passages_df, n_words // sharding.shard_words + 1, window)
            )
            span_dfs.append(results_df.filter("passage IS NULL"))
            pending_df = results_df.filter("passage IS NOT NULL")
            passages_df = pending_df.withColumns(sharding.routing("passage", "salts"))
        spans_agg = F.collect_list(F.struct("start", "length")).alias("spans")
        return materialize(
            union_all(span_dfs).groupBy(_DOCUMENT_KEY).agg(spans_agg), "repeated-spans"
        )


def _searched(passages: DataFrame, n_shards: int, window: int) -> DataFrame:
    sharded_df = passages.withColumn("shard", F.pmod("route", F.lit(n_shards))).drop(
        "route", "length"
    )
    schema = f"{_SPAN_SCHEMA}, salts long, passage binary"
    return map_groups(
        sharded_df, "shard", lambda shard: _search_shard(shard, window), schema
    )


def _find_candidate_passages(
    texts_df: DataFrame, window: int, sharding: ShardingConfig, scratch: ScratchTables
) -> DataFrame:
    """Return the passages whose anchor occurs more than once, with ``route`` as the shard key."""
    anchor_words = min(sharding.anchor_words, window)
    schema = f"{_SPAN_SCHEMA}, anchor long, recurs boolean"
    with ScratchTables(texts_df.sparkSession, "anchors") as anchor_scratch:
        passages_df = anchor_scratch.table(
            map_chunks(
                texts_df,
                lambda chunk: _split_into_passages(chunk, window, anchor_words),
                schema,
            )
        )
        repeated_anchors_df = (
            passages_df.groupBy("anchor")
            .agg(F.count("*").alias("passages"), F.max("recurs").alias("recurs"))
            .filter("passages > 1 OR recurs")
            .drop("recurs")
        )
        candidates_df = null_safe_join(
            passages_df, repeated_anchors_df, ["anchor"], "inner"
        )
        routed_df = candidates_df.withColumns(sharding.routing("anchor", "passages"))
        return scratch.table(routed_df.drop("anchor", "recurs", "passages"))


def _split_into_passages(
    chunk: pa.RecordBatch, window: int, anchor_words: int
) -> Columns:
    """Group each text's windows into passages. ``recurs`` flags an anchor repeated within one."""
    words = Words(chunk["text"])
    gram_hashes = ngram_hashes(words.hashes(), anchor_words)
    window_starts = words.windows(window)
    anchors = arrays.sliding_minimum(gram_hashes, window - anchor_words + 1)[
        window_starts
    ]
    row_indices = arrays.segment_ids((words.counts - window + 1).clip(min=0))
    position_in_run = arrays.concat_ranges(
        0, arrays.run_lengths(arrays.run_start_mask(anchors, row_indices))
    )
    is_passage_start = position_in_run % _MAX_PASSAGE_WINDOWS == 0
    starts, anchors, row_indices = (
        window_starts[is_passage_start],
        anchors[is_passage_start],
        row_indices[is_passage_start],
    )
    lengths = arrays.run_lengths(is_passage_start) + window - 1
    n_grams = lengths - anchor_words + 1
    is_anchor = gram_hashes[arrays.concat_ranges(starts, n_grams)] == np.repeat(
        anchors, n_grams
    )
    return {
        **{name: chunk[name].take(row_indices) for name in _DOCUMENT_KEY},
        "start": starts - words.bounds[row_indices],
        "length": lengths,
        "anchor": anchors.view(np.int64),
        "recurs": arrays.segment_sums(is_anchor, arrays.lengths_to_offsets(n_grams))
        > 1,
    }


def _with_passage_text(candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add a ``passage`` column containing each passage's words joined by single spaces."""

    def extract_passages(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        spans = chunk["spans"].flatten()
        row_indices, starts, lengths = _flatten_spans(chunk["spans"], words)
        return {
            **{name: chunk[name].take(row_indices) for name in _DOCUMENT_KEY},
            **{name: spans.field(name) for name in span_fields},
            "passage": words.joined(starts, lengths),
        }

    span_fields = ["start", "length", "salts", "route"]
    spans_agg = F.collect_list(F.struct(*span_fields)).alias("spans")
    texts_with_spans_df = texts_df.join(
        candidates_df.repartition(*_DOCUMENT_KEY).groupBy(_DOCUMENT_KEY).agg(spans_agg),
        _DOCUMENT_KEY,
    )
    return map_chunks(
        texts_with_spans_df,
        extract_passages,
        f"{_SPAN_SCHEMA}, salts long, route int, passage binary",
    )


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Return a shard's repeated spans and the salted windows that need another round.

    Repeated spans have a null ``passage``. First occurrences of salted windows keep their text.
    """
    sort_keys = [*_DOCUMENT_KEY, "start"]
    shard = shard.sort_by([(name, "ascending") for name in sort_keys])
    shard = shard.filter(
        arrays.run_start_mask(*(shard[name].to_numpy() for name in sort_keys))
    )
    words = Words(shard["passage"])
    window_starts = words.windows(window)
    is_repeat = _matching_statistics(shard["passage"], words)[window_starts] >= window
    starts, ends = arrays.merge_overlapping_spans(
        window_starts[is_repeat], window_starts[is_repeat] + window
    )

    is_salted = np.repeat(shard["salts"].to_numpy() > 1, words.counts - window + 1)
    pending_starts = window_starts[is_salted & ~is_repeat]
    pending_lengths = np.full(len(pending_starts), window)
    pending_texts = words.joined(pending_starts, pending_lengths)

    all_starts = np.concatenate([starts, pending_starts])
    row_indices = words.text_of(all_starts)
    return {
        **{name: shard[name].take(row_indices) for name in (*_DOCUMENT_KEY, "salts")},
        "start": shard["start"].to_numpy()[row_indices]
        + all_starts
        - words.bounds[row_indices],
        "length": np.concatenate([ends - starts, pending_lengths]),
        "passage": pa.concat_arrays(
            [pa.nulls(len(starts), pending_texts.type), pending_texts]
        ),
    }


def _matching_statistics(passages: pa.Array, words: Words) -> np.ndarray:
    """Index the first occurrence of each passage and match all passages against that index."""
    positions = np.arange(words.bounds[-1])
    encoded_words = words.take(positions).dictionary_encode()
    symbols = encoded_words.indices.to_numpy()
    _, first_indices = np.unique(
        passages.dictionary_encode().indices.to_numpy(), return_index=True
    )
    indexed_positions = arrays.concat_ranges(
        words.bounds[first_indices], words.counts[first_indices]
    )
    offsets = arrays.lengths_to_offsets(words.counts[first_indices])
    index = FmIndex(
        symbols[indexed_positions],
        offsets,
        indexed_positions,
        len(encoded_words.dictionary),
    )
    return index.matching_statistics(symbols, words.bounds, positions)


def _flatten_spans(
    spans: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first word index and length of every span."""
    row_indices = arrays.segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    starts = words.bounds[row_indices] + flat_spans.field("start").to_numpy()
    return row_indices, starts, flat_spans.field("length").to_numpy()


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    _, span_starts, lengths = _flatten_spans(chunk["spans"], words)
    starts, ends = arrays.merge_overlapping_spans(span_starts, span_starts + lengths)
    row_indices = words.text_of(starts)
    span_offsets = np.searchsorted(starts, words.bounds)

    # Remove each span's trailing whitespace too, without going past the end of its text.
    text_starts = words.text_starts[:-1]
    text_ends = words.text_starts[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.raw))[ends], text_ends[row_indices]
    )
    split_points = np.sort(
        np.concatenate([text_starts, words.starts[starts], span_byte_ends, text_ends])
    )
    retained_segments = arrays.to_binary_array(words.raw, split_points).take(
        np.arange(0, len(split_points), 2)
    )
    data, segment_offsets = arrays.flatten_bytes(retained_segments)

    relative_spans = {
        "start": starts - words.bounds[row_indices],
        "end": ends - words.bounds[row_indices],
    }
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "n_removed": arrays.segment_sums(ends - starts, span_offsets),
        "removed": arrays.to_list_array(
            span_offsets, pa.record_batch(relative_spans).to_struct_array()
        ),
        "text": arrays.to_binary_array(
            data, segment_offsets[span_offsets + np.arange(len(span_offsets))]
        ),
    }
