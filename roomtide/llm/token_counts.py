"""Count byte-pair encoding (BPE) tokens without materializing them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roomtide.llm import arrays, pieces
from roomtide.llm.tasks import Columns, iter_chunks, select_id_and_text, map_batches

_WORD_CACHE_SIZE = 1 << 18


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for every row, regardless of its id.

    ``tokenizer_path`` points to a BPE model for the ``tokenizers`` library, and the counts match
    that library's. No special tokens are added; one that appears in a text counts as one token.

    Texts are never truncated. A null or empty text has zero bytes and zero tokens. Duplicate rows
    are counted separately. Empty input produces no rows, and other columns are not read.
    """
    tokenizer_json = pieces.read_tokenizer_json(tokenizer_path)
    _validate_bpe_config(json.loads(tokenizer_json))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counter = TokenCounter(tokenizer_broadcast.value)
        for chunk in iter_chunks(batches, chunk_bytes=pieces.CHUNK_BYTES):
            yield {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(chunk["text"]).fill_null(0),
                "n_tokens": counter.count(chunk["text"]),
            }

    return map_batches(
        select_id_and_text(documents),
        count_partition,
        "doc_id long, n_bytes long, n_tokens long",
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, applied lowest rank first, then leftmost, until no ranked pair remains.

    Symbols are kept in a doubly linked list and candidate pairs in a min-heap. Entries invalidated
    by an earlier merge are skipped when popped (lazy deletion), so n symbols take O(n log n) time.
    """
    get_rank, n_symbols = ranks.get, len(symbols)
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [rank * n_symbols + left for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The None sentinel marks both ends: after the last symbol and, as index -1, before the first.
    symbols = [*symbols, None]
    prev_links = list(range(-1, n_symbols))
    next_links = list(range(1, n_symbols + 1))
    n_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), n_symbols)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, rank * n_symbols + prev_index)
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, rank * n_symbols + left)
    return n_merges


class TokenCounter:
    """Count tokens as the number of initial symbols minus the number of merges.

    The ``tokenizers`` library is used only for normalization and pre-tokenization.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        word_suffix = model.get("end_of_word_suffix") or ""

        # Cache per word too, since pieces that differ in case or punctuation still share words.
        @lru_cache(_WORD_CACHE_SIZE)
        def count_word_tokens(word: str) -> int:
            return len(word) - count_merges([*word[:-1], word[-1] + word_suffix], ranks)

        self._count_word = count_word_tokens
        empty_model = model | {"vocab": {}, "merges": []}
        preprocessor = Tokenizer.from_str(json.dumps(config | {"model": empty_model}))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        added_token_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._special = re.compile(
            "|".join(sorted(added_token_patterns, key=len, reverse=True)) or "(?!)"
        )
        self._at_spaces = pieces.can_split_at_spaces(config)
        self._cache = pieces.PieceCache(pa.int32())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        text_pieces, offsets = pieces.split_into_pieces(texts, self._at_spaces)
        return arrays.segment_sums(
            self._cache.values_of(text_pieces, self._count_pieces).to_numpy(), offsets
        )

    def _count_pieces(self, uncached_pieces: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count_piece, uncached_pieces.cast(pa.large_string()).to_pylist()),
            pa.int32(),
        )

    def _count_piece(self, piece: str) -> int:
        segments = self._special.split(piece)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._split(self._normalize(segment)):
                n_tokens += self._count_word(word)
        return n_tokens


def _validate_bpe_config(config: dict) -> None:
    model = config["model"]
    unsupported_options = list(
        filter(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in config["added_tokens"]:
        unsupported_options += [
            key
            for key in ("single_word", "lstrip", "rstrip", "normalized")
            if token[key]
        ]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError(
            "tokens can only be counted for byte-level byte-pair tokenizers"
        )
    if unsupported_options:
        raise ValueError(
            f"tokens cannot be counted for a tokenizer that sets {unsupported_options[0]}"
        )
