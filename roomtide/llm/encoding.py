"""Tokenization with the tokenizers library, cached so each task encodes a distinct word once."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roomtide.llm import arrays, pieces

# Each tokenizer call costs as much as encoding several words, so uncached pieces are concatenated
# into runs and encoded together.
_MAX_PIECES_PER_RUN = 256


class Encoder:
    """A caching encoder matching the tokenizer, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._at_spaces = pieces.can_split_at_spaces(config)
        self._token_bytes = _token_bytes(config) if self._at_spaces else None
        self._cache = pieces.PieceCache(pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and the per-text offsets."""
        text_pieces, offsets = pieces.split_into_pieces(texts, self._at_spaces)
        encoded = self._cache.values_of(text_pieces, self._encode_pieces)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets]

    def _encode_pieces(self, uncached_pieces: pa.Array) -> pa.ListArray:
        if self._token_bytes is None:
            return self._encode_each(uncached_pieces)
        data, offsets = arrays.flatten_bytes(uncached_pieces)
        is_run_start = ~pieces.is_split_point(data, offsets[:-1])
        is_run_start[::_MAX_PIECES_PER_RUN] = True
        runs = arrays.to_binary_array(data, offsets[np.append(is_run_start, True)])
        ids = self._encode_each(runs).values
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return arrays.to_list_array(np.searchsorted(token_offsets, offsets), ids)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        offsets = arrays.lengths_to_offsets([len(ids) for ids in encoded])
        return arrays.to_list_array(
            offsets, np.fromiter(chain.from_iterable(encoded), np.uint32)
        )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token id's byte length, or None unless tokens reproduce the input exactly."""
    model = config["model"]
    has_affix = model.get("end_of_word_suffix") or model.get(
        "continuing_subword_prefix"
    )
    component_types = model["type"], config["pre_tokenizer"]["type"]
    if config["normalizer"] or has_affix or component_types != ("BPE", "ByteLevel"):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {
        added["id"]: len(added["content"].encode()) for added in config["added_tokens"]
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )
