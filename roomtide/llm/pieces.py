"""Text splitting and caching, so that each distinct word is tokenized once per task.

Common byte-level tokenizers never merge symbols across the space that follows a word. Texts are
split into pieces at those spaces, and a text's tokens are the concatenated tokens of its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtide.llm import arrays
from roomtide.llm.files import open_file
from roomtide.llm.words import SPACE

# Each chunk lookup scans the whole cache, so chunks are larger here than elsewhere.
CHUNK_BYTES = 4 << 20
CACHE_BYTES = 48 << 20

# A pre-tokenizer regex that is known to end every word at a space.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition as a string, to be shipped to executors with the job."""
    with open_file(path) as file:
        return file.read().decode()


def can_split_at_spaces(tokenizer_config: dict) -> bool:
    """Return whether splitting at spaces is known to be safe. If not, texts are tokenized whole."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    first_step, *other_steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer = tokenizer_config["normalizer"] or {"normalizers": []}
    normalizers = normalizer.get("normalizers", [normalizer])
    added_tokens = tokenizer_config["added_tokens"]
    return (
        (
            first_step.get("use_regex")
            or first_step.get("pattern") == {"Regex": _WORD_END_PATTERN}
        )
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not any(step.get("add_prefix_space") for step in (first_step, *other_steps))
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and not any(
            " " in token["content"] or token["rstrip"] for token in added_tokens
        )
    )


def is_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position in UTF-8 data is a space known not to follow whitespace."""
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    # All non-ASCII whitespace starts with the lead byte C2, E1, E2 or E3.
    may_follow_whitespace = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    return (data[positions] == SPACE) & (prev1 > SPACE) & ~may_follow_whitespace


def split_into_pieces(texts: pa.Array, at_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into non-empty pieces, and return the pieces and each text's offsets into them."""
    data, text_offsets = arrays.flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if at_spaces:
        space_positions = np.flatnonzero(data == SPACE)
        is_boundary[space_positions] = is_split_point(data, space_positions)
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


class PieceCache:
    """Caches one value per piece, up to ``CACHE_BYTES``.

    Frequent pieces tend to appear early, so there is no eviction: a full cache stops adding entries.
    """

    def __init__(self, value_type: pa.DataType) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._values = pa.array([], value_type)

    def values_of(
        self, pieces: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value of each piece, calling ``compute`` on the distinct cache misses."""
        encoded = pieces.dictionary_encode()
        distinct = encoded.dictionary
        cache_to_distinct = (
            pc.index_in(self._pieces, distinct).fill_null(len(distinct)).to_numpy()
        )
        slots = np.full(len(distinct) + 1, -1)
        slots[cache_to_distinct] = np.arange(len(cache_to_distinct))
        misses = np.flatnonzero(slots[:-1] < 0)
        slots[misses] = len(cache_to_distinct) + np.arange(len(misses))
        new_pieces = distinct.take(misses)
        values = pa.concat_arrays([self._values, compute(new_pieces)])
        if self._pieces.nbytes + new_pieces.nbytes + values.nbytes <= CACHE_BYTES:
            self._pieces, self._values = (
                pa.concat_arrays([self._pieces, new_pieces]),
                values,
            )
        # Arrow's memory pool would otherwise retain the buffers of every replaced cache array.
        pa.default_memory_pool().release_unused()
        return values.take(slots[:-1]).take(encoded.indices)
