"""Test the array utilities shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import arrays
from roomtide.llm.tasks import iter_chunks
from roomtide.llm.words import LOWERCASE_TABLE, Words
from tests.llm.corpus import ascii_lower, words_of

texts_strategy = st.lists(st.none() | st.text("aAbé\x00 \n\t", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(texts_strategy)
def test_words_match_regex_split_and_hash_without_collisions(texts):
    words = Words(pa.array(["skipped", *texts], pa.string()).slice(1), LOWERCASE_TABLE)
    expected = [words_of(ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    assert words.take(np.arange(len(flat_words))).to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_long_words_differing_at_any_position_have_distinct_hashes():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    words += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8, "a", "a\x00"]
    assert len(set(Words(pa.array(words)).hashes().tolist())) == len(words)


@settings(deadline=None, database=None)
@given(st.lists(st.booleans(), max_size=200))
def test_bit_vector_rank_counts_preceding_set_bits(bits):
    vector = arrays.BitVector.of(np.array(bits, bool))
    assert vector.get(np.arange(len(bits))).tolist() == bits
    assert (
        vector.rank(np.arange(len(bits) + 1)).tolist()
        == arrays.lengths_to_offsets(bits).tolist()
    )


def test_iter_chunks_yields_each_row_once_and_bounds_chunk_size():
    rows = ["ab", None, "x" * 50, "", "cdef", "ghij", "klmn", "o"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": rows})], ["text"], 8)
    ]
    assert sum(chunks, []) == rows
    assert all(len("".join(filter(None, chunk[:-1]))) < 8 for chunk in chunks)
