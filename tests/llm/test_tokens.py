"""Test token counts and token stores against the tokenizers library."""

from __future__ import annotations

import json
import zlib
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtide.llm import pieces
from roomtide.llm.encoding import Encoder
from roomtide.llm.perfect_hash import PerfectHash
from roomtide.llm.pieces import read_tokenizer_json, tokenizer_path
from roomtide.llm.queries import token_count_report, token_store_report
from roomtide.llm.token_counts import TokenCounter, count_merges, count_tokens
from roomtide.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_table_rows,
)
from tests.rows import values

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \n\t\xa0\x85 　 \x1f́aZ1.'é漢😀©—",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
]
texts_strategy = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=5,
)


@cache
def loaded(kind, name: str):
    return kind(read_tokenizer_json(tokenizer_path(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return (
        loaded(Tokenizer.from_str, name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(deadline=None, database=None, max_examples=200)
@given(texts_strategy)
def test_counts_and_ids_match_reference_tokenizer(name, texts):
    expected = [reference_token_ids(name, text) for text in texts]
    assert encode_texts(loaded(Encoder, name), texts) == expected
    counts = loaded(TokenCounter, name).count(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(ids) for ids in expected]


def test_ids_match_reference_with_full_cache_and_custom_tokenizer(monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 200)
    config = json.loads(read_tokenizer_json(tokenizer_path(BYTE_LEVEL)))
    for prefix_space in (False, True):
        config["pre_tokenizer"]["add_prefix_space"] = prefix_space
        encoder = Encoder(json.dumps(config))
        reference = Tokenizer.from_str(json.dumps(config))
        for text in EDGE_CASE_TEXTS * 2:
            assert encode_texts(encoder, [text]) == [reference.encode(text or "").ids]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


def test_counts_all_rows_including_null_and_duplicate_ids(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "ab" * 50_000]), (3, "one"), (None, "no id")]
    counts_df = count_tokens(make_documents_df(spark, rows), tokenizer_path(WORD_LEVEL))
    expected = [
        (n, len((t or "").encode()), len(reference_token_ids(WORD_LEVEL, t)))
        for n, t in rows
    ]
    assert values(counts_df, *counts_df.columns) == [
        expected[-1],
        *sorted(expected[:-1]),
    ]
    assert count_tokens(
        make_documents_df(spark, []), tokenizer_path(WORD_LEVEL)
    ).isEmpty()


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(read_tokenizer_json(tokenizer_path(WORD_LEVEL)))
    config["model"] |= {"ignore_merges": True, "vocab": {}, "merges": []}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ignore_merges"):
        count_tokens(make_documents_df(spark, []), str(tmp_path / "other.json"))


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = [np.arange(count) // 3 * -7, np.arange(count) % 3]
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).numbers(keys)) == list(
        range(count)
    )
    assert 8 * len(serialized) <= 3.6 * count + 500


def test_token_store_round_trip(spark, tmp_path):
    rng = Random(1)
    long_text = " ".join(generate_words(rng, 30_000))
    rows = [(7 * n - 30, text) for n, text in enumerate([*EDGE_CASE_TEXTS, long_text])]
    rows += [(2**63 - 1, "last"), (100, "copy"), (100, "copy"), (100, "another")]
    input_df = make_documents_df(spark, [*rng.sample(rows, len(rows)), (None, "no id")])
    path = str(tmp_path / "a store")
    tokenizer = tokenizer_path(BYTE_LEVEL)
    write_token_store(input_df, path, tokenizer, end_id=2, keys_per_bucket=2)
    expected = [
        (doc_id, [*reference_token_ids(BYTE_LEVEL, text), 2])
        for doc_id, text in sorted(rows)
    ]

    shard_bytes = b"".join(
        shard.read_bytes() for shard in sorted(Path(path).glob("shards/*.ids"))
    )
    token_stream = np.frombuffer(shard_bytes, "<u2").tolist()
    assert token_stream == [token for _, ids in expected for token in ids]

    store = TokenStore.open(path)
    unknown_keys_df = spark.range(1000, 1500).selectExpr("id AS doc_id", "0L AS copy")
    fetched = values(
        store.fetch(store.keys(spark).union(unknown_keys_df)), "start", "doc_id", "ids"
    )
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in fetched
    ] == expected
    assert all(
        token_stream[row[0] :][: len(ids)] == ids
        for row, (_, ids) in zip(fetched, expected)
    )
    assert store.get(100, copy=2).tolist() == [
        *reference_token_ids(BYTE_LEVEL, "copy"),
        2,
    ]
    assert store.get(100, copy=3) is None and store.get(101) is None
    with pytest.raises(FileExistsError):
        write_token_store(input_df, path, tokenizer, end_id=2)


def test_token_store_handles_empty_input_and_ids_above_uint16(spark, tmp_path):
    def write_store(name: str, rows: list) -> TokenStore:
        path = f"file://{tmp_path}/{name}"
        return write_token_store(
            make_documents_df(spark, rows), path, tokenizer_path(BYTE_LEVEL), 70_000
        )

    empty_store = write_store("empty", [])
    assert (
        empty_store.fetch(empty_store.keys(spark)).isEmpty()
        and empty_store.get(1) is None
    )
    assert write_store("wide", [(1, None)]).get(1).tolist() == [70_000]


def test_reports_match_reference_tokenizer_on_sample(spark, sample):
    expected_counts = []
    expected_store_rows = []
    start = 0
    for doc_id, text in sorted(read_table_rows(sample, "documents", "doc_id", "text")):
        n_tokens = len(reference_token_ids(WORD_LEVEL, text))
        ids = [*reference_token_ids(BYTE_LEVEL, text), 2]
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
        expected_store_rows.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    report_df = token_count_report(spark, sample)
    assert values(report_df, *report_df.columns) == expected_counts
    assert (
        values(
            token_store_report(spark, sample),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected_store_rows
    )
