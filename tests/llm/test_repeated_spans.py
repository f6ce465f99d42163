"""Test repeated-span removal and the FM-index against brute-force searches."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import repeated_spans
from roomtide.llm.arrays import lengths_to_offsets
from roomtide.llm.fm_index import FmIndex
from roomtide.llm.queries import repeated_span_report
from roomtide.llm.repeated_spans import ShardingConfig, remove_repeated_spans
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    make_documents_df,
    generate_words,
    words_of,
)
from tests.rows import records, values


def sequences_strategy(alphabet: str):
    return st.lists(st.text(alphabet, max_size=25), min_size=1, max_size=6)


def flatten_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([int(digit) for digit in "".join(texts)], int), lengths_to_offsets(
        [*map(len, texts)]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(sequences_strategy("012"), sequences_strategy("0123"), st.integers(0, 60))
def test_matching_statistics_return_longest_earlier_matches(
    indexed_texts, query_texts, shift
):
    symbols, offsets = flatten_sequences(indexed_texts)
    index = FmIndex(symbols, offsets, np.arange(len(symbols)), alphabet=4)
    symbols, offsets = flatten_sequences(query_texts)
    match_lengths = index.matching_statistics(
        symbols, offsets, np.arange(len(symbols)) + shift
    )

    indexed_suffixes, query_suffixes = (
        [t[i:] for t in texts for i in range(len(t))]
        for texts in (indexed_texts, query_texts)
    )
    for position, (suffix, length) in enumerate(
        zip(query_suffixes, match_lengths, strict=True), shift
    ):
        prefixes = [suffix[:end] for end in range(1, len(suffix) + 1)]
        assert length == sum(
            any(earlier.startswith(prefix) for earlier in indexed_suffixes[:position])
            for prefix in prefixes
        )


def brute_force_kept_words(texts: list, window: int) -> list[list[str]]:
    seen, kept_words = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_words.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return kept_words


@pytest.mark.parametrize(
    "window, sharding",
    [
        (20, ShardingConfig()),
        (20, ShardingConfig(3, shard_words=5000, crowd=5)),
        (6, ShardingConfig(crowd=50)),
    ],
)
def test_removes_only_later_occurrences_regardless_of_sharding(spark, window, sharding):
    rng = Random(1)
    passage = generate_words(rng, 70)
    long_doc = generate_words(rng, 20_000)
    texts = [
        generate_words(rng, rng.randint(0, 9))
        + passage[rng.randint(0, 30) : rng.randint(40, 70)]
        + [f"{n}"]
        for n in range(60)
    ]
    texts += [
        passage[:19],
        passage[:20],
        passage[:20],
        ["x"] * 20,
        ["y"] * 21,
        ["z", "Z"] * 300,
    ]
    texts += [
        long_doc,
        long_doc[500:900] + long_doc[100:119],
        generate_words(rng, 30) * 2,
        rng.choices("ab", k=2500),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
    ]
    rng.shuffle(texts)
    result_rows = records(
        remove_repeated_spans(
            make_documents_df(spark, enumerate(texts)), window, sharding
        )
    )
    result_rows.sort(key=lambda row: row["doc_id"])
    for row, text, expected_words in zip(
        result_rows, texts, brute_force_kept_words(texts, window), strict=True
    ):
        words = words_of(text)
        assert words_of(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(expected_words),
        )
        removed_positions = {
            i for span in row["removed"] for i in range(span["start"], span["end"])
        }
        assert [
            word for i, word in enumerate(words) if i not in removed_positions
        ] == expected_words
        assert removed_positions or row["text"] == (text or "")


def test_preserves_whitespace_and_treats_duplicate_rows_as_one_document(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na b  c\ty\n z"),
        (3, "a b c"),
        (None, "x a b"),
    ]
    assert values(
        remove_repeated_spans(make_documents_df(spark, rows), window=3),
        "doc_id",
        "text",
    ) == [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\ny\n z"),
        (3, ""),
    ]


def test_exact_duplicate_rows_are_searched_once(spark, monkeypatch):
    original_search = repeated_spans._searched
    passage_counts = []

    def search_spy(passages, *args):
        passage_counts.append(passages.count())
        return original_search(passages, *args)

    monkeypatch.setattr(repeated_spans, "_searched", search_spy)
    result_df = remove_repeated_spans(
        make_documents_df(spark, [(1, "a b c"), (2, "a b c")] * 300), window=3
    )
    assert values(result_df, "doc_id", "n_removed") == [(1, 0)] * 300 + [(2, 3)] * 300
    assert passage_counts == [2]


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()


def test_report_matches_sql_definition(spark, sample):
    assert_same_rows(
        repeated_span_report(spark, sample),
        run_sql_definition(sample, "repeated_span_report"),
    )
