"""Tests for winnowing-based decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from roomtide.llm import decontamination
from roomtide.llm.decontamination import drop_contaminated, find_contamination, winnow
from roomtide.llm.queries import contamination_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_documents_df,
    ascii_lower,
    generate_words,
    read_table_rows,
)
from tests.rows import make_df, values


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_matches(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    matches = []
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = terms(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        matches.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return sorted(matches)


def make_benchmark_df(spark, items: list[tuple]):
    return make_df(
        spark,
        "item_id bigint, text string",
        [{"item_id": n, "text": t} for n, t in items],
    )


def test_winnow_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(1).integers(1 << 40, size=7000)
    selected = winnow(hashes, np.arange(6995), 6)
    assert set(selected) == {
        start + np.argmin(hashes[start : start + 6]) for start in range(6995)
    }
    assert len(selected) == pytest.approx(2000, rel=0.05)


@pytest.mark.parametrize("settings", [{}, {"gram": 2, "block_bytes": 400}])
def test_find_contamination_matches_brute_force(spark, settings, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = Random(2)
    question = generate_words(rng, 40)
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[5:17])),
        (3, "Two, words!"),
        (4, "ONE"),
    ]
    items += [
        (5, "a " * 30),
        (6, " ".join(rng.choices("ab", k=60))),
        (7, None),
        (8, "?!"),
    ]
    items += [(None, "nameless item"), (3, "Two, words!"), (3, "same id"), (9, "Émile")]
    texts = [" ".join(rng.choices("ab", k=rng.randint(5, 200))) for _ in range(40)]
    texts += [
        "-".join(question[start : start + size]).upper()
        for start in (0, 7, 30)
        for size in (9, 10, 25)
    ]
    texts += [
        "two",
        "words",
        "two_words two words",
        "a nameless item",
        "same id",
        "émile",
        "a " * 500,
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, " ".join(generate_words(rng, 30_000) + question)]
        )
    )
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), **settings
    )
    assert values(result, "doc_id", "n_words", "n_hit", "items") == brute_force_matches(
        rows, items
    )


def test_handles_duplicate_ids_null_ids_and_empty_tables(spark):
    rows = [
        (1, "clean"),
        (1, "clean"),
        (2, "a leak"),
        (2, "a leak"),
        (None, "leak"),
        (3, None),
    ]
    input_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(1, "leak")])
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert values(clean_df, "doc_id") == [1, 1, 3]
    assert_columns_untouched(clean_df, input_df)
    assert drop_contaminated(input_df, make_benchmark_df(spark, [])).count() == len(
        rows
    )
    assert find_contamination(make_documents_df(spark, []), benchmark_df).isEmpty()


def test_keeps_clean_document_sharing_id_with_contaminated_document(spark):
    rows = [(2, "a leak"), (2, "clean"), (2, None), (None, "leak"), (None, "fine")]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, "leak")])
    )
    assert values(clean_df, "text") == [None, "clean", "fine"]


def test_contamination_report_matches_brute_force_on_sample_data(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_matches(
            rows, read_table_rows(sample, "benchmark", "item_id", "text")
        )
    ]
    report = contamination_report(spark, sample)
    assert values(report, *report.columns) == expected
    assert any(row[-1] for row in expected)
