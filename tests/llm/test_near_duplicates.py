"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm import near_duplicates, staging
from roomtide.llm.components import connected_components
from roomtide.llm.minhash import ShingleSets, TensoredLsh
from roomtide.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from roomtide.llm.queries import near_duplicate_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_documents_df,
    ascii_lower,
    generate_words,
    read_table_rows,
    words_of,
)
from tests.rows import values

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def compute_shingles(text: str | None) -> set:
    words = words_of(ascii_lower(text))
    return (
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, compute_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets, 2):
        if (
            4 * min(len(set_a), len(set_b)) < 3 * max(len(set_a), len(set_b))
            or b in groups[a]
        ):
            continue
        if set_a and 7 * len(set_a & set_b) >= 3 * (len(set_a) + len(set_b)):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (a, len(shingles), min(groups[a]), a == min(groups[a]))
        for a, shingles in shingle_sets
    )


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["changed"], [words[i], "added"]])
    return words


def test_matches_brute_force_on_clusters_chains_and_threshold_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    rng = Random(1)
    base, passage, boundary, long_doc = (
        generate_words(rng, count) for count in (90, 60, 104, 20_000)
    )
    texts = [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(250)]
    texts += [passage + generate_words(rng, rng.randint(5, 25)) for _ in range(120)]
    texts += [long_doc[8 * step : 8 * step + 100] for step in range(20)]
    texts += [
        boundary,
        boundary[:79],
        boundary[26:],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        *[passage[:7]] * 40,
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\n b",
        "a b c",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    assert values(
        near_duplicate_classes(make_documents_df(spark, rows)), *COLUMNS
    ) == brute_force_components(rows)


def test_report_matches_brute_force_on_sample(spark, sample):
    expected = brute_force_components(
        read_table_rows(sample, "documents", "doc_id", "text")
    )
    assert values(near_duplicate_report(spark, sample), *COLUMNS) == expected
    assert not all(kept for *_, kept in expected)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (5, "a b"),
        (5, "c d"),
        (7, "c d"),
        (9, "e"),
        (None, "e"),
    ]
    input_df = make_documents_df(spark, rows)
    assert values(near_duplicate_classes(input_df), *COLUMNS) == brute_force_components(
        rows[:-1]
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert values(deduplicated_df, "doc_id") == [None, 3, 9]
    assert_columns_untouched(deduplicated_df, input_df)


def test_exact_duplicate_rows_are_compared_once(spark, monkeypatch):
    original_verify = near_duplicates._verified
    text_counts = []

    def verify_spy(pairs, texts, similarity):
        text_counts.append(texts.count())
        return original_verify(pairs, texts, similarity)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    text = " ".join(generate_words(Random(4), 60))
    result_df = near_duplicate_classes(
        make_documents_df(spark, [(1, text), (2, f"{text} more")] * 300)
    )
    assert (
        values(result_df, "doc_id", "component_id") == [(1, 1)] * 300 + [(2, 1)] * 300
    )
    assert max(text_counts) == 2


def test_handles_empty_input(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).isEmpty()


def test_half_key_miss_rate_matches_predicted_probability():
    rng, lsh = Random(2), TensoredLsh(halves=6)
    texts = [generate_words(rng, 44) for _ in range(3000)]
    keys = [
        lsh.half_keys(
            ShingleSets(pa.array([" ".join(words[:end]) for words in texts]), 5)
        )
        for end in (44, 34)
    ]
    miss_rate = (np.equal(*(side.to_pylist() for side in keys)).sum(axis=1) < 2).mean()
    assert miss_rate == pytest.approx(lsh.miss_probability(0.75), abs=0.025)
    assert TensoredLsh().miss_probability(0.75) < 1e-4


def test_connected_components_on_path_and_star_graphs(spark):
    path = Random(3).sample(range(10, 60), 50)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 200)), (7, 7)]
    with staging.ScratchTables(spark, "components") as scratch:
        roots_df = connected_components(spark.createDataFrame(edges * 2), scratch)
        assert values(roots_df, "node", "root") == [
            *((node, 10) for node in range(11, 60)),
            *((node, 100) for node in [*range(101, 200), 999]),
        ]
