"""Tests for source mixing by entropy balancing: targets, sampling rates and rounding."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from roomtide.llm.mixing import mix_sources, named_weights, plan_mixture, cyclic_weights
from roomtide.llm.queries import mixture_report
from tests.llm.corpus import (
    assert_columns_untouched,
    make_documents_df,
    read_table_rows,
    words_of,
)
from tests.rows import records, values


def compute_expected_targets(sizes: dict) -> dict:
    """Compute targets for cyclic weights 5, 2, 1 by iteratively capping and redistributing excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := [
                source for source in uncapped if shares[source] > 3 * sizes[source]
            ]
        ):
            return capped | shares
        capped |= {source: 3 * sizes[source] for source in over_cap}


def assert_meets_targets(plan: list[dict], rows: list[tuple], tolerance: float) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = compute_expected_targets(sizes)
    planned_sizes = sorted((row["doc_id"], row["size"]) for row in plan)
    assert planned_sizes == sorted(
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    )
    for row in plan:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["copies"] <= 3 and abs(row["copies"] - row["rate"]) <= 1
        sampled_words[row["source"]] += row["copies"] * row["size"]
    assert sampled_words == pytest.approx(targets, rel=tolerance)


def test_rates_are_exponential_tilts_that_meet_the_targets(spark):
    rng = Random(1)
    counts = {"B": 5, "a": 400, "b": 300, "é": 130, "￿": 60, "😀": 90, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(-1, None, "a"), (-2, "", "wordless"), (-3, "w " * 20_000, "b")]
    plan = records(
        plan_mixture(make_documents_df(spark, rows), cyclic_weights([5, 2, 1]))
    )
    assert_meets_targets(plan, rows, tolerance=0.01)

    tilts = defaultdict(list)
    expected_words = Counter()
    for row in plan:
        expected_words[row["source"], row["target"]] += row["rate"] * row["size"]
        if row["size"] and 1e-6 < row["rate"] < 3 - 1e-6:
            tilts[row["source"]].append(
                math.log(2 * row["rate"] / (3 - row["rate"])) / row["size"]
            )
    assert all(
        words == pytest.approx(target, rel=1e-3)
        for (_, target), words in expected_words.items()
    )
    assert len(tilts) >= 3 and all(
        max(source_tilts) - min(source_tilts) < 1e-7 for source_tilts in tilts.values()
    )

    input_df = make_documents_df(spark, reversed(rows), partitions=7)
    mixed_df = mix_sources(input_df, cyclic_weights([5, 2, 1]))
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        {row["doc_id"]: row["copies"] for row in plan}
    )
    assert_columns_untouched(mixed_df, input_df)


def test_applies_named_weights_and_budget_with_duplicate_and_null_ids(spark):
    rows = [(n, "same size", "flood") for n in range(1000)]
    rows += [
        (1, "w w", None),
        (1, "w w", None),
        (None, "w w", None),
        (2000, "w " * 94, "unnamed"),
    ]
    plan = plan_mixture(
        make_documents_df(spark, rows),
        named_weights({"flood": 1, None: 1}),
        0.5,
        max_copies=4,
    )
    copies_by_source = plan.groupBy("source").sum("copies").toDF("source", "copies")
    assert values(copies_by_source, "source", "copies") == [
        (None, 12),
        ("flood", 513),
        ("unnamed", 0),
    ]


def test_duplicate_rows_are_rounded_individually(spark):
    rows = [(1, "w w", "flood")] * 300 + [(n, "w w", "twice") for n in range(2, 52)] * 2
    input_df = make_documents_df(spark, rows)
    weights = named_weights({"flood": 229, "twice": 171})
    copies_by_source = (
        plan_mixture(input_df, weights)
        .groupBy("source")
        .sum("copies")
        .toDF("source", "copies")
    )
    assert values(copies_by_source, "source", "copies") == [
        ("flood", 229),
        ("twice", 171),
    ]
    mixed_df = mix_sources(input_df, weights)
    assert Counter(values(mixed_df, "source")) == {"flood": 229, "twice": 171}
    assert_columns_untouched(mixed_df, input_df)


def test_handles_empty_corpus_and_null_text(spark):
    weights = cyclic_weights([1])
    assert plan_mixture(make_documents_df(spark, []), weights).isEmpty()
    plan = plan_mixture(make_documents_df(spark, [(1, None, "a")]), weights)
    assert values(plan, "size", "target", "copies") == [(0, 0, 1)]


def test_mixture_report_meets_targets_on_sample_data(spark, sample):
    report = records(mixture_report(spark, sample))
    assert_meets_targets(
        report, read_table_rows(sample, "documents", "doc_id", "text", "source"), 0.04
    )
    assert all(row["taken"] == row["copies"] * row["size"] for row in report)
