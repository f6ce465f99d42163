"""Test classifier chains on held-out rows. The offensive words and labels are synthetic."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomtide.llm.linear import Features
from roomtide.llm.queries import read_table, toxicity_report
from roomtide.llm.toxicity import TrainingConfig, predict_out_of_fold, train_chain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.rows import make_df, records, values

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def forum() -> tuple[list[tuple], list[dict]]:
    rng, rows, labels = Random(1), [], []
    for doc_id in range(1200):
        insult = int(rng.random() < 0.2)
        threat = int(rng.random() < 0.1)
        words = generate_words(rng, rng.choice([10, 40, 300]))
        words += rng.choices(["Nitwit!", "dunce", "oaf,"], k=insult)
        words += rng.choices(["clobber", "thwack"], k=threat)
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append(
            {
                "doc_id": doc_id,
                "insult": insult,
                "threat": threat,
                "toxic": insult | threat,
            }
        )
    return rows, labels


def test_chain_predicts_all_categories_on_held_out_rows(spark, forum):
    rows, labels = forum
    train_labels = [
        *labels[:800],
        *labels[:50],
        {"doc_id": 800, "toxic": labels[800]["toxic"]},
    ]
    train_labels += [
        {"doc_id": None, "toxic": 1},
        {"doc_id": 5000, "toxic": 1},
        {"doc_id": 801},
    ]
    chain = train_chain(
        make_documents_df(spark, rows),
        make_df(spark, LABELS_SCHEMA, train_labels),
        CATEGORIES,
    )
    for row in records(chain.score(make_documents_df(spark, rows[802:]))):
        assert {name: round(p) for name, p in row["scores"].items()}.items() <= labels[
            row["doc_id"]
        ].items()
    assert all(
        chain.models[-1].weights[-3:-1] > 1
    ), "the last link relies on the earlier ones"

    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(Random(2), 50_000))]),
        (3, "one"),
        (None, "x"),
    ]
    scores = [
        row["scores"]["toxic"]
        for row in records(chain.score(make_documents_df(spark, edge_case_rows)))
    ]
    assert len(scores) == len(edge_case_rows) and all(
        0 <= score < 0.5 for score in scores
    )


def test_out_of_fold_predictions_have_no_label_leakage(forum):
    rows, labels = forum
    features = Features.of(pa.array([text for _, text in rows]))
    targets = np.array([float(row["insult"]) for row in labels])
    fold = np.arange(len(rows)) % 3
    baseline = predict_out_of_fold(features, targets, fold, TrainingConfig())
    flipped = predict_out_of_fold(
        features, np.where(fold == 0, 1 - targets, targets), fold, TrainingConfig()
    )
    assert np.array_equal(baseline[fold == 0], flipped[fold == 0])
    assert not np.allclose(baseline[fold == 1], flipped[fold == 1])


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_rows=300), TrainingConfig(max_features=40_000)]
)
def test_training_sample_is_bounded_and_deterministic(spark, forum, training):
    rows, labels = forum

    def fit_weights(partitions: int, config: TrainingConfig) -> list[float]:
        input_dfs = make_documents_df(spark, rows, partitions), make_df(
            spark, LABELS_SCHEMA, labels
        )
        return train_chain(*input_dfs, ["toxic"], config).models[0].weights.tolist()

    assert (
        fit_weights(2, training)
        == fit_weights(5, training)
        != fit_weights(2, TrainingConfig())
    )


def test_handles_empty_labels_and_documents(spark):
    for rows in ([], [(1, "text")]):
        chain = train_chain(
            make_documents_df(spark, rows),
            make_df(spark, LABELS_SCHEMA, []),
            CATEGORIES,
        )
        assert values(chain.score(make_documents_df(spark, rows)), "scores.toxic") == [
            0.5
        ] * len(rows)


def test_held_out_accuracy_on_sample(spark, sample):
    documents_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    chain = train_chain(
        documents_df, labels_df.filter(~is_held_out), ["quality", "toxic"]
    )
    scored_rows = records(
        chain.score(documents_df).join(labels_df.filter(is_held_out), "doc_id")
    )
    assert sum(
        row["toxic"] == round(row["scores"]["toxic"]) for row in scored_rows
    ) >= 0.93 * len(scored_rows)

    report_rows = records(toxicity_report(spark, sample))
    assert len(report_rows) == documents_df.count()
    assert all(math.isfinite(row["toxic_score"]) for row in report_rows)
