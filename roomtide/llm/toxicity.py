"""Score toxicity with a chain of linear classifiers (Read et al., 2011).

Each category's model takes the text features and the predicted probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so that later models do
not rely on earlier ones more than their accuracy on unseen text justifies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.linear import Features, LinearModel
from roomtide.llm.staging import ScratchTables
from roomtide.llm.tasks import Columns, select_id_and_text, map_chunks


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting the chain on a deterministic random sample of the labelled documents.

    The sample has at most ``max_rows`` whole documents and ``max_features`` hashed features in
    total. Each model selects at most ``max_selected`` features, and ``penalty`` is the L2
    regularization strength.
    """

    max_rows: int = 20_000
    max_features: int = 12_000_000
    max_selected: int = 2_000
    penalty: float = 0.1
    folds: int = 3


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    categories: Sequence[str]
    models: Sequence[LinearModel]

    def probabilities(self, features: Features) -> dict[str, np.ndarray]:
        """Return the predicted probabilities for each row, keyed by category."""
        predictions = {}
        for category, model in zip(self.categories, self.models):
            predictions[category] = model.probabilities(features)
            features = features.with_dense(predictions[category])
        return predictions

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``scores``, a struct with one probability per category.

        Every row is scored regardless of its id, and duplicate rows get the same scores. Texts are
        never truncated, and a null text is treated as empty. Empty input produces no rows, and
        other columns are not read.
        """

        def predict(chunk: pa.RecordBatch) -> Columns:
            scores = pa.record_batch(self.probabilities(Features.of(chunk["text"])))
            return {"doc_id": chunk["doc_id"], "scores": scores.to_struct_array()}

        fields = ", ".join(f"`{category}`: double" for category in self.categories)
        return map_chunks(
            select_id_and_text(documents),
            predict,
            f"doc_id long, scores struct<{fields}>",
        )


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``, which has a ``doc_id`` and a 0/1 column per category.

    A null label excludes the row from that category's model only. If a document has several labels
    for a category, the maximum is used. A model with no labelled rows always predicts 0.5.
    """
    sample = _sample_training_data(documents, labels, categories, config)
    features = Features.from_columns(sample)
    fold_ids = sample["fold"].to_numpy()
    models = []
    for index in range(len(categories)):
        targets = sample[f"label_{index}"].to_numpy()
        models.append(_fit_category_model(features, targets, config))
        if index < len(categories) - 1:
            features = features.with_dense(
                predict_out_of_fold(features, targets, fold_ids, config)
            )
    return ClassifierChain(tuple(categories), models)


def predict_out_of_fold(
    features: Features,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Predict each row's probability with a model trained on the other folds."""
    predictions = np.empty(len(targets))
    for is_held_out in (fold_ids == fold_id for fold_id in range(config.folds)):
        model = _fit_category_model(
            features, np.where(is_held_out, np.nan, targets), config
        )
        predictions[is_held_out] = model.probabilities(features.subset(is_held_out))
    return predictions


def _fit_category_model(
    features: Features, targets: np.ndarray, config: TrainingConfig
) -> LinearModel:
    is_labelled = ~np.isnan(targets)
    return LinearModel.fit(
        features.subset(is_labelled),
        targets[is_labelled],
        config.penalty,
        config.max_selected,
    )


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> pa.Table:
    """Return the labels, fold and features of the sampled rows. Duplicate texts share a fold."""

    def featurize(chunk: pa.RecordBatch) -> Columns:
        return {name: chunk[name] for name in passthrough_columns} | Features.of(
            chunk["text"]
        ).to_columns()

    label_aggs = {
        f"label_{index}": F.max(name).cast("double")
        for index, name in enumerate(categories)
    }
    passthrough_columns = {"draw": "long", "fold": "long"} | dict.fromkeys(
        label_aggs, "double"
    )
    schema = passthrough_columns | {"present": "array<int>", "dense": "array<double>"}
    sampled_labels_df = (
        labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*[expr.alias(name) for name, expr in label_aggs.items()])
        .dropna("all", subset=list(label_aggs))
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_rows)
    )
    sample_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(config.folds))
    sample_df = sample_df.withColumns(
        {"draw": F.xxhash64("doc_id", "text"), "fold": fold}
    )
    with ScratchTables(documents.sparkSession, "toxicity") as scratch:
        ddl = ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
        features_df = scratch.table(
            map_chunks(sample_df.dropDuplicates(["doc_id", "text"]), featurize, ddl)
        )
        feature_counts_df = (
            features_df.select("draw", F.size("present"))
            .orderBy("draw")
            .limit(config.max_rows)
        )
        sample_keys, feature_counts = (
            column.to_numpy() for column in feature_counts_df.toArrow().columns
        )
        keys_within_budget = sample_keys[
            np.cumsum(feature_counts) <= config.max_features
        ]
        cutoff_key = int(keys_within_budget[-1]) if len(keys_within_budget) else None
        return (
            features_df.filter(F.col("draw") <= F.lit(cutoff_key))
            .toArrow()
            .sort_by("draw")
        )
