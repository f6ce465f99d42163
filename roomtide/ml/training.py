"""The training pipeline, in three stages: features, models and reports.

Each stage reads the latest output of the previous stage and writes a new version, so stages can
run independently and nothing is overwritten.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide.functions.metrics import regression_metrics
from roomtide.ml.datasets import DATASETS, Dataset, Export, read_dataset
from roomtide.ml.features import build_feature_table, fit_label_encoding
from roomtide.ml.model import fit, held_out_predictions, top_features
from roomtide.ml.own_csv import read_custom_csv
from roomtide.operators.joins import union_all
from roomtide.session import cached, run_in_parallel
from roomtide.sources.csv_files import read_csv, write_csv
from roomtide.sources.versions import Versions

log = logging.getLogger(__name__)

STAGES = ("features", "models", "reports")

_INSIGHTS_SCHEMA = "model string, metric string, value double"


class SavedFeatures(NamedTuple):
    """A saved feature table and the label encoding used to build it."""

    rows: DataFrame
    codes: DataFrame


class SavedModel(NamedTuple):
    """A saved model and the label encoding that must be applied to new rows."""

    version: str
    model: PipelineModel
    codes: DataFrame


class Workspace:
    """The directory where the training pipeline stores ``features``, ``models`` and ``reports``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def run(
        self,
        input_dir: str,
        datasets: Sequence[Dataset] = DATASETS,
        stages: Sequence[str] = STAGES,
    ) -> None:
        """Run the given stages on the exports in ``input_dir``, processing datasets in parallel."""

        def process_dataset(dataset: Dataset) -> None:
            if "features" in stages:
                self.build_features(
                    dataset, read_dataset(self.spark, input_dir, dataset)
                )
            if "models" in stages:
                self.train(dataset)

        run_in_parallel(
            self.spark, *[partial(process_dataset, dataset) for dataset in datasets]
        )
        if "reports" in stages:
            self.write_reports(datasets)

    def run_on_csv(self, path: str, base_dataset: Dataset) -> DataFrame:
        """Build features and train a model on a user-supplied CSV; see ``read_custom_csv``.

        ``base_dataset`` selects the kind of model. Returns the held-out rows with ``actual``,
        ``predicted`` and ``error``.
        """
        dataset, raw_df = read_custom_csv(self.spark, path, base_dataset)
        self.build_features(dataset, raw_df)
        self.train(dataset)
        return raw_df.join(self.predictions(dataset), "row_id")

    def build_features(self, dataset: Dataset, raw_df: DataFrame) -> SavedFeatures:
        """Write the label encoding and feature table for a raw export as Parquet."""
        export = Export([dataset.name], dataset.target, dataset.categoricals, raw_df)
        with self._versions("features", dataset.name).new() as version:
            fit_label_encoding([export]).write.parquet(f"{version.path}/codes")
            encoding_df = self.spark.read.parquet(f"{version.path}/codes")
            build_feature_table(raw_df, dataset, encoding_df).write.parquet(
                f"{version.path}/rows"
            )
        return SavedFeatures(
            self.spark.read.parquet(f"{version.path}/rows"), encoding_df
        )

    def features(self, dataset: Dataset) -> SavedFeatures:
        """Load the latest saved features."""
        path = self._versions("features", dataset.name).newest().path
        return SavedFeatures(
            *[
                self.spark.read.parquet(f"{path}/{name}")
                for name in SavedFeatures._fields
            ]
        )

    def train(self, dataset: Dataset) -> None:
        """Train on the latest features and save the model, encoding, predictions and metrics."""
        features = self.features(dataset)
        model = fit(features.rows, dataset)
        predictions_df = held_out_predictions(model, features.rows, dataset)
        metrics_df = predictions_df.agg(
            *regression_metrics(F.col("actual"), F.col("predicted"))
        )
        importances_df = top_features(self.spark, model)
        with cached(predictions_df), self._versions(
            "models", dataset.name
        ).new() as version:
            run_in_parallel(
                self.spark,
                lambda: model.save(f"{version.path}/model"),
                lambda: features.codes.write.parquet(f"{version.path}/codes"),
                lambda: write_csv(predictions_df, f"{version.path}/predictions"),
                lambda: metrics_df.write.parquet(f"{version.path}/scores"),
                lambda: importances_df.write.parquet(f"{version.path}/importances"),
            )
        metrics = self.scores(dataset).first()
        log.info(
            "%s: R² %s, MAE %s, RMSE %s",
            dataset.title,
            metrics.r2,
            metrics.mae,
            metrics.rmse,
        )

    def saved_model(self, dataset: Dataset) -> SavedModel:
        """Load the latest model."""
        version_name, path = self._versions("models", dataset.name).newest()
        encoding_df = self.spark.read.parquet(f"{path}/codes")
        return SavedModel(
            version_name, PipelineModel.load(f"{path}/model"), encoding_df
        )

    def predictions(self, dataset: Dataset) -> DataFrame:
        """Read the latest model's saved held-out predictions, without the feature columns."""
        predictions_df = self.spark.read.csv(
            self._of_newest_model(dataset, "predictions"), header=True
        )
        return predictions_df.select(
            F.col("row_id").cast("bigint"),
            *[F.col(name).cast("double") for name in ("actual", "predicted", "error")],
        )

    def scores(self, dataset: Dataset) -> DataFrame:
        """Read the latest model's evaluation metrics on the held-out set, as a single row."""
        return self.spark.read.parquet(self._of_newest_model(dataset, "scores"))

    def importances(self, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
        """Read the top 15 feature importances of each dataset's latest model."""

        def read_importances(dataset: Dataset) -> DataFrame:
            importances_df = self.spark.read.parquet(
                self._of_newest_model(dataset, "importances")
            )
            return importances_df.select(F.lit(dataset.name).alias("dataset"), "*")

        return union_all(map(read_importances, datasets))

    def write_reports(self, datasets: Sequence[Dataset] = DATASETS) -> None:
        """Write the feature importances and insights report for the latest models as CSV."""
        with self._versions("reports").new() as version:
            write_csv(
                self.importances(datasets).coalesce(1), f"{version.path}/importances"
            )
            insights_df = union_all(self._insight_rows(dataset) for dataset in datasets)
            write_csv(insights_df.coalesce(1), f"{version.path}/insights")

    def insights(self) -> DataFrame:
        """Read the latest insights report, which has five metrics per model."""
        path = self._versions("reports").newest().path
        return read_csv(
            self.spark, f"{path}/insights", StructType.fromDDL(_INSIGHTS_SCHEMA)
        )

    def _insight_rows(self, dataset: Dataset) -> DataFrame:
        unit_suffix = f" ({dataset.unit})" if dataset.unit else ""
        labels = {
            "r2": "R² Score",
            "mae": f"MAE ({dataset.unit or 'occupancy'})",
            "mean_actual": f"Mean Actual{unit_suffix}",
            "mean_predicted": f"Mean Predicted{unit_suffix}",
            "scored_count": "Test Set Size",
        }
        metric_cols = [
            F.round(F.col(name).cast("double"), 4).alias(label)
            for name, label in labels.items()
        ]
        wide_df = self.scores(dataset).select(
            F.lit(dataset.title).alias("model"), *metric_cols
        )
        return wide_df.unpivot("model", None, "metric", "value")

    def _of_newest_model(self, dataset: Dataset, artifact: str) -> str:
        return f"{self._versions('models', dataset.name).newest().path}/{artifact}"

    def _versions(self, *path_parts: str) -> Versions:
        return Versions(self.spark, "/".join([self.root, *path_parts]))
