"""Train and evaluate gradient-boosted regression trees on a feature table, as Spark ML models."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.ml.boosting import (
    MAX_BINS,
    MIN_ROWS_PER_LEAF,
    fit_boosted_trees,
    split_candidates,
    squared_errors,
)
from roomtide.ml.datasets import Dataset
from roomtide.ml.features import is_held_out
from roomtide.ml.tree_export import as_spark_model, from_spark_model
from roomtide.session import checkpoint, run_in_parallel
from roomtide.sources.inputs import create_report_df

# Every level of every tree is a Spark job, so scheduling overhead would dominate small tasks.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000
# Approximate sample size for bin edges, as in Spark ML. The trees are fitted to all rows.
ROWS_FOR_BIN_EDGES = MAX_BINS**2
# Per-level histograms get too large beyond this depth, so fall back to Spark ML, which batches nodes.
MAX_DEPTH_BY_LEVEL = 10
DEEP_TREES_PER_CHECKPOINT = 4


def build_regressor(dataset: Dataset) -> GBTRegressor:
    """Build a Spark ML estimator with the dataset's hyperparameters."""
    return GBTRegressor(
        labelCol=dataset.target,
        predictionCol="predicted",
        maxIter=dataset.trees,
        maxDepth=dataset.depth,
        stepSize=dataset.learning_rate,
        seed=dataset.seed,
        maxBins=MAX_BINS,
        minInstancesPerNode=MIN_ROWS_PER_LEAF,
        checkpointInterval=DEEP_TREES_PER_CHECKPOINT,
    )


def fit(features_df: DataFrame, dataset: Dataset) -> PipelineModel:
    """Fit on the training split, using all columns but ``row_id`` and the target as features."""
    spark = features_df.sparkSession
    if dataset.trees < 1 or dataset.depth < 0 or not 0 < dataset.learning_rate <= 1:
        raise ValueError(
            f"the {dataset.name} model has invalid trees, depth or learning_rate"
        )
    feature_cols = [
        name for name in features_df.columns if name not in ("row_id", dataset.target)
    ]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    train_df = features_df.filter(~is_held_out(dataset))
    if not (num_rows := train_df.count()):
        raise ValueError(f"the {dataset.name} dataset has no rows to train on")
    num_partitions = min(
        math.ceil(num_rows / MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    num_partitions = max(num_partitions, math.ceil(num_rows / MAX_ROWS_PER_TASK))
    # A fixed row order makes floating-point sums, and so tie-breaking between splits, reproducible.
    sorted_df = train_df.repartition(num_partitions, "row_id").sortWithinPartitions(
        "row_id"
    )
    if dataset.depth > MAX_DEPTH_BY_LEVEL:
        examples_df = checkpoint(
            assembler.transform(sorted_df).select("features", dataset.target)
        )
        return PipelineModel([assembler, build_regressor(dataset).fit(examples_df)])

    double_cols = [
        F.col(name).cast("double") for name in (*feature_cols, dataset.target)
    ]
    is_sampled = (
        F.pmod(F.xxhash64("row_id", F.lit(dataset.seed)), F.lit(num_rows))
        < ROWS_FOR_BIN_EDGES
    )
    sample = train_df.filter(is_sampled).select(double_cols[:-1]).toArrow()
    thresholds = [split_candidates(column.to_numpy()) for column in sample.columns]
    examples_df = sorted_df.select(double_cols)
    trees = fit_boosted_trees(
        examples_df,
        num_rows,
        thresholds,
        dataset.trees,
        dataset.depth,
        dataset.learning_rate,
    )
    return PipelineModel(
        [assembler, as_spark_model(spark, trees, thresholds, build_regressor(dataset))]
    )


def held_out_predictions(
    model: PipelineModel, features_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Score the test set, returning its features with ``actual``, ``predicted`` and ``error``."""
    return model.transform(features_df.filter(is_held_out(dataset))).select(
        *features_df.drop(dataset.target).columns,
        F.col(dataset.target).alias("actual"),
        "predicted",
        (F.col("predicted") - F.col(dataset.target)).alias("error"),
    )


def top_features(
    spark: SparkSession, model: PipelineModel, count: int = 15
) -> DataFrame:
    """Return the top ``count`` features by gain-based importance, in descending order."""
    assembler, gbt_model = model.stages
    importances = zip(
        assembler.getInputCols(),
        gbt_model.featureImportances.toArray().tolist(),
        strict=True,
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))[:count]
    rows = [(rank, *pair) for rank, pair in enumerate(ranked, start=1)]
    return create_report_df(spark, rows, "seq int, feature string, importance double")


def error_curve(
    model: PipelineModel, features_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Compute train and test RMSE after each boosting round, in one scoring pass per split."""
    spark = features_df.sparkSession
    assembler, gbt_model = model.stages
    depth = gbt_model.getMaxDepth()
    if depth > MAX_DEPTH_BY_LEVEL:

        def compute_mse(split_df: DataFrame) -> list[float]:
            return gbt_model.evaluateEachIteration(
                assembler.transform(split_df), "squared"
            )

    else:
        trees, thresholds = from_spark_model(spark, gbt_model)
        column_names = *assembler.getInputCols(), gbt_model.getLabelCol()

        def compute_mse(split_df: DataFrame) -> list[float]:
            if not (num_rows := split_df.count()):
                return [math.nan] * len(trees)
            examples_df = split_df.select(
                [F.col(name).cast("double") for name in column_names]
            )
            return (
                squared_errors(examples_df, thresholds, trees, depth) / num_rows
            ).tolist()

    def compute_rmse(condition: Column) -> list[float]:
        return [math.sqrt(mse) for mse in compute_mse(features_df.filter(condition))]

    is_test = is_held_out(dataset)
    train_rmse, test_rmse = run_in_parallel(
        spark, lambda: compute_rmse(~is_test), lambda: compute_rmse(is_test)
    )
    curve = zip(range(1, len(train_rmse) + 1), train_rmse, test_rmse, strict=True)
    return create_report_df(
        spark, curve, "round_no int, train_rmse double, test_rmse double"
    )
