"""Convert fitted trees to and from Spark ML models for native scoring, saving and loading."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from roomtide.ml.boosting import Tree, variance
from roomtide.session import new_run_folder
from roomtide.sources.folder import Folder
from roomtide.sources.inputs import create_report_df

_NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>,"
    " rawCount long, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)
_NO_SPLIT = (-1.0, -1, -1, (-1, [], -1))


def as_spark_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
    estimator: GBTRegressor,
) -> GBTRegressionModel:
    """Write the trees in Spark ML's format and load them as a model with the estimator's params."""
    model_dir = Folder(spark, new_run_folder(spark, "trees"))
    model_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    tree_params = {
        name: model_params[name]
        for name in model_params
        if hasattr(DecisionTreeRegressor, name)
    }

    def build_metadata(
        class_name: str, uid: str, params: Mapping[str, Any], **extra: int
    ) -> str:
        header = {"class": f"org.apache.spark.ml.regression.{class_name}", "uid": uid}
        provenance = {
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {**header, **provenance, "paramMap": params, "defaultParamMap": {}, **extra}
        )

    node_rows = (
        (i, *node)
        for i, tree in enumerate(trees)
        for node in _iter_node_rows(tree, thresholds)
    )
    nodes_df = create_report_df(spark, node_rows, _NODE_SCHEMA)
    nested_df = nodes_df.select(
        "treeID", F.struct(*nodes_df.columns[1:]).alias("nodeData")
    )
    nested_df.write.parquet(model_dir.path("data"))
    tree_rows = [
        (
            i,
            build_metadata(
                "DecisionTreeRegressionModel", f"{estimator.uid}_{i}", tree_params
            ),
            tree.weight,
        )
        for i, tree in enumerate(trees)
    ]
    tree_metadata_df = create_report_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.write.parquet(model_dir.path("treesMetadata"))
    extra_metadata = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "GBTRegressionModel", estimator.uid, model_params, **extra_metadata
    )
    model_dir.write_text("metadata/part-00000", model_metadata)
    return GBTRegressionModel.load(model_dir.root)


def from_spark_model(
    spark: SparkSession, model: GBTRegressionModel
) -> tuple[list[Tree], list[np.ndarray]]:
    """Extract a model's trees and the split thresholds they use; inverse of ``as_spark_model``."""
    model_dir = new_run_folder(spark, "trees")
    model.save(model_dir)
    nodes_df = spark.read.parquet(f"{model_dir}/data").select(
        "treeID", "nodeData.*", "nodeData.split.*"
    )
    node_rows = sorted(nodes_df.collect(), key=lambda row: (row.treeID, row.id))
    used_thresholds = [set() for _ in range(model.numFeatures)]
    for row in node_rows:
        if row.leftChild >= 0:
            used_thresholds[row.featureIndex].update(row.leftCategoriesOrThreshold)
    thresholds = [np.array(sorted(values)) for values in used_thresholds]

    max_depth, index_by_id = model.getMaxDepth(), {}
    trees = [Tree.blank(weight, max_depth) for weight in model.treeWeights]
    for row in node_rows:
        tree = trees[row.treeID]
        node = index_by_id.pop(row.id, 1)
        tree.moments[:, node] = row.impurityStats
        if row.leftChild >= 0:
            tree.feature[node], tree.gain[node] = row.featureIndex, row.gain
            (threshold,) = row.leftCategoriesOrThreshold
            tree.bin[node] = int(thresholds[row.featureIndex].searchsorted(threshold))
            index_by_id |= {row.leftChild: 2 * node, row.rightChild: 2 * node + 1}
    return trees, thresholds


def _iter_node_rows(tree: Tree, thresholds: Sequence[np.ndarray]) -> Iterator[tuple]:
    """Yield a row for each non-empty node, with consecutive IDs and parents before children."""
    node_ids = {
        node: i for i, node in enumerate(np.flatnonzero(tree.moments[0]).tolist())
    }
    means = tree.means()
    impurities = variance(tree.moments)
    moments = tree.moments.T.tolist()
    for node, node_id in node_ids.items():
        split_fields = _NO_SPLIT
        if tree.gain[node]:
            feature = tree.feature[node]
            split = feature, [thresholds[feature][tree.bin[node]]], -1
            split_fields = (
                tree.gain[node],
                node_ids[2 * node],
                node_ids[2 * node + 1],
                split,
            )
        yield node_id, means[node], impurities[node], moments[node], int(
            moments[node][0]
        ), *split_fields
