"""Export histogram-trained trees as a standard MLlib ensemble for inference and persistence."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from slotwise.config import Boosting
from slotwise.models.histograms import Tree, get_tree_weight, variance
from slotwise.session import run_concurrently
from slotwise.sources.files import join_path
from slotwise.sources.scratch import new_scratch_path, scratch_scope
from slotwise.sources.tables import create_literal_df

_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>
"""
_TREE_SCHEMA = "_1 int, _2 string, _3 double"


def to_mllib_ensemble(
    spark: SparkSession,
    trees: Sequence[Tree],
    num_features: int,
    estimator: GBTRegressor,
    settings: Boosting,
) -> GBTRegressionModel:
    """Write the trees and ``estimator`` params in MLlib's saved model format and load the model."""

    def build_metadata(
        class_name: str, params: Mapping[str, object], **extra_metadata: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": estimator.uid,
        }
        header |= {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            {**header, "paramMap": params, "defaultParamMap": {}, **extra_metadata}
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=num_features, numTrees=len(trees)
    )
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": settings.depth}
    )
    tree_rows = [
        (i, tree_metadata, get_tree_weight(i, settings)) for i in range(len(trees))
    ]
    node_rows = [
        (i, node) for i, tree in enumerate(trees) for node in _iter_node_records(tree)
    ]
    writers = {
        "metadata": create_literal_df(
            spark, [[model_metadata]], "value string"
        ).write.text,
        "treesMetadata": create_literal_df(
            spark, tree_rows, _TREE_SCHEMA
        ).write.parquet,
        "data": spark.createDataFrame(node_rows, _NODE_SCHEMA).write.parquet,
    }
    with scratch_scope(spark, "ensembles"):
        path = new_scratch_path(spark, "grown")
        run_concurrently(
            spark,
            *(partial(write, join_path(path, name)) for name, write in writers.items()),
        )
        ensemble = GBTRegressionModel.load(path)
    if (ensemble.getNumTrees, ensemble.totalNumNodes) != (len(trees), len(node_rows)):
        raise RuntimeError(
            "this version of MLlib saves its ensembles in an unknown layout"
        )
    return ensemble


def _iter_node_records(tree: Tree) -> Iterator[tuple]:
    """Yield node records with preorder IDs, obtained by sorting heap indices as binary strings."""
    node_ids = {
        heap_idx: node_id for node_id, heap_idx in enumerate(sorted(tree, key=bin))
    }
    for heap_idx, node_id in node_ids.items():
        node = tree[heap_idx]
        stats = (
            node.value,
            variance(node.moments),
            list(node.moments),
            int(node.moments[0]),
        )
        child_ids = (node_ids.get(2 * heap_idx, -1), node_ids.get(2 * heap_idx + 1, -1))
        split = (node.feature, [node.threshold] if node.feature >= 0 else [], -1)
        yield (node_id, *stats, node.gain, *child_ids, split)
