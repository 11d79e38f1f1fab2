"""Read and write Spark ML tree nodes, which Python can only access through saved model files."""

from __future__ import annotations

import json
import uuid

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from statloom.runtime import new_shared_path
from statloom.sources.store import TableStore
from statloom.sources.tables import literal_table

_NODE_SCHEMA = """
    id int, prediction double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
"""
FOREST_SCHEMA = f"treeID int, nodeData struct<{_NODE_SCHEMA}, impurity double>"


def tree_nodes(spark: SparkSession, tree: MLWritable) -> DataFrame:
    """Return one row per node. IDs are assigned in pre-order from 0; a leaf's child IDs are -1."""
    return _read_model_data(spark, tree, _NODE_SCHEMA)


def forest_nodes(spark: SparkSession, forest: MLWritable) -> DataFrame:
    """Return the nodes of every tree in a forest, in the format of :func:`tree_nodes`."""
    return _read_model_data(spark, forest, f"nodeData struct<{_NODE_SCHEMA}>").select(
        "nodeData.*"
    )


def forest_from_nodes(
    nodes_df: DataFrame, trees: int, features: int, **params: object
) -> RandomForestRegressionModel:
    """Build a regression forest from rows in ``FOREST_SCHEMA``. Tree IDs must start at 0."""
    spark = nodes_df.sparkSession
    path = new_shared_path(spark, "model")

    def build_metadata(class_name: str, **extra_params: int) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": f"{class_name}_{uuid.uuid4().hex}",
                "paramMap": {"impurity": "variance", **params, **extra_params},
                "defaultParamMap": {},
                "numFeatures": features,
                **extra_params,
            }
        )

    metadata = build_metadata("RandomForestRegressionModel", numTrees=trees)
    tree_rows = [
        (i, build_metadata("DecisionTreeRegressionModel"), 1.0) for i in range(trees)
    ]
    trees_df = literal_table(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    literal_table(spark, [(metadata,)], "value string").coalesce(1).write.text(
        f"{path}/metadata"
    )
    trees_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes_df.write.parquet(f"{path}/data")
    return RandomForestRegressionModel.load(path)


def save_model(store: TableStore, name: str, model: MLWritable) -> str:
    """Save a model to a new directory in ``store`` and return its path relative to the root."""
    relative_path = f"{name}_nodes/{uuid.uuid4().hex}"
    model.write().session(store.spark).save(f"{store.root}/{relative_path}")
    return relative_path


def _read_model_data(spark: SparkSession, model: MLWritable, schema: str) -> DataFrame:
    path = new_shared_path(spark, "model")
    model.write().session(spark).save(path)
    return spark.read.schema(schema).parquet(f"{path}/data")
