"""A fitted tree ensemble with its ordered feature list, and model persistence."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slotwise.session import run_concurrently
from slotwise.sources.files import join_path, read_json_file, write_note
from slotwise.sources.scratch import new_scratch_path, scratch_scope
from slotwise.sources.tables import create_literal_df

FEATURES_COL = "features"
LABEL_COL = "target"
CURVE_SCHEMA = "trees int, validation_loss double, is_kept boolean"

# Parquet tables of a saved MLlib ensemble. The first column of each is the zero-based tree ID.
_ENSEMBLE_TABLES = ("data", "treesMetadata")


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees over named features. ``ensemble`` is None if there were no training rows.

    If validation chose the tree count, ``losses`` holds the loss after each candidate tree.
    """

    features: tuple[str, ...] = ()
    ensemble: GBTRegressionModel | None = None
    losses: tuple[float, ...] = ()

    @property
    def size(self) -> int:
        """The number of trees."""
        return 0 if self.ensemble is None else self.ensemble.getNumTrees

    def first(self, spark: SparkSession, num_trees: int) -> TreeModel:
        """Return the model truncated to ``num_trees`` trees, equivalent to fitting only that many.

        Saves the ensemble, filters its tables and loads the result. No training data is read, so
        the cost is independent of the data size.
        """
        if num_trees < 1:
            raise ValueError("a model keeps at least one tree")
        if num_trees >= self.size:
            return self
        with scratch_scope(spark, "ensembles"):
            full_path = new_scratch_path(spark, "whole")
            truncated_path = new_scratch_path(spark, "part")
            self.ensemble.save(full_path)
            _copy_first_trees(spark, full_path, truncated_path, num_trees)
            truncated = GBTRegressionModel.load(truncated_path)
        if truncated.getNumTrees != num_trees or not _format_trees(
            self.ensemble
        ).startswith(_format_trees(truncated)):
            raise RuntimeError(
                "this version of MLlib saves its ensembles in an unknown layout"
            )
        return replace(self, ensemble=truncated)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, matching features by name. An untrained model returns no rows."""
        if self.ensemble is None:
            return df.where(lit(False)).withColumn(
                "prediction", lit(None).cast("double")
            )
        return self.ensemble.transform(assemble_features(df, self.features)).drop(
            FEATURES_COL
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total split gain, ranked in descending order."""
        importances = (
            self.ensemble.featureImportances.toArray().tolist() if self.size else []
        )
        ranked = sorted(
            zip(self.features, importances, strict=True), key=lambda x: (-x[1], x[0])
        )
        rows = [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        return create_literal_df(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return the validation loss after each tree, and whether the model retains that tree."""
        rows = [
            (num_trees, loss, num_trees <= self.size)
            for num_trees, loss in enumerate(self.losses, 1)
        ]
        return create_literal_df(spark, rows, CURVE_SCHEMA)

    def save(
        self, spark: SparkSession, model_dir: str, check_on: DataFrame | None = None
    ) -> None:
        """Overwrite the model in ``model_dir``, writing the feature list last as a commit marker.

        If ``check_on`` is given, verify before committing that the saved model's predictions match.
        """
        write_note(spark, _get_features_path(model_dir), None)
        if self.ensemble is not None:
            self.ensemble.write().overwrite().save(_get_trees_path(model_dir))
            if check_on is not None:
                self._check_stored(model_dir, check_on)
        write_note(spark, _get_features_path(model_dir), self.features)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TreeModel:
        """Load the model written to ``model_dir`` by :meth:`save`."""
        features = read_json_file(spark, _get_features_path(model_dir))
        if features is None:
            raise FileNotFoundError(
                f"the model in {model_dir} is missing or half-written"
            )
        if not features:
            return cls()
        return cls(tuple(features), GBTRegressionModel.load(_get_trees_path(model_dir)))

    def _check_stored(self, model_dir: str, df: DataFrame) -> None:
        reloaded = TreeModel(
            self.features, GBTRegressionModel.load(_get_trees_path(model_dir))
        )
        comparison = reloaded.predict(
            self.predict(df).withColumnRenamed("prediction", "expected")
        )
        if comparison.where("prediction != expected").count():
            raise RuntimeError(
                f"the model in {model_dir} does not repeat its own predictions"
            )


def is_model_saved(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``model_dir`` contains a fully written model."""
    return read_json_file(spark, _get_features_path(model_dir)) is not None


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble ``features`` into the vector column that MLlib expects."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL).transform(
        df
    )


def _copy_first_trees(
    spark: SparkSession, source: str, destination: str, num_trees: int
) -> None:
    def copy_table(name: str) -> None:
        df = spark.read.parquet(join_path(source, name))
        df.where(df[0] < num_trees).write.parquet(join_path(destination, name))

    def copy_metadata() -> None:
        metadata = DefaultParamsReader.loadMetadata(source, spark)
        metadata["numTrees"] = metadata["paramMap"]["maxIter"] = num_trees
        metadata_df = create_literal_df(spark, [[json.dumps(metadata)]], "value string")
        metadata_df.write.text(join_path(destination, "metadata"))

    run_concurrently(
        spark, copy_metadata, *(partial(copy_table, name) for name in _ENSEMBLE_TABLES)
    )


def _format_trees(ensemble: GBTRegressionModel) -> str:
    """Format each tree's weight, splits and leaves, omitting the header with the tree count."""
    return ensemble.toDebugString.partition("\n")[2]


def _get_trees_path(model_dir: str) -> str:
    return join_path(model_dir, "trees")


def _get_features_path(model_dir: str) -> str:
    return join_path(model_dir, "features.json")
