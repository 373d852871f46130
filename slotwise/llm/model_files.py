"""Save and load fitted models, one per folder, so they can be reused across runs.

Each model is a single NumPy archive named after its class. It contains only arrays and JSON, so
loading it never executes code.
"""

from __future__ import annotations

import io
import json
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from slotwise.llm.language import Prototypes
from slotwise.llm.quality_classifier import SubwordClassifier
from slotwise.llm.quality_rules import QualityModel
from slotwise.llm.task_files import (
    create_file,
    qualify_path,
    open_file,
    prepare_output_folder,
)
from slotwise.sources.files import join_path

Model = TypeVar("Model", QualityModel, SubwordClassifier, Prototypes)

_PLAIN_FIELDS = "plain_fields"


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write a model atomically to ``folder``, which must be new or empty."""
    arrays = {
        name: value
        for name, value in vars(model).items()
        if isinstance(value, np.ndarray)
    }
    json_fields = {
        name: value for name, value in vars(model).items() if name not in arrays
    }
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays, **{_PLAIN_FIELDS: json.dumps(json_fields)})
    with create_file(
        prepare_output_folder(spark, folder), _file_name(type(model))
    ) as stream:
        stream.write(archive.getvalue())


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load a ``model_class`` model from ``folder``. Raises FileNotFoundError if there is none."""
    with open_file(
        join_path(qualify_path(spark, folder), _file_name(model_class))
    ) as stream:
        fields = dict(np.load(io.BytesIO(stream.read()), allow_pickle=False))
    for name, value in json.loads(fields.pop(_PLAIN_FIELDS).item()).items():
        fields[name] = tuple(value) if isinstance(value, list) else value
    return model_class(**fields)


def _file_name(model_class: type) -> str:
    return f"{model_class.__name__}.npz"
