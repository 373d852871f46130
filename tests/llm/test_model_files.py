"""Tests for model persistence: exact round trips, overwrite protection and type mismatches."""

from __future__ import annotations

import numpy as np
import pytest

from slotwise.llm.language import Prototypes
from slotwise.llm.model_files import load_model, save_model
from slotwise.llm.quality_classifier import SubwordClassifier
from slotwise.llm.quality_rules import QualityModel

RANDOM_WEIGHTS = np.random.default_rng(0).standard_normal((2, 64))
MODELS = {
    "rules": QualityModel(RANDOM_WEIGHTS[0].astype(np.float32), 0.1 + 0.2),
    "classifier": SubwordClassifier(
        RANDOM_WEIGHTS.T, RANDOM_WEIGHTS[:, :2], RANDOM_WEIGHTS[:, 2]
    ),
    "languages": Prototypes(("en", "ру"), RANDOM_WEIGHTS),
    "no languages": Prototypes((), RANDOM_WEIGHTS[:0]),
}


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_save_load_round_trip(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, type(model), str(tmp_path))
    for name, value in vars(model).items():
        assert type(vars(loaded)[name]) is type(value)
        np.testing.assert_array_equal(vars(loaded)[name], value, strict=True)


def test_rejects_overwrite_and_wrong_model_type(spark, tmp_path):
    save_model(spark, MODELS["rules"], str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(spark, MODELS["rules"], str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, Prototypes, str(tmp_path))
