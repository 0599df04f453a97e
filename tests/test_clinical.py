"""Test clinical rules, models and estimates against brute-force reference implementations."""

from hashlib import sha256
from math import ceil, floor, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import col

from caretrail.operators import models
from caretrail.plans.clinical import queries
from caretrail.plans.engagement.queries import (
    approx_rolling_active_users,
    approx_stage_time_quantiles,
)
from caretrail.sources.documents import read_stored
from tests.support import (
    documents,
    form,
    journey,
    collect_by_key,
    make_curated_layer,
    user,
)


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def fit_logistic_newton(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features, features.T @ (labels - probs)
        )
    return weights


def test_abandonment_model_is_fitted_on_training_split_only(spark):
    users = [user(f"p{i}", forms=[form(i % 28)]) for i in range(80)]
    journeys = [journey(f"p{i}", enabled=i % 3 == 0) for i in range(80)]
    dataset = models.build_abandonment_dataset(
        documents(spark, *users), make_curated_layer(spark, users, journeys).journeys
    )
    model, train_only_model = map(
        models.fit_abandonment_model, (dataset, dataset.filter(col("split") == "TRAIN"))
    )
    assert model.weights == pytest.approx(train_only_model.weights)
    assert model.means == pytest.approx(train_only_model.means)


def test_casemix_comparison_handles_constant_predictors(spark):
    users = [
        user(unit, unit, forms=[form(10), form(last_score, date="2026-03-01")])
        for unit, last_score in (("u1", 4), ("u2", 8))
    ]
    comparison = models.unit_casemix_comparison(documents(spark, *users))
    assert collect_by_key(
        comparison, "health_unit_key", "expected_change", "adjusted_difference"
    ) == {"u1": (-4, -2), "u2": (-4, 2)}
