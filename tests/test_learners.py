"""Models trained together match independently trained models, whether or not they share feature values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from comove.numerics import online
from comove.operators.learners import update_learners, create_empty_learners
from comove.runtime import (
    BROADCAST_LIMIT_CONF_KEY,
    DEFAULT_BROADCAST_LIMIT,
    materialize,
)
from comove.streaming.learning import FEATURE_SCHEMA
from tests.support.frames import day, create_df, collect_sorted_tuples
from tests.support.session import settings


@pytest.mark.parametrize(
    ("width", "limit"),
    [(7, DEFAULT_BROADCAST_LIMIT), (7, 1), (2, DEFAULT_BROADCAST_LIMIT)],
)
def test_matches_independent_training_with_shared_and_distinct_futures_features(
    spark, width, limit
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3, 213, width))
    y = rng.normal(size=(3, 213))
    x[1, :, 2:], x[2, ::2, 2:] = x[0, :, 2:], x[0, ::2, 2:]

    def create_batch(day_offsets: list[int]):
        dates = {t: day("2024-01-01") + dt.timedelta(t) for t in day_offsets}
        records = [
            (f"P{n}", dates[t], x[n, t].tolist(), y[n, t])
            for n in range(3)
            for t in day_offsets
        ]
        return create_df(spark, FEATURE_SCHEMA, records)

    with settings(spark, {BROADCAST_LIMIT_CONF_KEY: limit}):
        pending_df = materialize(
            update_learners(
                create_empty_learners(spark), create_batch([*range(150)]), 2, width, 5
            )
        )
        trained_df = materialize(
            update_learners(
                pending_df, create_batch([*range(212, 100, -1), 180]), 2, width, 5
            )
        )
        assert update_learners(trained_df, create_batch([]), 2, width, 5).count() == 0
    assert (
        collect_sorted_tuples(pending_df, "learned", "n_seen", "pending_rows")
        == [(False, 0, 150)] * 3
    )
    assert (
        collect_sorted_tuples(trained_df, "learned", "n_seen", "pending_rows")
        == [(True, 210, 3)] * 3
    )
    for n, (_, coef) in enumerate(collect_sorted_tuples(trained_df, "symbol", "coef")):
        np.testing.assert_allclose(
            coef, online.train(None, x[n, :210], y[n, :210], 5).coef, rtol=0, atol=1e-12
        )
