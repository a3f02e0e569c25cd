"""Check that optimizations in the correlation and training stages do not change results."""

from __future__ import annotations

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from comove.numerics import econometrics
from tests.support.frames import create_df, create_returns_panel, collect_sorted_tuples


def run_granger_and_cointegration(y: np.ndarray, x: np.ndarray) -> list[dict]:
    (coint_result,) = econometrics.engle_granger(y, x)
    assert coint_result.pop("status") == "ok"
    return [*econometrics.granger(y, x, 5), coint_result]


@pytest.mark.parametrize(("noise", "needs_qr"), [(1.0, False), (1e-6, True)])
def test_only_ill_conditioned_fits_fall_back_to_qr(noise, needs_qr):
    x, errors = np.random.default_rng(0).normal(size=(2, 500))
    y = np.roll(x, 1) + noise * errors
    with mock.patch.object(np.linalg, "cholesky", side_effect=np.linalg.LinAlgError):
        expected = run_granger_and_cointegration(y, x)
    with mock.patch.object(np.linalg, "qr", wraps=np.linalg.qr) as qr_spy:
        assert run_granger_and_cointegration(y, x) == [
            pytest.approx(record, rel=1e-10) for record in expected
        ]
    assert len(expected) == 6 and qr_spy.called == needs_qr


def test_prepacked_returns_do_not_reread_source_rows(spark):
    panel = create_returns_panel(
        spark, {"A": [0.1, 0.2], "B": [0.3, 0.4]}, {"F": [0.5, 0.6]}
    )
    empty_source_panel = replace(panel.prepacked(), source=panel.source.limit(0))
    assert collect_sorted_tuples(empty_source_panel.packed("chem")) == [
        ("A", [0.1, 0.2]),
        ("B", [0.3, 0.4]),
    ]
    assert collect_sorted_tuples(empty_source_panel.packed("fut")) == [
        ("F", [0.5, 0.6])
    ]
    assert collect_sorted_tuples(
        empty_source_panel.packed(
            "chem", only=create_df(spark, "symbol string", [("B",)])
        )
    ) == [("B", [0.3, 0.4])]
    assert collect_sorted_tuples(empty_source_panel.packed("chem", "level")) == []
