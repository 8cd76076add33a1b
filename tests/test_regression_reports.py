"""Tests for prediction diagnostics, using NumPy as the reference."""

import numpy as np
import pytest
from marketmood.operators.scaling import Scaler, correlation_matrix
from tests.helpers import assert_same_rows
from tests.samples import day

SCHEMA = "ticker string, date date, actual double, predicted double"
RNG = np.random.default_rng(0)
ACTUAL = np.r_[RNG.normal(0, 0.01, 2_998), -1.0, 3.0]
PREDICTED = ACTUAL.clip(-0.01, 0.01) / 2 + RNG.normal(0, 0.005, 3_000)
RESIDUALS = ACTUAL - PREDICTED


@pytest.fixture(scope="module")
def predictions(table):
    return table(
        [("AB"[i % 2], day(i // 2), ACTUAL[i], PREDICTED[i]) for i in range(3_000)],
        SCHEMA,
    )


def test_scaler_uses_population_stddev_after_save_and_load(spark, table, tmp_path):
    train_df = table([(1, 0.1), (2, 0.1), (3, 0.1)], "x long, constant double")
    Scaler.fit(train_df, ["x", "constant"]).save(spark, str(tmp_path))
    scaled_df = Scaler.load(spark, str(tmp_path)).transform(
        table([(1, 0.1), (4, 2.1)], train_df.schema)
    )
    assert_same_rows(scaled_df, [(-1.224745, 0.0), (2.449490, 2.0)], tolerance=1e-6)


def test_correlation_matrix_handles_constant_and_badly_scaled_columns(table):
    rows = [(1e9 + i, -1e-12 * i, 0.1) for i in range(30)]
    matrix_df = correlation_matrix(
        table(rows, "large double, tiny double, flat double"), ["large", "tiny", "flat"]
    )
    corr = {(col_a, col_b): value for col_a, col_b, value in matrix_df.collect()}
    assert corr["large", "tiny"] == corr["tiny", "large"] == pytest.approx(-1, abs=1e-9)
    assert (
        corr["tiny", "tiny"] == 1
        and corr["flat", "flat"] is None
        and corr["large", "flat"] is None
    )
