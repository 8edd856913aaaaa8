"""Monitoring of served models over a small made-up log, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from loomnet.operators import metrics as M
from loomnet.plans import calibration

MODEL = "measures-mlp-prod"
LOG = "score_id long, model_name string, example_ref string, actual int, probs array<double>, scored_at timestamp"
DAY = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("scores"))
    rows = [
        (1, MODEL, "a", 0, [0.6, 0.3, 0.1], DAY),
        (1, MODEL, "a", 0, [0.6, 0.3, 0.1], DAY),  # logged twice
        (2, MODEL, "b", 1, [0.7, 0.2, 0.1], DAY),
        (3, MODEL, "c", 1, [0.4, 0.2, 0.4], DAY),  # a tie goes to class 0
        (4, MODEL, "d", None, [0.1, 0.1, 0.8], DAY),
        (5, MODEL, "e", 7, [0.0, 1.0, 0.0], DAY + dt.timedelta(days=1)),
        (6, MODEL, "f", 2, [math.nan, 0.5, 0.5], DAY + dt.timedelta(days=1)),
        (7, MODEL, "g", 2, None, DAY + dt.timedelta(days=2)),
        (8, "unknown", "h", 0, [1.0], DAY),
    ]
    spark.createDataFrame(rows, LOG).write.parquet(f"{out}/score_log.parquet")
    return out


def of_model(frame):
    return {tuple(r)[1:] for r in frame.where(frame.model_name == MODEL).collect()}


def test_log_loss_has_a_floor(spark):
    scored = spark.createDataFrame([([0.0, 1.0], 0), ([0.5, 0.5], 1)], "probs array<double>, label int")
    assert tuple(M.log_loss(scored).first()) == (2, pytest.approx((-math.log(1e-15) - math.log(0.5)) / 2))


def loss_at(probs, actual, temperature):
    logs = np.log(np.maximum(probs, 1e-15)) / temperature
    logs -= logs.max(axis=1, keepdims=True)
    return float((np.log(np.exp(logs).sum(axis=1)) - logs[np.arange(len(actual)), actual]).mean())


def test_temperatures(spark, tmp_path):
    # Made-up scores for the test: one model too sure of itself, one always right, one without a preference.
    rng = np.random.default_rng(8)
    rows, sure = [], []
    for i in range(400):
        logits = rng.normal(0, 2, 6)
        actual = int(rng.choice(6, p=np.exp(logits) / np.exp(logits).sum()))
        probs = np.exp(3 * logits) / np.exp(3 * logits).sum()
        sure.append((probs, actual))
        rows.append((i, "signals-lstm-prod", "", actual if i % 10 else None, probs.tolist(), DAY))
    rows += [(1000 + i, MODEL, "", 1, [0.2, 0.5, 0.3], DAY) for i in range(5)]
    rows += [(2000, "digits-cnn-prod", "", 3, [0.1] * 10, DAY), (2001, "digits-cnn-prod", "", 3, [math.inf] + [0.1] * 9, DAY)]
    spark.createDataFrame(rows, LOG).write.parquet(str(tmp_path / "score_log.parquet"))
    found = {r.model_name: tuple(r)[1:] for r in calibration.calibrate_served_models(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    probs, actual = (np.array(c) for c in zip(*(s for i, s in enumerate(sure) if i % 10)))
    grid = np.exp(np.linspace(math.log(0.05), math.log(20), 40_001))
    best = min(grid, key=lambda t: loss_at(probs, actual, t))
    assert 2 < best < 5
    assert found["signals-lstm-prod"] == (360, pytest.approx(best, rel=1e-3), pytest.approx(loss_at(probs, actual, 1)), pytest.approx(loss_at(probs, actual, best), abs=1e-6))
    n, temperature, before, after = found[MODEL]
    assert (n, temperature) == (5, pytest.approx(0.05, rel=1e-6)) and after < before
    assert found["digits-cnn-prod"] == (1, 1.0, pytest.approx(math.log(10)), pytest.approx(math.log(10)))
    corrected = {r.score_id: r.probs for r in spark.read.parquet(str(tmp_path / "out/corrected")).collect()}
    assert len(corrected) == 406
    expected = sure[0][0] ** (1 / found["signals-lstm-prod"][1])
    np.testing.assert_allclose(corrected[0], expected / expected.sum(), rtol=1e-9)
