"""Weekly feature statistics against NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from loomnet.plans.feature_drift import drift, weekly_summaries


def test_drift_matches_numpy(spark):
    # Made-up examples for the test; the third feature never changes in training, and weeks begin on Monday.
    rng = np.random.default_rng(3)
    start = dt.datetime(2026, 1, 4, 22, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(300):
        split = "train" if i % 4 else "test"
        rows.append((f"m/{split}/{i}.csv", start + dt.timedelta(hours=7 * (i // 3)), [float(rng.normal(5 + i / 50)), 1e6 + i % 7, 0.1 if i % 4 else 3.0]))
    examples = spark.createDataFrame(rows, "file_name string, written_at timestamp, features array<double>").repartition(5)
    found = {(r.week, r.feature): (r.n, r.mean, r.stddev, r.shift) for r in drift(weekly_summaries(examples)).collect()}
    train = np.array([f for name, _, f in rows if "/train/" in name])
    weeks = {}
    for _, at, features in rows:
        weeks.setdefault((at - dt.timedelta(days=at.weekday())).date(), []).append(features)
    assert len(found) == 3 * len(weeks) and min(weeks) == dt.date(2025, 12, 29)
    for week, values in weeks.items():
        for feature, column in enumerate(np.array(values).T):
            n, mean, stddev, shift = found[week, feature]
            assert (n, mean) == (len(column), pytest.approx(column.mean(), rel=1e-12))
            assert stddev == pytest.approx(column.std(), rel=1e-6, abs=1e-9)
            base = train[:, feature]
            assert shift == (None if feature == 2 else pytest.approx((column.mean() - base.mean()) / base.std(), rel=1e-6, abs=1e-9))


def test_no_training_examples(spark):
    rows = [("m/test/a.csv", dt.datetime(2026, 1, 5), [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "file_name string, written_at timestamp, features array<double>")
    assert {(r.feature, r.mean, r.stddev, r["shift"]) for r in drift(weekly_summaries(frame)).collect()} == {(0, 1.0, 0.0, None), (1, 2.0, 0.0, None)}
