"""Comparisons, fine-tuning and weekly training against sequential simulations in NumPy."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil

import numpy as np
import pytest
from loomnet.plans import checkpoints
from loomnet.plans import training as T

from test_evaluation import brute_examples
from test_training import _dense_grads


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """Made-up measurements of three clusters over five weeks, beside the saved models."""
    out = tmp_path_factory.mktemp("data")
    for name in ("models", "model_params"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), out)
    rng = np.random.default_rng(11)
    rows = []
    for i in range(900):
        kind = int(rng.integers(3))
        values = ",".join(f"{v:.1f}" for v in rng.normal([[5, 3.4, 1.5, 0.2], [5.9, 2.8, 4.3, 1.3], [6.6, 3, 5.6, 2]][kind], 0.3))
        written = dt.datetime(2026, 1, 5) + dt.timedelta(days=(i % 5) * 7 + i % 3)
        split = "test" if i % 9 == 0 else "train"
        rows.append((i, f"measures/{split}/{i % 5}.csv", i, f"{values},{kind}" if i % 50 else "broken", written, written))
    schema = "line_id long, file_name string, line_no long, line string, written_at timestamp, landed_at timestamp"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(out / "measure_lines.parquet"))
    return str(out)


class Simulation:
    """Averaged Adam training of the dense network, one worker after another."""

    def __init__(self, params):
        self.w, self.t = {k: v.copy() for k, v in params.items()}, 0
        self.m, self.v = ({k: np.zeros_like(a) for k, a in params.items()} for _ in range(2))

    def epoch(self, examples, workers):
        batches = [examples[i : i + 32] for i in range(0, len(examples), 32)]
        for first in range(0, len(batches), 5 * workers):
            replicas = []
            for worker in range(min(workers, len(batches) - first)):
                w, m, v = ({k: a.copy() for k, a in d.items()} for d in (self.w, self.m, self.v))
                t = self.t
                for batch in batches[first + worker : first + 5 * workers : workers]:
                    g = _dense_grads(w, np.stack([e[2] for e in batch]), np.array([e[3] for e in batch]))
                    t += 1
                    for k in w:
                        m[k] = 0.9 * m[k] + 0.1 * g[k]
                        v[k] = 0.999 * v[k] + 0.001 * g[k] ** 2
                        w[k] = w[k] - 0.001 * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.999**t)) + 1e-8)
                replicas.append((w, m, v, t))
            self.w, self.m, self.v = ({k: np.mean([r[i][k] for r in replicas], axis=0) for k in self.w} for i in range(3))
            self.t = max(r[3] for r in replicas)

    def measure(self, examples):
        return measure(self.w, examples)


def measure(w, examples):
    x, y = np.stack([e[2] for e in examples]), np.array([e[3] for e in examples])
    hidden = np.maximum(np.maximum(x @ w[("fc1", "W")] + w[("fc1", "b")], 0) @ w[("fc2", "W")] + w[("fc2", "b")], 0)
    z = hidden @ w[("output", "W")] + w[("output", "b")]
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    correct = int((z.argmax(axis=1) == y).sum())
    return len(y), correct, correct / len(y), pytest.approx(-np.log(np.maximum(p[np.arange(len(y)), y], 1e-15)).mean(), rel=1e-6)


def ordered(folder, split):
    return sorted(brute_examples(folder, "measure_lines", 4, 3, f"measures/{split}/").values(), key=lambda e: (e[0].encode(), e[1]))


def test_checkpoint_series(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/checkpoints.parquet").where("slot = 'param'").collect()
    tensors, epochs = {}, {}
    for r in rows:
        assert r.chunk == 0
        tensors.setdefault(r.checkpoint_id, {})[r.layer, r.name] = np.reshape(r["values"], r["shape"])
        epochs[r.checkpoint_id] = r.epoch
    test = ordered(small_dir, "test")
    got = {r.checkpoint_id: tuple(r)[1:] for r in checkpoints.evaluate_checkpoint_series(spark, small_dir).collect()}
    whole = {i: measure(params, test) for i, params in tensors.items() if len(params) == 6}
    best = min(whole, key=lambda i: (-whole[i][1], epochs[i], i))
    assert 0 < len(whole) < len(tensors) == len(got)
    for i, found in got.items():
        assert found == (epochs[i], *whole.get(i, (len(test), None, None, None)), i == best)


def test_broken_checkpoints_are_left_out(spark, small_dir):
    # Made-up damage: a value that is not a number, a short tensor and a wrong shape; and no test examples.
    table = spark.read.parquet(f"{small_dir}/checkpoints.parquet").where("epoch <= 4 and slot = 'param'").toPandas()
    ids = sorted(set(table.checkpoint_id))
    for number, i in enumerate(ids[:3]):
        at = table.index[(table.checkpoint_id == i) & (table.layer == "fc1") & (table.name == "b")][0]
        values = list(table.at[at, "values"])
        table.at[at, "values"] = [[math.nan, *values[1:]], values[:-1], values][number]
        table.at[at, "shape"] = [[10], [10], [5, 2]][number]
    schema = "checkpoint_id long, epoch int, layer string, name string, slot string, shape array<int>, chunk int, values array<double>"
    rows = [(*r[:5], [int(s) for s in r[5]], r[6], [float(v) for v in r[7]]) for r in table[[c.split()[0] for c in schema.split(", ")]].itertuples(index=False)]
    none = spark.createDataFrame([], "features array<double>, label int")
    got = checkpoints.measure_checkpoints(none, spark.createDataFrame(rows, schema), checkpoints.mlp()).collect()
    assert {r.checkpoint_id for r in got if r.correct is None} == set(ids[:3]) and len(got) == len(ids) > 3
    assert all(r.n == 0 and r.accuracy is None and r.log_loss is None for r in got) and sum(r.best for r in got) == 1
