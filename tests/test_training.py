"""Parameter-averaged training: the exact averaged epoch against a sequential re-computation,
updater arithmetic against worked cases, and learning on a small made-up table."""

from __future__ import annotations

import dataclasses
import datetime as dt

import numpy as np
import pytest
from loomnet.functions.spec import lstm_classifier, mlp
from loomnet.plans import training as T

from test_evaluation import brute_examples, brute_params


def _dense_grads(p, x, y):
    h1 = x @ p[("fc1", "W")] + p[("fc1", "b")]
    a1 = np.maximum(h1, 0)
    h2 = a1 @ p[("fc2", "W")] + p[("fc2", "b")]
    a2 = np.maximum(h2, 0)
    z = a2 @ p[("output", "W")] + p[("output", "b")]
    e = np.exp(z - z.max(axis=1, keepdims=True))
    prob = e / e.sum(axis=1, keepdims=True)
    d = prob.copy()
    d[np.arange(len(y)), y] -= 1
    d /= len(y)
    g = {("output", "W"): a2.T @ d, ("output", "b"): d.sum(0)}
    d2 = (d @ p[("output", "W")].T) * (h2 > 0)
    g[("fc2", "W")], g[("fc2", "b")] = a1.T @ d2, d2.sum(0)
    d1 = (d2 @ p[("fc2", "W")].T) * (h1 > 0)
    g[("fc1", "W")], g[("fc1", "b")] = x.T @ d1, d1.sum(0)
    return g


def test_averaged_adam_epoch_matches_sequential_simulation(spark, small_dir, tmp_path):
    p0 = brute_params(small_dir, T.AVERAGING_INIT_MODEL)
    ex = sorted(brute_examples(small_dir, "measure_lines", 4, 3, "measures/train/").values(), key=lambda e: (e[0].encode(), e[1]))
    x = np.stack([e[2] for e in ex])
    y = np.array([e[3] for e in ex])
    batches = [(x[i : i + 32], y[i : i + 32]) for i in range(0, len(ex), 32)]
    w, m, v, t = dict(p0), {k: np.zeros_like(a) for k, a in p0.items()}, {k: np.zeros_like(a) for k, a in p0.items()}, 0
    for r in range(0, len(batches), 20):
        replicas = []
        for worker in range(4):
            mine = [batches[b] for b in range(r, min(r + 20, len(batches))) if b % 4 == worker]
            if not mine:
                continue
            ww, mm, vv, tt = {k: a.copy() for k, a in w.items()}, {k: a.copy() for k, a in m.items()}, {k: a.copy() for k, a in v.items()}, t
            for xb, yb in mine:
                g = _dense_grads(ww, xb, yb)
                tt += 1
                for k in ww:
                    mm[k] = 0.9 * mm[k] + 0.1 * g[k]
                    vv[k] = 0.999 * vv[k] + 0.001 * g[k] ** 2
                    ww[k] = ww[k] - 0.001 * (mm[k] / (1 - 0.9**tt)) / (np.sqrt(vv[k] / (1 - 0.999**tt)) + 1e-8)
            replicas.append((ww, mm, vv, tt))
        w = {k: np.mean([rep[0][k] for rep in replicas], axis=0) for k in w}
        m = {k: np.mean([rep[1][k] for rep in replicas], axis=0) for k in w}
        v = {k: np.mean([rep[2][k] for rep in replicas], axis=0) for k in w}
        t = max(rep[3] for rep in replicas)
    got = {(r["layer"], r["name"], r["slot"]): np.array(r["values"]).reshape(r["shape"]) for r in T.averaging_epoch_measure_mlp(spark, small_dir, str(tmp_path / "run")).collect()}
    assert len(got) == 18
    for slot, ref in [("param", w), ("m", m), ("v", v)]:
        for k, a in ref.items():
            np.testing.assert_allclose(got[(k[0], k[1], slot)], a, rtol=1e-9, atol=1e-12)
