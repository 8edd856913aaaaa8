"""Scoring and evaluation against a brute-force re-computation in plain Python and NumPy.

The brute force reads the raw tables with DuckDB, applies the record contract line by line,
and runs the layers with explicit window loops instead of the library's im2col kernels.
"""

from __future__ import annotations

import math
import os
import re

import duckdb
import numpy as np
import pytest

from loomnet.plans import evaluation as E
from loomnet.sources.models import IncompleteModel
from loomnet.functions.spec import UnsupportedLayer

NUMBER = re.compile(r"[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*")


def parse(line: str, n_feat: int, n_cls: int):
    body = line[:-1] if line.endswith("\r") else line
    fields = body.split(",")
    if len(fields) != n_feat + 1:
        return None
    vals = []
    for f in fields:
        if not NUMBER.fullmatch(f):
            return None
        v = float(f.strip(" \t"))
        if not math.isfinite(v):
            return None
        vals.append(v)
    label = vals[-1]
    if label != int(label) or not 0 <= label < n_cls:
        return None
    return vals[:-1], int(label)


def brute_examples(data_dir, table, n_feat, n_cls, prefix=""):
    con = duckdb.connect()
    rows = con.execute(
        f"""select line_id, file_name, line_no, line from (
              select *, row_number() over (partition by file_name, line_no order by landed_at, line_id) rn
              from '{os.path.join(data_dir, table)}.parquet') where rn = 1 and starts_with(file_name, ?)""",
        [prefix],
    ).fetchall()
    out = {}
    for line_id, file_name, line_no, line in rows:
        p = parse(line, n_feat, n_cls)
        if p is not None:
            out[line_id] = (file_name, line_no, np.array(p[0]), p[1])
    return out


def brute_params(data_dir, model_id):
    con = duckdb.connect()
    rows = con.execute(
        f"select distinct layer, name, slot, shape, chunk, values from '{os.path.join(data_dir, 'model_params')}.parquet' "
        "where model_id = ? and slot = 'param' order by layer, name, chunk",
        [model_id],
    ).fetchall()
    tensors = {}
    for layer, name, _, shape, _, values in rows:
        tensors.setdefault((layer, name, tuple(shape)), []).extend(values)
    return {(lay, nm): np.array(v).reshape(shape) for (lay, nm, shape), v in tensors.items()}


def conv_loops(x, w, b):
    f, c, kh, kw = w.shape
    oh, ow = x.shape[1] - kh + 1, x.shape[2] - kw + 1
    out = np.zeros((f, oh, ow)) + b[:, None, None]
    for a in range(kh):
        for q in range(kw):
            out += np.einsum("fc,chw->fhw", w[:, :, a, q], x[:, a : a + oh, q : q + ow])
    return out


def pool_loops(x):
    c, h, w = x.shape
    return np.array([[[x[k, 2 * r : 2 * r + 2, 2 * s : 2 * s + 2].max() for s in range(w // 2)] for r in range(h // 2)] for k in range(c)])


def lenet_logits(p, features):
    x = features.reshape(1, 28, 28)
    a = pool_loops(np.maximum(conv_loops(x, p[("cnn1", "W")], p[("cnn1", "b")]), 0))
    a = pool_loops(np.maximum(conv_loops(a, p[("cnn2", "W")], p[("cnn2", "b")]), 0))
    h = np.maximum(a.reshape(-1) @ p[("dense", "W")] + p[("dense", "b")], 0)
    return h @ p[("output", "W")] + p[("output", "b")]


def sig(v):
    return 1 / (1 + np.exp(-v))


def lstm_logits(p, features):
    W, RW, b, P = p[("RNN1_LSTM", "W")], p[("RNN1_LSTM", "RW")], p[("RNN1_LSTM", "b")], p[("RNN1_LSTM", "P")]
    u = RW.shape[0]
    z = features @ W + b  # h and c start at zero, so RW contributes nothing to the one step
    i = sig(z[:u])
    f = sig(z[u : 2 * u])
    c = f * 0 + i * np.maximum(z[3 * u :], 0)
    o = sig(z[2 * u : 3 * u] + P[2] * c)
    h = o * np.maximum(c, 0)
    return h @ p[("output", "W")] + p[("output", "b")], h, c


def softmax(z):
    e = np.exp(z - z.max())
    return e / e.sum()


def test_keras_evaluation_matches_brute_force(spark, small_dir):
    p = brute_params(small_dir, E.MEASURE_KERAS_MODEL)
    expected = np.zeros((3, 3), dtype=int)
    for _, _, x, y in brute_examples(small_dir, "measure_lines", 4, 3, "measures/test/").values():
        h = np.maximum(x @ p[("fc1", "kernel")] + p[("fc1", "bias")], 0)
        h = np.maximum(h @ p[("fc2", "kernel")] + p[("fc2", "bias")], 0)
        expected[y, int(np.argmax(h @ p[("output", "kernel")] + p[("output", "bias")]))] += 1
    got = np.zeros((3, 3), dtype=int)
    rows = E.evaluate_measure_keras(spark, small_dir).collect()
    assert len(rows) == 9
    for r in rows:
        got[r["actual"], r["predicted"]] = r["n"]
    np.testing.assert_array_equal(got, expected)


def test_lenet_predictions_match_brute_force(spark, small_dir):
    p = brute_params(small_dir, E.DIGIT_MODEL)
    ex = brute_examples(small_dir, "digit_lines", 784, 10)
    got = {r["line_id"]: r for r in E.predict_label_digits(spark, small_dir).collect()}
    assert set(got) == set(ex)
    for line_id, (file_name, line_no, x, _) in ex.items():
        logits = lenet_logits(p, x)
        r = got[line_id]
        assert (r["file_name"], r["line_no"]) == (file_name, line_no)
        assert r["predicted"] == int(np.argmax(logits))
        assert r["confidence"] == pytest.approx(softmax(logits).max(), rel=1e-6, abs=1e-9)


def test_lstm_states_and_predictions_match_brute_force(spark, small_dir):
    p = brute_params(small_dir, E.SIGNAL_MODEL)
    ex = brute_examples(small_dir, "signal_lines", 60, 6)
    got = {r["line_id"]: r for r in E.predict_label_signals(spark, small_dir).collect()}
    assert set(got) == set(ex)
    for line_id, (_, _, x, _) in ex.items():
        logits, _, _ = lstm_logits(p, x)
        np.testing.assert_allclose(got[line_id]["probs"], softmax(logits), rtol=1e-6, atol=1e-9)
        assert got[line_id]["predicted"] == int(np.argmax(logits))
    test_ids = {k for k, v in ex.items() if v[0].startswith("signals/test/")}
    states = {r["line_id"]: r for r in E.lstm_hidden_states(spark, small_dir).collect()}
    assert set(states) == test_ids
    for line_id in test_ids:
        _, h, c = lstm_logits(p, ex[line_id][2])
        np.testing.assert_allclose(states[line_id]["hidden"], h, rtol=1e-6, atol=1e-9)
        np.testing.assert_allclose(states[line_id]["cell"], c, rtol=1e-6, atol=1e-9)


def test_layer_outputs_have_their_shapes(spark, small_dir):
    pool = E.pool2_features(spark, small_dir).collect()
    dense = E.dense_embeddings(spark, small_dir).collect()
    conv = E.conv1_activations(spark, small_dir).limit(3).collect()
    assert pool and all(len(r["features"]) == 800 and min(r["features"]) >= 0 for r in pool)
    assert all(len(r["embedding"]) == 500 and min(r["embedding"]) >= 0 for r in dense)
    assert all(len(r["activations"]) == 11_520 for r in conv)


def test_bad_models_fail_before_scoring(spark, small_dir):
    with pytest.raises(UnsupportedLayer):
        E.score_measures_keras(spark, small_dir, model_id=7307)
    with pytest.raises(IncompleteModel):
        E.score_measures_keras(spark, small_dir, model_id=7306)


def test_summary_laws(spark, small_dir):
    per_class = E.class_metrics_models(spark, small_dir).collect()
    by_model = {}
    for r in per_class:
        by_model.setdefault(r["model_id"], []).append(r)
    assert sorted(by_model) == [7301, 7303, 7304]
    for rows in by_model.values():
        totals = {r["tp"] + r["fp"] + r["fn"] + r["tn"] for r in rows}
        assert len(totals) == 1 and totals.pop() == sum(r["support"] for r in rows)
    files = E.accuracy_by_test_file(spark, small_dir).collect()
    conf = E.evaluate_digit_cnn(spark, small_dir).collect()
    assert sum(r["valid"] for r in files) == sum(r["n"] for r in conf)
    assert sum(r["correct"] for r in files) == sum(r["n"] for r in conf if r["actual"] == r["predicted"])


def test_report_is_written(spark, small_dir, tmp_path):
    out = str(tmp_path / "report-folder")
    lines = [r["line"] for r in E.evaluation_report_text(spark, small_dir, out).collect()]
    assert any(line.startswith("Accuracy:") for line in lines)
    assert os.path.isdir(os.path.join(out, "report"))


def test_step_probabilities_of_a_series(spark, small_dir):
    p = brute_params(small_dir, E.SIGNAL_MODEL)
    W, RW, b, P = (p[("RNN1_LSTM", name)] for name in ("W", "RW", "b", "P"))
    u = RW.shape[0]
    series = brute_examples(small_dir, "signal_lines", 60, 6, "signals/test/")
    got = {(r.line_id, r.step): r.probs for r in E.signal_step_probabilities(spark, small_dir).collect()}
    assert len(got) == 60 * len(series)
    for line_id in sorted(series)[:2]:
        h, c = np.zeros(u), np.zeros(u)
        for t, value in enumerate(series[line_id][2]):
            x = np.zeros(60)
            x[t] = value
            z = x @ W + h @ RW + b
            i, f = sig(z[:u] + P[0] * c), sig(z[u : 2 * u] + P[1] * c)
            c = f * c + i * np.maximum(z[3 * u :], 0)
            h = sig(z[2 * u : 3 * u] + P[2] * c) * np.maximum(c, 0)
            logits = h @ p[("output", "W")] + p[("output", "b")]
            e = np.exp(logits - logits.max())
            np.testing.assert_allclose(got[line_id, t + 1], e / e.sum(), rtol=1e-6, atol=1e-9)
