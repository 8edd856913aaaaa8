"""Checks and arithmetic over saved models against NumPy, and over made-up damage."""

from __future__ import annotations

import json

import numpy as np
import pytest

from loomnet.plans import evaluation as E
from loomnet.plans import upserts
from loomnet.sources import records as R

from test_evaluation import brute_examples, brute_params, lenet_logits

MODELS = "model_id long, name string, family string, source string, spec string, input_shape array<int>, num_classes int, status string"
PARAMS = "model_id long, layer string, name string, slot string, shape array<int>, chunk int, values array<double>"


def dense(kind="dense"):
    return json.dumps({"layers": [{"name": "fc", "type": kind, "units": 2, "activation": "relu"}]})


@pytest.fixture(scope="module")
def damaged(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("models"))
    names = ["whole", "alien", "no bias", "turned", "short", "hole", "stray slot"]
    rows = [(i, name, "dense", "native", dense("attention" if name == "alien" else "dense"), [3], 2, "ready") for i, name in enumerate(names)]
    w, b = [1.0, -2.0, 0.0, 4.0, 0.0, 0.5], [0.25, 0.0]
    tensors = [(i, "fc", "W", "param", [3, 2], 0, w) for i in (0, 0, 1, 2, 5, 6)]  # the first one is stored twice
    tensors += [(i, "fc", "b", "param", [2], 0, b) for i in (0, 1, 3, 4, 6)]
    tensors += [(3, "fc", "W", "param", [2, 3], 0, w), (4, "fc", "W", "param", [3, 2], 0, w[:5]), (5, "fc", "b", "param", [2], 1, b)]
    tensors += [(6, "fc", "W", "velocity", [6], 0, w)]
    spark.createDataFrame(rows, MODELS).write.parquet(f"{out}/models.parquet")
    spark.createDataFrame(tensors, PARAMS).write.parquet(f"{out}/model_params.parquet")
    return out


def test_lenet_figures(spark, small_dir, tmp_path):
    params = {i: brute_params(small_dir, i) for i in (E.DIGIT_EPOCH5_MODEL, E.DIGIT_MODEL)}
    examples = brute_examples(small_dir, "digit_lines", 784, 10)
    figures = {}
    for model, p in params.items():
        for line_id, (name, _, features, label) in examples.items():
            if model == E.DIGIT_MODEL or name.startswith("digits/test/"):
                z = lenet_logits(p, features)
                prob = np.exp(z - z.max())
                figures[model, line_id] = (name, label, int(z.argmax()), prob / prob.sum())
    for r in E.compare_checkpoints(spark, small_dir).collect():
        own = [f for (m, _), f in figures.items() if m == r.model_id and f[0].startswith("digits/test/")]
        loss = np.mean([-np.log(max(p[label], 1e-15)) for _, label, _, p in own])
        assert (r.n, r.correct, r.log_loss) == (len(own), sum(label == predicted for _, label, predicted, _ in own), pytest.approx(loss))
        if r.model_id == E.DIGIT_MODEL:
            total = E.log_loss_digit_cnn(spark, small_dir).first()
            penalty = 0.005 * sum(float((v**2).sum()) for (_, name), v in params[r.model_id].items() if name == "W")
            assert tuple(total) == (len(own), pytest.approx(loss), pytest.approx(penalty), pytest.approx(loss + penalty))
    doubtful = {i for (m, i), (_, label, predicted, p) in figures.items() if m == E.DIGIT_MODEL and predicted != label and p[predicted] >= 0.99}
    assert {r.line_id for r in E.suspect_labels_digits(spark, small_dir).collect()} == doubtful
    # The latest landing of each line has the prediction that its text gets.
    merged = {(r.file_name, r.line_no): r.predicted for r in upserts.merge_digit_predictions(spark, small_dir, str(tmp_path)).collect()}
    expected = {(examples[i][0], examples[i][1]): predicted for (m, i), (_, _, predicted, _) in figures.items() if m == E.DIGIT_MODEL}
    assert merged == expected
    # A delivery of one file rewrites its day only.
    before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    lines = R.read_lines(spark, small_dir, R.DIGITS)
    name = lines.where("file_name not like '%/bulk/%'").first().file_name
    upserts.merge_predictions(spark, str(tmp_path / "predictions"), lines.where(lines.file_name == name), E.checked_model(spark, small_dir, E.DIGIT_MODEL, R.DIGITS))
    gone = {path.parent.name for path in before if not path.exists()}
    assert gone == {f"day={name.split('/')[2]}"}
