"""Occlusion maps and pattern episodes against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from loomnet.plans import episodes as P
from loomnet.plans import evaluation as E
from loomnet.plans.occlusion import digit_occlusion_map

from test_evaluation import brute_examples, brute_params, lenet_logits, lstm_logits


def softmax(z):
    e = np.exp(z - z.max())
    return e / e.sum()


def test_occlusion_map(spark, small_dir):
    params = brute_params(small_dir, E.DIGIT_MODEL)
    examples = list(brute_examples(small_dir, "digit_lines", 784, 10, "digits/test/").values())
    got = {(r.label, r.patch_row, r.patch_col): (r.n, r.correct, r.mean_drop) for r in digit_occlusion_map(spark, small_dir).collect()}
    assert len(got) == 490
    for label, row, column in [(label, 3, 2 + label % 3) for label in range(10)] + [(1, 0, 0)]:
        correct, drops = 0, []
        for *_, features, actual in examples:
            if actual == label:
                image = features.reshape(28, 28).copy()
                image[4 * row : 4 * row + 4, 4 * column : 4 * column + 4] = 0
                z = lenet_logits(params, image.ravel())
                correct += z.argmax() == label
                drops.append(softmax(lenet_logits(params, features))[label] - softmax(z)[label])
        expected = pytest.approx(np.mean(drops), rel=1e-6, abs=1e-9) if drops else None
        assert got[label, row, column] == (len(drops), correct, expected)


@pytest.mark.parametrize("block", [3, 65_536])
def test_episodes(spark, small_dir, monkeypatch, block):
    monkeypatch.setattr(P, "BLOCK", block)
    params = brute_params(small_dir, E.SIGNAL_MODEL)
    sensors = {}
    for name, line_no, features, _ in sorted(brute_examples(small_dir, "signal_lines", 60, 6).values(), key=lambda e: (e[0], e[1])):
        sensors.setdefault(name, []).extend(features)
    expected = {}
    for name, points in sensors.items():
        last = None
        for start in range(0, len(points) - 59, 10):
            prob = softmax(lstm_logits(params, np.array(points[start : start + 60]))[0])
            kind = int(prob.argmax())
            if kind != last:
                begin, last = start, kind
                expected[name, begin] = [kind, []]
            expected[name, begin][1].append((start, prob[kind]))
    got = {(r.file_name, r.first_point): tuple(r)[2:] for r in P.signal_pattern_episodes(spark, small_dir).collect()}
    assert got == {key: (found[-1][0] + 59, kind, len(found), pytest.approx(np.mean([p for _, p in found]))) for key, (kind, found) in expected.items()}
