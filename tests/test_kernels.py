"""Layer arithmetic against small hand-worked cases and naive loop implementations."""

from __future__ import annotations

import dataclasses

import numpy as np

from loomnet.functions import kernels as K
from loomnet.functions.spec import Layer, NetSpec, lstm_classifier


def test_softmax_and_loss():
    logits = np.array([[1.0, 2.0, 3.0]])
    np.testing.assert_allclose(K.softmax(logits)[0], [0.090031, 0.244728, 0.665241], atol=1e-6)
    loss, grad = K.nll_and_grad(logits, np.array([2]))
    assert abs(loss - 0.407606) < 1e-6
    np.testing.assert_allclose(grad.sum(), 0.0, atol=1e-12)


def test_extreme_logits_stay_finite():
    logits = np.array([[1000.0, -1000.0, 0.0], [-1000.0, -1000.0, -1000.0]])
    p = K.softmax(logits)
    assert np.isfinite(p).all()
    np.testing.assert_allclose(p.sum(axis=1), 1.0)
    loss, _ = K.nll_and_grad(logits, np.array([1, 0]))
    assert np.isfinite(loss)


def test_convolution_then_pool():
    image = np.arange(1, 10, dtype=float).reshape(1, 1, 3, 3)
    w = np.array([[1.0, 2.0], [3.0, 4.0]]).reshape(1, 1, 2, 2)
    z, _ = K.conv2d_forward(image, w, np.zeros(1), (1, 1))
    np.testing.assert_allclose(z[0, 0], [[37, 47], [67, 77]])
    pooled, _ = K.maxpool_forward(z, (2, 2), (2, 2))
    assert pooled.item() == 77


def naive_conv(x, w, b):
    n, c, h, wd = x.shape
    f, _, kh, kw = w.shape
    out = np.zeros((n, f, h - kh + 1, wd - kw + 1))
    for i in range(n):
        for o in range(f):
            for r in range(h - kh + 1):
                for q in range(wd - kw + 1):
                    out[i, o, r, q] = (x[i, :, r : r + kh, q : q + kw] * w[o]).sum() + b[o]
    return out


def test_convolution_matches_loops():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3, 2, 7, 6))
    w = rng.normal(size=(4, 2, 3, 2))
    b = rng.normal(size=4)
    z, _ = K.conv2d_forward(x, w, b, (1, 1))
    np.testing.assert_allclose(z, naive_conv(x, w, b), rtol=1e-12, atol=1e-12)


def test_one_unit_relu_lstm():
    # W 0.5 and recurrent weight 0.25 for every gate, peepholes 0.1, forget bias 1.
    W = np.full((1, 4), 0.5)
    RW = np.full((1, 4), 0.25)
    b = np.array([0.0, 1.0, 0.0, 0.0])
    P = np.full((3, 1), 0.1)
    x = np.array([[[1.0], [2.0]]])
    h_seq, _, cache = K.lstm_forward(x, W, RW, b, P, "relu", keep=True)
    cells = [step[8][0, 0] for step in cache]
    np.testing.assert_allclose(cells, [0.311230, 1.059765], atol=1e-6)
    np.testing.assert_allclose(h_seq[0, :, 0], [0.195995, 0.805865], atol=1e-6)


def _numeric_grad(f, arr, eps=1e-6):
    g = np.zeros_like(arr)
    it = np.nditer(arr, flags=["multi_index"])
    for _ in it:
        idx = it.multi_index
        old = arr[idx]
        arr[idx] = old + eps
        up = f()
        arr[idx] = old - eps
        down = f()
        arr[idx] = old
        g[idx] = (up - down) / (2 * eps)
    return g


def test_backward_matches_numeric_gradient():
    spec = NetSpec(
        input_shape=(1, 6, 6),
        layers=(
            Layer("c1", "conv2d", units=2, kernel=(3, 3), activation="tanh"),
            Layer("p1", "maxpool2d", kernel=(2, 2), stride=(2, 2)),
            Layer("d1", "dense", units=3, activation="tanh"),
            Layer("out", "output", units=3, activation="softmax"),
        ),
    )
    rng = np.random.default_rng(3)
    params = {
        ("c1", "W"): rng.normal(size=(2, 1, 3, 3)) * 0.5,
        ("c1", "b"): rng.normal(size=2) * 0.1,
        ("d1", "W"): rng.normal(size=(8, 3)) * 0.5,
        ("d1", "b"): rng.normal(size=3) * 0.1,
        ("out", "W"): rng.normal(size=(3, 3)),
        ("out", "b"): rng.normal(size=3) * 0.1,
    }
    x = rng.normal(size=(4, 36))
    y = np.array([0, 1, 2, 1])

    def loss():
        logits, _ = K.forward(spec, params, x)
        return K.nll_and_grad(logits, y)[0]

    logits, caches = K.forward(spec, params, x, keep=True)
    _, d = K.nll_and_grad(logits, y)
    grads = K.backward(spec, params, caches, d)
    for key in params:
        np.testing.assert_allclose(grads[key], _numeric_grad(loss, params[key]), rtol=1e-4, atol=1e-7)


def test_lstm_backward_matches_numeric_gradient():
    spec = NetSpec(
        input_shape=(3, 2),
        layers=(Layer("l", "lstm", units=2, activation="tanh"), Layer("out", "sequence_output", units=3)),
    )
    rng = np.random.default_rng(5)
    params = {
        ("l", "W"): rng.normal(size=(2, 8)) * 0.5,
        ("l", "RW"): rng.normal(size=(2, 8)) * 0.5,
        ("l", "P"): rng.normal(size=(3, 2)) * 0.5,
        ("l", "b"): rng.normal(size=8) * 0.1,
        ("out", "W"): rng.normal(size=(2, 3)),
        ("out", "b"): rng.normal(size=3) * 0.1,
    }
    x = rng.normal(size=(4, 6))
    y = np.array([0, 1, 2, 1])

    def loss():
        logits, _ = K.forward(spec, params, x)
        return K.nll_and_grad(logits, y)[0]

    logits, caches = K.forward(spec, params, x, keep=True)
    _, d = K.nll_and_grad(logits, y)
    grads = K.backward(spec, params, caches, d)
    for key in params:
        np.testing.assert_allclose(grads[key], _numeric_grad(loss, params[key]), rtol=1e-4, atol=1e-7)


def test_scoring_pool_equals_training_pool():
    x = np.random.default_rng(4).normal(size=(3, 2, 9, 8))
    for kernel, stride in (((2, 2), (2, 2)), ((3, 2), (1, 2)), ((2, 3), (3, 1))):
        np.testing.assert_array_equal(K.maxpool(x, kernel, stride), K.maxpool_forward(x, kernel, stride)[0])


def test_image_layers_keep_the_rows_of_a_batch_side_by_side():
    x, w = np.random.default_rng(5).normal(size=(6, 2, 8, 8)), np.ones((3, 2, 3, 3))
    z, cols = K.conv2d_forward(x, w, np.zeros(3), (1, 1))
    pooled, idx = K.maxpool_forward(z, (2, 2), (2, 2))
    back = K.maxpool_backward(np.ones(pooled.shape), idx, z.shape, (2, 2), (2, 2))
    dx, _, _ = K.conv2d_backward(back, cols, x.shape, w, (1, 1))
    assert [one.strides[0] for one in (z, pooled, back, dx)] == [8] * 4


def test_pool_gradient_goes_to_the_first_maximum():
    x = np.random.default_rng(6).integers(0, 3, size=(4, 2, 7, 6)).astype(float)
    for kernel, stride in (((2, 2), (2, 2)), ((3, 2), (2, 1))):
        out, idx = K.maxpool_forward(x, kernel, stride)
        dout, expected = np.random.default_rng(7).normal(size=out.shape), np.zeros(x.shape)
        for n, c, i, j in np.ndindex(out.shape):
            top, left = i * stride[0], j * stride[1]
            window = x[n, c, top : top + kernel[0], left : left + kernel[1]]
            a, b = np.unravel_index(window.argmax(), window.shape)
            expected[n, c, top + a, left + b] += dout[n, c, i, j]
        np.testing.assert_allclose(K.maxpool_backward(dout, idx, x.shape, kernel, stride), expected)
