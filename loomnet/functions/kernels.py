"""NumPy layer arithmetic that runs inside Spark tasks on one slice of rows at a time.

Nothing here touches Spark: the scoring UDFs and the training steps call these functions on
a ``(rows, features)`` matrix built from one Arrow batch.  Everything is float64.

Conventions:

* convolution is cross-correlation with kernel ``W[out, in, kh, kw]``, output side
  ``(n - k) // stride + 1``; flattening is in ``(C, H, W)`` order;
* max pooling sends the gradient to the first maximum of each window;
* the LSTM is the peephole form with gate blocks ``i, f, o, g`` in ``W``, ``RW`` and ``b``
  and peepholes ``P[0..2]`` for ``i, f, o``; ``h`` and ``c`` start at zero for every row;
* ReLU has slope 0 at 0; softmax subtracts the row maximum first.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loomnet.functions.spec import Layer, NetSpec

Params = dict[tuple[str, str], np.ndarray]


def activate(z: np.ndarray, name: str, out: np.ndarray | None = None) -> np.ndarray:
    """The activation at ``z``; its memory may be ``out``, which may be ``z`` itself."""
    if name == "relu":
        return np.maximum(z, 0.0, out=out)
    if name == "tanh":
        return np.tanh(z, out=out)
    if name == "sigmoid":
        return sigmoid(z)
    if name in ("linear", "identity", "softmax"):
        return z
    raise ValueError(f"unknown activation {name!r}")


def activate_grad(z: np.ndarray, a: np.ndarray, name: str) -> np.ndarray:
    """Derivative of the activation at ``z`` (``a`` is the activation's value), for ReLU as a mask."""
    if name == "relu":
        return a > 0
    if name == "tanh":
        return 1.0 - a * a
    if name == "sigmoid":
        return a * (1.0 - a)
    return np.ones_like(z)


def sigmoid(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z)
    pos = z >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-z[pos]))
    ez = np.exp(z[~pos])
    out[~pos] = ez / (1.0 + ez)
    return out


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    e = np.exp(shifted)
    return e / e.sum(axis=-1, keepdims=True)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


# ----------------------------------------------------------------------------- layers


def rows_last(x: np.ndarray) -> np.ndarray:
    """``x`` with the rows of the batch side by side in memory, which is how all image layers keep it.

    A window's pixels of all rows are then copied and compared in long runs.
    """
    return np.moveaxis(np.ascontiguousarray(np.moveaxis(x, 0, -1)), -1, 0)


def conv2d_forward(x: np.ndarray, w: np.ndarray, b: np.ndarray, stride: tuple[int, int]):
    """Cross-correlation of ``(N, C, H, W)`` with ``w[F, C, kh, kw]``; returns ``(z, cols)``."""
    f, c, kh, kw = w.shape
    win = sliding_window_view(rows_last(x), (kh, kw), axis=(2, 3))[:, :, :: stride[0], :: stride[1]]
    n, _, oh, ow = win.shape[:4]
    cols = np.ascontiguousarray(win.transpose(1, 4, 5, 2, 3, 0)).reshape(c * kh * kw, oh * ow * n)
    z = w.reshape(f, -1) @ cols
    z += b[:, None]
    return np.moveaxis(z.reshape(f, oh, ow, n), -1, 0), cols


def conv2d_backward(dz, cols, x_shape, w, stride, need_dx=True):
    f, c, kh, kw = w.shape
    n, _, oh, ow = dz.shape
    dz2 = np.moveaxis(dz, 0, -1).reshape(f, oh * ow * n)
    dw = (dz2 @ cols.T).reshape(w.shape)
    db = dz2.sum(axis=1)
    if not need_dx:
        return None, dw, db
    dx = np.zeros((*x_shape[1:], n), dtype=dz.dtype)
    sh, sw = stride
    for i in range(kh):
        for j in range(kw):
            dx[:, i : i + sh * (oh - 1) + 1 : sh, j : j + sw * (ow - 1) + 1 : sw] += (w[:, :, i, j].T @ dz2).reshape(c, oh, ow, n)
    return np.moveaxis(dx, -1, 0), dw, db


def window_slices(x: np.ndarray, kernel, stride) -> list[np.ndarray]:
    """One strided view of ``(N, C, H, W)`` per window position, each with a value for every window."""
    (kh, kw), (sh, sw) = kernel, stride
    rows, columns = (x.shape[2] - kh) // sh + 1, (x.shape[3] - kw) // sw + 1
    return [x[:, :, i : i + sh * rows : sh, j : j + sw * columns : sw][:, :, :rows, :columns] for i in range(kh) for j in range(kw)]


def maxpool(x: np.ndarray, kernel, stride) -> np.ndarray:
    """Maxima of the windows."""
    return reduce(np.maximum, window_slices(x, kernel, stride))


def maxpool_forward(x: np.ndarray, kernel, stride):
    """Maxima of the windows, and the position of the first maximum in each."""
    first, *others = window_slices(x, kernel, stride)
    out, idx = first, np.zeros_like(first, dtype=np.int16)
    for position, values in enumerate(others, 1):
        np.copyto(idx, position, where=values > out)
        out = np.maximum(out, values)
    return out, idx


def maxpool_backward(dout, idx, x_shape, kernel, stride):
    dx = np.moveaxis(np.zeros((*x_shape[1:], x_shape[0]), dtype=dout.dtype), -1, 0)
    dout = rows_last(dout)
    for position, values in enumerate(window_slices(dx, kernel, stride)):
        values += dout * (idx == position)
    return dx


def lstm_forward(x_seq: np.ndarray, W, RW, b, P, activation: str, keep: bool = False):
    """Run a peephole LSTM over ``(N, T, D)``; returns ``(h_seq, c_last, cache)``."""
    return lstm_steps([x_seq[:, t, :] for t in range(x_seq.shape[1])], lambda x: x @ W, len(x_seq), RW, b, P, activation, keep)


def lstm_steps(inputs, project, n: int, RW, b, P, activation: str, keep: bool = False):
    """:func:`lstm_forward` over a list of inputs for ``n`` rows; ``project`` is their product with the input weights."""
    t_steps, u = len(inputs), RW.shape[0]
    h = np.zeros((n, u))
    c = np.zeros((n, u))
    h_seq = np.empty((n, t_steps, u))
    cache = []
    p_i, p_f, p_o = (P[0], P[1], P[2]) if P is not None else (0.0, 0.0, 0.0)
    for t, x in enumerate(inputs):
        z = (project(x) + h @ RW if t else project(x)) + b  # h is zero at the first step
        zi, zf, zo, zg = z[:, :u], z[:, u : 2 * u], z[:, 2 * u : 3 * u], z[:, 3 * u :]
        i = sigmoid(zi + p_i * c)
        f = sigmoid(zf + p_f * c)
        g = activate(zg, activation)
        c_new = f * c + i * g
        o = sigmoid(zo + p_o * c_new)
        phi_c = activate(c_new, activation)
        h_new = o * phi_c
        if keep:
            cache.append((x, h, c, i, f, o, g, zg, c_new, phi_c))
        h, c = h_new, c_new
        h_seq[:, t, :] = h
    return h_seq, c, cache


def lstm_backward(dh_seq, cache, W, RW, P, activation: str):
    u = RW.shape[0]
    dz_steps = []
    dP = np.zeros((3, u)) if P is not None else None
    p_i, p_f, p_o = (P[0], P[1], P[2]) if P is not None else (0.0, 0.0, 0.0)
    n = dh_seq.shape[0]
    dh_next = np.zeros((n, u))
    dc_next = np.zeros((n, u))
    for t in range(len(cache) - 1, -1, -1):
        _, _, c_prev, i, f, o, g, zg, c, phi_c = cache[t]
        dh = dh_seq[:, t, :] + dh_next
        do = dh * phi_c
        dzo = do * o * (1.0 - o)
        dc = dh * o * activate_grad(c, phi_c, activation) + dc_next + dzo * p_o
        dzi = dc * g * i * (1.0 - i)
        dzf = dc * c_prev * f * (1.0 - f)
        dzg = dc * i * activate_grad(zg, g, activation)
        dz = np.concatenate([dzi, dzf, dzo, dzg], axis=1)
        dz_steps.append(dz)
        if dP is not None:
            dP[0] += (dzi * c_prev).sum(axis=0)
            dP[1] += (dzf * c_prev).sum(axis=0)
            dP[2] += (dzo * c).sum(axis=0)
        if t:
            dh_next = dz @ RW.T
            dc_next = dc * f + dzi * p_i + dzf * p_f
    # One product over all steps: adding up weight-sized products step by step is bound by memory.
    dz = np.concatenate(dz_steps[::-1])
    x, h_prev = (np.concatenate([step[k] for step in cache]) for k in (0, 1))
    return x.T @ dz, h_prev.T @ dz if len(cache) > 1 else np.zeros_like(RW), dz.sum(axis=0), dP


# ----------------------------------------------------------------------------- network


def reshape_input(spec: NetSpec, x: np.ndarray) -> np.ndarray:
    return x.reshape((x.shape[0], *spec.input_shape))


def forward(spec: NetSpec, params: Params, x: np.ndarray, stop_at: str | None = None, keep: bool = False):
    """Run the network on a ``(N, features)`` matrix.

    Returns ``(output, caches)``: the logits of the last layer (for a sequence output, the
    logits of the last step), or the activation of layer ``stop_at`` flattened per row.
    With ``keep`` the caches needed by :func:`backward` are returned too.
    """
    a = reshape_input(spec, x)
    caches = []
    for layer in spec.layers:
        cache = None
        if layer.kind == "conv2d":
            w, b = params[(layer.name, layer.weight_name)], params[(layer.name, layer.bias_name)]
            z, cols = conv2d_forward(a, w, b, layer.stride)
            out = activate(z, layer.activation, z)
            cache = (a.shape, cols, out) if keep else None
        elif layer.kind == "maxpool2d":
            if keep:
                out, idx = maxpool_forward(a, layer.kernel, layer.stride)
                cache = (a.shape, idx)
            else:
                out = maxpool(a, layer.kernel, layer.stride)
        elif layer.kind in ("dense", "output"):
            x2 = a.reshape(a.shape[0], -1)
            w = params[(layer.name, layer.weight_name)]
            z = x2 @ w
            if layer.use_bias:
                z = z + params[(layer.name, layer.bias_name)]
            out = z if layer.kind == "output" or layer.activation == "softmax" else activate(z, layer.activation)
            cache = (a.shape, x2, z, out) if keep else None
        elif layer.kind == "lstm":
            P = params.get((layer.name, "P")) if layer.peephole else None
            h_seq, c_last, lc = lstm_forward(
                a, params[(layer.name, "W")], params[(layer.name, "RW")], params[(layer.name, "b")], P, layer.activation, keep
            )
            out = h_seq
            cache = lc if keep else None
            if stop_at == layer.name:
                caches.append(cache)
                return (h_seq[:, -1, :], c_last), caches
        elif layer.kind == "sequence_output":
            h_last = a[:, -1, :]
            z = h_last @ params[(layer.name, "W")] + params[(layer.name, "b")]
            out = z
            cache = (a.shape, h_last) if keep else None
        else:
            raise ValueError(layer.kind)
        caches.append(cache)
        if stop_at == layer.name:
            return out.reshape(out.shape[0], -1), caches
        a = out
    return a, caches


def backward(spec: NetSpec, params: Params, caches, dlogits: np.ndarray) -> Params:
    """Gradients of every parameter given the gradient at the logits."""
    grads: Params = {}
    d = dlogits
    for li in range(len(spec.layers) - 1, -1, -1):
        layer = spec.layers[li]
        cache = caches[li]
        need_dx = li > 0
        if layer.kind in ("dense", "output"):
            in_shape, x2, z, out = cache
            if layer.kind == "dense" and layer.activation != "softmax":
                d = d * activate_grad(z, out, layer.activation)
            w = params[(layer.name, layer.weight_name)]
            grads[(layer.name, layer.weight_name)] = x2.T @ d
            if layer.use_bias:
                grads[(layer.name, layer.bias_name)] = d.sum(axis=0)
            d = (d @ w.T).reshape(in_shape) if need_dx else None
        elif layer.kind == "maxpool2d":
            in_shape, idx = cache
            d = maxpool_backward(d.reshape(idx.shape), idx, in_shape, layer.kernel, layer.stride)
        elif layer.kind == "conv2d":
            in_shape, cols, out = cache
            d = d.reshape(out.shape) * activate_grad(out, out, layer.activation)
            w = params[(layer.name, layer.weight_name)]
            dx, dw, db = conv2d_backward(d, cols, in_shape, w, layer.stride, need_dx)
            grads[(layer.name, layer.weight_name)] = dw
            grads[(layer.name, layer.bias_name)] = db
            d = dx
        elif layer.kind == "sequence_output":
            in_shape, h_last = cache
            w = params[(layer.name, "W")]
            grads[(layer.name, "W")] = h_last.T @ d
            grads[(layer.name, "b")] = d.sum(axis=0)
            dh_seq = np.zeros(in_shape)
            dh_seq[:, -1, :] = d @ w.T
            d = dh_seq
        elif layer.kind == "lstm":
            P = params.get((layer.name, "P")) if layer.peephole else None
            dW, dRW, db, dP = lstm_backward(d, cache, params[(layer.name, "W")], params[(layer.name, "RW")], P, layer.activation)
            grads[(layer.name, "W")] = dW
            grads[(layer.name, "RW")] = dRW
            grads[(layer.name, "b")] = db
            if dP is not None:
                grads[(layer.name, "P")] = dP
            d = None
    return grads


def nll_and_grad(logits: np.ndarray, labels: np.ndarray):
    """Batch-mean negative log-likelihood and its gradient at the logits."""
    n = logits.shape[0]
    lsm = log_softmax(logits)
    loss = float(-lsm[np.arange(n), labels].mean())
    d = np.exp(lsm)
    d[np.arange(n), labels] -= 1.0
    return loss, d / n


def unrolled_probabilities(spec: NetSpec, params: Params, x: np.ndarray) -> np.ndarray:
    """``(N, D, classes)`` probabilities of a one-step network that sees the ``D`` values one at a time.

    The input of step ``t`` is zero but for value ``t`` in its own place, so the product with the input
    weights is that value times one row of them.
    """
    lstm, output = spec.layers
    W, RW, b, P = (params.get((lstm.name, name)) for name in ("W", "RW", "b", "P"))
    steps = range(x.shape[1])
    hidden = lstm_steps(steps, lambda t: x[:, t, None] * W[t], len(x), RW, b, P if lstm.peephole else None, lstm.activation)[0]
    return softmax(hidden @ params[(output.name, "W")] + params[(output.name, "b")])


def step_probabilities(spec: NetSpec, params: Params, x: np.ndarray) -> np.ndarray:
    """``(N, steps, classes)`` probabilities of a network of one LSTM and a sequence output."""
    lstm, output = spec.layers
    weights = [params.get((lstm.name, name)) for name in ("W", "RW", "b", "P")]
    hidden = lstm_forward(reshape_input(spec, x), *weights[:3], weights[3] if lstm.peephole else None, lstm.activation)[0]
    return softmax(hidden @ params[(output.name, "W")] + params[(output.name, "b")])
