"""Network specifications: layer lists stored as JSON, and the tensors each layer needs.

Two spec formats are read:

* native - ``{"input": {"shape": [...]}, "layers": [{"name", "type", ...}], "defaults",
  "updater", "seed"}`` with layer types ``conv2d``, ``maxpool2d``, ``dense``, ``output``,
  ``lstm`` and ``sequence_output``;
* Keras Sequential - ``{"class_name": "Sequential", "config": {"layers": [...]}}``, where
  only ``Dense`` layers (ReLU, softmax or linear) are supported.

Both normalise to :class:`Layer` records.  Shapes of parameter tensors follow from the input
shape: ``conv2d`` ``W [filters, in, kh, kw]``, ``b [filters]``; ``dense``/``output``
``W [in, units]``, ``b [units]``; ``lstm`` ``W [in, 4U]``, ``RW [U, 4U]``, ``P [3, U]``,
``b [4U]`` (gate blocks i, f, o, g); ``sequence_output`` ``W [U, K]``, ``b [K]``.  A native spec can
give a layer's ``tensors`` other names, which keeps those of an imported network.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

NATIVE_TYPES = ("conv2d", "maxpool2d", "dense", "output", "lstm", "sequence_output")
KERAS_TYPES = ("Dense",)
ACTIVATIONS = ("relu", "softmax", "linear", "tanh", "sigmoid")


class UnsupportedLayer(ValueError):
    """A spec names a layer type or activation that no reader supports."""


@dataclass(frozen=True)
class Layer:
    name: str
    kind: str  # conv2d, maxpool2d, dense, output, lstm, sequence_output
    units: int = 0
    kernel: tuple[int, int] = (0, 0)
    stride: tuple[int, int] = (1, 1)
    activation: str = "relu"
    peephole: bool = True
    weight_name: str = "W"
    bias_name: str = "b"
    use_bias: bool = True


@dataclass(frozen=True)
class NetSpec:
    input_shape: tuple[int, ...]
    layers: tuple[Layer, ...]
    source: str = "native"
    updater: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)
    seed: int = 123

    def to_json(self) -> str:
        """The native JSON form of this spec."""
        layers = []
        for layer in self.layers:
            d = {"name": layer.name, "type": layer.kind}
            if layer.kind == "conv2d":
                d.update(filters=layer.units, kernel=list(layer.kernel), stride=list(layer.stride), activation=layer.activation)
            elif layer.kind == "maxpool2d":
                d.update(kernel=list(layer.kernel), stride=list(layer.stride))
            elif layer.kind == "lstm":
                d.update(units=layer.units, activation=layer.activation, peephole=layer.peephole)
            else:
                d.update(units=layer.units, activation=layer.activation, tensors=[layer.weight_name, layer.bias_name], use_bias=layer.use_bias)
            layers.append(d)
        return json.dumps(
            {
                "format": "layers/1",
                "source": self.source,
                "input": {"shape": list(self.input_shape)},
                "layers": layers,
                "defaults": self.defaults,
                "updater": self.updater,
                "seed": self.seed,
            },
            sort_keys=True,
        )


def parse_spec(spec_json: str, input_shape: list[int] | tuple[int, ...] | None = None) -> NetSpec:
    """Read a native or Keras spec; raise :class:`UnsupportedLayer` for anything unknown."""
    spec = json.loads(spec_json)
    if spec.get("class_name") == "Sequential":
        return _parse_keras(spec, input_shape)
    defaults = spec.get("defaults", {}) or {}
    default_act = defaults.get("activation", "relu")
    shape = tuple(input_shape) if input_shape is not None else tuple(spec["input"]["shape"])
    layers = []
    for d in spec["layers"]:
        kind = d.get("type")
        if kind not in NATIVE_TYPES:
            raise UnsupportedLayer(f"layer {d.get('name')!r} has unsupported type {kind!r}")
        act = d.get("activation", default_act if kind in ("conv2d", "dense", "lstm") else "softmax")
        if act not in ACTIVATIONS:
            raise UnsupportedLayer(f"layer {d.get('name')!r} has unsupported activation {act!r}")
        layers.append(
            Layer(
                name=d["name"],
                kind=kind,
                units=int(d.get("units", d.get("filters", 0)) or 0),
                kernel=tuple(d.get("kernel", (0, 0))),
                stride=tuple(d.get("stride", d.get("kernel", (1, 1)) if kind == "maxpool2d" else (1, 1))),
                activation=act,
                peephole=bool(d.get("peephole", True)),
                weight_name=d.get("tensors", ("W", "b"))[0],
                bias_name=d.get("tensors", ("W", "b"))[1],
                use_bias=bool(d.get("use_bias", True)),
            )
        )
    return NetSpec(
        input_shape=shape,
        layers=tuple(layers),
        source=spec.get("source", "native"),
        updater=spec.get("updater", {}) or {},
        defaults=defaults,
        seed=int(spec.get("seed", 123)),
    )


def _parse_keras(spec: dict, input_shape) -> NetSpec:
    layers = []
    shape = tuple(input_shape) if input_shape is not None else None
    for d in spec["config"]["layers"]:
        cls, cfg = d.get("class_name"), d.get("config", {})
        if cls not in KERAS_TYPES:
            raise UnsupportedLayer(f"Keras layer {cfg.get('name')!r} of class {cls!r} is not supported")
        act = cfg.get("activation", "linear")
        if act not in ("relu", "softmax", "linear"):
            raise UnsupportedLayer(f"Keras layer {cfg.get('name')!r} has unsupported activation {act!r}")
        if shape is None and cfg.get("batch_input_shape"):
            shape = tuple(int(x) for x in cfg["batch_input_shape"][1:])
        layers.append(
            Layer(
                name=cfg["name"],
                kind="dense",
                units=int(cfg["units"]),
                activation=act,
                weight_name="kernel",
                bias_name="bias",
                use_bias=bool(cfg.get("use_bias", True)),
            )
        )
    if shape is None:
        raise ValueError("Keras spec without an input shape")
    return NetSpec(input_shape=shape, layers=tuple(layers), source="keras")


def layer_shapes(spec: NetSpec) -> list[tuple[Layer, tuple[int, ...], tuple[int, ...]]]:
    """``(layer, input shape, output shape)`` for every layer; fails on impossible shapes."""
    out = []
    shape = tuple(spec.input_shape)
    for layer in spec.layers:
        if layer.kind in ("conv2d", "maxpool2d"):
            if len(shape) != 3:
                raise ValueError(f"{layer.name}: needs (C,H,W) input, got {shape}")
            c, h, w = shape
            kh, kw = layer.kernel
            sh, sw = layer.stride
            if kh > h or kw > w:
                raise ValueError(f"{layer.name}: kernel {layer.kernel} is larger than its input {shape}")
            oh, ow = (h - kh) // sh + 1, (w - kw) // sw + 1
            new = (layer.units if layer.kind == "conv2d" else c, oh, ow)
        elif layer.kind in ("dense", "output"):
            new = (layer.units,)
        elif layer.kind == "lstm":
            if len(shape) != 2:
                raise ValueError(f"{layer.name}: needs (T,D) input, got {shape}")
            new = (shape[0], layer.units)
        elif layer.kind == "sequence_output":
            new = (shape[0], layer.units)
        else:
            raise UnsupportedLayer(layer.kind)
        out.append((layer, shape, new))
        shape = new
    return out


def expected_tensors(spec: NetSpec) -> list[tuple[str, str, tuple[int, ...]]]:
    """``(layer, tensor name, shape)`` of every parameter tensor the spec needs, in order."""
    out = []
    for layer, ins, outs in layer_shapes(spec):
        if layer.kind == "conv2d":
            kh, kw = layer.kernel
            out.append((layer.name, layer.weight_name, (layer.units, ins[0], kh, kw)))
            out.append((layer.name, layer.bias_name, (layer.units,)))
        elif layer.kind in ("dense", "output"):
            out.append((layer.name, layer.weight_name, (math.prod(ins), layer.units)))
            if layer.use_bias:
                out.append((layer.name, layer.bias_name, (layer.units,)))
        elif layer.kind == "lstm":
            u, d = layer.units, ins[1]
            out.append((layer.name, "W", (d, 4 * u)))
            out.append((layer.name, "RW", (u, 4 * u)))
            if layer.peephole:
                out.append((layer.name, "P", (3, u)))
            out.append((layer.name, "b", (4 * u,)))
        elif layer.kind == "sequence_output":
            out.append((layer.name, "W", (ins[1], layer.units)))
            out.append((layer.name, "b", (layer.units,)))
    return out


# Presets at the shapes the classifier programs use.


def lenet(height: int = 28, width: int = 28, channels: int = 1, num_classes: int = 10) -> NetSpec:
    """LeNet: conv 5x5 (20), max-pool 2x2, conv 5x5 (50), max-pool 2x2, dense 500, softmax."""
    return NetSpec(
        input_shape=(channels, height, width),
        layers=(
            Layer("cnn1", "conv2d", units=20, kernel=(5, 5), stride=(1, 1), activation="relu"),
            Layer("sampling1", "maxpool2d", kernel=(2, 2), stride=(2, 2)),
            Layer("cnn2", "conv2d", units=50, kernel=(5, 5), stride=(1, 1), activation="relu"),
            Layer("sampling2", "maxpool2d", kernel=(2, 2), stride=(2, 2)),
            Layer("dense", "dense", units=500, activation="relu"),
            Layer("output", "output", units=num_classes, activation="softmax"),
        ),
        updater={"type": "nesterov", "rate": 0.1, "momentum": 0.9},
        defaults={"activation": "relu", "l2": 0.01, "gradient_normalization": "l2_per_layer", "weight_init": "xavier"},
    )


def lstm_classifier(steps: int = 1, width: int = 60, hidden: int = 500, num_classes: int = 6, activation: str = "relu") -> NetSpec:
    """A peephole LSTM followed by a per-step softmax; the last step gives the class."""
    return NetSpec(
        input_shape=(steps, width),
        layers=(
            Layer("RNN1_LSTM", "lstm", units=hidden, activation=activation, peephole=True),
            Layer("output", "sequence_output", units=num_classes, activation="softmax"),
        ),
        updater={"type": "nesterov", "rate": 0.1, "momentum": 0.9},
        defaults={"activation": "relu", "l2": 0.01, "gradient_normalization": "l2_per_layer", "weight_init": "xavier"},
    )


def mlp(sizes: tuple[int, ...] = (4, 10, 10, 3), names: tuple[str, ...] = ("fc1", "fc2", "output")) -> NetSpec:
    """Dense ReLU layers and a softmax output, trained with Adam by default."""
    layers = []
    for i, units in enumerate(sizes[1:]):
        last = i == len(sizes) - 2
        layers.append(Layer(names[i], "output" if last else "dense", units=units, activation="softmax" if last else "relu"))
    return NetSpec(
        input_shape=(sizes[0],),
        layers=tuple(layers),
        updater={"type": "adam", "rate": 0.001, "beta1": 0.9, "beta2": 0.999, "epsilon": 1e-8},
        defaults={"activation": "relu", "l2": 0.0, "gradient_normalization": "none", "weight_init": "xavier"},
    )
