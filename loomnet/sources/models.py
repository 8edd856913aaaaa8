"""Saved models as tables.

A model is a row of ``models`` (``model_id, name, family, source, spec, input_shape,
num_classes, status``) and its tensors in ``model_params``: one row per chunk of one tensor
and slot, ``layer, name, slot, shape, chunk, values``, the tensor flattened row-major with at
most 65,536 values per chunk.  Slots are ``param`` (weights) and the optimizer state
(``velocity`` for Nesterov, ``m``/``v`` for Adam).

Loading reads only the rows of one model (the filter reaches the Parquet scan), checks the
size the spec implies before anything is collected, verifies every tensor is whole, and
returns NumPy arrays ready to broadcast.  The collected volume is bounded by the model's
parameter count, never by the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.functions.spec import NetSpec, expected_tensors, parse_spec
from loomnet.sources.tables import read_table

CHUNK = 65_536
# Largest model (in stored values, all slots) that is gathered to be broadcast: 512 MB of doubles.
MAX_MODEL_VALUES = 64 * 1024 * 1024
PARAM_KEY = ("model_id", "layer", "name", "slot", "chunk")
TENSOR_COLUMNS = ("layer", "name", "slot", "shape", "chunk", "values")


class IncompleteModel(ValueError):
    """A saved model lacks a tensor or chunk, or a stored shape disagrees with its spec."""


@dataclass
class Model:
    """A network spec with its tensors: ``tensors[(layer, name, slot)] -> ndarray``."""

    spec: NetSpec
    tensors: dict[tuple[str, str, str], np.ndarray] = field(default_factory=dict)
    name: str = ""
    model_id: int | None = None
    num_classes: int = 0
    step: int = 0  # optimizer step counter (Adam's t)

    def params(self) -> dict[tuple[str, str], np.ndarray]:
        return {(lay, nm): v for (lay, nm, slot), v in self.tensors.items() if slot == "param"}

    def slot(self, slot: str) -> dict[tuple[str, str], np.ndarray]:
        return {(lay, nm): v for (lay, nm, s), v in self.tensors.items() if s == slot}


def model_row(spark: SparkSession, data_dir: str, model_id: int):
    rows = read_table(spark, data_dir, "models").filter(F.col("model_id") == model_id).limit(2).collect()
    if not rows:
        raise KeyError(f"no model {model_id}")
    return rows[0]


def param_rows(spark: SparkSession, data_dir: str, model_ids) -> DataFrame:
    """Parameter chunks of the given models, one row per key (stored copies collapsed)."""
    ids = [int(m) for m in (model_ids if isinstance(model_ids, (list, tuple)) else [model_ids])]
    return read_table(spark, data_dir, "model_params").filter(F.col("model_id").isin(ids)).dropDuplicates(list(PARAM_KEY))


def load_model(
    spark: SparkSession,
    data_dir: str,
    model_id: int,
    slots: tuple[str, ...] = ("param",),
    require_complete: bool = True,
) -> Model:
    """Load one saved model; fails before any scoring if it is unsupported or incomplete."""
    row = model_row(spark, data_dir, model_id)
    spec = parse_spec(row["spec"], row["input_shape"])
    expected = expected_tensors(spec)
    size = sum(math.prod(s) for _, _, s in expected) * len(slots)
    if size > MAX_MODEL_VALUES:
        raise ValueError(f"model {model_id} has {size} values, more than the broadcast limit {MAX_MODEL_VALUES}")
    rows = (
        param_rows(spark, data_dir, model_id)
        .filter(F.col("slot").isin(list(slots)))
        .select(*TENSOR_COLUMNS)
        .collect()
    )
    chunks: dict[tuple[str, str, str], dict[int, list]] = {}
    shapes: dict[tuple[str, str, str], tuple[int, ...]] = {}
    for r in rows:
        key = (r["layer"], r["name"], r["slot"])
        chunks.setdefault(key, {})[int(r["chunk"])] = r["values"]
        shapes[key] = tuple(int(x) for x in r["shape"])
    model = Model(spec=spec, name=row["name"], model_id=int(row["model_id"]), num_classes=int(row["num_classes"]))
    for layer, name, shape in expected:
        for slot in slots:
            key = (layer, name, slot)
            if key not in chunks:
                if slot == "param" and require_complete:
                    raise IncompleteModel(f"model {model_id}: tensor {layer}.{name} ({slot}) is missing")
                continue
            if shapes[key] != tuple(shape):
                raise IncompleteModel(f"model {model_id}: {layer}.{name} ({slot}) has shape {shapes[key]}, expected {shape}")
            parts = chunks[key]
            if sorted(parts) != list(range(len(parts))):
                raise IncompleteModel(f"model {model_id}: {layer}.{name} ({slot}) lacks chunks")
            flat = np.concatenate([np.asarray(parts[i], dtype=np.float64) for i in range(len(parts))])
            if flat.size != math.prod(shape):
                raise IncompleteModel(f"model {model_id}: {layer}.{name} ({slot}) has {flat.size} values, expected {math.prod(shape)}")
            model.tensors[key] = flat.reshape(shape)
    return model
