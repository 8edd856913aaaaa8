"""Scoring tables with a model: probabilities, labels and layer activations.

The model is broadcast once per job; each task turns an Arrow batch of ``features`` into a
``(rows, F)`` NumPy matrix without copying row by row, runs the layers a slice of rows at a
time (bounded task memory), and hands an Arrow array back.  Scoring is a scalar Arrow UDF,
so the plan keeps column pruning and filter pushdown below it and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loomnet.functions import kernels as K
from loomnet.session import ship_package
from loomnet.sources.models import Model

ROWS_PER_SLICE = 256


def to_matrix(arr: pa.Array, width: int) -> np.ndarray:
    """A list array of equal-length rows as a ``(rows, width)`` float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    if flat.size != len(arr) * width:
        raise ValueError(f"every row must hold {width} values")
    return flat.astype(np.float64, copy=False).reshape(len(arr), width)


def from_matrix(mat: np.ndarray) -> pa.Array:
    """A ``(rows, k)`` matrix as an Arrow list array (one list per row)."""
    n, k = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32) if n else np.zeros(1, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(mat, dtype=np.float64).ravel()))


def _width(model: Model) -> int:
    return int(np.prod(model.spec.input_shape))


def _check_finite(mat: np.ndarray, what: str) -> None:
    if not np.isfinite(mat).all():
        raise FloatingPointError(f"{what} are not finite; the model has diverged")


def broadcast_model(spark, model: Model):
    """Broadcast the spec and the weights (the size is bounded by the model, checked on load)."""
    ship_package(spark)
    return spark.sparkContext.broadcast((model.spec, model.params()))


def _sliced(fn, x: np.ndarray) -> np.ndarray:
    outs = [fn(x[s : s + ROWS_PER_SLICE]) for s in range(0, x.shape[0], ROWS_PER_SLICE)]
    return np.concatenate(outs, axis=0) if outs else None


def score_struct(bc, width: int, num_classes: int):
    """UDF returning ``struct<probs array<double>, predicted int, confidence double>``.

    ``predicted`` is the arg-max of the logits (ties to the lowest index) and ``confidence``
    its softmax probability.
    """

    @arrow_udf("struct<probs: array<double>, predicted: int, confidence: double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spec, params = bc.value
        for arr in batches:
            x = to_matrix(arr, width)
            if x.shape[0] == 0:
                logits = np.zeros((0, num_classes))
            else:
                logits = _sliced(lambda s: K.forward(spec, params, s)[0], x)
            _check_finite(logits, "logits")
            probs = K.softmax(logits)
            pred = logits.argmax(axis=1).astype(np.int32)
            conf = probs[np.arange(len(pred)), pred] if len(pred) else np.zeros(0)
            yield pa.StructArray.from_arrays(
                [from_matrix(probs), pa.array(pred, pa.int32()), pa.array(conf, pa.float64())],
                names=["probs", "predicted", "confidence"],
            )

    return score


def activation_udf(bc, width: int, layer: str, out_width: int):
    """UDF returning the flattened output of ``layer`` for each row.

    Wide outputs leave a slice of rows at a time.  An LSTM gives its last hidden state, a softmax
    layer its probabilities.
    """

    @arrow_udf("array<double>")
    def act(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spec, params = bc.value
        kind = next(one for one in spec.layers if one.name == layer)
        for arr in batches:
            x = to_matrix(arr, width)
            if x.shape[0] == 0:
                yield from_matrix(np.zeros((0, out_width)))
            for start in range(0, x.shape[0], ROWS_PER_SLICE):
                out = K.forward(spec, params, x[start : start + ROWS_PER_SLICE], stop_at=layer)[0]
                if kind.kind == "lstm":
                    out = out[0]
                elif kind.kind in ("output", "sequence_output") or kind.activation == "softmax":
                    out = K.softmax(out)
                yield from_matrix(out)

    return act


def lstm_state_udf(bc, width: int, layer: str):
    """UDF returning ``struct<hidden, cell>`` of an LSTM layer after the last step."""

    @arrow_udf("struct<hidden: array<double>, cell: array<double>>")
    def state(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spec, params = bc.value
        units = params[(layer, "RW")].shape[0]
        for arr in batches:
            x = to_matrix(arr, width)
            if x.shape[0] == 0:
                h = c = np.zeros((0, units))
            else:
                hs, cs = [], []
                for s in range(0, x.shape[0], ROWS_PER_SLICE):
                    (h_last, c_last), _ = K.forward(spec, params, x[s : s + ROWS_PER_SLICE], stop_at=layer)
                    hs.append(h_last)
                    cs.append(c_last)
                h, c = np.concatenate(hs), np.concatenate(cs)
            yield pa.StructArray.from_arrays([from_matrix(h), from_matrix(c)], names=["hidden", "cell"])

    return state


def with_scores(df: DataFrame, model: Model, features: str = "features", out: str = "score") -> DataFrame:
    """Append ``out`` = ``struct<probs, predicted, confidence>`` computed by the model."""
    bc = broadcast_model(df.sparkSession, model)
    udf = score_struct(bc, _width(model), model.spec.layers[-1].units)
    return df.withColumn(out, udf(F.col(features)))


def predict_proba(df: DataFrame, model: Model, features: str = "features") -> DataFrame:
    """Append ``probs``: softmax class probabilities."""
    return with_scores(df, model, features, "_score").withColumn("probs", F.col("_score.probs")).drop("_score")


def predict(df: DataFrame, model: Model, features: str = "features") -> DataFrame:
    """Append ``probs``, ``predicted`` (arg-max, ties lowest) and ``confidence``."""
    return (
        with_scores(df, model, features, "_score")
        .withColumn("probs", F.col("_score.probs"))
        .withColumn("predicted", F.col("_score.predicted"))
        .withColumn("confidence", F.col("_score.confidence"))
        .drop("_score")
    )


def activations(df: DataFrame, model: Model, layer: str, features: str = "features", out: str = "activations") -> DataFrame:
    """Append the flattened output of a named layer."""
    from loomnet.functions.spec import layer_shapes

    shapes = {lay.name: outs for lay, _, outs in layer_shapes(model.spec)}
    if layer not in shapes:
        raise KeyError(f"no layer named {layer!r}")
    out_width = int(np.prod(shapes[layer])) if model.spec.layers[[l.name for l in model.spec.layers].index(layer)].kind != "lstm" else shapes[layer][-1]
    bc = broadcast_model(df.sparkSession, model)
    return df.withColumn(out, activation_udf(bc, _width(model), layer, out_width)(F.col(features)))


def lstm_states(df: DataFrame, model: Model, layer: str, features: str = "features") -> DataFrame:
    """Append ``hidden`` and ``cell`` of an LSTM layer after the last step."""
    bc = broadcast_model(df.sparkSession, model)
    udf = lstm_state_udf(bc, _width(model), layer)
    return (
        df.withColumn("_state", udf(F.col(features)))
        .withColumn("hidden", F.col("_state.hidden"))
        .withColumn("cell", F.col("_state.cell"))
        .drop("_state")
    )


def step_probabilities(df: DataFrame, model: Model, features: str = "features", out: str = "step_probs", unroll: bool = False) -> DataFrame:
    """Append ``out``: the class probabilities of a sequence network after each time step.

    With ``unroll`` a network that takes a series in one step sees its values one at a time instead, each in
    its own place among zeros.
    """
    bc, width = broadcast_model(df.sparkSession, model), _width(model)
    if unroll and model.spec.input_shape[0] != 1:
        raise ValueError("only a network of one step can be unrolled")
    probabilities = K.unrolled_probabilities if unroll else K.step_probabilities

    @arrow_udf("array<array<double>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spec, params = bc.value
        for arr in batches:
            x = to_matrix(arr, width)
            for start in range(0, max(1, x.shape[0]), ROWS_PER_SLICE):
                probs = probabilities(spec, params, x[start : start + ROWS_PER_SLICE])
                rows, steps, classes = probs.shape
                offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * steps)
                yield pa.ListArray.from_arrays(offsets, from_matrix(probs.reshape(rows * steps, classes)))

    return df.withColumn(out, score(F.col(features)))
