"""Evaluating every saved checkpoint of a training run, to pick the best epoch.

Checkpoints that can't be scored don't fail the job.  A checkpoint is whole if each tensor of the network
has the right shape, all its chunks and finite values.  Spark checks this next to the data, and only whole
checkpoints are gathered, stacked and scored together.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.functions.spec import NetSpec, expected_tensors, mlp
from loomnet.operators.model_sets import measure_models
from loomnet.plans.training import valid_examples
from loomnet.session import work_dir
from loomnet.sources import records as R
from loomnet.sources.models import CHUNK
from loomnet.sources.tables import read_table

SERIES_SCHEMA = "checkpoint_id long, epoch int, n long, correct long, accuracy double, log_loss double, best boolean"


def whole_checkpoints(checkpoints: DataFrame, spec: NetSpec) -> DataFrame:
    """``checkpoint_id`` of every checkpoint whose ``param`` tensors are those of the network, whole and finite."""
    spark = checkpoints.sparkSession
    wanted = [(layer, name, list(shape), math.prod(shape)) for layer, name, shape in expected_tensors(spec)]
    expected = spark.createDataFrame(wanted, "layer string, name string, wanted_shape array<int>, size int")
    chunk_size = F.least(F.lit(CHUNK), F.col("size") - F.col("chunk") * CHUNK)
    finite = F.forall("values", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    right = (F.col("shape") == F.col("wanted_shape")) & (F.size("values") == chunk_size) & finite
    chunks = (
        checkpoints.where("slot = 'param'")
        .join(F.broadcast(expected), ["layer", "name"])
        .groupBy("checkpoint_id", "layer", "name", "chunk")
        .agg(F.min(F.coalesce(right, F.lit(False))).alias("right"))
    )
    needed = sum(-(-size // CHUNK) for *_, size in wanted)
    per_checkpoint = chunks.groupBy("checkpoint_id").agg(F.count_if("right").alias("whole"), F.count("*").alias("chunks"))
    return per_checkpoint.where((F.col("whole") == needed) & (F.col("chunks") == needed)).select("checkpoint_id")


def read_checkpoints(checkpoints: DataFrame, spec: NetSpec, ids: list[int]) -> list[dict[tuple[str, str], np.ndarray]]:
    """The parameters of the checkpoints ``ids``, which must be whole."""
    models = {i: {(layer, name): np.zeros(math.prod(shape)) for layer, name, shape in expected_tensors(spec)} for i in ids}
    tensors = checkpoints.where(F.col("checkpoint_id").isin(ids) & (F.col("slot") == "param"))
    for checkpoint, layer, name, chunk, values in tensors.select("checkpoint_id", "layer", "name", "chunk", "values").toLocalIterator():
        if (layer, name) in models[checkpoint]:
            models[checkpoint][(layer, name)][chunk * CHUNK :][: len(values)] = values
    shapes = {(layer, name): shape for layer, name, shape in expected_tensors(spec)}
    return [{key: flat.reshape(shapes[key]) for key, flat in models[i].items()} for i in ids]


def measure_checkpoints(examples: DataFrame, checkpoints: DataFrame, spec: NetSpec) -> DataFrame:
    """One row for every checkpoint: epoch, test accuracy and log loss, and whether it is the best.

    ``correct``, ``accuracy`` and ``log_loss`` are null where a checkpoint can't be scored.  The best one has
    the most right answers, ties to the earliest epoch, then to the smallest id.
    """
    spark = examples.sparkSession
    epochs = dict(checkpoints.groupBy("checkpoint_id").agg(F.min("epoch")).collect())
    whole = sorted(r.checkpoint_id for r in whole_checkpoints(checkpoints, spec).collect())
    found = dict(zip(whole, measure_models(examples, spec, read_checkpoints(checkpoints, spec, whole))))
    best = min(whole, key=lambda i: (-found[i].correct, epochs[i], i), default=None)
    n = next(iter(found.values())).n if found else examples.count()
    rows = [(i, epoch, *(found[i] if i in found else (n, None, None, None)), i == best) for i, epoch in epochs.items()]
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def evaluate_checkpoint_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy and loss of every saved checkpoint of the measurement network on the test files.

    The valid test lines and the rejected ones are written below ``out_dir``.
    """
    examples = valid_examples(spark, data_dir, R.MEASURES, "test", out_dir or work_dir(spark, "checkpoint-series"))
    return measure_checkpoints(examples, read_table(spark, data_dir, "checkpoints"), mlp())
