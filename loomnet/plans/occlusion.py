"""Which parts of the image the digit classifier relies on: blank one patch at a time and score again.

An example is scored once unchanged and once for every patch that isn't blank already, inside the task that
holds it, and each task returns one small row per class and patch.  So no copy of an example is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.functions import kernels as K
from loomnet.operators.scoring import ROWS_PER_SLICE, broadcast_model, to_matrix
from loomnet.plans.evaluation import DIGIT_MODEL, checked_model
from loomnet.plans.training import valid_examples
from loomnet.session import work_dir
from loomnet.sources import records as R
from loomnet.sources.models import Model

PATCH = 4
MAP_SCHEMA = "label int, patch int, n long, correct long, drop double"


def patch_pixels(height: int, width: int, size: int) -> np.ndarray:
    """Places of each patch's pixels in a flat image, patches row by row."""
    places = np.arange(height * width).reshape(height // size, size, width // size, size)
    return places.transpose(0, 2, 1, 3).reshape(-1, size * size)


def occlusion_sums(examples: DataFrame, model: Model, num_classes: int, size: int = PATCH) -> DataFrame:
    """Per class and patch: examples, right answers with the patch blanked, and the summed drop of the class's probability."""
    shape = model.spec.input_shape
    if len(shape) != 3 or shape[0] != 1 or shape[1] % size or shape[2] % size:
        raise ValueError(f"patches of {size} pixels need an image of one channel that they divide, not {shape}")
    pixels = patch_pixels(*shape[1:], size)
    shared = broadcast_model(examples.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, params = shared.value
        n = np.zeros(num_classes, np.int64)
        correct, drop = np.zeros((num_classes, len(pixels)), np.int64), np.zeros((num_classes, len(pixels)))

        def outcome(x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            logits = K.forward(spec, params, x)[0]
            return logits.argmax(axis=1) == labels, K.softmax(logits)[np.arange(len(labels)), labels]

        for batch in batches:
            images, classes = to_matrix(batch.column("features"), pixels.size), batch.column("label").to_numpy()
            for first in range(0, len(classes), ROWS_PER_SLICE):
                x, labels = images[first : first + ROWS_PER_SLICE], classes[first : first + ROWS_PER_SLICE]
                right, sure = outcome(x, labels)
                n += np.bincount(labels, minlength=num_classes)
                for patch, places in enumerate(pixels):
                    shown = np.flatnonzero(x[:, places].any(axis=1))
                    now = right.copy()
                    if len(shown):
                        blanked = x[shown]
                        blanked[:, places] = 0
                        now[shown], left = outcome(blanked, labels[shown])
                        np.add.at(drop[:, patch], labels[shown], sure[shown] - left)
                    correct[:, patch] += np.bincount(labels[now], minlength=num_classes)
        label, patch = np.divmod(np.arange(correct.size), len(pixels))
        columns = [label.astype(np.int32), patch.astype(np.int32), n[label], correct.ravel(), drop.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["label", "patch", "n", "correct", "drop"])

    parts = examples.select("features", "label").mapInArrow(score, MAP_SCHEMA)
    return parts.groupBy("label", "patch").agg(*(F.sum(c).alias(c) for c in ("n", "correct", "drop")))


def digit_occlusion_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every digit and 4x4 patch: right answers and mean loss of confidence on the test files without the patch.

    An incomplete model fails before any row is scored; rejected lines are written below ``out_dir``.
    """
    model, classes = checked_model(spark, data_dir, DIGIT_MODEL, R.DIGITS), R.DIGITS.num_classes
    tested = valid_examples(spark, data_dir, R.DIGITS, "test", out_dir or work_dir(spark, "occlusion"))
    across = model.spec.input_shape[2] // PATCH
    grid = spark.range(classes * across * (model.spec.input_shape[1] // PATCH)).select(
        F.expr(f"int(id div {across * across})").alias("label"), F.expr(f"int(id % {across * across})").alias("patch")
    )
    n, correct = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n", "correct"))
    return grid.join(occlusion_sums(tested, model, classes), ["label", "patch"], "left").select(
        "label",
        F.expr(f"int(patch div {across})").alias("patch_row"),
        F.expr(f"int(patch % {across})").alias("patch_col"),
        n.alias("n"),
        correct.alias("correct"),
        F.try_divide("drop", n.cast("double")).alias("mean_drop"),
    )
