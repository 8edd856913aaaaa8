"""Keyed tables kept up to date by merges: examples and predictions keyed by file line, and
the training history keyed by step record.

Every merge is idempotent and order-independent (see :mod:`loomnet.sources.keyed`):

* examples / predictions: per ``(file_name, line_no)`` the latest landing wins (largest
  ``landed_at``, ties: largest ``line_id``).  An invalid latest landing is kept as a
  tombstone, so it hides the key, and an older copy merged later cannot bring it back.
* history: per ``(run_id, epoch, batch_id, layer)`` the copy with the earliest
  ``recorded_at`` wins; the table is partitioned by ``run_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomnet.operators import scoring as S
from loomnet.plans.evaluation import DIGIT_MODEL, checked_model
from loomnet.plans.training_history import HISTORY_COLUMNS, HISTORY_KEY
from loomnet.session import work_dir
from loomnet.sources import keyed
from loomnet.sources import records as R
from loomnet.sources.models import Model
from loomnet.sources.tables import read_table

LINE_KEY = ("file_name", "line_no")
LINES_PER_TASK = 50_000  # a task sorts its lines together with their values, about 15 kB for an image


def delivery_day(file_name: Column) -> Column:
    """The third segment of a file's name, its date (or ``bulk``): the partition that holds its lines.

    So a delivery of one day's files rewrites that day only.
    """
    return F.coalesce(F.try_element_at(F.split(file_name, "/"), F.lit(3)), F.lit("other"))


def latest_first() -> tuple:
    return (F.col("landed_at").desc(), F.col("line_id").desc())


def latest_landings(lines: DataFrame) -> DataFrame:
    """The latest landing of every file line in a delivery, dealt out to more tasks the larger it is."""
    w = Window.partitionBy(*LINE_KEY).orderBy(*latest_first())
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // LINES_PER_TASK))
    return lines.repartition(tasks, *LINE_KEY).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_examples(spark: SparkSession, path: str, lines: DataFrame, fmt: R.RecordFormat = R.DIGITS) -> DataFrame:
    """Merge a delivery of lines into the examples table at ``path``; return the live rows."""
    checked = R.validate_lines(latest_landings(lines.select("line_id", "file_name", "line_no", "line", "landed_at")), fmt)
    updates = checked.select(
        "file_name",
        "line_no",
        "line_id",
        "landed_at",
        "features",
        "label",
        F.col("reason").isNull().alias("valid"),
        delivery_day(F.col("file_name")).alias("day"),
    )
    table = keyed.merge_winners(spark, path, updates, LINE_KEY, latest_first(), "day")
    return table.filter("valid").select("file_name", "line_no", "line_id", "landed_at", "features", "label")


def merge_predictions(spark: SparkSession, path: str, lines: DataFrame, model: Model, fmt: R.RecordFormat = R.DIGITS) -> DataFrame:
    """Merge a delivery of lines into the predictions table at ``path``; return the live rows.

    Only the latest landing of each line in the delivery is validated and scored.  A rejected line takes the
    place of its earlier prediction, so it passes the model too, as zeros, and has no prediction.
    """
    checked = R.validate_lines(latest_landings(lines.select("line_id", "file_name", "line_no", "line", "landed_at")), fmt)
    valid = F.col("reason").isNull().alias("valid")
    features = F.coalesce("features", F.array_repeat(F.lit(0.0), fmt.num_features)).alias("features")
    scored = S.predict(checked.select("file_name", "line_no", "line_id", "landed_at", valid, features), model)
    predicted = F.when(F.col("valid"), F.col("predicted")).alias("predicted")
    updates = scored.select("file_name", "line_no", "line_id", "landed_at", predicted, "valid", delivery_day(F.col("file_name")).alias("day"))
    table = keyed.merge_winners(spark, path, updates, LINE_KEY, latest_first(), "day")
    return table.filter("valid").select("file_name", "line_no", "line_id", "landed_at", "predicted")


def earliest_copy() -> tuple:
    return (
    F.col("recorded_at").asc(),
    F.col("round").asc(),
    F.col("worker").asc(),
    F.col("n").asc(),
    F.col("loss").asc(),
    F.col("param_norm").asc(),
    F.col("grad_norm").asc_nulls_last(),
    F.col("update_norm").asc_nulls_last(),
    )


def append_history(spark: SparkSession, path: str, delivery: DataFrame) -> DataFrame:
    """Append a delivery of step records to the history table at ``path`` (partitioned by run)."""
    updates = delivery.select(*HISTORY_COLUMNS)
    return keyed.merge_winners(spark, path, updates, HISTORY_KEY, earliest_copy(), "run_id").select(*HISTORY_COLUMNS)


def upsert_digit_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every digit line into a keyed examples table, latest landing winning."""
    path = os.path.join(out_dir or work_dir(spark, "digit-examples"), "examples")
    return merge_examples(spark, path, R.read_lines(spark, data_dir, R.DIGITS))


def merge_digit_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every digit line, scored by the saved LeNet, into a keyed predictions table."""
    model = checked_model(spark, data_dir, DIGIT_MODEL, R.DIGITS)
    path = os.path.join(out_dir or work_dir(spark, "digit-predictions"), "predictions")
    return merge_predictions(spark, path, R.read_lines(spark, data_dir, R.DIGITS), model)


def append_history_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the delivered training statistics to a history table partitioned by run."""
    path = os.path.join(out_dir or work_dir(spark, "history-table"), "history")
    return append_history(spark, path, read_table(spark, data_dir, "train_steps"))
