"""Scoring and evaluating saved models on the record tables.

A model is loaded once on the driver (its size is checked against the broadcast limit and it
must be complete and supported, so a bad model fails before any row is scored), broadcast,
and applied to the valid examples by an Arrow UDF: each task scores its own partition, so
scoring is a narrow, shuffle-free stage after the one shuffle that collapses re-landed lines.
Everything downstream (confusion matrices, per-file accuracy, log loss) is a partial
aggregate keyed by a handful of values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.operators import metrics as M
from loomnet.operators import scoring as S
from loomnet.plans.ingest import parse_examples_job, split_examples
from loomnet.plans.prepare import first_batch_examples
from loomnet.plans.training import valid_examples
from loomnet.session import work_dir
from loomnet.sources import records as R
from loomnet.sources import reports
from loomnet.sources.models import Model, load_model

# Saved models the named jobs use, by model_id.
DIGIT_MODEL = 7303  # LeNet after 10 epochs
DIGIT_EPOCH5_MODEL = 7302  # LeNet after 5 epochs
SIGNAL_MODEL = 7304  # peephole LSTM after 100 epochs
MEASURE_KERAS_MODEL = 7301  # Keras Sequential 4-10-10-3
SUSPECT_THRESHOLD = 0.99
L2 = 0.01


def checked_model(spark: SparkSession, data_dir: str, model_id: int, fmt: R.RecordFormat) -> Model:
    """Load a model and check it fits the record format (features in, classes out)."""
    model = load_model(spark, data_dir, model_id)
    width = int(np.prod(model.spec.input_shape))
    if width != fmt.num_features:
        raise ValueError(f"model {model_id} takes {width} values, {fmt.table} rows hold {fmt.num_features}")
    if model.spec.layers[-1].units != fmt.num_classes:
        raise ValueError(f"model {model_id} has {model.spec.layers[-1].units} outputs, {fmt.dataset} has {fmt.num_classes} classes")
    return model


def examples(spark: SparkSession, data_dir: str, fmt: R.RecordFormat, split: str | None) -> DataFrame:
    if split is None:
        return parse_examples_job(spark, data_dir, fmt)
    return split_examples(spark, data_dir, fmt, split)


def scored(spark: SparkSession, data_dir: str, model_id: int, fmt: R.RecordFormat, split: str | None = "test") -> DataFrame:
    """Valid examples with ``probs``, ``predicted`` and ``confidence`` under one saved model."""
    model = checked_model(spark, data_dir, model_id, fmt)
    return S.predict(examples(spark, data_dir, fmt, split), model)


def confusion(scored_df: DataFrame, num_classes: int) -> DataFrame:
    return M.confusion_matrix(scored_df.select(F.col("label").alias("actual"), "predicted"), num_classes)


# ----------------------------------------------------------------------------- predictions


def predict_proba_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every valid digit example under the saved LeNet."""
    return scored(spark, data_dir, DIGIT_MODEL, R.DIGITS, None).select("line_id", "probs")


def predict_label_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable class of every valid digit example, with its probability."""
    return scored(spark, data_dir, DIGIT_MODEL, R.DIGITS, None).select(
        "line_id", "file_name", "line_no", "predicted", "confidence"
    )


def predict_label_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and most probable class of every valid series under the saved LSTM."""
    return scored(spark, data_dir, SIGNAL_MODEL, R.SIGNALS, None).select("line_id", "probs", "predicted")


def score_measures_keras(spark: SparkSession, data_dir: str, model_id: int = MEASURE_KERAS_MODEL) -> DataFrame:
    """Probabilities and predicted class of every valid measurement under an imported Keras model."""
    return scored(spark, data_dir, model_id, R.MEASURES, None).select("line_id", "probs", "predicted")


# ----------------------------------------------------------------------------- evaluations


@dataclass(frozen=True)
class EvaluationTask:
    """What one evaluation scores: a saved model against the test files of a dataset."""

    model_id: int
    fmt: R.RecordFormat


DIGIT_EVAL = EvaluationTask(DIGIT_MODEL, R.DIGITS)
SIGNAL_EVAL = EvaluationTask(SIGNAL_MODEL, R.SIGNALS)
MEASURE_EVAL = EvaluationTask(MEASURE_KERAS_MODEL, R.MEASURES)
EVALUATIONS = (MEASURE_EVAL, DIGIT_EVAL, SIGNAL_EVAL)


def evaluate(
    spark: SparkSession,
    data_dir: str,
    task: EvaluationTask,
    out_dir: str | None = None,
) -> DataFrame:
    """Evaluate a saved model on its dataset's test files, as a job with written outputs.

    Steps: validate the test lines once (persisted, shared by both outputs), write the
    rejected lines to ``<out>/quarantine``, load the model (failing before any row is scored
    if it is incomplete or unsupported), score the valid examples, write the confusion
    matrix to ``<out>/confusion`` and the text report to ``<out>/report``.  Returns the
    written confusion matrix ``actual, predicted, n`` (zeros included).
    """
    fmt = task.fmt
    out = out_dir or work_dir(spark, f"evaluate-{fmt.dataset}-{task.model_id}")
    model = checked_model(spark, data_dir, task.model_id, fmt)
    lines = R.under(R.read_lines(spark, data_dir, fmt), f"{fmt.dataset}/test/")
    checked = R.checked_lines(lines, fmt).persist()
    try:
        R.write_quarantine(R.quarantine_from(checked), f"{out}/quarantine")
        conf = confusion(S.predict(R.examples_from(checked), model), fmt.num_classes)
        conf.write.mode("overwrite").parquet(f"{out}/confusion")
    finally:
        checked.unpersist()
    written = spark.read.parquet(f"{out}/confusion")
    per_class = M.class_metrics(written)
    lines_out = reports.report_lines(
        f"model {task.model_id} ({model.name}) on {fmt.dataset} test files", written, per_class, M.summary_metrics(per_class)
    )
    reports.write_lines(spark, lines_out, f"{out}/report")
    return written


def evaluate_digit_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the saved LeNet on the digit test files."""
    return evaluate(spark, data_dir, DIGIT_EVAL)


def evaluate_signal_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the saved LSTM on the series test files."""
    return evaluate(spark, data_dir, SIGNAL_EVAL)


def evaluate_measure_keras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the imported Keras model on the measurement test files."""
    return evaluate(spark, data_dir, MEASURE_EVAL)


def evaluate_keras_first_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the Keras model on the first 150 measurement test examples only."""
    model = checked_model(spark, data_dir, MEASURE_KERAS_MODEL, R.MEASURES)
    batch = first_batch_examples(spark, data_dir)
    return confusion(S.predict(batch, model), R.MEASURES.num_classes)


def model_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model_id, actual, predicted, n`` of every evaluated model on its own test files."""
    parts = []
    for task in EVALUATIONS:
        conf = confusion(scored(spark, data_dir, task.model_id, task.fmt, "test"), task.fmt.num_classes)
        parts.append(conf.select(F.lit(task.model_id).cast("long").alias("model_id"), "actual", "predicted", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_metrics_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model and class: support, tp, fp, fn, tn, precision, recall and F1."""
    return M.class_metrics(model_confusions(spark, data_dir), ["model_id"])


def summary_metrics_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per saved model: test examples, accuracy and macro precision, recall and F1.

    Also writes each model's text report into ``out_dir``, a new folder.
    """
    out = out_dir or work_dir(spark, "model-reports")
    model_confusions(spark, data_dir).write.parquet(f"{out}/confusions")
    counts = spark.read.parquet(f"{out}/confusions")
    per_class = M.class_metrics(counts, ["model_id"])
    summary = M.summary_metrics(per_class, ["model_id"])
    for task in EVALUATIONS:
        own = [table.filter(F.col("model_id") == task.model_id) for table in (counts, per_class, summary)]
        reports.write_lines(spark, reports.report_lines(f"model {task.model_id}", *own), f"{out}/report-{task.model_id}")
    return summary


def evaluation_report_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the LeNet evaluation report as text into ``out_dir`` and return its lines."""
    out = out_dir or work_dir(spark, "evaluation-report")
    evaluate(spark, data_dir, DIGIT_EVAL, out)
    return spark.read.text(f"{out}/report").select(F.col("value").alias("line"))


def l2_term(model: Model, coefficient: float = L2) -> float:
    """``coefficient / 2`` times the sum of squares of every weight tensor named ``W``."""
    return 0.5 * coefficient * float(sum(np.sum(v * v) for (_, name), v in model.params().items() if name == "W"))


def log_loss_digit_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean test log loss of the saved LeNet, alone and with its L2 penalty."""
    model = checked_model(spark, data_dir, DIGIT_MODEL, R.DIGITS)
    penalty = l2_term(model)
    ex = split_examples(spark, data_dir, R.DIGITS, "test")
    ll = M.log_loss(S.predict_proba(ex, model))
    return ll.select(
        F.col("n").cast("long"),
        "log_loss",
        F.lit(penalty).alias("l2_term"),
        (F.col("log_loss") + F.lit(penalty)).alias("total"),
    )


def compare_checkpoints(spark: SparkSession, data_dir: str, model_ids: tuple[int, ...] = (DIGIT_EPOCH5_MODEL, DIGIT_MODEL)) -> DataFrame:
    """Test accuracy, log loss and macro F1 of several checkpoints of the LeNet side by side.

    The test examples are parsed once and every model scores them in the same stage.  One
    aggregate per ``(model, actual, predicted)`` cell carries the counts and the summed
    log loss; both the summary and the confusion matrix are read from that small table,
    whose shuffle Spark reuses for both.
    """
    ex = split_examples(spark, data_dir, R.DIGITS, "test").select("line_id", "features", "label")
    staged = ex
    for mid in model_ids:
        model = checked_model(spark, data_dir, mid, R.DIGITS)
        staged = S.with_scores(staged, model, "features", f"_s{mid}")
    per_model = F.array(
        *[
            F.struct(
                F.lit(mid).cast("long").alias("model_id"),
                F.col(f"_s{mid}.predicted").alias("predicted"),
                M.true_class_nll(F.col(f"_s{mid}.probs"), F.col("label")).alias("nll"),
            )
            for mid in model_ids
        ]
    )
    cells = (
        staged.select(F.col("label").alias("actual"), F.inline(per_model))
        .groupBy("model_id", "actual", "predicted")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("nll").alias("nll"))
    )
    stats = cells.groupBy("model_id").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("correct"),
        F.sum("nll").alias("_nll"),
    )
    groups = spark.createDataFrame([(int(m),) for m in model_ids], "model_id long")
    grid = M.class_grid(groups, R.DIGITS.num_classes)
    conf = grid.join(cells.select("model_id", "actual", "predicted", "n"), ["model_id", "actual", "predicted"], "left").select(
        "model_id", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    f1 = M.summary_metrics(M.class_metrics(conf, ["model_id"]), ["model_id"]).select("model_id", "macro_f1")
    n = F.coalesce("n", F.lit(0)).cast("long")
    return (
        groups.join(stats, "model_id", "left")
        .join(f1, "model_id", "left")
        .select(
            "model_id",
            n.alias("n"),
            F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
            F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")).alias("accuracy"),
            F.try_divide(F.col("_nll"), F.col("n").cast("double")).alias("log_loss"),
            "macro_f1",
        )
    )


def accuracy_by_test_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per digit test file: distinct lines, valid examples, rejects, correct predictions, accuracy."""
    prefix = f"{R.DIGITS.dataset}/test/"
    lines = (
        R.under(R.read_lines(spark, data_dir, R.DIGITS), prefix)
        .groupBy("file_name")
        .agg(F.count_distinct("line_no").alias("lines"))
    )
    model = checked_model(spark, data_dir, DIGIT_MODEL, R.DIGITS)
    right = S.predict(split_examples(spark, data_dir, R.DIGITS, "test"), model).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count(F.when(F.col("predicted") == F.col("label"), 1)).alias("correct"),
    )
    valid = F.coalesce("valid", F.lit(0)).cast("long")
    correct = F.coalesce("correct", F.lit(0)).cast("long")
    return lines.join(right, "file_name", "left").select(
        "file_name",
        F.col("lines").cast("long"),
        valid.alias("valid"),
        (F.col("lines") - valid).cast("long").alias("rejected"),
        correct.alias("correct"),
        F.try_divide(correct.cast("double"), valid.cast("double")).alias("accuracy"),
    )


def suspect_labels_digits(spark: SparkSession, data_dir: str, threshold: float = SUSPECT_THRESHOLD) -> DataFrame:
    """Digit examples whose label the saved LeNet contradicts with probability at least ``threshold``."""
    s = scored(spark, data_dir, DIGIT_MODEL, R.DIGITS, None)
    p_pred = F.element_at("probs", F.col("predicted") + 1)
    return (
        s.filter((F.col("predicted") != F.col("label")) & (p_pred >= threshold))
        .select(
            "line_id",
            "file_name",
            "line_no",
            "label",
            "predicted",
            p_pred.alias("p_predicted"),
            F.element_at("probs", F.col("label") + 1).alias("p_label"),
        )
    )


# ----------------------------------------------------------------------------- layer outputs


def conv1_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature maps of the first convolution of the saved LeNet for every digit test example."""
    model = checked_model(spark, data_dir, DIGIT_MODEL, R.DIGITS)
    ex = split_examples(spark, data_dir, R.DIGITS, "test").select("line_id", "features")
    return S.activations(ex, model, "cnn1").select("line_id", "activations")


def pool2_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second pooling layer's 800 outputs of the saved LeNet for every digit test example."""
    model = checked_model(spark, data_dir, DIGIT_MODEL, R.DIGITS)
    ex = split_examples(spark, data_dir, R.DIGITS, "test").select("line_id", "features")
    return S.activations(ex.withColumnRenamed("features", "_x"), model, "sampling2", "_x", "features").select(
        "line_id", "features"
    )


def dense_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500-unit dense layer output of the saved LeNet for every digit test example."""
    model = checked_model(spark, data_dir, DIGIT_MODEL, R.DIGITS)
    ex = split_examples(spark, data_dir, R.DIGITS, "test").select("line_id", "features")
    return S.activations(ex, model, "dense", "features", "embedding").select("line_id", "embedding")


def lstm_hidden_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hidden and cell state of the saved LSTM after each series test example."""
    model = checked_model(spark, data_dir, SIGNAL_MODEL, R.SIGNALS)
    ex = split_examples(spark, data_dir, R.SIGNALS, "test").select("line_id", "features")
    return S.lstm_states(ex, model, "RNN1_LSTM").select("line_id", "hidden", "cell")


def signal_step_probabilities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class probabilities of the saved LSTM after each value of every series test example.

    The network was saved to take a series in one step; here it sees the values one at a time.  An
    incomplete model fails before any row is scored; rejected lines are written below ``out_dir``.
    """
    model = checked_model(spark, data_dir, SIGNAL_MODEL, R.SIGNALS)
    tested = valid_examples(spark, data_dir, R.SIGNALS, "test", out_dir or work_dir(spark, "signal-steps"))
    scored_steps = S.step_probabilities(tested.select("line_id", "features"), model, unroll=True)
    return scored_steps.select("line_id", F.posexplode("step_probs").alias("step", "probs")).withColumn("step", F.col("step") + 1)
