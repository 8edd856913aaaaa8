"""Training jobs: the digit LeNet, the series LSTM (one step of 60 values, or 60 steps of
one value) and the dense measurement network, all by parameter averaging across workers.

Every job validates its lines once (examples and quarantined rejects are written side by
side), batches the examples once, trains round by round (see
:mod:`loomnet.operators.averaging`), writes a history row per step and trainable layer, a
checkpoint after every epoch (the LSTM every 10, the dense network every 25) and the final
model table, and returns that table in the ``model_params`` layout.

A run's folder is named after its input lines, settings and first weights, below the shared
folder or the one that the caller names.  A stopped job thus resumes after its last finished
epoch, in any session, while changed data or settings start a new run, and a finished run is
found again by what it was trained on (:func:`train_history_curves`).
"""

from __future__ import annotations

import dataclasses
import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.functions import optim as O
from loomnet.functions import spec as SP
from loomnet.operators import averaging as A
from loomnet.plans.training_history import dedupe_history_of, learning_curve_of
from loomnet.session import job_dir
from loomnet.sources import records as R
from loomnet.sources.models import Model, load_model

RESUME_MODEL = 7302  # LeNet checkpoint after epoch 5, with its velocity
AVERAGING_INIT_MODEL = 7305  # dense 4-10-10-3 network trained with Adam
ADAM = {"type": "adam", "rate": 0.001, "beta1": 0.9, "beta2": 0.999, "epsilon": 1e-8}


def run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A stable folder for one job over one data folder, under the shared checkpoint folder."""
    tag = hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return job_dir(spark, f"{job}-{tag}")


def run_key(lines: DataFrame, state: A.TrainState, cfg: A.TrainConfig) -> str:
    """Fingerprint of what decides a training's result, apart from the number of epochs."""
    rows = F.xxhash64("line_id", "file_name", "line_no", "line", "landed_at").cast("decimal(38,0)")
    data = lines.agg(F.count(F.lit(1)), F.sum(rows)).first()
    settings = dataclasses.replace(cfg, epochs=0, checkpoint_every=0)
    digest = hashlib.sha256(repr((tuple(data), settings, state.spec.to_json(), state.t)).encode())
    for tensors in (state.params, *state.slots.values()):
        for key in sorted(tensors):
            digest.update(repr(key).encode() + tensors[key].tobytes())
    return digest.hexdigest()[:16]


def written_examples(spark: SparkSession, lines: DataFrame, fmt: R.RecordFormat, out_dir: str, *extra: str) -> DataFrame:
    """Validate the lines once; write ``<out>/examples``, with the columns ``extra`` of the lines, and ``<out>/quarantine``."""
    checked = R.checked_lines(lines, fmt, *extra).persist()
    try:
        R.write_quarantine(R.quarantine_from(checked), os.path.join(out_dir, "quarantine"))
        R.write_examples(R.examples_from(checked, *extra), os.path.join(out_dir, "examples"))
    finally:
        checked.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "examples"))


def valid_examples(spark: SparkSession, data_dir: str, fmt: R.RecordFormat, split: str | None, out_dir: str, *extra: str) -> DataFrame:
    """The valid examples of ``train`` or ``test`` files, or of all, written below ``out_dir`` beside the rejected lines."""
    lines = R.read_lines(spark, data_dir, fmt)
    return written_examples(spark, R.under(lines, f"{fmt.dataset}/{split}/") if split else lines, fmt, out_dir, *extra)


@dataclasses.dataclass(frozen=True)
class Job:
    """What one training job trains, on which records, and from which state."""

    fmt: R.RecordFormat
    state: A.TrainState
    cfg: A.TrainConfig
    first_epoch: int = 1


def run(spark: SparkSession, data_dir: str, job: Job, out_dir: str | None = None) -> str:
    """Train, unless the run has finished before, and return the run's folder."""
    lines = R.under(R.read_lines(spark, data_dir, job.fmt), f"{job.fmt.dataset}/train/")
    out = os.path.join(out_dir or run_dir(spark, data_dir, job.cfg.run_id), run_key(lines, job.state, job.cfg))
    if not A.finished(spark, out, job.cfg.epochs):
        A.train(spark, written_examples(spark, lines, job.fmt, out), job.state, job.cfg, out, job.first_epoch)
    return out


def model_table(spark: SparkSession, run_folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(run_folder, "model", "params"))


def digit_cnn(epochs: int = 10, num_workers: int = 4) -> Job:
    spec = SP.lenet()
    return Job(R.DIGITS, A.TrainState.fresh(spec), A.TrainConfig.from_spec(spec, "train-digit-cnn", epochs=epochs, num_workers=num_workers))


def resumed_digit_cnn(spark: SparkSession, data_dir: str, last_epoch: int = 10, num_workers: int = 4) -> Job:
    model = load_model(spark, data_dir, RESUME_MODEL, slots=("param", "velocity"))
    cfg = A.TrainConfig.from_spec(model.spec, "resume-digit-cnn", epochs=last_epoch, num_workers=num_workers)
    return Job(R.DIGITS, A.TrainState.from_model(model, epoch=5), cfg, first_epoch=6)


def signal_lstm(steps: int = 1, epochs: int = 100, num_workers: int = 4) -> Job:
    """The 500-unit LSTM on series of 60 values in ``steps`` steps; with several steps its cells use tanh."""
    name, activation = ("train-signal-lstm", "relu") if steps == 1 else ("train-signal-lstm-sequence", "tanh")
    spec = SP.lstm_classifier(steps, R.SIGNALS.num_features // steps, activation=activation)
    cfg = A.TrainConfig.from_spec(spec, name, epochs=epochs, checkpoint_every=10, num_workers=num_workers)
    return Job(R.SIGNALS, A.TrainState.fresh(spec), cfg)


def measure_mlp(epochs: int = 400, num_workers: int = 4) -> Job:
    """The dense 4-10-10-3 network; with Adam at rate 0.001 on unscaled values it learns slowly, hence the many epochs."""
    spec = SP.mlp()
    cfg = A.TrainConfig.from_spec(spec, "train-measure-mlp", epochs=epochs, checkpoint_every=25, num_workers=num_workers)
    return Job(R.MEASURES, A.TrainState.fresh(spec), cfg)


def train_digit_cnn(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 10, num_workers: int = 4) -> DataFrame:
    """Train LeNet on the digit training files for ``epochs`` epochs; return the model table."""
    return model_table(spark, run(spark, data_dir, digit_cnn(epochs, num_workers), out_dir))


def resume_digit_cnn(spark: SparkSession, data_dir: str, out_dir: str | None = None, last_epoch: int = 10, num_workers: int = 4) -> DataFrame:
    """Continue the digit training stopped after epoch 5 from its checkpoint, to ``last_epoch``."""
    return model_table(spark, run(spark, data_dir, resumed_digit_cnn(spark, data_dir, last_epoch, num_workers), out_dir))


def train_signal_lstm(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 100, num_workers: int = 4) -> DataFrame:
    """Train the LSTM on series seen as one step of 60 values; return the model table."""
    return model_table(spark, run(spark, data_dir, signal_lstm(1, epochs, num_workers), out_dir))


def train_signal_lstm_sequence(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 100, num_workers: int = 4) -> DataFrame:
    """Train the LSTM on series seen as 60 steps of one value; return the model table."""
    return model_table(spark, run(spark, data_dir, signal_lstm(60, epochs, num_workers), out_dir))


def train_measure_mlp(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 400, num_workers: int = 4) -> DataFrame:
    """Train the dense network on the measurement training files; return the model table."""
    return model_table(spark, run(spark, data_dir, measure_mlp(epochs, num_workers), out_dir))


def train_history_curves(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learning curve and layer norms of every training job over these tables, from the history it wrote.

    A job without a finished run over the tables as they are now is run first.  A step that was written
    twice, as after a restart, counts once.
    """
    jobs = {
        "train_digit_cnn": digit_cnn(),
        "resume_digit_cnn": resumed_digit_cnn(spark, data_dir),
        "train_signal_lstm": signal_lstm(),
        "train_signal_lstm_sequence": signal_lstm(steps=60),
        "train_measure_mlp": measure_mlp(),
    }
    curves = [
        learning_curve_of(dedupe_history_of(A.read_history(spark, run(spark, data_dir, job, out_dir)))).select(F.lit(name).alias("job"), "*").drop("run_id")
        for name, job in jobs.items()
    ]
    return reduce(DataFrame.unionByName, curves)


def fresh_state(model: Model, updater: dict | None = None) -> A.TrainState:
    """A saved model's weights with an optimizer that starts anew."""
    spec = dataclasses.replace(model.spec, updater=updater) if updater else model.spec
    params = {k: v.copy() for k, v in model.params().items()}
    return A.TrainState(spec, params, O.zero_slots(params, O.Updater.from_spec(spec)))


def averaging_epoch_measure_mlp(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One exact epoch of averaged Adam from the saved dense network, with fresh Adam state.

    No L2 and no gradient normalisation; returns every tensor and slot whole.
    """
    state = fresh_state(load_model(spark, data_dir, AVERAGING_INIT_MODEL))
    cfg = A.TrainConfig(run_id="averaging-epoch-measure-mlp", epochs=1, l2=0.0, normalize=False)
    table = model_table(spark, run(spark, data_dir, Job(R.MEASURES, state, cfg), out_dir))
    if table.filter(F.col("chunk") > 0).limit(1).count():
        raise ValueError("a tensor spans several chunks")
    return table.select("layer", "name", "slot", "shape", "values")
