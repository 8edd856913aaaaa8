"""Named preparation jobs: labels, batches, shards, views and orders of the examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.operators import batching as B
from loomnet.plans.ingest import parse_examples_job, split_examples
from loomnet.session import work_dir
from loomnet.sources import records as R

BATCH_SIZE = 32
NUM_WORKERS = 4
AVERAGING_FREQUENCY = 5
FIRST_BATCH = 150
SHUFFLE_SEED = 123


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement examples with their class as a length-3 indicator vector."""
    ex = parse_examples_job(spark, data_dir, R.MEASURES)
    return ex.select("line_id", "label", B.one_hot(F.col("label"), R.MEASURES.num_classes).alias("one_hot"))


def assign_minibatches(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Digit training examples numbered in file order and grouped into minibatches."""
    ex = split_examples(spark, data_dir, R.DIGITS, "train").select("line_id", "file_name", "line_no")
    ranked = B.rank_in_file_order(ex, work_dir(spark, "minibatches"))
    return B.assign_batches(ranked, batch_size).select("line_id", "rank", "batch_id")


def shard_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole minibatches spread over workers and averaging rounds."""
    batched = assign_minibatches(spark, data_dir)
    return B.shard(batched, NUM_WORKERS, AVERAGING_FREQUENCY).select("line_id", "batch_id", "worker", "round")


def image_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit examples as 1x28x28 images."""
    ex = parse_examples_job(spark, data_dir, R.DIGITS)
    return ex.select("line_id", "label", B.as_image(F.col("features"), 1, 28, 28).alias("image"))


def sequence_view(spark: SparkSession, data_dir: str, steps: int = 60, width: int = 1) -> DataFrame:
    """Series examples as ``steps`` steps of ``width`` values."""
    if steps * width != R.SIGNALS.num_features:
        raise ValueError(f"steps * width must be {R.SIGNALS.num_features}")
    ex = parse_examples_job(spark, data_dir, R.SIGNALS)
    return ex.select("line_id", "label", B.as_sequence(F.col("features"), steps, width).alias("steps"))


def first_batch_examples(spark: SparkSession, data_dir: str, n: int = FIRST_BATCH) -> DataFrame:
    """The first ``n`` measurement test examples in file order."""
    ex = split_examples(spark, data_dir, R.MEASURES, "test")
    return B.first_rows(ex, n).select("line_id", "position", "features", "label")


def shuffle_examples(spark: SparkSession, data_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Measurement training examples in a seeded order independent of partitioning."""
    ex = split_examples(spark, data_dir, R.MEASURES, "train").select("line_id", "label")
    return B.shuffle(ex, seed, work_dir(spark, "shuffle")).select("line_id", "position", "label")
