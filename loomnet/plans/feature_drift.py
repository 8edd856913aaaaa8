"""How far the features of newly written examples have moved from the training data.

Means and variances of whole feature vectors are mergeable, so each task reduces its examples to one
summary per week and only these are shuffled: no row per example and feature is ever made.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.session import work_dir
from loomnet.sources import records as R

PARTS = ("mean", "variance", "min", "max")


def weekly_summaries(examples: DataFrame) -> DataFrame:
    """``week, train, feature, n, mean, square, lowest, highest`` of the examples' features.

    ``square`` is the sum of squared deviations from the mean.
    """
    summary = Summarizer.metrics(*PARTS).summary(array_to_vector("features")).alias("s")
    train = F.element_at(F.split("file_name", "/"), 2) == "train"
    grouped = examples.groupBy(R.week_of(F.col("written_at")).alias("week"), train.alias("train")).agg(F.count("*").alias("n"), summary)
    vectors = grouped.select("week", "train", "n", F.posexplode(F.arrays_zip(*(vector_to_array(f"s.{c}").alias(c) for c in PARTS))).alias("feature", "f"))
    return vectors.select(
        "week", "train", "feature", "n", "f.mean", (F.col("f.variance") * (F.col("n") - 1)).alias("square"), F.col("f.min").alias("lowest"), F.col("f.max").alias("highest")
    )


def merged(summaries: DataFrame, *key: str) -> DataFrame:
    """Summaries joined into one for each ``key``: ``n``, ``mean`` and the population's ``stddev``."""
    n = F.sum("n")
    centre = summaries.groupBy(*key).agg((F.sum(F.col("n") * F.col("mean")) / n).alias("centre"))
    square = F.sum(F.col("square") + F.col("n") * (F.col("mean") - F.col("centre")) ** 2)
    deviation: Column = F.when(F.min("lowest") == F.max("highest"), F.lit(0.0)).otherwise(F.sqrt(square / n))
    return summaries.join(centre, [*key]).groupBy(*key).agg(n.alias("n"), F.first("centre").alias("mean"), deviation.alias("stddev"))


def drift(summaries: DataFrame, *group: str) -> DataFrame:
    """``week, feature, n, mean, stddev`` and the ``shift`` of the mean in standard deviations of the training files.

    The shift is null if there are no training examples or the feature never changes in them.
    """
    spread = F.nullif("stddev", F.lit(0.0)).alias("spread")
    base = merged(summaries.where("train"), *group, "feature").select(*group, "feature", F.col("mean").alias("base"), spread)
    weeks = merged(summaries, *group, "week", "feature").join(base, [*group, "feature"], "left")
    return weeks.select(*group, "week", "feature", "n", "mean", "stddev", ((F.col("mean") - F.col("base")) / F.col("spread")).alias("shift"))


def feature_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every feature of the three record tables, by the week in which its files were written."""
    parts = []
    for fmt in R.FORMATS:
        examples = R.examples_from(R.checked_lines(R.read_lines(spark, data_dir, fmt), fmt, "written_at"), "written_at")
        parts.append(weekly_summaries(examples).select(F.lit(fmt.dataset).alias("dataset"), "*"))
    path = work_dir(spark, "weekly-summaries")
    reduce(DataFrame.unionByName, parts).write.parquet(path)
    return drift(spark.read.parquet(path), "dataset")
