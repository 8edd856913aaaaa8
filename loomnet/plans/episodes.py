"""How long each control-chart pattern lasted in a sensor's continuous measurements.

A sensor's series follow each other without a gap, so a window can reach from one into the next.  All series
are numbered in one order by range partitions; a series meets its successor by number, and windows are
joined into episodes by counting the places where the class changes, again in blocks of numbers.  So a sensor
with most of the data is spread over tasks like any other.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomnet.operators import scoring as S
from loomnet.operators.batching import rank_in_order
from loomnet.plans.evaluation import SIGNAL_MODEL, checked_model
from loomnet.plans.training import valid_examples
from loomnet.session import work_dir
from loomnet.sources import records as R

STEP = 10
BLOCK = 65_536  # successive windows counted by one task


def windows(series: DataFrame, size: int, step: int, path: str) -> DataFrame:
    """``number, file_name, first_point, features``: each full window of ``size`` points, numbered in order.

    ``series`` holds ``size`` points a row; a sensor's rows are taken by ``line_no``.  ``path`` is a new folder.
    """
    starts = size // step
    ranked = rank_in_order(series.select("file_name", "line_no", "features"), [F.col("file_name"), F.col("line_no")], f"{path}/series")
    first = ranked.groupBy("file_name").agg(F.min("rank").alias("first"))
    following = ranked.select((F.col("rank") - 1).alias("rank"), F.col("file_name").alias("next_file"), F.col("features").alias("next"))
    joined = ranked.join(following, "rank", "left").join(first, "file_name")
    inside = F.col("next_file").eqNullSafe(F.col("file_name"))
    cut = joined.withColumn("shift", F.explode(F.sequence(F.lit(0), F.when(inside, starts - 1).otherwise(0))))
    points = F.slice(F.concat("features", F.when(inside, F.col("next")).otherwise(F.array().cast("array<double>"))), F.col("shift") * step + 1, size)
    return cut.select(
        (F.col("rank") * starts + F.col("shift")).alias("number"),
        "file_name",
        ((F.col("rank") - F.col("first")) * size + F.col("shift") * step).alias("first_point"),
        points.alias("features"),
    )


def episodes(scored: DataFrame, size: int) -> DataFrame:
    """Longest runs of successive windows of one sensor with the same class.

    ``scored`` is a written table of ``number, file_name, first_point, class, prob``.
    """
    spark = scored.sparkSession
    # Numbers leave gaps only between sensors, so the window before has the number before.
    before = scored.select((F.col("number") + 1).alias("number"), F.col("file_name").alias("file"), F.col("class").alias("old"))
    linked = scored.join(before, "number", "left")
    begins = ~(F.col("file").eqNullSafe(F.col("file_name")) & F.col("old").eqNullSafe(F.col("class")))
    block = F.floor(F.col("number") / BLOCK).alias("block")
    marked = linked.select("number", "file_name", "first_point", "class", "prob", block, begins.cast("long").alias("begins"))
    sizes = sorted(marked.groupBy("block").agg(F.sum("begins")).collect())
    totals = accumulate((n for _, n in sizes), initial=0)
    offsets = spark.createDataFrame([(b, total) for (b, _), total in zip(sizes, totals)], "block long, offset long")
    inner = F.sum("begins").over(Window.partitionBy("block").orderBy("number"))
    numbered = marked.withColumn("inner", inner).join(F.broadcast(offsets), "block").withColumn("episode", F.col("offset") + F.col("inner"))
    return numbered.groupBy("episode", "file_name", "class").agg(
        F.min("first_point").alias("first_point"),
        (F.max("first_point") + size - 1).alias("last_point"),
        F.count("*").alias("windows"),
        F.avg("prob").alias("mean_prob"),
    ).select("file_name", "first_point", "last_point", "class", "windows", "mean_prob")


def signal_pattern_episodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Episodes of each control-chart pattern in the measurements of every sensor, each file being one sensor.

    An incomplete model fails before any row is scored; rejected lines are written below ``out_dir``.
    """
    model, size = checked_model(spark, data_dir, SIGNAL_MODEL, R.SIGNALS), R.SIGNALS.num_features
    out = out_dir or work_dir(spark, "episodes")
    scored = S.predict(windows(valid_examples(spark, data_dir, R.SIGNALS, None, out), size, STEP, out), model)
    scored.select("number", "file_name", "first_point", F.col("predicted").alias("class"), F.col("confidence").alias("prob")).write.parquet(f"{out}/windows")
    return episodes(spark.read.parquet(f"{out}/windows"), size)
