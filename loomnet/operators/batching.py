"""Preparing examples for training: ranks, minibatches, shards, views, seeded shuffles.

Ranking a table in a total order needs no window: the rows are range-partitioned and sorted by the
order key and written once, which numbers them inside their partition.  The rows of the partitions
before it, one number per partition, then shift each partition's own numbers.  Ranges are balanced by
rows, so neither a large file nor a frequent key fills one task, and the result depends only on the data
and the order key, never on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION_BITS = 33  # monotonically_increasing_id holds the row's place below this bit, the partition above


def rank_in_order(df: DataFrame, order: Sequence[Column], path: str, out: str = "rank") -> DataFrame:
    """The rows of ``df``, written in ``order`` into ``path``, a new folder, with their 0-based rank ``out``.

    Rows tied on the whole order key get distinct ranks in an unspecified order, so pass a unique key.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    part = F.shiftright("_place", PARTITION_BITS)
    sizes = sorted(stored.groupBy(part.alias("part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    shifts = spark.createDataFrame([(p, n - (p << PARTITION_BITS)) for (p, _), n in zip(sizes, before)], "_part long, _shift long")
    return stored.join(F.broadcast(shifts), part == F.col("_part")).select(*df.columns, (F.col("_place") + F.col("_shift")).alias(out))


def rank_in_file_order(df: DataFrame, path: str, out: str = "rank") -> DataFrame:
    """Rank examples by ``file_name`` (binary order), then ``line_no``; ``path`` is a new folder."""
    return rank_in_order(df, [F.col("file_name"), F.col("line_no")], path, out)


def assign_batches(ranked: DataFrame, batch_size: int = 32, rank: str = "rank") -> DataFrame:
    """``batch_id = rank div batch_size``; every batch is full except possibly the last."""
    return ranked.withColumn("batch_id", F.floor(F.col(rank) / batch_size).cast("long"))


def shard(batched: DataFrame, num_workers: int = 4, averaging_frequency: int = 5) -> DataFrame:
    """Spread whole batches: ``worker = batch_id mod W``, ``round = batch_id div (W*F)``."""
    b = F.col("batch_id")
    return batched.withColumn("worker", (b % num_workers).cast("int")).withColumn(
        "round", F.floor(b / (num_workers * averaging_frequency)).cast("int")
    )


def one_hot(label: Column, num_classes: int) -> Column:
    """Length-``K`` 0/1 vector with a 1 at position ``label`` (every class kept)."""
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)), lambda k: F.when(k == label, 1).otherwise(0))


def as_image(features: Column, channels: int, height: int, width: int) -> Column:
    """Nested ``[channel][row][column]`` view of a flat row in (C, H, W) order."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(channels - 1)),
        lambda c: F.transform(
            F.sequence(F.lit(0), F.lit(height - 1)),
            lambda r: F.slice(features, c * (height * width) + r * width + 1, width),
        ),
    )


def as_sequence(features: Column, steps: int, width: int) -> Column:
    """``steps`` arrays of ``width`` values: ``out[t][d] = features[t*width + d]``."""
    return F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda t: F.slice(features, t * width + 1, width))


def first_rows(df: DataFrame, n: int, order: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 0-based ``position``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps ``n`` rows), and the
    numbering runs over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def shuffle_key(seed: int, id_col: Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<id>'``: a seeded order that ignores partitioning."""
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))


def shuffle(df: DataFrame, seed: int, path: str, id_col: str = "line_id", out: str = "position") -> DataFrame:
    """Rank rows by their seeded hash key (ties by id); ``path`` is a new folder."""
    staged = df.withColumn("_key", shuffle_key(seed, F.col(id_col)))
    return rank_in_order(staged, [F.col("_key"), F.col(id_col)], path, out).drop("_key")
