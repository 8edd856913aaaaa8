"""Keyed tables on a shared file system: merges that keep one row per key, idempotently.

A keyed table is a Parquet folder partitioned by a partition column (a run id, or the date in
a file's name).  A merge reads only the partitions the new rows touch, keeps the
winning row per key among the stored and the new rows, writes the result to a staging folder
it creates, and then replaces exactly those partitions (dynamic partition overwrite).  A new table
has nothing to replace and is written at once.  The
winner is chosen by a total order, so merging the same rows again, or merging deliveries in
another order, gives the same table.  The staging folder is removed when the merge is done.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created for itself (a staging folder)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def merge_winners(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    partition_col: str,
) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``path``; per key the first row in ``order`` wins.

    ``updates`` must carry ``partition_col`` (derived from the key, so a key never moves
    between partitions) and the table's columns.  Returns the table as stored afterwards.
    """
    columns, stored_before = updates.columns, exists(spark, path)
    if stored_before:
        touched = updates.select(partition_col).distinct()
        stored = spark.read.schema(updates.schema).parquet(path).join(touched, partition_col, "left_semi").select(*columns)
        candidates = stored.unionByName(updates)
    else:
        candidates = updates
    w = Window.partitionBy(*key).orderBy(*order)
    winners = candidates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    if not stored_before:
        winners.write.partitionBy(partition_col).parquet(path)
        return spark.read.schema(updates.schema).parquet(path)
    staging = os.path.join(os.path.dirname(path.rstrip("/")), f"_staging-{os.path.basename(path.rstrip('/'))}-{uuid.uuid4().hex[:12]}")
    winners.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    try:
        (
            spark.read.schema(updates.schema).parquet(staging)
            .select(*columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
    finally:
        remove_own_folder(spark, staging)
    return spark.read.schema(updates.schema).parquet(path)
