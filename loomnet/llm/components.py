"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that isn't a root.

    ``links`` has two columns of the same type, in any direction.  Each round ties the larger
    neighbours of every node, then the smaller ones, to the smallest node near it, until all that is
    left are stars.  The links of each round are written below ``path``, so no round repeats an
    earlier one.  Their number never grows, and a node with many links is split among tasks by
    Spark's skew handling, since only joins and sums see them.
    """
    spark = links.sparkSession
    a, b = links.columns
    pair = links.where(f"{a} <> {b}").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    pair.write.parquet(f"{path}/0")
    state = None
    for step in range(1, 1000):
        now = spark.read.parquet(f"{path}/{step - 1}")
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if sums == state:
            break
        state = sums
        both = now.unionAll(now.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("least")).select(F.col("node").alias("of"), F.least("node", "least").alias("least"))
        large = both.join(least, F.col("node") == F.col("of")).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        large.write.parquet(f"{path}/{step}-large")
        large = spark.read.parquet(f"{path}/{step}-large")
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least.withColumnRenamed("node", "of"), F.col("node") == F.col("of")).where("near <> least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        small.unionAll(least).distinct().write.parquet(f"{path}/{step}")
    else:
        raise RuntimeError("the components did not settle")
    return now.select("node", F.col("near").alias("root"))
