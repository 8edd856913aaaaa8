"""Minibatches, worker shards and seeded orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from loomnet.operators import batching as B


def _examples(spark, n, files=3):
    rows = [(i, f"d/train/x/f{i % files}.csv", i // files + 1) for i in range(n)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long")


def test_batches_and_rounds(spark, tmp_path):
    for n, batches, last, rounds in [(540, 17, 28, 1), (10_000, 313, 16, 16)]:
        ranked = B.rank_in_file_order(_examples(spark, n), str(tmp_path / str(n)))
        sharded = B.shard(B.assign_batches(ranked, 32), 4, 5)
        sizes = {r["batch_id"]: r["c"] for r in sharded.groupBy("batch_id").agg(F.count("*").alias("c")).collect()}
        assert len(sizes) == batches and sizes[batches - 1] == last
        assert sharded.select(F.max("round")).first()[0] + 1 == rounds
        ranks = sorted(r["rank"] for r in ranked.select("rank").collect())
        assert ranks == list(range(n))


def test_rank_follows_file_order(spark, tmp_path):
    ranked = B.rank_in_file_order(_examples(spark, 30), str(tmp_path / "ranked")).collect()
    order = sorted(ranked, key=lambda r: r["rank"])
    assert [(r["file_name"], r["line_no"]) for r in order] == sorted((r["file_name"], r["line_no"]) for r in ranked)


def test_shuffle_ignores_partitioning(spark, tmp_path):
    df = _examples(spark, 200)
    a = {r["line_id"]: r["position"] for r in B.shuffle(df, 123, str(tmp_path / "a")).collect()}
    b = {r["line_id"]: r["position"] for r in B.shuffle(df.repartition(7), 123, str(tmp_path / "b")).collect()}
    assert a == b and sorted(a.values()) == list(range(200))


def test_one_hot(spark):
    df = spark.createDataFrame([(0,), (2,)], "label int")
    assert [r[0] for r in df.select(B.one_hot(F.col("label"), 3)).collect()] == [[1, 0, 0], [0, 0, 1]]


def test_an_empty_table_has_no_ranks(spark, tmp_path):
    assert B.rank_in_file_order(_examples(spark, 0), str(tmp_path / "none")).count() == 0
