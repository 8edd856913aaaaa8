"""The whole pipeline on a small table with made-up junk, copies and leaks."""

from __future__ import annotations

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))


def test_pipeline(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choice("aeioubdlmnrst") for _ in range(rng.randint(2, 9))) for _ in range(n))

    item, passage = prose(30), prose(100)
    rows = {i: prose(rng.randint(40, 300)) for i in range(300)}
    rows |= {300: rows[0], 301: rows[1].replace(" ", "  "), 302: None, 303: "", 304: "%$# " * 50, 305: f"{prose(50)} {item} {prose(40)}"}
    rows |= {306: f"{prose(60)} {passage} {prose(60)}", 307: f"{prose(70)} {passage} {prose(50)}"}
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(path := str(tmp_path / f"stage{len(kept)}"))
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(rows) - set(kept[0]) == {302, 303, 304}
    assert len(set(kept[0]) - set(kept[1])) == 2 and len({0, 300} & set(kept[1])) == len({1, 301} & set(kept[1])) == 1
    assert passage[50:100] not in kept[2][306] + kept[2][307] and set(kept[2]) == set(kept[1])
    assert set(kept[2]) - set(kept[3]) == {305}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept[3])


def test_empty_and_null_tables(spark, tmp_path):
    import corpus_pipeline

    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(1, "a benchmark item of some words")], "item_id long, text string").write.parquet(str(tmp_path / "none/benchmark.parquet"))
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
    spark.createDataFrame([(None, None)], "item_id long, text string").write.parquet(str(tmp_path / "nulls/benchmark.parquet"))
    text = " ".join(f"word{i}" for i in range(50))
    spark.createDataFrame([(None, text, None, None, None), (None, None, None, None, None), (7, text, None, None, None)], schema).write.parquet(str(tmp_path / "nulls/documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "nulls")).count() == 1
