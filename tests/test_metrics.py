"""Confusion counts and classification metrics against worked examples."""

from __future__ import annotations

import pytest

from loomnet.operators import metrics as M

MATRIX = [[3, 1, 0], [1, 2, 0], [0, 1, 0]]


def _confusion(spark, matrix):
    rows = [(a, p, n) for a, r in enumerate(matrix) for p, n in enumerate(r)]
    return spark.createDataFrame(rows, "actual int, predicted int, n long")


def test_class_metrics(spark):
    rows = {r["class"]: r for r in M.class_metrics(_confusion(spark, MATRIX)).collect()}
    assert [rows[c]["precision"] for c in range(2)] == pytest.approx([0.75, 0.5])
    assert rows[2]["precision"] is None
    assert [rows[c]["recall"] for c in range(3)] == pytest.approx([0.75, 2 / 3, 0.0])
    assert [rows[c]["f1"] for c in range(3)] == pytest.approx([0.75, 0.571429, 0.0], abs=1e-6)
    for c in range(3):
        r = rows[c]
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == 8


def test_summary_metrics(spark):
    s = M.summary_metrics(M.class_metrics(_confusion(spark, MATRIX))).collect()[0]
    assert s["n"] == 8
    assert s["accuracy"] == pytest.approx(0.625)
    assert s["macro_precision"] == pytest.approx(0.625)
    assert s["macro_recall"] == pytest.approx(0.472222, abs=1e-6)
    assert s["macro_f1"] == pytest.approx(0.440476, abs=1e-6)


def test_confusion_includes_zero_cells_and_empty_input(spark):
    scored = spark.createDataFrame([(0, 1), (0, 1), (2, 2)], "actual int, predicted int")
    cells = {(r["actual"], r["predicted"]): r["n"] for r in M.confusion_matrix(scored, 3).collect()}
    assert len(cells) == 9 and cells[(0, 1)] == 2 and cells[(2, 2)] == 1 and cells[(1, 1)] == 0
    empty = spark.createDataFrame([], "actual int, predicted int")
    conf = M.confusion_matrix(empty, 3)
    assert conf.count() == 9
    s = M.summary_metrics(M.class_metrics(conf)).collect()[0]
    assert s["n"] == 0 and s["accuracy"] is None and s["macro_f1"] is None


def test_argmax_ties_go_to_lowest(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([0.5, 0.5, 0.0],)], "p array<double>")
    assert [r[0] for r in df.select(M.argmax(df["p"])).collect()] == [1, 0]
