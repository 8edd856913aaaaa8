"""Ingest jobs over small made-up line tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from loomnet.plans import ingest as I
from loomnet.sources import records as R

SCHEMA = "line_id long, file_name string, line_no long, line string, written_at timestamp, landed_at timestamp"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up lines for the test: equal values with other signs of zero, other labels, and a bad line.
    t, path = dt.datetime(2026, 1, 5), str(tmp_path_factory.mktemp("lines"))
    lines = [("train", "0,1,1,1,0"), ("train", "-0.0,1,1,1,1"), ("train", "2,2,2,2,1"), ("test", "0,1,1,1,1"), ("test", "2,2,2,2,2"), ("test", "3,3,3,3,0"), ("test", "#,3,3,3,0")]
    rows = [(i, f"measures/{split}/f.csv", i, line, t, t) for i, (split, line) in enumerate(lines, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/measure_lines.parquet")
    for name in ("digit_lines", "signal_lines"):
        spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/{name}.parquet")
    return path


def test_class_balance_has_every_class_of_both_splits(spark, folder):
    rows = {(r.dataset, r.split, r.label): (r.n, r.share) for r in I.class_balance(spark, folder).collect()}
    assert len(rows) == 2 * (10 + 6 + 3)
    assert rows["digits", "test", 9] == (0, None)
    assert [rows["measures", "train", k] for k in range(3)] == [(1, pytest.approx(1 / 3)), (2, pytest.approx(2 / 3)), (0, 0.0)]


def test_equal_values_are_duplicates_and_leaks(spark, folder):
    assert sorted(tuple(r) for r in I.duplicate_examples(spark, folder).collect()) == [("measures", 1, 3, 2), ("measures", 3, 2, 2)]
    assert sorted(tuple(r) for r in I.train_test_leakage(spark, folder).collect()) == [("measures", 4, 2, True), ("measures", 5, 1, False)]


def test_tables_are_written_into_new_folders(spark, folder, tmp_path):
    examples = I.parse_measure_examples(spark, folder, str(tmp_path / "examples"))
    rejects = I.quarantine_measure_lines(spark, folder, str(tmp_path / "rejects"))
    assert examples.columns == list(R.EXAMPLE_COLUMNS) and rejects.columns == list(R.QUARANTINE_COLUMNS)
    assert spark.read.parquet(str(tmp_path / "examples")).count() == examples.count() == 6
    assert [(r.line_id, r.reason) for r in rejects.collect()] == [(7, "bad_value")]
    assert I.quarantine_digit_lines(spark, folder).count() == 0
