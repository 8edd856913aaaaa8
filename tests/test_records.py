"""The record contract on hand-made lines, including every kind of dirty line."""

from __future__ import annotations

import datetime as dt

import pytest

from loomnet.sources import records as R

FMT = R.RecordFormat("measures", "measure_lines", 4, 3)
T0 = dt.datetime(2026, 1, 5, 10, 0)
T1 = dt.datetime(2026, 1, 6, 10, 0)

# Made-up lines for the test, many deliberately broken: (text, expected reason or None, label).
CASES = [
    ("5.1,3.5,1.4,0.2,0", None, 0),
    ("5.1,3.5,1.4,0.2,2.0", None, 2),
    (" 5.1 ,3.5,1.4,0.2, 1", None, 1),
    ("5.1,3.5,1.4,0.2,1\r", None, 1),
    ("5.1,3.5,1.4,0.2", "field_count", None),
    ("5.1,3.5,1.4,0.2,0,9", "field_count", None),
    ("", "field_count", None),
    ("5.1;3.5;1.4;0.2;0", "field_count", None),
    ("5.1,,1.4,0.2,0", "bad_value", None),
    ("5.1,NaN,1.4,0.2,0", "bad_value", None),
    ("5.1,inf,1.4,0.2,0", "bad_value", None),
    ("5.1,1e400,1.4,0.2,0", "bad_value", None),
    ("5.1,0x1F,1.4,0.2,0", "bad_value", None),
    ("5.1,abc,1.4,0.2,0", "bad_value", None),
    ("5.1,٣,1.4,0.2,0", "bad_value", None),
    ("﻿f1,f2,f3,f4,label", "bad_value", None),
    ("5.1,3.5,1.4,0.2,-1", "bad_label", None),
    ("5.1,3.5,1.4,0.2,1.5", "bad_label", None),
    ("5.1,3.5,1.4,0.2,3", "bad_label", None),
    ("5.1,3.5,1.4,0.2,", "bad_label", None),
    ("5.1,3.5,1.4,0.2,K", "bad_label", None),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string, written_at timestamp, landed_at timestamp")


def test_every_line_is_example_or_quarantined(spark):
    rows = [(i + 1, "measures/test/2026-01-05/a.csv", i + 1, text, T0, T0) for i, (text, _, _) in enumerate(CASES)]
    checked = {r["line_no"]: r for r in R.checked_lines(_lines(spark, rows), FMT).collect()}
    assert len(checked) == len(CASES)
    for i, (text, reason, label) in enumerate(CASES):
        got = checked[i + 1]
        assert got["reason"] == reason, text
        if reason is None:
            assert got["label"] == label
            assert len(got["features"]) == 4
        else:
            assert got["features"] is None and got["label"] is None


def test_relanded_lines_count_once_and_keep_first(spark):
    rows = [
        (1, "measures/train/bulk/a.csv", 1, "1,2,3,4,0", T0, T0),
        (2, "measures/train/bulk/a.csv", 1, "1,2,3,4,0", T0, T1),
        (3, "measures/train/bulk/a.csv", 2, "1,2,3,4,1", T0, T0),
    ]
    ex = R.parse_examples(_lines(spark, rows), FMT).collect()
    assert sorted(r["line_id"] for r in ex) == [1, 3]
    latest = R.collapse_relandings(_lines(spark, rows), keep="latest").collect()
    assert sorted(r["line_id"] for r in latest) == [2, 3]


def test_runaway_line_is_rejected(spark):
    rows = [(1, "measures/test/x/a.csv", 1, ",".join(["1"] * 5000), T0, T0)]
    got = R.checked_lines(_lines(spark, rows), FMT).collect()
    assert got[0]["reason"] == "field_count"


@pytest.mark.parametrize("line", ["5.1,#,1.4,0.2,0", "#,#,#,#,0", "5.1,e5,1.4,0.2,0", "5.1,.,1.4,0.2,0", "5.1,1 2,1.4,0.2,0", "5.1,1d,1.4,0.2,0", "5.1,,1.4,0.2,0"])
def test_marks_and_half_numbers_are_no_features(spark, line):
    # Deliberately broken lines, made up for the test.
    lines = spark.createDataFrame([(line,), ("5.1, 3.5\t,.4,2e-1,0",)], "line string")
    assert [r.reason for r in R.validate_lines(lines, R.MEASURES).collect()] == ["bad_value", None]


def test_values_are_read_once_and_keep_their_sign(spark):
    # Made-up lines: plain numbers, and numbers that JSON doesn't know or would change.
    texts = ["1,2.50,3e2,4,0", "-0,+2.5,.5,4.,1\r", "-0.0,007, 3,1E-3\t,2", "1,2,3,4,-0"]
    checked = R.validate_lines(spark.createDataFrame([(t,) for t in texts], "line string"), R.MEASURES)
    rows = [(r.reason, [str(v) for v in r.features], r.label) for r in checked.collect()]
    assert rows == [
        (None, ["1.0", "2.5", "300.0", "4.0"], 0),
        (None, ["-0.0", "2.5", "0.5", "4.0"], 1),
        (None, ["-0.0", "7.0", "3.0", "0.001"], 2),
        (None, ["1.0", "2.0", "3.0", "4.0"], 0),
    ]
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as array<double>") == 1 and "lambda" not in plan
