"""Keyed merges: out-of-order and repeated deliveries end in the same table as one batch job."""

from __future__ import annotations

import datetime as dt
from loomnet.plans import upserts as U
from loomnet.sources import records as R


def _key(r):
    return tuple(repr(v) for v in r)


def test_examples_merge_in_any_order_and_again(spark, small_dir, tmp_path):
    lines = R.read_lines(spark, small_dir, R.DIGITS)
    path = str(tmp_path / "examples")
    cut = dt.datetime(2026, 4, 1)
    U.merge_examples(spark, path, lines.filter(lines.landed_at >= cut))
    U.merge_examples(spark, path, lines.filter(lines.landed_at < cut))
    first = U.merge_examples(spark, path, lines).select("file_name", "line_no", "line_id", "label").collect()
    again = U.merge_examples(spark, path, lines).select("file_name", "line_no", "line_id", "label").collect()
    latest = (
        R.validate_lines(U.latest_landings(lines), R.DIGITS)
        .filter("reason is null")
        .select("file_name", "line_no", "line_id", "label")
        .collect()
    )
    assert sorted(map(_key, first)) == sorted(map(_key, latest)) == sorted(map(_key, again))


def test_invalid_latest_landing_hides_the_key(spark, tmp_path):
    t0, t1 = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 6)
    schema = "line_id long, file_name string, line_no long, line string, written_at timestamp, landed_at timestamp"
    # Made-up landings of one file line for the test: a valid one, then a broken later one.
    good = spark.createDataFrame([(1, "d/test/a.csv", 1, ",".join(["0"] * 784) + ",3", t0, t0)], schema)
    bad = spark.createDataFrame([(2, "d/test/a.csv", 1, "broken", t0, t1)], schema)
    path = str(tmp_path / "ex")
    assert U.merge_examples(spark, path, good).count() == 1
    assert U.merge_examples(spark, path, bad).count() == 0
    assert U.merge_examples(spark, path, good).count() == 0


def test_large_deliveries_are_dealt_out_to_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(U, "LINES_PER_TASK", 10)
    lines = R.read_lines(spark, small_dir, R.DIGITS)
    latest = U.latest_landings(lines)
    assert latest.rdd.getNumPartitions() >= lines.count() / 10
    assert latest.count() == lines.select("file_name", "line_no").distinct().count()
