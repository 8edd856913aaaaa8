"""Reports on landed files and views of examples, over small made-up tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from loomnet.plans import ingest, prepare
from loomnet.sources import records as R

LINES = "line_id long, file_name string, line_no long, line string, written_at timestamp, landed_at timestamp"
WRITTEN = dt.datetime(2026, 1, 5)


def landed(hours):
    return WRITTEN + dt.timedelta(hours=hours)


def digits(first, label, rest=0):
    return ",".join([str(first), *[str(rest)] * 783, str(label)])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("lines"))
    a, b = "digits/train/2026-01-05/a.csv", "digits/test/2026-01-05/b.csv"
    tables = {
        "digit_lines": [
            (1, a, 1, digits(7, 3), WRITTEN, landed(1)),
            (2, a, 2, "broken", WRITTEN, landed(1)),
            (3, a, 1, digits(7, 3), WRITTEN, landed(30)),  # the file landed again
            (4, a, 2, "broken", WRITTEN, landed(30.5)),
            (5, b, 1, digits("x", 3), WRITTEN, landed(24)),
            (6, b, 2, digits(255, 10), WRITTEN, landed(24)),
        ],
        "signal_lines": [(1, "signals/test/d/s.csv", 1, ",".join([*map(str, range(60)), "5"]), WRITTEN, landed(2))],
        "measure_lines": [(i, f"measures/test/d/{'ab'[i % 2]}.csv", i // 2, f"{i},1,2,3,{i % 3}", WRITTEN, landed(2)) for i in range(8)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, LINES).repartition(2).write.parquet(f"{out}/{name}.parquet")
    return out


def test_files(spark, folder):
    found = {r.file_name.rsplit("/", 1)[1]: tuple(r)[2:] for r in ingest.file_validation_summary(spark, folder).where("dataset = 'digits'").collect()}
    assert found == {"a.csv": (4, 2, 1, 1, 0, 0, landed(1), landed(30.5)), "b.csv": (2, 2, 0, 0, 1, 1, landed(24), landed(24))}
    late = [tuple(r) for r in ingest.late_landed_files(spark, folder).collect()]
    assert late == [("digits", "digits/train/2026-01-05/a.csv", WRITTEN, 2, int(30.5 * 3600))]


def test_landings(spark, folder):
    kept = {(r.file_name[-5:], r.line_no): (r.line_id, r.landed_at, r.copies) for r in ingest.dedupe_relanded_lines(spark, folder).collect()}
    assert kept == {("a.csv", 1): (1, landed(1), 2), ("a.csv", 2): (2, landed(1), 2), ("b.csv", 1): (5, landed(24), 1), ("b.csv", 2): (6, landed(24), 1)}
    distinct = {tuple(r) for r in ingest.approx_distinct_lines(spark, folder).collect()}
    assert distinct == {("digit_lines", 6, 4), ("signal_lines", 1, 1), ("measure_lines", 8, 8)}


def test_views(spark, folder):
    [image] = prepare.image_view(spark, folder).collect()
    assert (image.line_id, image.label) == (1, 3)
    assert (len(image.image), len(image.image[0]), {len(row) for row in image.image[0]}) == (1, 28, {28})
    assert image.image[0][0][:2] == [7.0, 0.0] and sum(map(sum, image.image[0])) == 7
    [series] = prepare.sequence_view(spark, folder).collect()
    assert series.steps == [[float(i)] for i in range(60)]
    [wide] = prepare.sequence_view(spark, folder, steps=3, width=20).collect()
    assert wide.steps[1] == [float(i) for i in range(20, 40)]
    with pytest.raises(ValueError, match="60"):
        prepare.sequence_view(spark, folder, steps=7, width=8)
    first = prepare.first_batch_examples(spark, folder, n=5).orderBy("position").collect()
    assert [(r.position, r.line_id, r.features[0]) for r in first] == [(0, 0, 0.0), (1, 2, 2.0), (2, 4, 4.0), (3, 6, 6.0), (4, 1, 1.0)]


def test_training_order_is_numbered_once(spark, folder):
    found = {(r.line_id, r.batch_id, r.worker, r.round) for r in prepare.shard_batches(spark, folder).collect()}
    assert found == {(1, 0, 0, 0)}
    assert R.DIGITS.num_features == 784
