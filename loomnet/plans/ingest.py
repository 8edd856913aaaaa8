"""Jobs that turn CSV line tables into examples and report on the quality of the input.

Every job keeps one landing per ``(file_name, line_no)`` first, then applies the record
contract of :mod:`loomnet.sources.records`.  Counting jobs aggregate per file or per key with
partial (map-side) aggregation; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomnet.session import work_dir
from loomnet.sources import records as R
from loomnet.sources.csv_files import read_csv_lines

DAY_MICROS = 86_400 * 1_000_000


def parse_examples_job(spark: SparkSession, data_dir: str, fmt: R.RecordFormat) -> DataFrame:
    """Valid examples of one line table: ``line_id, file_name, line_no, features, label``."""
    return R.parse_examples(R.read_lines(spark, data_dir, fmt), fmt)


def quarantine_job(spark: SparkSession, data_dir: str, fmt: R.RecordFormat) -> DataFrame:
    """Rejected lines of one line table with the first rule each breaks."""
    return R.quarantine(R.read_lines(spark, data_dir, fmt), fmt)


def write_examples_table(spark: SparkSession, data_dir: str, fmt: R.RecordFormat, out_dir: str | None) -> DataFrame:
    """Write the valid examples into ``out_dir``, a new folder, and read them back."""
    path = out_dir or work_dir(spark, f"{fmt.dataset}-examples")
    R.write_examples(parse_examples_job(spark, data_dir, fmt), path, "errorifexists")
    return spark.read.parquet(path)


def write_quarantine_table(spark: SparkSession, data_dir: str, fmt: R.RecordFormat, out_dir: str | None) -> DataFrame:
    """Write the rejected lines into ``out_dir``, a new folder, and read them back."""
    path = out_dir or work_dir(spark, f"{fmt.dataset}-quarantine")
    rejects = quarantine_job(spark, data_dir, fmt)
    R.write_quarantine(rejects, path, "errorifexists")
    return spark.read.schema(rejects.schema).parquet(path)


def parse_digit_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Examples table of the digit lines."""
    return write_examples_table(spark, data_dir, R.DIGITS, out_dir)


def parse_signal_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Examples table of the signal lines."""
    return write_examples_table(spark, data_dir, R.SIGNALS, out_dir)


def parse_measure_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Examples table of the measure lines."""
    return write_examples_table(spark, data_dir, R.MEASURES, out_dir)


def quarantine_digit_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Table of rejected digit lines, with reasons."""
    return write_quarantine_table(spark, data_dir, R.DIGITS, out_dir)


def quarantine_signal_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Table of rejected signal lines, with reasons."""
    return write_quarantine_table(spark, data_dir, R.SIGNALS, out_dir)


def quarantine_measure_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Table of rejected measure lines, with reasons."""
    return write_quarantine_table(spark, data_dir, R.MEASURES, out_dir)


def examples_of_folder(
    spark: SparkSession, folder: str, fmt: R.RecordFormat, skip_lines: int = 0, delimiter: str = ",", out_dir: str | None = None
) -> DataFrame:
    """Valid examples of a folder of headerless CSV files; valid and rejected lines are written below ``out_dir``.

    A file can't land twice in a folder, so every line is kept and only validated.
    """
    out = out_dir or work_dir(spark, f"{fmt.dataset}-folder")
    checked = R.validate_lines(read_csv_lines(spark, folder, skip_lines, delimiter), fmt).persist()
    try:
        R.write_quarantine(R.quarantine_from(checked), f"{out}/quarantine")
        R.write_examples(R.examples_from(checked), f"{out}/examples")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{out}/examples")


def split_examples(spark: SparkSession, data_dir: str, fmt: R.RecordFormat, split: str) -> DataFrame:
    """Valid examples of one split (``train`` or ``test``) of a dataset."""
    return R.under(parse_examples_job(spark, data_dir, fmt), f"{fmt.dataset}/{split}/")


def _file_counts(spark: SparkSession, data_dir: str, fmt: R.RecordFormat) -> DataFrame:
    raw = R.read_lines(spark, data_dir, fmt)
    per_file_raw = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    checked = R.checked_lines(raw, fmt)
    reason = F.col("reason")
    per_file_checked = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("valid"),
        *[F.count(F.when(reason == r, 1)).alias(r) for r in R.REASONS],
    )
    return per_file_raw.join(per_file_checked, "file_name", "left")


def file_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input file over the three line tables: rows, lines, valid and rejects by reason."""
    parts = [_file_counts(spark, data_dir, fmt) for fmt in R.FORMATS]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = ["rows", "lines", "valid", *R.REASONS]
    merged = union.groupBy("file_name").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in counts],
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return merged.select(
        R.dataset_of(F.col("file_name")).alias("dataset"), "file_name", *counts, "first_landed_at", "last_landed_at"
    )


def dedupe_relanded_lines(spark: SparkSession, data_dir: str, fmt: R.RecordFormat = R.DIGITS) -> DataFrame:
    """One row per file line: the earliest landing (ties: smallest ``line_id``) and its copy count.

    A grouped ``min_by`` over ``(landed_at, line_id)`` keeps only one candidate per key and
    map partition before the shuffle; the copy count rides in the same aggregate.
    """
    lines = R.read_lines(spark, data_dir, fmt)
    first = F.min_by(F.struct("line_id", "line", "landed_at"), F.struct("landed_at", "line_id"))
    return lines.groupBy("file_name", "line_no").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies")).select(
        "file_name", "line_no", "_f.line_id", "_f.line", "_f.landed_at", "copies"
    )


def late_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with lines that landed more than a day after the file was written."""
    parts = []
    for fmt in R.FORMATS:
        lines = R.read_lines(spark, data_dir, fmt)
        delay = F.unix_micros("landed_at") - F.unix_micros("written_at")
        parts.append(
            lines.groupBy("file_name").agg(
                F.min("written_at").alias("written_at"),
                F.count(F.when(delay > DAY_MICROS, 1)).alias("late_rows"),
                F.max(delay).alias("_max_delay"),
            )
        )
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.filter(F.col("late_rows") > 0).select(
        R.dataset_of(F.col("file_name")).alias("dataset"),
        "file_name",
        "written_at",
        F.col("late_rows").cast("long"),
        F.floor(F.col("_max_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def approx_distinct_lines(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct line texts per line table.

    The sketch is merged map-side, so the cost is one pass and a few kilobytes per task.
    """
    parts = [
        R.read_lines(spark, data_dir, fmt).agg(
            F.lit(fmt.table).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("line", rsd).alias("distinct_lines"),
        )
        for fmt in R.FORMATS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "table_name", F.col("rows").cast("long"), F.col("distinct_lines").cast("long")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid examples per dataset, split and class, with their share.

    Every class of both splits has a row, also where no file of a split has landed.
    """
    cells = [(fmt.dataset, split, label) for fmt in R.FORMATS for split in ("train", "test") for label in range(fmt.num_classes)]
    grid = spark.createDataFrame(cells, "dataset string, split string, label int")
    parts = [
        parse_examples_job(spark, data_dir, fmt)
        .groupBy(R.dataset_of(F.col("file_name")).alias("dataset"), R.split_of(F.col("file_name")).alias("split"), "label")
        .agg(F.count(F.lit(1)).alias("n"))
        for fmt in R.FORMATS
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    total = F.sum(n).over(Window.partitionBy("dataset", "split"))
    return grid.join(counts, ["dataset", "split", "label"], "left").select(
        "dataset", "split", "label", n.alias("n"), F.try_divide(n.cast("double"), total.cast("double")).alias("share")
    )


def _valid_with_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        parse_examples_job(spark, data_dir, fmt).select(
            F.lit(fmt.dataset).alias("dataset"),
            R.split_of(F.col("file_name")).alias("split"),
            "line_id",
            # Two hashes with different starts, 128 bits, stand for the values; both take -0.0 for 0.0.
            F.struct(F.xxhash64("features"), F.xxhash64(F.lit(1), "features")).alias("features"),
            "label",
        )
        for fmt in R.FORMATS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of at least two examples of a dataset with equal feature values.

    Examples are grouped by a 128-bit hash of their values, so no feature array is shuffled; the
    aggregate is partial, so a value that recurs very often is combined map-side.
    """
    ex = _valid_with_dataset(spark, data_dir)
    groups = ex.groupBy("dataset", "features").agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("label").alias("labels"),
    )
    return groups.filter(F.col("n") >= 2).select("dataset", "first_line_id", "n", F.col("labels").cast("int"))


def train_test_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test examples whose features also occur among the training examples of the dataset.

    The training side is first reduced to one row per distinct feature vector (with its
    count and label set), so a vector repeated many times in training joins once.
    """
    ex = _valid_with_dataset(spark, data_dir)
    train = (
        ex.filter(F.col("split") == "train")
        .groupBy("dataset", "features", "label")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("dataset", "features")
        .agg(F.sum("_n").alias("train_matches"), F.collect_set("label").alias("_labels"))
    )
    test = ex.filter(F.col("split") == "test").select("dataset", "line_id", "features", "label")
    return test.join(train, ["dataset", "features"]).select(
        "dataset",
        "line_id",
        F.col("train_matches").cast("long"),
        F.array_contains("_labels", F.col("label")).alias("same_label"),
    )


# Valid measurement examples in DuckDB SQL over the raw line table, stating the record contract
# independently of the Spark expressions (used by the tests): first landing per file line, then
# exactly 5 fields after one trailing CR, 4 ASCII decimal features with finite values, and a
# whole-number label in 0..2.
PARSE_MEASURE_EXAMPLES_SQL = r"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, line_id) AS rn FROM measure_lines
  ) WHERE rn = 1
),
split AS (
  SELECT line_id, file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM kept
),
typed AS (
  SELECT line_id, file_name, line_no, f,
         list_transform(f, lambda x: regexp_full_match(x, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')) AS ok,
         list_transform(f, lambda x: TRY_CAST(trim(x, ' ' || chr(9)) AS DOUBLE)) AS v
  FROM split WHERE len(f) = 5
)
SELECT line_id, file_name, line_no, v[1:4] AS features, CAST(v[5] AS INTEGER) AS label
FROM typed
WHERE list_bool_and(ok) AND list_bool_and(list_transform(v[1:4], lambda x: isfinite(x)))
  AND v[5] = floor(v[5]) AND v[5] BETWEEN 0 AND 2
"""
