"""Labelled numeric records from CSV line tables.

A line table has one row per line of a headerless CSV file
(``line_id, file_name, line_no, line, written_at, landed_at``).  A well-formed line holds the
feature values and then the class label, comma-separated.  Files can land more than once, so
every job first keeps one landing per ``(file_name, line_no)``.

Validation is done with built-in column expressions (split, one anchored regex, array cast),
so it runs inside whole-stage code generation on the executors and
never touches Python.  Every kept line ends up either as an example or in the quarantine
with the first rule it breaks:

1. ``field_count`` - after removing one trailing CR, splitting on commas does not give
   exactly ``F + 1`` fields (empty lines and other delimiters fall here);
2. ``bad_value``   - some feature field, trimmed of blanks and tabs, is not an ASCII decimal
   number with a finite double value;
3. ``bad_label``   - the last field is not a whole number in ``0..K-1`` (``2.0`` is 2).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomnet.sources.tables import read_table

# An ASCII decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; blanks and tabs around it are allowed.
NUMBER = r"[ \t]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*"
# ``\z`` is the absolute end of the text, so a trailing newline never sneaks through.
NUMBER_PATTERN = rf"^{NUMBER}\z"
# All that feature fields may hold; a cast of such text succeeds for decimal numbers only.
NUMBER_CHARACTERS = r"\A[0-9eE.+\-, \t]*+\z"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"
REASON_BAD_LABEL = "bad_label"
REASONS = (REASON_FIELD_COUNT, REASON_BAD_VALUE, REASON_BAD_LABEL)


@dataclass(frozen=True)
class RecordFormat:
    """Positional schema of one kind of record file."""

    dataset: str
    table: str
    num_features: int
    num_classes: int


DIGITS = RecordFormat("digits", "digit_lines", 784, 10)
SIGNALS = RecordFormat("signals", "signal_lines", 60, 6)
MEASURES = RecordFormat("measures", "measure_lines", 4, 3)
FORMATS = (DIGITS, SIGNALS, MEASURES)


def read_lines(spark: SparkSession, data_dir: str, fmt: RecordFormat) -> DataFrame:
    return read_table(spark, data_dir, fmt.table)


def dataset_of(file_name: Column) -> Column:
    """First path segment of a file name (``digits``, ``signals``, ``measures``)."""
    return F.element_at(F.split(file_name, "/"), 1)


def split_of(file_name: Column) -> Column:
    """Second path segment of a file name (``train`` or ``test``)."""
    return F.element_at(F.split(file_name, "/"), 2)


def collapse_relandings(lines: DataFrame, keep: str = "first") -> DataFrame:
    """One row per ``(file_name, line_no)``.

    ``keep="first"`` keeps the earliest landing (ties: smallest ``line_id``); ``"latest"``
    keeps the latest landing (ties: largest ``line_id``).  The filter on ``row_number() = 1``
    lets Spark insert a partial window-group limit before the shuffle, so repeated copies are
    dropped map-side.  Keys are hashed on both columns, so a large file spreads over tasks.
    """
    if keep == "first":
        order = [F.col("landed_at").asc(), F.col("line_id").asc()]
    elif keep == "latest":
        order = [F.col("landed_at").desc(), F.col("line_id").desc()]
    else:
        raise ValueError(f"keep must be 'first' or 'latest', not {keep!r}")
    w = Window.partitionBy("file_name", "line_no").orderBy(*order)
    return lines.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def validate_lines(lines: DataFrame, fmt: RecordFormat, line_col: str = "line") -> DataFrame:
    """Append ``reason`` (NULL when valid), ``features array<double>`` and ``label int``.

    ``features`` and ``label`` are NULL for invalid lines.  All other columns pass through.
    Most lines are also the inside of a JSON array of numbers, which Spark reads several times faster than
    it casts text.  Other lines are split, and the cast must give a value for every field.  Either
    way the text may hold only the characters of decimal numbers, and no pattern or lambda runs per
    field.  Values have a column of their own, so each line is read once for all checks.
    """
    n_feat, n_cls = fmt.num_features, fmt.num_classes
    line = F.col(line_col)
    staged = lines.withColumn("_body", F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line))
    # JSON has no sign for an integer zero, so -0 would lose its own.
    plain = F.col("_body").rlike(NUMBER_CHARACTERS) & ~F.contains("_body", F.lit("-0"))
    numbers = F.when(plain, F.from_json(F.concat(F.lit("["), "_body", F.lit("]")), "array<double>"))
    staged = staged.withColumn("_numbers", numbers)
    known = F.coalesce(F.size("_numbers") == n_feat + 1, F.lit(False))
    staged = staged.withColumn("_fields", F.when(~known, F.split("_body", ",", -1)))
    n_ok = known | (F.size("_fields") == n_feat + 1)
    cast = F.slice("_fields", 1, n_feat).try_cast("array<double>")
    label_text = F.element_at("_fields", n_feat + 1)
    cast_label = F.when(label_text.rlike(NUMBER_PATTERN), label_text.try_cast("double"))
    staged = staged.withColumn("_vals", F.when(known, F.slice("_numbers", 1, n_feat)).when(n_ok, cast)).withColumn(
        "_label", F.when(known, F.element_at("_numbers", n_feat + 1)).when(n_ok, cast_label)
    )
    numeric = known | F.substring_index("_body", ",", n_feat).rlike(NUMBER_CHARACTERS)
    # A search that finds nothing is false only in an array without NULL, so these find failed casts too.
    finite = ~F.array_contains("_vals", float("inf")) & ~F.array_contains("_vals", float("-inf"))
    values_ok = numeric & F.coalesce(finite, F.lit(False))
    lab = F.col("_label")
    label_ok = lab.isNotNull() & (lab == F.floor(lab)) & (lab >= 0) & (lab <= n_cls - 1)
    reason = (
        F.when(~n_ok, F.lit(REASON_FIELD_COUNT))
        .when(~values_ok, F.lit(REASON_BAD_VALUE))
        .when(~label_ok, F.lit(REASON_BAD_LABEL))
    )
    staged = staged.withColumn("_reason", reason)
    valid = F.col("_reason").isNull()
    # The outcome leaves through a one-element ``inline``: a later filter on ``reason`` then
    # stays above the generator instead of being pushed below the projections, where it
    # would run the whole validation a second time.
    outcome = F.struct(
        F.col("_reason").alias("reason"),
        F.when(valid, F.col("_vals")).alias("features"),
        F.when(valid, F.col("_label").cast("int")).alias("label"),
    )
    keep = [c for c in lines.columns if c not in ("reason", "features", "label")]
    return staged.select(*keep, F.inline(F.array(outcome)))


EXAMPLE_COLUMNS = ("line_id", "file_name", "line_no", "features", "label")
QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "line", "reason")


def checked_lines(lines: DataFrame, fmt: RecordFormat, *extra: str) -> DataFrame:
    """Kept (first-landed) lines with their validation outcome and the columns ``extra`` of the lines."""
    kept = collapse_relandings(lines.select("line_id", "file_name", "line_no", "line", "landed_at", *extra))
    return validate_lines(kept, fmt)


def examples_from(checked: DataFrame, *extra: str) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(*EXAMPLE_COLUMNS, *extra)


def week_of(time: Column) -> Column:
    """The Monday of the week in which a time lies, in UTC whatever the session's time zone."""
    day = F.floor(F.unix_micros(time) / (86_400 * 1_000_000))
    return F.date_from_unix_date((F.floor((day + 3) / 7) * 7 - 3).cast("int"))


def quarantine_from(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_examples(lines: DataFrame, fmt: RecordFormat) -> DataFrame:
    """Valid examples ``line_id, file_name, line_no, features, label``, one per kept file line."""
    return examples_from(checked_lines(lines, fmt))


def quarantine(lines: DataFrame, fmt: RecordFormat) -> DataFrame:
    """Kept lines that break the record contract, with the first failing rule."""
    return quarantine_from(checked_lines(lines, fmt))


def under(df: DataFrame, prefix: str) -> DataFrame:
    """Rows whose ``file_name`` starts with ``prefix`` (compared exactly)."""
    return df.filter(F.col("file_name").startswith(prefix))


def write_examples(examples: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an examples table as Parquet."""
    examples.write.mode(mode).parquet(path)


def write_quarantine(rejects: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the quarantine table, partitioned by reason so each rule's rejects sit together."""
    rejects.write.mode(mode).partitionBy("reason").parquet(path)
