"""Text reports of an evaluation: summary metrics, per-class metrics and the confusion matrix.

The inputs are the small per-class and ``K x K`` tables an evaluation produces, so they are
bounded by the number of classes, never by the number of scored rows.  The rendered lines
become a one-column DataFrame and are written with Spark's text writer into a folder the
caller names (created if it does not exist).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fmt(x) -> str:
    return "NULL" if x is None else f"{x:.6f}"


def render_report(title: str, summary: dict, per_class: list[dict], matrix: list[list[int]]) -> list[str]:
    """Lines of a plain-text evaluation report.

    ``summary`` holds ``n, accuracy, macro_precision, macro_recall, macro_f1``; ``per_class``
    one dict per class in class order; ``matrix[actual][predicted]`` the counts.
    """
    k = len(matrix)
    lines = [
        f"Evaluation of {title}",
        f"Examples: {summary.get('n', 0)}",
        f"Accuracy: {_fmt(summary.get('accuracy'))}",
        f"Macro precision: {_fmt(summary.get('macro_precision'))}",
        f"Macro recall: {_fmt(summary.get('macro_recall'))}",
        f"Macro F1: {_fmt(summary.get('macro_f1'))}",
        "",
        "class  support  tp  fp  fn  tn  precision  recall  f1",
    ]
    for row in per_class:
        lines.append(
            f"{row['class']}  {row['support']}  {row['tp']}  {row['fp']}  {row['fn']}  {row['tn']}  "
            f"{_fmt(row['precision'])}  {_fmt(row['recall'])}  {_fmt(row['f1'])}"
        )
    lines += ["", "Confusion matrix (rows: actual class, columns: predicted class)"]
    width = max([len(str(v)) for r in matrix for v in r] + [len(str(k - 1)), 1])
    lines.append(" " * (width + 1) + " ".join(str(c).rjust(width) for c in range(k)))
    for a, r in enumerate(matrix):
        lines.append(str(a).rjust(width) + " " + " ".join(str(v).rjust(width) for v in r))
    return lines


def report_lines(title: str, confusion: DataFrame, per_class: DataFrame, summary: DataFrame) -> list[str]:
    """Gather the (class-bounded) metric tables of one evaluation and render them."""
    cells = confusion.select("actual", "predicted", "n").collect()
    k = max([int(r["actual"]) for r in cells] + [int(r["predicted"]) for r in cells] + [-1]) + 1
    matrix = [[0] * k for _ in range(k)]
    for r in cells:
        matrix[int(r["actual"])][int(r["predicted"])] = int(r["n"])
    rows = sorted((r.asDict() for r in per_class.collect()), key=lambda d: d["class"])
    summ = summary.collect()
    return render_report(title, summ[0].asDict() if summ else {}, rows, matrix)


def write_lines(spark: SparkSession, lines: list[str], folder: str) -> DataFrame:
    """Write ``lines`` as a text table into ``folder`` and return them as ``line_no, line``.

    A report has a few dozen lines, so one output file keeps it readable in order.
    """
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no int, line string")
    df.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(folder)
    return df
