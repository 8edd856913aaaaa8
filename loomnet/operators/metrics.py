"""Classification metrics as aggregations over Spark tables.

The unit everything is built from is a long-format confusion table
``group..., actual, predicted, n`` with every cell of the ``K x K`` grid present (zeros
included).  Counting is a partial-then-final hash aggregate, so the work done per row is one
map-side increment; every later step runs on the small ``K x K`` table.

Definitions: precision ``TP/(TP+FP)``, recall ``TP/(TP+FN)``, F1 ``2TP/(2TP+FP+FN)``; a zero
denominator gives NULL, and macro means skip NULLs.  Averages are unweighted (not by support).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_FLOOR = 1e-15


def argmax(arr: Column) -> Column:
    """0-based index of the largest element; ties go to the lowest index."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def class_grid(groups: DataFrame, num_classes: Column | int, names: Sequence[str] = ("actual", "predicted")) -> DataFrame:
    """Every ``(actual, predicted)`` pair in ``0..K-1`` for each row of ``groups``.

    ``num_classes`` may be a column of ``groups`` so each group gets its own ``K``.  The
    grid is generated with ``explode(sequence(...))``, so no join is needed to build it.
    """
    k = num_classes if isinstance(num_classes, Column) else F.lit(num_classes)
    out = groups
    for name in names:
        out = out.withColumn(name, F.explode(F.sequence(F.lit(0), k - 1)))
    return out


def confusion_matrix(
    scored: DataFrame,
    num_classes: Column | int,
    group_cols: Sequence[str] = (),
    actual: str = "actual",
    predicted: str = "predicted",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Counts of ``(actual, predicted)`` per group, zeros included.

    ``groups`` lists the groups to report (with a ``num_classes`` column when ``num_classes``
    is a column); by default it is a single empty group.
    """
    g = list(group_cols)
    counts = scored.groupBy(*g, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    if groups is None:
        if g:
            raise ValueError("pass the groups table when grouping")
        groups = scored.sparkSession.range(1).select()
    grid = class_grid(groups, num_classes).select(*g, "actual", "predicted")
    return (
        grid.join(counts, on=[*g, "actual", "predicted"], how="left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
        .select(*g, "actual", "predicted", "n")
    )


def class_metrics(confusion: DataFrame, group_cols: Sequence[str] = (), class_col: str = "class") -> DataFrame:
    """Per group and class: support, tp, fp, fn, tn, precision, recall, f1.

    Each cell contributes once as its actual class and once as its predicted class; one
    aggregation over those contributions gives every count, and a window over the (tiny)
    per-group result gives the group total for ``tn``.
    """
    g = list(group_cols)
    roles = F.array(
        F.struct(
            F.col("actual").alias("c"),
            F.col("n").alias("support"),
            F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp"),
            F.lit(0).cast("long").alias("pred_n"),
        ),
        F.struct(
            F.col("predicted").alias("c"),
            F.lit(0).cast("long").alias("support"),
            F.lit(0).cast("long").alias("tp"),
            F.col("n").alias("pred_n"),
        ),
    )
    per_class = (
        confusion.select(*g, F.inline(roles))
        .groupBy(*g, "c")
        .agg(F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("pred_n").alias("pred_n"))
    )
    total = F.sum("support").over(Window.partitionBy(*g)) if g else F.sum("support").over(Window.partitionBy())
    tp, support, pred_n = F.col("tp"), F.col("support"), F.col("pred_n")
    fp = pred_n - tp
    fn = support - tp
    out = per_class.select(
        *g,
        F.col("c").cast("int").alias(class_col),
        support.cast("long").alias("support"),
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        fn.cast("long").alias("fn"),
        (total - tp - fp - fn).cast("long").alias("tn"),
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
        F.try_divide((2 * tp).cast("double"), (2 * tp + fp + fn).cast("double")).alias("f1"),
    )
    return out


def summary_metrics(per_class: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: n, accuracy and macro precision, recall and F1 from :func:`class_metrics`."""
    g = list(group_cols)
    agg = per_class.groupBy(*g).agg(
        F.sum("support").cast("long").alias("n"),
        F.sum("tp").alias("_tp"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )
    return agg.select(
        *g,
        "n",
        F.try_divide(F.col("_tp").cast("double"), F.col("n").cast("double")).alias("accuracy"),
        "macro_precision",
        "macro_recall",
        "macro_f1",
    )


def true_class_nll(probs: Column, label: Column) -> Column:
    """``-ln(max(p[label], 1e-15))`` with 0-based labels."""
    return -F.log(F.greatest(F.element_at(probs, label + 1), F.lit(LOG_FLOOR)))


def log_loss(scored: DataFrame, probs: str = "probs", label: str = "label", group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean negative log-likelihood of the true class, per group."""
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(true_class_nll(F.col(probs), F.col(label))).alias("log_loss")
    )


def top_cells(confusion: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent off-diagonal cells per group (ties: smaller actual, then predicted)."""
    g = list(group_cols)
    w = Window.partitionBy(*g).orderBy(F.col("n").desc(), F.col("actual").asc(), F.col("predicted").asc())
    return (
        confusion.filter((F.col("actual") != F.col("predicted")) & (F.col("n") > 0))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )
