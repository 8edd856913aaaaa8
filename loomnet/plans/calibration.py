"""Temperature scaling of served models: make stated confidence match how often a model is right.

At temperature ``T`` a row's probabilities become ``p^(1/T)``, rescaled to sum to one.  One temperature per
model minimises the loss of its labelled scores.  The loss is convex in ``1/T``, and its slope needs only the
mean of each row's expected logarithm, so the minimum is found by narrowing an interval: one job sums the
slopes of all models at several places between their bounds, and the sign of the slope tells where to go on.
Only these sums reach the driver, a fixed number of them whatever the size of the log.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.operators.metrics import LOG_FLOOR
from loomnet.plans.served_scores import SERVED_MODELS, scores
from loomnet.session import work_dir

COOLEST, HOTTEST = 0.05, 20.0
PLACES = 17  # places at which one job sums the slopes; each job narrows the interval 16-fold
NARROW = 1e-7  # width, in ln(1/T), at which the search ends
FIT_SCHEMA = "model_name string, n long, temperature double, loss_before double, loss_after double"


def at_inverse(logs: Column, inverse: Column) -> Column:
    """Logarithms of the probabilities at temperature ``1 / inverse``, from the logarithms ``logs`` at 1."""
    top = F.array_max(logs)
    weights = F.transform(logs, lambda x: F.exp((x - top) * inverse))
    total = F.log(F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))
    return F.transform(logs, lambda x: (x - top) * inverse - total)


def slope(logs: Column, actual: Column, inverse: Column) -> Column:
    """Derivative of ``-ln q[actual]`` by the inverse temperature: the expected logarithm less the actual one."""
    expected = F.aggregate(F.zip_with(at_inverse(logs, inverse), logs, lambda q, x: F.exp(q) * x), F.lit(0.0), lambda a, b: a + b)
    return expected - F.element_at(logs, actual + 1)


def fit_temperatures(usable: DataFrame) -> dict[str, float]:
    """The best temperature of every model in ``model_name, actual, logs``; 1 where the loss never changes."""
    name = F.col("model_name")
    spread = F.max(F.array_max("logs") - F.array_min("logs"))
    varied = {r.model_name for r in usable.groupBy("model_name").agg(spread.alias("spread")).where("spread > 0").collect()}
    bounds = dict.fromkeys(varied, (-math.log(HOTTEST), -math.log(COOLEST)))
    while max((high - low for low, high in bounds.values()), default=0) > NARROW:
        places = {model: np.linspace(low, high, PLACES) for model, (low, high) in bounds.items()}
        inverses = F.create_map(*(F.lit(x) for model, at in places.items() for x in (model, np.exp(at).tolist())))
        slopes = [F.sum(slope(F.col("logs"), F.col("actual"), F.element_at("inverses", i + 1))) for i in range(PLACES)]
        rows = usable.where(name.isin(*varied)).withColumn("inverses", F.element_at(inverses, name))
        for model, *sums in rows.groupBy("model_name").agg(*slopes).collect():
            rising = next((i for i, total in enumerate(sums) if total > 0), PLACES)
            bounds[model] = tuple(places[model][[max(0, rising - 1), min(rising, PLACES - 1)]])
    return {model: math.exp(-sum(bounds[model]) / 2) if model in varied else 1.0 for model in SERVED_MODELS}


def calibrate_served_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fitted temperature of every served model, and its loss before and after.

    The corrected probabilities of all scores that have any, labelled or not, are written to
    ``<out>/corrected`` as ``score_id, model_name, probs``.
    """
    out = out_dir or work_dir(spark, "calibration")
    finite = F.forall("probs", lambda p: F.abs(p) < float("inf"))
    logs = F.transform("probs", lambda p: F.log(F.greatest(p, F.lit(LOG_FLOOR)))).alias("logs")
    scores(spark, data_dir).where(F.col("has_probs") & finite).select("score_id", "model_name", "usable", "actual", logs).write.parquet(f"{out}/logs")
    rows = spark.read.parquet(f"{out}/logs")
    usable = rows.where("usable")
    temperatures = fit_temperatures(usable)
    inverse = F.element_at(F.create_map(*(F.lit(x) for name, t in temperatures.items() for x in (name, 1 / t))), F.col("model_name"))
    corrected = F.transform(at_inverse(F.col("logs"), inverse), F.exp)
    rows.select("score_id", "model_name", corrected.alias("probs")).write.parquet(f"{out}/corrected")
    losses = [-F.avg(F.element_at(at_inverse(F.col("logs"), i), F.col("actual") + 1)) for i in (F.lit(1.0), inverse)]
    found = {name: (n, temperatures[name], *loss) for name, n, *loss in usable.groupBy("model_name").agg(F.count("*"), *losses).collect()}
    return spark.createDataFrame([(name, *found.get(name, (0, None, None, None))) for name in SERVED_MODELS], FIT_SCHEMA)
