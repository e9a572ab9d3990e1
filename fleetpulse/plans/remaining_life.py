"""Forecast of the hours a machine has left before it fails, from its pressure.

Pressure declines first and furthest before a failure. The forecast is a ridge regression on
how far the last day's mean pressure lies below a few levels, in bar and relative to the
machine's own history. A regression needs only sums of products, so each machine gets a model
of all other machines: the fleet's sums less its own.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..functions.numeric import dec
from ..operators.ordering import written_once
from ..sources.tables import FleetTables
from .telemetry import telemetry_hourly

#: Levels below which pressure counts as declined: in bar, and as shares of the machine's own mean.
LEVELS_BAR, LEVELS_OWN = (130, 120), (0.98, 0.95, 0.9)
#: Strength of the ridge penalty, in variances of a feature.
PENALTY = 0.01

FEATURES = [f"below_{bar}_bar" for bar in LEVELS_BAR] + [f"below_{round(100 * share)}_percent" for share in LEVELS_OWN]
TERMS = ["one", *FEATURES, "actual_rul"]
PAIRS = list(combinations_with_replacement(range(len(TERMS)), 2))


def pressure_declines(hourly: DataFrame) -> DataFrame:
    """Per machine and hour, the label and how far pressure lies below each level.

    Only the machine's hours up to this one count. Without pressure so far, nothing has
    declined.
    """
    machine = Window.partitionBy("machine_id").orderBy("hour")
    recent = F.avg("avg_pressure").over(machine.rangeBetween(-23, 0)).cast("double")
    usual = F.avg("avg_pressure").over(machine.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("double")

    def below(level: float, value):
        return F.coalesce(F.greatest(F.lit(float(level)) - value, F.lit(0.0)), F.lit(0.0))

    shortfalls = [below(level, F.col("recent")) for level in LEVELS_BAR]
    # In percent, which is about as wide a range as bar.
    shortfalls += [below(level, F.try_divide(F.col("recent"), F.col("usual"))) * 100 for level in LEVELS_OWN]
    hours = F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("hour_timestamp"))
    return (
        hourly.where("machine_id is not null")
        .withColumn("hour", hours)
        .withColumns({"recent": recent, "usual": usual})
        .select(
            "machine_id", "hour_timestamp", F.col("avg_rul_hours").alias("actual_rul"),
            # Decimals, so that taking a machine's own hours out of a sum is exact.
            *[F.round(value, 4).cast(dec(12, 4)).alias(name) for name, value in zip(FEATURES, shortfalls, strict=True)],
        )
    )


def regression(products: np.ndarray) -> list[float] | None:
    """Intercept and weights from the sums of products of all ``PAIRS`` of terms."""
    sums = np.zeros((len(TERMS), len(TERMS)))
    for (i, j), value in zip(PAIRS, products, strict=True):
        sums[i, j] = sums[j, i] = value
    if sums[0, 0] == 0:
        return None
    means = sums[0] / sums[0, 0]
    covariance = sums / sums[0, 0] - np.outer(means, means)
    inner = covariance[1:-1, 1:-1]
    # A feature that never varies gets no weight.
    weights = np.linalg.lstsq(inner + PENALTY * np.diag(np.diag(inner)), covariance[1:-1, -1], rcond=1e-10)[0]
    return [float(means[-1] - weights @ means[1:-1]), *weights.tolist()]


@F.pandas_udf(ArrayType(DoubleType()))
def fitted(products: pd.Series) -> pd.Series:
    return products.map(regression)


def remaining_life_forecast(hourly: DataFrame) -> DataFrame:
    """Per machine and hour, the mean labelled remaining life and its forecast, 0 or more.

    Hours without a label, as no failure followed, get a forecast too. It is null only if
    no other machine has a label.
    """
    hours = written_once(pressure_declines(hourly))
    terms = [F.lit(1).cast(dec(12, 4)), *[F.col(c) for c in FEATURES], F.col("actual_rul").cast(dec(12, 4))]
    labelled = F.col("actual_rul").isNotNull()
    names = [f"s{i}_{j}" for i, j in PAIRS]
    own = hours.groupBy("machine_id").agg(
        *[
            F.coalesce(F.sum(F.when(labelled, (terms[i] * terms[j]).cast(dec(26, 8)))), F.lit(0)).cast(dec(36, 8)).alias(name)
            for name, (i, j) in zip(names, PAIRS, strict=True)
        ]
    )
    fleet = own.agg(*[F.sum(name).alias(f"all_{name}") for name in names])
    others = F.array(*[(F.col(f"all_{name}") - F.col(name)).cast("double") for name in names])
    # The fleet's sums are one row.
    models = own.join(F.broadcast(fleet)).select("machine_id", fitted(others).alias("model"))
    forecast = F.col("model")[0]
    for place, name in enumerate(FEATURES, start=1):
        forecast = forecast + F.col("model")[place] * F.col(name).cast("double")
    return hours.join(models, "machine_id").select(
        "machine_id", "hour_timestamp", "actual_rul",
        F.when(F.col("model").isNotNull(), F.greatest(forecast, F.lit(0.0))).alias("predicted_rul"),
    )


def run_remaining_life_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return remaining_life_forecast(telemetry_hourly(FleetTables.read(spark, source_dir).telemetry))
