"""Is the anomaly rate of machines on other hydraulic fluids different by more than chance?

Each fluid's machines are redrawn many times from the fluid's own machines, and the middle
95% of the differences to mineral oil that come out is the interval. Rates have four
decimals, so the machines of a fluid are a histogram of at most 10,001 values, however many
there are, and a redraw is one draw of counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import greatest_per_machine
from ..sources.tables import FleetTables
from .health import anomaly_rate_per_machine
from .telemetry import timed_readings

REFERENCE_FLUID = "mineral_oil"
DRAWS, SEED = 20_000, 20240101
#: Counts held at once while drawing.
HELD_COUNTS = 4_000_000

EFFECT_DDL = (
    "fluid_type string, machines long, mineral_machines long, difference double, lower_limit double, upper_limit double"
)


def redrawn_means(values: np.ndarray, counts: np.ndarray, draws: int, seed: list[int]) -> np.ndarray:
    """Means of ``draws`` samples with replacement, each as large as the group."""
    number, generator, means = int(counts.sum()), np.random.default_rng(seed), []
    step = max(1, HELD_COUNTS // len(values))
    for start in range(0, draws, step):
        drawn = generator.multinomial(number, counts / number, size=min(step, draws - start))
        means.append(drawn @ values / number)
    return np.concatenate(means)


def _rates_and_machines(histogram: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([x["rate"] for x in histogram]), np.array([x["machines"] for x in histogram])


def fluid_effect_interval(rates: DataFrame, equip: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Difference of each fluid's mean anomaly rate to mineral oil's, with its 95% interval.

    ``rates`` has one anomaly rate per registered machine; machines without one are left
    out. A rerun gives the same limits. Without machines on mineral oil there is no
    difference.
    """
    fluids = greatest_per_machine(equip, "fluid_type").where(F.col("fluid_type").isNotNull())
    known = rates.where(F.col("anomaly_rate").isNotNull()).join(fluids, "machine_id")
    counts = known.groupBy("fluid_type", F.col("anomaly_rate").cast("double").alias("rate")).agg(
        F.count(F.lit(1)).alias("machines")
    )
    histogram = F.sort_array(F.collect_list(F.struct("rate", "machines"))).alias("histogram")
    groups = counts.groupBy("fluid_type").agg(histogram)
    # One row of bounded size, whether or not any machine runs on mineral oil.
    mineral = counts.where(F.col("fluid_type") == REFERENCE_FLUID).agg(histogram.alias("mineral"))
    others = groups.where(F.col("fluid_type") != REFERENCE_FLUID).join(F.broadcast(mineral))

    def effects(frames):
        for frame in frames:
            rows = []
            for fluid, own, base in zip(frame["fluid_type"], frame["histogram"], frame["mineral"], strict=True):
                (values, numbers), (base_values, base_numbers) = _rates_and_machines(own), _rates_and_machines(base)
                row = [fluid, int(numbers.sum()), int(base_numbers.sum()), None, None, None]
                if len(base_values):
                    drawn = redrawn_means(values, numbers, draws, [SEED, 1]) - redrawn_means(
                        base_values, base_numbers, draws, [SEED, 2]
                    )
                    row[3] = float(values @ numbers / row[1] - base_values @ base_numbers / row[2])
                    row[4:] = np.quantile(drawn, [0.025, 0.975], method="closest_observation").tolist()
                rows.append(row)
            yield pd.DataFrame(rows, columns=["fluid_type", "machines", "mineral_machines", "difference", "lower_limit", "upper_limit"])

    return others.mapInPandas(effects, EFFECT_DDL)


def run_fluid_effect_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = FleetTables.read(spark, source_dir)
    rates = anomaly_rate_per_machine(timed_readings(tables.telemetry), tables.equipment)
    return fluid_effect_interval(rates, tables.equipment)
