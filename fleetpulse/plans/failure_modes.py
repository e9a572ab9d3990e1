"""Which failure mode is a machine heading for? Learned from the readings before failures.

Each failure is described by the level of every sensor channel while the machine degraded,
and by how far it departed from the machine's own earlier level, since machines differ in
what is normal. A failure is then given the mode whose failures look most like it on
average, on other machines only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import dec
from ..functions.timebuckets import reading_date
from ..sources.schemas import CHANNELS
from ..sources.tables import FleetTables

#: Added to a feature's spread, so that one that hardly moves decides nothing.
LEAST_SPREAD = 0.001


def signatures(tel: DataFrame, fail: DataFrame) -> DataFrame:
    """Two rows per failure and channel: its mean while the machine degraded, and that mean
    relative to the one of all days before.

    Readings are reduced to sums per machine and day before they meet the failures.
    Failures without a reading while degrading, or with an unknown machine, day or mode, are
    left out; repeated ones count once. A value is null if the channel has no readings for it.
    """
    days = (
        tel.where("timestamp is not null and machine_id is not null")
        .groupBy("machine_id", reading_date("timestamp").alias("day"))
        .agg(*[f(c).alias(f"{name}_{c}") for c in CHANNELS for name, f in (("sum", F.sum), ("n", F.count))])
    )
    known = fail.dropDuplicates(["failure_event_id"]).select(
        "failure_event_id", "machine_id", "failure_timestamp", "degradation_start_timestamp", "failure_mode"
    )
    degrading = F.col("day") >= F.col("degradation_start_timestamp")

    def mean(c: str, rows):
        total, n = (F.sum(F.when(rows, F.col(f"{part}_{c}"))) for part in ("sum", "n"))
        return F.try_divide(total.cast("double"), n)

    features = {c: mean(c, degrading) for c in CHANNELS}
    features |= {f"{c} departure": F.try_divide(mean(c, degrading), mean(c, ~degrading)) - 1 for c in CHANNELS}
    return (
        known.dropna()
        .join(days, "machine_id")
        .where(F.col("day") < F.col("failure_timestamp"))
        .groupBy("failure_event_id", "machine_id", "failure_mode")
        .agg(
            F.count_if(degrading).alias("days"),
            # Decimals, so that taking a machine's own failures out of a sum is exact.
            F.array(
                *[F.struct(F.lit(name).alias("feature"), v.cast(dec(12, 4)).alias("value")) for name, v in features.items()]
            ).alias("features"),
        )
        .where("days > 0")
        .select("failure_event_id", "machine_id", "failure_mode", F.inline("features"))
    )


def failure_signature_model(tel: DataFrame, fail: DataFrame) -> DataFrame:
    """Per failure, the recorded mode and the one its readings point to.

    The distance to a mode is measured per feature in units of its spread over all
    failures of other machines. Ties go to the first mode by name. Without failures on
    another machine the prediction is null.
    """
    seen = signatures(tel, fail)
    square = (F.col("value") * F.col("value")).cast(dec(24, 8))

    def sums(prefix: str):
        return [
            F.count(F.lit(1)).alias(f"{prefix}_failures"),
            F.count("value").alias(f"{prefix}_n"),
            F.coalesce(F.sum("value"), F.lit(0)).cast(dec(28, 4)).alias(f"{prefix}_sum"),
            F.coalesce(F.sum(square), F.lit(0)).cast(dec(36, 8)).alias(f"{prefix}_squares"),
        ]

    guess = F.col("failure_mode").alias("guess")
    # One row per failure mode and feature, however many failures there are.
    every = F.broadcast(seen.groupBy(guess, "feature").agg(*sums("all")))
    own = seen.groupBy("machine_id", guess, "feature").agg(*sums("own"))
    rest = {
        name: F.col(f"all_{name}") - F.coalesce(F.col(f"own_{name}"), F.lit(0)) for name in ("failures", "n", "sum", "squares")
    }
    modes = Window.partitionBy("failure_event_id", "feature")
    total = {name: F.sum(name).over(modes).cast("double") for name in ("n", "sum", "squares")}
    mean = F.try_divide(total["sum"], total["n"])
    spread = F.try_divide(total["squares"], total["n"]) - mean * mean + F.lit(LEAST_SPREAD**2)
    usual = F.coalesce(F.try_divide(F.col("sum").cast("double"), F.col("n")), F.lit(0.0))
    away = F.col("value").cast("double") - usual
    return (
        seen.join(every, "feature")
        .join(own, ["machine_id", "guess", "feature"], "left")
        .withColumns(rest)
        .withColumn("distance", F.coalesce(away * away / spread, F.lit(0.0)))
        .groupBy("failure_event_id", "machine_id", "failure_mode", "guess")
        .agg(F.round(F.sum("distance"), 6).alias("distance"), F.max("failures").alias("failures"))
        .groupBy("failure_event_id", "machine_id", "failure_mode")
        .agg(F.min(F.when(F.col("failures") > 0, F.struct("distance", "guess")))["guess"].alias("predicted_mode"))
    )


def run_failure_signature_model(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = FleetTables.read(spark, source_dir)
    return failure_signature_model(tables.telemetry, tables.failures)
