"""Sensor-health measures over the filled telemetry.

Every measure reads ``telemetry_cleaned`` rows: readings with a timestamp,
repeats counted, with dropouts filled. Measures that use only the flags and
labels (anomaly, dropout, RUL, shift, failure mode), which the fill passes
through unchanged, read the timed readings directly and skip the fill.

``of`` says what the rows are: single readings, or summaries per machine, day, shift
and failure mode.

Per-machine results list every registered machine, matched exactly; fleet
results include orphan and null machine ids.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.aggregates import READINGS, Readings
from ..functions.numeric import dec, exact_mean, ratio_of_counts, ratio_of_decimals
from ..functions.sqltext import sql_mean, sql_rounded_quotient
from ..functions.timebuckets import day_start, hour_start
from ..operators.keys import attach, greatest_per_machine, registered_machines
from ..operators.ordering import small_rank
from ..sources.schemas import EQUIPMENT, FAILURES, TELEMETRY
from ..sources.tables import read_table
from .telemetry import CLEANED_SQL, telemetry_cleaned, timed_readings

DRIFT_CHANNELS = ("pressure_bar", "temp_celsius", "flow_lpm")
DRIFT_BUCKET_HOURS = 24
WARNING_THRESHOLD = 0.02


def anomaly_rate(of: Readings = READINGS) -> Column:
    """Mean of the non-null 0/1 anomaly flags, 4 decimals."""
    return of.mean("is_anomaly", 4, 5)


def sensor_health_kpis(clean: DataFrame, of: Readings = READINGS) -> DataFrame:
    """Fleet dropouts, dropout rate, anomaly rate, mean RUL and the most anomalous machine.

    The worst machine is chosen on exact per-machine rates (ties to the
    smallest id) from a per-machine table, so the fleet figures and the pick
    come from one scan with a per-machine partial aggregation.
    """
    per_machine = clean.groupBy("machine_id").agg(
        of.total("is_sensor_dropout").alias("dropouts"),
        of.number("is_sensor_dropout").alias("flags"),
        of.total("is_anomaly").alias("anomalies"),
        of.number("is_anomaly").alias("anomaly_flags"),
        of.total("rul_hours").alias("rul_sum"),
        of.number("rul_hours").alias("rul_count"),
    )
    exact_rate = F.try_divide(
        F.col("anomalies").cast(dec(20, 0)), F.col("anomaly_flags").cast(dec(20, 0))
    )
    candidate = F.when(
        F.col("machine_id").isNotNull() & (F.col("anomaly_flags") > 0),
        F.struct((-exact_rate).alias("neg_rate"), F.col("machine_id").alias("machine_id")),
    )
    dropouts = F.coalesce(F.sum("dropouts"), F.lit(0)).cast("bigint")
    return per_machine.agg(
        dropouts.alias("total_dropouts"),
        ratio_of_counts(F.sum("dropouts"), F.sum("flags")).alias("dropout_rate"),
        ratio_of_counts(F.sum("anomalies"), F.sum("anomaly_flags")).alias("avg_anomaly_rate"),
        # A narrow total keeps 18 fractional digits in the quotient (no double rounding).
        F.round(F.try_divide(F.sum("rul_sum").cast(dec(22, 2)), F.sum("rul_count")), 2)
        .cast(dec(10, 2))
        .alias("avg_rul_hours"),
        F.min(candidate)["machine_id"].alias("highest_anomaly_machine"),
    )


def anomaly_rate_per_machine(clean: DataFrame, equip: DataFrame, of: Readings = READINGS) -> DataFrame:
    """Share of anomalous readings per registered machine; null without telemetry."""
    per = clean.groupBy("machine_id").agg(anomaly_rate(of).alias("anomaly_rate"))
    return attach(registered_machines(equip), per)


def vibration_per_machine(clean: DataFrame, equip: DataFrame, of: Readings = READINGS) -> DataFrame:
    """Mean and peak filled X-axis vibration per registered machine."""
    per = clean.groupBy("machine_id").agg(
        of.mean("vibration_x_g", 4).alias("avg_vibration_x"),
        of.greatest("vibration_x_g").alias("max_vibration_x"),
    )
    return attach(registered_machines(equip), per)


def vibration_by_failure_mode(clean: DataFrame, of: Readings = READINGS) -> DataFrame:
    """Mean filled X-axis vibration of the readings labelled with each failure mode."""
    return (
        clean.where(F.col("failure_mode").isNotNull())
        .groupBy("failure_mode")
        .agg(of.mean("vibration_x_g", 4).alias("avg_vibration_x"))
    )


def anomalies_by_shift(clean: DataFrame, of: Readings = READINGS) -> DataFrame:
    """Anomalous readings per shift and their share of all anomalies."""
    per_shift = clean.groupBy("shift").agg(
        F.coalesce(of.total("is_anomaly"), F.lit(0)).cast("bigint").alias("anomalies")
    )
    everything = F.sum("anomalies").over(Window.partitionBy())
    return per_shift.withColumn("anomaly_share", ratio_of_counts(F.col("anomalies"), everything))


def shift_anomaly_rate(tel: DataFrame) -> DataFrame:
    """Anomalous share of each shift's own readings, comparable between shifts of any size."""
    return tel.groupBy("shift").agg(
        F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("bigint").alias("anomalies"),
        F.count("is_anomaly").alias("readings"),
        exact_mean("is_anomaly", 4, 5, integral=True).alias("anomaly_rate"),
    )


def period_start(grain: str) -> Column:
    """Start of the reading's wall-clock period: ``"day"`` or ``"hour"``."""
    if grain == "day":
        return day_start("timestamp")
    if grain == "hour":
        return hour_start("timestamp")
    raise ValueError(f"unknown grain {grain!r}; use 'day' or 'hour'")


def pressure_temperature_trend(clean: DataFrame, grain: str = "day", of: Readings = READINGS) -> DataFrame:
    """Fleet mean filled pressure and oil temperature per calendar day (or hour)."""
    return clean.groupBy(period_start(grain).alias("period_start")).agg(
        of.mean("pressure_bar", 2).alias("avg_pressure"),
        of.mean("temp_celsius", 2, 8).alias("avg_temp"),
    )


def anomaly_rate_trend(clean: DataFrame, grain: str = "day", of: Readings = READINGS) -> DataFrame:
    """Fleet share of anomalous readings per calendar day (or hour)."""
    return clean.groupBy(period_start(grain).alias("period_start")).agg(
        anomaly_rate(of).alias("anomaly_rate")
    )


def rul_per_machine(clean: DataFrame, equip: DataFrame, of: Readings = READINGS) -> DataFrame:
    """Mean, lowest and highest remaining useful life per registered machine."""
    per = clean.groupBy("machine_id").agg(
        of.mean("rul_hours", 2).alias("avg_rul_hours"),
        of.least("rul_hours").alias("min_rul_hours"),
        of.greatest("rul_hours").alias("max_rul_hours"),
    )
    return attach(registered_machines(equip), per)


def _drift(clean: DataFrame, keys: list[str], channels: tuple[str, ...], bucket_hours: int) -> DataFrame:
    """Per ``keys``, channel and RUL bucket: readings, mean, healthy baseline and deviation.

    One scan groups by (keys, bucket) with per-channel sums; the much smaller
    per-bucket table is then unpivoted, so the readings are never multiplied
    by the number of channels. Baselines are summed from the same table.
    """
    rul_bucket = (F.floor(F.col("rul_hours") / bucket_hours) * bucket_hours).cast("int")
    healthy = F.col("is_anomaly") == 0
    per_bucket = clean.groupBy(*keys, rul_bucket.alias("rul_bucket")).agg(
        *[
            agg
            for c in channels
            for agg in (
                F.count(c).alias(f"{c}__n"),
                F.sum(c).alias(f"{c}__sum"),
                F.count(F.when(healthy, F.col(c))).alias(f"{c}__base_n"),
                F.sum(F.when(healthy, F.col(c))).alias(f"{c}__base_sum"),
            )
        ]
    )
    long = per_bucket.select(
        *keys,
        "rul_bucket",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("channel"),
                        F.col(f"{c}__n").alias("n"),
                        F.col(f"{c}__sum").cast(dec(24, 4)).alias("total"),
                        F.col(f"{c}__base_n").alias("base_n"),
                        F.col(f"{c}__base_sum").cast(dec(24, 4)).alias("base_total"),
                    )
                    for c in channels
                ]
            )
        ),
    )
    # A window over the small bucket table, so that the readings are filled and read once.
    all_buckets = Window.partitionBy(*keys, "channel")
    base_total, base_n = (F.sum(c).over(all_buckets) for c in ("base_total", "base_n"))
    buckets = long.select(
        *keys,
        "channel",
        "rul_bucket",
        F.col("n").alias("readings"),
        F.round(F.try_divide(F.col("total"), F.col("n")), 2).cast(dec(10, 2)).alias("avg_value"),
        F.round(F.try_divide(base_total.cast(dec(24, 4)), base_n), 2).cast(dec(10, 2)).alias("baseline"),
    )
    return buckets.where(F.col("rul_bucket").isNotNull() & (F.col("readings") > 0)).select(
        *keys,
        "channel",
        "rul_bucket",
        "readings",
        "avg_value",
        "baseline",
        ratio_of_decimals(
            F.col("avg_value") - F.col("baseline"),
            F.when(F.col("baseline") != 0, F.col("baseline")),
            4,
            10,
        ).alias("deviation"),
    )


def sensor_drift_by_rul(
    clean: DataFrame,
    channels: tuple[str, ...] = DRIFT_CHANNELS,
    bucket_hours: int = DRIFT_BUCKET_HOURS,
) -> DataFrame:
    """Channel means per remaining-useful-life bucket against the channel's healthy level.

    ``baseline`` is the channel's mean over readings with ``is_anomaly = 0``
    (RUL or not); ``deviation`` compares the rounded bucket mean with the
    rounded baseline.
    """
    return _drift(clean, [], channels, bucket_hours)


def sensor_drift_by_machine(
    clean: DataFrame,
    channels: tuple[str, ...] = DRIFT_CHANNELS,
    bucket_hours: int = DRIFT_BUCKET_HOURS,
) -> DataFrame:
    """The drift of each machine against its own healthy level, per RUL bucket.

    A fleet-wide baseline mixes machines whose normal levels differ; here the
    baseline is the machine's own mean over its readings with
    ``is_anomaly = 0``. Readings without a machine id are left out.
    """
    return _drift(clean.where(F.col("machine_id").isNotNull()), ["machine_id"], channels, bucket_hours)


def earliest_warning_sensor(
    drift: DataFrame, threshold: float = WARNING_THRESHOLD, bucket_hours: int = DRIFT_BUCKET_HOURS
) -> DataFrame:
    """Rank channels by how many hours before failure they leave their healthy level.

    ``lead_hours`` is the lowest RUL bucket whose deviation is within the
    threshold; when none is, the channel deviates in every bucket and the lead
    is the end of its last bucket.
    """
    limit = F.lit(Decimal(str(threshold)))
    within = F.col("deviation").isNotNull() & (F.abs(F.col("deviation")) <= limit)
    per_channel = drift.groupBy("channel").agg(
        F.coalesce(
            F.min(F.when(within, F.col("rul_bucket"))), F.max("rul_bucket") + F.lit(bucket_hours)
        ).cast("int").alias("lead_hours")
    )
    return small_rank(
        per_channel, [F.col("lead_hours").desc(), F.col("channel").asc()], "warning_rank"
    ).select("channel", "lead_hours", "warning_rank")


def anomaly_rate_by_fluid(
    clean: DataFrame, fail: DataFrame, equip: DataFrame, focus_machine: str | None = None, of: Readings = READINGS
) -> DataFrame:
    """Compare machine anomaly rates and failures by hydraulic fluid cohort.

    A machine's cohort is its fluid type (greatest non-null register value),
    or its own id when it is ``focus_machine``. The cohort rate is the mean
    of its machines' rounded anomaly rates.
    """
    fluid = greatest_per_machine(equip, "fluid_type")
    cohort = F.col("fluid_type")
    if focus_machine is not None:
        cohort = F.when(F.col("machine_id") == F.lit(focus_machine), F.col("machine_id")).otherwise(cohort)
    rates = clean.groupBy("machine_id").agg(anomaly_rate(of).alias("anomaly_rate"))
    failures = fail.groupBy("machine_id").agg(F.count(F.lit(1)).alias("failures"))
    machines = fluid.join(rates, "machine_id", "left").join(failures, "machine_id", "left")
    return machines.groupBy(cohort.alias("cohort")).agg(
        F.count(F.lit(1)).alias("machines"),
        exact_mean("anomaly_rate", 4, 5).alias("anomaly_rate"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


def rul_distribution_quantiles(tel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of remaining useful life per machine.

    ``percentile_approx`` keeps a mergeable sketch per machine, so a machine
    holding a large share of the rows is summarised on the map side instead
    of being sorted in one task; the rank error is at most ``1 / accuracy``
    of the machine's readings.
    """
    rows = tel.where(
        F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull() & F.col("rul_hours").isNotNull()
    )
    q = F.percentile_approx("rul_hours", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("machine_id")
        .agg(F.count("rul_hours").alias("readings"), q.alias("_q"))
        .select(
            "machine_id",
            "readings",
            F.col("_q")[0].alias("rul_p25"),
            F.col("_q")[1].alias("rul_p50"),
            F.col("_q")[2].alias("rul_p75"),
        )
    )


# ---------------------------------------------------------------- jobs


def _timed(spark: SparkSession, d: str) -> DataFrame:
    # The measures below read only columns the fill passes through unchanged.
    return timed_readings(read_table(spark, d, TELEMETRY))


def _cleaned(spark: SparkSession, d: str) -> DataFrame:
    return telemetry_cleaned(read_table(spark, d, TELEMETRY))


def run_sensor_health_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_health_kpis(_timed(spark, source_dir))


def run_anomaly_rate_per_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomaly_rate_per_machine(_timed(spark, source_dir), read_table(spark, source_dir, EQUIPMENT))


def run_vibration_per_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    return vibration_per_machine(_cleaned(spark, source_dir), read_table(spark, source_dir, EQUIPMENT))


def run_vibration_by_failure_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return vibration_by_failure_mode(_cleaned(spark, source_dir))


def run_anomalies_by_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies_by_shift(_timed(spark, source_dir))


def run_shift_anomaly_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return shift_anomaly_rate(timed_readings(read_table(spark, source_dir, TELEMETRY)))


def run_pressure_temperature_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return pressure_temperature_trend(_cleaned(spark, source_dir))


def run_anomaly_rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomaly_rate_trend(_timed(spark, source_dir))


def run_rul_per_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    return rul_per_machine(_timed(spark, source_dir), read_table(spark, source_dir, EQUIPMENT))


def run_sensor_drift_by_rul(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_drift_by_rul(_cleaned(spark, source_dir))


def run_sensor_drift_by_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_drift_by_machine(_cleaned(spark, source_dir))


def run_earliest_warning_sensor(spark: SparkSession, source_dir: str) -> DataFrame:
    return earliest_warning_sensor(sensor_drift_by_rul(_cleaned(spark, source_dir)))


def run_anomaly_rate_by_fluid(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomaly_rate_by_fluid(
        _timed(spark, source_dir),
        read_table(spark, source_dir, FAILURES),
        read_table(spark, source_dir, EQUIPMENT),
    )


def run_rul_distribution_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return rul_distribution_quantiles(read_table(spark, source_dir, TELEMETRY))


# ---------------------------------------------------------------- SQL restatements

_MACHINES = "(SELECT DISTINCT machine_id FROM equipment_master)"
_TIMED = "(SELECT * FROM sensor_telemetry WHERE timestamp IS NOT NULL)"
_CLEAN = f"({CLEANED_SQL})"

SENSOR_HEALTH_KPIS_SQL = f"""
WITH t AS {_TIMED},
rates AS (SELECT machine_id, sum(is_anomaly) AS a, count(is_anomaly) AS n FROM t
          WHERE machine_id IS NOT NULL GROUP BY machine_id HAVING count(is_anomaly) > 0),
best AS (SELECT r.machine_id FROM rates r
         WHERE NOT EXISTS (SELECT 1 FROM rates o WHERE o.a * r.n > r.a * o.n
                           OR (o.a * r.n = r.a * o.n AND o.machine_id < r.machine_id)))
SELECT CAST(coalesce(sum(is_sensor_dropout), 0) AS BIGINT) AS total_dropouts,
       {sql_rounded_quotient("sum(is_sensor_dropout)", "count(is_sensor_dropout)", 4, 5)} AS dropout_rate,
       {sql_mean("is_anomaly", 4, 5)} AS avg_anomaly_rate,
       {sql_mean("rul_hours", 2, 10, 2)} AS avg_rul_hours,
       (SELECT machine_id FROM best) AS highest_anomaly_machine
FROM t
"""

ANOMALY_RATE_PER_MACHINE_SQL = f"""
SELECT e.machine_id, r.anomaly_rate FROM {_MACHINES} e
LEFT JOIN (SELECT machine_id, {sql_mean("is_anomaly", 4, 5)} AS anomaly_rate FROM {_TIMED} GROUP BY machine_id) r
  ON r.machine_id = e.machine_id
"""

VIBRATION_PER_MACHINE_SQL = f"""
SELECT e.machine_id, r.avg_vibration_x, r.max_vibration_x FROM {_MACHINES} e
LEFT JOIN (SELECT machine_id, {sql_mean("vibration_x_g", 4, 10, 4)} AS avg_vibration_x,
                  max(vibration_x_g) AS max_vibration_x FROM {_CLEAN} GROUP BY machine_id) r
  ON r.machine_id = e.machine_id
"""

VIBRATION_BY_FAILURE_MODE_SQL = f"""
SELECT failure_mode, {sql_mean("vibration_x_g", 4, 10, 4)} AS avg_vibration_x
FROM {_CLEAN} WHERE failure_mode IS NOT NULL GROUP BY failure_mode
"""

SHIFT_ANOMALY_RATE_SQL = f"""
SELECT shift, CAST(coalesce(sum(is_anomaly), 0) AS BIGINT) AS anomalies,
       CAST(count(is_anomaly) AS BIGINT) AS readings, {sql_mean("is_anomaly", 4, 5)} AS anomaly_rate
FROM sensor_telemetry WHERE timestamp IS NOT NULL GROUP BY shift
"""

ANOMALIES_BY_SHIFT_SQL = f"""
WITH s AS (SELECT shift, coalesce(sum(is_anomaly), 0) AS anomalies FROM {_TIMED} GROUP BY shift)
SELECT shift, CAST(anomalies AS BIGINT) AS anomalies,
       {sql_rounded_quotient("anomalies", "(SELECT sum(anomalies) FROM s)", 4, 5)} AS anomaly_share
FROM s
"""

PRESSURE_TEMPERATURE_TREND_SQL = f"""
SELECT CAST(CAST(timestamp AS DATE) AS TIMESTAMP) AS period_start,
       {sql_mean("pressure_bar", 2, 10, 2)} AS avg_pressure,
       {sql_mean("temp_celsius", 2, 8, 2)} AS avg_temp
FROM {_CLEAN} GROUP BY 1
"""

ANOMALY_RATE_TREND_SQL = f"""
SELECT CAST(CAST(timestamp AS DATE) AS TIMESTAMP) AS period_start, {sql_mean("is_anomaly", 4, 5)} AS anomaly_rate
FROM {_TIMED} GROUP BY 1
"""

RUL_PER_MACHINE_SQL = f"""
SELECT e.machine_id, r.avg_rul_hours, r.min_rul_hours, r.max_rul_hours FROM {_MACHINES} e
LEFT JOIN (SELECT machine_id, {sql_mean("rul_hours", 2, 10, 2)} AS avg_rul_hours,
                  min(rul_hours) AS min_rul_hours, max(rul_hours) AS max_rul_hours
           FROM {_TIMED} GROUP BY machine_id) r ON r.machine_id = e.machine_id
"""

SENSOR_DRIFT_BY_RUL_SQL = f"""
WITH c AS {_CLEAN},
long AS (
  SELECT 'pressure_bar' AS channel, rul_hours, is_anomaly, CAST(pressure_bar AS DECIMAL(18,4)) AS v FROM c
  UNION ALL SELECT 'temp_celsius', rul_hours, is_anomaly, CAST(temp_celsius AS DECIMAL(18,4)) FROM c
  UNION ALL SELECT 'flow_lpm', rul_hours, is_anomaly, CAST(flow_lpm AS DECIMAL(18,4)) FROM c
),
base AS (SELECT channel, {sql_mean("v", 2, 10, 4)} AS baseline FROM long WHERE is_anomaly = 0 GROUP BY channel),
b AS (
  SELECT channel, CAST(floor(rul_hours / 24) * 24 AS INTEGER) AS rul_bucket,
         CAST(count(*) AS BIGINT) AS readings, {sql_mean("v", 2, 10, 4)} AS avg_value
  FROM long WHERE rul_hours IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2
)
SELECT b.channel, b.rul_bucket, b.readings, b.avg_value, base.baseline,
       {sql_rounded_quotient("b.avg_value - base.baseline", "base.baseline", 4, 10, 2, 2)} AS deviation
FROM b LEFT JOIN base ON b.channel = base.channel
"""

EARLIEST_WARNING_SENSOR_SQL = f"""
WITH d AS ({SENSOR_DRIFT_BY_RUL_SQL}),
l AS (SELECT channel,
             CAST(coalesce(min(rul_bucket) FILTER (WHERE deviation IS NOT NULL AND abs(deviation) <= 0.02),
                           max(rul_bucket) + 24) AS INTEGER) AS lead_hours
      FROM d GROUP BY channel)
SELECT channel, lead_hours,
       CAST(row_number() OVER (ORDER BY lead_hours DESC, channel) AS INTEGER) AS warning_rank
FROM l
"""

ANOMALY_RATE_BY_FLUID_SQL = f"""
WITH m AS (SELECT machine_id, max(fluid_type) AS cohort FROM equipment_master GROUP BY machine_id),
r AS (SELECT machine_id, {sql_mean("is_anomaly", 4, 5)} AS anomaly_rate FROM {_TIMED} GROUP BY machine_id),
f AS (SELECT machine_id, count(*) AS failures FROM failure_labels GROUP BY machine_id)
SELECT m.cohort, CAST(count(*) AS BIGINT) AS machines,
       {sql_mean("r.anomaly_rate", 4, 5, 4)} AS anomaly_rate,
       CAST(coalesce(sum(f.failures), 0) AS BIGINT) AS failures
FROM m LEFT JOIN r ON r.machine_id = m.machine_id LEFT JOIN f ON f.machine_id = m.machine_id
GROUP BY m.cohort
"""

SENSOR_DRIFT_BY_MACHINE_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} WHERE machine_id IS NOT NULL),
long AS (
  SELECT machine_id, 'pressure_bar' AS channel, rul_hours, is_anomaly, CAST(pressure_bar AS DECIMAL(18,4)) AS v FROM c
  UNION ALL SELECT machine_id, 'temp_celsius', rul_hours, is_anomaly, CAST(temp_celsius AS DECIMAL(18,4)) FROM c
  UNION ALL SELECT machine_id, 'flow_lpm', rul_hours, is_anomaly, CAST(flow_lpm AS DECIMAL(18,4)) FROM c
),
base AS (SELECT machine_id, channel, {sql_mean("v", 2, 10, 4)} AS baseline
         FROM long WHERE is_anomaly = 0 GROUP BY machine_id, channel),
b AS (
  SELECT machine_id, channel, CAST(floor(rul_hours / 24) * 24 AS INTEGER) AS rul_bucket,
         CAST(count(*) AS BIGINT) AS readings, {sql_mean("v", 2, 10, 4)} AS avg_value
  FROM long WHERE rul_hours IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2, 3
)
SELECT b.machine_id, b.channel, b.rul_bucket, b.readings, b.avg_value, base.baseline,
       {sql_rounded_quotient("b.avg_value - base.baseline", "base.baseline", 4, 10, 2, 2)} AS deviation
FROM b LEFT JOIN base ON b.machine_id = base.machine_id AND b.channel = base.channel
"""
