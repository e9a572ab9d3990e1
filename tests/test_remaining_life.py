import numpy as np
from pyspark.sql import functions as F

from fleetpulse.plans.remaining_life import remaining_life_forecast


def forecasts(hourly):
    rows = remaining_life_forecast(hourly).collect()
    return {(r.machine_id, r.hour_timestamp): (r.actual_rul, r.predicted_rul) for r in rows}


def test_one_labelled_machine_and_no_readings(spark):
    """Made-up hours: only A has labels, so A itself gets no forecast."""
    schema = "machine_id string, hour_timestamp timestamp_ntz, avg_pressure decimal(10,2), avg_rul_hours decimal(10,2)"
    rows = "VALUES ('A', '2024-01-01 00', 130, 8), ('A', '2024-01-01 01', 120, 6), ('B', '2024-01-01 00', NULL, NULL), (NULL, '2024-01-01 00', 1, 1)"
    types = [field.split() for field in schema.split(", ")]
    hourly = spark.sql(rows).select(*[F.col(f"col{i}").cast(t).alias(n) for i, (n, t) in enumerate(types, start=1)])
    found = sorted((name, forecast) for (name, _), (_, forecast) in forecasts(hourly).items())
    assert found[:2] == [("A", None), ("A", None)] and found[2][0] == "B" and 6 <= found[2][1] <= 9
    assert forecasts(hourly.where("false")) == {}
