"""fleetpulse: predictive-maintenance analytics for fleets of hydraulic machines on Spark.

The library loads equipment records, minute-level sensor telemetry, failure
events and maintenance actions, audits them, fills sensor dropouts, rolls the
readings up to hourly summaries and computes the reliability, sensor-health
and cost measures a maintenance dashboard shows. Every job is a DataFrame
plan, so the same code runs on a laptop or on a cluster.
"""

__version__ = "0.2.0"
