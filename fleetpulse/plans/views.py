"""Name the fleet tables and the two derived telemetry views for SQL users."""

from __future__ import annotations

from ..sources.tables import FleetTables
from .telemetry import telemetry_cleaned, telemetry_hourly


def register_views(tables: FleetTables) -> None:
    """Register the four tables plus ``sensor_telemetry_cleaned`` and ``sensor_telemetry_hourly``.

    The derived views are lazy plans, recomputed by each query that reads
    them, exactly like database views; publish them (nightly refresh) when
    many queries read them. Rerunning replaces the registrations.
    """
    tables.register_views()
    telemetry_cleaned(tables.telemetry).createOrReplaceTempView("sensor_telemetry_cleaned")
    telemetry_hourly(tables.telemetry).createOrReplaceTempView("sensor_telemetry_hourly")
