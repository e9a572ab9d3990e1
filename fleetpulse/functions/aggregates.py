"""Where the sums behind a measure come from: single readings or summaries of them.

A measure written with these aggregates gives the same result over the readings and over
a much smaller table that already holds their sums, so that many measures can share one
pass over the telemetry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..sources.schemas import SCHEMAS, TELEMETRY
from .numeric import quotient


class Readings:
    """Aggregates over single readings; missing values are left out."""

    def total(self, column: str) -> Column:
        return F.sum(column)

    def number(self, column: str) -> Column:
        return F.count(column)

    def least(self, column: str) -> Column:
        return F.min(column)

    def greatest(self, column: str) -> Column:
        return F.max(column)

    def mean(self, column: str, scale: int, precision: int = 10) -> Column:
        """Exact mean, rounded half away from zero to ``scale`` decimals; null without a value."""
        integral = not isinstance(SCHEMAS[TELEMETRY][column].dataType, DecimalType)
        return quotient(self.total(column), self.number(column), scale, precision, integral)


class Summaries(Readings):
    """The same aggregates over rows of ``summarised``."""

    def total(self, column: str) -> Column:
        summed, kind = F.sum(f"{column}_total"), SCHEMAS[TELEMETRY][column].dataType
        # As wide as a sum over readings, so that quotients keep the same digits.
        return summed.cast(DecimalType(kind.precision + 10, kind.scale)) if isinstance(kind, DecimalType) else summed

    def number(self, column: str) -> Column:
        return F.coalesce(F.sum(f"{column}_number"), F.lit(0))

    def least(self, column: str) -> Column:
        return F.min(f"{column}_least")

    def greatest(self, column: str) -> Column:
        return F.max(f"{column}_greatest")


READINGS, SUMMARIES = Readings(), Summaries()


def summarised(readings: DataFrame, keys: list[str | Column], columns: tuple[str, ...]) -> DataFrame:
    """Total, number, least and greatest value of each column per ``keys``."""
    parts = [
        getattr(READINGS, part)(column).alias(f"{column}_{part}")
        for column in columns for part in ("total", "number", "least", "greatest")
    ]
    return readings.groupBy(*keys).agg(*parts)
