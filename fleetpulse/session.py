"""Spark session settings suited to the fleet jobs."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.ansi.enabled": "true",
}

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, floor: int = 8) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for a job reading ``input_bytes``.

    The fill shuffles about as many bytes as it reads (compressed Parquet
    expands in memory, so the target is kept well below executor memory);
    adaptive execution then coalesces small partitions and splits skewed ones.
    For 100 TB of telemetry this gives about 400,000 partitions.
    """
    return max(floor, math.ceil(input_bytes / target_bytes))


def build_session(app_name: str = "fleetpulse", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
