"""Batch processing time as a zone-less UTC timestamp."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def batch_time_utc(spark: SparkSession) -> Column:
    """The micro-batch's processing time in UTC, without zone (one value per batch)."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    local = F.current_timestamp().cast("timestamp_ntz")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
