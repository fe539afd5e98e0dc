"""Hourly sales windows over the landing stream with a 48-hour lateness limit.

A row is accepted when its invoice time is at most the allowed lateness
behind the greatest invoice time seen in workbooks that arrived earlier;
later rows are dropped and counted nowhere.  A micro-batch holds all
workbooks that are new: a running maximum over them, in the order of
arrival that the rows state, gives each its limit.  The batch adds its
accepted rows to the stored hourly totals and advances the high-water
mark; both are published together as one version per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from ..functions import invoice_time_is_bad, line_value, price_is_bad, quantity_is_bad
from ..functions import try_parse_invoice_time, try_price, try_quantity
from ..schemas import LANDING_SCHEMA
from ..sources import versions

HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType(), True),
        StructField("lines", LongType(), True),
        StructField("units", LongType(), True),
        StructField("revenue", DoubleType(), True),
    ]
)
HIGH_WATER_SCHEMA = StructType([StructField("max_invoice_date", TimestampNTZType(), True)])


def readable_rows(landing: DataFrame) -> DataFrame:
    """Landing rows typed as a load types them; rows that would fail are skipped."""
    ok = (
        F.col("InvoiceDate").isNotNull()
        & ~invoice_time_is_bad("InvoiceDate")
        & ~quantity_is_bad("Quantity")
        & ~price_is_bad("UnitPrice")
    )
    return landing.where(ok).select(
        "source_file",
        "arrived_at",
        try_parse_invoice_time("InvoiceDate").alias("invoice_date"),
        try_quantity("Quantity").alias("quantity"),
        try_price("UnitPrice").alias("unit_price"),
    )


def hourly_totals(rows: DataFrame) -> DataFrame:
    window = F.window("invoice_date", "1 hour")
    return rows.groupBy(window.start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("revenue"),
    )


def add_totals(previous: DataFrame, increment: DataFrame) -> DataFrame:
    """Add two hourly tables window by window (a NULL sum plus a value is the value)."""
    both = previous.unionByName(increment)
    return both.groupBy("window_start").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )


def on_time(rows: DataFrame, mark: dt.datetime | None, lateness: dt.timedelta) -> DataFrame:
    """Rows at most ``lateness`` behind ``mark`` and all workbooks that arrived before their own.

    The running maximum orders one row per workbook, not the lines.
    """
    latest = rows.groupBy("arrived_at", "source_file").agg(F.max("invoice_date").alias("latest"))
    before = Window.orderBy("arrived_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("latest").over(before), F.lit(mark).cast("timestamp_ntz"))
    limits = latest.select("arrived_at", "source_file", (seen - F.lit(lateness)).alias("limit"))
    accepted = F.col("limit").isNull() | (F.col("invoice_date") >= F.col("limit"))
    return rows.join(limits, ["arrived_at", "source_file"]).where(accepted)


def merge_hourly(root: str, batch: DataFrame, batch_id: int, lateness: dt.timedelta) -> None:
    spark = batch.sparkSession
    prev = versions.read_published(spark, root, "hourly_sales", HOURLY_SCHEMA, before=batch_id)
    prev_mark = versions.read_published(spark, root, "high_water", HIGH_WATER_SCHEMA, before=batch_id)
    mark_row = prev_mark.agg(F.max("max_invoice_date").alias("m")).first()
    mark = None if mark_row is None else mark_row["m"]
    rows = readable_rows(batch)
    merged = add_totals(prev, hourly_totals(on_time(rows, mark, lateness)))
    merged.write.mode("overwrite").parquet(versions.version_path(root, batch_id, "hourly_sales"))
    new_mark = prev_mark.unionByName(rows.select(F.col("invoice_date").alias("max_invoice_date"))).agg(
        F.max("max_invoice_date").alias("max_invoice_date")
    )
    new_mark.write.mode("overwrite").parquet(versions.version_path(root, batch_id, "high_water"))
    versions.publish(spark, root, batch_id, note="hourly sales batch")


def run_hourly_sales(
    spark, landing_dir: str, root: str, checkpoint: str, lateness: dt.timedelta = dt.timedelta(hours=48)
) -> None:
    """Process the landing files that arrived since the last run, then stop."""
    landing = spark.readStream.schema(LANDING_SCHEMA).parquet(landing_dir)
    query = (
        landing.writeStream.foreachBatch(lambda df, batch_id: merge_hourly(root, df, batch_id, lateness))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_hourly_sales(spark, root: str) -> DataFrame:
    return versions.read_published(spark, root, "hourly_sales", HOURLY_SCHEMA)
