"""Incremental ingestion: load the landing files that arrived since the last run.

The stream finds new data; a ledger in the sink says which workbooks are loaded. All new workbooks of a run are
checked in one pass over them and loaded in one append, in the order of their arrival as the rows state it, whatever
the storage says about times. Rows count only once the ledger names their workbook and load, so a run that breaks
off between the two writes leaves nothing behind that readers see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.utils import StreamingQueryException

from ..functions import invoice_time_is_bad, parse_invoice_time, price_is_bad, quantity_is_bad, run_clock
from ..functions import strict_price, strict_quantity
from ..functions.time import utc_now
from ..plans.ingest import IngestionError
from ..schemas import LANDING_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from ..sources import raw_append, read_table

LEDGER_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("ingested_at", TimestampNTZType()),
        StructField("row_count", LongType()),
    ]
)


def loaded_files(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The workbooks loaded so far: path, arrival, time of the load and number of rows."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{sink_dir.rstrip('/')}/files")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _typed(landing: DataFrame, now: dt.datetime) -> DataFrame:
    """Raw rows of landing rows that have an invoice time; casts are strict."""
    run_at, run_date = run_clock(now)
    return landing.where(F.col("InvoiceDate").isNotNull()).select(
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        strict_quantity("Quantity").alias("quantity"),
        parse_invoice_time("InvoiceDate").alias("invoice_date"),
        strict_price("UnitPrice").alias("unit_price"),
        F.col("CustomerID").alias("customer_id"),
        F.col("Country").alias("country"),
        run_at.alias("ingested_at"),
        F.col("source_file"),
        F.col("sheet_row").alias("source_row_number"),
        run_date.alias("load_date"),
    )


def load_new_files(landing: DataFrame, sink_dir: str, now: dt.datetime | None = None) -> None:
    """Load the workbooks among ``landing`` that the ledger lacks, up to the first that can't be typed.

    That one and all that arrived after it stay unloaded, and :class:`~tillroll.plans.ingest.IngestionError`
    names it once the others are in.  Each workbook has one value of ``arrived_at``; equal ones go by path.
    """
    spark, now = landing.sparkSession, now or utc_now()
    new = landing.join(loaded_files(spark, sink_dir).select("source_file"), "source_file", "left_anti")
    dated = F.col("InvoiceDate").isNotNull()
    bad = dated & (invoice_time_is_bad("InvoiceDate") | quantity_is_bad("Quantity") | price_is_bad("UnitPrice"))
    files = new.groupBy("source_file", "arrived_at").agg(
        F.count_if(dated).alias("row_count"), F.count_if(bad).alias("bad_rows")
    )
    stop = files.where("bad_rows > 0").orderBy("arrived_at", "source_file").first()
    if stop is not None:
        limit = F.struct(F.lit(stop["arrived_at"]).cast("timestamp_ntz").alias("arrived_at"), F.lit(stop["source_file"]).alias("source_file"))
        before = F.struct("arrived_at", "source_file") < limit
        new, files = new.where(before), files.where(before)
    run_at, _ = run_clock(now)
    done = files.select("source_file", "arrived_at", run_at.alias("ingested_at"), "row_count")
    if not done.isEmpty():
        raw_append(_typed(new, now), f"{sink_dir.rstrip('/')}/rows")
        done.coalesce(1).write.mode("append").parquet(f"{sink_dir.rstrip('/')}/files")
    if stop is not None:
        raise IngestionError(f"{stop['source_file']}: {stop['bad_rows']} rows can't be typed; it and later files wait")


def incremental_ingest(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str) -> None:
    """Load every workbook under ``landing_dir`` that no earlier run loaded, then stop.

    A restart with the same checkpoint and sink adds no rows, and a new file adds only its own.  A workbook
    with a bad value stops the run with :class:`~tillroll.plans.ingest.IngestionError` after those that arrived
    before it are loaded; the next run tries it again.
    """
    query = (
        spark.readStream.schema(LANDING_SCHEMA)
        .parquet(landing_dir)
        .writeStream.foreachBatch(lambda batch, _: load_new_files(batch, sink_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as err:
        raise IngestionError(f"incremental load stopped: {err}") from err


def read_stream_raw(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The rows that incremental loads committed."""
    loaded = loaded_files(spark, sink_dir).select("source_file", "ingested_at")
    try:
        rows = read_table(spark, f"{sink_dir.rstrip('/')}/rows", RAW_SCHEMA)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RAW_SCHEMA)
    return rows.join(loaded, ["source_file", "ingested_at"], "left_semi").select(*RAW_COLUMNS)


def read_all_raw(spark: SparkSession, raw_dir: str, sink_dir: str) -> DataFrame:
    """Batch-loaded and stream-loaded raw rows together, as one raw table."""
    return read_table(spark, raw_dir, RAW_SCHEMA).unionByName(read_stream_raw(spark, sink_dir))
