"""Pipeline jobs: refresh the models, run a day, backfill, rerun, publish behind a gate."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clean_customer_id
from ..schemas import MODEL_SCHEMAS, RAW_COLUMNS
from ..sources import raw_append, read_raw_events, read_table, table_replace, table_replace_partitioned
from ..session import new_work_folder
from ..sources import versions
from ..sources.tables import replace_partitions
from ..sources.workbooks import WORKBOOK_ROWS_SCHEMA, read_workbooks
from . import ingest, marts, quality, staging

PARTITIONED_MODELS = {"fct_order_lines", "fct_orders"}
MODEL_ORDER = ["stg_events", "dim_products", "dim_customers", "fct_order_lines", "fct_orders"]


def model_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def read_model(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    return read_table(spark, model_path(warehouse, table), MODEL_SCHEMAS[table])


def write_models(spark: SparkSession, raw: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Write staging once, read it back, then replace the four marts built from it.

    Staging is the shared input of four marts; writing it cuts the lineage
    so the deduplicating shuffle over raw runs once, not four times.
    Facts are replaced whole, partitioned by load date, so partitions that
    became empty disappear.
    """
    table_replace(staging.stg_events(raw), model_path(warehouse, "stg_events"))
    stg = read_model(spark, warehouse, "stg_events")

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        target = model_path(warehouse, name)
        if name in PARTITIONED_MODELS:
            table_replace_partitioned(df, target, "load_date")
        else:
            table_replace(df, target)

    # The four marts only read staging, so their writes run as concurrent
    # Spark jobs; any failure is raised here after all have finished.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, marts.build_models(stg).items()))
    return {name: read_model(spark, warehouse, name) for name in MODEL_ORDER}


def refresh_models(spark: SparkSession, raw_path: str, warehouse: str) -> DataFrame:
    """Rebuild staging and the four marts from all of raw; return the rebuilt order fact."""
    return write_models(spark, read_raw_events(spark, raw_path), warehouse)["fct_orders"]


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count (one aggregate per table, no collect)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def daily_run(
    spark: SparkSession, landing: DataFrame, raw_path: str, warehouse: str, day: dt.date, now: dt.datetime
) -> DataFrame:
    """Ingest one invoice date, then rebuild staging and marts in the same application.

    If ingestion is refused nothing is written and the error propagates.
    Returns the row count of every table written.
    """
    ingest.ingest_day(spark, landing, raw_path, day, now)
    models = write_models(spark, read_raw_events(spark, raw_path), warehouse)
    return table_counts(spark, {"raw_events": read_raw_events(spark, raw_path), **models})


def backfill(
    spark: SparkSession,
    landing: DataFrame,
    raw_path: str,
    warehouse: str,
    start_day: dt.date,
    end_day: dt.date,
    now: dt.datetime,
) -> DataFrame:
    """Load an inclusive range of invoice dates with one append and one model refresh.

    Returns the rows loaded per day, with zero for days without rows.
    The marts equal those of loading each day separately in date order,
    because a business key never spans two invoice dates.
    """
    report = ingest.rows_per_day(landing, start_day, end_day)
    ingest.ingest_days(spark, landing, raw_path, start_day, end_day, now)
    write_models(spark, read_raw_events(spark, raw_path), warehouse)
    return report


def load_workbooks(
    spark: SparkSession, files: DataFrame, raw_path: str, quarantine_path: str, warehouse: str, now: dt.datetime
) -> DataFrame:
    """Load all workbooks into raw, set unusable rows aside, and refresh the models.

    Returns one row per workbook, also for one without rows: rows read, loaded and set aside, and the first and
    last invoice time loaded.  The decoded rows are stored once, in the folder of intermediate tables.
    """
    store = f"{new_work_folder(spark, 'workbook-rows')}/rows"
    table_replace(read_workbooks(files), store)
    report = ingest.load_workbook_rows(read_table(spark, store, WORKBOOK_ROWS_SCHEMA), raw_path, quarantine_path, now)
    write_models(spark, read_raw_events(spark, raw_path), warehouse)
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("rows_read", "rows_loaded", "rows_quarantined")]
    return files.select("source_file").join(report, "source_file", "left").select(
        "source_file", *counts, "first_invoice_at", "last_invoice_at"
    )


def rerun_day(spark: SparkSession, raw_path: str, warehouse: str, load_date: dt.date, run_date: dt.date) -> DataFrame:
    """Reload every raw row of ``load_date`` at ``run_date`` 00:00 and rebuild the models.

    Each reloaded key wins with its copy, so its fact rows move to the new
    load partition and the old partition disappears from the facts.
    Returns the line count per load date of the rebuilt line fact.
    """
    run_at = dt.datetime.combine(run_date, dt.time())
    raw = read_raw_events(spark, raw_path)
    reloaded = raw.where(F.col("load_date") == F.lit(load_date)).withColumns(
        {"ingested_at": F.lit(run_at).cast("timestamp_ntz"), "load_date": F.lit(run_date)}
    )
    raw_append(reloaded.select(*RAW_COLUMNS), raw_path)
    models = write_models(spark, read_raw_events(spark, raw_path), warehouse)
    return models["fct_order_lines"].groupBy("load_date").agg(F.count(F.lit(1)).alias("line_count"))


def erase_customers(spark: SparkSession, raw_path: str, warehouse: str, customer_ids: list[str]) -> DataFrame:
    """Take the given customers' ids out of raw and all models; their sales stay as guest sales.

    A row belongs to a customer if its cleaned id is theirs.  Only load dates with such rows are rewritten, each
    replaced where it lies, and the models are rebuilt and replaced whole, so no table at either place holds an id
    any more.  Erasing again, or erasing unknown ids, rewrites no raw rows.  Versions published elsewhere keep what they
    hold until they expire.  Returns raw as it is afterwards.
    """
    raw = read_raw_events(spark, raw_path)
    theirs = F.coalesce(clean_customer_id("customer_id").isin(customer_ids), F.lit(False))
    dates = [row[0] for row in raw.where(theirs).select("load_date").distinct().collect()]
    if dates:
        erased = F.when(~theirs, F.col("customer_id")).alias("customer_id")
        rows = raw.where(F.col("load_date").isin(dates)).select(*[erased if c == "customer_id" else c for c in RAW_COLUMNS])
        replace_partitions(rows, raw_path)
    write_models(spark, read_raw_events(spark, raw_path), warehouse)
    return read_raw_events(spark, raw_path)


def publish_with_gate(
    spark: SparkSession, raw: DataFrame, root: str, version: int | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Build the models into a new version, check them, and publish only if every check passes.

    The report is written next to the version either way.  On failure the
    publication log is not touched, so readers keep the previous version,
    and :class:`~tillroll.plans.quality.QualityGateError` is raised.
    """
    current = versions.published_version(spark, root)
    number = version if version is not None else (0 if current is None else current + 1)
    folder = versions.version_path(root, number)
    models = write_models(spark, raw, folder)
    report_path = f"{folder}/_quality_report"
    quality.quality_suite(models).coalesce(1).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path).select(*quality.REPORT_COLUMNS)
    quality.quality_gate(report)
    versions.publish(spark, root, number, note="quality gate passed", now=now)
    return report


def read_current_model(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A model table of the currently published version (empty before the first publish)."""
    return versions.read_published(spark, root, table, MODEL_SCHEMAS[table])
