"""Column-level queries: cleaning, flags, keys and time expressions over the input tables.

Each returns one row per input row (repeats kept) unless stated, so the
expressions can be inspected on real data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import functions as fn
from ..operators import (
    check_not_null as _check_not_null,
    check_unique as _check_unique,
    dedup_latest as _dedup_latest,
    distinct_rows as _distinct_rows,
    drop_null_keys as _drop_null_keys,
    earliest_per_key as _earliest_per_key,
    first_non_null_description,
    group_max as _group_max,
    group_sum as _group_sum,
)
from ..schemas import BUSINESS_COLUMNS, BUSINESS_KEY, RAW_COLUMNS
from ..sources import landing as landing_ops
from . import landing_rows, raw_events

# Example parameters of the parameterised queries.
EXAMPLE_DAY = dt.date(2023, 6, 1)
EXAMPLE_RUN_AT = dt.datetime(2024, 1, 2, 6, 0, 0)
EXAMPLE_SOURCE_FILE = "/exports/manual/invoice_lines_reload.xlsx"

_LINEAGE = ["ingested_at", "source_file", "source_row_number"]


def trim_keys(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(
        "invoice_no",
        "stock_code",
        fn.trim_key("invoice_no").alias("invoice_no_clean"),
        fn.trim_key("stock_code").alias("stock_code_clean"),
    )


def normalize_text(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(
        "description",
        "country",
        fn.normalize_text("description").alias("description_clean"),
        fn.normalize_text("country").alias("country_clean"),
    )


def clean_customer_id(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(
        "customer_id",
        fn.clean_customer_id("customer_id").alias("customer_id_clean"),
        fn.clean_customer_id_legacy("customer_id").alias("customer_id_legacy"),
    )


def keyword_match(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select("description", fn.keyword_match("description").alias("has_keyword"))


def line_value(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select("quantity", "unit_price", fn.line_value().alias("line_value"))


def timestamp_to_date(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select("invoice_date", fn.event_date("invoice_date").alias("event_date"))


def surrogate_key(spark: SparkSession, tables: str) -> DataFrame:
    keys = raw_events(spark, tables).select(*BUSINESS_KEY).distinct()
    return keys.select(*BUSINESS_KEY, fn.surrogate_key(*BUSINESS_KEY).alias("event_id"))


def run_clock(spark: SparkSession, tables: str, now: dt.datetime | None = None) -> DataFrame:
    run_at, run_date = fn.run_clock(now)
    return raw_events(spark, tables).select(
        "source_file", "source_row_number", run_at.alias("run_at"), run_date.alias("run_date")
    )


def flag_negative_quantity(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(
        *_LINEAGE,
        "quantity",
        fn.is_negative_quantity().alias("is_negative_quantity"),
        fn.is_negative_quantity_legacy().alias("is_negative_quantity_legacy"),
    )


def flag_missing_customer_id(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(
        *_LINEAGE, "customer_id", fn.is_missing("customer_id").alias("is_missing_customer_id")
    )


def flag_missing_description(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(
        *_LINEAGE, "description", fn.is_missing("description").alias("is_missing_description")
    )


def flag_missing_quantity(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(
        *_LINEAGE, "quantity", fn.is_missing("quantity").alias("is_missing_quantity")
    )


def flag_invalid_price(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(
        *_LINEAGE, "unit_price", fn.is_invalid_price().alias("is_invalid_price")
    )


def flag_valid_transaction(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(*_LINEAGE, fn.is_valid_transaction().alias("is_valid_transaction"))


def flag_special_stock_code(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(
        *_LINEAGE, "stock_code", fn.is_special_stock_code().alias("is_special_stock_code")
    )


def flag_adjustment_like(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(*_LINEAGE, fn.is_adjustment_like().alias("is_adjustment_like_line"))


def event_date_filter(spark: SparkSession, tables: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    return landing_ops.event_date_filter(raw_events(spark, tables), day)


def drop_null_keys(spark: SparkSession, tables: str, keys=("invoice_no", "stock_code")) -> DataFrame:
    return _drop_null_keys(raw_events(spark, tables), list(keys))


def distinct_rows(spark: SparkSession, tables: str, columns=("stock_code", "description")) -> DataFrame:
    return _distinct_rows(raw_events(spark, tables), list(columns))


def group_max(spark: SparkSession, tables: str) -> DataFrame:
    raw = raw_events(spark, tables).where(F.col("customer_id").isNotNull())
    return _group_max(raw, ["customer_id"], ["country"])


def group_sum(spark: SparkSession, tables: str) -> DataFrame:
    raw = raw_events(spark, tables).where(F.col("invoice_no").isNotNull())
    return _group_sum(raw, ["invoice_no"], {"total_value": fn.line_value(), "total_quantity": "quantity"})


def dedup_latest(spark: SparkSession, tables: str) -> DataFrame:
    return _dedup_latest(raw_events(spark, tables))


def earliest_per_key(spark: SparkSession, tables: str) -> DataFrame:
    return _earliest_per_key(raw_events(spark, tables)).select("stock_code", "invoice_date", "description")


def first_non_null(spark: SparkSession, tables: str) -> DataFrame:
    rows = raw_events(spark, tables).select("stock_code", "invoice_date", "description")
    return first_non_null_description(rows)


def check_not_null(spark: SparkSession, tables: str, column: str = "invoice_no") -> DataFrame:
    return _check_not_null(raw_events(spark, tables), column)


def check_unique(spark: SparkSession, tables: str, column: str = "invoice_no") -> DataFrame:
    return _check_unique(raw_events(spark, tables), column)


def audit_columns(
    spark: SparkSession,
    tables: str,
    now: dt.datetime = EXAMPLE_RUN_AT,
    source_file: str = EXAMPLE_SOURCE_FILE,
) -> DataFrame:
    batch = raw_events(spark, tables).select(*BUSINESS_COLUMNS)
    return landing_ops.audit_columns(batch, source_file, now)


def rename_columns(spark: SparkSession, tables: str) -> DataFrame:
    return landing_ops.rename_columns(landing_rows(spark, tables))


def enforce_types(spark: SparkSession, tables: str) -> DataFrame:
    return landing_ops.enforce_types(landing_ops.rename_columns(landing_rows(spark, tables)))


def parse_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    return landing_rows(spark, tables).select(
        "source_file", "sheet_row", "InvoiceDate", fn.parse_invoice_time("InvoiceDate").alias("invoice_date")
    )


def source_row_number(spark: SparkSession, tables: str) -> DataFrame:
    rows = landing_rows(spark, tables).select("source_file", "sheet_row")
    return landing_ops.source_row_number(rows)


def table_scan(spark: SparkSession, tables: str) -> DataFrame:
    return raw_events(spark, tables).select(*RAW_COLUMNS)
