"""Business and load-monitoring reports over the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.time import utc_now
from ..plans import customers, history, ingest, marts, reports, staging
from . import fee_codes, landing_rows, raw_events
from .models import staged_columns

# Example invoice day for the load report.
EXAMPLE_LOAD_DAY = dt.date(2023, 12, 5)


def _stg(spark: SparkSession, tables: str) -> DataFrame:
    return staging.stg_events(raw_events(spark, tables))


def monthly_revenue_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return reports.monthly_revenue_by_country(reports.lines_with_country(_stg(spark, tables)))


def top_products_by_month(spark: SparkSession, tables: str) -> DataFrame:
    lines = marts.fct_order_lines(_stg(spark, tables))
    return reports.top_products_by_month(lines, fee_codes(spark, tables))


def customer_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.customer_summary(marts.fct_orders(_stg(spark, tables)))


def returns_by_product(spark: SparkSession, tables: str) -> DataFrame:
    return reports.returns_by_product(marts.fct_order_lines(_stg(spark, tables)))


def fee_share_by_month(spark: SparkSession, tables: str) -> DataFrame:
    lines = marts.fct_order_lines(staged_columns(spark, tables))
    return reports.fee_share_by_month(lines, fee_codes(spark, tables))


def load_latency(spark: SparkSession, tables: str) -> DataFrame:
    return reports.load_latency(raw_events(spark, tables))


def exact_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    return reports.exact_duplicate_rows(raw_events(spark, tables))


def customer_country_history(spark: SparkSession, tables: str) -> DataFrame:
    return reports.customer_country_history(_stg(spark, tables))


def product_description_variants(spark: SparkSession, tables: str) -> DataFrame:
    return reports.product_description_variants(_stg(spark, tables))


def daily_sales_totals(spark: SparkSession, tables: str) -> DataFrame:
    stg = staged_columns(spark, tables)
    return reports.daily_sales_totals(marts.fct_orders(stg), marts.fct_order_lines(stg))


def late_reload_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.late_reload_report(raw_events(spark, tables))


def batch_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.batch_summary(raw_events(spark, tables))


def batch_preview(spark: SparkSession, tables: str) -> DataFrame:
    return reports.batch_preview(raw_events(spark, tables))


def load_row_counts(spark: SparkSession, tables: str, day: dt.date = EXAMPLE_LOAD_DAY) -> DataFrame:
    """Rows in the source, of one day's load, and in raw after it; a day that can't be loaded fails."""
    landing = landing_rows(spark, tables)
    ingest.validate_load(landing, day, day)
    batch = ingest.typed_batch(landing, day, day, utc_now())
    return reports.load_row_counts(landing, batch, raw_events(spark, tables))


def match_returns(spark: SparkSession, tables: str) -> DataFrame:
    return customers.match_returns(marts.fct_order_lines(staged_columns(spark, tables)))


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return customers.cohort_retention(marts.fct_orders(_stg(spark, tables)))


def revenue_as_known(spark: SparkSession, tables: str) -> DataFrame:
    return history.revenue_as_known(raw_events(spark, tables))


def load_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return history.load_alerts(raw_events(spark, tables))


def revenue_bridge(spark: SparkSession, tables: str) -> DataFrame:
    return history.revenue_bridge(marts.fct_order_lines(_stg(spark, tables)), fee_codes(spark, tables))


def suspect_lines(spark: SparkSession, tables: str) -> DataFrame:
    return history.suspect_lines(marts.fct_order_lines(_stg(spark, tables)))
