"""The physical plans keep the shapes that make the jobs scale."""

import datetime as dt
import re

from tillroll.catalog import columns, fee_codes, raw_events, reports
from tillroll.operators import dedup_latest
from tillroll.plans import customers, marts, staging
from tillroll.sources import read_raw_events


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_cuts_each_key_to_one_row_before_the_shuffle(spark, small_tables):
    """Rows reach their tasks unsorted, and nothing but the latest row of each key goes on to later shuffles."""
    plan = plan_of(dedup_latest(read_raw_events(spark, f"{small_tables}/raw_events.parquet")))
    cut, exchange, scan = plan.partition("Exchange hashpartitioning(invoice_no")
    assert exchange and "WindowGroupLimit" in cut and "Exchange" not in cut + scan and "Sort" not in scan


def test_repeated_rows_are_counted_after_one_exchange(spark, small_tables):
    cut, exchange, scan = plan_of(reports.exact_duplicate_rows(spark, small_tables)).partition("Exchange hashpartitioning(invoice_no")
    assert exchange and "Aggregate" in cut and "Exchange" not in cut + scan and "Aggregate" not in scan


def test_day_filter_reaches_the_parquet_scan(spark, small_tables):
    plan = plan_of(columns.event_date_filter(spark, small_tables, dt.date(2023, 6, 1)))
    assert "PushedFilters: [IsNotNull(invoice_date), GreaterThanOrEqual(invoice_date" in plan


def test_order_fact_reads_only_the_columns_it_needs(spark, small_tables):
    plan = plan_of(marts.fct_orders(staging.stg_events(raw_events(spark, small_tables))))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "description" not in scan and "country" not in scan


def test_models_run_without_python_workers(spark, small_tables):
    staged = staging.stg_events(raw_events(spark, small_tables))
    for model in (staged, marts.fct_orders(staged), marts.dim_products(staged), marts.dim_customers(staged)):
        plan = plan_of(model)
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_late_reloads_are_found_after_one_exchange(spark, small_tables):
    assert plan_of(reports.late_reload_report(spark, small_tables)).count("Exchange hashpartitioning") == 1


def test_returns_are_matched_on_stored_rows(spark, small_tables):
    read = reports.match_returns(spark, small_tables).inputFiles()
    assert read and not any("raw_events" in name for name in read)


def test_product_rows_are_not_sorted_before_they_are_reduced(spark, small_tables):
    """The plan prints the last step first: rows are read, reduced by hashing, and only then exchanged and ranked."""
    raw = raw_events(spark, small_tables)
    later, exchange, first = plan_of(marts.dim_products(staging.stage_rows(raw))).rpartition("Exchange hashpartitioning")
    assert exchange and "HashAggregate" in first and "Sort" not in first and "Window" in later


def test_offers_to_customers_are_not_exchanged(spark, small_tables):
    lines = marts.fct_order_lines(staging.stg_events(raw_events(spark, small_tables)))
    plan = plan_of(customers.recommend_products(lines, fee_codes(spark, small_tables)))
    offers = plan.partition("WindowGroupLimit")[2]
    assert "Generate explode" in offers
    assert not re.search(r"Exchange hashpartitioning\(customer_id#\w+, stock_code#", offers)
