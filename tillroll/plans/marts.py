"""Star schema marts built from staging: two dimensions and two facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import drop_null_keys, top_n_per_group


def dim_products(stg: DataFrame) -> DataFrame:
    """One row per staged stock code with the description of its earliest staged row.

    The earliest row is first by invoice time (NULLs first), then by
    description (NULLs last).  If every row at the earliest time lacks a
    description the product has none, even when later rows have text.

    Each description's earliest time is found first, by hashing: rows far
    outnumber descriptions, and sorting them all would spill.
    """
    undated = F.bool_or(F.col("invoice_date").isNull())
    rows = drop_null_keys(stg, ["stock_code"]).groupBy("stock_code", "description")
    rows = rows.agg(F.when(~undated, F.min("invoice_date")).alias("invoice_date"))
    order = [F.col("invoice_date").asc_nulls_first(), F.col("description").asc_nulls_last()]
    first = top_n_per_group(rows, ["stock_code"], order, n=1)
    return first.select("stock_code", "description")


def dim_customers(stg: DataFrame) -> DataFrame:
    """One row per known customer with the greatest country string (not the latest)."""
    return (
        drop_null_keys(stg, ["customer_id"])
        .groupBy("customer_id")
        .agg(F.max("country").alias("country"))
    )


def fct_order_lines(stg: DataFrame) -> DataFrame:
    """Line fact: the eight business columns of staged rows with invoice and stock code.

    Guests, returns, fees and invalid prices stay.
    """
    return drop_null_keys(stg, ["invoice_no", "stock_code"]).select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_date",
        "quantity",
        "unit_price",
        "line_value",
        "load_date",
    )


def fct_orders(stg: DataFrame) -> DataFrame:
    """Order fact: one row per staged invoice.

    Customer, time and load date are independent maxima (strings compare
    as strings, so '9' beats '105'); totals are net of returns and include
    lines without a stock code.  Sums skip NULLs; an all-NULL invoice gets
    NULL.
    """
    return (
        drop_null_keys(stg, ["invoice_no"])
        .groupBy("invoice_no")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("invoice_date").alias("invoice_date"),
            F.sum("line_value").alias("order_total"),
            F.sum("quantity").alias("order_quantity"),
            F.max("load_date").alias("load_date"),
        )
    )


def build_models(stg: DataFrame) -> dict[str, DataFrame]:
    """The four marts over one staging DataFrame, keyed by table name."""
    return {
        "dim_products": dim_products(stg),
        "dim_customers": dim_customers(stg),
        "fct_order_lines": fct_order_lines(stg),
        "fct_orders": fct_orders(stg),
    }
