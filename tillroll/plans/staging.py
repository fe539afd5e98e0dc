"""Staging models: the current deduplicated staging and the legacy row-keeping one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from ..functions import (
    clean_customer_id,
    clean_customer_id_legacy,
    is_adjustment_like,
    is_invalid_price,
    is_missing,
    is_negative_quantity,
    is_negative_quantity_legacy,
    is_special_stock_code,
    is_valid_transaction,
    line_value,
    normalize_text,
    random_event_id,
    surrogate_key,
    trim_key,
)
from ..operators import dedup_latest
from ..schemas import BUSINESS_KEY


def stage_rows(latest: DataFrame, event_id: str = "stable") -> DataFrame:
    """Clean and flag already-deduplicated raw rows into the staging layout.

    One ``select`` over the raw columns: the flags read the raw values, not
    the cleaned ones, so ``' POST'`` is not a fee code and a blank
    description is present.  ``event_id`` is SHA-256 of the untrimmed key
    (``"stable"``) or a random UUID (``"random"``).
    """
    ident = surrogate_key(*BUSINESS_KEY) if event_id == "stable" else random_event_id()
    return latest.select(
        ident.alias("event_id"),
        trim_key("invoice_no").alias("invoice_no"),
        trim_key("stock_code").alias("stock_code"),
        "invoice_date",
        normalize_text("description").alias("description"),
        "quantity",
        "unit_price",
        line_value().alias("line_value"),
        clean_customer_id("customer_id").alias("customer_id"),
        normalize_text("country").alias("country"),
        is_negative_quantity().alias("is_negative_quantity"),
        is_missing("customer_id").alias("is_missing_customer_id"),
        is_missing("description").alias("is_missing_description"),
        is_invalid_price().alias("is_invalid_price"),
        is_valid_transaction().alias("is_valid_transaction"),
        "ingested_at",
        "source_file",
        "source_row_number",
        "load_date",
    )


def stg_events(raw: DataFrame, event_id: str = "stable") -> DataFrame:
    """Staging: the latest version of each untrimmed business key, cleaned and flagged.

    Deduplication comes before cleaning, so ``'B2'`` and ``'B2 '`` are two
    keys that share a stock code afterwards.
    """
    return stage_rows(dedup_latest(raw), event_id)


def stg_events_legacy(raw: DataFrame) -> DataFrame:
    """Legacy staging: every raw row kept, cleaned, with six flags that may be NULL.

    A single projection with no shuffle.  Customer ids lose every '.0'
    before they are stripped, the reverse of the current order.
    """
    return raw.select(
        trim_key("invoice_no").alias("invoice_no"),
        trim_key("stock_code").alias("stock_code"),
        normalize_text("description").alias("description"),
        "quantity",
        "invoice_date",
        "unit_price",
        clean_customer_id_legacy("customer_id").alias("customer_id"),
        normalize_text("country").alias("country"),
        "ingested_at",
        "source_file",
        "source_row_number",
        "load_date",
        is_special_stock_code().alias("is_special_stock_code"),
        is_missing("description").alias("is_missing_description"),
        is_missing("quantity").alias("is_missing_quantity"),
        is_missing("customer_id").alias("is_missing_customer_id"),
        is_negative_quantity_legacy().alias("is_negative_quantity"),
        is_adjustment_like().alias("is_adjustment_like_line"),
        line_value().alias("line_value"),
    )
