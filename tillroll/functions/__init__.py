"""Column expressions: cleaning, flags, values, parsing and casts."""
from .flags import (
    is_adjustment_like,
    is_invalid_price,
    is_missing,
    is_negative_quantity,
    is_negative_quantity_legacy,
    is_special_stock_code,
    is_valid_transaction,
)
from .text import (
    clean_customer_id,
    clean_customer_id_legacy,
    keyword_match,
    normalize_text,
    strip_whitespace,
    trim_key,
)
from .time import (
    event_date,
    invoice_time_is_bad,
    month_start,
    parse_invoice_time,
    run_clock,
    try_parse_invoice_time,
    utc_now,
)
from .values import line_value, random_event_id, surrogate_key

__all__ = [
    "clean_customer_id",
    "clean_customer_id_legacy",
    "event_date",
    "invoice_time_is_bad",
    "is_adjustment_like",
    "is_invalid_price",
    "is_missing",
    "is_negative_quantity",
    "is_negative_quantity_legacy",
    "is_special_stock_code",
    "is_valid_transaction",
    "keyword_match",
    "line_value",
    "month_start",
    "normalize_text",
    "parse_invoice_time",
    "random_event_id",
    "run_clock",
    "strip_whitespace",
    "surrogate_key",
    "trim_key",
    "try_parse_invoice_time",
    "utc_now",
]
