"""Table schemas, column orders and the fixed vocabularies of the pipeline."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Business columns of an invoice line, as the raw table stores them.
BUSINESS_FIELDS = (
    ("invoice_no", StringType()),
    ("stock_code", StringType()),
    ("description", StringType()),
    ("quantity", LongType()),
    ("invoice_date", TimestampNTZType()),
    ("unit_price", DoubleType()),
    ("customer_id", StringType()),
    ("country", StringType()),
)

# Lineage columns added at load time.
AUDIT_FIELDS = (
    ("ingested_at", TimestampNTZType()),
    ("source_file", StringType()),
    ("source_row_number", LongType()),
    ("load_date", DateType()),
)

RAW_SCHEMA = _schema(*BUSINESS_FIELDS, *AUDIT_FIELDS)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
BUSINESS_COLUMNS = [name for name, _ in BUSINESS_FIELDS]

# The business key of a raw line; compared untrimmed, NULL equal to NULL.
BUSINESS_KEY = ["invoice_no", "stock_code", "invoice_date"]

# What all lines of an invoice share of it.
INVOICE = ["invoice_no", "invoice_date"]

# Version order among rows of one business key: the first row wins.
VERSION_ORDER = ["ingested_at", "source_file", "source_row_number"]

# Workbook rows as they wait in the landing area: every cell is text.
LANDING_SCHEMA = _schema(
    ("source_file", StringType()),
    ("sheet_row", LongType()),
    ("arrived_at", TimestampNTZType()),
    ("InvoiceNo", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", StringType()),
    ("InvoiceDate", StringType()),
    ("UnitPrice", StringType()),
    ("CustomerID", StringType()),
    ("Country", StringType()),
)

# Workbook headers and the raw column each one becomes.
HEADER_TO_COLUMN = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

FEE_CODES_SCHEMA = _schema(
    ("stock_code", StringType()),
    ("fee_kind", StringType()),
    ("label", StringType()),
)

STG_EVENTS_SCHEMA = _schema(
    ("event_id", StringType()),
    ("invoice_no", StringType()),
    ("stock_code", StringType()),
    ("invoice_date", TimestampNTZType()),
    ("description", StringType()),
    ("quantity", LongType()),
    ("unit_price", DoubleType()),
    ("line_value", DoubleType()),
    ("customer_id", StringType()),
    ("country", StringType()),
    ("is_negative_quantity", BooleanType()),
    ("is_missing_customer_id", BooleanType()),
    ("is_missing_description", BooleanType()),
    ("is_invalid_price", BooleanType()),
    ("is_valid_transaction", BooleanType()),
    ("ingested_at", TimestampNTZType()),
    ("source_file", StringType()),
    ("source_row_number", LongType()),
    ("load_date", DateType()),
)

STG_EVENTS_LEGACY_SCHEMA = _schema(
    *BUSINESS_FIELDS,
    *AUDIT_FIELDS,
    ("is_special_stock_code", BooleanType()),
    ("is_missing_description", BooleanType()),
    ("is_missing_quantity", BooleanType()),
    ("is_missing_customer_id", BooleanType()),
    ("is_negative_quantity", BooleanType()),
    ("is_adjustment_like_line", BooleanType()),
    ("line_value", DoubleType()),
)

DIM_PRODUCTS_SCHEMA = _schema(("stock_code", StringType()), ("description", StringType()))
DIM_CUSTOMERS_SCHEMA = _schema(("customer_id", StringType()), ("country", StringType()))

FCT_ORDER_LINES_SCHEMA = _schema(
    ("invoice_no", StringType()),
    ("stock_code", StringType()),
    ("customer_id", StringType()),
    ("invoice_date", TimestampNTZType()),
    ("quantity", LongType()),
    ("unit_price", DoubleType()),
    ("line_value", DoubleType()),
    ("load_date", DateType()),
)

FCT_ORDERS_SCHEMA = _schema(
    ("invoice_no", StringType()),
    ("customer_id", StringType()),
    ("invoice_date", TimestampNTZType()),
    ("order_total", DoubleType()),
    ("order_quantity", LongType()),
    ("load_date", DateType()),
)

MODEL_SCHEMAS = {
    "stg_events": STG_EVENTS_SCHEMA,
    "dim_products": DIM_PRODUCTS_SCHEMA,
    "dim_customers": DIM_CUSTOMERS_SCHEMA,
    "fct_order_lines": FCT_ORDER_LINES_SCHEMA,
    "fct_orders": FCT_ORDERS_SCHEMA,
}

# Characters stripped from both ends of text: space, tab, line feed,
# carriage return, form feed, vertical tab and no-break space.
WHITESPACE = " \t\n\r\f\v\u00a0"

# Stock codes of fee and adjustment lines, matched exactly.
SPECIAL_STOCK_CODES = ("POST", "M", "DOT", "D", "C2")

# Upper-case words whose presence in a description marks an adjustment line.
ADJUSTMENT_KEYWORDS = ("DISCOUNT", "POSTAGE", "CARRIAGE", "MANUAL")

# Text layout of invoice times in workbooks and landing rows.
INVOICE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
