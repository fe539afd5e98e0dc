"""Business reports over the staged data and marts, and load-monitoring reports over raw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import event_date, month_start
from ..operators import top_n_per_group
from ..schemas import BUSINESS_KEY, INVOICE, RAW_COLUMNS
from ..sources.tables import intermediate


def lines_with_country(stg: DataFrame) -> DataFrame:
    """Line-fact rows (both keys present) that keep their staged country."""
    return stg.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())


def monthly_revenue_by_country(lines: DataFrame) -> DataFrame:
    """Net revenue, distinct invoices and distinct known customers per invoice month and country."""
    return lines.groupBy(month_start().alias("month"), "country").agg(
        F.sum("line_value").alias("net_revenue"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def non_fee_lines(lines: DataFrame, fee_codes: DataFrame) -> DataFrame:
    """Lines whose stock code is not a fee code (exact match).

    The fee-code table is tiny and its size is known from file statistics,
    so the anti join is planned as a broadcast; a larger code list would
    fall back to a shuffle join.
    """
    return lines.join(fee_codes.select("stock_code"), "stock_code", "left_anti")


def top_products_by_month(lines: DataFrame, fee_codes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest net sales value per invoice month, fees excluded."""
    dated = non_fee_lines(lines.where(F.col("invoice_date").isNotNull()), fee_codes)
    sales = dated.groupBy(month_start().alias("month"), "stock_code").agg(
        F.sum("line_value").alias("net_value"), F.sum("quantity").alias("units")
    )
    order = [F.col("net_value").desc_nulls_last(), F.col("stock_code").asc()]
    top = top_n_per_group(sales, ["month"], order, n=n, rank_col="rank")
    return top.select("month", "rank", "stock_code", "net_value", "units")


def customer_summary(orders: DataFrame) -> DataFrame:
    """Per known customer: orders, first and last purchase, net spend and returned value."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("invoice_date").alias("first_order_at"),
            F.max("invoice_date").alias("last_order_at"),
            F.sum("order_total").alias("net_spend"),
            F.coalesce(
                -F.sum(F.when(F.col("order_total") < 0, F.col("order_total"))), F.lit(0.0)
            ).alias("returned_value"),
        )
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Units sold and returned per product and the return rate (NULL when nothing sold)."""
    q = F.col("quantity")
    sums = lines.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("returned_units"),
    )
    return sums.withColumn(
        "return_rate",
        F.when(
            F.col("sold_units") != 0, F.col("returned_units").cast("double") / F.col("sold_units").cast("double")
        ),
    )


def fee_share_by_month(lines: DataFrame, fee_codes: DataFrame) -> DataFrame:
    """Fee value per month and fee kind, and its share of the month's line value."""
    dated = lines.where(F.col("invoice_date").isNotNull()).select(
        month_start().alias("month"), "stock_code", "line_value"
    )
    month_totals = dated.groupBy("month").agg(F.sum("line_value").alias("month_value"))
    fees = (
        dated.join(fee_codes.select("stock_code", "fee_kind"), "stock_code", "inner")
        .groupBy("month", "fee_kind")
        .agg(F.sum("line_value").alias("fee_value"))
    )
    return fees.join(month_totals, "month", "inner").select(
        "month",
        "fee_kind",
        "fee_value",
        F.when(F.col("month_value") != 0, F.col("fee_value") / F.col("month_value")).alias("share"),
    )


def load_latency(raw: DataFrame) -> DataFrame:
    """Rows per load date and number of days between invoice date and ingestion date."""
    dated = raw.where(F.col("invoice_date").isNotNull() & F.col("ingested_at").isNotNull())
    lag = F.datediff(event_date("ingested_at"), event_date("invoice_date")).cast("int")
    return dated.groupBy("load_date", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that occur more than once, compared on all columns, with their copy count.

    Hardly any row repeats, so counting starts after the exchange, where a task holds few rows.  Lines of one
    invoice go to the same task side by side, and their repeated values compress well.
    """
    copies = raw.repartition(*INVOICE).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return copies.select(
        "invoice_no", "stock_code", "invoice_date", "ingested_at", "source_file", "source_row_number", "copies"
    )


def customer_country_history(stg: DataFrame) -> DataFrame:
    """Customer country as validity intervals, a new version at each change of country.

    Repeated (customer, time, country) rows are collapsed first, and stored
    since several steps read them; a run of equal rows never starts a
    version.  A customer's points are ordered
    within hourly buckets (``partitionBy(customer, hour)``), so a customer
    holding a large share of all lines is spread over as many tasks as it
    has hours instead of one.  What crosses a bucket edge is carried by
    one summary row per (customer, hour): its last country (the row
    before the next bucket's first point) and its first version start
    (the ``valid_to`` of the previous bucket's last version).  Only those
    summaries are ordered per customer, and they number at most the
    hours the data spans.
    """
    known = F.col("customer_id").isNotNull() & F.col("country").isNotNull() & F.col("invoice_date").isNotNull()
    points = intermediate(stg.where(known).select("customer_id", "invoice_date", "country").distinct(), "country-points")
    points = points.withColumn("__hour", F.date_trunc("hour", F.col("invoice_date")))
    in_hour = Window.partitionBy("customer_id", "__hour").orderBy("invoice_date", "country")
    by_hour = Window.partitionBy("customer_id").orderBy("__hour")
    last_of_hour = points.groupBy("customer_id", "__hour").agg(
        F.max(F.struct("invoice_date", "country"))["country"].alias("__last")
    )
    carried = last_of_hour.select("customer_id", "__hour", F.lag("__last").over(by_hour).alias("__carried"))
    previous = F.coalesce(F.lag("country").over(in_hour), F.col("__carried"))
    starts = (
        points.join(carried, ["customer_id", "__hour"])
        .withColumn("__previous", previous)
        .where(F.col("__previous").isNull() | (F.col("__previous") != F.col("country")))
        .select("customer_id", "country", F.col("invoice_date").alias("valid_from"), "__hour")
    )
    first_of_hour = starts.groupBy("customer_id", "__hour").agg(F.min("valid_from").alias("__first"))
    following = first_of_hour.select("customer_id", "__hour", F.lead("__first").over(by_hour).alias("__following"))
    version_order = Window.partitionBy("customer_id", "__hour").orderBy("valid_from", "country")
    valid_to = F.coalesce(F.lead("valid_from").over(version_order), F.col("__following"))
    return (
        starts.join(following, ["customer_id", "__hour"])
        .select("customer_id", "country", "valid_from", valid_to.alias("valid_to"))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def product_description_variants(stg: DataFrame) -> DataFrame:
    """Products with two or more staged descriptions: each variant's lines and time span."""
    variants = (
        stg.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("invoice_date").alias("first_seen"),
            F.max("invoice_date").alias("last_seen"),
        )
    )
    per_code = Window.partitionBy("stock_code")
    return (
        variants.withColumn("__variants", F.count(F.lit(1)).over(per_code))
        .where(F.col("__variants") >= 2)
        .drop("__variants")
    )


def daily_sales_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per invoice date: orders, lines, units, net revenue and guest revenue."""
    per_day_orders = (
        orders.where(F.col("invoice_date").isNotNull())
        .groupBy(event_date().alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_total").alias("net_revenue"),
            F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("order_total"))), F.lit(0.0)).alias(
                "guest_revenue"
            ),
        )
    )
    per_day_lines = (
        lines.where(F.col("invoice_date").isNotNull())
        .groupBy(event_date().alias("event_date"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )
    return per_day_orders.join(per_day_lines, "event_date", "left").select(
        "event_date",
        "orders",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        "units",
        "net_revenue",
        "guest_revenue",
    )


def _changed(a: Column, b: Column, name: str) -> Column:
    return F.when(~a.eqNullSafe(b), F.lit(name))


def late_reload_report(raw: DataFrame) -> DataFrame:
    """Keys reloaded by a later batch whose winning version changed value.

    Rows are exchanged once, by invoice: everything that follows looks at one
    key at a time.  The latest row of each (key, batch) is found by an
    aggregate, and beside a key's latest batch stand the one before it and
    the time of the first.
    """
    version = F.struct("source_file", "source_row_number", "quantity", "unit_price", "description")
    rows = raw.select(*BUSINESS_KEY, "ingested_at", version.alias("v")).repartition(*INVOICE)
    per_batch = rows.groupBy(*BUSINESS_KEY, "ingested_at").agg(F.max("v").alias("v"))
    key = Window.partitionBy(*BUSINESS_KEY)
    latest_first = key.orderBy(F.col("ingested_at").desc_nulls_last())
    batch = F.struct("ingested_at", "v")
    joined = per_batch.select(
        *BUSINESS_KEY,
        F.row_number().over(latest_first).alias("__rank"),
        batch.alias("win"),
        F.lead(batch).over(latest_first).alias("prev"),
        F.min("ingested_at").over(key).alias("first_ingested_at"),
    ).where((F.col("__rank") == 1) & F.col("prev").isNotNull())
    win, prev = F.col("win.v"), F.col("prev.v")
    changed = F.concat_ws(
        ",",
        _changed(win["quantity"], prev["quantity"], "quantity"),
        _changed(win["unit_price"], prev["unit_price"], "unit_price"),
        _changed(win["description"], prev["description"], "description"),
    )
    return (
        joined.select(
            *BUSINESS_KEY,
            "first_ingested_at",
            F.col("win.ingested_at").alias("winner_ingested_at"),
            changed.alias("changed"),
        )
        .where(F.col("changed") != "")
    )


def batch_summary(raw: DataFrame) -> DataFrame:
    """Per batch (ingestion time and file) and invoice date: rows and invoice-time bounds."""
    return raw.groupBy("ingested_at", "source_file", event_date().alias("event_date")).agg(
        F.max("load_date").alias("load_date"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("invoice_date").alias("first_invoice_at"),
        F.max("invoice_date").alias("last_invoice_at"),
    ).select("ingested_at", "source_file", "event_date", "load_date", "row_count", "first_invoice_at", "last_invoice_at")


def batch_preview(raw: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows of each batch in source order, with invoice number and audit columns."""
    order = [F.col("source_file").asc(), F.col("source_row_number").asc()]
    first = top_n_per_group(raw, ["ingested_at"], order, n=n, rank_col="preview_rank")
    return first.select("ingested_at", "preview_rank", "invoice_no", "source_file", "source_row_number", "load_date")


def load_row_counts(source: DataFrame, batch: DataFrame, raw_before: DataFrame) -> DataFrame:
    """Rows in the source, rows loaded and rows in the raw table after the load."""
    src = source.agg(F.count(F.lit(1)).alias("n")).select(F.lit("source_rows").alias("measure"), "n")
    loaded = batch.agg(F.count(F.lit(1)).alias("n")).select(F.lit("loaded_rows").alias("measure"), "n")
    before = raw_before.agg(F.count(F.lit(1)).alias("n"))
    after = before.unionByName(batch.agg(F.count(F.lit(1)).alias("n"))).agg(F.sum("n").alias("n"))
    table = after.select(F.lit("table_rows").alias("measure"), "n")
    return src.unionByName(loaded).unionByName(table).select("measure", F.col("n").cast("bigint").alias("row_count"))

