"""What the raw table's history of loads tells: revenue as it was known, and loads unlike earlier ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_invalid_price, is_missing, is_negative_quantity, line_value, month_start, trim_key
from ..schemas import BUSINESS_KEY


def revenue_as_known(raw: DataFrame) -> DataFrame:
    """Each invoice month's lines, units and net revenue as they were known at the end of every later month of loads.

    A version of a line holds from the first month end after its load until a later version replaces it.  Only what
    changes at a month end is summed; running totals of these few sums give every state, so the lines are read and
    shuffled once, not once per month end.  Months stand at every month end from their first line on.
    """
    as_of = F.add_months(F.trunc(F.to_date("ingested_at"), "month"), 1)
    month_ends = sorted(r[0] for r in raw.select(as_of.alias("as_of")).distinct().collect() if r[0])
    version = F.struct("ingested_at", "source_file", "source_row_number", "quantity", line_value().alias("value"))
    complete = trim_key("invoice_no").isNotNull() & trim_key("stock_code").isNotNull() & F.col("invoice_date").isNotNull()
    versions = raw.where(complete).groupBy(*BUSINESS_KEY, as_of.alias("as_of")).agg(F.max(version).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*BUSINESS_KEY).orderBy("as_of"))
    changes = versions.withColumn("before", before)

    def change(column: str, what: Callable[[Column], Column]) -> Column:
        """The sum over what is new less the sum over what it replaces."""
        return F.sum(what(F.col(f"now.{column}")) - F.when(F.col("before").isNull(), 0).otherwise(what(F.col(f"before.{column}"))))

    amount = lambda c: F.coalesce(c, F.lit(0))
    filled = lambda c: c.isNotNull().cast("long")
    sums = changes.groupBy(month_start().alias("month"), "as_of").agg(
        F.count_if(F.col("before").isNull()).alias("lines"),
        change("quantity", amount).alias("units"),
        change("quantity", filled).alias("with_units"),
        change("value", amount).alias("revenue"),
        change("value", filled).alias("with_value"),
    )
    by_time = Window.partitionBy("month").orderBy("as_of")
    states = sums.select(
        "month",
        "as_of",
        F.lead("as_of").over(by_time).alias("until"),
        *[F.sum(c).over(by_time).alias(c) for c in ("lines", "units", "with_units", "revenue", "with_value")],
    )
    ends = F.array(*[F.lit(end) for end in month_ends]).cast("array<date>")
    held = F.filter(ends, lambda end: (end >= F.col("as_of")) & (F.col("until").isNull() | (end < F.col("until"))))
    return states.select(
        F.explode(held).alias("as_of"),
        "month",
        "lines",
        F.when(F.col("with_units") > 0, F.col("units")).alias("units"),
        F.when(F.col("with_value") > 0, F.col("revenue")).alias("net_revenue"),
    )


def load_alerts(raw: DataFrame, least_loads: int = 7, deviations: float = 3.0) -> DataFrame:
    """Row count and shares of faulty rows of each load date, against the mean of all earlier load dates.

    An alert needs ``least_loads`` earlier dates, and a value more than ``deviations`` standard deviations from their
    mean.  Windows reach back only, so later loads never change an earlier result; they order one row per load date.
    """
    share = lambda flag: F.count_if(flag) / F.count(F.lit(1))
    measures = {
        "rows": F.count(F.lit(1)).cast("double"),
        "negative_quantity": share(is_negative_quantity()),
        "missing_customer_id": share(is_missing("customer_id")),
        "missing_description": share(is_missing("description")),
        "invalid_price": share(is_invalid_price()),
    }
    dates = raw.groupBy("load_date").agg(*[value.alias(name) for name, value in measures.items()])
    values = dates.unpivot("load_date", list(measures), "measure", "value")
    earlier = Window.partitionBy("measure").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    expected, spread = F.avg("value").over(earlier), F.stddev_pop("value").over(earlier)
    away = F.abs(F.col("value") - expected)
    alert = (F.count("value").over(earlier) >= least_loads) & (away > deviations * spread) & (away > 1e-9)
    return values.select("load_date", "measure", "value", expected.alias("expected"), F.coalesce(alert, F.lit(False)).alias("alert"))


def revenue_bridge(lines: DataFrame, fee_codes: DataFrame) -> DataFrame:
    """Each month's change in revenue, split by cause: volume, price, new and dropped products, returns and fees.

    Sums per month and code are put beside those of the month before by counting every month a second time, one month
    later; so no month is joined with another.
    """
    value = F.col("line_value")
    sold = F.col("fee").isNull() & (F.col("quantity") > 0)
    fees = fee_codes.select("stock_code", F.lit(True).alias("fee"))
    dated = lines.where(F.col("invoice_date").isNotNull() & value.isNotNull()).join(fees, "stock_code", "left")
    sums = dated.groupBy(month_start().alias("month"), "stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(value).alias("revenue"),
        F.sum(F.when(F.col("fee"), value).otherwise(0.0)).alias("fees"),
        F.sum(F.when(F.col("fee").isNull() & (F.col("quantity") < 0), value).otherwise(0.0)).alias("returns"),
        F.sum(F.when(sold, F.col("quantity"))).cast("double").alias("units"),
        F.sum(F.when(sold, value)).alias("sales"),
    )
    measures = ["lines", "revenue", "fees", "returns", "units", "sales"]
    nothing = [F.lit(None).cast(sums.schema[m].dataType) for m in measures]
    now = sums.select("month", "stock_code", *measures, *[n.alias(f"old_{m}") for n, m in zip(nothing, measures)])
    then = sums.select(F.add_months("month", 1).alias("month"), "stock_code", *[n.alias(m) for n, m in zip(nothing, measures)], *measures)
    both = now.union(then).groupBy("month", "stock_code").agg(
        *[F.sum(c).alias(c) for m in measures for c in (m, f"old_{m}")]
    )
    units, sales, old_units, old_sales = (F.col(c) for c in ("units", "sales", "old_units", "old_sales"))
    price = old_sales / old_units
    effects = {
        "previous_revenue": F.col("old_revenue"),
        "volume_effect": (units - old_units) * price,
        "price_effect": sales - units * price,
        "new_products": F.when(old_units.isNull(), sales),
        "dropped_products": F.when(units.isNull(), -old_sales),
        "returns_effect": F.coalesce("returns", F.lit(0.0)) - F.coalesce("old_returns", F.lit(0.0)),
        "fees_effect": F.coalesce("fees", F.lit(0.0)) - F.coalesce("old_fees", F.lit(0.0)),
        "revenue": F.col("revenue"),
    }
    total = both.groupBy("month").agg(
        F.sum("lines").alias("lines"), *[F.coalesce(F.sum(e), F.lit(0.0)).alias(name) for name, e in effects.items()]
    )
    return total.where("lines > 0").drop("lines")


def suspect_lines(lines: DataFrame, times: float = 50) -> DataFrame:
    """Lines whose quantity is at least ``times`` the usual one of their product, an exact median.

    Distinct quantities are counted before the shuffle, so a product with a large share of all lines costs little.
    """
    size = F.abs("quantity")
    usual = lines.where("quantity != 0").groupBy("stock_code").agg(F.percentile(size, 0.5).alias("usual_units"))
    found = lines.join(usual, "stock_code").where(size >= times * F.col("usual_units"))
    return found.select("invoice_no", "stock_code", "customer_id", "invoice_date", "quantity", "line_value", "usual_units")
