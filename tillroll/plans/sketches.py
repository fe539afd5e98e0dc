"""Approximate aggregates for dashboards: distinct customers, order-value quantiles, heavy products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import clean_customer_id, month_start

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers(raw: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct known customers per invoice month from mergeable HLL sketches.

    Sketches combine map-side, so a month's shuffle is one sketch per
    task.  With ``lg_config_k=16`` small counts are kept as exact coupon
    lists and large ones have about 0.4% relative standard error.
    """
    known = raw.where(F.col("invoice_date").isNotNull() & F.col("customer_id").isNotNull())
    return known.groupBy(month_start().alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(clean_customer_id("customer_id"), lg_config_k)).alias(
            "approx_customers"
        )
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000, quantiles=QUANTILES) -> DataFrame:
    """Percentiles of order totals per month; rank error at most n/accuracy."""
    dated = orders.where(F.col("order_total").isNotNull() & F.col("invoice_date").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_month = dated.groupBy(month_start().alias("month")).agg(
        F.percentile_approx("order_total", qs, accuracy).alias("values")
    )
    return per_month.select(
        "month", F.posexplode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("i", "qv")
    ).select("month", F.col("qv.q").alias("q"), F.col("qv.value").alias("value"))


def heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Stock codes carrying at least ``share`` of all lines, with their line count.

    One aggregation counts lines per code (combined map-side, so a code
    with a third of all rows costs one partial count per task); the total
    is a scalar subquery over those counts.  The counts are exact.
    """
    counts = lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines")).scalar()
    return counts.where(F.col("approx_lines") >= F.lit(share) * total)
