"""Questions about single customers: which purchase a return reverses, who comes back, who will."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_start
from ..operators import top_n_per_group
from ..sources.tables import intermediate
from .mining import similar_products
from .reports import non_fee_lines

OFFERS_PER_TASK = 4_000_000  # rows that one task sums up to recommend products


def match_returns(lines: DataFrame) -> DataFrame:
    """Every returned line with the purchase that it most likely reverses.

    That is the customer's latest line of the same code with a positive quantity, at or before the time of the
    return; of several at that time, the one with the greatest invoice number.  Guests' returns, and those without
    a time or an earlier purchase, stay with NULLs.

    Purchases and returns are put in one order by time within (customer, code, month), where a running maximum finds
    the latest purchase so far.  The latest of earlier months comes from one summary row per month, so a customer
    who buys a code all the time is spread over as many tasks as there are months.
    """
    keys = ["customer_id", "stock_code"]
    known = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull() & (F.col("quantity") != 0))
    purchase = F.when(F.col("quantity") > 0, F.struct("invoice_date", "invoice_no"))
    events = known.select(*keys, "invoice_no", "invoice_date", "quantity", purchase.alias("purchase"), month_start().alias("month"))
    # Only products that a customer returned matter.
    returned = events.where("quantity < 0").select(*keys).distinct()
    events = intermediate(events.join(returned, keys, "left_semi"), "returned-products")
    months = events.groupBy(*keys, "month").agg(F.max("purchase").alias("latest"))
    before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(*keys, "month", F.max("latest").over(before).alias("carried"))
    so_far = Window.partitionBy(*keys, "month").orderBy("invoice_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("purchase", F.max("purchase").over(so_far)).where("quantity < 0").join(months, [*keys, "month"])
    matched = matched.withColumn("purchase", F.coalesce("purchase", "carried"))
    unknown = lines.where((F.col("quantity") < 0) & (F.col("customer_id").isNull() | F.col("invoice_date").isNull()))
    none = F.lit(None).cast(matched.schema["purchase"].dataType)
    columns = ["invoice_no", *keys, "invoice_date", "quantity"]
    both = matched.select(*columns, "purchase").union(unknown.select(*columns, none.alias("purchase")))
    return both.select(
        F.col("invoice_no").alias("return_invoice_no"),
        "stock_code",
        "customer_id",
        F.col("invoice_date").alias("returned_at"),
        (-F.col("quantity")).alias("returned_units"),
        F.col("purchase.invoice_no").alias("purchase_invoice_no"),
        F.col("purchase.invoice_date").alias("purchased_at"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months.

    An order counts as a purchase if its customer, time and a positive quantity are known.
    """
    bought = F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull() & (F.col("order_quantity") > 0)
    months = orders.where(bought).groupBy("customer_id").agg(F.collect_set(month_start()).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort buys in its first month.
    first = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", first).select(
        "cohort_month", "months_later", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


ORDER_FEATURES = ["log_orders", "log_days_since_last", "log_days_known", "log_orders_a_month"]


def order_features(orders: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """What the orders before ``cut_off`` say about each customer, one row per customer who has any."""
    at = F.lit(cut_off).cast("timestamp_ntz")
    days = lambda time: F.datediff(at, time)
    counts = orders.where(F.col("invoice_date") < at).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), days(F.max("invoice_date")).alias("since_last"), days(F.min("invoice_date")).alias("known")
    )
    return counts.select(
        "customer_id",
        F.log1p("orders").alias("log_orders"),
        F.log1p("since_last").alias("log_days_since_last"),
        F.log1p("known").alias("log_days_known"),
        F.log1p(30 * F.col("orders") / (F.col("known") + 30)).alias("log_orders_a_month"),
    )


def _with_outcome(orders: DataFrame, start: dt.datetime, end: dt.datetime | None) -> DataFrame:
    """Features before ``start``, and whether the customer ordered from then on (and before ``end``)."""
    later = orders.where(F.col("invoice_date") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        later = later.where(F.col("invoice_date") < F.lit(end).cast("timestamp_ntz"))
    later = later.select("customer_id").distinct().withColumn("again", F.lit(True))
    return order_features(orders, start).join(later, "customer_id", "left").withColumn("ordered", F.coalesce("again", F.lit(False)))


def reorder_prediction(orders: DataFrame, horizon: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """How likely each known customer is to order within ``horizon``, and whether they did.

    The last ``horizon`` of the data is held out: scores rest on orders before it alone.  A logistic regression learns
    from the same question asked one horizon earlier.  Where that past has no two kinds of customers to learn from, the
    number of orders in the time since the first is the score.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    known = orders.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    known = known.select("customer_id", "invoice_date").checkpoint()
    last = known.agg(F.max("invoice_date")).first()[0]
    if last is None:
        return known.select("customer_id", F.lit(0.0).alias("score"), F.lit(False).alias("ordered"))
    cut_off = last - horizon
    past = _with_outcome(known, cut_off - horizon, cut_off).withColumn("label", F.col("ordered").cast("double")).checkpoint()
    now = _with_outcome(known, cut_off, None)
    if past.select("label").distinct().count() < 2:
        return now.select("customer_id", F.col("log_orders_a_month").alias("score"), "ordered")
    features = VectorAssembler(inputCols=ORDER_FEATURES, outputCol="features")
    model = LogisticRegression(regParam=0.001).fit(features.transform(past))
    # Only the weights go to the tasks: a fitted model holds its session, which can't be sent once it has observed a write.
    weighted = sum(float(weight) * F.col(name) for name, weight in zip(ORDER_FEATURES, model.coefficients)) + model.intercept
    return now.select("customer_id", (1 / (1 + F.exp(-weighted))).alias("score"), "ordered")


def popular_products(buyers: DataFrame) -> DataFrame:
    """One row per stock code of distinct (customer, code) rows: its ``buyers`` and its place by them, from 1.

    Ties go to the smaller code.  Codes are numbered among those with as many buyers, behind all with more.
    """
    codes = buyers.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = codes.groupBy("buyers").agg(F.count(F.lit(1)).alias("codes"))
    above = F.sum("codes").over(Window.orderBy(F.col("buyers").desc())) - F.col("codes")
    within = F.row_number().over(Window.partitionBy("buyers").orderBy("stock_code"))
    placed = codes.join(sizes.select("buyers", above.alias("above")), "buyers")
    return placed.select("stock_code", "buyers", (F.col("above") + within).cast("int").alias("place"))


def recommend_products(
    lines: DataFrame, fee_codes: DataFrame, n: int = 10, horizon: dt.timedelta = dt.timedelta(days=30)
) -> DataFrame:
    """The ``n`` products that each known customer is likeliest to buy next, and whether they did.

    The last ``horizon`` of the purchases is held out: recommendations rest on earlier ones alone.  A product
    scores by its number of buyers, raised by how alike its buyers are to those of the products that the customer
    bought (``similar_products``).  Products bought before never come up.

    Whoever bought k products has n others among the k + n most popular ones, so these and the similar products
    are all that needs a score; customers are never paired with the whole catalogue.  A customer's purchases come
    together before they are spread out to these offers, which are summed where they arise and never exchanged.  So
    only tables of one row per product are sent to all tasks.
    """
    known = F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull() & (F.col("quantity") > 0)
    bought = non_fee_lines(lines.where(known), fee_codes).select("customer_id", "stock_code", "invoice_date")
    bought = bought.groupBy("customer_id", "stock_code").agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")
    ).where(F.col("stock_code").isNotNull()).checkpoint()
    end = bought.agg(F.max("last")).first()[0]
    cut_off = F.lit(None if end is None else end - horizon).cast("timestamp_ntz")
    before = bought.where(F.col("first") < cut_off).select("customer_id", "stock_code").checkpoint()
    popular = popular_products(before).checkpoint()

    numbers = popular.select("stock_code", "place")
    others = numbers.select(F.col("stock_code").alias("similar_code"), F.col("place").alias("other"))
    similar = similar_products(before, 2 * n).join(numbers, "stock_code").join(others, "similar_code")
    alike = F.collect_list(F.struct(F.col("other").alias("place"), "similarity", F.lit(False).alias("owned")))
    similar = similar.groupBy("place").agg(alike.alias("alike"))

    tasks = math.ceil(before.count() * (2 * n + 2) / OFFERS_PER_TASK) or 1
    own = before.join(F.broadcast(numbers), "stock_code").select("customer_id", "place").repartition(tasks, "customer_id")
    customer = Window.partitionBy("customer_id")
    own = own.select(
        "*",
        F.count(F.lit(1)).over(customer).cast("int").alias("codes"),
        F.row_number().over(customer.orderBy("place")).alias("k"),
    ).join(F.broadcast(similar), "place", "left")

    def offer(place: Column, owned: bool) -> Column:
        return F.struct(place.alias("place"), F.lit(0.0).alias("similarity"), F.lit(owned).alias("owned"))

    # The k-th purchase offers the k-th most popular product, and the last one n more.
    common = F.sequence("k", F.when(F.col("k") == F.col("codes"), F.col("k") + n).otherwise(F.col("k")))
    none = F.array().cast(similar.schema["alike"].dataType)
    offers = F.concat(
        F.array(offer(F.col("place"), True)), F.transform(common, lambda place: offer(place, False)), F.coalesce("alike", none)
    )
    offered = own.select("customer_id", "codes", F.explode(offers).alias("offer")).groupBy("customer_id", "codes", "offer.place").agg(
        F.sum("offer.similarity").alias("similarity"), F.bool_or("offer.owned").alias("owned")
    )
    scored = offered.where(~F.col("owned")).join(F.broadcast(popular), "place").select(
        "customer_id", "stock_code", (F.col("buyers") * (1 + F.col("similarity") / F.col("codes"))).alias("score")
    )
    best = top_n_per_group(scored, ["customer_id"], [F.col("score").desc(), F.col("stock_code")], n, "rank")
    later = bought.where(F.col("last") >= cut_off).select("customer_id", "stock_code", F.lit(True).alias("again"))
    return best.join(later, ["customer_id", "stock_code"], "left").select(
        "customer_id", "rank", "stock_code", F.coalesce("again", F.lit(False)).alias("bought")
    )
