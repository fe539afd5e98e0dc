"""Returns, cohorts and predictions on small hand-built tables."""

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillroll.plans.customers import cohort_retention, match_returns, popular_products, recommend_products, reorder_prediction

LINES = "invoice_no string, stock_code string, customer_id string, invoice_date timestamp_ntz, quantity long"
ORDERS = "customer_id string, invoice_date timestamp_ntz, order_quantity long"


def test_returns_match_the_latest_purchase(spark):
    """One customer buys and returns one code all the time; others lack ids, times or purchases."""
    rng = random.Random(1)
    start = dt.datetime(2023, 1, 1)
    rows = []
    for k in range(600):
        customer = rng.choice(["hot", "hot", "hot", "b", None])
        when = rng.choice([start + dt.timedelta(days=rng.randrange(150), hours=rng.randrange(3)), None, *[start + dt.timedelta(days=rng.randrange(150))] * 8])
        rows.append((f"i{k % 370}", rng.choice(["A", "A", "a", "B"]), customer, when, rng.choice([-2, -1, 0, 1, 5, None])))
    rows += [("r1", "Z", "b", start, -1), ("r1", "Z", "b", start, -1)]
    expected = []
    for invoice, code, customer, when, quantity in rows:
        if quantity is None or quantity >= 0:
            continue
        earlier = [
            (w, i) for i, c, who, w, q in rows
            if q and q > 0 and c == code and who == customer and customer and w and when and w <= when
        ]
        at, found = max(earlier, default=(None, None))
        expected.append((invoice, code, customer, when, -quantity, found, at))
    found = match_returns(spark.createDataFrame(rows, LINES)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_cohorts(spark):
    day = lambda month, d=3: dt.datetime(2023, month, d)
    rows = [
        ("a", day(1), 1), ("a", day(1, 9), 2), ("a", day(3), 1),
        ("b", day(1), 5), ("b", day(2), -5), ("b", day(12), 1),
        ("c", day(2), 1), ("d", day(2), None), (None, day(1), 1), ("e", None, 1),
    ]
    found = sorted(tuple(r) for r in cohort_retention(spark.createDataFrame(rows, ORDERS)).collect())
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert found == [(january, 0, 2, 2, 1.0), (january, 2, 2, 1, 0.5), (january, 11, 2, 1, 0.5), (february, 0, 1, 1, 1.0)]
    assert cohort_retention(spark.createDataFrame([], ORDERS)).count() == 0


def orders(spark, moved=0):
    """Regular customers order every ten days, the others once; ``moved`` shifts orders in the held-out month."""
    end = dt.datetime(2023, 6, 30)
    rows = [("last", end, 1)]
    for k in range(60):
        for day in range(k % 10, 150, 10) if k % 2 else [k]:
            back = dt.timedelta(days=day if day >= 31 else max(0, day - moved))
            rows.append((f"c{k}", end - back, 1))
    return spark.createDataFrame(rows, ORDERS)


def test_scores_rest_on_earlier_orders_and_tell_who_comes_back(spark):
    found = {r["customer_id"]: r for r in reorder_prediction(orders(spark)).collect()}
    regular = [r for c, r in found.items() if int(c[1:]) % 2]
    single = [r for c, r in found.items() if not int(c[1:]) % 2]
    assert len(regular) == 30 and all(r["ordered"] for r in regular) and not any(r["ordered"] for r in single)
    assert min(r["score"] for r in regular) > max(r["score"] for r in single)
    again = {r["customer_id"]: r["score"] for r in reorder_prediction(orders(spark, moved=5)).collect()}
    assert again == {c: r["score"] for c, r in found.items()}


def test_prediction_works_after_an_observed_job(spark):
    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("rows")).collect()
    assert rows.get == {"rows": 3}
    # A customer lost long ago gives the regression a second outcome to learn from.
    lost = spark.createDataFrame([("lost", dt.datetime(2023, 2, 1), 1)], ORDERS)
    found = {r["customer_id"]: r["score"] for r in reorder_prediction(orders(spark).union(lost)).collect()}
    assert 0 <= found["lost"] < 0.5 < found["c1"] <= 1


def test_predictions_without_a_past(spark):
    assert reorder_prediction(orders(spark).limit(0)).count() == 0
    few = spark.createDataFrame([("a", dt.datetime(2023, 1, 1), 1), ("b", dt.datetime(2023, 3, 1), 1)], ORDERS)
    assert [(r["customer_id"], r["ordered"]) for r in reorder_prediction(few).collect()] == [("a", False)]


def test_recommended_products_are_new_to_the_customer_and_rest_on_the_past(spark):
    rng = random.Random(4)
    start, cut_off = dt.datetime(2023, 1, 1), dt.datetime(2023, 4, 11)
    rows = [("last", "A0", "c0", cut_off + dt.timedelta(days=30), 1)]
    for k in range(3000):
        kind = rng.randrange(2)  # customers of two kinds, each with products of its own
        customer = rng.choice([f"c{2 * rng.randrange(60) + kind}"] * 9 + [None])
        code = f"{'AB'[kind]}{int(rng.random() ** 2 * 40)}"
        rows.append((f"i{k}", rng.choice([code] * 9 + ["POST"]), customer, start + dt.timedelta(days=rng.randrange(130)), rng.choice([1, 2, -1])))
    rows += [("x", f"A{k}", "all", start, 1) for k in range(40)] + [("y", None, "c1", start, 1), ("z", "A1", "c1", None, 1)]
    fees = spark.createDataFrame([("POST",)], "stock_code string")
    found = [tuple(r) for r in recommend_products(spark.createDataFrame(rows, LINES), fees).collect()]

    valid = [(who, code, when) for _, code, who, when, quantity in rows if who and code not in (None, "POST") and when and quantity > 0]
    before = {(who, code) for who, code, when in valid if when < cut_off}
    later = {(who, code) for who, code, when in valid if when >= cut_off}
    sold, buyers = {code for _, code in before}, {who for who, _ in before}
    for who in buyers:
        own = sorted((rank, code, again) for customer, rank, code, again in found if customer == who)
        new = sold - {code for customer, code in before if customer == who}
        assert [rank for rank, *_ in own] == list(range(1, min(10, len(new)) + 1))
        assert len({code for _, code, _ in own} & new) == len(own)
        assert all(again == ((who, code) in later) for _, code, again in own)
    assert {who for who, *_ in found} <= buyers
    by_buyers = sorted(sold, key=lambda code: (-sum(c == code for _, c in before), code))
    places = popular_products(spark.createDataFrame(list(before), "customer_id string, stock_code string")).collect()
    assert [r.stock_code for r in sorted(places, key=lambda r: r.place)] == by_buyers
    plain = sum((who, code) in later for who in buyers for code in [c for c in by_buyers if (who, c) not in before][:10])
    assert sum(again for *_, again in found) > plain  # better than the same popular products for all

    changed = [row for row in rows if not row[3] or row[3] < cut_off] + [rows[0]]
    again = recommend_products(spark.createDataFrame(changed, LINES), fees).collect()
    assert sorted(r[:3] for r in again) == sorted(r[:3] for r in found)
    assert recommend_products(spark.createDataFrame([], LINES), fees).count() == 0
