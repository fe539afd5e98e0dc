"""Country history against a brute-force scan of each customer's ordered rows."""

import datetime as dt
import random

from tillroll.plans.reports import customer_country_history


def _brute_force(rows):
    per_customer = {}
    for customer, when, country in rows:
        if customer is not None and when is not None and country is not None:
            per_customer.setdefault(customer, []).append((when, country))
    out = []
    for customer, points in per_customer.items():
        points.sort(key=lambda p: (p[0], p[1].encode()))
        starts, previous = [], None
        for when, country in points:
            if country != previous:
                starts.append((when, country))
            previous = country
        for i, (when, country) in enumerate(starts):
            until = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((customer, country, when, until, until is None))
    return sorted(out, key=repr)


def test_history_crosses_hour_edges_like_one_ordered_scan(spark):
    rnd = random.Random(5)
    start = dt.datetime(2023, 12, 1)
    rows = []
    for _ in range(600):
        # one customer holds most rows, spread over many hours with frequent changes
        customer = "hot" if rnd.random() < 0.6 else f"c{rnd.randint(0, 8)}"
        when = start + dt.timedelta(minutes=rnd.randint(0, 60 * 30))
        rows.append((customer, when, rnd.choice(["FRANCE", "SPAIN", "EIRE"])))
    # two countries at one instant, a change exactly on an hour edge, repeats and NULLs
    rows += [("edge", start, "SPAIN"), ("edge", start, "FRANCE"), ("edge", start + dt.timedelta(hours=1), "SPAIN")]
    rows += [("edge", start + dt.timedelta(hours=5), "SPAIN")] * 3
    rows += [(None, start, "SPAIN"), ("c1", None, "SPAIN"), ("c1", start, None)]
    stg = spark.createDataFrame(rows, "customer_id string, invoice_date timestamp_ntz, country string")
    got = [tuple(r) for r in customer_country_history(stg).collect()]
    assert sorted(got, key=repr) == _brute_force(rows)
