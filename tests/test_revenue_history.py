"""Reports over the history of loads, and on revenue, against hand-built rows."""

import datetime as dt

from tillroll.plans import history
from tillroll.schemas import RAW_SCHEMA

from .rows import T1, raw_row


def test_revenue_follows_loads_and_corrections(spark):
    month = lambda m: dt.date(2023, m, 1)
    load = lambda m, d=5: dt.datetime(2023, m, d)
    when = dt.datetime(2023, 1, 3)
    rows = [
        raw_row("1", "A", "x", 2, when, 1.5, None, "f", load(1), 2),
        raw_row("1", "A", "x", 2, when, 1.5, None, "f", load(1), 2),
        raw_row("1", "B", "x", None, when, 1.0, None, "f", load(1), 3),
        raw_row("1", "A", "x", None, when, 1.5, None, "f", load(2), 2),
        raw_row("1", "A", "x", 1, when, 9.0, None, "f", load(2, 4), 2),
        raw_row("2", "A", "x", 1, dt.datetime(2023, 4, 1), 3.0, None, "f", load(4), 2),
        raw_row("2", None, "x", 1, when, 3.0, None, "f", load(6), 3),
        raw_row("1", "A", "x", 7, when, 2.0, None, "f", load(6), 2),
    ]
    found = history.revenue_as_known(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [
        (month(2), month(1), 2, 2, 3.0),
        (month(3), month(1), 2, None, None),  # the latest version has no quantity
        (month(5), month(1), 2, None, None),
        (month(5), month(4), 1, 1, 3.0),
        (month(7), month(1), 2, 7, 14.0),
        (month(7), month(4), 1, 1, 3.0),
    ]


def test_alerts_look_back_only(spark):
    def loads(counts):
        return spark.createDataFrame(
            [
                raw_row("1", "A", "x", -1 if k == 0 else 1, T1, 1.0, "7", "f", dt.datetime(2023, 1, 1 + day), k)
                for day, count in enumerate(counts)
                for k in range(count)
            ],
            RAW_SCHEMA,
        )

    steady = [10, 11, 10, 9, 10, 11, 10, 10]
    first = {(r["load_date"].day, r["measure"]): r for r in history.load_alerts(loads([*steady, 30])).collect()}
    assert {key for key, r in first.items() if r["alert"]} == {(9, "rows"), (9, "negative_quantity")}
    assert first[1, "rows"]["expected"] is None and first[3, "rows"]["expected"] == 10.5
    early = history.load_alerts(loads([10, 10, 10, 10, 10, 10, 50])).where("alert").count()
    assert early == 0  # six earlier loads are too few
    later = {(r["load_date"].day, r["measure"]): r for r in history.load_alerts(loads([*steady, 30, 500])).collect()}
    assert all(later[key] == r for key, r in first.items())


LINES = "invoice_no string, stock_code string, customer_id string, invoice_date timestamp_ntz, quantity long, line_value double"


def test_effects_add_up_to_the_change(spark):
    day = lambda month: dt.datetime(2023, month, 9)
    rows = [
        ("1", "A", None, day(1), 10, 20.0), ("1", "B", None, day(1), 1, 5.0), ("1", "POST", None, day(1), 1, 3.0),
        ("2", "A", None, day(2), 4, 12.0), ("2", "A", None, day(2), -1, -2.0), ("2", "C", None, day(2), 1, 7.0),
        ("3", "A", None, day(4), 1, 2.0), ("3", "A", None, None, 1, 2.0), ("3", "A", None, day(4), None, None),
    ]
    fees = spark.createDataFrame([("POST",)], "stock_code string")
    found = {r["month"].month: r for r in history.revenue_bridge(spark.createDataFrame(rows, LINES), fees).collect()}
    assert sorted(found) == [1, 2, 4]
    assert tuple(found[2])[1:] == (28.0, -12.0, 4.0, 7.0, -5.0, -2.0, -3.0, 17.0)
    assert tuple(found[4])[1:] == (0.0, 0.0, 0.0, 2.0, 0.0, 0.0, 0.0, 2.0)
    for r in found.values():
        assert abs(sum(tuple(r)[2:8]) - (r["revenue"] - r["previous_revenue"])) < 1e-9


def test_suspect_lines_need_fifty_times_the_median(spark):
    sizes = {"A": [1, 1, 2, -100, 74], "B": [900], "a": [2, 4, 150, 149], "C": [0, None]}
    rows = [(f"{code}{k}", code, None, T1, q, 1.0) for code, own in sizes.items() for k, q in enumerate(own)]
    found = history.suspect_lines(spark.createDataFrame(rows, LINES)).collect()
    assert [(r["invoice_no"], r["usual_units"]) for r in found] == [("A3", 2.0)]
