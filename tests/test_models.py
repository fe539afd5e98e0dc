import datetime as dt

from pyspark.sql import functions as F
from tillroll.operators import dedup_latest
from tillroll.plans import marts, staging
from tillroll.sources import table_replace_partitioned

from .rows import GOLDEN, LOAD_B, T1, T2, T3, T4, golden_raw


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_staging_keeps_latest_version_per_untrimmed_key(spark):
    stg = staging.stg_events(golden_raw(spark))
    kept = sorted((r["source_row_number"], r["load_date"]) for r in stg.collect())
    load_a, load_b = dt.date(2024, 1, 1), LOAD_B.date()
    assert kept == [(3, load_a), (4, load_b)] + [(n, load_a) for n in range(5, 12)]


def test_staging_golden_values(spark):
    stg = staging.stg_events(golden_raw(spark))
    by_row = {(r["source_row_number"], r["ingested_at"]): r for r in stg.collect()}
    won = by_row[(3, GOLDEN[1][8])]
    assert (won["invoice_no"], won["stock_code"], won["description"], won["quantity"]) == ("100", "A1", "RED MUG", 3)
    assert won["customer_id"] == "7" and won["country"] == "FRANCE"
    fee = by_row[(8, GOLDEN[7][8])]
    assert fee["customer_id"] == "105" and fee["is_invalid_price"] and not fee["is_valid_transaction"]
    padded = by_row[(6, GOLDEN[5][8])]
    assert padded["stock_code"] == "B2"
    nulls = by_row[(11, GOLDEN[10][8])]
    assert nulls["line_value"] is None and not nulls["is_negative_quantity"] and not nulls["is_valid_transaction"]
    assert all(r["event_id"] is not None for r in stg.collect())
    assert stg.select("event_id").distinct().count() == 9
    valid = sorted(r["source_row_number"] for r in stg.where("is_valid_transaction").collect())
    assert valid == [3, 5, 6, 9, 10]


def test_legacy_staging_three_valued_flags(spark):
    legacy = staging.stg_events_legacy(golden_raw(spark))
    assert legacy.count() == 11
    flags = {}
    for r in legacy.collect():
        flags.setdefault(r["source_row_number"], set()).add(r["is_adjustment_like_line"])
    assert {k for k, v in flags.items() if v == {True}} == {7, 8, 10}
    assert {k for k, v in flags.items() if v == {None}} == {4, 9, 11}
    assert {k for k, v in flags.items() if v == {False}} == {2, 3, 5, 6}
    customers = {r["source_row_number"]: r["customer_id"] for r in legacy.collect()}
    assert customers[8] == "105"


def test_dimensions_golden(spark):
    stg = staging.stg_events(golden_raw(spark))
    assert rows_of(marts.dim_products(stg), "stock_code", "description") == sorted(
        [("A1", "RED MUG"), ("B2", None), ("C3", "MANUAL PUMP"), ("POST", "POSTAGE")],
        key=lambda t: (t[0], t[1] or ""),
    )
    assert rows_of(marts.dim_customers(stg), "customer_id", "country") == [
        ("105", "ITALY"),
        ("7", "SPAIN"),
        ("9", "ITALY"),
    ]


def test_order_lines_golden(spark):
    stg = staging.stg_events(golden_raw(spark))
    lines = marts.fct_order_lines(stg)
    assert lines.count() == 7
    assert sorted(r["invoice_no"] for r in lines.collect()) == ["100", "100", "101", "101", "103", "104", "C102"]


def test_orders_golden(spark):
    stg = staging.stg_events(golden_raw(spark))
    got = rows_of(marts.fct_orders(stg), "invoice_no", "customer_id", "invoice_date", "order_total", "order_quantity", "load_date")
    assert got == [
        ("100", "7", T1, 8.5, 4, LOAD_B.date()),
        ("101", "7", T2, 24.0, 6, dt.date(2024, 1, 1)),
        ("103", "9", T3, 5.0, 3, dt.date(2024, 1, 1)),
        ("104", "9", T4, None, None, dt.date(2024, 1, 1)),
        ("C102", None, T2, -1.5, -1, dt.date(2024, 1, 1)),
    ]


def test_dedup_is_idempotent_and_order_free(spark):
    raw = golden_raw(spark)
    once = dedup_latest(raw)
    twice = dedup_latest(once)
    shuffled = dedup_latest(raw.orderBy(F.rand(3)).repartition(3))
    def canon(df):
        return sorted(repr(tuple(r)) for r in df.collect())

    assert canon(once) == canon(twice) == canon(shuffled)


def test_orders_equal_lines_plus_lines_without_code(spark):
    stg = staging.stg_events(golden_raw(spark))
    orders_total = marts.fct_orders(stg).agg(F.sum("order_total")).first()[0]
    lines_total = marts.fct_order_lines(stg).agg(F.sum("line_value")).first()[0]
    no_code = stg.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNull()).agg(F.sum("line_value")).first()[0]
    assert orders_total == lines_total + no_code
