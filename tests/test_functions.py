import datetime as dt

import pytest

from tillroll import functions as fn


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strip_whitespace_covers_tabs_and_no_break_space(spark):
    df = one_col(spark, [" \t a b  \n", "\u000bB2 ", "   ", None, "x"])
    got = [r[0] for r in df.select(fn.trim_key("v")).collect()]
    assert got == ["a b", "B2", "", None, "x"]


def test_trim_is_idempotent(spark):
    df = one_col(spark, ["  a  ", "\tb"])
    once = df.select(fn.trim_key("v").alias("v"))
    twice = once.select(fn.trim_key("v").alias("v"))
    assert once.collect() == twice.collect()


def test_normalize_text_uses_full_case_mapping(spark):
    df = one_col(spark, [" straße ", "crème\t", None])
    got = [r[0] for r in df.select(fn.normalize_text("v")).collect()]
    assert got == ["STRASSE", "CRÈME", None]


def test_customer_id_cleaning_orders(spark):
    df = one_col(spark, ["12 .0", "10.05", " 7.0", "9", None])
    rows = df.select(fn.clean_customer_id("v"), fn.clean_customer_id_legacy("v")).collect()
    assert [tuple(r) for r in rows] == [("12 ", "12"), ("105", "105"), ("7", "7"), ("9", "9"), (None, None)]


def test_keyword_match_is_three_valued(spark):
    df = one_col(spark, ["Carriage paid", "manually", "mug", None])
    assert [r[0] for r in df.select(fn.keyword_match("v")).collect()] == [True, True, False, None]


def test_flags_two_and_three_valued(spark):
    df = spark.createDataFrame(
        [(-1, 0.0, None, None, " POST"), (None, None, "", "", "POST"), (0, 1.0, "c", "d", None)],
        "quantity bigint, unit_price double, customer_id string, description string, stock_code string",
    )
    rows = df.select(
        fn.is_negative_quantity(),
        fn.is_negative_quantity_legacy(),
        fn.is_invalid_price(),
        fn.is_valid_transaction(),
        fn.is_special_stock_code(),
        fn.is_missing("description"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (True, True, True, False, False, True),
        (False, None, False, False, True, False),
        (False, False, False, True, None, False),
    ]


def test_negative_zero_price_is_invalid(spark):
    df = one_col(spark, [-0.0, 0.5], "double")
    assert [r[0] for r in df.select(fn.is_invalid_price("v")).collect()] == [True, False]


def test_adjustment_like_three_valued(spark):
    df = spark.createDataFrame(
        [("POST", 1, "mug"), ("A", -1, None), ("A", 1, None), ("A", 1, "discount"), ("A", 1, "mug"), (None, 1, "mug")],
        "stock_code string, quantity bigint, description string",
    )
    assert [r[0] for r in df.select(fn.is_adjustment_like()).collect()] == [True, True, None, True, False, None]


def test_line_value_signed_and_null(spark):
    df = spark.createDataFrame([(2, 1.25), (-3, 2.0), (None, 1.0), (0, 5.0)], "quantity bigint, unit_price double")
    assert [r[0] for r in df.select(fn.line_value()).collect()] == [2.5, -6.0, None, 0.0]


def test_surrogate_key_separates_null_empty_and_text(spark):
    df = spark.createDataFrame(
        [(None, "a"), ("NULL", "a"), ("", "a"), ("B2", "a"), ("B2 ", "a"), ("a|", "b"), ("a", "|b")],
        "k1 string, k2 string",
    )
    ids = [r[0] for r in df.select(fn.surrogate_key("k1", "k2")).collect()]
    assert len(set(ids)) == len(ids) and all(len(i) == 64 for i in ids)


def test_parse_invoice_time_strict_and_lenient(spark):
    df = one_col(spark, ["2023-12-01 07:30:00", None, "31/12/2023 25:61", "2023-02-30 10:00:00"])
    lenient = [r[0] for r in df.select(fn.try_parse_invoice_time("v")).collect()]
    assert lenient == [dt.datetime(2023, 12, 1, 7, 30), None, None, None]
    good = one_col(spark, ["2023-12-01 23:59:59", None])
    assert [r[0] for r in good.select(fn.parse_invoice_time("v")).collect()] == [dt.datetime(2023, 12, 1, 23, 59, 59), None]
    with pytest.raises(Exception, match="invalid invoice time"):
        df.select(fn.parse_invoice_time("v")).collect()


def test_run_clock_is_one_reading(spark):
    fixed = dt.datetime(2024, 1, 2, 3, 4, 5)
    run_at, run_date = fn.run_clock(fixed)
    row = spark.range(3).select(run_at.alias("a"), run_date.alias("d")).distinct().collect()
    assert [tuple(r) for r in row] == [(fixed, fixed.date())]
    run_at, _ = fn.run_clock()
    assert spark.range(50).select(run_at.alias("a")).distinct().count() == 1


def test_month_start_and_event_date(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 5, 31, 23, 59, 59, 999999),)], "v timestamp_ntz")
    row = df.select(fn.month_start("v"), fn.event_date("v")).first()
    assert tuple(row) == (dt.date(2023, 5, 1), dt.date(2023, 5, 31))


def test_expressions_stay_in_the_jvm(spark):
    df = one_col(spark, ["a"]).select(fn.normalize_text("v"), fn.keyword_match("v"), fn.surrogate_key("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
