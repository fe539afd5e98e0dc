import datetime as dt

import pytest

from tillroll.functions import invoice_time_is_bad

from .rows import landing_frame, landing_row

ARRIVED = dt.datetime(2023, 12, 11, 6, 0)
NOW = dt.datetime(2024, 1, 2, 6, 0)
DAY = dt.date(2023, 12, 5)


def clean_landing(spark):
    return landing_frame(
        spark,
        [
            landing_row("w1.xlsx", 2, ARRIVED, "1", "A", "mug", "6.0", "2023-12-05 00:00:00", "2.5"),
            landing_row("w1.xlsx", 3, ARRIVED, "1", "B", "jar", " 3 ", "2023-12-05 23:59:59", "NaN"),
            landing_row("w1.xlsx", 4, ARRIVED, "2", "C", "pot", "2.7", "2023-12-06 00:00:00", "1.0"),
            landing_row("w1.xlsx", 5, ARRIVED, "3", "D", "cup", "1", None, None),
            landing_row("w2.xlsx", 2, ARRIVED, "4", "E", "tin", "-2", "2023-12-04 10:00:00", "4.0"),
        ],
    )


def test_times_beyond_the_clock_or_with_a_line_end_are_invalid(spark):
    texts = ["2023-12-31 23:59:59", "2023-12-31 23:59:60", "2023-12-31 23:59:59\n", "2023-02-30 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(invoice_time_is_bad("t")).collect()] == [False, True, True, True, False]
