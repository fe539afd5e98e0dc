import datetime as dt
import os

import pytest
from tillroll.schemas import RAW_COLUMNS
from tillroll.streaming import hourly, ingest

from .rows import landing_frame, landing_row


def canon(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def write_file(df, folder, name, stamp):
    # Partition-style folder names are listed by the file stream source.
    target = os.path.join(folder, f"arrival={name}")
    df.coalesce(1).write.parquet(target)
    for leaf in os.listdir(target):
        os.utime(os.path.join(target, leaf), (stamp, stamp))


def week(spark, file, arrived, rows):
    return landing_frame(spark, [landing_row(file, n + 2, arrived, *r) for n, r in enumerate(rows)])


def test_incremental_ingest_restarts_without_duplicates(spark, scratch):
    landing, sink, cp = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/cp"
    a = dt.datetime(2023, 12, 11)
    write_file(week(spark, "w1.xlsx", a, [("1", "A", "mug", "2", "2023-12-05 10:00:00", "1.5"),
                                          ("2", "B", "jar", "1", None, "1.0")]), landing, "f1", 1_700_000_000)
    ingest.incremental_ingest(spark, landing, sink, cp)
    ingest.incremental_ingest(spark, landing, sink, cp)
    assert ingest.read_stream_raw(spark, sink).count() == 1
    write_file(week(spark, "w2.xlsx", a, [("3", "C", "pot", "3", "2023-12-12 10:00:00", "2.0"),
                                          ("4", "D", "cup", "6.0", "2023-12-12 11:00:00", "NaN")]), landing, "f2", 1_700_000_600)
    ingest.incremental_ingest(spark, landing, sink, cp)
    rows = ingest.read_stream_raw(spark, sink)
    assert sorted(r["invoice_no"] for r in rows.collect()) == ["1", "3", "4"]
    assert rows.select("ingested_at").distinct().count() == 2
    assert rows.columns == RAW_COLUMNS


def test_hourly_sales_drops_rows_beyond_the_lateness_limit(spark, scratch):
    folder = f"{scratch}/landing"
    a = dt.datetime(2023, 12, 11)
    write_file(week(spark, "w1.xlsx", a, [("1", "A", "m", "2", "2023-12-05 10:15:00", "1.5"),
                                          ("1", "B", "m", "1", "2023-12-05 10:05:00", None)]), folder, "f1", 1_700_000_000)
    write_file(week(spark, "w2.xlsx", a, [("2", "A", "m", "1", "2023-12-03 10:14:59", "1.0"),
                                          ("3", "A", "m", "4", "2023-12-03 10:15:00", "2.0"),
                                          ("4", "A", "m", "x", "2023-12-05 10:00:00", "2.0")]), folder, "f2", 1_700_000_600)
    # Nine days later by the clock of w3, so the rows of w4 behind it are too late.
    write_file(week(spark, "w3.xlsx", a + dt.timedelta(1), [("5", "A", "m", "7", "2023-12-14 10:00:00", "1.0")]), folder, "f0", 1_600_000_000)
    write_file(week(spark, "w4.xlsx", a + dt.timedelta(2), [("6", "A", "m", "9", "2023-12-12 09:59:59", "1.0")]), folder, "g0", 1_500_000_000)
    root = f"{scratch}/tables"
    hourly.run_hourly_sales(spark, folder, root, f"{scratch}/cp")
    got = sorted(tuple(r) for r in hourly.read_hourly_sales(spark, root).collect())
    assert got == [
        (dt.datetime(2023, 12, 3, 10), 1, 4, 8.0),
        (dt.datetime(2023, 12, 5, 10), 2, 3, 3.0),
        (dt.datetime(2023, 12, 14, 10), 1, 7, 7.0),
    ]
