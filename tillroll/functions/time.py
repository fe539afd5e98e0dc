"""Time parsing and calendar expressions; all timestamps carry no zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# yyyy-MM-dd HH:mm:ss, each field with its fixed number of digits.
_TIME_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def try_parse_invoice_time(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text to TIMESTAMP_NTZ; NULL when it does not parse.

    The fields are matched by pattern and assembled with
    ``try_make_timestamp_ntz``, which rejects impossible dates and times,
    so the result never depends on the session time zone or ANSI mode.
    """
    t = col_of(text)
    parts = [F.regexp_extract(t, _TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    matched = t.rlike(_TIME_PATTERN)
    return F.when(matched, F.try_make_timestamp_ntz(*parts))


def invoice_time_is_bad(text: Column | str) -> Column:
    """True for non-NULL text that is not a valid invoice time."""
    t = col_of(text)
    return t.isNotNull() & try_parse_invoice_time(t).isNull()


def parse_invoice_time(text: Column | str) -> Column:
    """Strict parse: NULL stays NULL, text that is not a valid time raises an error."""
    t = col_of(text)
    parsed = try_parse_invoice_time(t)
    return F.when(
        t.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid invoice time: "), t)),
    ).otherwise(parsed)


def event_date(ts: Column | str = "invoice_date") -> Column:
    """Calendar date of a zone-less timestamp, as written."""
    return F.to_date(col_of(ts))


def month_start(ts: Column | str = "invoice_date") -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def utc_now() -> dt.datetime:
    """One reading of the UTC clock, without zone information."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_clock(now: dt.datetime | None = None) -> tuple[Column, Column]:
    """Run time and run date as literals from a single clock reading.

    Pass ``now`` to make results repeatable; otherwise the UTC clock is
    read once here, so every row of the run carries the same value.
    """
    moment = utc_now() if now is None else now
    run_at = F.lit(moment).cast("timestamp_ntz")
    return run_at, F.lit(moment.date())
