"""Derived values: line value and the stable surrogate key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def line_value(quantity: Column | str = "quantity", price: Column | str = "unit_price") -> Column:
    """Signed, unrounded quantity times unit price as a double; NULL if either is NULL."""
    return col_of(quantity).cast("double") * col_of(price).cast("double")


def _key_part(value: Column) -> Column:
    # Length-prefixed text, or a bare marker for NULL, so that no two
    # different keys can produce the same string: NULL differs from 'NULL'
    # and from '', and 'a|b' cannot be confused with a split key.
    text = value.cast("string")
    return F.when(value.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("S"), F.length(text).cast("string"), F.lit(":"), text)
    )


def surrogate_key(*columns: Column | str) -> Column:
    """Stable event id: SHA-256 of the untrimmed key parts.

    The same key gives the same id on every run and in any input order,
    unlike a random UUID, and distinct keys get distinct ids (SHA-256 makes
    a collision negligible even over billions of keys).
    """
    parts = [_key_part(col_of(c)) for c in columns]
    return F.sha2(F.concat_ws("|", *parts), 256)


def random_event_id() -> Column:
    """A random UUID per row; changes on every rebuild."""
    return F.expr("uuid()")
