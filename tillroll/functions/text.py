"""Text cleaning expressions.

All of them run inside the JVM (no Python per row) and keep NULL as NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import ADJUSTMENT_KEYWORDS, WHITESPACE


def col_of(value: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(value) if isinstance(value, str) else value


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, keeping inner spaces and case.

    Whitespace is space, tab, line feed, carriage return, form feed,
    vertical tab and no-break space; Spark's ``trim`` alone strips only
    spaces.
    """
    return F.btrim(col_of(text), F.lit(WHITESPACE))


def trim_key(text: Column | str) -> Column:
    """Clean an invoice number or stock code: strip outer whitespace, keep case."""
    return strip_whitespace(text)


def normalize_text(text: Column | str) -> Column:
    """Upper-case with full Unicode case mapping, then strip outer whitespace."""
    return strip_whitespace(F.upper(col_of(text)))


def remove_dot_zero(text: Column | str) -> Column:
    """Remove every literal '.0' (not only a trailing one; '10.05' gives '105')."""
    return F.replace(col_of(text), F.lit(".0"), F.lit(""))


def clean_customer_id(text: Column | str) -> Column:
    """Current cleaning order: strip whitespace, then remove every '.0'."""
    return remove_dot_zero(strip_whitespace(text))


def clean_customer_id_legacy(text: Column | str) -> Column:
    """Legacy cleaning order: remove every '.0', then strip whitespace."""
    return strip_whitespace(remove_dot_zero(text))


def keyword_match(text: Column | str, words=ADJUSTMENT_KEYWORDS) -> Column:
    """True when the upper-cased text contains any of ``words`` as a substring.

    NULL text gives NULL, as a SQL ``LIKE`` would.
    """
    upper = F.upper(col_of(text))
    return reduce(lambda a, b: a | b, [upper.contains(w) for w in words])
