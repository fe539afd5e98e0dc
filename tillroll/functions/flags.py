"""Quality flags on raw line values.

The current staging flags are two-valued: a test on a NULL input gives
false.  The legacy staging used bare predicates, so its flags follow SQL
three-valued logic and can be NULL.  Every flag reads the raw, uncleaned
value: ``' POST'`` is not a fee code and a blank description is present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import SPECIAL_STOCK_CODES
from .text import col_of, keyword_match


def _two_valued(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def is_negative_quantity(quantity: Column | str = "quantity") -> Column:
    """Return line: quantity below zero; NULL quantity gives false."""
    return _two_valued(col_of(quantity) < 0)


def is_negative_quantity_legacy(quantity: Column | str = "quantity") -> Column:
    """Legacy form of the return flag: NULL quantity gives NULL."""
    return col_of(quantity) < 0


def is_missing(value: Column | str) -> Column:
    """True exactly when the value is NULL; empty text is not missing."""
    return col_of(value).isNull()


def is_invalid_price(price: Column | str = "unit_price") -> Column:
    """Zero or negative price (including -0.0); NULL price gives false."""
    return _two_valued(col_of(price) <= 0)


def is_valid_transaction(
    quantity: Column | str = "quantity",
    price: Column | str = "unit_price",
    customer: Column | str = "customer_id",
    description: Column | str = "description",
) -> Column:
    """Non-negative quantity, positive price, customer and description present.

    A NULL quantity or price makes the line invalid, so this is not the
    negation of the other flags.
    """
    ok = (
        (col_of(quantity) >= 0)
        & (col_of(price) > 0)
        & col_of(customer).isNotNull()
        & col_of(description).isNotNull()
    )
    return _two_valued(ok)


def is_special_stock_code(code: Column | str = "stock_code", codes=SPECIAL_STOCK_CODES) -> Column:
    """Exact, case-sensitive match against the fee codes; NULL code gives NULL."""
    return col_of(code).isin(list(codes))


def is_adjustment_like(
    code: Column | str = "stock_code",
    quantity: Column | str = "quantity",
    description: Column | str = "description",
) -> Column:
    """Special code OR negative quantity OR adjustment keyword, three-valued."""
    return (
        is_special_stock_code(code)
        | is_negative_quantity_legacy(quantity)
        | keyword_match(description)
    )
