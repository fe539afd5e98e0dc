"""Version selection: the latest row per business key and earliest rows per code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BUSINESS_KEY, INVOICE, VERSION_ORDER
from .ranking import top_n_per_group


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str] = BUSINESS_KEY,
    order: Sequence[str] = VERSION_ORDER,
    together: Sequence[str] = INVOICE,
) -> DataFrame:
    """Keep the most recently ingested row per key.

    Keys are compared as stored (untrimmed, NULL equal to NULL).  The
    winner comes first under ``order`` descending with NULLs last; the
    order is total on the raw table (rows equal in it are copies), so the
    result does not depend on input order and a second run changes
    nothing.  ``dropDuplicates`` could not choose the winner.

    Few keys repeat, so sorting the rows before they are exchanged would
    drop little and spill much.  They go to tasks by ``together``, those of
    ``keys`` that neighbouring rows share: lines of one invoice stay side
    by side, where their repeated values compress well.
    """
    df = df.repartition(*[c for c in keys if c in together] or keys)
    return top_n_per_group(df, keys, [F.col(c).desc_nulls_last() for c in order], n=1)


def earliest_per_key(df: DataFrame, key: str = "stock_code") -> DataFrame:
    """The first row per non-NULL key by invoice time (NULLs first), then description (NULLs last)."""
    order = [F.col("invoice_date").asc_nulls_first(), F.col("description").asc_nulls_last()]
    return top_n_per_group(df.where(F.col(key).isNotNull()), [key], order, n=1)


def first_non_null_description(df: DataFrame, key: str = "stock_code") -> DataFrame:
    """Add ``first_description``: the value a default-frame ``first(ignorenulls)`` gives.

    Ordered by invoice time ascending (NULLs first) and framed from the
    start up to rows with the same time, the first non-NULL description a
    row sees is the one at the earliest time that has any description (the
    least text there) - provided the row is not earlier than that time.
    So one aggregate per key finds that time and text, and a join hands it
    to the rows.  Unlike a window per key, a product carrying a tenth of
    all rows is reduced map-side before the shuffle, and the join of one
    row per key is broadcast or skew-split by adaptive execution.
    """
    described = df.where(F.col(key).isNotNull() & F.col("description").isNotNull())
    firsts = described.groupBy(key).agg(
        F.min(
            F.struct(
                F.col("invoice_date").isNotNull().alias("dated"),
                F.col("invoice_date").alias("at"),
                F.col("description").alias("text"),
            )
        ).alias("__first")
    )
    rows = df.where(F.col(key).isNotNull())
    joined = rows.join(firsts, key, "left")
    first = F.col("__first")
    row_dated = F.col("invoice_date").isNotNull()
    sees_first = first.isNotNull() & (
        ~first["dated"] | (row_dated & (F.col("invoice_date") >= first["at"]))
    )
    return joined.withColumn(
        "first_description", F.when(sees_first, first["text"])
    ).drop("__first")
