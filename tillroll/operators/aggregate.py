"""Grouping building blocks: maxima, sums, distinct rows and NULL-key filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column; empty strings stay."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def group_max(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Independent maximum of each column per key, ignoring NULLs; strings compare as strings."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def group_sum(df: DataFrame, keys: Sequence[str], sums: dict[str, object]) -> DataFrame:
    """Sum each expression per key; NULLs are skipped and an all-NULL group gives NULL."""
    return df.groupBy(*keys).agg(
        *[F.sum(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in sums.items()]
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns``, NULL equal to NULL."""
    return df.select(*columns).distinct()
