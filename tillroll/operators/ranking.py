"""Per-group ranking: top rows per key and positions within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows of each key group under a total ``order``.

    ``row_number() <= n`` is planned with a partial ``WindowGroupLimit``
    before the shuffle, so each map task already keeps at most ``n`` rows
    per key; a hot key costs no more shuffle than any other.  With
    ``rank_col`` the 1-based rank is kept as an int column.
    """
    name = rank_col or "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def position_in_group(
    df: DataFrame,
    group: str,
    order: str,
    output: str,
    start: int = 1,
    bucket_width: int = 65536,
) -> DataFrame:
    """Number rows within each group by an integer ``order`` that is unique per group.

    A plain ``row_number()`` window sends each group to one task, so one
    large file would be numbered by a single core.  Here rows are cut into
    buckets of ``bucket_width`` consecutive ``order`` values: bucket sizes
    are counted with a partial aggregate, turned into per-bucket offsets
    (a window over at most one row per bucket), joined back, and each
    bucket is numbered on its own.  No task sees more than one bucket of a
    group, and the numbers equal ``row_number() + start - 1`` over the
    whole group.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("bigint")
    tagged = df.withColumn("__bucket", bucket)
    counts = tagged.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy(group, "__bucket").orderBy(order)
    numbered = tagged.join(offsets, [group, "__bucket"], "inner").withColumn(
        output,
        (F.col("__offset") + F.row_number().over(within) + F.lit(start - 1)).cast("bigint"),
    )
    return numbered.drop("__bucket", "__offset")


def percent_rank_by(
    df: DataFrame,
    value: str,
    output: str,
    descending: bool = False,
    buckets: int = 1024,
    relative_error: float = 0.001,
) -> DataFrame:
    """Add ``percent_rank`` of ``value`` over the whole DataFrame, computed without one global sort.

    ``percent_rank() over (order by value)`` puts every row in a single
    task.  Here equal values are counted once per value, the distinct
    values are cut into about ``buckets`` ranges by approximate quantiles
    (only the cut points reach the driver), the rows below each range are
    summed over the few range totals, and each range is ranked on its own.
    The result is exact: (rows with a smaller value) / (rows - 1), ties
    sharing the lower rank, 0 for a single row; NULL values get NULL.
    """
    from pyspark.ml.feature import Bucketizer

    key = F.col(value).cast("double")
    keyed = F.when(F.lit(descending), -key).otherwise(key)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(keyed.alias("__v"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(counts.approxQuantile("__v", probs, relative_error))) if probs else []
    splits = sorted({float("-inf"), 0.0, *cuts, float("inf")})  # a table without rows has no cuts
    bucketed = Bucketizer(splits=splits, inputCol="__v", outputCol="__b").transform(counts)
    totals = bucketed.groupBy("__b").agg(F.sum("__n").alias("__bn"))
    before_bucket = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__b",
        F.coalesce(F.sum("__bn").over(before_bucket), F.lit(0)).alias("__off"),
        F.sum("__bn").over(Window.partitionBy(F.lit(0))).alias("__total"),
    )
    before_value = Window.partitionBy("__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(offsets, "__b").select(
        "__v",
        (
            F.col("__off") + F.coalesce(F.sum("__n").over(before_value), F.lit(0))
        ).alias("__below"),
        "__total",
    )
    pr = ranked.select(
        "__v",
        F.when(F.col("__total") > 1, F.col("__below") / (F.col("__total") - 1)).otherwise(F.lit(0.0)).alias(output),
    )
    return df.withColumn("__v", keyed).join(pr, "__v", "left").drop("__v")
