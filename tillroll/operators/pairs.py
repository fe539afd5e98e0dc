"""Exact co-occurrence counts: for every pair of items, the number of groups that hold both."""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_COUNT_SCHEMA = "low int, high int, place_a int, place_b int, groups long"
TASKS_PER_CORE = 4


def _count_unit_pairs(batches, width: int, budget: int):
    """Executor side: one row per distinct pair of each unit, from groups sorted by unit.

    A unit compares two blocks of items, or one block within.  Items are
    places in their block, so a pair is a cell of a ``width`` by ``width``
    table that all groups of the unit add to; pairs are collected up to
    ``budget`` before they are added.
    """
    import numpy as np
    import pandas as pd

    triangle = functools.lru_cache(maxsize=64)(lambda n: np.triu_indices(n, k=1))
    unit, table, pending, work = None, None, [], 0

    def add():
        nonlocal pending, work
        if pending:
            table[:] += np.bincount(np.concatenate(pending), minlength=len(table))
            pending, work = [], 0

    def counted():
        add()
        cells = np.flatnonzero(table)
        for start in range(0, len(cells), 1_000_000):
            part = cells[start : start + 1_000_000]
            columns = {"low": unit[0], "high": unit[1], "place_a": part // width, "place_b": part % width, "groups": table[part]}
            yield pd.DataFrame(columns)

    for pdf in batches:
        for low, high, share, left, right in zip(pdf["low"], pdf["high"], pdf["share"], pdf["left"], pdf["right"]):
            if unit != (low, high, share):
                if unit is not None:
                    yield from counted()
                unit, table = (low, high, share), np.zeros(width * width, np.int64)
            left = np.asarray(left, np.int64)
            if low == high:
                left = np.sort(left)
                i, j = triangle(len(left))
                pairs = left[i] * width + left[j]
            else:
                pairs = (left[:, None] * width + np.asarray(right, np.int64)).ravel()
            if len(pairs):
                pending.append(pairs)
                work += len(pairs)
            if work >= budget:
                add()
    if unit is not None:
        yield from counted()


def co_occurrence_counts(
    members: DataFrame,
    group: str,
    item: str,
    block_items: int = 2048,
    pairs_per_task: int = 20_000_000,
    pairs_per_batch: int = 4_000_000,
    members_are_distinct: bool = False,
) -> DataFrame:
    """For every unordered pair of items (``item_a < item_b``), the number of groups holding both.

    ``members`` holds (group, item) rows; repeats and NULLs are ignored.
    The items are cut into hashed blocks of about ``block_items``, and each
    pair of blocks is a unit that counts its pairs over all groups in one
    table.  So a task sends on each distinct pair once, however many groups
    hold it, and a hot group (a customer who bought most of the catalogue, a
    huge invoice) is spread over all units.  A row goes to as many units as
    there are blocks.  Where units are fewer than the cores can use, their
    groups are dealt to several shares, one for ``pairs_per_task`` pairs and
    a few per core at most; their counts are summed.
    The distinct members are checkpointed once, since several steps
    read them; a caller that already holds
    distinct, non-NULL, checkpointed members passes
    ``members_are_distinct=True`` to skip that step.  The counts are
    exact; string items compare in binary order.
    """
    pairs = members.select(F.col(group).alias("__g"), F.col(item).cast("string").alias("__i"))
    if not members_are_distinct:
        pairs = pairs.where(F.col("__g").isNotNull() & F.col("__i").isNotNull()).distinct().checkpoint()
    items = pairs.select("__i").distinct()
    blocks = max(1, math.ceil(items.count() / block_items))
    items = items.withColumn("block", F.pmod(F.xxhash64("__i"), F.lit(blocks)).cast("int"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("__i")) - 1
    items = items.withColumn("place", place).checkpoint()
    width = (items.agg(F.max("place")).first()[0] or 0) + 1
    sizes = pairs.groupBy("__g").agg(F.count(F.lit(1)).cast("double").alias("n"))
    work = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0.0
    units = blocks * (blocks + 1) // 2
    tasks = min(math.ceil(work / pairs_per_task), TASKS_PER_CORE * members.sparkSession.sparkContext.defaultParallelism)
    shares = max(1, math.ceil(tasks / units))

    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    spread = pairs.join(items, "__i").select("__g", "block", "place", other)
    low, high = F.least("block", "other"), F.greatest("block", "other")
    share = F.pmod(F.xxhash64("__g"), F.lit(shares)).cast("int")
    spread = spread.select("__g", "block", "place", low.alias("low"), high.alias("high"), share.alias("share"))
    unit = ["low", "high", "share"]
    in_low = F.col("block") == F.col("low")
    grouped = (
        spread.repartition(units * shares, *unit)
        .groupBy(*unit, "__g")
        .agg(F.collect_list(F.when(in_low, F.col("place"))).alias("left"), F.collect_list(F.when(~in_low, F.col("place"))).alias("right"))
        .select(*unit, "left", "right")
        .sortWithinPartitions(*unit)
    )
    counted = grouped.mapInPandas(lambda batches: _count_unit_pairs(batches, width, pairs_per_batch), PAIR_COUNT_SCHEMA)
    counts = counted.groupBy("low", "high", "place_a", "place_b").agg(F.sum("groups").alias("groups"))
    first = items.select(F.col("block").alias("low"), F.col("place").alias("place_a"), F.col("__i").alias("a"))
    second = items.select(F.col("block").alias("high"), F.col("place").alias("place_b"), F.col("__i").alias("b"))
    named = counts.join(F.broadcast(first), ["low", "place_a"]).join(F.broadcast(second), ["high", "place_b"])
    return named.select(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"), "groups")
