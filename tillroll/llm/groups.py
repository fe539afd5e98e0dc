"""Working on groups of rows: whole groups per task, large groups in blocks, and connected groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import written


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut batches of rows sorted by ``key`` so that no group is torn apart."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        first, last = keys[0], keys[-1]
        if waiting and waiting[-1].column(key)[-1] != first:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if first == last:
            waiting.append(batch)
            continue
        cut = int(np.searchsorted(keys.to_numpy(), last.as_py()))
        yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
        waiting = [batch.slice(cut)]
    if waiting:
        yield pa.Table.from_batches(waiting)


def map_groups(df: DataFrame, key: str, function: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``function`` to tables that hold one or more whole groups of the long column ``key``, sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key):
            result = function(table.combine_chunks())
            if result is not None:
                yield from result.to_batches(max_chunksize=10_000)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def in_blocks(df: DataFrame, group: str, size: Column, member: str, limit: int) -> DataFrame:
    """Cut groups of more than ``limit`` rows into blocks, so that each pair of blocks is a unit of its own.

    ``size`` is the number of rows in a row's group. Adds ``unit`` (a long), ``block``, and ``low`` and
    ``high``, the two blocks that the unit compares; where they are the same, it compares that block within.
    A row goes to as many units as its group has blocks, so no task ever holds more than two blocks.
    """
    blocks = F.ceil(size / limit).cast("int")
    block = F.pmod(F.xxhash64(member), blocks).cast("int")
    spread = df.withColumns({"block": block, "_other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    spread = spread.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})
    return spread.withColumn("unit", F.xxhash64(group, "low", "high")).drop("_other")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each connected group, from edges between the long columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for all nodes but the smallest of each group. Repeated edges, loops
    and an empty table are fine. In turn, every node hands its larger neighbours, then all its smaller
    ones, over to its smallest neighbour, until each group is a star; a node with many neighbours is an
    aggregate and a join that Spark can split, never one task's list.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    pairs, before = written(ordered.distinct(), "links"), None
    while True:
        now = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = written(small.union(least).distinct(), "links")


def spread_from(similar: Callable[[int, np.ndarray], np.ndarray], count: int) -> np.ndarray:
    """The first member of each row's connected group among ``count`` rows.

    ``similar(row, others)`` says which of the others are linked to the row. Rows found once are not
    compared again, so a group of close copies costs about one comparison a row, not one a pair.
    """
    roots = np.arange(count)
    left = np.arange(count)
    while len(left):
        root, left = left[0], left[1:]
        waiting = [root]
        while waiting and len(left):
            found = similar(waiting.pop(), left)
            roots[left[found]] = root
            waiting += left[found].tolist()
            left = left[~found]
    return roots
