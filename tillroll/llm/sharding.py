"""Uniformly shuffled shards of exact size, without sorting all rows together.

Rows start in source blocks. A communication matrix states how many rows each block sends to each
shard; it is drawn from the multivariate hypergeometric distribution, which is how the counts fall
when all rows are shuffled at once. Each block then only permutes its own rows and cuts them by its
line of the matrix, and each shard permutes what it received.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import written

MAX_BLOCKS = 4096  # bounds the matrix: blocks x shards numbers on the driver, whatever the input
SLOT_BUCKETS = 256  # each shard is permuted in so many pieces, so no task holds a whole shard
COLUMNS = ("shard", "slot", "_block", "_order", "_slot_order", "_rank", "_ends", "_piece", "_before", "_within")


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many good items are among ``draws`` taken without replacement, for populations of any size.

    Inverts the distribution outwards from its mode, in about as many steps as its deviation.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    mass = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left = rng.random() - mass
    up = down = mode
    up_mass = down_mass = mass
    while left > 0 and (up < high or down > low):
        if up < high:
            up_mass *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= up_mass
            if left <= 0:
                return up
        if down > low:
            down_mass *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= down_mass
            if left <= 0:
                return down
    return mode


def communication_matrix(block_sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard. Shard sizes differ by one at most."""
    rng = random.Random(seed)
    total = sum(block_sizes)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for size in block_sizes:
        line, left = [], sum(room)
        for k in range(shards):
            left -= room[k]
            sent = draw_hypergeometric(rng, room[k], left, size)
            line.append(sent)
            room[k] -= sent
            size -= sent
        matrix.append(line)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Give every row a ``shard`` from 0 and a gapless ``slot`` from 0 within it, uniformly at random.

    Equal rows, NULLs and empty texts are rows like any other. Input columns named ``shard``, ``slot``
    or like the working columns (see COLUMNS) are replaced. An empty table gives an empty result.
    Pass only the columns to carry: they are written once to the shared folder, which fixes the random
    order, so a lost executor can't change it.
    """
    spark = df.sparkSession
    rows = written(
        df.drop(*COLUMNS).withColumns(
            {
                "_order": F.rand(seed),
                "_slot_order": F.rand(seed + 1),
                "_block": F.pmod(F.spark_partition_id() * 8 + (F.rand(seed + 2) * 8).cast("int"), F.lit(MAX_BLOCKS)),
            }
        ),
        "shards",
    )
    sizes = sorted((r["_block"], r["count"]) for r in rows.groupBy("_block").count().collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    lines = []
    for (block, _), line in zip(sizes, matrix):
        ends = [sum(line[: k + 1]) for k in range(shards)]
        lines.append({"_block": block, "_ends": ends})
    cuts = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(lines)), "array<struct<_block int, _ends array<bigint>>>")))

    rank = F.row_number().over(Window.partitionBy("_block").orderBy("_order"))
    sent = (
        rows.withColumn("_rank", rank)
        .join(F.broadcast(cuts), "_block")  # MAX_BLOCKS lines at most
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
        .withColumn("_piece", (F.col("_slot_order") * SLOT_BUCKETS).cast("int"))
        .drop("_ends")
    )
    sent = written(sent, "shard-rows")
    pieces = sent.groupBy("shard", "_piece").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_piece")) - F.col("count")
    offsets = pieces.select("shard", "_piece", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy("_slot_order", "_order"))
    return (
        sent.withColumn("_within", within)
        .join(F.broadcast(offsets), ["shard", "_piece"])  # shards x SLOT_BUCKETS lines at most
        .withColumn("slot", F.col("_before") + F.col("_within") - 1)
        .select(*df.drop(*COLUMNS).columns, "shard", "slot")
    )
