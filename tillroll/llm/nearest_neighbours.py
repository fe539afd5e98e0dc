"""Approximate nearest neighbours of vectors: a neighbour graph built by NN-descent, and greedy search in it.

Neighbours of neighbours are likely to be neighbours. Every vector starts with a list of near vectors from two small
cells, cut from two sortings of all vectors by place. In each round, all vectors that stand in the list of a common vector, or have it in theirs,
are compared, and each keeps the nearest. Rounds end when hardly any list still changes.

A list and what refers to it meet in the cell of the list's owner, so a vector travels once to each cell that names it,
not once for each pair, and in half precision. The final distances are
computed from the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import written

LISTED = 24  # neighbours in each list
CELL = 256  # vectors in a cell, which are compared with each other at first
HUB = 1000  # lists that name one vector and are handled at once
SETTLED = 0.05  # the share of new neighbours at which rounds end
MOST_ROUNDS = 12
BEAM = 300  # candidates kept for a query
OPENED = 100  # of these, lists looked up at once
HALVES = 16  # random halvings that sort vectors by place

EDGE = "a long, a_cell long, b long, b_cell long, d float"


def _matrix(column: pa.ChunkedArray | pa.Array, kind: str = "<f2") -> np.ndarray:
    """Packed vectors as rows."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, values.offset * 4)
    data = np.frombuffer(values.buffers()[2], kind, (sizes[-1] - sizes[0]) // 2, sizes[0])
    return data.reshape(len(values), -1).astype(np.float32)


def _nearest(a: np.ndarray, b: np.ndarray, d: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` smallest distances for each ``a``, each ``b`` once."""
    order = np.lexsort((b, a))
    order = order[np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))[: len(order)]]
    order = order[np.lexsort((d[order], a[order]))]
    own = a[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < most]


def _edges(points: pa.Table, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], most: int) -> pa.Table:
    """Found rows of ``points`` and their distances as a table of edges, the nearest of each."""
    a, b, d = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    kept = _nearest(a, b, d, most)
    a, b = pa.array(a[kept]), pa.array(b[kept])
    ids, cells = points.column("id").combine_chunks(), points.column("cell").combine_chunks()
    columns = [ids.take(a), cells.take(a), ids.take(b), cells.take(b), pa.array(d[kept], pa.float32())]
    return pa.table(columns, ["a", "a_cell", "b", "b_cell", "d"])


def _squares(vectors: np.ndarray) -> np.ndarray:
    """Squared distances between all rows."""
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    return np.maximum(lengths[:, None] + lengths - 2 * vectors @ vectors.T, 0)


def _first_lists(cell: pa.Table) -> pa.Table:
    """The nearest neighbours of each vector of a cell within it."""
    squares = _squares(_matrix(cell.column("packed")))
    np.fill_diagonal(squares, np.inf)
    near = np.argsort(squares, 1)[:, : min(LISTED, len(squares) - 1)]
    rows = np.repeat(np.arange(len(squares)), near.shape[1])
    return _edges(cell, [(rows, near.ravel(), np.take_along_axis(squares, near, 1).ravel())], LISTED)


def _compare_lists(lists: pa.Table, points: pa.Table) -> pa.Table:
    """Edges between the members of each list that are nearer than what their own lists hold."""
    points = points.sort_by("id")
    vectors, limits = _matrix(points.column("packed")), points.column("limit").to_numpy()
    member = np.searchsorted(points.column("id").to_numpy(), lists.column("id").to_numpy())
    owner, new = lists.column("owner").to_numpy(), lists.column("new").to_numpy()
    order = np.lexsort((~new, member, owner))  # of a member that is there twice, the new one stays
    order = order[np.append(True, (np.diff(owner[order]) != 0) | (np.diff(member[order]) != 0))[: len(order)]]
    owner, member, new = owner[order], member[order], new[order]
    begins = np.flatnonzero(np.append(True, np.diff(owner) != 0)[: len(owner)])
    found, waiting = [], 0
    for begin, end in zip(begins, [*begins[1:], len(owner)]):
        rows, fresh = member[begin:end], new[begin:end]
        if len(rows) < 2 or not fresh.any():
            continue
        squares = _squares(vectors[rows])
        near = (squares < limits[rows][:, None]) & (fresh[:, None] | fresh)
        np.fill_diagonal(near, False)
        a, b = near.nonzero()
        found.append((rows[a], rows[b], squares[a, b]))
        waiting += len(a)
        if waiting > 2_000_000:
            a, b, d = (np.concatenate(x) for x in zip(*found))
            kept = _nearest(a, b, d, LISTED)
            found, waiting = [(a[kept], b[kept], d[kept])], 0
    return _edges(points, found, LISTED)


def _compare_pairs(pairs: pa.Table, points: pa.Table) -> pa.Table:
    """The distances of given pairs, the nearest for each query."""
    points = points.sort_by("id")
    vectors, ids = _matrix(points.column("packed")), points.column("id").to_numpy()
    a, b = (np.searchsorted(ids, pairs.column(name).to_numpy()) for name in ("a", "b"))
    found = []
    for begin in range(0, len(a), 50_000):
        own, other = a[begin : begin + 50_000], b[begin : begin + 50_000]
        apart = vectors[own] - vectors[other]
        found.append((own, other, np.einsum("ij,ij->i", apart, apart)))
    return _edges(points, found, BEAM)


def _in_units(rows: DataFrame, points: DataFrame, names: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Apply ``compare`` to the rows of each unit and the points that these name; a point goes to a unit once."""
    named = [rows.select(F.col("unit").alias("at"), F.col(name).alias("id")) for name in names]
    wanted = (named[0] if len(named) == 1 else named[0].union(named[1])).distinct().join(points, "id")
    return rows.groupBy("unit").cogroup(wanted.groupBy("at")).applyInArrow(compare, EDGE)


def _halve(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector, a number whose bits say which of two pivots is nearer, for each pair of them."""
    if not len(pivots):
        return np.zeros(len(vectors))
    first, second = pivots[0::2], pivots[1::2]
    sides = vectors @ (first - second).T > ((first**2).sum(1) - (second**2).sum(1)) / 2
    return sides @ (1 << np.arange(sides.shape[1])[::-1])


def _points(nodes: DataFrame) -> DataFrame:
    """``id`` and ``packed`` vector of each node, and its ``cell`` and ``second_cell`` in two sortings by place.

    64 vectors are collected to sort by.
    """
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    count, scale = nodes.agg(F.count("*"), largest).first()
    drawn = nodes.orderBy(F.xxhash64("id"), "id").limit(4 * HALVES).select("vector").collect()
    pivots = np.array([r.vector for r in drawn])
    pivots = [pivots[: len(pivots) // 4 * 2], pivots[len(pivots) // 4 * 2 : len(pivots) // 4 * 4]]

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                packed = (vectors * (1024 / scale)).astype("<f2")
                # The shift parts vectors that lie on the same sides.
                first, second = (_halve(vectors, p) + batch.column("shift").to_numpy() for p in pivots)
                columns = [batch.column("id"), pa.array([v.tobytes() for v in packed]), pa.array(first), pa.array(second)]
                yield pa.record_batch(columns, ["id", "packed", "first", "second"])

    shift = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    rows = nodes.select("id", "vector", shift.alias("shift"))
    packed = written(rows.mapInArrow(pack, "id long, packed binary, first double, second double"), "points")
    cells = -(-count // CELL)
    parts = [k / cells for k in range(1, cells)]
    edges = packed.agg(*(F.percentile_approx(c, parts, 10 * cells) for c in ("first", "second"))).first() if parts else ([], [])

    def cell(edges: list[float]) -> Callable:
        return F.arrow_udf(lambda places: pa.array(np.searchsorted(edges, places.to_numpy(zero_copy_only=False))), "long")

    return written(packed.withColumns({"cell": cell(edges[0])("first"), "second_cell": cell(edges[1])("second")}), "cells")


def _lists(edges: DataFrame) -> DataFrame:
    """Each list as its owner and members, both those that it names and those that name its owner."""
    named = edges.select(F.col("a_cell").alias("unit"), F.col("a").alias("owner"), F.col("b").alias("id"), "new")
    hubs = edges.groupBy("b").agg(F.count("*").alias("lists")).where(F.col("lists") > HUB)
    part = F.pmod(F.xxhash64("a"), F.ceil(F.col("lists") / HUB))
    unit = F.when(part > 0, F.xxhash64("b", part)).otherwise(F.col("b_cell"))
    naming = edges.join(hubs, "b", "left").select(unit.alias("unit"), F.col("b").alias("owner"), F.col("a").alias("id"), "new")
    return named.union(naming)


def _nearest_listed(edges: DataFrame) -> DataFrame:
    """The LISTED shortest edges of each point; one found again is not new."""
    edges = edges.repartition("a").groupBy("a", "a_cell", "b", "b_cell").agg(F.min("d").alias("d"), F.min("new").alias("new"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy("d", "b"))
    return edges.withColumn("rank", rank).where(F.col("rank") <= LISTED).drop("rank")


def neighbour_graph(points: DataFrame) -> DataFrame:
    """Edges from each point to its LISTED nearest others, as far as NN-descent finds them."""
    first, second = (
        points.select("id", "cell", "packed", F.col(own).alias("at")).groupBy("at").applyInArrow(_first_lists, EDGE)
        for own in ("cell", "second_cell")
    )
    edges = written(_nearest_listed(first.union(second).withColumn("new", F.lit(True))), "neighbours")
    for _ in range(MOST_ROUNDS):
        far = F.when(F.count("*") == LISTED, F.max("d")).otherwise(float("inf")).cast("float")
        limits = edges.groupBy(F.col("a").alias("id")).agg(far.alias("limit"))
        known = points.join(limits, "id", "left").select("id", "cell", "packed", F.coalesce("limit", F.lit(float("inf"))).alias("limit"))
        found = _in_units(_lists(edges), known, ["id"], _compare_lists).withColumn("new", F.lit(True))
        edges = written(_nearest_listed(edges.withColumn("new", F.lit(False)).union(found)), "neighbours")
        total, new = edges.agg(F.count("*"), F.count_if("new")).first()
        if new <= SETTLED * total:
            break
    return edges.drop("new")


def search(points: DataFrame, edges: DataFrame, queries: DataFrame) -> DataFrame:
    """The BEAM nearest points for each ``a`` of ``queries``, a point itself, by greedy search from its own list.

    The lists of the nearest candidates are looked up, until no near one is left whose list was not.
    """
    ranked = Window.partitionBy("a").orderBy("d", "b")
    beam = written(edges.join(queries, "a").withColumn("opened", F.lit(False)), "beam")
    steps = edges.select(F.col("a").alias("b"), F.col("b").alias("next"), F.col("b_cell").alias("unit"))
    known = points.select("id", "cell", "packed")
    while not beam.where("not opened").isEmpty():
        turn = F.row_number().over(Window.partitionBy("a", "opened").orderBy("d", "b")) <= OPENED
        beam = beam.withColumn("turn", turn & ~F.col("opened"))
        pairs = beam.where("turn").select("a", "b").join(steps, "b").select("unit", "a", F.col("next").alias("b"))
        pairs = pairs.where("a != b").distinct().join(beam.select("a", "b"), ["a", "b"], "left_anti").select("unit", "a", "b")
        found = _in_units(pairs, known, ["a", "b"], _compare_pairs).withColumn("opened", F.lit(False))
        both = beam.withColumn("opened", F.col("opened") | F.col("turn")).drop("turn").union(found)
        both = both.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= BEAM).drop("rank")
        beam = written(both, "beam")
    return beam.select("a", "b", "d")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors nearest to each query, by Euclidean distance: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among its rows. Candidates are all other
    vectors, and with ``k`` or fewer of them all are returned. Equal distances go by ``vec_id``. Left out are rows without
    an id, vectors that are NULL, zero or shorter than the longest, and those with NULL or non-finite components. Of an id
    with several vectors the smallest counts. Other columns don't matter. Equal vectors are one node of the graph.
    """
    value = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))  # no negative zero
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    rows = written(rows.withColumn("size", F.size("vector")), "vectors")
    longest = rows.agg(F.max("size")).first()[0]
    rows = rows.where(F.col("size") == F.lit(longest))
    # More than k + 1 copies of one vector can't all be among the nearest.
    copies = rows.withColumn("nth", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("nth") <= k + 1)
    nodes = copies.groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("copies"))
    nodes = written(nodes, "nodes")
    asked = written(rows.where("query").join(nodes.withColumnRenamed("id", "a"), "vector").select(F.col("id").alias("query_id"), "a"), "queries")
    if nodes.isEmpty() or asked.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = _points(nodes)
    own = asked.select("a").distinct()
    beam = search(points, neighbour_graph(points), own)
    near = beam.withColumn("nth", F.row_number().over(Window.partitionBy("a").orderBy("d", "b"))).where(F.col("nth") <= 3 * k)
    near = near.select("a", "b").union(own.select("a", F.col("a").alias("b")))
    near = near.join(nodes.select(F.col("id").alias("b"), F.col("vector").alias("other"), "copies"), "b")
    near = near.join(nodes.select(F.col("id").alias("a"), "vector"), "a")
    squares = F.zip_with("vector", "other", lambda x, y: (x - y) * (x - y))
    score = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    near = near.select("a", score.alias("score"), F.explode("copies").alias("vec_id"))
    # One more than k, as a query is among its own neighbours.
    near = near.withColumn("nth", F.row_number().over(Window.partitionBy("a").orderBy("score", "vec_id")))
    near = near.where(F.col("nth") <= k + 1).join(asked, "a").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
