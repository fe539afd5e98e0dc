"""Documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

Each distinct text gets 128 MinHash values. Texts that agree on four values in a row, in any of twenty
places, are candidates; at a similarity of 0.8 a pair is missed with a probability of 3 in 100,000.
Candidates are then compared value by value: given the agreements so far, a pair is dropped as soon as
the posterior probability that it reaches the threshold falls below a tolerance. Whatever survives is
verified on the whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.groups import connected_components, in_blocks, map_groups, spread_from
from tillroll.llm.shared import unused_name, written
from tillroll.llm.words import distinct, mix, shingles, slices, word_hashes

HASHES = 128
BANDS = 20  # of four values each
TOLERANCE = 1e-6
STEPS = (16, 32, 64, 96, 128)  # values compared before each decision
BUCKET_ROWS = 20_000  # larger buckets are compared in blocks
VERIFIED_TEXTS = 2_048  # larger groups are verified in blocks
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def fewest_agreements(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """Agreements among ``compared`` MinHash values below which a pair is dropped.

    With every similarity equally likely beforehand, the posterior probability of at least ``threshold``
    after m agreements is that of at most m successes in ``compared + 1`` draws with that chance.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def minhashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, 16 bits of the smallest shingle hash under each of 128 orders; zeros without shingles."""
    full = np.flatnonzero(np.diff(bounds))
    result = np.zeros((len(bounds) - 1, HASHES), np.uint16)
    if len(full):
        starts = bounds[:-1][full]
        for k, factor in enumerate(_FACTORS):
            result[full, k] = mix(np.minimum.reduceat(values * factor, starts)) >> np.uint64(48)
    return result


def text_key(text: str = "text") -> Column:
    """128 bits that stand for the whole text; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        values, bounds = shingles(*word_hashes(part.column("text")))
        signature = pa.array([row.tobytes() for row in minhashes(values, bounds)], pa.binary())
        words = pa.array(np.diff(bounds) > 0)
        yield pa.record_batch([part.column("key"), part.column("doc_id"), signature, words], ["key", "doc_id", "signature", "has_words"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, HASHES)


def surviving(signatures: np.ndarray, a: np.ndarray | int, b: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Positions of the pairs (a, b) that no decision on the way dropped."""
    left, agreed, start = np.arange(len(b)), np.zeros(len(b), np.int64), 0
    for end, least in zip(STEPS, fewest):
        one = signatures[a, start:end] if np.isscalar(a) else signatures[a[left], start:end]
        agreed = agreed + (one == signatures[b[left], start:end]).sum(axis=1)
        kept = agreed >= least
        left, agreed, start = left[kept], agreed[kept], end
    return left


def _bucket_links(threshold: float):
    fewest = [fewest_agreements(k, threshold) for k in STEPS]

    def links(table: pa.Table) -> pa.Table | None:
        nodes, units = table.column("node").to_numpy(), table.column("unit").to_numpy()
        signatures = _matrix(table.column("signature"))
        starts = np.flatnonzero(np.diff(units, prepend=units[0] - 1))
        sizes = np.diff(starts, append=len(units))
        found = []
        for size in np.unique(sizes[(sizes > 1) & (sizes <= 8)]):
            low, high = np.triu_indices(size, 1)
            begins = starts[sizes == size][:, None]
            a, b = (begins + low).ravel(), (begins + high).ravel()
            for k in range(0, len(a), 50_000):
                kept = surviving(signatures, a[k : k + 50_000], b[k : k + 50_000], fewest) + k
                found.append((nodes[a[kept]], nodes[b[kept]]))
        for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
            own = signatures[start : start + size]

            def similar(row: int, others: np.ndarray, own=own) -> np.ndarray:
                linked = np.zeros(len(others), bool)
                linked[surviving(own, row, others, fewest)] = True
                return linked

            roots = spread_from(similar, size)
            joined = np.flatnonzero(roots != np.arange(size))
            found.append((nodes[start + joined], nodes[start + roots[joined]]))
        if not found:
            return None
        a, b = (np.concatenate(x) for x in zip(*found))
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return links


def overlaps(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many values the sets ``rows`` and ``columns`` have in common, as a matrix."""
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[codes] > 1  # others are in no intersection
    codes = np.unique(codes[shared], return_inverse=True)[1]
    owners = owners[shared]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    total = np.zeros((len(rows), len(columns)), np.float32)
    width = 4096
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        part = slice(*np.searchsorted(codes, [first, first + width]))
        present = np.zeros((len(bounds) - 1, width), np.float32)
        present[owners[part], codes[part] - first] = 1
        total += present[rows] @ present[columns].T
    return total


def _exact_links(threshold: float):
    def of_unit(nodes, copies, blocks, low, high, texts) -> list[np.ndarray]:
        parts = [distinct(*shingles(*word_hashes(p.column("text")))) for p in slices(iter([pa.record_batch([texts], ["text"])]))]
        values = np.concatenate([v for v, _ in parts])
        sizes = np.concatenate([np.diff(b) for _, b in parts])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        rows, columns = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
        common = overlaps(values, bounds, rows, columns)
        linked = np.zeros((len(nodes), len(nodes)), bool)
        linked[np.ix_(rows, columns)] = common >= threshold * (sizes[rows][:, None] + sizes[columns] - common) - 1e-6
        linked |= linked.T
        np.fill_diagonal(linked, False)
        links = linked @ copies
        roots = spread_from(lambda row, others: linked[row, others], len(nodes))
        return [nodes, links, nodes[roots]]

    def links(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_numpy() for c in ("unit", "node", "copies", "block", "low", "high")}
        texts = table.column("text").combine_chunks()
        starts = np.flatnonzero(np.diff(columns["unit"], prepend=columns["unit"][0] - 1))
        found = []
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            once = start + np.unique(columns["node"][start:end], return_index=True)[1]  # equal rows may repeat a doc_id
            own = {c: v[once] for c, v in columns.items()}
            found.append(of_unit(own["node"], own["copies"], own["block"], own["low"][0], own["high"][0], texts.take(pa.array(once))))
        node, count, root = (np.concatenate(x).astype(np.int64) for x in zip(*found))
        return pa.table({"node": node, "links": count, "root": root})

    return links


def near_copy_groups(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The distinct texts of ``documents`` with the connected group that each belongs to.

    Returns ``key`` (see ``text_key``), ``copies`` (rows with this text), ``first_id`` (their smallest
    ``doc_id``), ``n_links`` (other rows at least ``threshold`` similar to a row with this text),
    ``class_id`` (the smallest ``doc_id`` of the group, NULL if all are) and ``stays`` (whether this text
    stands for the group). Words are compared in lower case; fewer than five words make one shingle, and
    texts without words, NULL included, are linked to equal texts only.
    """
    rows = documents.select(text_key().alias("key"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    signed = rows.mapInArrow(_signatures, "key binary, doc_id long, signature binary, has_words boolean")
    merged = signed.groupBy("key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"), F.first("has_words").alias("has_words")
    )
    texts = written(merged.withColumn("node", F.monotonically_increasing_id()), "texts")

    values = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("signature", k * 8 + 1, F.lit(8))))
    places = texts.where("has_words").select("node", F.explode(values).alias("bucket"))
    places = places.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1")
    places = in_blocks(places, "bucket", F.col("size"), "node", BUCKET_ROWS).select("unit", "node")
    buckets = places.join(texts.select("node", "signature"), "node")
    candidates = connected_components(map_groups(buckets, "unit", _bucket_links(threshold), "a long, b long"))

    members = candidates.union(candidates.select("component", "component").distinct())
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    members = members.join(sizes, "component").join(texts.select("node", "key", "copies", "first_id"), "node")
    one_row = (rows["key"] == members["key"]) & rows["doc_id"].eqNullSafe(members["first_id"])
    compared = rows.join(members, one_row).select("component", "size", "node", "copies", "text")
    compared = in_blocks(compared, "component", F.col("size"), "node", VERIFIED_TEXTS)
    verified = written(map_groups(compared, "unit", _exact_links(threshold), "node long, links long, root long"), "verified")

    groups = connected_components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = texts.drop("signature", "has_words").join(links, "node", "left").join(groups, "node", "left")
    grouped = written(grouped.withColumn("component", F.coalesce("component", "node")), "groups")
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "node"))
    best = grouped.groupBy("component").agg(first.alias("best"))
    return grouped.join(best, "component").select(
        "key",
        "copies",
        "first_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.col("best.first_id").alias("class_id"),
        (F.col("best.node") == F.col("node")).alias("stays"),
    )


def link_documents(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links`` (see ``near_copy_groups``)."""
    groups = near_copy_groups(documents, threshold)
    return documents.select("doc_id", text_key().alias("key")).join(groups, "key").select("doc_id", "class_id", "n_links")


def keep_one_per_group(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without near copies: of each group, the row with the smallest ``doc_id`` stays.

    Columns stay as they are; rows without an id come last, and of equal rows one stays.
    """
    key, nth = unused_name(documents, "_text_key"), unused_name(documents, "_nth")
    stay = near_copy_groups(documents, threshold).where("stays").select(F.col("key").alias(key))
    first = F.row_number().over(Window.partitionBy(key).orderBy(F.col("doc_id").asc_nulls_last()))
    rows = documents.withColumn(key, text_key()).withColumn(nth, first).where(F.col(nth) == 1)
    return rows.join(stay, key, "left_semi").select(*documents.columns)
