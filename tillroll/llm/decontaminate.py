"""Finding passages of benchmark items in documents, with single words replaced.

Two spaced seeds, each a fixed mask of six words with gaps, are hashed at every word of the benchmark and
of the documents. Whichever two words of a thirteen-word passage are replaced, one of the seeds
falls beside them at some place, so equal hashes lead to every such passage. Around each hit, document and
item are then compared word by word. Items of fewer words have seeds without gaps, short enough to fall
beside the one word that may be replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import ragged_take
from tillroll.llm.words import mix, slices, word_hashes

SEEDS = ((0, 1, 2, 4, 5, 6), (0, 1, 4, 6, 7, 8))
PASSAGE = 13  # words of a passage that counts; a shorter item counts as a whole
REPLACED = 2  # words of it that may differ, and in proportion for shorter items
SHORTEST = 5  # words from which an item makes a document go; shorter ones turn up by chance
BLOCK_BYTES = 16 << 20  # benchmark text that each task holds at once
FOUND = "array<struct<item_id: bigint, matched: int, position: int>>"


def seed_hashes(words: np.ndarray, bounds: np.ndarray, seed: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the seed's words at each place where it fits into a text, and these places."""
    span = seed[-1] + 1
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    places = np.flatnonzero(left >= span)
    hashes = np.full(len(places), span, np.uint64)
    for offset in seed:
        hashes = hashes * np.uint64(0xC2B2AE3D27D4EB4F) + words[places + offset]
    return mix(hashes), places


def seeds_of(size: int) -> tuple[tuple[int, ...], ...]:
    """The seeds that find an item of ``size`` words, whichever of its words are replaced, if as many as allowed."""
    if size >= PASSAGE:
        return SEEDS
    return (tuple(range(size // (1 + REPLACED * size // PASSAGE))),)


class BenchmarkIndex:
    """The seeds of the benchmark items that have ``shortest`` words at least, sorted by hash."""

    def __init__(self, ids: pa.Array, texts: pa.Array, shortest: int = 1) -> None:
        self.ids = ids
        self.words, self.bounds = word_hashes(texts)
        sizes = np.minimum(np.diff(self.bounds), PASSAGE)
        sizes_by_seed: dict[tuple[int, ...], list[int]] = {}
        for size in np.unique(sizes[sizes >= max(shortest, 1)]).tolist():
            for seed in seeds_of(size):
                sizes_by_seed.setdefault(seed, []).append(size)
        self.seeds = list(sizes_by_seed)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for seed, served in sizes_by_seed.items():
            hashes, places = seed_hashes(self.words, self.bounds, seed)
            own = np.isin(np.repeat(sizes, np.diff(self.bounds))[places], served)
            found.append((hashes[own], places[own]))
        hashes, places = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(hashes)
        self.hashes, self.places = hashes[order], places[order]
        self.present = np.zeros(1 << 22, bool)  # by the first bits: most words of a document stop here
        self.present[(self.hashes >> np.uint64(42)).astype(np.intp)] = True

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, item, words in common and first word of each passage found; one row for each text and item."""
        words, bounds = word_hashes(texts)
        at, to = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for seed in self.seeds:
            hashes, places = seed_hashes(words, bounds, seed)
            near = self.present[(hashes >> np.uint64(42)).astype(np.intp)]
            hashes, places = hashes[near], places[near]
            first, end = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
            at.append(np.repeat(places, end - first))
            to.append(ragged_take(self.places, first, end - first))
        at, to = np.concatenate(at), np.concatenate(to)
        text = np.searchsorted(bounds, at, "right") - 1
        item = np.searchsorted(self.bounds, to, "right") - 1
        # Hits on one diagonal compare the same words.
        diagonal = np.unique(np.stack([text, item, at - to]), axis=1)
        text, item, shift = diagonal
        first = np.maximum(self.bounds[item], bounds[text] - shift)
        end = np.minimum(self.bounds[item + 1], bounds[text + 1] - shift)
        wanted = np.minimum(PASSAGE, self.bounds[item + 1] - self.bounds[item])
        fits = end - first >= wanted
        text, item, shift, first, end, wanted = (x[fits] for x in (text, item, shift, first, end, wanted))
        if not len(text):
            return text, item, text, text
        sizes = end - first
        places = ragged_take(np.arange(len(self.words)), first, sizes)
        same = self.words[places] == words[places + np.repeat(shift, sizes)]
        sums = np.concatenate([[0], np.cumsum(same)])
        starts = np.cumsum(sizes) - sizes
        # Words in common in the window that begins at each place, where it fits.
        window = np.repeat(wanted, sizes)
        begins = np.arange(len(same))
        inside = begins + window <= np.repeat(starts + sizes, sizes)
        common = np.where(inside, sums[np.minimum(begins + window, len(same))] - sums[begins], 0)
        enough = np.maximum.reduceat(common, starts) >= wanted - REPLACED * wanted // PASSAGE
        matched = sums[starts + sizes] - sums[starts]
        text, item, matched, position = (x[enough] for x in (text, item, matched, first + shift - bounds[text]))
        best = np.lexsort((position, -matched, item, text))
        text, item, matched, position = (x[best] for x in (text, item, matched, position))
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
        return text[new], item[new], matched[new], position[new]


def _finder(ids: pa.Array, texts: pa.Array, shortest: int) -> Column:
    @F.arrow_udf(FOUND)
    def find(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(ids, texts, shortest)
        for array in arrays:
            parts = []
            for part in slices(iter([pa.record_batch([array], ["text"])])):
                text, item, matched, position = index.search(part.column("text"))
                fields = [index.ids.take(pa.array(item)), pa.array(matched, pa.int32()), pa.array(position, pa.int32())]
                rows = pa.StructArray.from_arrays(fields, ["item_id", "matched", "position"])
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=part.num_rows))])
                parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([("item_id", pa.int64()), ("matched", pa.int32()), ("position", pa.int32())])))

    return find


def leaked_items(text: str, benchmark: DataFrame, shortest: int = 1) -> Column:
    """For each text, the benchmark items that it holds a passage of, as an array of structs.

    A passage is thirteen words in a row of which at most two differ; case and punctuation don't count. An
    item of seven to twelve words must occur whole with at most one word replaced, a shorter one word for
    word. Items of fewer than ``shortest`` words are left out. ``matched`` counts the
    words that agree where the item lies best, ``position`` is the word of the text where this begins. NULL
    and empty texts hold nothing. The benchmark goes to the tasks in blocks of bounded size.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    found = [F.array().cast(FOUND)]
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found.append(_finder(own.column("item_id").combine_chunks(), own.column("text").combine_chunks(), shortest)(text))
    return F.concat(*found)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item of which it holds a passage (see ``leaked_items``)."""
    found = documents.select("doc_id", leaked_items("text", benchmark).alias("found"))
    return found.select("doc_id", F.inline("found"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The documents that hold no passage of a benchmark item, with all their columns.

    Items of fewer than ``shortest`` words don't count: ordinary texts hold such words too.
    """
    return documents.where(F.size(leaked_items("text", benchmark, shortest)) == 0)
