"""Runs of words that repeat with a period, at least four times over, and texts without the repetitions.

A run of period q holds, from one of its ends, a block of m words that starts at a multiple of m, where m is the
smallest power of two not below q; and the block occurs again exactly q words before or after, no nearer. So for
every power of two, the blocks that start at its multiples are looked up in the m words on either side:

- Suffixes are sorted by their first words, in steps that double the number of words compared. All suffixes
  that start with a block then lie in one interval of that order.
- A wavelet tree over the suffixes' positions finds the nearest occurrence before and after the block in its interval.
- Neighbouring blocks whose next occurrences are equally far form a progression: one candidate, whose distance
  is its period. Its ends lie less than m words off and are found by comparing words.

All texts of a batch are handled at once, each closed by a symbol of its own that no other place holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.words import slices

REPEATS = 4  # a run is at least so many periods long
SHORTEST = 6  # and so many words

_ONE = np.uint64(1)


class WaveletTree:
    """Counts and order statistics of values in any interval of a sequence of numbers below ``2**bits``.

    Each level keeps one bit of every value, and a running count for every 64 of them.
    """

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self._levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            padded = np.zeros(len(values) // 64 * 64 + 64, bool)
            padded[: len(values)] = ones
            packed = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self._levels.append((bit, packed, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, places: np.ndarray) -> np.ndarray:
        inside = (_ONE << (places & 63).astype(np.uint64)) - _ONE
        return before[places >> 6] + np.bitwise_count(packed[places >> 6] & inside)

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values between the places ``low`` and ``high`` are smaller than ``limit``."""
        total = np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self._levels:
            ones_low, ones_high = self._ones(packed, before, low), self._ones(packed, before, high)
            one = (limit >> bit & 1).astype(bool)
            total += np.where(one, (high - ones_high) - (low - ones_low), 0)
            low = np.where(one, zeros + ones_low, low - ones_low)
            high = np.where(one, zeros + ones_high, high - ones_high)
        return total

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each ``rank``, from 0, among those between ``low`` and ``high``."""
        value = np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self._levels:
            ones_low, ones_high = self._ones(packed, before, low), self._ones(packed, before, high)
            own = (high - ones_high) - (low - ones_low)
            one = rank >= own
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - own, rank)
            low = np.where(one, zeros + ones_low, low - ones_low)
            high = np.where(one, zeros + ones_high, high - ones_high)
        return value


def sorted_suffixes(symbols: np.ndarray, steps: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Places of ``symbols`` sorted by the ``2**(steps - 1)`` symbols from there on.

    Also returned are, for each step k, the interval of the order that shares the ``2**k`` symbols of each place
    that is a multiple of ``2**k``; and how far from each place its own symbol stands again. The last symbol must
    occur once.
    """
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    same = symbols[order[1:]] == symbols[order[:-1]]
    gaps = np.where(same, np.diff(order), count)
    nearest = np.empty(count, np.int64)
    nearest[order] = np.minimum(np.append(gaps, count), np.append(count, gaps))
    first, last = np.empty(count, np.int64), np.empty(count, np.int64)
    active = np.arange(count)  # parts of the order not yet told apart, at first all
    heads = np.append(True, ~same)
    intervals = []
    for step in range(steps):
        if len(active):
            begins = np.flatnonzero(heads)
            sizes = np.diff(begins, append=len(active))
            first[order[active]] = np.repeat(active[begins], sizes)
            last[order[active]] = np.repeat(active[begins] + sizes, sizes)
            active = active[np.repeat(sizes > 1, sizes)]
        intervals.append((first[:: 1 << step].copy(), last[:: 1 << step].copy()))
        if len(active) and step + 1 < steps:
            places = order[active]
            keys = first[places] * count + first[places + (1 << step)]
            by_key = np.argsort(keys, kind="stable")
            order[active], keys = places[by_key], keys[by_key]
            heads = np.append(True, keys[1:] != keys[:-1])
    return order, intervals, nearest


def _progressions(blocks: np.ndarray, far: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First block, last block and distance of neighbouring blocks that occur again equally ``far`` away."""
    kept = (far > size // 2) & (far <= size)
    blocks, far = blocks[kept], far[kept]
    new = np.append(True, (np.diff(blocks) != size) | (far[1:] != far[:-1]))[: len(blocks)]
    begins = np.flatnonzero(new)
    return blocks[begins], blocks[np.append(begins[1:], len(blocks)) - 1] if len(blocks) else blocks, far[begins]


def _extended(symbols: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray, most: int) -> np.ndarray:
    """Rows of start, end and period: the stretches drawn out to both sides, if they end within ``most`` words."""
    steps = np.arange(most)
    left, right = start[:, None] - 1 - steps, end[:, None] + steps
    right_other = np.minimum(right, len(symbols) - 1)
    differ_left = (left < 0) | (symbols[np.maximum(left, 0)] != symbols[np.maximum(left, 0) + period[:, None]])
    differ_right = (right >= len(symbols)) | (symbols[right_other] != symbols[right_other - period[:, None]])
    ended = differ_left.any(1) & differ_right.any(1)
    rows = np.stack([start - differ_left.argmax(1), end + differ_right.argmax(1), period], 1)
    return rows[ended]


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of all runs, by start, then period.

    ``symbols`` are numbers that stand for words. The last one, and at least every ``longest`` places another
    one, must occur once, so no run reaches over it.
    """
    steps = 1
    while 1 << (steps - 1) < longest // REPEATS:
        steps += 1
    order, intervals, nearest = sorted_suffixes(symbols, steps)
    tree = WaveletTree(order.astype(np.int32 if len(order) < 1 << 31 else np.int64), max(1, int(len(symbols) - 1).bit_length()))
    found = [np.zeros((0, 3), np.int64)]
    for step, (first, last) in enumerate(intervals):
        size = 1 << step
        # A block can only occur again near by if its first word does.
        own = np.flatnonzero((last - first > 1) & (nearest[::size] <= size))
        blocks, first, last = own * size, first[own], last[own]
        earlier = tree.count_below(first, last, blocks)
        after, before = earlier + 1 < last - first, earlier > 0
        next_one = tree.smallest(first[after], last[after], earlier[after] + 1)
        previous = tree.smallest(first[before], last[before], earlier[before] - 1)
        begin, end, period = _progressions(blocks[after], next_one - blocks[after], size)
        found.append(_extended(symbols, begin, end + size + period, period, size))
        begin, end, period = _progressions(blocks[before], blocks[before] - previous, size)
        found.append(_extended(symbols, begin - period, end + size, period, size))
    start, end, period = np.unique(np.concatenate(found), axis=0).T
    runs = np.stack([start, end - start, period], 1)[end - start >= np.maximum(SHORTEST, REPEATS * period)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and where each text's words begin. Spaces and U+0009 to U+000D part words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8, int(bounds[-1] - bounds[0]), int(bounds[0])).copy() if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    raw[(raw >= 9) & (raw <= 13)] = 32
    spaced = pa.Array.from_buffers(texts.type, len(texts), [None, pa.py_buffer(bounds - bounds[0]), pa.py_buffer(raw)])
    parts = pc.split_pattern(spaced, " ")
    words = parts.flatten()
    filled = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), before[parts.offsets.to_numpy() - parts.offsets[0].as_py()]


def runs_of_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The runs of all texts, where each text's runs begin, and the texts without repetitions."""
    words, bounds = split_words(texts)
    counts = np.diff(bounds)
    coded = words.dictionary_encode()
    owner = np.repeat(np.arange(len(counts)), counts)
    symbols = len(coded.dictionary) + np.arange(len(words) + len(counts))
    symbols[np.arange(len(words)) + owner] = coded.indices.to_numpy()
    runs = find_runs(symbols, int(counts.max(initial=0)))
    begins = bounds[:-1] + np.arange(len(counts))  # of each text among the symbols
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    start = runs[:, 0] - text  # among the words
    changes = np.zeros(len(words) + 1, np.int64)
    np.add.at(changes, start + runs[:, 2], 1)
    np.add.at(changes, start + runs[:, 1], -1)
    kept = np.cumsum(changes)[:-1] == 0
    runs[:, 0] -= begins[text]
    left = np.concatenate([[0], np.cumsum(kept)])[bounds]
    lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
    return runs, np.searchsorted(text, np.arange(len(counts) + 1)), pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_FOUND = T.StructType([T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])


@F.arrow_udf(_FOUND)
def periodic_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A struct of ``runs`` and ``collapsed`` for each text, as ``find_periodic_runs`` describes them."""
    kind = pa.struct([("runs", pa.list_(pa.struct([(name, pa.int64()) for name in _RUN.names]))), ("collapsed", pa.string())])
    for texts in batches:
        parts = []
        for part in slices(iter([pa.record_batch([texts], ["text"])])):
            runs, bounds, collapsed = runs_of_texts(part.column("text"))
            rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], _RUN.names)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)
            parts.append(pa.StructArray.from_arrays([lists, collapsed.cast(pa.string())], ["runs", "collapsed"]).cast(kind))
        yield pa.concat_arrays(parts) if parts else pa.array([], kind)


def find_periodic_runs(documents: DataFrame, text: Column | str = "text") -> DataFrame:
    """Add to each document its ``runs``, and ``collapsed``, its text without repetitions.

    A run is a stretch of at least six words in which words ``period`` apart are the same, at least four periods
    long, with no smaller period, and that can't be drawn out to either side. ``runs`` lists start (words from 0),
    length and period of each, by start, then period. ``collapsed`` joins with single spaces all words but those that
    a run holds behind its first period. Words are what spaces and line breaks part, compared exactly. NULL and empty
    texts have no runs and collapse to an empty text. Every row stays; columns named ``runs`` or ``collapsed`` are replaced.
    """
    found = periodic_runs(text)
    return documents.withColumns({"runs": found["runs"], "collapsed": found["collapsed"]})
