"""Hashes of words and word shingles for whole batches of texts, computed on flat numpy arrays.

A word is a run of letters, marks and digits of the lower-cased text. In scripts that put no spaces between
words, such as Chinese or Thai, each character is a word. Hashes depend on the words alone, so every executor
computes the same ones.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # text handled at once; a longer single text is handled alone

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = True
# Code points of scripts without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``length`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if length <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - 1) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


@cache
def _character_kinds() -> np.ndarray:
    """For each code point 1 if it belongs to a word, 2 if it is a word of its own, else 0."""
    kinds = np.fromiter((unicodedata.category(chr(c))[0] in "LMN" for c in range(0x40000)), np.uint8, 0x40000)
    for first, last in _UNSPACED:
        kinds[first : last + 1] *= 2
    return kinds


def _word_edges(raw: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last bytes of all words of lower-cased UTF-8, of which a new text begins at each of ``cuts``."""
    inside = _WORD_BYTE[raw]
    leads = np.flatnonzero(raw >= 0xC0)
    if len(leads):
        sizes = 2 + (raw[leads] >= 0xE0) + (raw[leads] >= 0xF0)
        padded = np.concatenate([raw, np.zeros(3, np.uint8)]).astype(np.int32)
        codes = padded[leads] & (0x7F >> sizes)
        for k in range(1, 4):
            codes = np.where(sizes > k, codes << 6 | padded[np.minimum(leads + k, len(raw))] & 0x3F, codes)
        kinds = _character_kinds()[np.minimum(codes, 0x3FFFF)]
        for k in range(4):
            inside[leads[(sizes > k) & (kinds > 0)] + k] = True
        alone = leads[kinds == 2]
        cuts = np.concatenate([cuts, alone, alone + sizes[kinds == 2]])
        cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the offsets where each text's words begin."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    lowered = lowered.combine_chunks() if isinstance(lowered, pa.ChunkedArray) else lowered
    _, offsets, data = lowered.buffers()
    first = lowered.offset
    bounds = np.frombuffer(offsets, np.int64, len(lowered) + 1, first * 8)
    origin, length = int(bounds[0]), int(bounds[-1] - bounds[0])
    bounds = bounds - origin
    if not length:
        return np.zeros(0, np.uint64), np.zeros(len(lowered) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8, length, origin)
    begins, ends = _word_edges(raw, bounds[(bounds > 0) & (bounds < length)])  # a word ends where its text ends
    sums = np.zeros(length + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, length)[:length], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), length)
    return mix((sums[ends + 1] - sums[begins]) * inverse[begins]), np.searchsorted(begins, bounds)


def table_word_hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of the column ``text``, worked out slice by slice: they take 30 times the text's memory."""
    words, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in slices(iter(table.select(["text"]).to_batches())):
        own, ends = word_hashes(part.column("text"))
        words.append(own)
        bounds.append(bounds[-1][-1] + ends[1:])
    return np.concatenate(words), np.concatenate(bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and where each text's runs begin.

    A text with fewer words, but at least one, has a single run of all its words.
    """
    factors = _power_table(0xC2B2AE3D27D4EB4F, size + 1)[1 : size + 1]
    counts = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words up to the end of the text
    for k in range(size):
        runs += np.where(left > k, padded[k : k + len(words)], np.uint64(0)) * factors[k]
    starts = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    keep = (left >= size) | (starts == 0)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(own)])


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, and where each text's values begin."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    counts = np.bincount(owner[new], minlength=len(bounds) - 1)
    return values[new], np.concatenate([[0], np.cumsum(counts)])
