"""Token ids of whole texts, assembled from the ids of their distinct pieces.

A piece is what stands between spaces and line feeds. Tokenizers that drop white space never let a token
reach over it, so a text's ids are its pieces' ids one after another. Texts repeat their pieces, so
each distinct one is encoded once per task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.words import mix

MOST_PIECES = 1_500_000  # remembered at once, in about 30 bytes each; beyond that the memory starts afresh
LONGEST = 64  # bytes of a piece that is remembered

_MASKS = np.array([0, *((1 << 8 * k) - 1 for k in range(1, 9))], np.uint64)

EncodePieces = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def ragged_take(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """values[start : start + count] for all starts and counts, one after another."""
    shifts = starts - (np.cumsum(counts) - counts)
    return values[np.repeat(shifts, counts) + np.arange(counts.sum())]


def piece_hashes(pieces: pa.Array) -> np.ndarray:
    """A 64-bit hash of each piece, from eight bytes at a time. Of pieces over LONGEST bytes, only the first count."""
    _, offsets, data = pieces.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(pieces) + 1, pieces.offset * 8)
    sizes, size = np.diff(bounds), int(bounds[-1] - bounds[0])
    raw = np.zeros(size + 8, np.uint8)
    if size:
        raw[:size] = np.frombuffer(data, np.uint8, size, int(bounds[0]))
    eights = np.ndarray(size + 1, "<u8", raw, strides=(1,))  # from every byte on
    hashes = mix(sizes.astype(np.uint64) + np.uint64(1))
    for start in range(0, min(int(sizes.max(initial=0)), LONGEST), 8):
        own = np.flatnonzero(sizes > start)
        word = eights[bounds[own] - bounds[0] + start] & _MASKS[np.minimum(sizes[own] - start, 8)]
        hashes[own] = mix((hashes[own] ^ word) + np.uint64(0x9E3779B97F4A7C15))
    return hashes


def _added(store: np.ndarray, used: int, values: np.ndarray) -> np.ndarray:
    """``store`` with ``values`` behind its first ``used`` entries, twice as large if they don't fit."""
    if used + len(values) > len(store):
        larger = np.empty(max(2 * len(store), used + len(values)), store.dtype)
        larger[:used] = store[:used]
        store = larger
    store[used : used + len(values)] = values
    return store


class TextEncoder:
    """Turns columns of texts into ids. ``encode`` gives the ids of some pieces, and how many each has.

    Pieces are remembered by their hashes, in sorted arrays of which each is at least twice as long as the next.
    Two of a million different pieces share a hash with a chance of 1 in 30 million.
    """

    def __init__(self, encode: EncodePieces) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._known: list[tuple[np.ndarray, np.ndarray]] = []  # sorted hashes, and the pieces' places
        self._ids = np.zeros(0, np.uint32)
        self._starts, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._used = self._pieces = 0

    def _remember(self, hashes: np.ndarray, places: np.ndarray) -> None:
        while True:
            order = np.argsort(hashes, kind="stable")  # quick on sorted stretches
            hashes, places = hashes[order], places[order]
            if not self._known or len(self._known[-1][0]) >= 2 * len(hashes):
                self._known.append((hashes, places))
                return
            hashes, places = (np.concatenate(both) for both in zip(self._known.pop(), (hashes, places)))

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        if self._pieces > MOST_PIECES:
            self._forget()
        hashes = piece_hashes(pieces)
        order = np.argsort(hashes)
        hashes, found = hashes[order], np.full(len(pieces), -1)
        for known, places in self._known:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found = np.where(known[at] == hashes, places[at], found)
        long = pc.binary_length(pieces).to_numpy()[order] > LONGEST
        new = np.flatnonzero((found < 0) | long)
        if len(new):
            ids, counts = self._encode(pieces.take(pa.array(order[new])))
            found[new] = self._pieces + np.arange(len(new))
            self._ids = _added(self._ids, self._used, ids)
            self._starts = _added(self._starts, self._pieces, self._used + np.cumsum(counts) - counts)
            self._counts = _added(self._counts, self._pieces, counts)
            self._used, self._pieces = self._used + len(ids), self._pieces + len(new)
            short = new[~long[new]]
            if len(short):
                self._remember(hashes[short], found[short].astype(np.int32))
        result = np.empty(len(pieces), np.int64)
        result[order] = found
        return result

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts as one array, and where each text's ids begin, with the end behind them.

        NULL is an empty text; an empty text has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        places = self._look_up(coded.dictionary)[coded.indices.to_numpy()]
        counts = self._counts[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ragged_take(self._ids, self._starts[places], counts), ends[bounds]
