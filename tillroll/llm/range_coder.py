"""Compressing token ids with an adaptive range coder that works on thousands of places at once.

A block of ids is cut into lanes. All lanes advance together, one id per step, so every operation is a
numpy call over all lanes, and what one lane learns helps the others from the next step on. Three models
predict each id: the one last seen after the same two ids, the one last seen after the same id, and
the frequencies of all ids. How far the first two are trusted follows from how often they were right
when they were as sure as now; these mixed chances narrow the range of the coder.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 8192
STEPS = 256  # ids per lane in a full block
BLOCK_IDS = LANES * STEPS
_HEADER = struct.Struct("<4sIIII")  # magic, ids, distinct possible ids, lanes, checksum of what follows
_MAGIC = b"TRC1"
_SETTLED = np.uint64(1 << 48)  # below this difference, the first 16 bits of the range are certain
_LEAST = np.uint64(1 << 40)  # range to keep, so that no chance rounds to nothing
_WORD, _TOP = np.uint64(16), np.uint64(48)
_CHANCE_BITS = 12
_SURE = 7  # highest confidence of a prediction
_PAIRS = 1 << 18  # remembered contexts of two ids, by hash


class _Mixture:
    """What the ids so far say about the next one; coder and decoder keep the same."""

    def __init__(self, ids: int, lanes: int) -> None:
        self.ids = ids
        self.after_one, self.sure_one = np.zeros(ids, np.int32), np.zeros(ids, np.int8)
        self.after_two, self.sure_two = np.zeros(_PAIRS, np.int32), np.zeros(_PAIRS, np.int8)
        self.hits = np.tile(np.array([1, 1, 2]), (2 * (_SURE + 1) ** 2, 1))
        self.frequencies, self.sums = np.ones(ids, np.int64), np.zeros(ids + 1, np.uint32)
        self.last, self.last_but_one = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.new: list[np.ndarray] = []  # ids that no guess told, since the frequencies were summed
        self.steps = 0

    def predict(self, lanes: int) -> None:
        one = self.last[:lanes]
        self.one = one
        self.two = (one * 40503 ^ self.last_but_one[:lanes] * 30011) & (_PAIRS - 1)
        self.guess_one, self.guess_two = self.after_one[one].astype(np.int64), self.after_two[self.two].astype(np.int64)
        self.trust_one, self.trust_two = self.sure_one[one], self.sure_two[self.two]
        same = self.guess_one == self.guess_two
        self.state = ((same * np.int16(_SURE + 1) + self.trust_one) * np.int16(_SURE + 1) + self.trust_two).astype(np.int64)
        # Chances of the first guess, the second and neither, in 4096ths, none of them nought.
        ends = np.cumsum(self.hits, axis=1)
        ends = ends * ((1 << _CHANCE_BITS) - 3) // ends[:, -1:] + np.arange(1, 4)
        self.ends = np.concatenate([np.zeros((len(ends), 1), np.int64), ends], axis=1).astype(np.uint64).ravel()
        self.place = self.state * 4
        if self.steps % 8 == 0:
            if self.new:
                self.frequencies += 4 * np.bincount(np.concatenate(self.new), minlength=self.ids)
            self.sums[1:], self.new = np.cumsum(self.frequencies), []
        self.steps += 1

    def learn(self, found: np.ndarray, kind: np.ndarray) -> None:
        self.hits += np.bincount(self.state * 3 + kind, minlength=self.hits.size).reshape(self.hits.shape)
        self.new.append(found[kind == 2])
        for after, sure, place, guess, trust in (
            (self.after_one, self.sure_one, self.one, self.guess_one, self.trust_one),
            (self.after_two, self.sure_two, self.two, self.guess_two, self.trust_two),
        ):
            right = guess == found
            given_up = np.flatnonzero(~right & (trust == 0))
            after[place[given_up]] = found[given_up]
            sure[place] = np.where(right, np.minimum(trust + 1, _SURE), trust >> 1)
        lanes = len(found)
        self.last_but_one[:lanes] = self.last[:lanes]
        self.last[:lanes] = found


def _lanes_at(step: int, count: int, steps: int) -> int:
    """Lanes that still have an id at this step; lane k holds ids k * steps and following."""
    return -(-(count - step) // steps)


def _renew(low: np.ndarray, width: np.ndarray, shift) -> None:
    """Hand the certain first 16 bits of each range to ``shift`` until every range is wide enough."""
    places = None
    while True:
        a, b = (low, width) if places is None else (low[places], width[places])
        certain = (a ^ (a + b)) < _SETTLED
        narrow = ~certain & (b < _LEAST)
        moved = np.flatnonzero(certain | narrow)
        if not len(moved):
            return
        a, b, narrow = a[moved], b[moved], narrow[moved]
        b = np.where(narrow, (~a + np.uint64(1)) & (_LEAST - np.uint64(1)), b)
        places = moved if places is None else places[moved]
        shift(places, a >> _TOP)
        low[places], width[places] = a << _WORD, b << _WORD


def compress(ids: np.ndarray) -> bytes:
    """One block of at least one id below 2**31; any number of ids is possible, BLOCK_IDS is a good one."""
    count, possible = len(ids), int(ids.max()) + 1
    lanes = max(1, min(-(-count // STEPS), LANES))
    steps = -(-count // lanes)
    padded = np.zeros(lanes * steps, np.int64)
    padded[:count] = ids
    columns = np.ascontiguousarray(padded.reshape(lanes, steps).T)
    model = _Mixture(possible, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    places, words = [], []

    def shift(moved: np.ndarray, word: np.ndarray) -> None:
        places.append(moved.astype(np.uint16))
        words.append(word.astype(np.uint16))

    for step in range(steps):
        active = _lanes_at(step, count, steps)
        found = columns[step, :active]
        model.predict(active)
        kind = (found != model.guess_two) * (1 + (found != model.guess_one))
        a, b = low[:active], width[:active]
        unit = b >> np.uint64(_CHANCE_BITS)
        place = model.place + kind
        start, end = model.ends[place], model.ends[place + 1]
        a += start * unit
        b[:] = (end - start) * unit
        new = np.flatnonzero(kind == 2)
        unit, own = b[new] // np.uint64(model.sums[-1]), found[new]
        start, end = model.sums[own], model.sums[own + 1]
        a[new] += start * unit
        b[new] = (end - start) * unit
        _renew(a, b, shift)
        model.learn(found, kind)
    every = np.arange(lanes)
    last = (low >> np.uint64(32)) + np.uint64(1)  # whatever follows these 32 bits lies in the range
    shift(every, last >> _WORD)
    shift(every, last & np.uint64(0xFFFF))
    places, words = np.concatenate(places), np.concatenate(words)
    sizes = np.bincount(places, minlength=lanes).astype("<u4")
    body = sizes.tobytes() + words[np.argsort(places, kind="stable")].astype("<u2").tobytes()
    return _HEADER.pack(_MAGIC, count, possible, lanes, zlib.crc32(body)) + body


def decompress(block: bytes) -> np.ndarray:
    """The ids of one block. A damaged block raises ``ValueError``."""
    magic, count, possible, lanes, checksum = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("damaged block of token ids")
    sizes = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(body, "<u2", offset=4 * lanes), np.zeros(4, np.uint16)]).astype(np.uint64)
    steps = -(-count // lanes)
    model = _Mixture(possible, lanes)
    low, width, code = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64), np.zeros(lanes, np.uint64)
    at = np.cumsum(sizes) - sizes

    def shift(moved: np.ndarray, _: np.ndarray | None = None) -> None:
        code[moved] = code[moved] << _WORD | words[np.minimum(at[moved], len(words) - 1)]
        at[moved] += 1

    for _ in range(4):
        shift(np.arange(lanes))
    columns = np.zeros((steps, lanes), np.int32)
    for step in range(steps):
        active = _lanes_at(step, count, steps)
        model.predict(active)
        a, b = low[:active], width[:active]
        unit = b >> np.uint64(_CHANCE_BITS)
        chance = (code[:active] - a) // unit
        kind = (chance >= model.ends[model.place + 1]).astype(np.int64) + (chance >= model.ends[model.place + 2])
        place = model.place + kind
        start, end = model.ends[place], model.ends[place + 1]
        a += start * unit
        b[:] = (end - start) * unit
        found = np.where(kind == 0, model.guess_two, model.guess_one)
        new = np.flatnonzero(kind == 2)
        unit = b[new] // np.uint64(model.sums[-1])
        chance = np.minimum((code[new] - a[new]) // unit, np.uint64(model.sums[-1] - 1)).astype(np.uint32)
        own = np.searchsorted(model.sums, chance, "right") - 1
        found[new] = own
        a[new] += model.sums[own] * unit
        b[new] = (model.sums[own + 1] - model.sums[own]) * unit
        _renew(a, b, shift)
        columns[step, :active] = found
        model.learn(found, kind)
    return columns.T.ravel()[:count].astype(np.uint32)
