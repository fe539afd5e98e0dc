"""Byte-pair encoding and decoding with numpy merge rounds over many words at once.

The symbols of all words of a batch lie in one flat array. In each round, all neighbouring pairs are
looked up by binary search among the sorted pair keys of the vocabulary, each word merges its
pair of lowest rank wherever it occurs, and words without a known pair are finished.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import TextEncoder
from tillroll.llm.words import slices

UNRANKED = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BpeTokenizer:
    """A vocabulary in the ``tokenizers`` library's JSON format whose words end in a suffix.

    Supported are the normalizers NFC, white-space replacement and lower-casing, a pattern whose
    matches are the words, byte-level symbols, added tokens and plain decoding; other files are refused.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        normalizers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split, *others = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (
            model["type"] != "BPE"
            or model.get("continuing_subword_prefix")
            or spec["decoder"]
            or normalizers != ["NFC", "Replace", "Lowercase"]
            or not split.get("invert")
            or [o["type"] for o in others] != ["ByteLevel"]
        ):
            raise ValueError(f"{path}: not a lower-casing word BPE with byte-level symbols")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._word = regex.compile(split["pattern"]["Regex"])
        self._added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        suffix = model.get("end_of_word_suffix") or ""
        characters = byte_characters()
        self._symbols = np.array([self.vocabulary[c] for c in characters], np.int64)
        self._last_symbols = np.array([self.vocabulary[c + suffix] for c in characters], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right, merged = (
            np.array([self.vocabulary[x] for x in column], np.int64)
            for column in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs])
        )
        keys = left << 32 | right
        self._order = np.argsort(keys)  # ranks by sorted key
        self._keys = keys[self._order]
        self._merged = merged

    def _ranks(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], UNRANKED)

    def merge(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words of ``counts`` symbols; returns ids and their count per word."""
        words = np.repeat(np.arange(len(counts)), counts)
        done_ids, done_words = [], []
        while len(symbols):
            ranks = np.full(len(symbols), UNRANKED)
            ranks[:-1] = np.where(words[:-1] == words[1:], self._ranks(symbols[:-1] << 32 | symbols[1:]), UNRANKED)
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(words)))
            finished = lowest == UNRANKED
            done_ids.append(symbols[finished])
            done_words.append(words[finished])
            merging = (ranks == lowest) & ~finished
            # In a run such as "aaa" the pairs overlap: every other one merges, from the left.
            places = np.flatnonzero(merging)
            runs = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            within = np.arange(len(places)) - np.repeat(runs, np.diff(runs, append=len(places)))
            places = places[within % 2 == 0]
            symbols[places] = self._merged[ranks[places]]
            kept = ~finished
            kept[places + 1] = False
            symbols, words = symbols[kept], words[kept]
        ids, owners = np.concatenate([[], *done_ids]).astype(np.int64), np.concatenate([[], *done_words]).astype(np.int64)
        return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(counts))

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of text without spaces or line feeds, and how many each piece has."""
        words, owners, special = [], [], []
        for k, piece in enumerate(pieces.to_pylist()):
            parts = self._added.split(piece) if self._added and "<" in piece else [piece]
            for part in parts:
                if part in self.added:
                    special.append((len(words), self.added[part]))
                    found = ["?"]  # holds the place
                else:
                    part = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                    found = self._word.findall(part.lower())
                words += found
                owners += [k] * len(found)
        counts = np.fromiter((len(w) if w.isascii() else len(w.encode("utf-8", "replace")) for w in words), np.int64, len(words))
        raw = np.frombuffer("".join(words).encode("utf-8", "replace"), np.uint8)
        symbols = self._symbols[raw]
        ends = np.cumsum(counts)
        symbols[ends - 1] = self._last_symbols[raw[ends - 1]]
        ids, sizes = self.merge(symbols, counts)
        starts = np.cumsum(sizes) - sizes
        for word, token in special:
            ids[starts[word]] = token
        return ids, np.bincount(np.array(owners, np.int64), sizes, len(pieces)).astype(np.int64)

    @cached_property
    def tokens(self) -> pa.Array:
        """All tokens by id."""
        named = {**{i: t for t, i in self.vocabulary.items()}, **{i: t for t, i in self.added.items()}}
        return pa.array([named.get(i, "") for i in range(max(named) + 1)], pa.string())

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of ids that lie between ``bounds``: tokens with a space between them."""
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.tokens.take(pa.array(ids)))
        return pc.binary_join(lists, " ")


@lru_cache(1)
def _worker_tokenizer(path: str) -> BpeTokenizer:
    return BpeTokenizer(path)


@lru_cache(1)
def _worker_encoder(path: str) -> TextEncoder:
    """A Python worker keeps the pieces that it has encoded for its next tasks."""
    return TextEncoder(_worker_tokenizer(path).encode_pieces)


def pack_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Ids between ``bounds`` as binary values of little-endian unsigned 32-bit integers."""
    data = np.ascontiguousarray(ids, "<u4")
    offsets = pa.py_buffer(np.ascontiguousarray(bounds * 4, np.int64))
    packed = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)])
    return packed.cast(pa.binary())


def _by_slices(arrays: Iterator[pa.Array], make) -> Iterator[pa.Array]:
    for array in arrays:
        batch = pa.record_batch([array], ["text"])
        parts = [make(part.column("text")) for part in slices(iter([batch]))]
        yield pa.concat_arrays(parts) if parts else make(array)


def encode_text(text: Column | str, tokenizer: str) -> Column:
    """Token ids of whole texts, without special tokens around them, as packed 32-bit integers.

    ``tokenizer`` is the path of a vocabulary file that every executor can read. NULL and empty texts
    give an empty value. Special tokens that a text spells out count as such tokens.
    """

    @F.arrow_udf("binary")
    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _worker_encoder(tokenizer)
        yield from _by_slices(arrays, lambda texts: pack_ids(*encoder.encode(texts)))

    return encode(text)


def decode_ids(ids: Column | str, tokenizer: str) -> Column:
    """The text of packed token ids, special tokens included. NULL and empty values give an empty text."""

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _worker_tokenizer(tokenizer)

        def texts(packed: pa.Array) -> pa.Array:
            packed = pc.fill_null(packed.cast(pa.large_binary()), b"")
            offsets = np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1, packed.offset * 8)
            size = int(offsets[-1] - offsets[0])
            ids = np.frombuffer(packed.buffers()[2], "<u4", size // 4, int(offsets[0])) if size else np.zeros(0, "<u4")
            return model.decode(ids, (offsets - offsets[0]) // 4)

        yield from _by_slices(arrays, texts)

    return decode(ids)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` by ``ids``, its packed token ids, and ``n_tokens``, their number.

    Every row stays, repeated ones too; existing columns ``ids`` and ``n_tokens`` are replaced.
    """
    encoded = documents.withColumn("ids", encode_text("text", tokenizer)).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
