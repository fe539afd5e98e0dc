"""Fill-in-middle training texts: each document cut in three, its middle moved to the end.

Cuts fall between units: a word with the white space before it, or white space at the end of a text.
Unit ends are found on eight bytes at a time: a batch of UTF-8 text is viewed as 64-bit words, the bytes
that end a unit are marked by arithmetic on whole words, and the marks are counted per word. A cut after the
k-th unit then is a binary search for its word among the running counts, and the k-th mark within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.shared import unused_name
from tillroll.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_EACH = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_ONE = np.uint64(1)
_BYTE = np.uint64(8)


def _spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or one of U+0009 to U+000D.

    Each sum stays below 256 within its byte, so no byte disturbs the next.
    """
    low = words & ~_HIGH
    control = (low + _EACH * np.uint64(128 - 9)) & ~(low + _EACH * np.uint64(128 - 14))
    blank = ~((low ^ _EACH * np.uint64(32)) + _EACH * np.uint64(127))
    return (control | blank) & ~words & _HIGH


class UnitEnds:
    """The unit ends of texts that lie one after another in ``raw``; text k begins at ``bounds[k]``."""

    def __init__(self, raw: np.ndarray, bounds: np.ndarray) -> None:
        padded = np.zeros(len(raw) // 8 * 8 + 8, np.uint8)
        padded[: len(raw)] = raw
        spaces = _spaces(padded.view("<u8"))
        following = spaces >> _BYTE
        following[:-1] |= spaces[1:] << np.uint64(56)
        self._marks = ~spaces & following
        last = bounds[1:][np.diff(bounds) > 0] - 1
        np.bitwise_or.at(self._marks, last >> 3, np.uint64(128) << (last & 7).astype(np.uint64) * _BYTE)
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._marks), dtype=np.int64)])

    def count_before(self, places: np.ndarray) -> np.ndarray:
        """How many units end before each place."""
        inside = (_ONE << (places & 7).astype(np.uint64) * _BYTE) - _ONE
        return self._before[places >> 3] + np.bitwise_count(self._marks[places >> 3] & inside)

    def place_after(self, units: np.ndarray) -> np.ndarray:
        """The place behind the end of each unit, counted from 1 over all texts."""
        word = np.searchsorted(self._before, units) - 1
        marks, left = self._marks[word], units - self._before[word]
        for passed in range(1, 8):
            marks = np.where(left > passed, marks & (marks - _ONE), marks)
        lowest = marks & (~marks + _ONE)
        return 8 * word + (np.bitwise_count(lowest - _ONE) >> 3) + 1


def cut_places(texts: pa.Array, *draws: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many units each text has, and for each array of draws the byte where the drawn cut falls.

    A draw r cuts a text of n units after r % (n + 1) of them.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    size = int(bounds[-1] - bounds[0])
    raw = np.frombuffer(data, np.uint8, size, int(bounds[0])) if size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    ends = UnitEnds(raw, bounds)
    before = ends.count_before(bounds)
    units = np.diff(before)
    cuts = []
    for draw in draws:
        wanted = draw % (units + 1)
        place = np.zeros(len(units), np.int64)
        inner = np.flatnonzero(wanted)
        place[inner] = ends.place_after(before[inner] + wanted[inner]) - bounds[inner]
        cuts.append(place)
    return units, cuts


_CUT = T.StructType([T.StructField("units", T.LongType()), T.StructField("first", T.IntegerType()), T.StructField("second", T.IntegerType())])


@F.arrow_udf(_CUT)
def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for columns in batches:
        parts = []
        for part in slices(iter([pa.record_batch(list(columns), ["text", "a", "b"])])):
            units, (a, b) = cut_places(part.column("text"), part.column("a").to_numpy(), part.column("b").to_numpy())
            arrays = [pa.array(units), pa.array(np.minimum(a, b), pa.int32()), pa.array(np.maximum(a, b), pa.int32())]
            parts.append(pa.StructArray.from_arrays(arrays, ["units", "first", "second"]))
        empty = pa.array([], pa.struct([("units", pa.int64()), ("first", pa.int32()), ("second", pa.int32())]))
        yield pa.concat_arrays(parts) if parts else empty


def fill_in_middle(documents: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add the fill-in-middle form of each document's whole text.

    ``share`` percent of the documents are rearranged, and of those ``suffix_first`` percent begin with the suffix.
    ``doc_id`` and ``seed`` alone decide this and where the cuts fall. Added are ``n_units``, ``form`` (``plain``,
    ``psm`` for prefix, suffix, middle, or ``spm`` for suffix, prefix, middle), ``output``, and ``prefix_chars`` and
    ``middle_chars``, which are NULL for plain texts. They replace columns of these names; all other columns and
    all rows stay. A NULL text counts as empty. Empty texts and those that hold a marker themselves stay plain. Rows
    with equal ids and texts get equal results, and so do all rows without an id and of one text.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    cut = unused_name(documents, "cut")
    rows = documents.withColumn(cut, _cuts(text, draws[0], draws[1]))
    first, second = F.col(f"{cut}.first"), F.col(f"{cut}.second")
    raw = text.cast("binary")
    prefix, middle, suffix = (
        F.substring(raw, start, length).cast("string")
        for start, length in ((F.lit(1), first), (first + 1, second - first), (second + 1, F.octet_length(raw)))
    )
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (draws[2] % 100 >= share)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    added = {
        "n_units": F.col(f"{cut}.units"),
        "form": form,
        "output": F.when(form == "plain", text).when(form == "spm", spm).otherwise(psm),
        "prefix_chars": F.when(form != "plain", F.length(prefix)).cast("long"),
        "middle_chars": F.when(form != "plain", F.length(middle)).cast("long"),
    }
    return rows.withColumns(added).drop(cut)


def original_text(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    spm = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    psm = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    return F.when(form == "plain", output).when(form == "spm", spm).otherwise(psm)
