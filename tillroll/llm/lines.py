"""Removing lines that repeat within and across documents, slightly changed ones too.

Lines are compared by their words in lower case, so case, punctuation and spacing don't matter. Where at
most a fifth of the words is changed, some three words in a row are not. Lines meet if they share one of
their twelve smallest hashes of such runs: up to 14 words these are all runs, and in longer lines, where many
runs survive, a pair is hardly ever missed. Pairs that meet are sifted by bit patterns that few changed words
can't alter much: which words occur an odd number of times and, in long lines, a SimHash of the word pairs.
What is left is verified by edit similarity over words, and of each connected group the first occurrence stays.
Lines of fewer than five words only count as repeated if all their words are the same, and lines without any
word if all their characters are. Blank lines are layout and stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.groups import connected_components, in_blocks, map_groups, spread_from
from tillroll.llm.shared import unused_name, written
from tillroll.llm.words import mix, shingles, slices, table_word_hashes, word_hashes

MIN_WORDS = 5  # a shorter line says too little to tell a changed copy from a coincidence
SIMILARITY = 0.8
RUNS = 12  # runs of three words by which a line meets others
LONG = 80  # words from which a line has a SimHash; shorter ones are told apart by their odd words
# A fifth of the words changed flips 29.5 % of the SimHash bits on average, and unlike lines differ in 40 to 50 %.
# With few bits, chance alone would tie most long lines of a language into one group.
FLIPPED = 0.295
ODD = [f"odd_{k}" for k in range(4)]
HASHES = [f"simhash_{k}" for k in range(4)]
MARKS = [*ODD, *HASHES]
BUCKET_ROWS = 50_000  # larger groups are compared in blocks
_ONE = np.uint64(1)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()  # one a byte


def simhash(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """For each run of word hashes between ``bounds`` (none empty), each bit's majority among its word pairs.

    Frequent words alone would make most long lines of a language alike. A row has ``size`` times 64 bits.
    """
    counts = np.diff(bounds)
    following = np.append(words[1:], _ONE)
    following[bounds[1:] - 1] = _ONE
    pairs = mix(words + following * np.uint64(0x9E3779B97F4A7C15))
    # The votes of eight bits are counted in the bytes of one number, so at most 255 pairs at a time.
    parts = -(-counts // 255)
    first = np.cumsum(parts) - parts
    starts = np.repeat(bounds[:-1], parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    result = np.zeros((len(counts), 8 * size), np.uint8)
    for k in range(size):
        each = (mix(pairs + np.uint64(k)) if k else pairs).view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            votes = np.add.reduceat(_BITS[each[:, byte]], starts).view(np.uint8).reshape(-1, 8)
            votes = np.add.reduceat(votes, first, axis=0, dtype=np.int64)
            result[:, 8 * k + byte] = np.packbits(2 * votes > counts[:, None], axis=1, bitorder="little")[:, 0]
    return result.view(np.uint64)


def odd_words(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """``size`` times 64 bits for each run of word hashes: every word flips one, so a replaced word changes two at most."""
    counts = np.diff(bounds)
    result = np.zeros((len(counts), size), np.uint64)
    places = np.repeat(np.arange(len(counts)), counts), ((words >> np.uint64(6)) % np.uint64(size)).astype(np.intp)
    np.bitwise_xor.at(result, places, _ONE << (words & np.uint64(63)))
    return result


def _smallest(runs: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # One number holds a run's line and first bits, as many as there is room for, so one quick sort does.
    bits = np.uint64(int(owner.max(initial=0)).bit_length())
    order = np.argsort(owner.astype(np.uint64) << (np.uint64(64) - bits) | runs >> bits if bits else runs)
    runs, owner = runs[order], owner[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))[: len(runs)]
    runs, owner = runs[new], owner[new]
    kept = np.arange(len(runs)) - np.searchsorted(owner, owner) < RUNS
    return runs[kept], owner[kept]


def smallest_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The RUNS smallest hashes of three words in a row of each line, and where each line's hashes begin."""
    runs, starts = shingles(words, bounds, 3)
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    five = np.flatnonzero(np.diff(bounds) == 5)  # with the middle word replaced, only the pairs around it are left
    around = np.zeros(len(five), np.uint64)
    for place in (0, 1, 3, 4):
        around = mix(around * np.uint64(31) + words[bounds[five] + place])
    # Of many runs only the small ones are sorted, unless a line repeats itself so much that too few are left.
    many = sizes > 4 * RUNS
    limits = np.where(many, 2.0**63 * np.minimum(8 * RUNS / np.maximum(sizes, 1), 1), 0).astype(np.uint64)
    small = ~many[owner] | (runs < limits[owner])
    found, lines = _smallest(np.concatenate([runs[small], around]), np.concatenate([owner[small], five]))
    lacking = many & (np.bincount(lines, minlength=len(sizes)) < RUNS)
    if lacking.any():
        again, kept = lacking[owner], ~lacking[lines]
        more = _smallest(runs[again], owner[again])
        found, lines = np.concatenate([found[kept], more[0]]), np.concatenate([lines[kept], more[1]])
        order = np.argsort(lines, kind="stable")
        found, lines = found[order], lines[order]
    return found, np.searchsorted(lines, np.arange(len(bounds)))


def numbered_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of three words, where a run that a line repeats has another hash each time."""
    runs, starts = shingles(words, bounds, 3)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    runs = runs[np.lexsort((runs, owner))]
    place = np.arange(len(runs))
    new = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))[: len(runs)]
    return mix(runs + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)), starts


def _hashes_of_long(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    counts = np.diff(bounds)
    long = counts >= LONG
    result = np.zeros((len(counts), size), np.uint64)
    if long.any():
        result[long] = simhash(words[np.repeat(long, counts)], np.concatenate([[0], np.cumsum(counts[long])]), size)
    return result


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        lines = pc.split_pattern(pc.fill_null(part.column("text").cast(pa.large_string()), ""), "\n")
        per_text = pc.list_value_length(lines).to_numpy()
        texts = lines.flatten()
        words, bounds = word_hashes(texts)
        counts = np.diff(bounds)
        line = np.zeros(len(counts), np.uint64)
        worded, bare = np.flatnonzero(counts), np.flatnonzero(counts == 0)
        if len(worded):
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(bounds[:-1], counts).astype(np.uint64)
            line[worded] = mix(np.add.reduceat(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), bounds[worded]))
        signs = pc.utf8_trim_whitespace(texts.take(pa.array(bare))).to_numpy(zero_copy_only=False)
        bare, signs = bare[signs != ""], signs[signs != ""]
        line[bare] = pd.util.hash_array(signs.astype(object), categorize=False)
        kept = np.sort(np.concatenate([worded, bare]))
        if not len(kept):
            continue
        owner = np.repeat(np.arange(len(per_text)), per_text)
        position = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        marks, sizes, runs = np.zeros((len(MARKS), len(counts)), np.uint64), np.zeros(len(counts), np.int64), []
        new = np.zeros(len(counts), bool)  # a repeated line needs its marks and runs only once
        new[worded[np.unique(line[worded], return_index=True)[1]]] = True
        long = new & (counts >= MIN_WORDS)
        if long.any():
            words, bounds = words[np.repeat(long, counts)], np.concatenate([[0], np.cumsum(counts[long])])
            marks[:, long] = np.hstack([odd_words(words, bounds, len(ODD)), _hashes_of_long(words, bounds, len(HASHES))]).T
            runs, starts = smallest_runs(words, bounds)
            sizes[long] = np.diff(starts)
        starts = np.concatenate([[0], np.cumsum(sizes[kept])])
        columns = [
            part.column("doc_id").take(pa.array(owner[kept])),
            part.column("key").take(pa.array(owner[kept])),
            pa.array(position[kept], pa.int32()),
            pa.array(line[kept].view(np.int64)),
            pa.array(counts[kept], pa.int32()),
            *[pa.array(mark[kept].view(np.int64)) for mark in marks],
            pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.asarray(runs, np.uint64).view(np.int64))),
        ]
        yield pa.record_batch(columns, ["doc_id", "key", "position", "line", "words", *MARKS, "runs"])


def most_edits(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
    """How many words may differ between similar lines of ``a`` and ``b`` words."""
    return np.floor((1 - SIMILARITY) * np.maximum(a, b) + 1e-9)


def _flipped(marks: np.ndarray, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(marks[a] ^ marks[b]) @ np.ones(marks.shape[1], np.int16)


def _like(hashes: np.ndarray, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
    """Whether so few SimHash bits differ as in similar lines, with four standard deviations to spare."""
    bits = 64 * hashes.shape[1]
    return _flipped(hashes, a, b) <= FLIPPED * bits + 4 * (FLIPPED * (1 - FLIPPED) * bits) ** 0.5


def _close_marks(table: pa.Table) -> pa.Table | None:
    units, lines = table.column("unit").to_numpy(), table.column("line").to_numpy()
    counts = table.column("words").to_numpy()
    odd, hashes = (np.stack([table.column(mark).to_numpy().view(np.uint64) for mark in marks], 1) for marks in (ODD, HASHES))

    def close(a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        edits = most_edits(counts[a], counts[b])
        near = abs(counts[a] - counts[b]) <= edits
        left = np.flatnonzero(near)  # only these are worth a look at the next marks
        one = a if np.ndim(a) == 0 else a[left]
        near[left] = _flipped(odd, one, b[left]) <= 2 * edits[left]
        left = np.flatnonzero(near & (np.minimum(counts[a], counts[b]) >= LONG))
        if len(left):
            near[left] = _like(hashes, a if np.ndim(a) == 0 else a[left], b[left])
        return near

    starts = np.flatnonzero(np.diff(units, prepend=units[0] - 1))
    sizes = np.diff(starts, append=len(units))
    found = []

    def add(a: np.ndarray, b: np.ndarray) -> None:
        found.append((lines[a], lines[b]))

    for size in np.unique(sizes[(sizes > 1) & (sizes <= 8)]):
        low, high = np.triu_indices(size, 1)
        begins = starts[sizes == size][:, None]
        a, b = (begins + low).ravel(), (begins + high).ravel()
        near = close(a, b)
        add(a[near], b[near])
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        roots = spread_from(lambda row, others, start=start: close(start + row, start + others), size)
        joined = np.flatnonzero(roots != np.arange(size))
        add(start + joined, start + roots[joined])
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (lines[:0], lines[:0])
    return pa.table({"a": a, "b": b}) if len(a) else None


def edit_distance(a: list, b: list) -> int:
    """Insertions, deletions and replacements that turn one sequence into the other.

    All cells of a column of the distance table are bits of two integers: where the value rises and where
    it falls from one row to the next.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict = {}
    for k, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << k
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    rises, falls, distance = every, 0, len(a)
    for item in b:
        match = places.get(item, 0)
        level = (((match & rises) + rises) ^ rises) | match | falls
        up, down = falls | (every & ~(level | rises)), rises & level
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 | 1, down << 1
        rises, falls = (down | ~((match | falls) | up)) & every, up & (match | falls) & every
    return distance


def _verified(table: pa.Table) -> pa.Table | None:
    units, lines = table.column("unit").to_numpy(), table.column("line").to_numpy()
    words, bounds = table_word_hashes(table)
    counts = np.diff(bounds)
    odd = odd_words(words, bounds, 16)  # more than in the marks: room for longer lines
    hashes = _hashes_of_long(words, bounds, len(HASHES))
    runs, run_bounds = numbered_runs(words, bounds)
    starts = np.flatnonzero(np.diff(units, prepend=units[0] - 1))
    found = []
    for start, end in zip(starts, [*starts[1:], len(units)]):
        rows = start + np.unique(lines[start:end], return_index=True)[1]
        own_counts, own_odd, own_hashes = counts[rows], odd[rows], hashes[rows]

        def text(row: int, rows=rows) -> list[int]:
            """A line's words, only now as Python numbers, which take five times the room."""
            return words[bounds[rows[row]] : bounds[rows[row] + 1]].tolist()

        def runs_of(row: int, rows=rows) -> list[int]:
            return runs[run_bounds[rows[row]] : run_bounds[rows[row] + 1]].tolist()

        def similar(
            row: int, others: np.ndarray, text=text, runs_of=runs_of, counts=own_counts, odd=own_odd, hashes=own_hashes
        ) -> np.ndarray:
            edits = most_edits(counts[row], counts[others])
            result = abs(counts[others] - counts[row]) <= edits
            if counts[row] >= LONG:
                result[result] = (counts[others[result]] < LONG) | _like(hashes, row, others[result])
            result[result] = _flipped(odd, row, others[result]) <= 2 * edits[result]
            left = np.flatnonzero(result).tolist()
            if left:
                own, own_runs = text(row), set(runs_of(row))
            for k in left:
                # An edit breaks three runs of three words at most, which is quicker to count than the edits.
                broken = len(own_runs.difference(runs_of(others[k])))
                result[k] = broken <= 3 * edits[k] and edit_distance(own, text(others[k])) <= edits[k]
            return result

        roots = spread_from(similar, len(rows))
        joined = np.flatnonzero(roots != np.arange(len(rows)))
        found.append((lines[rows[joined]], lines[rows[roots[joined]]]))
    a, b = (np.concatenate(x) for x in zip(*found))
    return pa.table({"a": a, "b": b}) if len(a) else None


def _document_key() -> Column:
    return F.xxhash64("doc_id", F.md5(F.coalesce("text", F.lit(""))))


def _similar_lines(places: DataFrame, rows: DataFrame) -> DataFrame:
    """``line`` and ``component`` for lines that belong to a group of different lines."""
    marked = places.where(F.size("runs") > 0)
    bucket = Window.partitionBy("bucket")
    met = marked.select("line", F.explode("runs").alias("bucket"))
    # A line has one row for each batch that holds it, so most rows that are alone go first, which is quick.
    met = met.withColumn("rows", F.count("*").over(bucket)).where("rows > 1").select("bucket", "line").distinct()
    # Copies share most of their runs, so many buckets hold the same lines; one of these is enough.
    met = met.select("line", F.count("*").over(bucket).alias("size"), F.bit_xor(F.xxhash64("line")).over(bucket).alias("lines"))
    met = met.where("size > 1").repartition("line").distinct()
    met = met.join(marked.select("line", "words", *MARKS).repartition("line").dropDuplicates(["line"]), "line")
    met = in_blocks(met, "lines", F.col("size"), "line", BUCKET_ROWS).select("unit", "line", "words", *MARKS)
    groups = connected_components(map_groups(met, "unit", _close_marks, "a long, b long"))

    members = groups.union(groups.select("component", "component").distinct())
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    members = members.join(sizes, "component").withColumnRenamed("node", "line")
    # Each line's text comes from one of the documents that hold it.
    members = places.select("line", "key", "position").join(members, "line").groupBy("line", "component", "size")
    members = members.agg(F.min(F.struct("key", "position")).alias("at")).select("line", "component", "size", "at.*")
    wanted = members.groupBy("key").agg(F.collect_list(F.struct("position", "line", "component", "size")).alias("wanted"))
    texts = rows.join(wanted, "key").select(F.split("text", "\n").alias("texts"), F.explode("wanted").alias("at"))
    texts = texts.select("at.line", "at.component", "at.size", F.get("texts", F.col("at.position")).alias("text"))
    texts = in_blocks(texts, "component", F.col("size"), "line", BUCKET_ROWS).select("unit", "line", "text")
    return connected_components(map_groups(texts, "unit", _verified, "a long, b long")).withColumnRenamed("node", "line")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Where lines stand that an earlier one repeats: ``key`` (of the document), ``doc_id`` and ``position`` from 0.

    Of each connected group, the occurrence in the document with the smallest ``doc_id``, and there the
    first one, is no repetition; documents without an id come last. Blank lines
    never are. Equal rows count as one document, and all keep the same lines.
    """
    rows = documents.select(F.col("doc_id").cast("long"), _document_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    marks = "".join(f", {mark} long" for mark in MARKS)
    schema = f"doc_id long, key long, position int, line long, words int{marks}, runs array<long>"
    places = written(rows.mapInArrow(_line_hashes, schema), "places")
    similar = _similar_lines(places, rows)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "position")
    each = places.groupBy("line").agg(F.min(order).alias("first"), F.min(order).eqNullSafe(F.max(order)).alias("once"))
    each = written(each.join(similar, "line", "left").withColumn("component", F.coalesce("component", "line")), "firsts")
    least = each.groupBy("component").agg(F.min("first").alias("kept"), F.count("*").alias("lines"))
    again = each.join(least, "component").where("lines > 1 or not once").select("line", "kept")
    at = F.struct("key", "position")
    return places.join(again, "line").where(at != F.struct("kept.key", "kept.position")).select("key", "doc_id", "position")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without the lines that ``repeated_lines`` finds; a document of which nothing is left goes.

    All other lines stay as they are, in order, and so do other columns, but for ``n_chars``, which follows
    the text if it is there. NULL and empty texts stay.
    """
    key, gone = unused_name(documents, "_key"), unused_name(documents, "_gone")
    found = repeated_lines(documents).groupBy(F.col("key").alias(key)).agg(F.collect_set("position").alias(gone))
    rows = documents.withColumn(key, _document_key()).join(found, key, "left")

    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
        return F.array_join(F.transform(left, lambda k: F.get(lines, k)), "\n")

    text = F.transform(F.array(F.split("text", "\n")), kept)[0]
    rows = rows.withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(text))
    rows = rows.where(F.col(gone).isNull() | (F.trim("text") != ""))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col(gone).isNull(), F.col("n_chars")).otherwise(length))
    return rows.select(*documents.columns)
