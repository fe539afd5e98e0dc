"""Document fingerprints whose size follows the text, from which containment can be estimated.

Of all hashes of five-word shingles, those below a fixed fraction of the hash range are kept. The same
rule holds for every document, so sketches can be merged, and a short text can be found inside a long one.
A text without any hash below the limit keeps its smallest one as a stand-in, which tells texts apart but
says nothing about containment; such short texts are compared shingle by shingle. Everything is a built-in
column function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
FRACTION = 0.25
DIGITS = 12  # hexadecimal digits of a hash in a fingerprint
RANGES = 512  # ranges of the ordering column that are sorted apart


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """Ascending distinct shingle hashes below ``fraction`` of the range; if there are none, the smallest hash.

    Words are separated by white space and compared in lower case. A text of fewer than five words is
    one shingle; a text without words, and NULL, has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: _below(_shingle_hashes(w), fraction))[0]


def _shingle_hashes(words: Column) -> Column:
    def runs(hashes: Column) -> Column:  # positions behind the last word are NULL, which a hash passes over
        every = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, SHINGLE)]))
        return F.slice(every, F.lit(1), F.greatest(F.size(hashes) - SHINGLE + 1, F.lit(1)))

    shingles = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), runs)[0]
    return F.transform(shingles, lambda h: F.shiftrightunsigned(h, 64 - 4 * DIGITS))


def _below(hashes: Column, fraction: float) -> Column:
    limit = int(fraction * 16**DIGITS)

    def kept(parts: Column) -> Column:
        low = F.filter(parts, lambda h: h < limit)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(
            F.filter(F.array(F.array_min(parts)), lambda h: h.isNotNull())
        )

    return F.transform(F.array(hashes), kept)[0]


def merge(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of all shingles of two documents, from their sketches."""
    return _below(F.array_union(a, b), fraction)


def as_text(hashes: Column) -> Column:
    """A sketch as a string of fixed-width hexadecimal numbers."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), DIGITS, "0")), "")


def containment(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of the smaller document's shingles that the other has too: 0 to 1.

    Two documents without words are alike (1); one without words is in no other (0). NULL if a sketch holds
    only a stand-in, from which nothing can be told: see ``exact_containment``.
    """
    limit = int(fraction * 16**DIGITS)
    least = F.least(F.size(a), F.size(b))
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
        .when(least == 0, 0.0)
        .when((F.get(a, F.lit(0)) < limit) & (F.get(b, F.lit(0)) < limit), F.size(F.array_intersect(a, b)) / least)
        .cast("double")
    )


def exact_containment(a: Column, b: Column) -> Column:
    """The share that ``containment`` estimates, from all shingles of two texts."""
    return F.transform(F.array(F.struct(sketch(a, 1).alias("a"), sketch(b, 1).alias("b"))), lambda s: containment(s.a, s.b, 1))[0]


def with_next(df: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value in the row that follows by ``order``; the first follows the last.

    ``order`` should be unique; rows that tie follow each other in any order, and NULLs come first. Rows
    are sorted in ranges. The first row of each range is also sent to the range before it, as the end
    marker there, so no row is looked up in another range and no task sorts the table.
    """
    cuts = df.agg(F.percentile_approx(order, [k / RANGES for k in range(1, RANGES)], 10 * RANGES)).first()[0] or []
    cuts = sorted(set(cuts))
    bounds = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    key = F.coalesce(F.col(order), F.lit(-(2**63)))
    place = F.when(F.size(bounds) > 0, F.size(F.filter(bounds, lambda c: c <= key))).otherwise(0)
    ranged = df.withColumn("_range", place)
    firsts = sorted(tuple(r) for r in ranged.groupBy("_range").agg(F.min(key)).collect())  # RANGES rows at most
    if not firsts:
        return df.withColumns({f"next_{c}": F.col(c) for c in columns})
    markers = [(first, firsts[k - 1][0], k == 0) for k, (_, first) in enumerate(firsts)]
    marks = F.create_map(*[F.lit(x) for first, to, wraps in markers for x in (first, to * 2 + wraps)])
    here = F.struct(F.col("_range").alias("at"), F.lit(0).alias("marker"))
    there = F.struct(F.floor(marks[key] / 2).cast("int").alias("at"), (1 + marks[key] % 2).cast("int").alias("marker"))
    both = ranged.withColumn("_to", F.explode(F.when(marks[key].isNotNull(), F.array(here, there)).otherwise(F.array(here))))
    # A marker sorts behind its new range's own rows.
    window = Window.partitionBy("_to.at").orderBy("_to.marker", F.col(order).asc_nulls_first())
    following = {f"next_{c}": F.lead(c).over(window) for c in columns}
    return both.withColumns(following).where("_to.marker = 0").drop("_to", "_range")


def edited_text(text: Column, following: Column) -> Column:
    """The text with its last quarter replaced by as many first characters of the following text."""
    cut = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - cut), F.substring(following, F.lit(1), cut))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, with likeness to it and to the next.

    Needs ``doc_id`` and ``text``; other columns are ignored. NULL texts count as empty. Equal texts
    have equal fingerprints. An empty table gives an empty result.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("hashes", sketch(F.col("text"))), "doc_id", ["text", "hashes"])
    rows = rows.withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
    rows = rows.withColumn("edited_hashes", sketch(F.col("edited")))

    def likeness(text: str, hashes: str) -> Column:
        return F.coalesce(containment(F.col("hashes"), F.col(hashes)), exact_containment(F.col("text"), F.col(text)))

    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"),
        as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness("edited", "edited_hashes").alias("near_edited"),
        likeness("next_text", "next_hashes").alias("near_next"),
    )
