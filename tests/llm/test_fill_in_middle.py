"""Fill-in-middle texts against a plain version with a regular expression, and back."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm.fill_in_middle import cut_places, fill_in_middle, original_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return n, "plain", text, None, None
    low, high = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if draws[3] % 100 < 80:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def made_up_texts(count):
    rng = random.Random(7)
    pieces = ["a", "word", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c", "é", "漢字", " ", "\x85", "😀", "<P", "<", ">", "\x08", "\x0e", "!"]
    return ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(count)]


def test_cuts_equal_those_of_a_regular_expression():
    texts = [*made_up_texts(3000), "", None, " ", "x", "y " * 5000, None]
    draws = np.random.default_rng(1).integers(0, 2**32, len(texts))
    units, (places,) = cut_places(pa.array(["left out", *texts]).slice(1), draws)
    for text, draw, count, place in zip(texts, draws.tolist(), units.tolist(), places.tolist()):
        found = UNIT.findall(text or "")
        assert count == len(found)
        assert place == len("".join(found[: draw % (count + 1)]).encode())


def test_forms_and_round_trip(spark):
    texts = [*made_up_texts(400), "it has <P> in it", "a<S>b", "<M>", None, "", "long " * 30_000]
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, "no id here"), (5, texts[5]), (5, texts[5])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = fill_in_middle(df).withColumn("again", original_text("output", "form")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_units, r.form, r.output, r.prefix_chars, r.middle_chars) == rearranged(r.doc_id, r.text)
        assert r.again == (r.text or "")
    assert {r.form for r in found} == {"plain", "spm", "psm"}


def test_columns_of_the_same_names(spark, odd_documents):
    rows = odd_documents.withColumns({"cut": F.lit("mine"), "form": F.lit(1), "first": F.lit(2), "Units": F.lit(3)})
    found = fill_in_middle(rows)
    assert found.columns == [*rows.columns[:4], "cut", "form", "first", "Units", "n_units", "output", "prefix_chars", "middle_chars"]
    assert {(r.cut, r.first, r.Units) for r in found.collect()} == {("mine", 2, 3)}
    assert fill_in_middle(rows.limit(0)).count() == 0
