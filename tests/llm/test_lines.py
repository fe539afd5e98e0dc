"""Removal of repeated lines, exact and slightly changed."""

import random

import pyarrow as pa

from tillroll.llm import lines
from tillroll.llm.lines import drop_repeated_lines, edit_distance

FIRST = "The quick brown fox jumps over the lazy dog near the river"
LONG = " ".join(f"word{k}" for k in range(200))


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def test_edit_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(2000):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))
        assert edit_distance(a, b) == plain_distance(a, b)


def test_first_occurrence_stays(spark):
    rows = [
        (2, f"{FIRST}\nOwn line of the second document here", 0),
        (1, f"Own line of the first document here\n{FIRST}\nYes.\n{FIRST}", 0),
        (3, f"{FIRST.upper()}!", 0),
        (4, f"Yes.\n{LONG}\nYes.", 0),
        (5, f"Another line that nobody else has written\n{LONG.replace('word77 ', 'changed ')}", 0),
        (6, f"{FIRST}\nSome rather unusual words close this text", 0),
    ]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()}
    assert {k: r.text for k, r in found.items()} == {
        1: f"Own line of the first document here\n{FIRST}\nYes.",
        4: LONG,
        5: "Another line that nobody else has written",
        6: "Some rather unusual words close this text",
    }
    assert found[6].n_chars == len(found[6].text)


def test_lines_with_a_fifth_of_the_words_changed_are_found(spark):
    rng = random.Random(2)
    rows = []
    for k in range(300):
        first = [f"w{rng.randrange(100_000)}" for _ in range(5 + k % 96)]
        changed = first.copy()
        for place in sorted(rng.sample(range(len(first)), len(first) // 5), reverse=True):
            kind = rng.randrange(3) if len(first) > 9 else 0
            changed[place : place + (kind != 1)] = [f"x{rng.randrange(100_000)}"] * (kind != 2)
        similar = plain_distance(first, changed) <= 0.2 * max(len(first), len(changed)) + 1e-9
        rows += [(k, " ".join(first), False), (1000 + k, " ".join(changed), similar)]
    left = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, similar boolean"))
    assert sorted(r.doc_id for r in left.collect()) == [k for k, _, similar in sorted(rows) if not similar]


def test_chance_does_not_tie_unlike_long_lines_together():
    rng = random.Random(3)
    texts = [[f"w{int(rng.paretovariate(0.2))}" for _ in range(150)] for _ in range(1000)]
    texts += [[f"x{k}" if k % 5 == 2 else word for k, word in enumerate(text)] for text in texts[:20]]
    keys = list(range(len(texts)))
    documents = pa.record_batch({"doc_id": keys, "key": keys, "text": [" ".join(text) for text in texts]})
    hashed = pa.Table.from_batches(lines._line_hashes([documents]))
    met = hashed.append_column("unit", pa.array([0] * len(texts)))
    line = dict(zip(hashed["line"].to_pylist(), hashed["key"].to_pylist()))
    links = {frozenset((line[a], line[b])) for a, b in zip(*lines._close_marks(met).to_pydict().values())}
    assert links >= {frozenset((k, 1000 + k)) for k in range(20)}
    assert len(links) < 50


def test_copies_of_a_line_carry_its_runs_only_once():
    texts = [f"{FIRST}\n{FIRST}", f"{FIRST.upper()}!\nYes."] * 50
    keys = list(range(len(texts)))
    hashed = pa.Table.from_batches(lines._line_hashes([pa.record_batch({"doc_id": keys, "key": keys, "text": texts})]))
    assert hashed.num_rows == 200
    assert sorted(map(len, hashed["runs"].to_pylist()))[-2:] == [0, 10]


def test_changed_copies_of_a_common_line_go(spark):
    changed = FIRST.replace("brown", "red")
    rows = [(k, changed if k % 7 == 3 else FIRST) for k in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert [tuple(row) for row in drop_repeated_lines(frame).collect()] == [(0, FIRST)]


def test_short_lines_go_only_if_they_are_the_same(spark):
    rows = [(1, "Read more\n\n* * *\n---"), (2, "read more!\n\nRead less\n* * *\n\n***"), (3, "Read on\n---")]
    left = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == {1: rows[0][1], 2: "\nRead less\n\n***", 3: "Read on"}


def test_odd_rows(spark, odd_documents):
    result = drop_repeated_lines(odd_documents)
    assert result.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in result.collect()) == [0, 1, 4, 5, 6, 7, 8]
    assert drop_repeated_lines(odd_documents.limit(0)).count() == 0
