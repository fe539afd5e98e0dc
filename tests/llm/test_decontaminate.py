"""Benchmark passages in documents, with single words replaced."""

import itertools
import random

from tillroll.llm.decontaminate import SEEDS, drop_leaks, find_leaks


def test_some_seed_avoids_any_two_replaced_words():
    for replaced in itertools.combinations(range(13), 2):
        assert any(not {start + k for k in seed} & set(replaced) for seed in SEEDS for start in range(13 - seed[-1]))


def test_passages_are_found_whichever_two_words_differ(spark):
    rng = random.Random(3)
    item = [f"item{k}" for k in range(13)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (None, ""), (3, "too short")], "item_id long, text string")
    filler = lambda n: [f"w{rng.randrange(1000)}" for _ in range(n)]
    rows = []
    for k, replaced in enumerate(itertools.combinations(range(13), 2)):
        passage = ["other" if i in replaced else w.upper() + "," for i, w in enumerate(item)]
        rows.append((k, " ".join(filler(20) + passage + filler(5))))
    clean = [(1000, " ".join(filler(500))), (1001, " ".join(item[:10] + filler(3))), (1002, "too short")]
    documents = spark.createDataFrame(rows + clean, "doc_id long, text string")
    found = [(k, 1, 11, 20) for k in range(len(rows))]
    assert sorted(tuple(r) for r in find_leaks(documents, benchmark).collect()) == [*found, (1002, 3, 2, 0)]
    assert sorted(r.doc_id for r in drop_leaks(documents, benchmark).collect()) == [1000, 1001, 1002]


def test_short_items_are_found_with_words_replaced_in_proportion(spark):
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in range(1, 13)}
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    rows, found, stay = [], [], []
    for n, words in items.items():
        for replaced in [(), *itertools.combinations(range(n), 1), *itertools.combinations(range(n), 2)]:
            own = ["other" if k in replaced else word for k, word in enumerate(words)]
            rows.append((len(rows), " ".join(["before", "it", *own, "behind", "it"])))
            if len(replaced) <= (n >= 7):
                found.append((rows[-1][0], n, n - len(replaced), 2))
            if len(replaced) > (n >= 7) or n < 5:
                stay.append(rows[-1][0])
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in find_leaks(documents, benchmark).collect()) == found
    assert sorted(r.doc_id for r in drop_leaks(documents, benchmark).collect()) == stay


def test_items_in_a_script_without_spaces(spark):
    # Text made up for the test: rows of Han characters without meaning.
    item = "".join(chr(0x4E00 + 7 * k) for k in range(30))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    inside = "".join(chr(0x6E00 + 3 * k) for k in range(50))
    documents = spark.createDataFrame([(1, inside + item[:20] + "。" + item[21:] + inside), (2, inside)], "doc_id long, text string")
    assert [tuple(r) for r in find_leaks(documents, benchmark).collect()] == [(1, 1, 20, 50)]


def test_odd_rows(spark, odd_documents):
    benchmark = spark.createDataFrame([(9, " ".join(f"w{k}" for k in range(29_000, 29_020)))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(odd_documents, benchmark).collect()] == [(8, 9)]
    assert drop_leaks(odd_documents, benchmark).count() == 9
    assert drop_leaks(odd_documents, benchmark.limit(0)).count() == 10
    assert find_leaks(odd_documents.limit(0), benchmark).count() == 0
