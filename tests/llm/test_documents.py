"""Page texts, shards, fingerprints and the whole pipeline."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import html_text
from tillroll.llm.fingerprints import exact_containment, fingerprint_documents, merge, sketch
from tillroll.llm.sharding import communication_matrix, shuffle_into_shards

# A page made up for the test.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>Caf&eacute; &amp; more</h1>
<p>First   paragraph with <b>bold</b> text,\n long enough to count.</p><p>Second paragraph, also with enough words.</p></article>
<div id="comments"><p>Reader says hello to everybody here.</p></div><footer>Imprint</footer><script>x("<p>no</p>")</script></body></html>"""


def test_article_without_what_surrounds_it(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav>x</nav>"), (1, PAGE)], "page_id long, html string")
    found = [(r.page_id, r.text, r.n_chars) for r in html_text.extract_main_text(pages).collect()]
    text = "Café & more\nFirst paragraph with bold text, long enough to count.\nSecond paragraph, also with enough words."
    assert sorted(found) == sorted([(1, text, len(text)), (2, "", 0), (3, "", 0), (4, "", 0), (1, text, len(text))])


def test_parts_of_an_article_that_look_like_something_else(spark):
    # Pages made up for the test.
    said = [f"Sentence number {k} of the article says enough to be taken for running text." for k in range(12)]
    block = "".join(f"<p>{s}</p>" for s in said[:10])
    menu = "<div><ul>" + "".join(f'<li><a href="/{k}">Page {k}</a></li>' for k in range(20)) + "</ul></div>"
    closing = "".join(f"<p>{s}</p>" for s in said[10:])
    apart = f"<body>{menu}<div><div>{block}</div><div>{closing}</div></div>{menu}</body>"
    assert html_text.main_text(apart) == "\n".join(said)
    links = '<ul><li><a href="/a">First source</a></li><li><a href="/b">Second source</a></li></ul>'
    listed = f"<body>{menu}<article>{block}{links}{closing}</article></body>"
    assert html_text.main_text(listed) == "\n".join([*said[:10], "First source", "Second source", *said[10:]])
    named = f'<article>{block}<p class="notice-period">Three months.</p><p class="social-history">It changed.</p><div class="cookie-notice">Cookies!</div></article>'
    assert html_text.main_text(named) == "\n".join([*said[:10], "Three months.", "It changed."])


def test_shards_are_even_and_without_gaps(spark, odd_documents):
    rows = shuffle_into_shards(odd_documents.drop("text"), 4).collect()
    by_shard = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(4)}
    assert sorted(map(len, by_shard.values())) == [2, 2, 3, 3]
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert shuffle_into_shards(odd_documents.limit(0), 4).count() == 0


def test_every_row_may_reach_every_place(spark):
    matrix = communication_matrix([500, 300, 201], 3, seed=1)
    assert [sum(line) for line in matrix] == [500, 300, 201]
    assert [sum(column) for column in zip(*matrix)] == [334, 334, 333]
    first = [r.shard for r in shuffle_into_shards(spark.range(3000), 3).where("id < 300").collect()]
    assert all(60 < first.count(k) < 140 for k in range(3))


def test_fingerprints_of_edited_texts(spark, odd_documents):
    rows = {r.doc_id: r for r in fingerprint_documents(odd_documents.where("doc_id in (1, 2, 4, 5, 8)")).collect()}
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    order = [1, 2, 4, 5, 8]
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, cut = texts[doc_id], len(texts[doc_id]) // 4
        edited = text[: len(text) - cut] + texts[following][:cut]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id].n_chars == len(text) and 0 <= rows[doc_id].near_edited <= 1
    assert rows[1].near_next > 0.9 and rows[5].near_next == 0 and rows[8].near_edited > 0.6
    assert rows[4].fingerprint == rows[5].fingerprint
    assert fingerprint_documents(odd_documents).count() == 10
    assert fingerprint_documents(odd_documents.limit(0)).count() == 0


def test_excerpts_lie_in_the_long_text(spark):
    words = [f"w{k}" for k in range(2000)]
    rows = []
    for k in range(0, 1900, 10):  # each excerpt stands before the long text
        rows += [(k, " ".join(words[k : k + 9])), (k + 1, " ".join(words))]
    found = fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id % 10 = 0")
    assert {r.near_next for r in found.collect()} == {1.0}


def test_likeness_and_merged_sketches_against_sets_of_shingles(spark):
    def runs(text):
        words = text.lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.choice([0, 1, 4, 5, 7, 12, 400]))) for _ in range(60)]
    pairs = spark.createDataFrame([(x, y) for x in texts for y in texts[:20]], "a string, b string")
    a, b = F.col("a"), F.col("b")
    merged, every = merge(sketch(a), sketch(b)), F.array_sort(F.array_union(sketch(a, 1), sketch(b, 1)))
    rows = pairs.select("a", "b", exact_containment(a, b).alias("share"), merged.alias("merged"), every.alias("every"))
    for r in rows.collect():
        first, second = runs(r.a), runs(r.b)
        least = min(len(first), len(second))
        assert r.share == pytest.approx(len(first & second) / least if least else float(first == second))
        assert r.merged == ([h for h in r.every if h < 16**12 // 4] or r.every[:1])


@pytest.mark.parametrize("stage", range(4))
def test_stages_keep_the_columns_and_accept_odd_rows(spark, data_root, odd_documents, stage):
    import corpus_pipeline

    docs = odd_documents.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    folder = os.path.join(data_root, "sf0.001")
    result = corpus_pipeline.STAGES[stage][1](spark, docs, folder)
    assert result.columns == docs.columns and result.count() <= 10


@pytest.mark.parametrize("stage", range(4))
def test_stages_leave_columns_with_names_of_their_own_work_alone(spark, data_root, odd_documents, stage):
    import corpus_pipeline

    names = ["_key", "_gone", "_text_key", "_nth", "_score", "_found", "key", "line", "position", "component", "node"]
    docs = odd_documents.select("doc_id", "text", *[F.concat_ws("-", F.lit(n), "doc_id").alias(n) for n in names])
    result = corpus_pipeline.STAGES[stage][1](spark, docs, os.path.join(data_root, "sf0.001"))
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r[n] == "-".join([n, *([] if r.doc_id is None else [str(r.doc_id)])]) for r in rows for n in names)


def test_pipeline_leaves_no_copies_and_no_leaks(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    result = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens"]
    assert 0.6 * documents.count() < result.count() < documents.count()
    assert result.groupBy("ids").count().where("count > 1").count() == 0
