"""Web archives and their capture index."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm import archives

# Pages made up for the test.
PAGES = [
    (1, "https://www.example.org/a?b=1#top", "<p>same ü</p>"),
    (2, "http://WWW.example.org:80/a?b=1", "<p>same ü</p>"),
    (3, "https://example.org", "<p>own</p>\r\n\r\nrest"),
    (4, None, None),
    (5, "http://[broken", ""),
    (None, "https://example.org/\nx", "<p>same ü</p>"),
    (3, "https://example.org", "<p>own</p>\r\n\r\nrest"),
]


@pytest.fixture()
def captures(spark):
    return archives.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"))


def test_keys_put_pages_of_a_domain_together():
    assert archives.capture_key("https://user@Www.Example.org:8080/a?b=1#c") == "org,example,www:8080)/a?b=1"
    assert archives.capture_key("http://example.org:80") == "org,example)/"
    assert archives.capture_key(None) == "" and archives.capture_key("no address") == "no address"


def test_equal_pages_are_stored_once(captures):
    rows = archives.read_captures(captures).collect()
    key = lambda x: tuple((v is not None, v) for v in x)
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.html) for r in rows), key=key) == sorted(
        [
            (None, "revisit", 2, 14, None),
            (1, "revisit", 2, 14, None),
            (2, "response", None, 14, "<p>same ü</p>"),
            (3, "response", None, 18, "<p>own</p>\r\n\r\nrest"),
            (3, "response", None, 18, "<p>own</p>\r\n\r\nrest"),
            (4, "revisit", 5, 0, None),
            (5, "response", None, 0, ""),
        ],
        key=key,
    )


def test_lookup_finds_all_captures_of_a_key(spark, captures, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_CAPTURES", 2)
    many = spark.range(40).select(F.concat(F.lit("k"), F.floor(F.col("id") / 5)).alias("key"), F.lit("f").alias("file"), F.col("id").alias("position"), F.lit(1).cast("long").alias("length"))
    index = archives.write_index(many)
    keys = spark.createDataFrame([("k3",), ("k3",), ("k7",), ("a",), ("z",), (None,)], "key string")
    assert sorted(r.position for r in archives.look_up(index, keys).collect()) == [*range(15, 20), *range(35, 40)]
    index = archives.write_index(captures)
    keys = spark.createDataFrame([("https://www.example.org/a?b=1",)], "url string").select(archives.url_key().alias("key"))
    assert sorted(r.page_id for r in archives.read_captures(archives.look_up(index, keys)).collect()) == [1, 2]


def test_empty_table(spark):
    captures = archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert archives.read_captures(archives.look_up(archives.write_index(captures), captures)).count() == 0


def test_damage_is_noticed():
    record = archives.gzip.decompress(archives.format_record(1, "u", "<p>text</p>", "2024-01-01T00:00:00Z"))
    with pytest.raises(ValueError, match="damaged"):
        archives.parse_record(archives.gzip.compress(record.replace(b"text", b"tent")))
