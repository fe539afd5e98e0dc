"""Token files and tokenizers: exact round trips, and equality with the tokenizers library."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm import pieces, token_files
from tillroll.llm.bpe import decode_ids, encode_documents
from tillroll.llm.range_coder import compress, decompress
from tillroll.llm.token_files import read_token_files, write_token_files

ODD_TEXTS = ["", None, "Hello  world\n\nÀÉß ΣΑΣ", "a<|endoftext|>b 12345 don't", " x\ty\r\n🙂 é", "aaaaaaaaaaaa", "x" * 5000]


@pytest.mark.parametrize(
    "ids",
    [[5], [0], list(range(10)), [3] * 3000, np.random.default_rng(1).integers(0, 50_000, 5001), np.random.default_rng(2).zipf(1.3, 70_000) % 900],
)
def test_coded_blocks_decode_to_the_same_ids(ids):
    assert decompress(compress(np.array(ids))).tolist() == list(ids)


def test_damage_is_noticed():
    block = bytearray(compress(np.arange(1000)))
    block[-10] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decompress(bytes(block))


def test_files_hold_all_documents_in_order(spark, odd_documents, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rows = sorted(read_token_files(write_token_files(odd_documents, vocabulary, 2)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    start = 0
    for row in rows:
        expected = np.array(library.encode(texts[row.doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert row.start == start and zlib.crc32(row.ids) == zlib.crc32(expected.tobytes())
        start += len(expected)
    assert read_token_files(write_token_files(odd_documents.limit(0), vocabulary, 2)).count() == 0


def test_own_encoder_equals_the_library(spark, odd_documents, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    texts = ODD_TEXTS + [r.text for r in odd_documents.collect()]
    df = spark.createDataFrame([(k, t, "other") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_documents(df, vocabulary)
    for row in encoded.select("doc_id", "ids", "n_tokens", decode_ids("ids", vocabulary).alias("back")).collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids or b"", "<u4").tolist() == expected and row.n_tokens == len(expected)
        assert row.back == library.decode(expected, skip_special_tokens=False)


def test_remembered_pieces_give_the_ids_of_whole_texts(vocabulary, monkeypatch):
    """Made-up texts, some with the character that parts joined pieces, and a memory that fills up again and again."""
    monkeypatch.setattr(pieces, "MOST_PIECES", 300)
    model = Tokenizer.from_file(vocabulary)
    rng = random.Random(4)
    words = ["it's", "ΟΔΟΣ", "é", "12", "a\x01b", "\x01", "<|endoftext|>", "x" * 70, "İz", "ﬁ", "ǅ", "가나", "x" * 71, "", "...", "́a", "\t", *(f"w{k}" for k in range(900))]
    encoder = token_files.library_encoder(vocabulary)
    for _ in range(20):
        texts = [rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.randrange(40))) for _ in range(30)] + [None]
        ids, bounds = encoder.encode(pa.array(texts))
        for k, text in enumerate(texts):
            assert ids[bounds[k] : bounds[k + 1]].tolist() == model.encode(text or "", add_special_tokens=False).ids
