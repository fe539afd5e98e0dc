import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    """The word tokenizer's file in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: NULLs, empty and repeated texts and rows, and extra columns."""
    prose = " ".join(f"word{k % 37} other{k % 11}" for k in range(120))
    rows = [
        (1, prose, "x", 5),
        (2, prose + " and an ending of its own", "x", 5),
        (3, prose, None, None),
        (3, prose, None, None),
        (4, "", "x", 0),
        (5, None, "x", 0),
        (None, "a text without any id, but with Ünicode ß and\ttabs", "x", 1),
        (6, "...!!!", None, 6),
        (7, "short", "y", 5),
        (8, " ".join(f"w{k}" for k in range(30_000)), "long", 1),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, size int")
