"""Words of whole batches of texts against a plain split of each text."""

import random
import unicodedata

import numpy as np
import pyarrow as pa

from tillroll.llm.words import word_hashes

ALPHABET = "ab zé9ß.,-’“ \u00a0\u0301中文。のไทย한국😀𠀀\n"
UNSPACED = "中文のไทย𠀀"


def plain_words(text: str) -> list[str]:
    words, word = [], ""
    for character in [*text.lower(), " "]:
        if character in UNSPACED:
            words += [word, character]
            word = ""
        elif unicodedata.category(character)[0] in "LMN":
            word += character
        else:
            words.append(word)
            word = ""
    return [w for w in words if w]


def test_words_of_mixed_scripts():
    rng = random.Random(5)
    texts = ["", None, "中", "中中", *("".join(rng.choices(ALPHABET, k=rng.randrange(40))) for _ in range(2000))]
    hashes, bounds = word_hashes(pa.array(texts))
    expected = [plain_words(text or "") for text in texts]
    assert np.diff(bounds).tolist() == [len(words) for words in expected]
    by_word = {}
    for word, value in zip((w for words in expected for w in words), hashes.tolist()):
        assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)
