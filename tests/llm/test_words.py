import re

import numpy as np
import pyarrow as pa

from wordloom.llm import words as W


def texts():
    long_word = "x" * 300
    return ["The cat\tsat", None, "", " the  CAT\n", "straße déjà-vu 9to5", long_word, "a b c " * 50, "b", "a"]


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    column = pa.array(texts())
    expected = np.concatenate([w.hashes for w in W.hashed_words(column)])
    monkeypatch.setattr(W, "SLICE_BYTES", 16)
    got = list(W.hashed_words(column))
    assert len(got) > 3
    assert (np.concatenate([w.hashes for w in got]) == expected).all()


def test_equal_words_and_only_they_have_equal_hashes():
    for table, pattern in ((W.NOT_SPACE, r"[^\x20\x09-\x0D]+"), (W.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        column = pa.array(texts()).slice(1)
        found, expected = [], []
        for part in W.hashed_words(column, table):
            for i in range(len(part.counts)):
                found += part.hashes[part.bounds[i]:part.bounds[i + 1]].tolist()
                text = texts()[1 + part.first + i] or ""
                low = "".join(c.lower() if c.isascii() else c for c in text)
                expected += re.findall(pattern, low)
        assert len(found) == len(expected)
        assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))
