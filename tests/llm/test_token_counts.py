import os
import random
import time

import pytest
from tokenizers import Tokenizer

from wordloom.llm.token_counts import BpeCounter, count_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no vocabulary")


def texts():
    rng = random.Random(2)
    odd = ["", " ", "\n\n  x", "aaaaaaaaaaaaa", "a" * 5000, "it's they'll I'D", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>",
           "<|endof", "日本語のテキスト", "naïve 🙂🙂🙂", "\u0000\u0001", "1234567 89", "    def f(x):\n\treturn x  "]
    letters = "aàbcdeeehiilmnoprst  .,!\n'’0z\t$"
    return odd + ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(300)]


def test_counts_equal_the_library():
    library = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        counter = BpeCounter(file.read())
    expected = [len(e.ids) for e in library.encode_batch(texts(), add_special_tokens=False)]
    assert counter.count(texts()) == expected
    assert counter.count(texts()[::-1]) == expected[::-1]


def test_long_texts_without_spaces():
    rng = random.Random(3)
    long = ["a" * 100_001, "ab" * 5000, "日本語" * 4000, "".join(rng.choice("etaoinshrdlu") for _ in range(200_000)),
            "=-" * 3000 + "=" * 999, "the" * 9000 + " word " + "x" * 4000]
    library = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        counter = BpeCounter(file.read())
    started = time.process_time()
    counts = counter.count(long)
    assert time.process_time() - started < 30
    assert counts == [len(e.ids) for e in library.encode_batch(long, add_special_tokens=False)]


def test_null_empty_and_extra_columns(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "é a", 5)], "doc_id bigint, text string, n_tokens int")
    assert sorted(map(tuple, count_tokens(df, FILE).collect())) == [(1, 0, 0), (2, 0, 0), (3, 4, 2)]
    assert count_tokens(df.limit(0), FILE).count() == 0
