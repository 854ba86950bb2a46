"""Secret scans and the whole pipeline on texts made up for these tests; the
credentials in them are invented."""

import hashlib
import random
import time

import corpus_pipeline
from pyspark.sql import functions as F
from wordloom.llm import secrets

SECRET = hashlib.sha256(b"made up").hexdigest()[:40]
COMMIT = hashlib.sha256(b"also made up").hexdigest()[:40]
WORDS = [f"{a}{b}" for a in "ba ke lo mi nu sa".split() for b in "ra se ti vo lu na".split()]


def prose(rng, n=80):
    return " ".join(rng.choice(WORDS) + (". " if rng.random() < 0.1 else "") for _ in range(n))


def test_secrets_are_found_and_redacted(spark):
    texts = {1: f'Set api_key = "{SECRET}" and go.', 2: f"See commit {COMMIT} for this.", 3: None, 4: "",
             5: "no candidates here"}
    df = spark.createDataFrame([(i, t, "web", 0.5) for i, t in texts.items()] * 2,
                               "doc_id bigint, text string, source string, score double")
    dictionary = secrets.dictionary_words()
    model = secrets.train(secrets.starter_findings(spark, 2000), dictionary, trees=20)
    found = secrets.find_secrets(df, model, dictionary, path_col="source")
    assert sorted({(r["doc_id"], r["candidate"], r["secret"]) for r in found.collect()}) == [
        (1, SECRET, True), (2, COMMIT, False)]
    cleaned = secrets.redact(df, found)
    assert cleaned.columns == df.columns and cleaned.count() == 10
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == texts | {1: 'Set api_key = "[secret]" and go.'}


def test_secrets_of_any_length_and_characters(spark):
    # All credentials here are invented for this test.
    texts = {
        'password = "Tr0ub4dor&3"': 'password = "[secret]"',
        "See postgres://admin:s3cretPw@db/main for it": "See postgres://admin:[secret]@db/main for it",
        "redis://:p@ssW0rd@cache:6379/0": "redis://:[secret]@cache:6379/0",
        'passphrase: "correct horse battery staple", ok': 'passphrase: "[secret]", ok',
        "PASSPHRASE=correct-horse-battery-staple\nHOST=db": "PASSPHRASE=[secret]\nHOST=db",
        "x?token=qW3rTy!&user=bob": "x?token=[secret]&user=bob",
    }
    harmless = ["password: required", "auth = true", "password=${DB_PASS}", "PASSWORD=\nHOST=db", "Author: Smith",
                "http://host:8080/x/@user", "auth_url = https://example.org/path"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *harmless])], "doc_id bigint, text string")
    dictionary = secrets.dictionary_words()
    found = secrets.find_secrets(df, secrets.train(secrets.starter_findings(spark), dictionary), dictionary)
    cleaned = [r["text"] for r in secrets.redact(df, found).orderBy("doc_id").collect()]
    assert cleaned == [*texts.values(), *harmless]


def test_long_list_of_addresses_is_scanned_in_time(spark):
    # A megabyte without white space, and one made-up password in it.
    text = ",".join(f'"http://10.0.{i % 256}.1:8080"' for i in range(40_000)) + ',"redis://:s3cretPw@cache"'
    began = time.time()
    found = spark.createDataFrame([(text,)], "text string").select(
        F.regexp_extract_all("text", F.lit(f"({secrets.CANDIDATE})"), 1).alias("found"))
    assert found.first()["found"] == ["s3cretPw"] and time.time() - began < 20


def test_pipeline(spark, tmp_path):
    rng = random.Random(5)
    item = prose(rng, 15)
    texts = [prose(rng) if i % 3 else "$$$ 9999 >>> CLICK!!! " * rng.randrange(5, 40) for i in range(300)]
    texts += [texts[1], texts[2] + " more", f"{prose(rng)} {item} {prose(rng)}", f'{prose(rng)} password = "{SECRET}"',
              None, ""]
    # The last columns have names that the stages use themselves.
    rows = [(i, t, "en", "web", len(t or ""), *[7] * 6) for i, t in enumerate(texts)]
    kind = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
            "label int, weight int, size int, target int, key int, token int")
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 300, 2)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # A single source is taken whole; the last documents are copies, a test item, a secret, null and empty.
    assert set(out) == {i for i in range(300) if i % 3} | {303}
    assert SECRET not in out[303]["text"] and out[303]["text"].endswith('password = "[secret]"')
    assert out[303]["n_chars"] == len(out[303]["text"]) and out[1]["text"] == texts[1]
    assert all((r["copies"], r["size"], r["mix_size"]) == (1, 7, len(r["text"].split())) for r in out.values())
