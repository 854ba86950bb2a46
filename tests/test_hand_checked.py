"""Hand-checked cases on small rows built by the tests."""


import time

import pytest
from pyspark.sql import functions as F

from wordloom.functions import review as RF
from wordloom.functions.scores import with_double_text
from wordloom.operators import annotate as A
from wordloom.operators import collocations as C
from wordloom.operators import ngrams as G

NGRAMS = [
    ("strong tea", "1991", "6"), ("strong tea", "1998", "4"), ("strong coffee", "1995", "2"),
    ("black tea", "1993", "3"), ("black coffee", "1999", "9"), ("hong kong", "1990", "5"),
    ("the tea", "1992", "50"), ("red wine", "2001", "4"), ("red rose", "2002", "1"),
    ("white wine", "2003", "1"), ("white rose", "2004", "4"), ("lone pair", "1985", "3"),
]
ODD_LINES = ["tea\t1994\t7", "strong tea\t1996", "bad year\t85\t2", " lead space\t1990\t1",
             "double  space\t1990\t1", "minus\x20count\t1990\t-4", "big count\t1990\t99999999999999999999",
             "exp count\t1990\t1e3", "a b c\t2005\t2\textra\t", "c# code\t2005\t3"]


def lines_df(spark, extra=()):
    rows = [f"{n}\t{y}\t{c}\t1\t1" for n, y, c in NGRAMS] + list(extra)
    return spark.createDataFrame([(r,) for r in rows], "value string")


def stops(spark):
    return spark.createDataFrame([("heb", "the"), ("heb", " the ")], "lang string, word string")


def test_worked_scores(spark):
    scored = C.score_counts(C.count_lines(lines_df(spark), stops(spark)))
    got = {(r.decade, r.w1, r.w2): r for r in scored.collect()}
    assert round(got[(2000, "red", "wine")].npmi, 6) == 0.512942
    assert round(got[(2000, "red", "rose")].npmi, 6) == -0.39794
    assert round(got[(1990, "black", "coffee")].npmi, 6) == 0.58263
    assert round(got[(1990, "strong", "tea")].npmi, 6) == 0.582341
    assert round(got[(1990, "hong", "kong")].npmi, 6) == 1.0
    assert round(got[(2000, "red", "wine")].rel_npmi, 5) == 2.23015
    assert round(got[(1990, "strong", "tea")].npmi_sum, 6) == 1.600054
    # the only pair of its decade has no defined NPMI and is not scored
    assert (1980, "lone", "pair") not in got


def test_selection_options(spark):
    lines, sw = lines_df(spark), stops(spark)
    def pick(df):
        return [(r.w1, r.w2) for r in df.collect()]
    assert pick(C.extract_collocations(lines, sw, 0.5825, 2.0)) == [
        ("red", "wine"), ("white", "rose"), ("black", "coffee")]
    assert pick(C.extract_collocations(lines, sw, 0.5825, 2.0, k=1)) == [
        ("red", "wine"), ("black", "coffee")]
    assert pick(C.extract_collocations(lines, sw, 0.5825, 2.0, k=1, ranking="scores")) == [
        ("red", "wine"), ("white", "rose")]


def test_negative_sum_gives_zero_shares(spark):
    rows = [f"{a} {b}\t1990\t{2 if i == j else 1}" for i, a in enumerate("xyz")
            for j, b in enumerate("pqr")]
    scored = C.score_counts(C.count_lines(lines_df(spark).limit(0).union(
        spark.createDataFrame([(r,) for r in rows], "value string")), stops(spark)))
    out = scored.collect()
    assert round(out[0].npmi_sum, 6) == -0.015748
    assert all(r.rel_npmi == 0.0 for r in out)


def test_reject_reasons(spark):
    got = {r.line: r.reason for r in G.ngram_line_rejects(lines_df(spark, ODD_LINES)).collect()}
    assert got == {
        "tea\t1994\t7": "not_a_pair", "strong tea\t1996": "too_few_fields",
        "bad year\t85\t2": "bad_year", " lead space\t1990\t1": "empty_word",
        "double  space\t1990\t1": "empty_word", "minus count\t1990\t-4": "bad_count",
        "big count\t1990\t99999999999999999999": "bad_count", "exp count\t1990\t1e3": "bad_count"}
    pairs = G.split_bigrams(G.parse_ngram_lines(lines_df(spark, ODD_LINES)))
    words = {(r.w1, r.w2) for r in pairs.collect()}
    assert ("a", "b") in words and ("c#", "code") in words


def test_counts_laws(spark):
    counts = C.count_lines(lines_df(spark, ODD_LINES), stops(spark))
    totals = {r.decade: r.n for r in G.decade_totals(counts).collect()}
    per_pos = G.positional_word_counts(counts).groupBy("decade", "position").agg(
        F.sum("count").alias("s")).collect()
    assert all(r.s == totals[r.decade] for r in per_pos)
    assert totals[1990] == 29


def test_double_text(spark):
    values = [0.5, 1.0, 0.0005, 0.001, 0.9999999999999999, -0.25, 1.2345678901234567e-05]
    df = with_double_text(spark.createDataFrame([(v,) for v in values], "x double"), "x", "t")
    assert [r.t for r in df.collect()] == [
        "0.5", "1.0", "5.0E-4", "0.001", "0.9999999999999999", "-0.25", "1.2345678901234568E-5"]


def test_sarcasm_truth_table_and_colors(spark):
    labels = list(RF.SENTIMENTS) + ["unknown", None]
    rows = [(r, s) for r in range(0, 7) for s in labels]
    df = spark.createDataFrame(rows, "rating int, sentiment string").select(
        "rating", "sentiment", RF.detect_sarcasm(F.col("rating"), F.col("sentiment")).alias("x"),
        RF.sentiment_color(F.col("sentiment")).alias("c"))
    for r in df.collect():
        expected = ((r.rating in (4, 5) and r.sentiment in ("Negative", "Very negative"))
                    or (r.rating in (1, 2) and r.sentiment in ("Positive", "Very positive")))
        assert r.x == expected
        assert r.c == RF.SENTIMENT_COLORS.get(r.sentiment, "black")


def test_html_escaping(spark):
    # made-up link with characters that need escaping
    df = spark.createDataFrame([('https://x.example/a?b=1&c="d"', "red", "[A, B]", "v<")],
                               "link string, color string, e string, v string")
    html = df.select(RF.review_html(*[F.col(c) for c in df.columns])).first()[0]
    assert '<a href="https://x.example/a?b=1&amp;c=&quot;d&quot;">' in html
    assert "<p>Sarcasm: v&lt;</p>" in html
    plain = spark.createDataFrame([("javascript:alert('x')",)], "l string").select(
        RF.review_html(F.col("l"), F.lit("black"), F.lit("[]"), F.lit("v"))).first()[0]
    assert "<a href" not in plain and "javascript:alert(&#39;x&#39;)\n" in plain


@pytest.mark.parametrize("text,first", [
    ("Dr. Varrow said so. Then more.", "Dr."),
    ("  \nNo end punctuation here", "No end punctuation here"),
    ("Wow!!! Great", "Wow!!!"),
    ("a.b. c", "a.b."),
    ("Line one\nline two.", "Line one\nline two."),
])
def test_first_sentence(spark, text, first):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(RF.first_sentence(F.col("text"))).first()[0] == first


def brute_force_tags(text, phrases):
    import regex
    tokens = [regex.sub(r"^[^\p{L}\p{N}&]+|[^\p{L}\p{N}&]+\Z", "", p) for p in regex.split(r"\s+", text)]
    tokens = [t for t in tokens if t]
    longest = max(len(p.split(" ")) for p in phrases)
    out, i = [], 0
    while i < len(tokens):
        for n in range(min(longest, len(tokens) - i), 0, -1):
            kind = phrases.get(" ".join(tokens[i:i + n]))
            if kind:
                out += [(i + k, tokens[i + k], kind) for k in range(n)]
                i += n
                break
        else:
            i += 1
    return out


def test_entity_tagging_matches_brute_force(spark):
    phrases = {"New Tarrow": "LOCATION", "New": "MISC", "Marlowe & Pike Co": "ORGANIZATION",
               "Marlowe & Pike": "ORGANIZATION", "Alice": "PERSON", "Monday": "DATE"}
    # made-up review texts
    texts = ["Alice left New Tarrow for New Tarrow on Monday.", "(Alice), Marlowe & Pike Co!",
             "Marlowe & Pike rocks; marlowe & pike not.", "", "   ", "New", "Tarrow New"]
    reviews = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    gaz = spark.createDataFrame(list(phrases.items()), "phrase string, entity_type string")
    got = {r.id: [(e.pos, e.word, e.type) for e in r.entities]
           for r in A.tag_entities(reviews, gaz).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_force_tags(t, phrases), t


def test_time_of_tagging_does_not_grow_with_the_gazetteer(spark):
    texts = spark.createDataFrame([("New " * 40_000 + "New Town Hall",)], "text string").repartition(1)

    def seconds(others):
        phrases = [("New Town", "LOCATION"), ("Hall", None)] + [(f"New w{i}", "PERSON") for i in range(others)]
        tagged = A.tag_entities(texts, spark.createDataFrame(phrases, "phrase string, entity_type string"))
        start = time.monotonic()
        assert [tuple(e) for e in tagged.first()["entities"]] == [(40_000, "New", "LOCATION"), (40_001, "Town", "LOCATION")]
        return time.monotonic() - start

    seconds(20)
    assert seconds(5000) < 5 * seconds(20) + 2


def test_sentiment_without_lexicon_is_neutral(spark):
    texts = spark.createDataFrame([("Good thing.",)], "text string")
    assert A.score_sentiment(texts, spark.createDataFrame([], "word string, weight int")).first()["sentiment"] == "Neutral"


def test_sentiment_negation_and_clamp(spark):
    lex = spark.createDataFrame([("good", 1), ("excellent", 2), ("bad", -1)], "word string, weight int")
    texts = ["Not good at all. excellent", "excellent excellent", "never bad", "nothing here",
             "NO GOOD!"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: (r.score, r.sentiment) for r in A.score_sentiment(df, lex).collect()}
    assert got == {0: (-1, "Negative"), 1: (2, "Very positive"), 2: (1, "Positive"),
                   3: (0, "Neutral"), 4: (-1, "Negative")}


def test_entity_tagging_join_form_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(A, "MAX_LITERAL_ENTRIES", 0)
    phrases = {"New Tarrow": "LOCATION", "New": "MISC", "Marlowe & Pike Co": "ORGANIZATION",
               "Marlowe & Pike": "ORGANIZATION", "Alice": "PERSON", "Monday": "DATE"}
    # made-up review texts
    texts = ["Alice left New Tarrow for New Tarrow on Monday.", "(Alice), Marlowe & Pike Co!",
             "Marlowe & Pike rocks; marlowe & pike not.", "", "   ", "New", "Tarrow New"]
    reviews = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    gaz = spark.createDataFrame(list(phrases.items()), "phrase string, entity_type string")
    got = {r.id: [(e.pos, e.word, e.type) for e in r.entities]
           for r in A.tag_entities(reviews, gaz).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_force_tags(t, phrases), t


def test_sentiment_join_form_matches_constant_form(spark, monkeypatch):
    lex = spark.createDataFrame([("good", 1), ("excellent", 2), ("bad", -1)], "word string, weight int")
    texts = ["Not good at all. excellent", "excellent excellent", "never bad", "nothing here",
             "NO GOOD!"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    constant = {r.id: r.sentiment for r in A.score_sentiment(df, lex).collect()}
    monkeypatch.setattr(A, "MAX_LITERAL_ENTRIES", 0)
    joined = {r.id: r.sentiment for r in A.score_sentiment(df, lex).collect()}
    assert joined == constant
