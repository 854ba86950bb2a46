"""The lexicon learnt from stars: small reviews made up for these tests, and human labels."""

import pytest

from wordloom.operators.sentiment_lexicon import learn_lexicon
from wordloom.plans import reviews as Q
from wordloom.plans.tables import load_table


def test_weights_go_to_the_words_that_carry_them(spark):
    rows = ([("This is superb. Awful box.", 5)] * 30 + [("this is really superb", 6)] * 10 + [("This is okay", 4)] * 60
            + [("This is not okay!", 2)] * 10 + [("This is terrible", 1)] * 30 + [("Not superb", 1)] * 5 + [("This lamp", 3)] * 40
            + [("rare", 1), ("", 5), ("...", 0)])
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, rating int"))
    assert {r["word"]: r["weight"] for r in lexicon.collect()} == {"superb": 2, "okay": 1, "terrible": -2}
    assert lexicon.schema.simpleString() == "struct<word:string,weight:int>"


def test_no_reviews(spark):
    assert learn_lexicon(spark.createDataFrame([], "text string, rating int")).isEmpty()


def test_agrees_with_human_labels(spark, sf001):
    lexicon = Q.learn_sentiment_lexicon(spark, sf001)
    assert lexicon.count() == lexicon.select("word").distinct().count()
    found = Q.confusion_with_labels(Q.explode_reviews(spark, sf001), load_table(spark, sf001, "sentiment_labels"), lexicon).collect()
    side = lambda label: label.split()[-1].lower()
    same = sum(r["reviews"] for r in found if r["gold"] == r["predicted"])
    leaning = [r for r in found if r["gold"] != "Neutral"]
    same_side = sum(r["reviews"] for r in leaning if side(r["gold"]) == side(r["predicted"]))
    assert same / sum(r["reviews"] for r in found) >= 0.5
    assert same_side / sum(r["reviews"] for r in leaning) >= 0.75
