"""Review stages against their reference SQL at sf0.01 and on odd rows."""

import pytest

from wordloom.operators import reviews as RV
from wordloom.plans import reviews as Q
from wordloom.plans import reviews_sql as R

CASES = [
    (Q.register_submissions, R.REGISTERED_SQL),
    (Q.read_review_files, R.FILE_LINES_SQL),
    (Q.explode_reviews, R.VALID_REVIEWS_SQL),
    (Q.review_rejects, R.REJECTS_SQL),
    (Q.first_sentences, R.FIRST_SENTENCES_SQL),
    (Q.score_sentiment, R.SENTIMENT_SQL),
    (Q.detect_sarcasm, R.SARCASM_SQL),
    (Q.sentiment_color, R.COLORS_SQL),
    (Q.rejects_per_reason_per_file, R.REJECTS_PER_REASON_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stage_matches_sql(spark, request, which, query, sql):
    from tests.oracle import assert_same
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def test_each_review_is_parsed_on_its_own(spark):
    """Lines corrupted for this test, with what must be left of them."""
    good, twice = '{"id":"a","link":"l","rating":"4.7","text":"t"}', '{"link":"a","link":"b","rating":1,"text":"t"}'
    lines = {
        f'{{"title":"p","reviews":[{good},{twice},{good}]}}': ([0, 2], [(1, "bad_link")]),
        f'{{"title":"p","title":"p","reviews":[{good},null,"x",[1]]}}': ([0], [(i, "bad_link") for i in (1, 2, 3)]),
        f' {{"title":"p","reviews":[{good}]}} \t': ([0], []),
        **{f'{{"reviews":[{good}]}}{rest}': ([], [(None, "not_json")])
           for rest in (" trailing", "]", "}", f'{{"reviews":[{good}]}}', ',{"reviews":[]}')},
        f'[{{"reviews":[{good}]}}]': ([], [(None, "not_json")]),
        "{'reviews':[]}": ([], [(None, "not_json")]),
        f'{{"reviews":{good}}}': ([], [(None, "no_reviews")]),
        '{"a":1,"a":2}': ([], [(None, "no_reviews")]),
        '{"reviews":[]}': ([], []),
    }
    files = spark.createDataFrame([("c", 0, i, line) for i, line in enumerate(lines)],
                                  "client_id string, file_key int, line_no bigint, line string")
    valid, rejects = RV.judged_reviews(files).filter("reason is null").collect(), RV.review_rejects(files).collect()
    for i, (positions, reasons) in enumerate(lines.values()):
        assert [r["pos"] for r in valid if r["line_no"] == i] == positions
        assert [(r["pos"], r["reason"]) for r in rejects if r["line_no"] == i] == reasons
    assert {(r["product"], r["review_id"], r["rating"]) for r in valid} == {("p", "a", 4)}
