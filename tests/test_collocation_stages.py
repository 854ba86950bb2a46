"""Every collocation stage against its reference SQL at sf0.01."""

import pytest

from wordloom.operators.partitioning import spread_input
from wordloom.plans import collocations as Q
from wordloom.plans import collocations_sql as R

CASES = [
    (Q.parse_ngram_lines, R.PARSED_LINES_SQL, False),
    (Q.split_bigrams, R.BIGRAMS_SQL, False),
    (Q.year_to_decade, R.YEAR_DECADES_SQL, False),
    (Q.remove_stop_words, R.STOP_FILTERED_SQL, False),
    (Q.bigram_counts, R.PAIR_COUNTS_SQL, False),
    (Q.positional_word_counts, R.POSITIONAL_COUNTS_SQL, False),
    (Q.decade_totals, R.DECADE_TOTALS_SQL, False),
    (Q.attach_word_counts, R.WORD_COUNTS_ATTACHED_SQL, False),
    (Q.attach_decade_totals, R.TOTALS_ATTACHED_SQL, False),
    (Q.keep_scorable_pairs, R.SCORABLE_PAIRS_SQL, False),
    (Q.npmi_scores, R.NPMI_SCORES_SQL, False),
    (Q.decade_npmi_sums, R.DECADE_NPMI_SUMS_SQL, False),
    (Q.attach_npmi_sums, R.NPMI_SUMS_ATTACHED_SQL, False),
    (Q.relative_npmi, R.RELATIVE_NPMI_SQL, False),
    (Q.drop_perfect_pairs, R.NONPERFECT_PAIRS_SQL, False),
    (Q.top_pairs_per_decade, R.TOP_PAIRS_SQL, False),
    (Q.top_scores_per_decade, R.TOP_SCORES_SQL, False),
    (Q.filter_by_thresholds, R.THRESHOLDED_SQL, False),
    (Q.sort_collocations, R.SORTED_COLLOCATIONS_SQL, True),
    (Q.extract_collocations, R.COLLOCATIONS_SQL, True),
    (Q.extract_collocations_by_score_rank, R.COLLOCATIONS_BY_SCORE_RANK_SQL, True),
    (Q.decade_overview, R.DECADE_OVERVIEW_SQL, False),
    (Q.collocates_of_word, R.COLLOCATES_OF_WORD_SQL, False),
    (Q.collocation_persistence, R.COLLOCATION_PERSISTENCE_SQL, False),
    (Q.decade_vocabulary_growth, R.VOCABULARY_GROWTH_SQL, False),
    (Q.word_usage_shift_per_decade, R.USAGE_SHIFT_SQL, False),
    (Q.top_collocations_per_word_family, R.FAMILY_COLLOCATIONS_SQL, False),
    (Q.persist_ngram_stages, R.RELATIVE_NPMI_SQL, False),
    (Q.rescore_collocations_from_saved_stages, R.RESCORED_COLLOCATIONS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_stage_matches_sql(spark, sf001, query, sql, ordered):
    from tests.oracle import assert_same
    assert_same(query(spark, sf001), sf001, sql, places=8, ordered=ordered)


def test_rejects_match_sql(spark, sf001):
    from tests.oracle import assert_same
    assert_same(Q.ngram_line_rejects(spark, sf001), sf001, R.LINE_REJECTS_SQL)


ODD_CASES = [
    (Q.ngram_line_rejects, R.LINE_REJECTS_SQL, False),
    (Q.bigram_counts, R.PAIR_COUNTS_SQL, False),
    (Q.relative_npmi, R.RELATIVE_NPMI_SQL, False),
    (Q.extract_collocations, R.COLLOCATIONS_SQL, True),
    (Q.extract_collocations_by_score_rank, R.COLLOCATIONS_BY_SCORE_RANK_SQL, True),
    (Q.decade_overview, R.DECADE_OVERVIEW_SQL, False),
    (Q.decade_vocabulary_growth, R.VOCABULARY_GROWTH_SQL, False),
    (Q.word_usage_shift_per_decade, R.USAGE_SHIFT_SQL, False),
    (Q.top_collocations_per_word_family, R.FAMILY_COLLOCATIONS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_stage_matches_sql_on_odd_rows(spark, odd, query, sql, ordered):
    from tests.oracle import assert_same
    assert_same(query(spark, odd), odd, sql, places=8, ordered=ordered)


def test_saving_stages_reads_each_line_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def lines(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(f"a{i} b{i % 3}\t1990\t{i + 1}",) for i in range(20)]
    counted = spark.createDataFrame(rows, "value string").mapInArrow(lines, "value string")
    stops = spark.createDataFrame([("heb", "x")], "lang string, word string")
    Q.save_stages(spark, counted, stops, f"{tmp_path}/stages")
    assert read.value == 20 and Q.load_scores(spark, f"{tmp_path}/stages").count() == 20


def test_scan_with_one_split_per_slot_is_spread(spark):
    slots = spark.sparkContext.defaultParallelism
    few, many = spark.range(0, 100, 1, slots), spark.range(0, 100, 1, 3 * slots)
    assert spread_input(few).rdd.getNumPartitions() == 2 * slots and spread_input(many) is many
