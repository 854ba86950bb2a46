"""Reference SQL (DuckDB dialect) for the collocation stages.

Each constant states in plain SQL what one stage of
``wordloom.plans.collocations`` returns, over views named ``ngram_lines``
and ``stop_words``.  The test suite runs them in DuckDB and compares.
"""

# Shared chain: classify lines, drop stop-word pairs, count, score.
_CHAIN = r"""
WITH raw AS (
  SELECT line, string_split(line, chr(9)) AS f FROM ngram_lines
), cls AS (
  SELECT line, f[1] AS ngram, f[2] AS year, f[3] AS cnt, len(f) AS nf,
         string_split(f[1], ' ') AS ws
  FROM raw
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(year, '[0-9]{4}')
         THEN CAST(CAST(year AS INTEGER) - CAST(year AS INTEGER) % 10 AS INTEGER) END AS decade,
    CASE WHEN regexp_full_match(cnt, '[0-9]+') THEN TRY_CAST(cnt AS BIGINT) END AS match_count,
    ws[1] AS w1, ws[2] AS w2
  FROM cls
), judged AS (
  SELECT *, CASE WHEN nf < 3 THEN 'too_few_fields'
                 WHEN decade IS NULL THEN 'bad_year'
                 WHEN match_count IS NULL THEN 'bad_count'
                 WHEN len(ws) < 2 THEN 'not_a_pair'
                 WHEN w1 = '' OR w2 = '' THEN 'empty_word' END AS reason
  FROM typed
), stops AS (
  SELECT DISTINCT regexp_replace(word, '^\s+|\s+$', '', 'g') AS word
  FROM stop_words WHERE lang = 'heb'
), kept AS (
  SELECT decade, w1, w2, match_count FROM judged
  WHERE reason IS NULL
    AND w1 NOT IN (SELECT word FROM stops) AND w2 NOT IN (SELECT word FROM stops)
), counts AS (
  SELECT decade, w1, w2, CAST(SUM(match_count) AS BIGINT) AS c12 FROM kept GROUP BY decade, w1, w2
), wc AS (
  SELECT decade, 1 AS position, w1 AS word, CAST(SUM(c12) AS BIGINT) AS count
  FROM counts GROUP BY decade, w1
  UNION ALL
  SELECT decade, 2 AS position, w2 AS word, CAST(SUM(c12) AS BIGINT) AS count
  FROM counts GROUP BY decade, w2
), totals AS (
  SELECT decade, CAST(SUM(c12) AS BIGINT) AS n FROM counts GROUP BY decade
), attached AS (
  SELECT c.decade, c.w1, c.w2, c.c12, a.count AS c1, b.count AS c2, t.n
  FROM counts c
  JOIN wc a ON a.decade = c.decade AND a.position = 1 AND a.word = c.w1
  JOIN wc b ON b.decade = c.decade AND b.position = 2 AND b.word = c.w2
  JOIN totals t ON t.decade = c.decade
), scored AS (
  SELECT *, ln(c12) + ln(n) - ln(c1) - ln(c2) AS pmi,
         (ln(c12) + ln(n) - ln(c1) - ln(c2)) / (-ln(CAST(c12 AS DOUBLE) / n)) AS npmi
  FROM attached WHERE c12 > 0 AND c12 < n
), sums AS (
  SELECT decade, SUM(npmi) AS npmi_sum FROM scored GROUP BY decade
), rel AS (
  SELECT s.*, m.npmi_sum,
         CASE WHEN m.npmi_sum > 0 THEN s.npmi / m.npmi_sum ELSE 0.0 END AS rel_npmi
  FROM scored s JOIN sums m ON m.decade = s.decade
), nonperfect AS (
  SELECT * FROM rel WHERE NOT (c12 = c1 AND c12 = c2)
), top AS (
  SELECT decade, w1, w2, npmi, rel_npmi,
         CAST(row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2)
              AS INTEGER) AS rank
  FROM nonperfect
  QUALIFY rank <= 100
), score_top AS (
  SELECT decade, w1, w2, c12, c1, c2, npmi, rel_npmi,
         CAST(dense_rank() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC)
              AS INTEGER) AS rank
  FROM rel
  QUALIFY rank <= 99
)
"""

PARSED_LINES_SQL = _CHAIN + """
SELECT ngram, year, decade, match_count FROM judged
WHERE nf >= 3 AND decade IS NOT NULL AND match_count IS NOT NULL
"""

LINE_REJECTS_SQL = _CHAIN + "SELECT line, reason FROM judged WHERE reason IS NOT NULL"

BIGRAMS_SQL = _CHAIN + "SELECT decade, w1, w2, match_count FROM judged WHERE reason IS NULL"

YEAR_DECADES_SQL = _CHAIN + "SELECT DISTINCT year, decade FROM typed WHERE nf >= 3"

STOP_FILTERED_SQL = _CHAIN + "SELECT decade, w1, w2, match_count FROM kept"

PAIR_COUNTS_SQL = _CHAIN + "SELECT * FROM counts"

POSITIONAL_COUNTS_SQL = _CHAIN + "SELECT * FROM wc"

DECADE_TOTALS_SQL = _CHAIN + "SELECT * FROM totals"

WORD_COUNTS_ATTACHED_SQL = _CHAIN + "SELECT decade, w1, w2, c12, c1, c2 FROM attached"

TOTALS_ATTACHED_SQL = _CHAIN + "SELECT * FROM attached"

SCORABLE_PAIRS_SQL = _CHAIN + "SELECT decade, w1, w2, c12, c1, c2, n FROM scored"

NPMI_SCORES_SQL = _CHAIN + "SELECT * FROM scored"

DECADE_NPMI_SUMS_SQL = _CHAIN + "SELECT * FROM sums"

NPMI_SUMS_ATTACHED_SQL = _CHAIN + "SELECT decade, w1, w2, npmi, npmi_sum FROM rel"

RELATIVE_NPMI_SQL = _CHAIN + "SELECT decade, w1, w2, c12, c1, c2, npmi, rel_npmi FROM rel"

NONPERFECT_PAIRS_SQL = _CHAIN + """
SELECT decade, w1, w2, c12, c1, c2, npmi, rel_npmi FROM nonperfect
"""

TOP_PAIRS_SQL = _CHAIN + "SELECT * FROM top"

TOP_SCORES_SQL = _CHAIN + "SELECT * FROM score_top"

THRESHOLDED_SQL = _CHAIN + """
SELECT decade, w1, w2, npmi, rel_npmi FROM rel WHERE npmi >= 0.5 OR rel_npmi >= 0.0001
"""

SORTED_COLLOCATIONS_SQL = _CHAIN + """
SELECT CAST(row_number() OVER (ORDER BY decade DESC, round(npmi, 9) DESC, w1, w2) AS BIGINT)
         AS position, decade, w1, w2, npmi, rank
FROM top
"""

COLLOCATIONS_SQL = _CHAIN + """
SELECT decade, w1, w2, npmi, rel_npmi, rank FROM top
WHERE npmi >= 0.5 OR rel_npmi >= 0.0001
ORDER BY decade DESC, round(npmi, 9) DESC, w1, w2
"""

COLLOCATIONS_BY_SCORE_RANK_SQL = _CHAIN + """
SELECT decade, w1, w2, npmi, rel_npmi, rank FROM score_top
WHERE NOT (c12 = c1 AND c12 = c2) AND (npmi >= 0.5 OR rel_npmi >= 0.0001)
ORDER BY decade DESC, round(npmi, 9) DESC, w1, w2
"""

RESCORED_COLLOCATIONS_SQL = _CHAIN + """
SELECT decade, w1, w2, npmi, rel_npmi, rank FROM top
WHERE npmi >= 0.6 OR rel_npmi >= 0.0002
ORDER BY decade DESC, round(npmi, 9) DESC, w1, w2
"""

DECADE_OVERVIEW_SQL = _CHAIN + """
SELECT t.decade, t.n,
       (SELECT count(*) FROM counts c WHERE c.decade = t.decade) AS pairs,
       (SELECT count(*) FROM scored s WHERE s.decade = t.decade) AS scored_pairs,
       (SELECT count(*) FROM scored s WHERE s.decade = t.decade AND s.c12 = s.c1 AND s.c12 = s.c2)
         AS perfect_pairs,
       (SELECT npmi_sum FROM sums m WHERE m.decade = t.decade) AS npmi_sum
FROM totals t
"""

COLLOCATES_OF_WORD_SQL = _CHAIN + """
SELECT decade, w1, w2, CASE WHEN w1 = 'ממשלה' THEN 1 ELSE 2 END AS position, npmi, rel_npmi,
       CAST(row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2)
            AS INTEGER) AS rank
FROM nonperfect WHERE w1 = 'ממשלה' OR w2 = 'ממשלה'
"""

COLLOCATION_PERSISTENCE_SQL = _CHAIN + """
SELECT w1, w2, CAST(count(*) AS INTEGER) AS decades, min(decade) AS first_decade,
       max(decade) AS last_decade, min(rank) AS best_rank, max(npmi) AS max_npmi
FROM top GROUP BY w1, w2
"""


VOCABULARY_GROWTH_SQL = _CHAIN + """
SELECT w.decade, count(*) FILTER (w.position = 1) AS first_words,
       count(*) FILTER (w.position = 2) AS second_words,
       count(*) FILTER (w.position = 1 AND p.word IS NULL) AS new_first_words,
       count(*) FILTER (w.position = 2 AND p.word IS NULL) AS new_second_words
FROM wc w LEFT JOIN wc p ON p.decade = w.decade - 10 AND p.position = w.position AND p.word = w.word
GROUP BY w.decade
"""

USAGE_SHIFT_SQL = _CHAIN + """
, entries AS (
  SELECT decade, w1 AS word, 1 AS position, w2 AS partner, npmi FROM scored WHERE round(npmi, 9) > 0
  UNION ALL
  SELECT decade, w2, 2, w1, npmi FROM scored WHERE round(npmi, 9) > 0
), profiles AS (
  SELECT decade, word, count(*) AS partners, sum(npmi * npmi) AS norm FROM entries GROUP BY decade, word
), common AS (
  SELECT e.decade, e.word, count(*) AS shared, sum(e.npmi * p.npmi) AS product
  FROM entries e JOIN entries p
    ON p.decade = e.decade - 10 AND p.word = e.word AND p.position = e.position AND p.partner = e.partner
  GROUP BY e.decade, e.word
)
SELECT a.decade, a.word, a.partners, b.partners AS prev_partners, coalesce(c.shared, 0) AS shared,
       least(coalesce(c.product, 0) / (sqrt(a.norm) * sqrt(b.norm)), 1.0) AS similarity
FROM profiles a JOIN profiles b ON b.decade = a.decade - 10 AND b.word = a.word
LEFT JOIN common c ON c.decade = a.decade AND c.word = a.word
"""

FAMILY_COLLOCATIONS_SQL = _CHAIN + """
, members AS (SELECT DISTINCT family, word FROM word_families), sides AS (
  SELECT decade, 1 AS position, w1 AS word, w2 AS partner, c12 FROM counts
  UNION ALL
  SELECT decade, 2, w2, w1, c12 FROM counts
), candidates AS (
  SELECT family, decade, position, partner, CAST(sum(c12) AS BIGINT) AS c12
  FROM sides JOIN members USING (word) GROUP BY ALL
), family_counts AS (
  SELECT family, decade, position, sum(count) AS cf FROM wc JOIN members USING (word) GROUP BY ALL
), family_scores AS (
  SELECT c.*, (ln(c12) + ln(n) - ln(cf) - ln(p.count)) / (-ln(CAST(c12 AS DOUBLE) / n)) AS npmi
  FROM candidates c JOIN family_counts f USING (family, decade, position) JOIN totals USING (decade)
  JOIN wc p ON p.decade = c.decade AND p.position = 3 - c.position AND p.word = c.partner
  WHERE c12 > 0 AND c12 < n AND NOT (c12 = cf AND c12 = p.count)
)
SELECT family, decade, position, partner, c12, npmi,
       CAST(row_number() OVER (PARTITION BY family, decade ORDER BY round(npmi, 9) DESC, partner, position)
            AS INTEGER) AS rank
FROM family_scores QUALIFY rank <= 100
"""
