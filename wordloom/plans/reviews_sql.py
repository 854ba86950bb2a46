"""Reference SQL (DuckDB dialect) for the review stages.

Each constant states in plain SQL what one stage of
``wordloom.plans.reviews`` returns, over views named ``submissions``,
``review_lines``, ``sentiment_lexicon`` and ``entity_gazetteer``.  Entity
tagging (a greedy longest match) is checked against a direct Python
implementation in the tests instead.
"""

_CHAIN = r"""
WITH registered AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY client_id, file_key ORDER BY received_at) = 1
), files AS (
  SELECT r.client_id, r.file_key, r.path, l.line_no, l.line
  FROM review_lines l JOIN registered r ON r.path = l.path
), lines AS (
  SELECT *,
    CASE WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_type(line, '$.reviews'), 'NULL') <> 'ARRAY' THEN 'no_reviews'
    END AS line_reason
  FROM files
), elements AS (
  SELECT client_id, file_key, line_no, e.i AS pos, json_extract(line, '$.reviews[' || e.i || ']') AS e
  FROM lines, LATERAL (SELECT unnest(range(CAST(json_array_length(line, '$.reviews') AS BIGINT))) AS i) e
  WHERE line_reason IS NULL
), typed AS (
  SELECT client_id, file_key, line_no, CAST(pos AS INTEGER) AS pos,
    CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS review_id,
    coalesce(json_type(e, '$.link') = 'VARCHAR', false) AS link_ok,
    json_extract_string(e, '$.link') AS link,
    CASE WHEN json_type(e, '$.rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN TRY_CAST(trunc(CAST(json_extract(e, '$.rating') AS DOUBLE)) AS INTEGER)
         WHEN json_type(e, '$.rating') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(e, '$.rating'),
                                    '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN TRY_CAST(trunc(CAST(json_extract_string(e, '$.rating') AS DOUBLE)) AS INTEGER)
    END AS rating,
    coalesce(json_type(e, '$.text') = 'VARCHAR', false) AS text_ok,
    json_extract_string(e, '$.text') AS text
  FROM elements
), judged AS (
  SELECT *, CASE WHEN NOT link_ok THEN 'bad_link'
                 WHEN rating IS NULL THEN 'bad_rating'
                 WHEN NOT text_ok OR NOT regexp_matches(text, '\S') THEN 'bad_text' END AS reason
  FROM typed
), valid AS (
  SELECT client_id, file_key, line_no, pos, review_id, link, rating, text FROM judged
  WHERE reason IS NULL
), firsts AS (
  SELECT client_id, file_key, line_no, pos,
         regexp_replace(regexp_extract(text, '(?s)^\s*(.*?(?:[.!?]+(?:\s|$)|$))', 1),
                        '^\s+|\s+$', '', 'g') AS first_sentence
  FROM valid
), words AS (
  SELECT client_id, file_key, line_no, pos, ws,
         unnest(ws) AS word, unnest(range(len(ws))) AS i
  FROM (SELECT *, regexp_extract_all(lower(first_sentence), '\p{L}+') AS ws FROM firsts)
), hits AS (
  SELECT client_id, file_key, line_no, pos,
         SUM(CASE WHEN i > 0 AND ws[i] IN ('not', 'no', 'never') THEN -l.weight ELSE l.weight END)
           AS raw
  FROM words w JOIN sentiment_lexicon l ON l.word = w.word
  GROUP BY client_id, file_key, line_no, pos
), scored AS (
  SELECT v.client_id, v.file_key, v.line_no, v.pos, v.rating,
         CAST(least(greatest(coalesce(h.raw, 0), -2), 2) AS INTEGER) AS score
  FROM valid v LEFT JOIN hits h
    ON h.client_id = v.client_id AND h.file_key = v.file_key AND h.line_no = v.line_no
   AND h.pos = v.pos
), labelled AS (
  SELECT *, CASE score WHEN -2 THEN 'Very negative' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral'
                       WHEN 1 THEN 'Positive' WHEN 2 THEN 'Very positive' END AS sentiment
  FROM scored
)
"""

REGISTERED_SQL = _CHAIN + """
SELECT client_id, file_key, path, sent_at, received_at, terminate FROM registered
"""

FILE_LINES_SQL = _CHAIN + "SELECT * FROM files"

VALID_REVIEWS_SQL = _CHAIN + "SELECT * FROM valid"

REJECTS_SQL = _CHAIN + """
SELECT client_id, file_key, line_no, CAST(NULL AS INTEGER) AS pos, line_reason AS reason
FROM lines WHERE line_reason IS NOT NULL
UNION ALL
SELECT client_id, file_key, line_no, pos, reason FROM judged WHERE reason IS NOT NULL
"""

FIRST_SENTENCES_SQL = _CHAIN + "SELECT * FROM firsts"

SENTIMENT_SQL = _CHAIN + "SELECT client_id, file_key, line_no, pos, score, sentiment FROM labelled"

SARCASM_SQL = _CHAIN + """
SELECT client_id, file_key, line_no, pos, rating, sentiment,
       coalesce((rating IN (4, 5) AND sentiment IN ('Negative', 'Very negative'))
             OR (rating IN (1, 2) AND sentiment IN ('Positive', 'Very positive')), false) AS sarcasm,
       CASE WHEN coalesce((rating IN (4, 5) AND sentiment IN ('Negative', 'Very negative'))
             OR (rating IN (1, 2) AND sentiment IN ('Positive', 'Very positive')), false)
            THEN 'Sarcasm is detected' ELSE 'Sarcasm is not detected' END AS verdict
FROM labelled
"""

COLORS_SQL = _CHAIN + """
SELECT client_id, file_key, line_no, pos, sentiment,
       CASE sentiment WHEN 'Very negative' THEN 'darkred' WHEN 'Negative' THEN 'red'
                      WHEN 'Neutral' THEN 'black' WHEN 'Positive' THEN 'lightgreen'
                      WHEN 'Very positive' THEN 'darkgreen' ELSE 'black' END AS color
FROM labelled
"""

REJECTS_PER_REASON_SQL = _CHAIN + """
SELECT client_id, file_key, path, reason, count(*) AS rejects
FROM (SELECT client_id, file_key, line_reason AS reason FROM lines WHERE line_reason IS NOT NULL
      UNION ALL
      SELECT client_id, file_key, reason FROM judged WHERE reason IS NOT NULL)
JOIN registered USING (client_id, file_key)
GROUP BY client_id, file_key, path, reason
"""
