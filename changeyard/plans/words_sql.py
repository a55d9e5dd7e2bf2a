"""Reference SQL of the word jobs, in DuckDB's dialect, over views named as the tables."""

TOKENIZE_LINES_SQL = """
WITH pieces AS (
  SELECT line_id, list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'), lambda w: w <> '') AS ws
  FROM doc_lines)
SELECT line_id, CAST(i AS INTEGER) AS pos, ws[i] AS word
FROM pieces, range(1, len(ws) + 1) AS r(i)
"""

WORD_COUNT_SQL = "SELECT word, count(*) AS count FROM (" + TOKENIZE_LINES_SQL + ") GROUP BY word"

VOCABULARY_SIZE_SQL = "SELECT count(DISTINCT word) AS n_words FROM (" + TOKENIZE_LINES_SQL + ")"

WORD_COUNT_EXPORT_SQL = "SELECT word || ' ' || count AS value FROM (" + WORD_COUNT_SQL + ")"

WORD_FREQUENCY_SUM_SQL = "SELECT word, sum(frequency) AS frequency FROM word_tallies GROUP BY word"

WORD_FREQUENCY_TWO_SQL = ("SELECT word, sum(frequency) AS frequency FROM word_tallies "
                          "GROUP BY word HAVING sum(frequency) = 2")
