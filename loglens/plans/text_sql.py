"""Reference SQL (DuckDB dialect) for the word counts."""

from __future__ import annotations

# Words of every line of every non-null document text.
WORDS_CTE = r"""
doc_lines AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
  FROM documents WHERE text IS NOT NULL
),
words AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word
  FROM doc_lines
),
counts AS (SELECT word, count(*) AS cnts FROM words GROUP BY word)"""

WORD_COUNT_REPORT_SQL = f"WITH {WORDS_CTE} SELECT word, cnts FROM counts"

WORD_COUNT_RANKED_SQL = f'WITH {WORDS_CTE} SELECT word, cnts FROM counts ORDER BY cnts DESC, word COLLATE "C"'
