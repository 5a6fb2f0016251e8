"""Reference SQL (DuckDB dialect) for the relational building-block jobs."""

from __future__ import annotations

MEAN_READING_BY_CITY_SQL = """
WITH readings AS (
  SELECT event_type AS city, value AS temperature FROM events WHERE ((event_id % 3) + 3) % 3 = 0
  UNION ALL SELECT event_type, value FROM events WHERE ((event_id % 3) + 3) % 3 = 1
  UNION ALL SELECT event_type, value FROM events WHERE ((event_id % 3) + 3) % 3 = 2
)
SELECT city, count(temperature) AS readings, avg(temperature) AS mean FROM readings WHERE city IS NOT NULL GROUP BY city"""

PRODUCTS_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY p_retailprice DESC NULLS LAST, p_partkey) AS rank, p_partkey,
       p_name AS name, p_retailprice AS price, p_size AS amount
FROM part"""

PRODUCTS_BY_PRICE_THEN_AMOUNT_SQL = """
SELECT row_number() OVER (ORDER BY p_retailprice DESC NULLS LAST, p_size ASC NULLS LAST, p_partkey) AS rank, p_partkey,
       p_name AS name, p_retailprice AS price, p_size AS amount
FROM part"""

ZIP_ROWS_BY_POSITION_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY file COLLATE "C", line_no) AS position, line FROM members),
     r AS (SELECT row_number() OVER (ORDER BY file COLLATE "C", line_no) AS position, line FROM watch_log)
SELECT position, l.line AS member_line, r.line AS viewing_line FROM l FULL JOIN r USING (position)"""

PER_PARTITION_TRANSFORM_SQL = r"""
SELECT DISTINCT ON (file, line_no) file, line_no,
       CAST(len(string_split(regexp_replace(line, '\|+$', ''), '|')) AS INT) AS fields,
       CAST(length(line) AS INT) AS chars,
       regexp_matches(line, '^(?:[^|]*\|){3}[^|]*\?') AS has_query
FROM access_hits WHERE line IS NOT NULL"""
