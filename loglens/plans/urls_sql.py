"""Reference SQL (DuckDB dialect) for the URL re-categorisation jobs."""

from __future__ import annotations

# Catalogue lines keyed by the MD5 prefix of their host, and database lines.
URLS_CTE = r"""
catalog_fields AS (
  SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM url_catalog
),
catalog AS (
  SELECT file, line_no, split_part(substr(f[1], 8), '/', 1) AS host, f[3] AS old_type
  FROM catalog_fields WHERE len(f) = 3 AND f[2] = '#' AND starts_with(f[1], 'http://')
),
keyed AS (SELECT file, line_no, host, substr(md5(host), 1, 14) AS url_key, old_type FROM catalog),
db_lines AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS l FROM url_db),
db AS (SELECT file, line_no, substr(l, 1, 14) AS url_key, substr(l, 15) AS new_type FROM db_lines WHERE length(l) > 14),
pairs AS (SELECT k.url_key, k.old_type, d.new_type FROM keyed k JOIN db d ON k.url_key = d.url_key)"""

LOAD_URL_CATALOG_SQL = f"WITH {URLS_CTE} SELECT file, line_no, host, url_key, old_type FROM keyed"

LOAD_URL_DB_SQL = f"WITH {URLS_CTE} SELECT file, line_no, url_key, new_type FROM db"

URL_RECATEGORIZE_SQL = f"WITH {URLS_CTE} SELECT url_key, new_type FROM pairs"

URL_OLD_CATEGORY_MATCHES_SQL = f"WITH {URLS_CTE} SELECT url_key, old_type FROM pairs"

UNMATCHED_CATALOG_URLS_SQL = f"""WITH {URLS_CTE}
SELECT file, line_no, host, url_key, old_type FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM db d WHERE d.url_key = k.url_key)"""

CATEGORY_CHANGE_MATRIX_SQL = f"""WITH {URLS_CTE}
SELECT old_type, new_type, count(*) AS urls FROM pairs GROUP BY old_type, new_type"""

URL_KEY_CONFLICTS_SQL = f"""WITH {URLS_CTE}
SELECT url_key, list_sort(list_distinct(list(new_type))) AS types, count(*) AS lines
FROM db GROUP BY url_key HAVING count(DISTINCT new_type) >= 2"""
