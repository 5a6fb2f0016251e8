"""Reference SQL (DuckDB dialect) for the ad-impression jobs."""

from __future__ import annotations

# Kept ad lines once per (file, line_no) and their keyword occurrences.
ADS_CTE = r"""
ad_fields AS (
  SELECT file, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM ad_impressions
),
ads AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, f[1] AS ad_id,
         list_filter(string_split(f[2], '|'), lambda k: k <> '') AS keywords,
         CAST(f[3] AS BIGINT) AS impressions, CAST(f[4] AS BIGINT) AS clicks
  FROM ad_fields
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+')
    AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
),
kw AS (
  SELECT file, line_no, CAST(generate_subscripts(keywords, 1) AS INT) AS pos, ad_id,
         unnest(keywords) AS keyword, impressions, clicks
  FROM ads
),
kw_sums AS (
  SELECT keyword, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks
  FROM kw GROUP BY keyword
)"""

LOAD_AD_IMPRESSIONS_SQL = f"WITH {ADS_CTE} SELECT file, line_no, ad_id, keywords, impressions, clicks FROM ads"

AD_KEYWORD_ROWS_SQL = f"WITH {ADS_CTE} SELECT file, line_no, pos, ad_id, keyword, impressions, clicks FROM kw"

KEYWORD_TOTALS_SQL = f"""WITH {ADS_CTE}
SELECT ad_id, keyword, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks
FROM kw GROUP BY ad_id, keyword"""

AD_TOTALS_SQL = f"""WITH {ADS_CTE}
SELECT ad_id, count(*) AS lines, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks
FROM ads GROUP BY ad_id"""

KEYWORD_CTR_SQL = f"""WITH {ADS_CTE}
SELECT keyword, impressions, clicks,
       CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr
FROM kw_sums"""

TOP_KEYWORDS_BY_CLICKS_SQL = f"""WITH {ADS_CTE}
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, impressions DESC, keyword COLLATE "C") AS INT) AS rank,
       keyword, clicks, impressions
FROM kw_sums QUALIFY rank <= 20"""

SEEDED_TOTAL_SQL = f"""WITH {ADS_CTE}
SELECT CAST(coalesce(sum(impressions), 0) + 10 * (count(DISTINCT file) + 1) AS BIGINT) AS total FROM ads"""

SEEDED_TOTAL_BY_AD_SQL = f"""WITH {ADS_CTE}
SELECT ad_id, CAST(sum(impressions) + 10 * count(DISTINCT file) AS BIGINT) AS total FROM ads GROUP BY ad_id"""

AD_LOAD_METRICS_SQL = LOAD_AD_IMPRESSIONS_SQL
