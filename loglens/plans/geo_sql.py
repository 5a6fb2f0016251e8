"""Reference SQL (DuckDB dialect) for the geolocation jobs.

Each constant answers one job over the raw tables registered as views
under their own names.  The statements use brute-force ``BETWEEN`` joins
and ``NOT EXISTS`` overlap tests, independent of the bucketed Spark
plans, so tests can compare the two.
"""

from __future__ import annotations

# Well-formed rules (distinct tuples) and accepted rules (no overlap with a different rule).
RULES_CTE = r"""
rule_fields AS (
  SELECT file, line_no,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\|+$', ''), '|') AS f
  FROM ip_ranges
),
well_formed AS (
  SELECT DISTINCT CAST(f[3] AS BIGINT) AS lo, CAST(f[4] AS BIGINT) AS hi, f[7] AS province, f[8] AS city
  FROM rule_fields
  WHERE len(f) >= 8
    AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[3] AS HUGEINT) <= TRY_CAST(f[4] AS HUGEINT)
    AND TRY_CAST(f[4] AS HUGEINT) <= 4294967295
),
accepted AS (
  SELECT * FROM well_formed a
  WHERE NOT EXISTS (
    SELECT 1 FROM well_formed b
    WHERE (b.lo, b.hi, b.province, b.city) IS DISTINCT FROM (a.lo, a.hi, a.province, a.city)
      AND b.lo <= a.hi AND a.lo <= b.hi)
)"""

# Valid hits once per (file, line_no) with their address number and time.
HITS_CTE = r"""
hit_fields AS (
  SELECT file, line_no, string_split(regexp_replace(line, '\|+$', ''), '|') AS f
  FROM access_hits
),
hit_parts AS (
  SELECT file, line_no, f, f[2] AS ip, string_split(f[2], '.') AS o
  FROM hit_fields
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
),
hits AS (
  SELECT DISTINCT ON (file, line_no) file, line_no,
         CASE WHEN regexp_full_match(substr(f[1], 1, 14), '[0-9]{14}')
              THEN try_strptime(substr(f[1], 1, 14), '%Y%m%d%H%M%S') END AS hit_time,
         ip, f[3] AS host, f[4] AS page, f[5] AS agent, f[6] AS referrer,
         CAST(o[1] AS BIGINT) * 16777216 + CAST(o[2] AS BIGINT) * 65536
           + CAST(o[3] AS BIGINT) * 256 + CAST(o[4] AS BIGINT) AS ip_num
  FROM hit_parts
  WHERE CAST(o[1] AS INT) <= 255 AND CAST(o[2] AS INT) <= 255
    AND CAST(o[3] AS INT) <= 255 AND CAST(o[4] AS INT) <= 255
),
located AS (
  SELECT h.*, coalesce(r.province, 'unknown') AS province, coalesce(r.city, 'unknown') AS city
  FROM hits h LEFT JOIN accepted r ON h.ip_num BETWEEN r.lo AND r.hi
)"""

LOAD_IP_RANGES_SQL = f"WITH {RULES_CTE} SELECT lo, hi, province, city FROM accepted"

IP_RANGE_OVERLAPS_SQL = f"""WITH {RULES_CTE}
SELECT a.lo AS a_lo, a.hi AS a_hi, a.province AS a_province, a.city AS a_city,
       b.lo AS b_lo, b.hi AS b_hi, b.province AS b_province, b.city AS b_city,
       greatest(a.lo, b.lo) AS overlap_lo, least(a.hi, b.hi) AS overlap_hi
FROM well_formed a JOIN well_formed b
  ON (a.lo, a.hi, a.province COLLATE "C", a.city COLLATE "C") < (b.lo, b.hi, b.province COLLATE "C", b.city COLLATE "C")
 AND a.lo <= b.hi AND b.lo <= a.hi"""

LOAD_ACCESS_HITS_SQL = f"WITH {RULES_CTE}, {HITS_CTE} SELECT file, line_no, hit_time, ip, ip_num FROM hits"

HIT_PROVINCE_LOOKUP_SQL = f"WITH {RULES_CTE}, {HITS_CTE} SELECT file, line_no, ip_num, province, city FROM located"

HITS_RANGE_JOIN_SQL = f"""WITH {RULES_CTE}, {HITS_CTE}
SELECT h.file, h.line_no, h.ip_num, r.lo, r.hi, r.province, r.city
FROM hits h JOIN well_formed r ON h.ip_num BETWEEN r.lo AND r.hi"""

PROVINCE_HITS_REPORT_SQL = f"""WITH {RULES_CTE}, {HITS_CTE}
SELECT province, count(*) AS hits FROM located GROUP BY province"""

PROVINCE_HITS_SQL_SQL = f"""WITH {RULES_CTE}, {HITS_CTE}
SELECT r.province, count(*) AS hits
FROM hits h JOIN well_formed r ON h.ip_num BETWEEN r.lo AND r.hi
GROUP BY r.province ORDER BY hits, r.province COLLATE "C" """

HITS_BY_PROVINCE_AND_CITY_SQL = f"""WITH {RULES_CTE}, {HITS_CTE}
SELECT province, city, count(*) AS hits FROM located GROUP BY province, city"""

HOURLY_HITS_BY_PROVINCE_SQL = f"""WITH {RULES_CTE}, {HITS_CTE}
SELECT date_trunc('hour', hit_time) AS hour, province, count(*) AS hits
FROM located WHERE hit_time IS NOT NULL GROUP BY 1, 2"""

TOP_HOSTS_BY_PROVINCE_SQL = f"""WITH {RULES_CTE}, {HITS_CTE},
counts AS (SELECT province, host, count(*) AS hits FROM located WHERE host IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY hits DESC, host COLLATE "C") AS INT) AS rank,
                  host, hits FROM counts)
SELECT * FROM ranked WHERE rank <= 3"""

IP_RANGE_GAPS_SQL = f"""WITH {RULES_CTE},
ordered AS (SELECT lo, hi, lead(lo) OVER (ORDER BY lo) AS next_lo FROM accepted),
gaps AS (
  SELECT hi + 1 AS gap_lo, coalesce(next_lo - 1, 4294967295) AS gap_hi FROM ordered
  UNION ALL
  SELECT 0, coalesce((SELECT min(lo) FROM accepted) - 1, 4294967295)
)
SELECT gap_lo, gap_hi, gap_hi - gap_lo + 1 AS size FROM gaps WHERE gap_lo <= gap_hi"""

MERGED_IP_RANGES_SQL = f"""WITH {RULES_CTE},
ordered AS (
  SELECT *, lag(hi) OVER (ORDER BY lo) AS prev_hi, lag(province) OVER (ORDER BY lo) AS prev_province,
         lag(city) OVER (ORDER BY lo) AS prev_city
  FROM accepted),
marked AS (
  SELECT *, sum(CASE WHEN prev_hi + 1 = lo AND prev_province = province AND prev_city = city THEN 0 ELSE 1 END)
              OVER (ORDER BY lo ROWS UNBOUNDED PRECEDING) AS chain
  FROM ordered)
SELECT min(lo) AS lo, max(hi) AS hi, any_value(province) AS province, any_value(city) AS city, count(*) AS rules
FROM marked GROUP BY chain"""

DEDUP_ACCESS_HITS_SQL = """SELECT DISTINCT ON (file, line_no) file, line_no, received_at, line FROM access_hits"""

HITS_BY_CLIENT_PLATFORM_SQL = f"""WITH {RULES_CTE}, {HITS_CTE}
SELECT coalesce(nullif(regexp_extract(agent, 'Platform ([^);]+)', 1), ''), 'unknown') AS platform,
       coalesce(nullif(regexp_extract(agent, 'Browser/([0-9]+)', 1), ''), 'unknown') AS browser_major,
       count(*) AS hits
FROM hits GROUP BY 1, 2"""

TOP_REFERRER_HOSTS_BY_PROVINCE_SQL = f"""WITH {RULES_CTE}, {HITS_CTE},
refs AS (SELECT province, nullif(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)', 1), '') AS referrer_host
         FROM located),
counts AS (SELECT province, referrer_host, count(*) AS hits FROM refs WHERE referrer_host IS NOT NULL GROUP BY 1, 2)
SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY hits DESC, referrer_host COLLATE "C") AS INT) AS rank,
       referrer_host, hits
FROM counts QUALIFY rank <= 3"""

NEXT_RULES_CTE = (
    RULES_CTE.replace("ip_ranges", "ip_ranges_next")
    .replace("rule_fields", "next_fields")
    .replace("well_formed", "next_well_formed")
    .replace("accepted", "next_accepted")
)

IP_RULE_CHANGES_SQL = f"""WITH {RULES_CTE}, {NEXT_RULES_CTE}, {HITS_CTE},
cuts AS (
  SELECT CAST(0 AS BIGINT) AS lo UNION SELECT lo FROM accepted UNION SELECT hi + 1 FROM accepted
  UNION SELECT lo FROM next_accepted UNION SELECT hi + 1 FROM next_accepted
),
pieces AS (SELECT lo, coalesce(lead(lo) OVER (ORDER BY lo), 4294967296) - 1 AS hi FROM cuts WHERE lo <= 4294967295),
places AS (
  SELECT p.lo, least(p.hi, 4294967295) AS hi, a.province AS op, a.city AS oc, b.province AS np, b.city AS nc
  FROM pieces p LEFT JOIN accepted a ON p.lo BETWEEN a.lo AND a.hi LEFT JOIN next_accepted b ON p.lo BETWEEN b.lo AND b.hi
),
marked AS (
  SELECT *, CASE WHEN op IS NOT DISTINCT FROM lag(op) OVER w AND oc IS NOT DISTINCT FROM lag(oc) OVER w
                  AND np IS NOT DISTINCT FROM lag(np) OVER w AND nc IS NOT DISTINCT FROM lag(nc) OVER w
                 THEN 0 ELSE 1 END AS starts
  FROM places WINDOW w AS (ORDER BY lo)
),
runs AS (SELECT *, sum(starts) OVER (ORDER BY lo) AS run FROM marked),
changes AS (
  SELECT min(lo) AS lo, max(hi) AS hi, op, oc, np, nc FROM runs
  WHERE op IS DISTINCT FROM np OR oc IS DISTINCT FROM nc GROUP BY run, op, oc, np, nc
)
SELECT c.lo, c.hi, op AS old_province, oc AS old_city, np AS new_province, nc AS new_city, count(h.ip_num) AS hits
FROM changes c LEFT JOIN hits h ON h.ip_num BETWEEN c.lo AND c.hi GROUP BY ALL"""

VISITOR_SESSIONS_SQL = f"""WITH {RULES_CTE}, {HITS_CTE},
timed AS (
  SELECT ip_num, coalesce(agent, '') AS agent, hit_time, coalesce(host, '') AS host FROM hits WHERE hit_time IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN epoch(hit_time) - epoch(lag(hit_time) OVER w) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM timed WINDOW w AS (PARTITION BY ip_num, agent ORDER BY hit_time)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip_num, agent ORDER BY hit_time ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT ip_num, agent, min(hit_time) AS started, max(hit_time) AS ended, count(*) AS hits, count(DISTINCT host) AS hosts
FROM numbered GROUP BY ip_num, agent, visit"""
