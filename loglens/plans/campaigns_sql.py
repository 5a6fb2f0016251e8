"""Reference SQL (DuckDB dialect) for attribution, sales totals, traffic alerts and the player funnel."""

from __future__ import annotations

from loglens.plans.game_sql import FILE_DAY, GAME_CTE
from loglens.plans.geo_sql import HITS_CTE, RULES_CTE
from loglens.plans.orders_sql import ORDERS_CTE

# Well-formed orders of the shops that log the time, once per (file, line_no).
TIMED_CTE = r"""
timed_fields AS (SELECT file, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM timed_purchases),
timed_rows AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, f[2] AS user_id, f[4] AS category, f[5] AS product, CAST(f[6] AS BIGINT) AS price,
         CAST(string_split(f[3], '.') AS INT[]) AS o,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[1], '%Y-%m-%dT%H:%M:%S') END AS ordered_at
  FROM timed_fields
  WHERE len(f) = 6 AND regexp_full_match(f[6], '[0-9]+') AND TRY_CAST(f[6] AS HUGEINT) < 2147483648
    AND regexp_full_match(f[3], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
),
timed AS (
  SELECT *, o[1]::BIGINT * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] AS ip_num FROM timed_rows
  WHERE ordered_at IS NOT NULL AND list_max(o) <= 255
)"""

PURCHASE_LAST_HIT_SQL = f"""WITH {RULES_CTE}, {HITS_CTE}, {TIMED_CTE},
ranked AS (
  SELECT t.file, t.line_no, t.ordered_at, t.price, h.hit_time, h.host, h.page, h.referrer,
         row_number() OVER (PARTITION BY t.file, t.line_no ORDER BY h.hit_time DESC NULLS LAST, h.file COLLATE "C" DESC, h.line_no DESC) AS place
  FROM timed t LEFT JOIN hits h ON h.ip_num = t.ip_num AND h.hit_time <= t.ordered_at
)
SELECT file, line_no, ordered_at, price, hit_time, host, page, referrer FROM ranked WHERE place = 1"""

DEGREES = r"'[-+]?[0-9]+(\.[0-9]+)?'"

IMPOSSIBLE_TRAVEL_ORDERS_SQL = f"""WITH {RULES_CTE}, {TIMED_CTE},
places AS (
  SELECT TRY_CAST(f[3] AS BIGINT) AS lo, TRY_CAST(f[4] AS BIGINT) AS hi, f[7] AS province, f[8] AS city,
         CASE WHEN regexp_full_match(f[14], {DEGREES}) AND abs(TRY_CAST(f[14] AS DOUBLE)) <= 180 THEN TRY_CAST(f[14] AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(f[15], {DEGREES}) AND abs(TRY_CAST(f[15] AS DOUBLE)) <= 90 THEN TRY_CAST(f[15] AS DOUBLE) END AS lat
  FROM rule_fields WHERE len(f) >= 8
),
placed AS (
  SELECT lo, hi, min(lon) AS lon, min(lat) AS lat FROM accepted JOIN places USING (lo, hi, province, city) GROUP BY lo, hi
  HAVING count(*) = count(lon) AND count(*) = count(lat) AND min(lon) = max(lon) AND min(lat) = max(lat)
),
bought AS (SELECT t.*, lon, lat FROM timed t JOIN placed p ON t.ip_num BETWEEN p.lo AND p.hi),
pairs AS (
  SELECT *, lag(ordered_at) OVER w AS previous_at, lag(lon) OVER w AS lon0, lag(lat) OVER w AS lat0
  FROM bought WINDOW w AS (PARTITION BY user_id ORDER BY ordered_at, file COLLATE "C", line_no)
),
distances AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1.0, sin(radians(lat - lat0) / 2) ^ 2
           + cos(radians(lat)) * cos(radians(lat0)) * sin(radians(lon - lon0) / 2) ^ 2))) AS km
  FROM pairs WHERE previous_at IS NOT NULL
)
SELECT file, line_no, user_id, ordered_at, previous_at, km FROM distances
WHERE km > 100 AND km > 1000 * date_diff('second', previous_at, ordered_at) / 3600"""

SALES_CUBE_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE}, {TIMED_CTE},
sold AS (
  SELECT {FILE_DAY} AS day, province, category, user_id, price FROM located_orders
  UNION ALL
  SELECT CAST(t.ordered_at AS DATE), coalesce(r.province, 'unknown'), t.category, t.user_id, t.price
  FROM timed t LEFT JOIN accepted r ON t.ip_num BETWEEN r.lo AND r.hi
)
SELECT day, province, category, grouping(day) = 1 AS all_days, grouping(province) = 1 AS all_provinces,
       grouping(category) = 1 AS all_categories, count(*) AS orders, count(DISTINCT user_id) AS buyers, CAST(sum(price) AS BIGINT) AS revenue
FROM sold GROUP BY CUBE (day, province, category)"""

TRAFFIC_ALERTS_SQL = f"""WITH {RULES_CTE}, {HITS_CTE},
counts AS (SELECT province, date_trunc('hour', hit_time) AS hour, count(*) AS hits FROM located WHERE hit_time IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT province, day + to_hours(slot) AS hour, slot
  FROM (SELECT DISTINCT province FROM counts), (SELECT DISTINCT date_trunc('day', hour) AS day FROM counts), range(24) AS hours(slot)
),
known AS (SELECT province, hour, slot, coalesce(hits, 0) AS hits FROM grid LEFT JOIN counts USING (province, hour)),
usual AS (SELECT *, median(hits) OVER (PARTITION BY province, slot) AS expected FROM known),
spreads AS (SELECT *, greatest(median(abs(hits - expected)) OVER (PARTITION BY province, slot), 1.0) AS spread FROM usual)
SELECT province, hour, hits, expected, spread, (hits - expected) / spread AS score FROM spreads WHERE abs((hits - expected) / spread) > 5"""

NEW_PLAYER_FUNNEL_SQL = f"""WITH {GAME_CTE},
s1 AS (SELECT role_name, min(event_time) AS start, min(event_time) AS t FROM events WHERE log_type = 1 AND role_name IS NOT NULL GROUP BY role_name),
s2 AS (SELECT role_name, start, min(event_time) AS t FROM s1 JOIN events e USING (role_name)
       WHERE log_type = 2 AND event_time >= t AND event_time < start + INTERVAL 168 HOUR GROUP BY ALL),
s3 AS (SELECT role_name, start, min(event_time) AS t FROM s2 JOIN events e USING (role_name)
       WHERE log_type = 9 AND event_time >= t AND event_time < start + INTERVAL 168 HOUR GROUP BY ALL),
s4 AS (SELECT role_name, start, min(event_time) AS t FROM s3 JOIN events e USING (role_name)
       WHERE log_type = 12 AND event_time >= t AND event_time < start + INTERVAL 168 HOUR GROUP BY ALL),
reached AS (
  SELECT CAST(start AS DATE) AS cohort_day, 1 AS stage FROM s1 UNION ALL SELECT CAST(start AS DATE), 2 FROM s2
  UNION ALL SELECT CAST(start AS DATE), 3 FROM s3 UNION ALL SELECT CAST(start AS DATE), 4 FROM s4
),
grid AS (SELECT DISTINCT cohort_day, CAST(s.stage AS INT) AS stage FROM reached, range(1, 5) AS s(stage)),
counted AS (SELECT g.cohort_day, g.stage, count(r.stage) AS players FROM grid g LEFT JOIN reached r ON r.cohort_day = g.cohort_day AND r.stage = g.stage GROUP BY ALL)
SELECT cohort_day, stage, players, players / first_value(players) OVER (PARTITION BY cohort_day ORDER BY stage) AS share FROM counted"""

DOUBLE_ORDERS_SQL = f"""WITH {TIMED_CTE}
SELECT ordered_at, user_id, ip_num, category, product, price, count(*) AS lines, (count(*) - 1) * price AS excess
FROM timed GROUP BY ordered_at, user_id, ip_num, category, product, price HAVING count(*) > 1"""
