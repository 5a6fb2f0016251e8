"""Reference SQL (DuckDB dialect) for the jobs over several logs."""

from __future__ import annotations

from loglens.plans.ads_sql import ADS_CTE
from loglens.plans.game_sql import GAME_CTE
from loglens.plans.geo_sql import HITS_CTE, RULES_CTE
from loglens.plans.orders_sql import ORDERS_CTE
from loglens.plans.visits_sql import VISITS_CTE

FILE_DAY = "TRY_CAST(nullif(regexp_extract(file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2), '') AS DATE)"

DAILY_BUSINESS_REPORT_SQL = f"""WITH {RULES_CTE}, {HITS_CTE}, {ORDERS_CTE}, {GAME_CTE}, {ADS_CTE}, {VISITS_CTE},
figures AS (
  SELECT {FILE_DAY} AS day, count(*) AS hits, 0 AS orders, 0 AS buyers, 0 AS revenue, 0 AS registrations, 0 AS players,
         0 AS impressions, 0 AS clicks, 0 AS visits FROM hits GROUP BY 1
  UNION ALL SELECT {FILE_DAY}, 0, count(*), count(DISTINCT user_id), sum(price), 0, 0, 0, 0, 0 FROM orders GROUP BY 1
  UNION ALL SELECT {FILE_DAY}, 0, 0, 0, 0, count(*) FILTER (log_type = 1),
                   count(DISTINCT role_name) FILTER (log_type = 2), 0, 0, 0 FROM events GROUP BY 1
  UNION ALL SELECT {FILE_DAY}, 0, 0, 0, 0, 0, 0, sum(impressions), sum(clicks), 0 FROM ads GROUP BY 1
  UNION ALL SELECT {FILE_DAY}, 0, 0, 0, 0, 0, 0, 0, 0, count(*) FROM visits GROUP BY 1
)
SELECT day, sum(hits), sum(orders), sum(buyers), sum(revenue), sum(registrations), sum(players), sum(impressions),
       sum(clicks), sum(visits)
FROM figures GROUP BY day"""

LOG_DELIVERY_AUDIT_SQL = """WITH landed AS (
  SELECT 'access_hits' AS log, file, line_no, received_at FROM access_hits
  UNION ALL SELECT 'purchase_log', file, line_no, received_at FROM purchase_log
  UNION ALL SELECT 'timed_purchases', file, line_no, received_at FROM timed_purchases
  UNION ALL SELECT 'game_log', file, line_no, received_at FROM game_log
  UNION ALL SELECT 'app_upgrades', file, line_no, received_at FROM app_upgrades
  UNION ALL SELECT 'ad_impressions', file, line_no, received_at FROM ad_impressions
  UNION ALL SELECT 'teacher_visits', file, line_no, received_at FROM teacher_visits
)
SELECT log, file, count(*) AS landed_rows, count(DISTINCT line_no) AS lines, count(*) - count(DISTINCT line_no) AS repeated_rows,
       greatest(max(line_no) - count(DISTINCT line_no) FILTER (line_no >= 1), 0) AS missing_lines, max(received_at) AS last_received
FROM landed GROUP BY log, file"""
