"""Reference SQL (DuckDB dialect) for the load of the log warehouse."""

from __future__ import annotations

from loglens.plans.ads_sql import ADS_CTE
from loglens.plans.campaigns_sql import TIMED_CTE
from loglens.plans.game_sql import GAME_CTE
from loglens.plans.geo_sql import HITS_CTE, RULES_CTE
from loglens.plans.operations_sql import FILE_DAY
from loglens.plans.orders_sql import ORDERS_CTE
from loglens.plans.versions_sql import LAUNCHES_CTE
from loglens.plans.visits_sql import VISITS_CTE

LOG_WAREHOUSE_LOAD_SQL = f"""WITH {RULES_CTE}, {HITS_CTE}, {ORDERS_CTE}, {TIMED_CTE}, {GAME_CTE}, {LAUNCHES_CTE}, {ADS_CTE}, {VISITS_CTE},
landed AS (
  SELECT 'access_hits' AS log, file, line_no FROM access_hits
  UNION SELECT 'purchase_log', file, line_no FROM purchase_log
  UNION SELECT 'timed_purchases', file, line_no FROM timed_purchases
  UNION SELECT 'game_log', file, line_no FROM game_log
  UNION SELECT 'app_upgrades', file, line_no FROM app_upgrades
  UNION SELECT 'ad_impressions', file, line_no FROM ad_impressions
  UNION SELECT 'teacher_visits', file, line_no FROM teacher_visits
),
well AS (
  SELECT 'access_hits' AS log, file, line_no, 1 AS good FROM hits
  UNION SELECT 'purchase_log', file, line_no, 1 FROM orders
  UNION SELECT 'timed_purchases', file, line_no, 1 FROM timed
  UNION SELECT 'game_log', file, line_no, 1 FROM events
  UNION SELECT 'app_upgrades', file, line_no, 1 FROM launches
  UNION SELECT 'ad_impressions', file, line_no, 1 FROM ads
  UNION SELECT 'teacher_visits', file, line_no, 1 FROM visits
)
SELECT log, {FILE_DAY} AS day, count(*) AS lines, count(good) AS kept, count(*) - count(good) AS rejected
FROM landed LEFT JOIN well USING (log, file, line_no) GROUP BY 1, 2"""
