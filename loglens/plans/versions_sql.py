"""Reference SQL (DuckDB dialect) for the app-launch jobs."""

from __future__ import annotations

# Kept launch lines once per (file, line_no), with their numeric version.
LAUNCHES_CTE = r"""
app_fields AS (
  SELECT file, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM app_upgrades
),
launches AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, f[1] AS day, f[2] AS user_name, f[3] AS app,
         f[4] AS channel, f[5] AS city, f[6] AS version_text, CAST(substr(f[6], 2) AS DOUBLE) AS version
  FROM app_fields
  WHERE len(f) >= 6 AND regexp_full_match(substr(f[6], 2), '[0-9]+(\.[0-9]+)?')
),
first_seen AS (
  SELECT day, user_name, app, channel, version, min((file, line_no)) AS first_pos
  FROM launches GROUP BY day, user_name, app, channel, version
),
pairs AS (
  SELECT day, user_name, app, channel,
         CAST(row_number() OVER w AS INT) AS step, version AS from_version, lead(version) OVER w AS to_version
  FROM first_seen
  WINDOW w AS (PARTITION BY day, user_name, app, channel ORDER BY first_pos)
  QUALIFY to_version IS NOT NULL
)"""

LOAD_APP_UPGRADES_SQL = f"""WITH {LAUNCHES_CTE}
SELECT file, line_no, day, user_name, app, channel, city, version_text, version FROM launches"""

VERSION_SPAN_SQL = f"""WITH {LAUNCHES_CTE}
SELECT day, user_name, app, channel, min(version) AS min_version, max(version) AS max_version
FROM launches GROUP BY day, user_name, app, channel HAVING min(version) < max(version)"""

VERSION_TRANSITIONS_SQL = f"""WITH {LAUNCHES_CTE}
SELECT day, user_name, app, channel, step, from_version, to_version FROM pairs"""

TRANSITIONS_BY_CHANNEL_SQL = f"""WITH {LAUNCHES_CTE}
SELECT app, channel, from_version, to_version,
       CASE WHEN to_version > from_version THEN 'up' ELSE 'down' END AS direction, count(*) AS moves
FROM pairs GROUP BY app, channel, from_version, to_version"""

APP_VERSION_ADOPTION_SQL = f"""WITH {LAUNCHES_CTE}
SELECT day, app, version, count(DISTINCT user_name) AS users, count(*) AS launches
FROM launches GROUP BY day, app, version"""

LATEST_APP_VERSIONS_MERGE_SQL = f"""WITH {LAUNCHES_CTE}
SELECT user_name, app, arg_max(channel, (day, file, line_no)) AS channel,
       arg_max(version_text, (day, file, line_no)) AS version_text,
       arg_max(version, (day, file, line_no)) AS version,
       arg_max(day, (day, file, line_no)) AS last_day
FROM launches GROUP BY user_name, app"""

APP_VERSION_HISTORY_SQL = f"""WITH {LAUNCHES_CTE},
daily AS (SELECT user_name, app, day, arg_max(version, (file, line_no)) AS version FROM launches GROUP BY ALL),
marked AS (SELECT *, lag(version) OVER (PARTITION BY user_name, app ORDER BY day COLLATE "C") AS before FROM daily)
SELECT user_name, app, version, day AS valid_from, lead(day) OVER (PARTITION BY user_name, app ORDER BY day COLLATE "C") AS valid_to
FROM marked WHERE before IS DISTINCT FROM version"""
