"""Reference SQL (DuckDB dialect) for the game-log jobs."""

from __future__ import annotations

# Game lines with their first failing rule, and kept events once per (file, line_no).
GAME_CTE = r"""
game_fields AS (
  SELECT file, line_no, string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM game_log
),
game_times AS (
  SELECT file, line_no, f,
         regexp_extract(f[2], '^([0-9]{1,4})年([0-9]{1,2})月([0-9]{1,2})日,.*,([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                        ['y', 'mo', 'd', 'h', 'mi', 's']) AS t
  FROM game_fields
),
game_checked AS (
  SELECT file, line_no, f,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS INT) END AS log_type,
         CASE WHEN t.y <> '' AND CAST(t.s AS INT) < 60
              THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(t.y AS INT), CAST(t.mo AS INT),
                                       CAST(t.d AS INT), CAST(t.h AS INT), CAST(t.mi AS INT), CAST(t.s AS INT)),
                                '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM game_times
),
game_rows AS (
  SELECT *, CASE WHEN len(f) <> 9 THEN 'field_count' WHEN log_type IS NULL THEN 'log_type'
                 WHEN event_time IS NULL THEN 'time' END AS reason
  FROM game_checked
),
events AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, log_type, event_time, f[3] AS ip, f[4] AS role_name,
         f[5] AS role_class, f[6] AS gender,
         CASE WHEN regexp_full_match(f[7], '[-+]?[0-9]+') THEN TRY_CAST(f[7] AS INT) END AS level,
         CASE WHEN regexp_full_match(f[8], '[-+]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS ingots
  FROM game_rows WHERE reason IS NULL
),
regs AS (SELECT CAST(event_time AS DATE) AS d, role_name, role_class FROM events WHERE log_type = 1),
logins AS (SELECT CAST(event_time AS DATE) AS d, role_name, role_class FROM events WHERE log_type = 2),
new_users AS (SELECT d, count(*) AS n FROM regs GROUP BY d)"""

FILE_DAY = r"CAST(regexp_extract(file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE)"

LOAD_GAME_EVENTS_SQL = f"""WITH {GAME_CTE}
SELECT file, line_no, log_type, event_time, ip, role_name, role_class, gender, level, ingots FROM events"""

GAME_QUARANTINE_REPORT_SQL = f"""WITH {GAME_CTE},
dropped AS (SELECT DISTINCT ON (file, line_no) file, line_no, reason FROM game_rows WHERE reason IS NOT NULL)
SELECT {FILE_DAY} AS file_day, reason, count(*) AS lines FROM dropped GROUP BY 1, 2"""

DAILY_NEW_PLAYERS_SQL = f"""WITH {GAME_CTE} SELECT d AS day, n AS new_users FROM new_users"""

NEXT_DAY_RETENTION_SQL = f"""WITH {GAME_CTE},
kept AS (
  SELECT r.d, count(*) AS k
  FROM (SELECT DISTINCT d, role_name FROM regs) r
  WHERE EXISTS (SELECT 1 FROM logins l WHERE l.role_name = r.role_name AND l.d = r.d + 1)
  GROUP BY r.d)
SELECT u.d AS day, u.n AS new_users, coalesce(k.k, 0) AS retained, coalesce(k.k, 0) / u.n AS rate
FROM new_users u LEFT JOIN kept k USING (d)"""

RETENTION_BY_ROLE_CLASS_SQL = f"""WITH {GAME_CTE},
kept AS (
  SELECT r.d, count(*) AS k
  FROM (SELECT DISTINCT d, role_name, role_class FROM regs) r
  WHERE EXISTS (SELECT 1 FROM logins l WHERE l.role_name = r.role_name AND l.role_class = r.role_class
                AND l.d = r.d + 1)
  GROUP BY r.d)
SELECT u.d AS day, u.n AS new_users, coalesce(k.k, 0) AS retained, coalesce(k.k, 0) / u.n AS rate
FROM new_users u LEFT JOIN kept k USING (d)"""

RETAINED_PLAYER_NAMES_SQL = f"""WITH {GAME_CTE}
SELECT DISTINCT r.d AS day, r.role_name FROM regs r
WHERE EXISTS (SELECT 1 FROM logins l WHERE l.role_name = r.role_name AND l.d = r.d + 1)"""

RETENTION_CURVE_SQL = f"""WITH {GAME_CTE},
cohorts AS (SELECT DISTINCT d, role_name FROM regs),
sizes AS (SELECT d, count(*) AS cohort_size FROM cohorts GROUP BY d),
grid AS (SELECT d, cohort_size, CAST(n AS INT) AS n FROM sizes, range(1, 8) t(n)),
counted AS (
  SELECT g.d, g.n, g.cohort_size,
         (SELECT count(*) FROM cohorts c WHERE c.d = g.d
            AND EXISTS (SELECT 1 FROM logins l WHERE l.role_name = c.role_name AND l.d = g.d + g.n)) AS retained
  FROM grid g)
SELECT d AS cohort_day, n, cohort_size, retained, retained / cohort_size AS rate FROM counted"""

PLAYER_EVENTS_BETWEEN_SQL = f"""WITH {GAME_CTE}
SELECT file, line_no, event_time, role_name, role_class, ingots FROM events
WHERE log_type = 12 AND event_time >= TIMESTAMP '2024-03-01 00:00:00' AND event_time < TIMESTAMP '2024-03-08 00:00:00'"""

DAILY_ACTIVE_PLAYERS_SQL = f"""WITH {GAME_CTE}
SELECT d AS day, count(DISTINCT role_name) AS active_players, count(*) AS logins FROM logins GROUP BY d"""

LATE_GAME_EVENTS_SQL = f"""WITH {GAME_CTE}
SELECT file, line_no, event_time, {FILE_DAY} AS file_day,
       CAST({FILE_DAY} - CAST(event_time AS DATE) AS INT) AS lag_days
FROM events WHERE CAST(event_time AS DATE) < {FILE_DAY}"""

ROLE_IP_LISTS_SQL = f"""WITH {GAME_CTE}
SELECT role_name, list_sort(list_distinct(list(ip))) AS ips, count(*) AS events FROM events GROUP BY role_name"""

INGOTS_BY_CLASS_DAILY_SQL = f"""WITH {GAME_CTE}
SELECT CAST(event_time AS DATE) AS day, role_class, count(*) AS purchases, CAST(sum(ingots) AS BIGINT) AS ingots
FROM events WHERE log_type = 12 GROUP BY 1, 2"""

SHARED_IP_PLAYER_GROUPS_SQL = f"""WITH RECURSIVE {GAME_CTE},
links AS (
  SELECT DISTINCT role_name, ip FROM events
  WHERE log_type <> 0 AND role_name IS NOT NULL
    AND regexp_full_match(ip, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
    AND list_max(list_transform(string_split(ip, '.'), lambda o: CAST(o AS INT))) <= 255),
pairs AS (SELECT DISTINCT a.role_name AS src, b.role_name AS dst FROM links a JOIN links b ON a.ip = b.ip),
reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src),
groups AS (SELECT src AS role_name, min(dst COLLATE "C") AS group_id FROM reach GROUP BY src)
SELECT role_name, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""

PLAYER_SESSIONS_SQL = f"""WITH {GAME_CTE},
ordered AS (
  SELECT role_name, log_type, event_time,
         lead(log_type) OVER w AS next_type, lead(event_time) OVER w AS next_time
  FROM events WHERE log_type IN (2, 3) AND role_name IS NOT NULL
  WINDOW w AS (PARTITION BY role_name ORDER BY event_time, file COLLATE "C", line_no))
SELECT role_name, event_time AS login_time, next_time AS logout_time,
       CAST(date_diff('second', event_time, next_time) AS BIGINT) AS seconds
FROM ordered WHERE log_type = 2 AND next_type = 3"""

DAILY_EVENTS_BY_TYPE_SQL = f"""WITH {GAME_CTE}
SELECT CAST(event_time AS DATE) AS day, log_type, count(*) AS events FROM events GROUP BY 1, 2"""

PLAYER_VALUE_BY_COHORT_SQL = f"""WITH {GAME_CTE},
cohorts AS (SELECT DISTINCT d, role_name FROM regs),
sizes AS (SELECT d, count(*) AS cohort_size FROM cohorts GROUP BY d),
buys AS (SELECT CAST(event_time AS DATE) AS bought, role_name, ingots FROM events WHERE log_type = 12),
grid AS (SELECT d, cohort_size, CAST(n AS INT) AS n FROM sizes, range(8) AS days(n)),
found AS (
  SELECT g.d, g.n, count(DISTINCT b.role_name) AS payers, coalesce(sum(b.ingots), 0) AS ingots
  FROM grid g JOIN cohorts c ON c.d = g.d
  LEFT JOIN buys b ON b.role_name = c.role_name AND b.bought BETWEEN g.d AND g.d + g.n
  GROUP BY 1, 2
)
SELECT d AS cohort_day, n, cohort_size, payers, CAST(ingots AS BIGINT) AS ingots, ingots / CAST(cohort_size AS DOUBLE) AS ingots_per_player
FROM grid JOIN found USING (d, n)"""
