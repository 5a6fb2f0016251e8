"""Reference SQL (DuckDB dialect) for the member and viewing jobs."""

from __future__ import annotations

# Member and viewing lines with enough fields, all as text.
PEOPLE_CTE = r"""
member_fields AS (SELECT file, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM members),
people AS (SELECT file, line_no, f[1] AS id, f[2] AS age, f[3] AS name FROM member_fields WHERE len(f) >= 3),
viewing_fields AS (SELECT file, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM watch_log),
seen AS (SELECT file, line_no, f[1] AS id, f[2] AS year, f[3] AS month, f[4] AS movie
         FROM viewing_fields WHERE len(f) >= 4)"""

LOAD_MEMBERS_SQL = f"WITH {PEOPLE_CTE} SELECT file, line_no, id, age, name FROM people"

LOAD_VIEWINGS_SQL = f"WITH {PEOPLE_CTE} SELECT file, line_no, id, year, month, movie FROM seen"

MEMBERS_JOIN_VIEWINGS_SQL = f"""WITH {PEOPLE_CTE}
SELECT p.id, p.age, p.name, s.year, s.month, s.movie FROM people p JOIN seen s ON p.id = s.id"""

MEMBERS_LEFT_JOIN_VIEWINGS_SQL = f"""WITH {PEOPLE_CTE}
SELECT p.id, p.age, p.name, s.year, s.month, s.movie FROM people p LEFT JOIN seen s ON p.id = s.id"""

MEMBERS_RIGHT_JOIN_VIEWINGS_SQL = f"""WITH {PEOPLE_CTE}
SELECT s.id, p.age, p.name, s.year, s.month, s.movie FROM people p RIGHT JOIN seen s ON p.id = s.id"""

MEMBERS_VIEWINGS_COGROUP_SQL = f"""WITH {PEOPLE_CTE},
ids AS (SELECT id FROM people UNION SELECT id FROM seen),
m AS (SELECT id, list_sort(list({{'age': age, 'name': name}})) AS members FROM people GROUP BY id),
v AS (SELECT id, list_sort(list({{'year': year, 'month': month, 'movie': movie}})) AS viewings FROM seen GROUP BY id)
SELECT ids.id, coalesce(m.members, []) AS members, coalesce(v.viewings, []) AS viewings
FROM ids LEFT JOIN m USING (id) LEFT JOIN v USING (id)"""

USER_VIEWING_HISTORY_SQL = f"""WITH {PEOPLE_CTE},
h AS (
  SELECT id, string_agg('(' || year || ',' || month || ',' || movie || ')', ', '
                        ORDER BY year COLLATE "C", file COLLATE "C", line_no) AS history
  FROM seen GROUP BY id)
SELECT DISTINCT p.id, p.age, p.name, coalesce(h.history, '(null,null,null)') AS history
FROM people p LEFT JOIN h ON p.id = h.id"""

USER_VIEWING_HISTORY_FULL_SQL = r"""WITH
m AS (SELECT split_part(line, ' ', 1) AS id, substr(line, strpos(line, ' ') + 1) AS rest FROM members WHERE strpos(line, ' ') > 0),
v AS (SELECT file, line_no, split_part(line, ' ', 1) AS id, substr(line, strpos(line, ' ') + 1) AS rest
      FROM watch_log WHERE strpos(line, ' ') > 0),
mp AS (SELECT id, list_sort(list(rest)) AS profiles FROM m GROUP BY id),
vh AS (SELECT id, string_agg(rest, ' ' ORDER BY TRY_CAST(split_part(rest, ' ', 1) AS INT) NULLS LAST, file COLLATE "C", line_no) AS history
       FROM v GROUP BY id),
ids AS (SELECT id FROM m UNION SELECT id FROM v)
SELECT ids.id, coalesce(mp.profiles, []) AS profiles, coalesce(vh.history, 'null null null') AS history
FROM ids LEFT JOIN mp USING (id) LEFT JOIN vh USING (id)"""

TOP_MOVIES_PER_YEAR_SQL = f"""WITH {PEOPLE_CTE},
counts AS (SELECT year, movie, count(*) AS views FROM seen GROUP BY year, movie)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY views DESC, movie COLLATE "C") AS INT) AS rank, movie, views
FROM counts QUALIFY rank <= 3"""
