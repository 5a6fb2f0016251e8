"""Reference SQL (DuckDB dialect) for the teacher-visit jobs."""

from __future__ import annotations

# Kept visits once per (file, line_no) and their counts per subject and teacher.
VISITS_CTE = r"""
visit_fields AS (
  SELECT file, line_no, string_split(regexp_replace(line, '/+$', ''), '/') AS f FROM teacher_visits
),
visits AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, split_part(f[3], '.', 1) AS subject, f[4] AS teacher
  FROM visit_fields WHERE len(f) >= 4 AND f[4] <> ''
),
counts AS (SELECT subject, teacher, count(*) AS visits FROM visits GROUP BY subject, teacher)"""

LOAD_TEACHER_VISITS_SQL = f"WITH {VISITS_CTE} SELECT file, line_no, subject, teacher FROM visits"

TEACHER_VISIT_COUNTS_SQL = f"WITH {VISITS_CTE} SELECT subject, teacher, visits FROM counts"

TOP_TEACHERS_PER_SUBJECT_SQL = f"""WITH {VISITS_CTE}
SELECT subject, CAST(row_number() OVER (PARTITION BY subject ORDER BY visits DESC, teacher COLLATE "C") AS INT) AS rank,
       teacher, visits
FROM counts QUALIFY rank <= 2"""

TOP_TEACHERS_OF_SUBJECT_SQL = f"""WITH {VISITS_CTE}
SELECT CAST(row_number() OVER (ORDER BY visits DESC, teacher COLLATE "C") AS INT) AS rank, teacher, visits
FROM counts WHERE subject = 'bigdata' QUALIFY rank <= 2"""

TEACHER_RANKING_OVERALL_SQL = f"""WITH {VISITS_CTE}
SELECT row_number() OVER (ORDER BY visits DESC, subject COLLATE "C", teacher COLLATE "C") AS rank, subject, teacher, visits
FROM counts"""

VISITS_WRITTEN_BY_SUBJECT_SQL = TEACHER_VISIT_COUNTS_SQL

SUBJECT_VISIT_TOTALS_SQL = f"""WITH {VISITS_CTE}
SELECT subject, count(*) AS visits, count(DISTINCT teacher) AS teachers,
       count(*) / sum(count(*)) OVER () AS share
FROM visits GROUP BY subject"""

DAILY_VISITS_BY_SUBJECT_SQL = f"""WITH {VISITS_CTE}
SELECT CAST(regexp_extract(file, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE) AS day, subject,
       count(*) AS visits
FROM visits GROUP BY 1, 2"""
