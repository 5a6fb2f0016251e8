"""Visit, member/viewing and URL jobs against reference SQL, plus edge cases."""

from __future__ import annotations

import os

import pytest

from loglens.plans import history, history_sql, urls, urls_sql, visits, visits_sql
from loglens.sources.logs import parse_teacher_visits, parse_url_catalog, parse_url_db
from tests.oracle import assert_same_rows, spark_rows

CASES = [
    (visits.load_teacher_visits, visits_sql.LOAD_TEACHER_VISITS_SQL, False),
    (visits.teacher_visit_counts, visits_sql.TEACHER_VISIT_COUNTS_SQL, False),
    (visits.top_teachers_per_subject, visits_sql.TOP_TEACHERS_PER_SUBJECT_SQL, False),
    (visits.top_teachers_of_subject, visits_sql.TOP_TEACHERS_OF_SUBJECT_SQL, False),
    (visits.teacher_ranking_overall, visits_sql.TEACHER_RANKING_OVERALL_SQL, False),
    (visits.visits_written_by_subject, visits_sql.VISITS_WRITTEN_BY_SUBJECT_SQL, False),
    (visits.subject_visit_totals, visits_sql.SUBJECT_VISIT_TOTALS_SQL, False),
    (visits.daily_visits_by_subject, visits_sql.DAILY_VISITS_BY_SUBJECT_SQL, False),
    (history.load_members, history_sql.LOAD_MEMBERS_SQL, False),
    (history.load_viewings, history_sql.LOAD_VIEWINGS_SQL, False),
    (history.members_join_viewings, history_sql.MEMBERS_JOIN_VIEWINGS_SQL, False),
    (history.members_left_join_viewings, history_sql.MEMBERS_LEFT_JOIN_VIEWINGS_SQL, False),
    (history.members_right_join_viewings, history_sql.MEMBERS_RIGHT_JOIN_VIEWINGS_SQL, False),
    (history.members_viewings_cogroup, history_sql.MEMBERS_VIEWINGS_COGROUP_SQL, False),
    (history.user_viewing_history, history_sql.USER_VIEWING_HISTORY_SQL, False),
    (history.user_viewing_history_full, history_sql.USER_VIEWING_HISTORY_FULL_SQL, False),
    (history.top_movies_per_year, history_sql.TOP_MOVIES_PER_YEAR_SQL, False),
    (urls.load_url_catalog, urls_sql.LOAD_URL_CATALOG_SQL, False),
    (urls.load_url_db, urls_sql.LOAD_URL_DB_SQL, False),
    (urls.url_recategorize, urls_sql.URL_RECATEGORIZE_SQL, False),
    (urls.url_old_category_matches, urls_sql.URL_OLD_CATEGORY_MATCHES_SQL, False),
    (urls.unmatched_catalog_urls, urls_sql.UNMATCHED_CATALOG_URLS_SQL, False),
    (urls.category_change_matrix, urls_sql.CATEGORY_CHANGE_MATRIX_SQL, False),
    (urls.url_key_conflicts, urls_sql.URL_KEY_CONFLICTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql, ordered)


def _lines(spark, lines, file="x/2024-03-01/f.log"):
    return spark.createDataFrame([(file, i + 1, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")


def test_visit_url_rules(spark):
    # Made-up log lines for the test, malformed ones included on purpose.
    lines = [
        "http://bigdata.example.edu/laoqin",
        "https://Bigdata.example.edu/laoqin?src=ad",
        "http://bigdata.example.edu/laoqin/",
        "http://bigdata.example.edu/laoqin/deeper/path",
        "http://bigdata.example.edu/",
        "-",
        "http://nodots/t",
    ]
    rows = parse_teacher_visits(_lines(spark, lines)).orderBy("line_no").collect()
    got = [(r.subject, r.teacher) if r.reason is None else r.reason for r in rows]
    assert got == [
        ("bigdata", "laoqin"),
        ("Bigdata", "laoqin?src=ad"),
        ("bigdata", "laoqin"),
        ("bigdata", "laoqin"),
        "field_count",
        "field_count",
        ("nodots", "t"),
    ]


def test_url_keys_and_fixed_width(spark):
    # Made-up log lines for the test, malformed ones included on purpose.
    cat = parse_url_catalog(_lines(spark, ["http://www.a.example.org\t#\t12\r", "http://www.a.example.org # 12", "http://H.example.org/path\t#\t13"]))
    rows = cat.orderBy("line_no").collect()
    import hashlib

    assert rows[0].url_key == hashlib.md5(b"www.a.example.org").hexdigest()[:14]
    assert rows[0].old_type == "12"
    assert rows[1].reason == "field_count"
    assert rows[2].host == "H.example.org"
    db = parse_url_db(_lines(spark, ["0123456789abcdTYPE  \r", "0123456789abcd", "0123456789ABCDx"])).orderBy("line_no").collect()
    assert (db[0].url_key, db[0].new_type) == ("0123456789abcd", "TYPE  ")
    assert db[1].reason == "short_line"
    assert db[2].url_key == "0123456789ABCD"


def test_history_sorts_years_as_text_and_as_numbers(spark, scratch_dir):
    # Made-up log lines for the test, malformed ones included on purpose.
    _lines(spark, ["u3 30 n3", "u4 40 n4"], "members/m.txt").write.parquet(f"{scratch_dir}/members.parquet")
    _lines(spark, ["u3 2017 1 m3", "u3 999 5 m9", "u3 2012 3 m5", "u9 2014 2 m4"], "viewings/v.txt").write.parquet(
        f"{scratch_dir}/watch_log.parquet"
    )
    hist = {r.id: r.history for r in history.user_viewing_history(spark, scratch_dir).collect()}
    assert hist == {"u3": "(2012,3,m5), (2017,1,m3), (999,5,m9)", "u4": "(null,null,null)"}
    full = {r.id: (r.profiles, r.history) for r in history.user_viewing_history_full(spark, scratch_dir).collect()}
    assert full["u3"] == (["30 n3"], "999 5 m9 2012 3 m5 2017 1 m3")
    assert full["u9"] == ([], "2014 2 m4")
    assert full["u4"] == (["40 n4"], "null null null")


def test_visits_written_one_folder_per_subject(spark, scratch_dir):
    # Made-up visits; one subject is empty, one looks like a number.
    urls = ["http:///t", "http://007.example.edu/b", "http://007.example.edu/a", "http://007.example.edu/b", "http://x.example.edu/c"]
    lines = [("visits/2024-03-01/w.log", n, url) for n, url in enumerate(urls, 1)]
    spark.createDataFrame(lines, "file string, line_no long, line string").write.parquet(f"{scratch_dir}/teacher_visits.parquet")
    out = os.path.join(scratch_dir, "by_subject")
    rows = spark_rows(visits.visits_written_by_subject(spark, scratch_dir, out))
    assert sorted(rows) == [("", "t", 1), ("007", "a", 1), ("007", "b", 2), ("x", "c", 1)]
    assert sorted(d for d in os.listdir(out) if "=" in d) == ["folder=subject-", "folder=subject-007", "folder=subject-x"]
    assert sorted(spark_rows(spark.read.parquet(out).drop("folder"))) == sorted(rows)
    files = sorted(name for name in os.listdir(f"{out}/folder=subject-007") if name.endswith(".parquet"))
    teachers = [r.teacher for name in files for r in spark.read.parquet(f"{out}/folder=subject-007/{name}").collect()]
    assert teachers == ["b", "a"]
    with pytest.raises(Exception):
        visits.visits_written_by_subject(spark, scratch_dir, out)
