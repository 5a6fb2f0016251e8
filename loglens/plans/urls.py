"""URL re-categorisation jobs: catalogue hosts keyed by MD5, joined to a category database.

Catalogue lines are ``http://<host>\\t#\\t<old category>``; the key is the
first 14 lower-case hex digits of the MD5 of the host's UTF-8 bytes.
Database lines are fixed width: a 14-character key, then the untrimmed
new category.  Keys compare exactly (case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.logs import URL_CATALOG_COLUMNS, URL_DB_COLUMNS, load, parse_url_catalog, parse_url_db
from loglens.sources.raw import read_table


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept catalogue lines (a building block of the jobs below)."""
    return load(parse_url_catalog(read_table(spark, tables_dir, "url_catalog")), URL_CATALOG_COLUMNS, dedup=False).rows


def category_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept category database lines (a building block of the jobs below)."""
    return load(parse_url_db(read_table(spark, tables_dir, "url_db")), URL_DB_COLUMNS, dedup=False).rows


def load_url_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines keyed by the MD5 prefix of their host."""
    return catalog(spark, tables_dir)


def load_url_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database lines as a 14-character key and the untrimmed new category."""
    return category_db(spark, tables_dir)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = catalog(spark, tables_dir).select("url_key", "old_type")
    db = category_db(spark, tables_dir).select("url_key", "new_type")
    return cat.join(db, "url_key", "inner")


def url_recategorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new category of each catalogued URL, once per matching database line."""
    return _pairs(spark, tables_dir).select("url_key", "new_type")


def url_old_category_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old category of each catalogued URL, once per matching database line."""
    return _pairs(spark, tables_dir).select("url_key", "old_type")


def unmatched_catalog_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines whose key the database does not hold."""
    db_keys = category_db(spark, tables_dir).select("url_key")
    return catalog(spark, tables_dir).join(db_keys, "url_key", "left_anti").select(*URL_CATALOG_COLUMNS)


def category_change_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching pairs per (old category, new category)."""
    return _pairs(spark, tables_dir).groupBy("old_type", "new_type").agg(F.count(F.lit(1)).alias("urls"))


def url_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database keys with more than one distinct category."""
    per = category_db(spark, tables_dir).groupBy("url_key").agg(
        F.sort_array(F.collect_set("new_type")).alias("types"), F.count(F.lit(1)).alias("lines")
    )
    return per.where(F.size("types") >= 2)
