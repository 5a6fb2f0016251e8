"""Ad-impression jobs: keyword credits, per-ad totals, CTR and seeded sums.

Ad lines are ``ad_id,kw1|kw2|...,impressions,clicks``, once per ``(file,
line_no)``.  A line's full counts are credited to every keyword it lists
(a keyword listed twice is credited twice); counts are never split.  A
few ads are heavy, so every per-ad aggregate relies on map-side partial
aggregation, which sends one partial row per ad and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens.operators.grouping import observe_totals, seeded_sum, seeded_sum_by_key
from loglens.operators.ranking import top_k
from loglens.sources.logs import AD_COLUMNS, kept, load, parse_ad_impressions
from loglens.session import new_output_folder
from loglens.sources.raw import once_per_line, read_table
from loglens.sources.sinks import report_target

METRICS = ["lines_read", "lines_kept", "lines_rejected", "impressions"]


def ad_lines(ad_table: DataFrame, columns: list[str]) -> DataFrame:
    """Kept ad lines once per line, with ``columns``."""
    return kept(parse_ad_impressions(ad_table), columns)


def _ads(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return ad_lines(read_table(spark, tables_dir, "ad_impressions"), columns)


def keyword_rows(ads: DataFrame) -> DataFrame:
    """One row per keyword occurrence with its 1-based position and the line's counts."""
    return ads.select(
        "file", "line_no", F.posexplode("keywords").alias("pos", "keyword"), "ad_id", "impressions", "clicks"
    ).select("file", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "ad_id", "keyword", "impressions", "clicks")


def load_ad_impressions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ad lines with their keyword list; rejects go to a quarantine."""
    loaded = load(parse_ad_impressions(read_table(spark, tables_dir, "ad_impressions")), AD_COLUMNS)
    return loaded.write(out_dir or new_output_folder(spark, "ad-impressions"))


def ad_keyword_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per keyword occurrence of each ad line."""
    return keyword_rows(_ads(spark, tables_dir, ["ad_id", "keywords", "impressions", "clicks"]))


def keyword_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions and clicks per ad and keyword, each line's counts credited in full."""
    rows = ad_keyword_rows(spark, tables_dir)
    return rows.groupBy("ad_id", "keyword").agg(
        F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicks").cast("bigint").alias("clicks")
    )


def ad_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, impressions and clicks per ad, each line once."""
    ads = _ads(spark, tables_dir, ["ad_id", "impressions", "clicks"])
    return ads.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )


def _keyword_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ad_keyword_rows(spark, tables_dir)
    return rows.groupBy("keyword").agg(
        F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicks").cast("bigint").alias("clicks")
    )


def keyword_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate per keyword over all ads; null when never shown."""
    sums = _keyword_sums(spark, tables_dir)
    ctr = F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")).cast("double")
    return sums.select("keyword", "impressions", "clicks", ctr.alias("ctr"))


def top_keywords_by_clicks(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keywords with the most clicks, then impressions, then name."""
    order = [F.col("clicks").desc(), F.col("impressions").desc(), F.col("keyword").asc()]
    top = top_k(_keyword_sums(spark, tables_dir), order, k)
    return top.select(F.col("rank").cast("int"), "keyword", "clicks", "impressions")


def seeded_total(spark: SparkSession, tables_dir: str, seed: int = 10) -> DataFrame:
    """Sum of impressions plus ``seed`` per file holding kept lines, plus one merge seed."""
    return seeded_sum(_ads(spark, tables_dir, ["impressions"]), "impressions", seed, "file")


def seeded_total_by_ad(spark: SparkSession, tables_dir: str, seed: int = 10) -> DataFrame:
    """Per ad, sum of impressions plus ``seed`` per file holding that ad."""
    return seeded_sum_by_key(_ads(spark, tables_dir, ["ad_id", "impressions"]), ["ad_id"], "impressions", seed, "file")


def ad_load_metrics(
    spark: SparkSession, tables_dir: str, observation: Observation | None = None, target=None, out_dir: str | None = None
) -> DataFrame:
    """Load ad lines and report side totals of the same pass.

    The typed lines are written to ``out_dir`` (by default a new folder
    under the checkpoint root) and returned as written.  The totals of that
    pass, ``lines_read`` (distinct lines), ``lines_kept``,
    ``lines_rejected`` and ``impressions``, are appended as one record to
    report table ``ad_load_metrics`` and stay readable in ``observation``.

    The observed query runs in a sibling session of ``spark`` (same
    cluster and tables): once a session has observed metrics, Spark 4.1
    cannot serialise the prediction closures of fitted ``pyspark.ml``
    models in that session, so keeping observations apart lets the
    caller's session go on to score models.
    """
    side = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            side.conf.set(key, value)
    parsed = parse_ad_impressions(read_table(side, tables_dir, "ad_impressions"))
    once = once_per_line(parsed.select(*AD_COLUMNS, F.col("reason").isNull().alias("_kept")))
    totals = observation or Observation("ad_load_metrics")
    watched = observe_totals(
        once,
        totals,
        lines_read=F.count(F.lit(1)),
        lines_kept=F.count_if("_kept"),
        lines_rejected=F.count_if(~F.col("_kept")),
        impressions=F.coalesce(F.sum(F.when(F.col("_kept"), F.col("impressions"))), F.lit(0)).cast("bigint"),
    )
    rows = watched.where("_kept").select(*AD_COLUMNS)
    path = out_dir or new_output_folder(spark, "ad-load")
    rows.write.parquet(path)
    record = spark.createDataFrame([tuple(totals.get[name] for name in METRICS)], ", ".join(f"{m} bigint" for m in METRICS))
    report_target(spark, target).append(record, "ad_load_metrics", ", ".join(f"{m} BIGINT" for m in METRICS))
    return spark.read.schema(rows.schema).parquet(path)
