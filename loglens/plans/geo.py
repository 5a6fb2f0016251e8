"""IP geolocation jobs over the access log and the IP rule file.

Rules: ``ip_ranges`` lines become well-formed ``(lo, hi, province,
city)`` rules; identical rules count once, and a rule sharing an address
with a different rule is rejected together with it, leaving disjoint
accepted rules.  Hits: each ``access_hits`` line with a valid IPv4 client
address, once per ``(file, line_no)``.  A hit's location is its covering
accepted rule, or ``unknown``.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  The
rule table is a small reference file: after a row-count check its
bucketed form is broadcast, so locating hits is a map-side hash probe
and aggregations shuffle only partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.dates import full_hour
from loglens.operators.grouping import approx_distinct
from loglens.operators.ranges import (
    DEFAULT_BUCKET_BITS,
    bucket_rows,
    explode_buckets,
    flag_overlaps,
    merge_adjacent,
    overlapping_pairs,
    range_gaps,
    range_join,
    range_lookup,
)
from loglens.operators.ranking import top_n_per_group
from loglens.operators.sql import run_sql
from loglens.sources.logs import (
    ACCESS_HIT_COLUMNS,
    IP_RULE_COLUMNS,
    Loaded,
    kept,
    load,
    parse_access_hits,
    parse_ip_rules,
    well_formed,
)
from loglens.session import durable, new_output_folder
from loglens.sources.raw import once_per_line, read_table
from loglens.sources.sinks import publish, report_target

RULE_KEY = ["lo", "hi", "province", "city"]
UNKNOWN = "unknown"


# --- building blocks -------------------------------------------------------


def well_formed_rules(rule_lines: DataFrame) -> DataFrame:
    """Distinct well-formed rules ``(lo, hi, province, city)``, overlaps kept."""
    return well_formed(parse_ip_rules(rule_lines)).select(*RULE_KEY).distinct()


def accepted_rules(rule_lines: DataFrame) -> DataFrame:
    """Disjoint rules: well-formed rules that overlap no other rule."""
    return disjoint_rules(well_formed(parse_ip_rules(rule_lines)).select(*RULE_KEY))


def disjoint_rules(rules: DataFrame) -> DataFrame:
    """Those of ``rules`` that overlap no other rule, each once."""
    flags = flag_overlaps(rules, ["province", "city"])
    return flags.where(~F.col("overlaps")).select(*RULE_KEY)


def load_rules(rule_lines: DataFrame) -> Loaded:
    """Accepted rules as typed rows; the quarantine adds lines of overlapping rules."""
    parsed = parse_ip_rules(rule_lines)
    flags = flag_overlaps(well_formed(parsed).select(*RULE_KEY), ["province", "city"])
    flagged = parsed.join(flags, RULE_KEY, "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("overlaps"), F.lit("overlap")))
    )
    return load(flagged, IP_RULE_COLUMNS, dedup=False)


def valid_hits(hit_lines: DataFrame, columns: list[str], once: bool = True) -> DataFrame:
    """Hits with a valid client address and ``columns``; once per line unless repeats do no harm (``once=False``)."""
    return kept(parse_access_hits(hit_lines), columns, once)


def locate(facts: DataFrame, rule_lines: DataFrame, point: str = "ip_num") -> DataFrame:
    """Add ``province`` and ``city`` of the covering accepted rule, else ``unknown``.

    The rule file is parsed once.  The broadcast size of the accepted rules
    is bounded by that of the well-formed rules, a superset.
    """
    rules = durable(well_formed_rules(rule_lines))
    return range_lookup(facts, disjoint_rules(rules), point, ["province", "city"], UNKNOWN, row_bound=bucket_rows(rules))


def with_coordinates(facts: DataFrame, rule_lines: DataFrame, point: str = "ip_num") -> DataFrame:
    """``facts`` whose address has a place, with its ``longitude`` and ``latitude`` in degrees.

    The place is that of the covering accepted rule.  A rule whose lines
    lack a coordinate or name different ones has no place.
    """
    rules = durable(well_formed(parse_ip_rules(rule_lines)).select(*RULE_KEY, "longitude", "latitude").distinct())
    places = rules.groupBy(*RULE_KEY).agg(
        F.count(F.lit(1)).alias("_places"), F.first("longitude").alias("longitude"), F.first("latitude").alias("latitude")
    )
    places = places.where((F.col("_places") == 1) & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    known = disjoint_rules(rules.select(*RULE_KEY)).join(places, RULE_KEY).select("lo", "hi", "longitude", "latitude")
    return range_join(facts, known, point, row_bound=bucket_rows(rules)).drop("lo", "hi")


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "access_hits"), read_table(spark, tables_dir, "ip_ranges")


# --- loaders ---------------------------------------------------------------


def load_ip_ranges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated, disjoint IP rules; rejects go to a quarantine table.

    The accepted rules (one row per distinct rule) and the quarantine
    (``file, line_no, reason``, overlapping rules included) are written as
    tables under ``out_dir``, by default a new folder under the checkpoint
    root; the rules are returned as written.
    """
    loaded = load_rules(read_table(spark, tables_dir, "ip_ranges"))
    root = (out_dir or new_output_folder(spark, "ip-rules")).rstrip("/")
    loaded.rows.select(*RULE_KEY).distinct().write.mode("errorifexists").parquet(f"{root}/rules")
    loaded.rejects.write.mode("errorifexists").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/rules")


def load_access_hits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per access line with a valid IPv4 client address."""
    loaded = load(parse_access_hits(read_table(spark, tables_dir, "access_hits")), ACCESS_HIT_COLUMNS)
    return loaded.write(out_dir or new_output_folder(spark, "access-hits"))


def dedup_access_hits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw access log with repeated landings removed, one row per line."""
    raw = read_table(spark, tables_dir, "access_hits")
    rows = once_per_line(raw.select("file", "line_no", "received_at", "line"))
    target = out_dir or new_output_folder(spark, "access-hits-once")
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# --- rule-file quality -----------------------------------------------------


def ip_range_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of distinct well-formed rules whose ranges intersect."""
    rules = well_formed_rules(read_table(spark, tables_dir, "ip_ranges"))
    return overlapping_pairs(rules, ["province", "city"])


def ip_range_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal address runs covered by no accepted rule."""
    return range_gaps(accepted_rules(read_table(spark, tables_dir, "ip_ranges")))


def merged_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rules with touching same-place neighbours merged into one range."""
    return merge_adjacent(accepted_rules(read_table(spark, tables_dir, "ip_ranges")), ["province", "city"])


# --- per-hit lookups -------------------------------------------------------


def hit_province_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid hit with the province and city of its address, or unknown."""
    hits, rules = _tables(spark, tables_dir)
    located = locate(valid_hits(hits, ["ip_num"]), rules)
    return located.select("file", "line_no", "ip_num", "province", "city")


def hits_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner range join of valid hits to every well-formed covering rule."""
    hits, rule_lines = _tables(spark, tables_dir)
    rules = durable(well_formed_rules(rule_lines))
    joined = range_join(valid_hits(hits, ["ip_num"]), rules, "ip_num", row_bound=bucket_rows(rules))
    return joined.select("file", "line_no", "ip_num", "lo", "hi", "province", "city")


# --- counts by place -------------------------------------------------------


def count_hits_by_place(spark: SparkSession, tables_dir: str, place: list[str]) -> DataFrame:
    """Valid hits per ``place`` columns (province, city), unknown included."""
    hits, rules = _tables(spark, tables_dir)
    located = locate(valid_hits(hits, ["ip_num"]), rules)
    return located.groupBy(*place).agg(F.count(F.lit(1)).alias("hits"))


def province_hits_report(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Hits per province, unknown included, appended to report table ``access_log``.

    The target is ``target``, else the one named in the session conf, else
    the report folder under the checkpoint root (see ``report_target``);
    the table gets columns ``(province, counts)``.
    """
    counts = count_hits_by_place(spark, tables_dir, ["province"])
    return publish(
        counts,
        "access_log",
        ["province", "counts"],
        report_target(spark, target),
        "province VARCHAR(255), counts BIGINT",
    )


def hits_by_province_and_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per province and city of the client address, unknown included."""
    return count_hits_by_place(spark, tables_dir, ["province", "city"])


def hourly_hits_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per hour of their own logged time and province; untimed hits left out."""
    hits, rules = _tables(spark, tables_dir)
    timed = valid_hits(hits, ["ip_num", "hit_time"]).where(F.col("hit_time").isNotNull())
    located = locate(timed.withColumn("hour", full_hour(F.col("hit_time"))), rules)
    return located.groupBy("hour", "province").agg(F.count(F.lit(1)).alias("hits"))


def distinct_ips_by_province_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct client addresses per province (exact below 16,000)."""
    hits, rules = _tables(spark, tables_dir)
    located = locate(valid_hits(hits, ["ip_num"], once=False), rules)
    return approx_distinct(located, ["province"], "ip_num", "distinct_ips")


def top_hosts_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most requested hosts per province, ties by host."""
    hits, rules = _tables(spark, tables_dir)
    with_host = valid_hits(hits, ["ip_num", "host"]).where(F.col("host").isNotNull())
    counts = locate(with_host, rules).groupBy("province", "host").agg(F.count(F.lit(1)).alias("hits"))
    top = top_n_per_group(counts, ["province"], [F.col("hits").desc(), F.col("host").asc()], 3)
    return top.select("province", F.col("rank").cast("int"), "host", "hits")


# --- SQL surfaces ----------------------------------------------------------

PROVINCE_HITS_SQL = f"""
SELECT r.province AS province, count(*) AS hits
FROM hits h
JOIN (SELECT lo, hi, province, explode(sequence(lo >> {DEFAULT_BUCKET_BITS}, hi >> {DEFAULT_BUCKET_BITS})) AS bucket
      FROM rules) r
  ON (h.ip_num >> {DEFAULT_BUCKET_BITS}) = r.bucket AND h.ip_num BETWEEN r.lo AND r.hi
GROUP BY r.province
ORDER BY hits ASC, province ASC
"""


def province_hits_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per province by one SQL range join; uncovered hits dropped, ascending count.

    The statement joins on the address bucket as well as ``BETWEEN`` so
    Spark plans an equi-join instead of a nested loop.
    """
    hits, rules = _tables(spark, tables_dir)
    return run_sql(spark, PROVINCE_HITS_SQL, hits=valid_hits(hits, ["ip_num"]), rules=well_formed_rules(rules))


#: Two functions, because Spark allows no subquery inside the array filter.
IP2PROVINCE_SQL = (
    """
CREATE OR REPLACE TEMPORARY FUNCTION {name}_rules(n BIGINT)
RETURNS ARRAY<STRUCT<lo: BIGINT, hi: BIGINT, province: STRING>>
RETURN (SELECT max(rules) FROM {name}_buckets WHERE _bucket = shiftright(n, {bits}))
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(n BIGINT)
RETURNS STRING
RETURN CASE WHEN n IS NOT NULL
            THEN coalesce(get(filter({name}_rules(n), r -> n BETWEEN r.lo AND r.hi), 0).province, '{unknown}') END
""",
)


def register_ip2province(spark: SparkSession, rules: DataFrame, name: str = "ip2province") -> None:
    """Register SQL function ``name(ip_num bigint) -> province`` over disjoint rules.

    The rules are stored as one array per address bucket, which holds at
    most as many rules as the bucket has addresses.  Spark turns a call
    into a join on the bucket, so the rule table may have any size.
    """
    rule = F.struct("lo", "hi", "province")
    buckets = explode_buckets(rules.select("lo", "hi", "province")).groupBy("_bucket").agg(F.collect_list(rule).alias("rules"))
    durable(buckets).createOrReplaceTempView(f"{name}_buckets")
    for statement in IP2PROVINCE_SQL:
        spark.sql(statement.format(name=name, bits=DEFAULT_BUCKET_BITS, unknown=UNKNOWN))


PROVINCE_BY_FUNCTION_SQL = """
SELECT province, count(*) AS hits
FROM (SELECT ip2province(ip_num) AS province FROM hits) located
GROUP BY province
"""


def province_hits_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per province through the ``ip2province`` SQL function."""
    hits, rules = _tables(spark, tables_dir)
    register_ip2province(spark, accepted_rules(rules))
    return run_sql(spark, PROVINCE_BY_FUNCTION_SQL, hits=valid_hits(hits, ["ip_num"]))


# --- client and referrer reports -------------------------------------------


def hits_by_client_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid hits per client platform and browser major version from the user agent.

    The user agent (field 4) names ``Browser/<major>.<minor>`` and
    ``Platform <name>``; lines without them count under ``unknown``.
    """
    rows = valid_hits(read_table(spark, tables_dir, "access_hits"), ["agent"])
    platform = F.nullif(F.regexp_extract("agent", "Platform ([^);]+)", 1), F.lit(""))
    major = F.nullif(F.regexp_extract("agent", "Browser/([0-9]+)", 1), F.lit(""))
    return rows.groupBy(
        F.coalesce(platform, F.lit(UNKNOWN)).alias("platform"),
        F.coalesce(major, F.lit(UNKNOWN)).alias("browser_major"),
    ).agg(F.count(F.lit(1)).alias("hits"))


def top_referrer_hosts_by_province(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` referring hosts sending most hits to each province (ties by host).

    The referrer is field 5; hits without one, or whose referrer has no
    ``scheme://host`` part, are left out.
    """
    hits, rules = _tables(spark, tables_dir)
    rows = valid_hits(hits, ["ip_num", "referrer"])
    host = F.nullif(F.regexp_extract("referrer", "\\A[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1), F.lit(""))
    with_host = rows.withColumn("referrer_host", host).where(F.col("referrer_host").isNotNull())
    counts = locate(with_host, rules).groupBy("province", "referrer_host").agg(F.count(F.lit(1)).alias("hits"))
    top = top_n_per_group(counts, ["province"], [F.col("hits").desc(), F.col("referrer_host").asc()], n)
    return top.select("province", F.col("rank").cast("int"), "referrer_host", "hits")


# --- changes of the rule file --------------------------------------------------


def placed_everywhere(rules: DataFrame) -> DataFrame:
    """Disjoint ``rules`` plus the ranges between them, whose province and city are null."""
    saved = durable(rules.select(*RULE_KEY))
    nowhere = F.lit(None).cast("string")
    gaps = range_gaps(saved).select(F.col("gap_lo").alias("lo"), F.col("gap_hi").alias("hi"), nowhere.alias("province"), nowhere.alias("city"))
    return saved.unionByName(gaps)


def rule_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Maximal address runs that ``new`` rules place elsewhere than ``old`` ones.

    Both sides cover all addresses, so every address lies in one old and
    one new range.  The two are intersected per address bucket; a piece
    counts in the bucket of its first address only.
    """
    a = explode_buckets(placed_everywhere(old)).toDF("a_lo", "a_hi", "old_province", "old_city", "_bucket")
    b = explode_buckets(placed_everywhere(new)).toDF("b_lo", "b_hi", "new_province", "new_city", "_bucket")
    lo, hi = F.greatest("a_lo", "b_lo"), F.least("a_hi", "b_hi")
    pieces = a.join(b, "_bucket").where((lo <= hi) & (F.shiftright(lo, DEFAULT_BUCKET_BITS) == F.col("_bucket")))
    same = F.col("old_province").eqNullSafe(F.col("new_province")) & F.col("old_city").eqNullSafe(F.col("new_city"))
    places = ["old_province", "old_city", "new_province", "new_city"]
    return merge_adjacent(pieces.where(~same).select(lo.alias("lo"), hi.alias("hi"), *places), places).drop("rules")


def ip_rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address runs that the next rule file places elsewhere, with the logged hits they had."""
    hits, rules = _tables(spark, tables_dir)
    changes = durable(rule_changes(accepted_rules(rules), accepted_rules(read_table(spark, tables_dir, "ip_ranges_next"))))
    runs = changes.select(F.col("lo").alias("run"), F.col("hi").alias("run_end"))
    affected = range_join(valid_hits(hits, ["ip_num"]), runs, "ip_num", "run", "run_end")
    counts = affected.groupBy(F.col("run").alias("lo")).agg(F.count(F.lit(1)).alias("hits"))
    return changes.join(counts, "lo", "left").fillna(0, ["hits"])


# --- visits rebuilt from hits -------------------------------------------------

SESSION_GAP = 1800


def visitor_sessions(spark: SparkSession, tables_dir: str, gap: int = SESSION_GAP) -> DataFrame:
    """Web visits: a visitor's hits that each follow the one before within ``gap`` seconds.

    A visitor is an address with a user agent.  Hits in the same slot of
    ``gap`` seconds always belong together, so they are summed up per slot
    first.  Only slots are put in order, at most 48 a day for each visitor
    with the default gap, however many hits a shared address sends.
    """
    hits = valid_hits(read_table(spark, tables_dir, "access_hits"), ["ip_num", "hit_time", "agent", "host"])
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hit_time"))
    timed = hits.where(F.col("hit_time").isNotNull()).fillna("", ["agent", "host"]).withColumn("slot", F.floor(second / gap))
    slots = timed.groupBy("ip_num", "agent", "slot").agg(
        F.min("hit_time").alias("started"),
        F.max("hit_time").alias("ended"),
        F.count(F.lit(1)).alias("hits"),
        F.collect_set("host").alias("hosts"),
    )
    visitor = Window.partitionBy("ip_num", "agent").orderBy("slot")
    pause = F.timestamp_diff("SECOND", F.lag("ended").over(visitor), F.col("started"))
    begins = slots.withColumn("begins", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("slot")))
    joined = begins.withColumn("visit", F.max("begins").over(visitor))
    return joined.groupBy("ip_num", "agent", "visit").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("hits").alias("hits"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hosts")))).cast("bigint").alias("hosts"),
    ).drop("visit")
