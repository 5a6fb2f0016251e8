"""Typed loaders for each raw-log layout.

Each ``parse_*`` function takes the raw line table and returns one row
per landed line with the typed fields and a ``reason`` column: null for a
kept line, otherwise the first rule the line breaks.  ``Loaded`` splits
that into the typed rows and the quarantine (``file, line_no, reason``).
Loaders never fail on dirty input; they reject instead.

Parsing is per-row and pure Spark expressions, so it pipelines with the
scan.  Deduplication of repeated landings (``once_per_line``) is left to
the caller so it can run after the caller's own filters and projections.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.dates import compact_time_prefix, iso_time, parse_game_time
from loglens.functions.net import ipv4_to_num
from loglens.functions.text import (
    digits_to_long,
    field,
    is_ascii_digits,
    split_fields,
    strip_trailing_cr,
)
from loglens.sources.raw import once_per_line

MAX_IPV4 = 4294967295
MAX_INT = 2147483647
MAX_BIGINT = 9223372036854775807


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, null when all pass."""
    expr = None
    for ok, label in checks:
        expr = F.when(~ok, F.lit(label)) if expr is None else expr.when(~ok, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


@dataclass
class Loaded:
    """Typed rows of a raw log and the lines it rejected."""

    parsed: DataFrame
    columns: list[str]
    dedup: bool = True

    def _once(self, df: DataFrame) -> DataFrame:
        return once_per_line(df) if self.dedup else df

    @property
    def rows(self) -> DataFrame:
        """Kept lines, once per ``(file, line_no)``, with the layout's columns."""
        return kept(self.parsed, self.columns, self.dedup)

    @property
    def rejects(self) -> DataFrame:
        """Rejected lines as ``(file, line_no, reason)``, once per line."""
        return self._once(self.parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "reason"))

    def write(self, out_dir: str, mode: str = "errorifexists") -> DataFrame:
        """Write the typed table and the quarantine as folders ``part=rows`` and ``part=quarantine`` of ``out_dir``.

        Both come from one pass over the input and one shuffle.  Returns the
        typed table as written.
        """
        part = F.when(F.col("reason").isNull(), "rows").otherwise("quarantine")
        lines = self._once(self.parsed.select(*self.columns, "reason")).withColumn("part", part)
        lines.write.mode(mode).partitionBy("part").parquet(out_dir)
        written = self.parsed.sparkSession.read.schema(lines.schema).parquet(out_dir)
        return written.where(F.col("part") == "rows").select(*self.columns)


def well_formed(parsed: DataFrame) -> DataFrame:
    """The lines without a ``reason`` to reject them.

    The filter also names the partition, which Spark only knows while it
    runs.  This keeps Spark from moving the filter below the parser, where
    it would parse each line a second time.
    """
    staged = parsed.withColumn("_part", F.spark_partition_id())
    return staged.where(F.col("reason").isNull() & (F.col("_part") >= 0)).drop("_part")


def kept(parsed: DataFrame, columns: list[str], dedup: bool = True) -> DataFrame:
    """Kept lines with ``columns`` (plus ``file``, ``line_no``), once per line.

    Repeated landings are dropped before the filter: the aggregate that
    drops them stops Spark from copying the parse expressions into a
    separate filter, so each line is parsed once.  Pass ``dedup=False``
    where a repeated line cannot change the result, such as a minimum or a
    distinct count; this saves the shuffle.
    """
    cols = list(dict.fromkeys(["file", "line_no", *columns]))
    if not dedup:
        return well_formed(parsed).select(*cols)
    return once_per_line(parsed.select(*cols, F.col("reason").isNull().alias("_kept"))).where("_kept").drop("_kept")


def load_delimited(
    lines: DataFrame,
    sep: str,
    fields: list[tuple[str, int, str]],
    min_fields: int | None = None,
    exact_fields: int | None = None,
    limit: int | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Turn a separated log into a typed table with a ``reason`` per line.

    ``fields`` lists ``(name, position, type)``; values are cast with
    ``try_cast`` and a value that does not convert rejects the line
    (``bad_<name>``).  Trailing empty fields are dropped before counting;
    ``min_fields`` or ``exact_fields`` reject short or long lines
    (``field_count``).  With ``limit`` the line is cut into at most that
    many fields and the last one keeps the rest of the line.  ``keep``
    names columns of ``lines`` carried through (default ``file`` and
    ``line_no`` when present).
    """
    carried = keep if keep is not None else [c for c in ("file", "line_no") if c in lines.columns]
    if limit:
        split = F.split(F.col("line"), re.escape(sep), limit)
    else:
        split = split_fields(F.col("line"), sep)
    staged = lines.select(*carried, split.alias("_f")).withColumn("_n", F.size("_f"))
    raw_values = staged.select(*carried, "_n", *[field(F.col("_f"), pos).alias(f"_raw_{name}") for name, pos, _ in fields])
    typed = raw_values.select(
        *carried,
        "_n",
        *[F.col(f"_raw_{name}") for name, _, _ in fields],
        *[F.col(f"_raw_{name}").try_cast(kind).alias(name) for name, _, kind in fields],
    )
    checks = []
    if min_fields is not None:
        checks.append((F.col("_n") >= min_fields, "field_count"))
    if exact_fields is not None:
        checks.append((F.col("_n") == exact_fields, "field_count"))
    for name, _, kind in fields:
        if kind != "string":
            checks.append((F.col(f"_raw_{name}").isNull() | F.col(name).isNotNull(), f"bad_{name}"))
    reason = _first_reason(*checks) if checks else F.lit(None).cast("string")
    return typed.select(*carried, *[name for name, _, _ in fields], reason.alias("reason"))


def drop_malformed(lines: DataFrame, sep: str, n: int, exact: bool = True) -> DataFrame:
    """Lines with exactly (or at least) ``n`` fields after trailing empty fields are dropped."""
    count = F.size(split_fields(F.col("line"), sep))
    return lines.where(count == n if exact else count >= n)


# Parsers run in stages: split each line once, pick fields, type them, then
# derive the reject reason from the typed columns.  Spark keeps a stage as
# its own projection when a later stage uses its costly results more than
# once, so every line is split and matched once and the generated code
# stays small enough for the JVM to compile.


def _fields(raw: DataFrame, line: Column, sep: str, keep: list[str]) -> DataFrame:
    return raw.select(*keep, split_fields(line, sep).alias("_f")).withColumn("_n", F.size("_f"))


def _pick(f: DataFrame, keep: list[str], picks: dict[str, int]) -> DataFrame:
    return f.select(*keep, "_n", *[field(F.col("_f"), i).alias(name) for name, i in picks.items()])


# --- ip rules --------------------------------------------------------------

IP_RULE_COLUMNS = ["file", "line_no", "lo", "hi", "province", "city"]


def _degrees(text: Column, most: int) -> Column:
    """A decimal number from ``-most`` to ``most``, else null."""
    number = F.when(text.rlike("\\A[-+]?[0-9]+(\\.[0-9]+)?\\z"), text.try_cast("double"))
    return F.when(F.abs(number) <= most, number)


def parse_ip_rules(raw: DataFrame) -> DataFrame:
    """Pipe-separated IP rules: 2 ``lo`` and 3 ``hi`` (inclusive), 6 province, 7 city, 13 longitude, 14 latitude.

    A coordinate that is missing or impossible is null and rejects no rule.
    """
    keep = ["file", "line_no"]
    picked = _pick(
        _fields(raw, strip_trailing_cr(F.col("line")), "|", keep),
        keep,
        {"_lo": 2, "_hi": 3, "province": 6, "city": 7, "_longitude": 13, "_latitude": 14},
    )
    typed = picked.select(
        *keep,
        "_n",
        "province",
        "city",
        (is_ascii_digits(F.col("_lo")) & is_ascii_digits(F.col("_hi"))).alias("_digits"),
        digits_to_long(F.col("_lo"), MAX_IPV4).alias("lo"),
        digits_to_long(F.col("_hi"), MAX_IPV4).alias("hi"),
        _degrees(F.col("_longitude"), 180).alias("longitude"),
        _degrees(F.col("_latitude"), 90).alias("latitude"),
    )
    reason = _first_reason(
        (F.col("_n") >= 8, "field_count"),
        (F.col("_digits"), "bound_not_number"),
        (F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")), "bound_range"),
    )
    return typed.select(*keep, "lo", "hi", "province", "city", "longitude", "latitude", reason.alias("reason"))


# --- access log ------------------------------------------------------------

ACCESS_HIT_COLUMNS = ["file", "line_no", "hit_time", "ip", "ip_num"]


def parse_access_hits(raw: DataFrame) -> DataFrame:
    """Pipe-separated hits: 0 compact time, 1 client IPv4, 2 host, 3 path, 4 user agent, 5 referrer."""
    keep = ["file", "line_no"]
    picked = _pick(
        _fields(raw, F.col("line"), "|", keep),
        keep,
        {"_time": 0, "ip": 1, "host": 2, "path": 3, "agent": 4, "referrer": 5},
    )
    typed = picked.select(
        *keep,
        "_n",
        "ip",
        "host",
        "path",
        "agent",
        "referrer",
        compact_time_prefix(F.col("_time")).alias("hit_time"),
        ipv4_to_num(F.col("ip")).alias("ip_num"),
    )
    reason = _first_reason((F.col("_n") >= 2, "field_count"), (F.col("ip_num").isNotNull(), "bad_ip"))
    return typed.select(
        *keep, "hit_time", "ip", "ip_num", "host", "path", "agent", "referrer", reason.alias("reason")
    )


# --- purchases -------------------------------------------------------------

PURCHASE_COLUMNS = ["file", "line_no", "user_id", "ip_num", "category", "product", "price"]


def parse_purchases(raw: DataFrame) -> DataFrame:
    """Space-separated orders: user, buyer IPv4, category, product, integer price."""
    return _parse_orders(raw, 0)


def parse_timed_purchases(raw: DataFrame) -> DataFrame:
    """Orders that lead with their wall-clock time as ``yyyy-MM-ddTHH:mm:ss``, in ``order_time``."""
    return _parse_orders(raw, 1)


def _parse_orders(raw: DataFrame, first: int) -> DataFrame:
    """Orders whose user stands in field ``first``; a field before it is the order's time."""
    keep = ["file", "line_no"]
    names = ["_time"][:first] + ["user_id", "_ip", "category", "product", "_price"]
    picked = _pick(_fields(raw, F.col("line"), " ", keep), keep, {name: at for at, name in enumerate(names)})
    times = [iso_time(F.col("_time")).alias("order_time")] if first else []
    typed = picked.select(
        *keep,
        "_n",
        "user_id",
        "category",
        "product",
        *times,
        digits_to_long(F.col("_price"), MAX_INT).alias("price"),
        ipv4_to_num(F.col("_ip")).alias("ip_num"),
    )
    reason = _first_reason(
        (F.col("_n") == len(names), "field_count"),
        (F.col("price").isNotNull(), "bad_price"),
        (F.col("ip_num").isNotNull(), "bad_ip"),
        *[(F.col("order_time").isNotNull(), "bad_time") for _ in times],
    )
    timed = ["order_time"][:first]
    return typed.select(*keep, *timed, "user_id", "ip_num", "category", "product", "price", reason.alias("reason"))


# --- product tags ----------------------------------------------------------


def parse_product_tags(raw: DataFrame) -> DataFrame:
    """Space-separated tags: 0 running number (ignored), 1 product, 2 label."""
    keep = ["file", "line_no"]
    picked = _pick(_fields(raw, F.col("line"), " ", keep), keep, {"product": 1, "label": 2})
    reason = _first_reason((F.col("_n") >= 3, "field_count"), (F.col("label") != "", "empty_label"))
    return picked.select(*keep, "product", "label", reason.alias("reason"))


def product_labels(raw: DataFrame) -> DataFrame:
    """Distinct ``(product, label)`` pairs with a non-empty label."""
    return parse_product_tags(raw).where(F.col("reason").isNull()).select("product", "label").distinct()


# --- game log --------------------------------------------------------------

GAME_EVENT_COLUMNS = [
    "file",
    "line_no",
    "log_type",
    "event_time",
    "ip",
    "role_name",
    "role_class",
    "gender",
    "level",
    "ingots",
]


def _strict_integer(c: Column, type_name: str) -> Column:
    return F.when(F.coalesce(c.rlike("\\A[-+]?[0-9]+\\z"), F.lit(False)), c.try_cast(type_name))


def parse_game_events(raw: DataFrame) -> DataFrame:
    """Nine pipe fields: type, Chinese wall-clock time, ip, role, class, gender, level, ingots, gold."""
    keep = ["file", "line_no"]
    picked = _pick(
        _fields(raw, F.col("line"), "|", keep),
        keep,
        {"_type": 0, "_time": 1, "ip": 2, "role_name": 3, "role_class": 4, "gender": 5, "_level": 6, "_ingots": 7},
    )
    typed = picked.select(
        *keep,
        "_n",
        "ip",
        "role_name",
        "role_class",
        "gender",
        F.when(is_ascii_digits(F.col("_type")), F.col("_type").try_cast("int")).alias("log_type"),
        parse_game_time(F.col("_time")).alias("event_time"),
        _strict_integer(F.col("_level"), "int").alias("level"),
        _strict_integer(F.col("_ingots"), "bigint").alias("ingots"),
    )
    reason = _first_reason(
        (F.col("_n") == 9, "field_count"),
        (F.col("log_type").isNotNull(), "log_type"),
        (F.col("event_time").isNotNull(), "time"),
    )
    return typed.select(*GAME_EVENT_COLUMNS, reason.alias("reason"))


# --- app launches ----------------------------------------------------------

APP_COLUMNS = ["file", "line_no", "day", "user_name", "app", "channel", "city", "version_text", "version"]


def parse_app_upgrades(raw: DataFrame) -> DataFrame:
    """Comma-separated launches: day, user, app, channel, city, version such as ``v1.2``."""
    keep = ["file", "line_no"]
    picked = _pick(
        _fields(raw, F.col("line"), ",", keep),
        keep,
        {"day": 0, "user_name": 1, "app": 2, "channel": 3, "city": 4, "version_text": 5},
    )
    number = F.substring(F.col("version_text"), 2, 1 << 30)
    numeric = F.coalesce(number.rlike("\\A[0-9]+(\\.[0-9]+)?\\z"), F.lit(False))
    typed = picked.select(
        *keep, "_n", "day", "user_name", "app", "channel", "city", "version_text",
        F.when(numeric, number.try_cast("double")).alias("version"),
    )
    reason = _first_reason((F.col("_n") >= 6, "field_count"), (F.col("version").isNotNull(), "bad_version"))
    return typed.select(*APP_COLUMNS, reason.alias("reason"))


# --- ad impressions --------------------------------------------------------

AD_COLUMNS = ["file", "line_no", "ad_id", "keywords", "impressions", "clicks"]


def parse_ad_impressions(raw: DataFrame) -> DataFrame:
    """Comma-separated ad lines: id, ``|``-joined keywords, impressions, clicks."""
    keep = ["file", "line_no"]
    picked = _pick(
        _fields(raw, F.col("line"), ",", keep), keep, {"ad_id": 0, "_keywords": 1, "_impressions": 2, "_clicks": 3}
    )
    typed = picked.select(
        *keep,
        "_n",
        "ad_id",
        F.filter(F.split(F.col("_keywords"), "\\|", -1), lambda k: k != "").alias("keywords"),
        (is_ascii_digits(F.col("_impressions")) & is_ascii_digits(F.col("_clicks"))).alias("_digits"),
        is_ascii_digits(F.col("ad_id")).alias("_id_ok"),
        digits_to_long(F.col("_impressions"), MAX_BIGINT).alias("impressions"),
        digits_to_long(F.col("_clicks"), MAX_BIGINT).alias("clicks"),
    )
    reason = _first_reason(
        (F.col("_n") >= 4, "field_count"),
        (F.col("_id_ok"), "bad_ad_id"),
        (F.col("_digits"), "bad_counts"),
        (F.col("impressions").isNotNull() & F.col("clicks").isNotNull(), "count_range"),
    )
    return typed.select(*AD_COLUMNS, reason.alias("reason"))


# --- teacher visits --------------------------------------------------------

VISIT_COLUMNS = ["file", "line_no", "subject", "teacher"]


def parse_teacher_visits(raw: DataFrame) -> DataFrame:
    """Visit URLs ``http://<subject>.<domain>/<teacher>``, split on ``/``."""
    keep = ["file", "line_no"]
    picked = _pick(_fields(raw, F.col("line"), "/", keep), keep, {"_host": 2, "teacher": 3})
    reason = _first_reason((F.col("_n") >= 4, "field_count"), (F.col("teacher") != "", "no_teacher"))
    return picked.select(
        *keep, F.substring_index(F.col("_host"), ".", 1).alias("subject"), "teacher", reason.alias("reason")
    )


# --- URL catalog and category database ------------------------------------

URL_CATALOG_COLUMNS = ["file", "line_no", "host", "url_key", "old_type"]
URL_DB_COLUMNS = ["file", "line_no", "url_key", "new_type"]


def parse_url_catalog(raw: DataFrame) -> DataFrame:
    """Tab-separated ``http://<host>``, ``#``, old category; keyed by MD5 of the host."""
    keep = ["file", "line_no"]
    split = raw.select(*keep, F.split(strip_trailing_cr(F.col("line")), "\t", -1).alias("_f"))
    picked = split.select(
        *keep, F.size("_f").alias("_n"), field(F.col("_f"), 0).alias("_url"), field(F.col("_f"), 1).alias("_mark"),
        field(F.col("_f"), 2).alias("old_type"),
    )
    host = F.substring_index(F.substring(F.col("_url"), 8, 1 << 30), "/", 1)
    typed = picked.select(*keep, "_n", "_url", "_mark", "old_type", host.alias("host"))
    reason = _first_reason(
        (F.col("_n") == 3, "field_count"),
        (F.col("_mark") == "#", "no_marker"),
        (F.col("_url").startswith("http://"), "not_http"),
    )
    return typed.select(
        *keep,
        "host",
        F.substring(F.md5(F.encode(F.col("host"), "UTF-8")), 1, 14).alias("url_key"),
        "old_type",
        reason.alias("reason"),
    )


def parse_url_db(raw: DataFrame) -> DataFrame:
    """Fixed width: 14-character key, then the untrimmed new category."""
    stripped = raw.select("file", "line_no", strip_trailing_cr(F.col("line")).alias("_l"))
    reason = _first_reason((F.length("_l") > 14, "short_line"))
    return stripped.select(
        "file",
        "line_no",
        F.substring("_l", 1, 14).alias("url_key"),
        F.substring("_l", 15, 1 << 30).alias("new_type"),
        reason.alias("reason"),
    )


# --- members and viewings --------------------------------------------------

MEMBER_COLUMNS = ["file", "line_no", "id", "age", "name"]
VIEWING_COLUMNS = ["file", "line_no", "id", "year", "month", "movie"]


def parse_members(raw: DataFrame) -> DataFrame:
    """Space-separated members: id, age, name; later words ignored."""
    keep = ["file", "line_no"]
    picked = _pick(_fields(raw, F.col("line"), " ", keep), keep, {"id": 0, "age": 1, "name": 2})
    return picked.select(*MEMBER_COLUMNS, _first_reason((F.col("_n") >= 3, "field_count")).alias("reason"))


def parse_viewings(raw: DataFrame) -> DataFrame:
    """Space-separated viewings: member id, year, month, movie; later words ignored."""
    keep = ["file", "line_no"]
    picked = _pick(_fields(raw, F.col("line"), " ", keep), keep, {"id": 0, "year": 1, "month": 2, "movie": 3})
    return picked.select(*VIEWING_COLUMNS, _first_reason((F.col("_n") >= 4, "field_count")).alias("reason"))


def load(parsed: DataFrame, columns: list[str], dedup: bool = True) -> Loaded:
    """Wrap a parsed table with its output columns.

    ``dedup=False`` is for reference files that never land a line twice.
    """
    return Loaded(parsed, columns, dedup)
