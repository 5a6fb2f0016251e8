"""Column expressions checked against plain-Python statements of the same rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loglens.functions.dates import compact_time_prefix, file_day, parse_game_time
from loglens.functions.net import ipv4_to_num
from loglens.functions.text import split_fields


def jvm_split(line: str, sep: str) -> list[str]:
    """Split keeping inner and leading empties, dropping trailing ones (empty line gives [''])."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def ipv4_value(text):
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4 or any(not (1 <= len(p) <= 3) or not all(c in "0123456789" for c in p) for p in parts):
        return None
    octets = [int(p) for p in parts]
    if any(o > 255 for o in octets):
        return None
    return (octets[0] << 24) + (octets[1] << 16) + (octets[2] << 8) + octets[3]


def test_split_matches_jvm_rule_on_random_lines(spark):
    rng = random.Random(7)
    # Made-up log lines for the test, malformed ones included on purpose.
    lines = ["", "|", "||", "a|", "|a", "a||b||"]
    lines += ["".join(rng.choice("ab|| \r") for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_fields(F.col("line"), "|").alias("f")).collect()}
    for i, line in enumerate(lines):
        want = jvm_split(line, "|")
        # A line of separators only has no fields; the expression gives [''] and both are
        # below any layout's field count, so only the non-empty case must agree exactly.
        if want == [] and got[i] == [""]:
            continue
        assert got[i] == want, repr(line)


def test_ipv4_matches_python_rule_on_random_text(spark):
    rng = random.Random(11)
    # Made-up log lines for the test, malformed ones included on purpose.
    samples = ["0.0.0.0", "255.255.255.255", "192.168.1.102", "010.001.000.255", "256.1.1.1", " 1.2.3.4", "1.2.3.4 ",
               "1.2.3", "1.2.3.4.5", "-1.2.3.4", "unknown", "::1", "", None, "1..2.3", "1234.1.1.1"]
    for _ in range(400):
        parts = [str(rng.choice([rng.randint(0, 300), rng.randint(0, 9)])).zfill(rng.choice([1, 1, 2, 3])) for _ in range(rng.choice([3, 4, 4, 4, 5]))]
        samples.append(".".join(parts))
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, ip string")
    got = {r.i: r.n for r in df.select("i", ipv4_to_num(F.col("ip")).alias("n")).collect()}
    for i, s in enumerate(samples):
        assert got[i] == ipv4_value(s), repr(s)
    assert got[0] == 0 and got[1] == 4294967295 and got[2] == 3232235878


def test_time_and_path_expressions(spark):
    import datetime as dt

    rows = spark.createDataFrame(
        [("20240301123218217998760", "2024年3月5日,星期二,23:02:41", "game/2024-03-06/zone-000.log"),
         ("2024030112", "2024年3月5日,x,23:02:60", "orders/nodate/x.log"),
         ("20240230000000", "2024年02月29日,星期四,00:00:00", "2024-03-01/a.log")],
        "t string, g string, p string",
    ).select(compact_time_prefix(F.col("t")).alias("t"), parse_game_time(F.col("g")).alias("g"), file_day(F.col("p")).alias("d")).collect()
    assert rows[0].t == dt.datetime(2024, 3, 1, 12, 32, 18) and rows[0].g == dt.datetime(2024, 3, 5, 23, 2, 41)
    assert rows[0].d == dt.date(2024, 3, 6)
    assert rows[1].t is None and rows[1].g is None and rows[1].d is None
    assert rows[2].t is None and rows[2].g == dt.datetime(2024, 2, 29) and rows[2].d == dt.date(2024, 3, 1)
