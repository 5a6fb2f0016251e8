"""Interval operators against brute-force Python on random rule tables."""

from __future__ import annotations

import random

import pytest

from loglens.operators.ranges import (
    flag_overlaps,
    merge_adjacent,
    overlapping_pairs,
    range_gaps,
    range_join,
    range_lookup,
)
from loglens.plans.geo import register_ip2province

MAX = 4294967295


def _random_rules(seed: int, n: int = 60):
    rng = random.Random(seed)
    rules = set()
    cursor = 0
    for _ in range(n):
        kind = rng.random()
        if kind < 0.6:
            # Mostly sorted, disjoint-ish rules that often straddle 2^16 bucket edges.
            lo = cursor + rng.choice([0, 1, rng.randint(0, 70000)])
            hi = lo + rng.choice([0, 1, 65535, 65536, rng.randint(0, 300000)])
            cursor = hi + 1
        elif kind < 0.8:
            lo = rng.randint(0, cursor + 10)
            hi = lo + rng.randint(0, 5000)
        else:
            lo = rng.randint(0, MAX)
            hi = min(MAX, lo + rng.randint(0, 1 << 20))
        hi = min(hi, MAX)
        rules.add((lo, hi, rng.choice("PQR"), rng.choice("xy")))
    return sorted(rules)


def _df(spark, rules):
    return spark.createDataFrame(rules, "lo bigint, hi bigint, province string, city string")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_interval_operators_match_brute_force(spark, seed):
    rules = _random_rules(seed)
    rng = random.Random(seed + 100)
    points = sorted({p for r in rules for p in (r[0] - 1, r[0], r[1], r[1] + 1) if 0 <= p <= MAX} | {rng.randint(0, MAX) for _ in range(200)})
    rules_df = _df(spark, rules)
    facts = spark.createDataFrame([(p,) for p in points], "ip_num bigint")

    joined = sorted((r.ip_num, r.lo, r.hi, r.province, r.city) for r in range_join(facts, rules_df, "ip_num").collect())
    assert joined == sorted((p, *r) for p in points for r in rules if r[0] <= p <= r[1])

    overlapping = {a for a in rules for b in rules if a != b and a[0] <= b[1] and b[0] <= a[1]}
    flags = {(r.lo, r.hi, r.province, r.city): r.overlaps for r in flag_overlaps(rules_df, ["province", "city"]).collect()}
    assert flags == {r: (r in overlapping) for r in rules}

    pairs = sorted(tuple(r) for r in overlapping_pairs(rules_df, ["province", "city"]).collect())
    want_pairs = sorted(
        (*a, *b, max(a[0], b[0]), min(a[1], b[1])) for a in rules for b in rules if a < b and a[0] <= b[1] and b[0] <= a[1]
    )
    assert pairs == want_pairs

    accepted = [r for r in rules if r not in overlapping]
    accepted_df = _df(spark, accepted) if accepted else rules_df.limit(0)
    located = {r.ip_num: r.province for r in range_lookup(facts, accepted_df, "ip_num", ["province", "city"]).collect()}
    brute = {p: next((r[2] for r in accepted if r[0] <= p <= r[1]), "unknown") for p in points}
    assert located == brute

    register_ip2province(spark, accepted_df, "place_of")
    via_function = {r.ip_num: r.p for r in facts.selectExpr("ip_num", "place_of(ip_num) AS p").collect()}
    assert via_function == brute

    gaps = sorted((g.gap_lo, g.gap_hi) for g in range_gaps(accepted_df).collect())
    want_gaps, cursor = [], 0
    for lo, hi, _, _ in sorted(accepted):
        if lo > cursor:
            want_gaps.append((cursor, lo - 1))
        cursor = hi + 1
    if cursor <= MAX:
        want_gaps.append((cursor, MAX))
    assert gaps == want_gaps

    merged = sorted((m.lo, m.hi, m.province, m.city, m.rules) for m in merge_adjacent(accepted_df, ["province", "city"]).collect())
    want_merged = []
    for lo, hi, p, c in sorted(accepted):
        if want_merged and want_merged[-1][1] + 1 == lo and want_merged[-1][2:4] == (p, c):
            last = want_merged[-1]
            want_merged[-1] = (last[0], hi, p, c, last[4] + 1)
        else:
            want_merged.append((lo, hi, p, c, 1))
    assert merged == want_merged
