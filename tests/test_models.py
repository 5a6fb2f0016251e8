"""Learned scores: structure checks on the tables and held-out accuracy on planted signals."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from loglens.plans import game, models


def test_click_model_ranks_planted_keywords(spark):
    # Made-up ad lines for the test: "good" is clicked half the time, "bad" almost never.
    rows = []
    for i in range(200):
        rows.append(("1", ["good", f"n{i % 7}"], 100, 50))
        rows.append(("2", ["bad", f"n{i % 7}"], 100, 1))
    ads = spark.createDataFrame(rows, "ad_id string, keywords array<string>, impressions bigint, clicks bigint")
    model = models.fit_click_model(models.click_training_rows(ads))
    pairs = spark.createDataFrame([("1", "good"), ("2", "bad")], "ad_id string, keyword string")
    scores = {r.keyword: r.predicted_ctr for r in models.score_keywords(model, pairs).collect()}
    assert scores["good"] > 0.3 > 0.05 > scores["bad"]


def test_click_model_beats_constant_rate_on_held_out_lines(spark, sf_mid):
    from loglens.plans.ads import ad_lines
    from loglens.sources.raw import read_table

    ads = ad_lines(read_table(spark, sf_mid, "ad_impressions"), ["ad_id", "keywords", "impressions", "clicks"])
    bucket = F.pmod(F.xxhash64("file", "line_no"), F.lit(5))
    train, test = ads.where(bucket != 0), ads.where(bucket == 0)
    model = models.fit_click_model(models.click_training_rows(train))
    rate = train.agg(F.sum("clicks") / F.sum("impressions")).first()[0]
    scored = model.transform(models.click_training_rows(test))
    rows = scored.select("label", "weight", vector_to_array("probability")[1].alias("p")).collect()
    eps = 1e-9

    def loss(p_of):
        total = sum(r.weight for r in rows)
        return -sum(r.weight * (math.log(max(p_of(r), eps)) if r.label == 1 else math.log(max(1 - p_of(r), eps))) for r in rows) / total

    assert loss(lambda r: r.p) <= loss(lambda r: rate) + 1e-3


def test_return_model_covers_every_new_player(spark, sf_mid):
    scored = models.next_day_return_model(spark, sf_mid)
    rows = scored.collect()
    cohort = game.next_day_retention(spark, sf_mid)
    assert all(0.0 <= r.return_probability <= 1.0 for r in rows)
    retained = {(r.day, r.role_name) for r in game.retained_player_names(spark, sf_mid).collect()}
    last = max(r.day for r in rows)
    for r in rows:
        if r.day < last:
            assert (r.returned == 1.0) == ((r.day, r.role_name) in retained)
    per_day = {}
    for r in rows:
        per_day[r.day] = per_day.get(r.day, 0) + 1
    assert sum(per_day.values()) == len({(r.day, r.role_name) for r in rows})
    assert set(per_day) == {r.day for r in cohort.collect()}


def test_models_still_score_after_observed_metrics(spark, sf_small):
    from pyspark.sql import Observation

    from loglens.plans import ads

    obs = Observation("side_totals")
    ads.ad_load_metrics(spark, sf_small, obs).collect()
    assert obs.get["lines_kept"] > 0
    assert models.ad_click_model(spark, sf_small).count() > 0
