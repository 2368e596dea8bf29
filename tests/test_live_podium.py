"""Podium chances during a race: quality, and nothing known before it happened."""

import json
import os

from pyspark.sql import functions as F

from pitwall.operators import live
from pitwall.plans import analytics, features, ingest

RACE = ["series", "season", "roundnumber", "mode_code"]
LAP = [*RACE, "lapnumber", "drivernumber"]


def test_later_laps_do_not_change_earlier_chances(spark, tmp_out):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    laps, results = features.enrich_laps(spark, base).cache(), features.enrich_results(spark, base).cache()
    analytics.checkpoint_dir(spark)
    found = live.live_podium_model(laps, results, os.path.join(tmp_out, "model"))
    chances = found.scores.toPandas()
    assert len(chances) and not chances.duplicated(LAP).any() and chances["p_podium"].between(0, 1).all()
    metrics = spark.read.text(os.path.join(tmp_out, "model", "metrics")).first()[0]
    assert json.loads(metrics)["test_auc"] == found.auc >= 0.75

    race = chances[RACE].iloc[0]
    same_race = F.lit(True)
    for name in RACE:
        same_race = same_race & (F.col(name) == F.lit(race[name].item() if hasattr(race[name], "item") else race[name]))
    cut = live.live_podium_model(laps.filter(~same_race | (F.col("lapnumber") <= 10)), results).scores.toPandas()
    cut_race = (chances[RACE] == race).all(axis=1) & (chances["lapnumber"] > 10)
    assert cut_race.any()
    expected = chances[~cut_race].sort_values(LAP).to_numpy().tolist()
    assert cut.sort_values(LAP).to_numpy().tolist() == expected


def test_a_single_race_gives_even_chances(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    laps, results = features.enrich_laps(spark, base), features.enrich_results(spark, base)
    race = laps.filter("mode_code = 'R'").select(*RACE).distinct().orderBy(*RACE).limit(1).checkpoint()
    found = live.live_podium_model(laps.join(race, RACE, "left_semi"), results.join(race, RACE, "left_semi"))
    first = found.scores.filter("lapnumber = 1").toPandas()["p_podium"]
    assert found.auc == 0.5 and len(first) > 3 and (abs(first - 3 / len(first)) < 1e-6).all()
    assert live.live_podium_model(laps.limit(0), results.limit(0)).scores.count() == 0


def test_chances_after_a_counted_write(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ingest.write_session_laps(spark, base)
    assert analytics.live_podium_chances(spark, base).filter("p_podium between 0 and 1").count() > 0
