"""Passes, undercuts, versions of results, uploaded files, driver and car effects, drift and forecasts."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitwall.operators import drift, effects, history
from pitwall.plans import analytics, features


def test_past_results_can_be_read_again(spark, odd_dir):
    """At each delivery's landing, the known results are those of that delivery."""
    versions = analytics.results_history(spark, odd_dir).cache()
    rows = analytics.RacingTables(spark, odd_dir).session_results
    key = ["series", "season", "roundnumber", "mode_code"]
    moment = rows.agg(F.expr("percentile_approx(unix_micros(landed_at), 0.5)")).first()[0]
    moment = datetime.datetime.fromtimestamp(moment / 1e6, datetime.timezone.utc)
    past = rows.filter(F.col("landed_at") <= F.lit(moment))
    last = past.groupBy(*key).agg(F.max(F.struct("landed_at", "delivery_id")).alias("last"))
    expected = (past.join(last, key).filter("delivery_id = last.delivery_id")
                .select(*key, "driverid", "position", "points").distinct())
    known = history.results_known_at(versions, moment).select(*key, "driverid", "position", "points")
    assert known.count() == expected.count() > 0
    assert known.exceptAll(expected).isEmpty()


def test_effects_solve_the_least_squares_problem(spark, sf_dir):
    results = features.enrich_results(spark, sf_dir)
    found = analytics.driver_car_effects(spark, sf_dir).toPandas()
    scores = effects.race_scores(results).toPandas()
    car = ["series", "season", "teamid"]
    assert len(found) == len(scores[[*car, "driverid"]].drop_duplicates())
    drivers = {name: i for i, name in enumerate(sorted(set(scores["driverid"])))}
    cars = {name: len(drivers) + i for i, name in enumerate(sorted(set(map(tuple, scores[car].to_numpy()))))}
    entry = np.zeros((len(scores), len(drivers) + len(cars)))
    entry[np.arange(len(scores)), scores["driverid"].map(drivers)] = 1
    entry[np.arange(len(scores)), [cars[tuple(c)] for c in scores[car].to_numpy()]] = 1
    exact = np.linalg.solve(entry.T @ entry + np.eye(entry.shape[1]), entry.T @ scores["score"].to_numpy())
    for column, at in (("driver_effect", found["driverid"].map(drivers)),
                       ("car_effect", [cars[tuple(c)] for c in found[car].to_numpy()])):
        np.testing.assert_allclose(found[column], exact[np.asarray(at)], rtol=1e-4, atol=1e-6)


def test_score_of_a_race_with_a_tie(spark):
    """Made-up race: first, two cars tied for second, and one not classified."""
    rows = [("x", 2020, 1, "R", d, "t", "Race", p) for d, p in
            [("a", 1.0), ("b", 2.0), ("c", 2.0), ("c", 2.0), ("d", None)]]
    race = spark.createDataFrame(rows, "series string, season int, roundnumber int, mode_code string,"
                                       " driverid string, teamid string, mode string, position double")
    assert {r.driverid: r.score for r in effects.race_scores(race).collect()} == {"a": 1.0, "b": -0.5, "c": -0.5}


def test_forecast_ranks_podiums_first(spark, sf_dir):
    as_of = datetime.date(2022, 7, 1)
    key = ["series", "season", "roundnumber", "mode_code", "driverid"]
    forecast = analytics.forecast_remaining_races(spark, sf_dir, as_of).toPandas()
    assert not forecast.duplicated(key).any() and forecast["p_podium"].between(0, 1).all()
    again = analytics.forecast_remaining_races(spark, sf_dir, as_of).toPandas()
    assert forecast.sort_values(key).to_numpy().tolist() == again.sort_values(key).to_numpy().tolist()
    podium = F.coalesce(F.col("position") <= 3, F.lit(False)).alias("podium")
    held = features.enrich_results(spark, sf_dir).select(*key, podium).distinct().toPandas().merge(forecast, on=key)
    ahead, behind = (held.loc[held["podium"] == x, "p_podium"].to_numpy() for x in (True, False))
    if len(ahead) and len(behind):
        wins = (ahead[:, None] > behind).mean() + (ahead[:, None] == behind).mean() / 2
        assert wins >= 0.65
