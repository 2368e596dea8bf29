"""Load cycles, pace without fuel and tyres, and title chances."""

import itertools
import os
from collections import defaultdict

import numpy as np
import pytest

from oracle import assert_same, duck
from pitwall.operators import cycles, laps, standings, title
from pitwall.plans import analytics

RACE = ["series", "season", "roundnumber", "mode_code"]


def test_cycle_metrics_match_sql(spark, sf_dir):
    assert assert_same(analytics.ingest_cycle_metrics(spark, sf_dir), duck(sf_dir), cycles.CYCLE_METRICS_SQL) > 0


def test_cycle_metrics_match_sql_on_odd_rows(spark, odd_dir):
    assert_same(analytics.ingest_cycle_metrics(spark, odd_dir), duck(odd_dir), cycles.CYCLE_METRICS_SQL)


def _replacing_files(spark):
    """Made-up deliveries: a file is replaced in its own cycle and, after an empty one, by an unreadable file."""
    day = "2020-01-{:02d} 00:00:00"
    rows = [(1, "results", "x/1", day.format(4), 10), (2, "results", "x/1", day.format(5), 20),
            (3, "laps", "x/laps/1", day.format(5), 400), (4, "results", "x/1", day.format(14), 5)]
    deliveries = spark.createDataFrame(rows, "delivery_id long, dataset string, file_name string, at string,"
                                             " file_bytes long").selectExpr("*", "cast(at as timestamp) as landed_at")
    return deliveries, spark.createDataFrame([(1,), (2,), (2,)], "delivery_id long"), \
        spark.createDataFrame([(3,), (3,), (3,)], "delivery_id long")


def test_a_replaced_file_leaves_storage(spark):
    found = cycles.cycle_metrics(*_replacing_files(spark)).orderBy("cycle_start").collect()
    assert [tuple(row)[1:] for row in found] == [
        (3, 430, 0, 0.0, 6, 2, 420), (0, 0, 0, None, 0, 2, 420), (1, 5, 1, 1.0, 0, 2, 405)]
    assert cycles.cycle_metrics(*[table.limit(0) for table in _replacing_files(spark)]).count() == 0


def _paces(race):
    """Ridge regression over the laps of one race, one column per unknown."""
    cars, compounds = sorted(set(race["drivernumber"])), sorted(set(race["compound"]))
    columns = [race["tyrelife"], race["lapnumber"], *[race["compound"] == c for c in compounds],
               *[race["drivernumber"] == c for c in cars]]
    x = np.column_stack([np.asarray(c, float) for c in columns])
    penalty = np.eye(x.shape[1])[:2 + len(compounds)]
    solved = np.linalg.lstsq(np.vstack([x, penalty]), np.concatenate([race["laptime_ms"], np.zeros(len(penalty))]),
                             rcond=None)[0]
    return {car: (solved[2 + len(compounds) + i], solved[0], solved[1]) for i, car in enumerate(cars)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_race_pace_solves_the_regression(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    clean = duck(base).execute(laps._laps_sql(
        "SELECT * FROM cl WHERE mode_code = 'R' AND compound IS NOT NULL AND NOT isnan(tyrelife)")).df()
    found = analytics.true_race_pace(spark, base).toPandas()
    assert len(found) == len(clean[[*RACE, "drivernumber"]].drop_duplicates()) > 0
    cars = {key: group.set_index("drivernumber") for key, group in found.groupby(RACE)}
    for key, race in clean.groupby(RACE):
        expected, rows = _paces(race), cars[key]
        for car, (pace, wear, fuel) in expected.items():
            np.testing.assert_allclose(rows.loc[car, ["pace_ms", "wear_ms", "fuel_ms"]].astype(float),
                                       [pace, wear, fuel], rtol=1e-6, atol=1e-3)
            assert rows.loc[car, "laps"] == (race["drivernumber"] == car).sum()
        assert rows["gap_ms"].min() == 0


def test_title_odds_equal_all_ways_to_finish_the_season(spark):
    """A made-up season of five rounds with two to come, every course of it counted."""
    scores = {"a": [10, 0, 6, 10, 0], "b": [6, 10, 0, 6, 6], "c": [0, 6, 10, 0, 10]}
    rows = [("x", 2020, at + 1, "R", driver, float(points)) for driver, season in scores.items()
            for at, points in enumerate(season)]
    results = spark.createDataFrame(rows, "series string, season int, roundnumber int, mode_code string,"
                                          " driverid string, points double")
    schedule = spark.createDataFrame([("x", 2020, n) for n in (1, 2, 3, 4, 5, 7, 7, 9)],
                                     "series string, season int, roundnumber int")
    expected = defaultdict(float)
    for courses in itertools.product(range(5), repeat=2):
        final = {d: sum(s) + sum(s[at] for at in courses) for d, s in scores.items()}
        first = [d for d in final if final[d] == max(final.values())]
        for driver in first:
            expected[driver] += 1 / 25 / len(first)
    found = title.title_odds(standings.standings_progression(results), schedule).collect()
    assert {row["driverid"]: (row["roundnumber"], row["points"], row["remaining"]) for row in found} == {
        driver: (5, float(sum(s)), 2) for driver, s in scores.items()}
    for row in found:
        assert abs(row["p_title"] - expected[row["driverid"]]) < 0.02


def test_title_odds_keep_their_laws(spark, sf_dir):
    found = analytics.title_odds(spark, sf_dir).toPandas()
    rounds = found.groupby(["series", "season", "roundnumber"])
    assert len(found) and np.allclose(rounds["p_title"].sum(), 1)
    over = found[found["remaining"] == 0]
    leads = over["points"] == over.groupby(["series", "season"])["points"].transform("max")
    shares = leads / leads.groupby([over["series"], over["season"]]).transform("sum")
    assert np.array_equal(over["p_title"], shares)
    # without the later rounds' results, the chances so far stay
    progression = analytics.standings_progression(spark, sf_dir).filter("roundnumber <= 8")
    earlier = title.title_odds(progression, analytics.RacingTables(spark, sf_dir).race_sessions).toPandas()
    key = ["series", "season", "roundnumber", "driverid"]
    same = found[found["roundnumber"] <= 8].sort_values(key).to_numpy().tolist()
    assert earlier.sort_values(key).to_numpy().tolist() == same
