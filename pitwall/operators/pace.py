"""What a car's lap times say once fuel, tyre wear and compound are taken out of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.laps import CAR, CLEAN, is_clean, laps_once
from pitwall.schemas import SESSION_KEY

_PACE = ("series string, season int, roundnumber int, mode_code string, drivernumber string, laps long,"
         " pace_ms double, gap_ms double, wear_ms double, fuel_ms double")


def _fit(race: pd.DataFrame) -> pd.DataFrame:
    """Solve one race from its sums per car and compound.

    The paces carry no penalty, so they drop out of the equations: what is left is a system of
    wear, fuel and the compounds, and the paces follow from its solution.
    """
    car, names = pd.factorize(race["drivernumber"], use_na_sentinel=False)
    compound, compounds = pd.factorize(race["compound"])
    size = 2 + len(compounds)
    by_car, squares, times = np.zeros((len(names), size)), np.eye(size), np.zeros(size)
    for column, name in enumerate(("age", "lap")):
        np.add.at(by_car[:, column], car, race[name])
        np.add.at(squares[column], compound + 2, race[name])
        np.add.at(squares[:, column], compound + 2, race[name])
        times[column] = race[f"{name}_time"].sum()
    squares[:2, :2] += [[race["age_age"].sum(), race["age_lap"].sum()], [race["age_lap"].sum(), race["lap_lap"].sum()]]
    np.add.at(by_car, (car, compound + 2), race["laps"])
    np.add.at(squares, (compound + 2, compound + 2), race["laps"])
    np.add.at(times, compound + 2, race["time"])
    laps, time = np.bincount(car, race["laps"]), np.bincount(car, race["time"])
    means = by_car / laps[:, None]
    effects = np.linalg.solve(squares - by_car.T @ means, times - means.T @ time)
    pace = time / laps - means @ effects
    return pd.DataFrame({**{key: race[key].iloc[0] for key in SESSION_KEY}, "drivernumber": names,
                         "laps": laps.astype("int64"), "pace_ms": pace, "gap_ms": pace - pace.min(),
                         "wear_ms": effects[0], "fuel_ms": effects[1]})


def true_race_pace(laps: DataFrame) -> DataFrame:
    """Per race and car: the lap time left after tyre wear, fuel load and compound, and the gap to the best.

    A clean lap's time is modelled as the car's pace, an effect of the compound, and a cost per
    lap of tyre age and per lap of the race; all but the paces are held small by a ridge penalty
    of 1. Spark sums the laps per car and compound; each race is then solved from those few sums.
    """
    age, lap, time = (F.col(name).cast("double") for name in ("tyrelife", "lapnumber", "laptime_ms"))
    sums = (laps_once(laps.filter(F.col("mode_code") == "R"), ["compound", "tyrelife", *CLEAN])
            .filter(is_clean() & F.col("compound").isNotNull() & F.col("tyrelife").isNotNull()
                    & ~F.isnan("tyrelife"))
            .groupBy(*CAR, "compound")
            .agg(F.count(F.lit(1)).alias("laps"), F.sum(time).alias("time"), F.sum(age).alias("age"),
                 F.sum(lap).alias("lap"), F.sum(age * age).alias("age_age"), F.sum(lap * lap).alias("lap_lap"),
                 F.sum(age * lap).alias("age_lap"), F.sum(age * time).alias("age_time"),
                 F.sum(lap * time).alias("lap_time")))
    return sums.groupBy(*SESSION_KEY).applyInPandas(_fit, _PACE)
