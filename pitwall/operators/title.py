"""Chances of winning the title, from playing out the rest of a season many times."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The standard error of a chance is at most 0.005 with this many seasons played.
PLAYS, FIRST_ROUND = 10_000, 5

_ODDS = ("series string, season int, roundnumber int, driverid string, points double, remaining long,"
         " p_title double")


def _odds(points: np.ndarray, scored: np.ndarray, remaining: int, plays: int, seed: int) -> np.ndarray:
    """Each driver's share of the titles.

    ``scored`` holds a row per round so far. What counts is how often each of them is repeated, not in which order.
    """
    final = points[None, :]
    if remaining:
        rounds = len(scored)
        repeats = np.random.default_rng(seed).multinomial(remaining, np.full(rounds, 1 / rounds), plays)
        final = final + repeats @ scored
    won = final == final.max(axis=1, keepdims=True)
    return (won / won.sum(axis=1, keepdims=True)).mean(axis=0)


def _play(season: pd.DataFrame, plays: int, first_round: int) -> pd.DataFrame:
    table = season.pivot(index="roundnumber", columns="driverid", values="cum_points").sort_index()
    entered, totals = table.notna().to_numpy(), table.fillna(0.0).to_numpy()
    scored = np.diff(totals, axis=0, prepend=0.0)
    remaining = season.groupby("roundnumber")["remaining"].first()
    name, year = season["series"].iloc[0], int(season["season"].iloc[0])
    rounds = []
    for at in range(first_round - 1, len(table)):
        number, field = int(table.index[at]), entered[at]
        odds = _odds(totals[at, field], scored[:at + 1, field], int(remaining[number]), plays,
                     zlib.crc32(f"{name}/{year}/{number}".encode()))
        rounds.append(pd.DataFrame({
            "series": name, "season": year, "roundnumber": number, "driverid": table.columns[field],
            "points": totals[at, field], "remaining": int(remaining[number]), "p_title": odds}))
    return pd.concat(rounds) if rounds else pd.DataFrame()


def title_odds(progression: DataFrame, race_sessions: DataFrame, plays: int = PLAYS,
               first_round: int = FIRST_ROUND) -> DataFrame:
    """After each round from ``first_round`` on, every driver's chance of the title.

    ``progression`` is the table of :func:`pitwall.operators.standings.standings_progression`. Each
    round still scheduled repeats one of the rounds so far, drawn at random; drivers who tie for the
    title share it. The draws depend only on the season and the round, so a rerun gives the same chances. A season is
    played in one task: its table has a row per driver and round.
    """
    scheduled = race_sessions.groupBy("series", "season").agg(F.collect_set("roundnumber").alias("scheduled"))
    remaining = F.size(F.filter("scheduled", lambda number: number > F.col("roundnumber")))
    return (progression.join(scheduled, ["series", "season"])
            .select("series", "season", "roundnumber", "driverid", "cum_points", remaining.alias("remaining"))
            .groupBy("series", "season")
            .applyInPandas(lambda season: _play(season, plays, first_round), _ODDS))
