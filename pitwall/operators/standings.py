"""Championship standings, careers and race-by-race form over enriched results.

All jobs here aggregate enriched result rows. Per-driver windows (streaks,
rolling form) run over one row per race a driver entered, which is bounded by
the number of races held, never by the size of the raw tables. Team-mate
pairs come from a self-join within one team's cars in one session, a group
bounded by the cars a team may enter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.current import latest_schedule
from pitwall.operators.enrich import with_enriched
from pitwall.schemas import SESSION_KEY

RACE_ORDER = ["date", "series", "season", "roundnumber"]


def _once(results: DataFrame, *cols: str) -> DataFrame:
    """One row per (session key, driverid): repeats of a delivery are identical copies."""
    return results.dropDuplicates([*SESSION_KEY, "driverid"]).select(*SESSION_KEY, "driverid", *cols)


def driver_career_spans(results: DataFrame) -> DataFrame:
    """Per driver: first and last session, entries, series, seasons and teams driven for."""
    return (results.groupBy("driverid").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("series").alias("series_count"),
        F.count_distinct("series", "season").alias("seasons"),
        F.count_distinct("teamid").alias("teams"),
        F.min(F.struct("date", "series")).getField("series").alias("first_series")))


def driver_season_stats(results: DataFrame) -> DataFrame:
    """Per driver, series and season: entries, wins, podiums, points, best finish, retirements."""
    return results.groupBy("driverid", "series", "season").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= 3).alias("podiums"),
        F.sum("points").alias("points"),
        F.min("position").alias("best_position"),
        F.count_if(F.col("classifiedposition") == "R").alias("retirements"))


def driver_standings(results: DataFrame) -> DataFrame:
    """Per series and season: each driver's points, wins and championship place."""
    totals = results.groupBy("series", "season", "driverid").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    w = Window.partitionBy("series", "season").orderBy(F.desc("points"), F.desc("wins"))
    return totals.select("series", "season", "driverid", "points", "wins",
                         F.rank().over(w).cast("int").alias("place"))


def team_standings(results: DataFrame) -> DataFrame:
    """Per series and season: each team's points, distinct drivers and place."""
    totals = results.groupBy("series", "season", "teamid").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"),
        F.count_distinct("driverid").alias("drivers"))
    w = Window.partitionBy("series", "season").orderBy(F.desc("points"))
    return totals.select("series", "season", "teamid", "points", "drivers",
                         F.rank().over(w).cast("int").alias("place"))


def standings_progression(results: DataFrame) -> DataFrame:
    """After each round, each driver's cumulative season points and place.

    Per-round points are summed first; every driver is then carried through
    each later round of the season (rounds of a season are few), the running
    total is a window sum over the driver's rounds, and places are ranks
    within each (series, season, round).
    """
    per_round = results.groupBy("series", "season", "roundnumber", "driverid").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("pts"))
    rounds = per_round.select("series", "season", "roundnumber").distinct()
    debut = per_round.groupBy("series", "season", "driverid").agg(
        F.min("roundnumber").alias("first_round"))
    carried = (debut.join(rounds, ["series", "season"])
               .filter(F.col("roundnumber") >= F.col("first_round"))
               .join(per_round, ["series", "season", "roundnumber", "driverid"], "left"))
    cum = F.sum(F.coalesce(F.col("pts"), F.lit(0.0))).over(
        Window.partitionBy("series", "season", "driverid").orderBy("roundnumber")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_cum = carried.select("series", "season", "roundnumber", "driverid", cum.alias("cum_points"))
    place = F.rank().over(Window.partitionBy("series", "season", "roundnumber")
                          .orderBy(F.desc("cum_points")))
    return with_cum.select("series", "season", "roundnumber", "driverid", "cum_points",
                           place.cast("int").alias("place"))


def teammate_head_to_head(results: DataFrame) -> DataFrame:
    """Per team, season and team-mate pair: shared sessions and who finished ahead how often."""
    cars = _once(results, "teamid", "position")
    a = cars.select(*SESSION_KEY, "teamid", F.col("driverid").alias("driver_a"),
                    F.col("position").alias("pos_a"))
    b = cars.select(*SESSION_KEY, "teamid", F.col("driverid").alias("driver_b"),
                    F.col("position").alias("pos_b"))
    pairs = a.join(b, [*SESSION_KEY, "teamid"]).filter(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("series", "season", "teamid", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("shared"),
        F.count_if(F.col("pos_a") < F.col("pos_b")).alias("a_ahead"),
        F.count_if(F.col("pos_b") < F.col("pos_a")).alias("b_ahead"))


def _races(results: DataFrame) -> DataFrame:
    return _once(results.filter(F.col("mode") == "Race"), "date", "points", "position", "location")


def points_streaks(results: DataFrame) -> DataFrame:
    """Per driver: races, longest run of consecutive scoring races, and the run still open."""
    races = _races(results).withColumn("scored", F.coalesce(F.col("points") >= 1, F.lit(False)))
    w = Window.partitionBy("driverid").orderBy(*RACE_ORDER)
    # a run is identified by the number of non-scoring races before it
    runs = races.withColumn("run", F.sum(F.when(F.col("scored"), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_run = runs.groupBy("driverid", "run").agg(
        F.count_if("scored").alias("length"),
        F.count(F.lit(1)).alias("races_in_run"))
    last_run = runs.groupBy("driverid").agg(F.max("run").alias("run"), F.count(F.lit(1)).alias("races"))
    best = per_run.groupBy("driverid").agg(F.max("length").alias("longest_streak"))
    current = per_run.join(last_run, ["driverid", "run"]).select(
        "driverid", "races", F.col("length").alias("current_streak"))
    return (current.join(best, "driverid")
            .select("driverid", F.col("races").cast("long"), F.col("longest_streak").cast("long"),
                    F.col("current_streak").cast("long")))


def driver_form_rolling(results: DataFrame) -> DataFrame:
    """Per driver and race: mean points over that race and up to four races before it."""
    w = Window.partitionBy("driverid").orderBy(*RACE_ORDER).rowsBetween(-4, Window.currentRow)
    return _races(results).select(
        *SESSION_KEY, "driverid", "date",
        F.count(F.lit(1)).over(w).alias("races_in_window"),
        F.avg("points").over(w).alias("form_points"))


def circuit_winners(results: DataFrame) -> DataFrame:
    """Per venue: races held, distinct winners, the most frequent winner and their wins."""
    races = _races(results).filter(F.col("location").isNotNull())
    held = races.groupBy("location").agg(
        F.count_distinct(*SESSION_KEY).alias("races"),
        F.count_distinct(F.when(F.col("position") == 1, F.col("driverid"))).alias("winners"))
    wins = (races.filter(F.col("position") == 1)
            .groupBy("location", "driverid").agg(F.count(F.lit(1)).alias("wins")))
    top = wins.groupBy("location").agg(
        F.min_by("driverid", F.struct(-F.col("wins"), F.col("driverid"))).alias("top_winner"),
        F.max("wins").alias("top_wins"))
    return (held.join(top, "location", "left")
            .select("location", "races", "winners", "top_winner",
                    F.coalesce(F.col("top_wins"), F.lit(0)).cast("long").alias("top_wins")))


def grid_finish_matrix(results: DataFrame) -> DataFrame:
    """Race results counted by (grid place, finishing place); NULL is a value of its own."""
    return (results.filter(F.col("mode") == "Race")
            .groupBy("gridposition", "position").agg(F.count(F.lit(1)).alias("results")))


def championship_clinch(results: DataFrame, race_sessions: DataFrame) -> DataFrame:
    """Per series and season: the round after which the eventual champion could not be caught.

    The champion is the driver placed first in the final standings (ties go to
    the smallest driverid). The points still available after round r are the
    sum, over the sessions of later rounds, of the most points any driver
    scored in that session. A session scheduled after the series' newest one with results is
    still to come and counts with the most points scored in any session of that kind in the series. The title is clinched after the first round r at
    which the champion's total exceeds every rival's total plus the points
    still available; ``clinch_round`` is NULL when it is decided only by
    tie-breaks or never before the end, and then equals the last round only if
    the champion leads outright at the end.
    """
    final = driver_standings(results)
    champ = (final.filter(F.col("place") == 1).groupBy("series", "season")
             .agg(F.min("driverid").alias("champion")))
    progress = standings_progression(results)
    scored = (results.groupBy(*SESSION_KEY)
              .agg(F.max(F.coalesce(F.col("points"), F.lit(0.0))).alias("smax")))
    usual = scored.groupBy("series", "mode_code").agg(F.max("smax").alias("smax"))
    newest = results.groupBy("series").agg(F.max("date").alias("newest"))
    to_come = (latest_schedule(race_sessions, ["session_ts"]).join(newest, "series").filter("session_ts > newest")
               .join(usual, ["series", "mode_code"]).select(*SESSION_KEY, "smax")
               .join(scored.select(*SESSION_KEY), SESSION_KEY, "left_anti"))
    session_max = (scored.unionByName(to_come)
                   .groupBy("series", "season", "roundnumber").agg(F.sum("smax").alias("round_max")))
    later = Window.partitionBy("series", "season").orderBy("roundnumber") \
        .rowsBetween(1, Window.unboundedFollowing)
    remaining = session_max.select(
        "series", "season", "roundnumber",
        F.coalesce(F.sum("round_max").over(later), F.lit(0.0)).alias("remaining"))
    standing = progress.join(champ, ["series", "season"])
    per_round = standing.groupBy("series", "season", "roundnumber", "champion").agg(
        F.max(F.when(F.col("driverid") == F.col("champion"), F.col("cum_points"))).alias("champ_pts"),
        F.max(F.when(F.col("driverid") != F.col("champion"), F.col("cum_points"))).alias("rival_pts"))
    decided = (per_round.join(remaining, ["series", "season", "roundnumber"])
               .withColumn("safe", F.coalesce(F.col("champ_pts"), F.lit(0.0))
                           > F.coalesce(F.col("rival_pts"), F.lit(0.0)) + F.col("remaining")))
    return decided.groupBy("series", "season", "champion").agg(
        F.min(F.when(F.col("safe"), F.col("roundnumber"))).cast("int").alias("clinch_round"),
        F.max("roundnumber").cast("int").alias("rounds"),
        F.max_by("champ_pts", "roundnumber").alias("champion_points"))


# DuckDB statements over the landed tables stating what these jobs return.
DRIVER_CAREER_SPANS_SQL = with_enriched("""
SELECT driverid, min(date) AS first_date, max(date) AS last_date, count(*) AS entries,
       count(DISTINCT series) AS series_count, count(DISTINCT (series, season)) AS seasons,
       count(DISTINCT teamid) AS teams,
       arg_min(series, (date, series)) AS first_series
FROM enriched GROUP BY driverid
""")

DRIVER_SEASON_STATS_SQL = with_enriched("""
SELECT driverid, series, season, count(*) AS entries,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position <= 3) AS podiums,
       sum(points) AS points, min(position) AS best_position,
       count(*) FILTER (WHERE classifiedposition = 'R') AS retirements
FROM enriched GROUP BY driverid, series, season
""")

DRIVER_STANDINGS_SQL = with_enriched("""
, t AS (
  SELECT series, season, driverid, sum(coalesce(points, 0)) AS points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM enriched GROUP BY series, season, driverid
)
SELECT a.series, a.season, a.driverid, a.points, a.wins,
       CAST(1 + (SELECT count(*) FROM t b WHERE b.series = a.series AND b.season = a.season
                 AND (b.points > a.points OR (b.points = a.points AND b.wins > a.wins))) AS INTEGER)
         AS place
FROM t a
""")

TEAM_STANDINGS_SQL = with_enriched("""
, t AS (
  SELECT series, season, teamid, sum(coalesce(points, 0)) AS points,
         count(DISTINCT driverid) AS drivers
  FROM enriched GROUP BY series, season, teamid
)
SELECT a.series, a.season, a.teamid, a.points, a.drivers,
       CAST(1 + (SELECT count(*) FROM t b WHERE b.series = a.series AND b.season = a.season
                 AND b.points > a.points) AS INTEGER) AS place
FROM t a
""")

STANDINGS_PROGRESSION_SQL = with_enriched("""
, pr AS (
  SELECT series, season, roundnumber, driverid, sum(coalesce(points, 0)) AS pts
  FROM enriched GROUP BY series, season, roundnumber, driverid
), rounds AS (SELECT DISTINCT series, season, roundnumber FROM pr)
, drivers AS (SELECT DISTINCT series, season, driverid FROM pr)
, cum AS (
  SELECT r.series, r.season, r.roundnumber, d.driverid,
         (SELECT sum(p.pts) FROM pr p WHERE p.series = r.series AND p.season = r.season
            AND p.driverid = d.driverid AND p.roundnumber <= r.roundnumber) AS cum_points
  FROM rounds r JOIN drivers d ON r.series = d.series AND r.season = d.season
)
SELECT series, season, roundnumber, driverid, cum_points,
       CAST(rank() OVER (PARTITION BY series, season, roundnumber ORDER BY cum_points DESC)
            AS INTEGER) AS place
FROM cum WHERE cum_points IS NOT NULL
""")

TEAMMATE_HEAD_TO_HEAD_SQL = with_enriched("""
, cars AS (
  SELECT DISTINCT series, season, roundnumber, mode_code, driverid, teamid, position FROM enriched
)
SELECT a.series, a.season, a.teamid, a.driverid AS driver_a, b.driverid AS driver_b,
       count(*) AS shared,
       count(*) FILTER (WHERE a.position < b.position) AS a_ahead,
       count(*) FILTER (WHERE b.position < a.position) AS b_ahead
FROM cars a JOIN cars b ON a.series = b.series AND a.season = b.season
  AND a.roundnumber = b.roundnumber AND a.mode_code = b.mode_code AND a.teamid = b.teamid
  AND a.driverid < b.driverid
GROUP BY a.series, a.season, a.teamid, a.driverid, b.driverid
""")

_RACES_SQL = """
, races AS (
  SELECT DISTINCT series, season, roundnumber, mode_code, driverid, date, points, position, location
  FROM enriched WHERE mode = 'Race'
)"""

POINTS_STREAKS_SQL = with_enriched(_RACES_SQL + """
, seq AS (
  SELECT driverid, coalesce(points >= 1, false) AS scored,
         row_number() OVER (PARTITION BY driverid ORDER BY date, series, season, roundnumber) AS i
  FROM races
), islands AS (
  SELECT driverid, i, scored,
         i - row_number() OVER (PARTITION BY driverid, scored ORDER BY i) AS grp
  FROM seq
), runs AS (
  SELECT driverid, grp, count(*) AS len, max(i) AS last_i FROM islands WHERE scored
  GROUP BY driverid, grp
), tot AS (SELECT driverid, count(*) AS races FROM seq GROUP BY driverid)
SELECT t.driverid, t.races,
       coalesce((SELECT max(len) FROM runs r WHERE r.driverid = t.driverid), 0) AS longest_streak,
       coalesce((SELECT max(len) FROM runs r WHERE r.driverid = t.driverid AND r.last_i = t.races), 0)
         AS current_streak
FROM tot t
""")

DRIVER_FORM_ROLLING_SQL = with_enriched(_RACES_SQL + """
SELECT series, season, roundnumber, mode_code, driverid, date,
       count(*) OVER w AS races_in_window, avg(points) OVER w AS form_points
FROM races
WINDOW w AS (PARTITION BY driverid ORDER BY date, series, season, roundnumber
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
""")

CIRCUIT_WINNERS_SQL = with_enriched(_RACES_SQL + """
, r AS (SELECT * FROM races WHERE location IS NOT NULL)
, w AS (SELECT location, driverid, count(*) AS wins FROM r WHERE position = 1 GROUP BY ALL)
, top AS (SELECT location, arg_min(driverid, (-wins, driverid)) AS top_winner, max(wins) AS top_wins
          FROM w GROUP BY location)
SELECT r.location, count(DISTINCT (series, season, roundnumber, mode_code)) AS races,
       count(DISTINCT driverid) FILTER (WHERE position = 1) AS winners,
       any_value(top.top_winner) AS top_winner, coalesce(any_value(top.top_wins), 0) AS top_wins
FROM r LEFT JOIN top ON r.location = top.location
GROUP BY r.location
""")

GRID_FINISH_MATRIX_SQL = with_enriched("""
SELECT gridposition, position, count(*) AS results FROM enriched WHERE mode = 'Race'
GROUP BY gridposition, position
""")
