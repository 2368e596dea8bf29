"""Reports that put results and laps together: one row per race, and drivers recorded in two places at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.battles import OVERTAKES_SQL, overtakes
from pitwall.operators.enrich import ENRICHED_LAPS_SQL, ENRICHED_RESULTS_SQL, with_enriched
from pitwall.operators.laps import FASTEST_LAPS_SQL, fastest_laps, laps_once
from pitwall.schemas import SESSION_KEY

RACE = ["series", "season", "roundnumber"]
# Drivers can't be at two venues within this many hours.
TRAVEL_HOURS = 24


def _lap_figures(laps: DataFrame) -> DataFrame:
    """Per race with laps: stops, laps behind the safety car, passes, leaders and changes of the lead.

    Laps are reduced to one row per race and lap number before anything runs over a whole race.
    """
    by_lap = laps_once(laps, ["position", "pitintime_ms", "trackstatus"]).groupBy(*RACE, "lapnumber").agg(
        F.count("pitintime_ms").alias("stops"), F.max(F.contains("trackstatus", F.lit("4"))).alias("safety_car"),
        F.min(F.when(F.col("position") == 1, F.col("drivernumber"))).alias("leader"))
    led = Window.partitionBy(*RACE).orderBy("lapnumber").rowsBetween(Window.unboundedPreceding, -1)
    figures = by_lap.withColumn("before", F.last("leader", ignorenulls=True).over(led)).groupBy(*RACE).agg(
        F.sum("stops").alias("stops"), F.count_if("safety_car").alias("safety_car_laps"),
        F.count_distinct("leader").alias("leaders"), F.count_if(F.col("leader") != F.col("before")).alias("lead_changes"))
    passes = overtakes(laps).filter("not pit").groupBy(*RACE).agg(F.count("*").alias("passes"))
    fastest = fastest_laps(laps, 1).select(*RACE, F.col("drivernumber").alias("fastest_car"))
    return (figures.join(passes, RACE, "left").join(fastest, RACE, "left")
            .withColumn("passes", F.coalesce("passes", F.lit(0))))


def race_summaries(results: DataFrame, laps: DataFrame) -> DataFrame:
    """One row per race: who won, started first and was fastest, how many retired, and how eventful it was.

    Columns that come from laps are null for races without any.
    """
    entries = (results.filter("mode_code = 'R'").groupBy(*RACE, "driverid")
               .agg(F.first("date").alias("race_ts"), F.first("eventname").alias("eventname"),
                    F.max(F.col("classifiedposition") == "R").alias("retired"),
                    F.max(F.col("position") == 1).alias("won"), F.max(F.col("gridposition") == 1).alias("first")))
    races = entries.groupBy(*RACE).agg(
        F.first("race_ts").alias("race_ts"), F.first("eventname").alias("eventname"), F.count("*").alias("drivers"),
        F.count_if("retired").alias("retired"), F.min(F.when(F.col("won"), F.col("driverid"))).alias("winner"),
        F.min(F.when(F.col("first"), F.col("driverid"))).alias("pole"))
    return races.join(_lap_figures(laps.filter("mode_code = 'R'")), RACE, "left").select(
        *races.columns, "fastest_car", "stops", "safety_car_laps", "passes", "leaders", "lead_changes")


def double_booked_drivers(results: DataFrame, hours: float = TRAVEL_HOURS) -> DataFrame:
    """Pairs of sessions of different series, at different places and less than ``hours`` apart, that share a driver.

    Such a driver id covers two people. Sessions meet through spans of ``hours``: each one looks in its own span and its two
    neighbours, so a driver's sessions are never all paired. The session of the smaller series comes first.
    """
    span = int(hours * 3_600_000_000)
    key = [name for name in SESSION_KEY if name != "series"]
    entries = (results.filter("location is not null").groupBy(*SESSION_KEY, "driverid")
               .agg(F.first("fullname").alias("fullname"), F.first("location").alias("location"),
                    F.first(F.unix_micros("date")).alias("at")).withColumn("span", F.floor(F.col("at") / span)))
    others = entries.select(
        "driverid", F.explode(F.array(F.col("span") - 1, F.col("span"), F.col("span") + 1)).alias("span"),
        *[F.col(name).alias(f"other_{name}") for name in ("series", *key, "fullname", "location", "at")])
    apart = F.abs(F.col("at") - F.col("other_at"))
    return (entries.join(others, ["driverid", "span"])
            .filter((F.col("series") < F.col("other_series")) & (F.col("location") != F.col("other_location")) & (apart < span))
            .select("driverid", "series", *key, "fullname", "other_series", *[f"other_{name}" for name in key],
                    "other_fullname", (apart / 3_600_000_000).alias("hours_apart")))


# DuckDB statements over the landed tables stating what the reports return.
RACE_SUMMARIES_SQL = f"""
WITH enriched AS ({ENRICHED_RESULTS_SQL}), enriched_laps AS ({ENRICHED_LAPS_SQL}),
fastest AS ({FASTEST_LAPS_SQL}), passed AS ({OVERTAKES_SQL}),
laps AS (
  SELECT DISTINCT ON (series, season, roundnumber, drivernumber, lapnumber) *
  FROM enriched_laps WHERE mode_code = 'R'
), leads AS (
  SELECT series, season, roundnumber, lapnumber, min(drivernumber) AS leader
  FROM laps WHERE position = 1 GROUP BY ALL
), changes AS (
  SELECT *, lag(leader) OVER (PARTITION BY series, season, roundnumber ORDER BY lapnumber) AS before FROM leads
), lead AS (
  SELECT series, season, roundnumber, count(DISTINCT leader) AS leaders,
         count(*) FILTER (WHERE leader <> before) AS lead_changes
  FROM changes GROUP BY ALL
), figures AS (
  SELECT series, season, roundnumber, count(pitintime_ms) AS stops,
         count(DISTINCT lapnumber) FILTER (WHERE contains(trackstatus, '4')) AS safety_car_laps
  FROM laps GROUP BY ALL
), races AS (
  SELECT series, season, roundnumber, any_value(date) AS race_ts, any_value(eventname) AS eventname,
         count(DISTINCT driverid) AS drivers, count(DISTINCT driverid) FILTER (WHERE classifiedposition = 'R') AS retired,
         min(driverid) FILTER (WHERE position = 1) AS winner, min(driverid) FILTER (WHERE gridposition = 1) AS pole
  FROM enriched WHERE mode_code = 'R' GROUP BY ALL
)
SELECT r.*, (SELECT any_value(drivernumber) FROM fastest f WHERE rank = 1 AND mode_code = 'R' AND
             (f.series, f.season, f.roundnumber) = (r.series, r.season, r.roundnumber)) AS fastest_car,
       stops, safety_car_laps,
       CASE WHEN stops IS NOT NULL THEN (SELECT count(*) FROM passed p WHERE NOT pit AND mode_code = 'R' AND
             (p.series, p.season, p.roundnumber) = (r.series, r.season, r.roundnumber)) END AS passes,
       CASE WHEN stops IS NOT NULL THEN coalesce(leaders, 0) END AS leaders,
       CASE WHEN stops IS NOT NULL THEN coalesce(lead_changes, 0) END AS lead_changes
FROM races r LEFT JOIN figures USING (series, season, roundnumber) LEFT JOIN lead USING (series, season, roundnumber)
"""

DOUBLE_BOOKED_DRIVERS_SQL = with_enriched(f"""
, entries AS (
  SELECT DISTINCT ON (series, season, roundnumber, mode_code, driverid) * FROM enriched
)
SELECT a.driverid, a.series, a.season, a.roundnumber, a.mode_code, a.fullname, b.series AS other_series,
       b.season AS other_season, b.roundnumber AS other_roundnumber, b.mode_code AS other_mode_code,
       b.fullname AS other_fullname, abs(epoch_us(a.date) - epoch_us(b.date)) / 3600000000 AS hours_apart
FROM entries a JOIN entries b ON a.driverid = b.driverid AND a.series < b.series AND a.location <> b.location
 AND abs(epoch_us(a.date) - epoch_us(b.date)) < {TRAVEL_HOURS} * 3600000000
""")
