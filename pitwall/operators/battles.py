"""Fights between two cars of a session: passes on track and undercuts in the pits.

Both jobs first reduce the laps to one narrow row per car and lap. Cars then
meet on one lap of one session, so a group holds the cars of one field. Only
the pairs that fought become rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.enrich import with_enriched_laps
from pitwall.operators.laps import CAR, laps_once
from pitwall.schemas import SESSION_KEY

UNDERCUT_WINDOW = 5


def overtakes(laps: DataFrame) -> DataFrame:
    """One row per pass: the passing car, the car passed, the lap, and whether either pitted around it.

    A car passed another on a lap if it was behind it on the lap before and is ahead of it
    now. Laps without a place, or whose previous lap is missing, show no pass.
    """
    car = Window.partitionBy(*CAR).orderBy("lapnumber")
    pitted = F.col("pitintime_ms").isNotNull() | F.col("pitouttime_ms").isNotNull()
    steps = (laps_once(laps, ["position", "pitintime_ms", "pitouttime_ms"])
             .select(*CAR, "lapnumber", "position", pitted.alias("pitted"))
             .select("*", F.lag("lapnumber").over(car).alias("last_lap"),
                     F.lag("position").over(car).alias("before"),
                     F.lag("pitted").over(car).alias("pitted_before"))
             .filter((F.col("last_lap") == F.col("lapnumber") - 1)
                     & F.col("position").isNotNull() & F.col("before").isNotNull())
             .select(*CAR, "lapnumber", "position", "before",
                     (F.col("pitted") | F.col("pitted_before")).alias("pit")))
    other = steps.select(*SESSION_KEY, "lapnumber", F.col("drivernumber").alias("passed"),
                         F.col("position").alias("other_position"), F.col("before").alias("other_before"),
                         F.col("pit").alias("other_pit"))
    return (steps.join(other, [*SESSION_KEY, "lapnumber"])
            .filter((F.col("before") > F.col("other_before")) & (F.col("position") < F.col("other_position")))
            .select(*SESSION_KEY, "lapnumber", "drivernumber", "passed", "position",
                    (F.col("pit") | F.col("other_pit")).alias("pit")))


def undercuts(laps: DataFrame, window: int = UNDERCUT_WINDOW) -> DataFrame:
    """Attempts to pass the car ahead in a race by pitting before it, with the gap before and after.

    The car ahead is the one a place in front on the lap before the stop. It counts as
    attacked if it pits later, at most ``window`` laps after, and before the attacker's next stop.
    Gaps are differences of lap start times, on the attacker's in-lap and two laps after the
    rival's; negative means the attacker is ahead.
    """
    car = Window.partitionBy(*CAR).orderBy("lapnumber")
    later = (Window.partitionBy(*CAR).orderBy(F.desc("lapnumber"))
             .rowsBetween(Window.unboundedPreceding, -1))
    stop = F.when(F.col("pitintime_ms").isNotNull(), F.col("lapnumber"))
    run = (laps_once(laps.filter(F.col("mode_code") == "R"), ["position", "pitintime_ms", "lapstartdate"])
           .select(*CAR, "lapnumber", "position", F.unix_micros("lapstartdate").alias("started"),
                   stop.alias("stop"))
           .select("*", F.min("stop").over(later).alias("next_stop"),
                   F.lag("lapnumber").over(car).alias("last_lap"),
                   F.lag("position").over(car).alias("before"),
                   F.lead("lapnumber").over(car).alias("next_lap"),
                   F.lead("started").over(car).alias("next_started")))
    attackers = (run.filter(F.col("stop").isNotNull() & (F.col("last_lap") == F.col("lapnumber") - 1))
                 .select(*CAR, F.col("lapnumber").alias("in_lap"), F.col("last_lap").alias("lap"),
                         (F.col("before") - 1).alias("place"), "started",
                         F.col("next_stop").alias("own_next")))
    rivals = run.filter("next_stop is not null").select(
        *SESSION_KEY, F.col("lapnumber").alias("lap"), F.col("position").alias("place"),
        F.col("drivernumber").alias("rival"), F.col("next_stop").alias("rival_in_lap"),
        F.when(F.col("next_lap") == F.col("lapnumber") + 1, F.col("next_started")).alias("rival_started"))
    attempts = (attackers.join(rivals, [*SESSION_KEY, "lap", "place"])
                .filter((F.col("rival_in_lap") > F.col("in_lap"))
                        & (F.col("rival_in_lap") <= F.col("in_lap") + window)
                        & (F.col("own_next").isNull() | (F.col("own_next") > F.col("rival_in_lap"))))
                .withColumn("lapnumber", F.col("rival_in_lap") + 2))
    starts = run.select(*CAR, "lapnumber", F.col("started").alias("after"))
    rival_starts = starts.select(*SESSION_KEY, F.col("drivernumber").alias("rival"), "lapnumber",
                                 F.col("after").alias("rival_after"))
    gap_after = (F.col("after") - F.col("rival_after")) / 1000
    return (attempts.join(starts, [*CAR, "lapnumber"], "left")
            .join(rival_starts, [*SESSION_KEY, "rival", "lapnumber"], "left")
            .select(*CAR, "rival", "in_lap", "rival_in_lap",
                    ((F.col("started") - F.col("rival_started")) / 1000).alias("gap_before_ms"),
                    gap_after.alias("gap_after_ms"), (gap_after < 0).alias("worked")))


# DuckDB statements over the landed tables stating what the jobs return.
_ONCE = """
, once AS (
  SELECT DISTINCT series, season, roundnumber, mode_code, drivernumber, lapnumber, position,
         pitintime_ms, pitouttime_ms, lapstartdate
  FROM enriched_laps
)
"""

OVERTAKES_SQL = with_enriched_laps(_ONCE + """
SELECT a1.series, a1.season, a1.roundnumber, a1.mode_code, a1.lapnumber, a1.drivernumber,
       b1.drivernumber AS passed, a1.position,
       coalesce(a0.pitintime_ms, a0.pitouttime_ms, a1.pitintime_ms, a1.pitouttime_ms,
                b0.pitintime_ms, b0.pitouttime_ms, b1.pitintime_ms, b1.pitouttime_ms) IS NOT NULL AS pit
FROM once a1
JOIN once b1 USING (series, season, roundnumber, mode_code, lapnumber)
JOIN once a0 ON (a0.series, a0.season, a0.roundnumber, a0.mode_code, a0.drivernumber, a0.lapnumber)
              = (a1.series, a1.season, a1.roundnumber, a1.mode_code, a1.drivernumber, a1.lapnumber - 1)
JOIN once b0 ON (b0.series, b0.season, b0.roundnumber, b0.mode_code, b0.drivernumber, b0.lapnumber)
              = (b1.series, b1.season, b1.roundnumber, b1.mode_code, b1.drivernumber, b1.lapnumber - 1)
WHERE a1.position < b1.position AND a0.position > b0.position
""")

UNDERCUTS_SQL = with_enriched_laps(_ONCE + """
, race AS (
  SELECT *, (series, season, roundnumber) AS event FROM once WHERE mode_code = 'R'
), stops AS (
  SELECT event, drivernumber, lapnumber FROM race WHERE pitintime_ms IS NOT NULL
), pairs AS (
  SELECT a.event, a.series, a.season, a.roundnumber, a.mode_code, a.drivernumber, ahead.drivernumber AS rival,
         a.lapnumber AS in_lap, a.lapstartdate AS started,
         (SELECT min(s.lapnumber) FROM stops s
          WHERE s.event = a.event AND s.drivernumber = ahead.drivernumber
            AND s.lapnumber >= a.lapnumber) AS rival_in_lap
  FROM race a
  JOIN race own ON own.event = a.event AND own.drivernumber = a.drivernumber
               AND own.lapnumber = a.lapnumber - 1
  JOIN race ahead ON ahead.event = a.event AND ahead.lapnumber = a.lapnumber - 1
                 AND ahead.position = own.position - 1
  WHERE a.pitintime_ms IS NOT NULL
), gaps AS (
  SELECT p.*, (epoch_us(p.started) - epoch_us(r.lapstartdate)) / 1000.0 AS gap_before_ms,
         (epoch_us(a2.lapstartdate) - epoch_us(r2.lapstartdate)) / 1000.0 AS gap_after_ms
  FROM pairs p
  LEFT JOIN race r ON r.event = p.event AND r.drivernumber = p.rival AND r.lapnumber = p.in_lap
  LEFT JOIN race a2 ON a2.event = p.event AND a2.drivernumber = p.drivernumber
                   AND a2.lapnumber = p.rival_in_lap + 2
  LEFT JOIN race r2 ON r2.event = p.event AND r2.drivernumber = p.rival AND r2.lapnumber = p.rival_in_lap + 2
  WHERE p.rival_in_lap > p.in_lap AND p.rival_in_lap <= p.in_lap + 5
    AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.event = p.event AND s.drivernumber = p.drivernumber
                    AND s.lapnumber > p.in_lap AND s.lapnumber <= p.rival_in_lap)
)
SELECT series, season, roundnumber, mode_code, drivernumber, rival, in_lap, rival_in_lap,
       gap_before_ms, gap_after_ms, gap_after_ms < 0 AS worked
FROM gaps
""")
