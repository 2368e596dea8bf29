"""Lap analytics over enriched (current) laps.

Laps are the largest table. A lap counts once per (session, car, lap
number); the dedupe is a map-side-combined aggregate, so repeated copies
collapse before anything is shuffled and only the columns a job reads travel.
Later groupings then shuffle the narrow deduplicated rows. Groups are cars,
laps of a session or sessions; per-session results are built from per-car
partial results (top-k candidates, minima, algebraic sums), so neither a
session nor the team holding a large share of all laps concentrates the raw
rows in one task.

A *clean* lap has a lap time, is not deleted, ran under green flag only
(``trackstatus`` exactly ``'1'``), is not the first lap and is neither an in-
nor an out-lap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.enrich import with_enriched_laps
from pitwall.schemas import SESSION_KEY

CAR = [*SESSION_KEY, "drivernumber"]
LAP = [*CAR, "lapnumber"]


def is_clean() -> Column:
    return (F.col("laptime_ms").isNotNull()
            & ~F.coalesce(F.col("deleted"), F.lit(False))
            & (F.col("trackstatus") == "1")
            & (F.col("lapnumber") > 1)
            & F.col("pitintime_ms").isNull()
            & F.col("pitouttime_ms").isNull())


def is_valid() -> Column:
    return F.col("laptime_ms").isNotNull() & ~F.coalesce(F.col("deleted"), F.lit(False))


CLEAN = ["laptime_ms", "deleted", "trackstatus", "pitintime_ms", "pitouttime_ms"]


def laps_once(laps: DataFrame, columns: list[str]) -> DataFrame:
    """Each (session, car, lap) once, with the lap key and ``columns``.

    Rows of one lap in the current delivery are exact copies, so a distinct
    over the columns a job reads is the dedupe; it is a hash aggregate that
    combines copies map-side before the shuffle and carries only those columns.
    """
    return laps.select(*dict.fromkeys([*LAP, *columns])).distinct()


def car_drivers(results: DataFrame) -> DataFrame:
    """The driverid of each car (session key, drivernumber) from enriched results."""
    return results.groupBy(*CAR).agg(F.min("driverid").alias("driverid"))


def driver_lap_pace(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Per car and session: clean laps, their mean and the best clean lap."""
    clean = F.when(is_clean(), F.col("laptime_ms"))
    pace = laps_once(laps, CLEAN).groupBy(*CAR).agg(
        F.count(clean).alias("clean_laps"),
        F.avg(clean).alias("mean_ms"),
        F.min(clean).alias("best_ms"))
    return (pace.join(car_drivers(results), CAR, "left")
            .select(*CAR, "driverid", "clean_laps", "mean_ms", "best_ms"))


def fastest_laps(laps: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` fastest valid laps of every session, ties to the earlier start, then car.

    Each car first keeps its own ``top`` fastest laps (the session's top laps
    are among them), then sessions rank those candidates.
    """
    valid = laps_once(laps, ["laptime_ms", "deleted", "lapstartdate", "driver"]).filter(is_valid())
    order = ["laptime_ms", "lapstartdate", "drivernumber", "lapnumber"]
    per_car = (valid.withColumn("car_rank", F.row_number().over(
        Window.partitionBy(*CAR).orderBy(*order))).filter(F.col("car_rank") <= top))
    w = Window.partitionBy(*SESSION_KEY).orderBy(*order)
    ranked = per_car.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select(*SESSION_KEY, F.col("rank").cast("int"), "drivernumber", "driver",
                         "lapnumber", "laptime_ms")


def stint_summary(laps: DataFrame) -> DataFrame:
    """Per car, session and stint: compound, laps, starting tyre age and mean clean lap."""
    clean = F.when(is_clean(), F.col("laptime_ms"))
    first = F.min_by(F.struct("compound", "tyrelife"), F.col("lapnumber"))
    return (laps_once(laps, ["stint", "compound", "tyrelife", *CLEAN])
            .filter(F.col("stint").isNotNull())
            .groupBy(*CAR, "stint").agg(
                first.alias("first"),
                F.min("lapnumber").alias("first_lap"),
                F.max("lapnumber").alias("last_lap"),
                F.count(F.lit(1)).alias("laps"),
                F.avg(clean).alias("mean_ms"))
            .select(*CAR, "stint", F.col("first.compound").alias("compound"), "first_lap", "last_lap",
                    "laps", F.col("first.tyrelife").alias("start_tyrelife"), "mean_ms"))


def _car_window() -> Window:
    return Window.partitionBy(*CAR).orderBy("lapnumber")


def pit_stops(laps: DataFrame) -> DataFrame:
    """Per car and session: pit stops, timed stops and the total time in the pit lane."""
    w = _car_window()
    lapped = laps_once(laps, ["pitintime_ms", "pitouttime_ms"]).select(
        *CAR, "lapnumber", "pitintime_ms",
        F.lead("lapnumber").over(w).alias("next_lap"),
        F.lead("pitouttime_ms").over(w).alias("next_out"))
    stop = F.col("pitintime_ms").isNotNull()
    timed = stop & (F.col("next_lap") == F.col("lapnumber") + 1) & F.col("next_out").isNotNull()
    return lapped.groupBy(*CAR).agg(
        F.count_if(stop).alias("stops"),
        F.count_if(timed).alias("timed_stops"),
        F.sum(F.when(timed, F.col("next_out") - F.col("pitintime_ms"))).alias("pit_ms"))


def pit_stop_losses(laps: DataFrame) -> DataFrame:
    """Per pit stop: in-lap and out-lap times and the time lost against the car's clean pace.

    ``loss_ms`` is in-lap plus out-lap minus twice the mean clean lap of the
    same car in the session; NULL when either lap time or the pace is missing.
    The pace and the next lap come from windows over the car, sharing one
    partitioning.
    """
    car = Window.partitionBy(*CAR)
    once = laps_once(laps, CLEAN)
    lapped = once.select(
        *CAR, "lapnumber", "laptime_ms", "pitintime_ms",
        F.lead("lapnumber").over(car.orderBy("lapnumber")).alias("next_lap"),
        F.lead("laptime_ms").over(car.orderBy("lapnumber")).alias("next_time"),
        F.lead("pitouttime_ms").over(car.orderBy("lapnumber")).alias("next_out"),
        F.avg(F.when(is_clean(), F.col("laptime_ms"))).over(car).alias("pace_ms"))
    stops = lapped.filter(F.col("pitintime_ms").isNotNull())
    out_lap = F.when((F.col("next_lap") == F.col("lapnumber") + 1) & F.col("next_out").isNotNull(),
                     F.col("next_time"))
    return stops.select(
        *CAR, "lapnumber", F.col("laptime_ms").alias("in_lap_ms"), out_lap.alias("out_lap_ms"),
        "pace_ms", (F.col("laptime_ms") + out_lap - 2 * F.col("pace_ms")).alias("loss_ms"))


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Per car and session: places gained and lost lap to lap, first and last recorded place."""
    w = _car_window()
    lapped = laps_once(laps, ["position"]).select(
        *CAR, "lapnumber", "position",
        F.lag("lapnumber").over(w).alias("prev_lap"),
        F.lag("position").over(w).alias("prev_pos"))
    step = F.when(F.col("prev_lap") == F.col("lapnumber") - 1, F.col("prev_pos") - F.col("position"))
    return lapped.groupBy(*CAR).agg(
        F.min_by("position", "lapnumber").alias("first_position"),
        F.max_by("position", "lapnumber").alias("last_position"),
        F.coalesce(F.sum(F.when(step > 0, step)), F.lit(0.0)).alias("gained"),
        F.coalesce(F.sum(F.when(step < 0, -step)), F.lit(0.0)).alias("lost"))


def theoretical_best_laps(laps: DataFrame) -> DataFrame:
    """Per car and session: best sectors, their sum, and the best actual lap."""
    counted = (laps_once(laps, ["deleted", "sector1_ms", "sector2_ms", "sector3_ms", "laptime_ms"])
               .filter(~F.coalesce(F.col("deleted"), F.lit(False))))
    return (counted.groupBy(*CAR).agg(
        F.min("sector1_ms").alias("best_s1"),
        F.min("sector2_ms").alias("best_s2"),
        F.min("sector3_ms").alias("best_s3"),
        F.min("laptime_ms").alias("best_lap_ms"))
        .select(*CAR, "best_s1", "best_s2", "best_s3",
                (F.col("best_s1") + F.col("best_s2") + F.col("best_s3")).alias("theoretical_ms"),
                "best_lap_ms"))


def lap_gap_to_leader(laps: DataFrame) -> DataFrame:
    """For every car and lap: milliseconds behind the first car to start that lap."""
    lap_of_session = [*SESSION_KEY, "lapnumber"]
    w = Window.partitionBy(*lap_of_session)
    once = laps_once(laps, ["lapstartdate"])
    leader = F.min("lapstartdate").over(w)
    gap = F.floor((F.unix_micros(F.col("lapstartdate")) - F.unix_micros(F.col("leader_start")))
                  / 1000).cast("long")
    return (once.select(*lap_of_session, "drivernumber", "lapstartdate",
                        leader.alias("leader_start"), F.count(F.lit(1)).over(w).alias("cars"))
            .select(*SESSION_KEY, "lapnumber", "drivernumber", "leader_start",
                    gap.alias("gap_ms"), "cars"))


def track_status_laps(laps: DataFrame) -> DataFrame:
    """Per session: car-laps under green, yellow, safety car and virtual safety car."""
    ts = F.col("trackstatus")
    return laps_once(laps, ["trackstatus"]).groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("car_laps"),
        F.count_if(ts == "1").alias("green"),
        F.count_if(ts.contains("2")).alias("yellow"),
        F.count_if(ts.contains("4")).alias("safety_car"),
        F.count_if(ts.contains("6") | ts.contains("7")).alias("virtual_sc"),
        F.max("lapnumber").alias("laps"))


def lap_time_consistency(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Per driver and season: clean race laps, mean, population deviation and its ratio to the mean."""
    clean = (laps_once(laps.filter(F.col("mode_code") == "R"), CLEAN).filter(is_clean())
             .join(car_drivers(results), CAR))
    stats = clean.groupBy("driverid", "season").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("laptime_ms").alias("mean_ms"),
        F.stddev_pop("laptime_ms").alias("std_ms"))
    return stats.select("driverid", "season", "laps", "mean_ms", "std_ms",
                        (F.col("std_ms") / F.col("mean_ms")).alias("cv"))


def lap_time_anomalies(laps: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Clean laps more than ``threshold`` population deviations from the car's session mean."""
    w = Window.partitionBy(*CAR)
    clean = laps_once(laps, CLEAN).filter(is_clean()).select(
        *CAR, "lapnumber", "laptime_ms",
        F.avg("laptime_ms").over(w).alias("mean_ms"),
        F.stddev_pop("laptime_ms").over(w).alias("sd"),
        F.count(F.lit(1)).over(w).alias("n"))
    z = (F.col("laptime_ms") - F.col("mean_ms")) / F.col("sd")
    return (clean.filter((F.col("n") >= 2) & (F.col("sd") > 0)
                         & (F.abs(F.col("laptime_ms") - F.col("mean_ms")) > threshold * F.col("sd")))
            .select(*CAR, "lapnumber", "laptime_ms", "mean_ms", z.alias("z")))


def team_pace_gap(laps: DataFrame) -> DataFrame:
    """Per series, season and team: mean gap (percent) of the team's best clean lap to the session best."""
    clean = laps_once(laps, ["team", *CLEAN]).filter(is_clean())
    team_best = clean.groupBy(*SESSION_KEY, "team").agg(F.min("laptime_ms").alias("team_best"))
    session_best = F.min("team_best").over(Window.partitionBy(*SESSION_KEY))
    gaps = team_best.select(*SESSION_KEY, "team", "team_best", session_best.alias("session_best"))
    gap = 100.0 * (F.col("team_best") - F.col("session_best")) / F.col("session_best")
    return gaps.groupBy("series", "season", "team").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg(gap).alias("mean_gap_pct"))


def tyre_degradation_fit(laps: DataFrame) -> DataFrame:
    """Per session and compound: least-squares lap time against tyre age over clean laps."""
    fit = (laps_once(laps, ["compound", "tyrelife", *CLEAN])
           .filter(is_clean() & F.col("compound").isNotNull() & F.col("tyrelife").isNotNull())
           .groupBy(*SESSION_KEY, "compound").agg(
               F.count(F.lit(1)).alias("laps"),
               F.count_distinct("tyrelife").alias("ages"),
               F.covar_pop("tyrelife", "laptime_ms").alias("cov"),
               F.var_pop("tyrelife").alias("var"),
               F.avg("tyrelife").alias("mx"),
               F.avg("laptime_ms").alias("my")))
    slope = F.col("cov") / F.col("var")
    return (fit.filter((F.col("laps") >= 3) & (F.col("ages") >= 2))
            .select(*SESSION_KEY, "compound", "laps", slope.alias("slope_ms"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept_ms")))


# DuckDB statements over the landed tables stating what these jobs return.
_LAPS_ONCE = """
, lo AS (
  SELECT * FROM enriched_laps
  QUALIFY row_number() OVER (PARTITION BY series, season, roundnumber, mode_code, drivernumber,
                                          lapnumber ORDER BY delivery_id) = 1
), cl AS (
  SELECT * FROM lo WHERE laptime_ms IS NOT NULL AND coalesce(deleted, false) = false
    AND trackstatus = '1' AND lapnumber > 1 AND pitintime_ms IS NULL AND pitouttime_ms IS NULL
)"""


def _laps_sql(body: str, with_results: bool = False) -> str:
    sql = with_enriched_laps(_LAPS_ONCE + body)
    if with_results:
        from pitwall.operators.enrich import ENRICHED_RESULTS_SQL
        sql = sql.replace("WITH enriched_laps AS (",
                          f"WITH enriched AS ({ENRICHED_RESULTS_SQL}), enriched_laps AS (", 1)
    return sql


_CARS = """
, cars AS (SELECT series, season, roundnumber, mode_code, drivernumber, min(driverid) AS driverid
           FROM enriched GROUP BY ALL)"""

DRIVER_LAP_PACE_SQL = _laps_sql(_CARS + """
SELECT lo.series, lo.season, lo.roundnumber, lo.mode_code, lo.drivernumber, any_value(c.driverid) AS driverid,
       count(cl.laptime_ms) AS clean_laps, avg(cl.laptime_ms) AS mean_ms, min(cl.laptime_ms) AS best_ms
FROM lo
LEFT JOIN cl ON cl.series = lo.series AND cl.season = lo.season AND cl.roundnumber = lo.roundnumber
 AND cl.mode_code = lo.mode_code AND cl.drivernumber = lo.drivernumber AND cl.lapnumber = lo.lapnumber
LEFT JOIN cars c ON c.series = lo.series AND c.season = lo.season AND c.roundnumber = lo.roundnumber
 AND c.mode_code = lo.mode_code AND c.drivernumber = lo.drivernumber
GROUP BY lo.series, lo.season, lo.roundnumber, lo.mode_code, lo.drivernumber
""", with_results=True)

FASTEST_LAPS_SQL = _laps_sql("""
SELECT series, season, roundnumber, mode_code, CAST(rank AS INTEGER) AS rank, drivernumber, driver,
       lapnumber, laptime_ms
FROM (SELECT *, row_number() OVER (PARTITION BY series, season, roundnumber, mode_code
                                   ORDER BY laptime_ms, lapstartdate, drivernumber) AS rank
      FROM lo WHERE laptime_ms IS NOT NULL AND coalesce(deleted, false) = false)
WHERE rank <= 3
""")

STINT_SUMMARY_SQL = _laps_sql("""
SELECT series, season, roundnumber, mode_code, drivernumber, stint,
       arg_min_null(compound, lapnumber) AS compound, min(lapnumber) AS first_lap, max(lapnumber) AS last_lap,
       count(*) AS laps, arg_min_null(tyrelife, lapnumber) AS start_tyrelife,
       avg(laptime_ms) FILTER (WHERE laptime_ms IS NOT NULL AND coalesce(deleted, false) = false
         AND trackstatus = '1' AND lapnumber > 1 AND pitintime_ms IS NULL AND pitouttime_ms IS NULL)
         AS mean_ms
FROM lo WHERE stint IS NOT NULL
GROUP BY series, season, roundnumber, mode_code, drivernumber, stint
""")

PIT_STOPS_SQL = _laps_sql("""
SELECT a.series, a.season, a.roundnumber, a.mode_code, a.drivernumber,
       count(*) FILTER (WHERE a.pitintime_ms IS NOT NULL) AS stops,
       count(*) FILTER (WHERE a.pitintime_ms IS NOT NULL AND b.pitouttime_ms IS NOT NULL) AS timed_stops,
       sum(b.pitouttime_ms - a.pitintime_ms) FILTER (WHERE a.pitintime_ms IS NOT NULL
                                                     AND b.pitouttime_ms IS NOT NULL) AS pit_ms
FROM lo a LEFT JOIN lo b ON a.series = b.series AND a.season = b.season
 AND a.roundnumber = b.roundnumber AND a.mode_code = b.mode_code AND a.drivernumber = b.drivernumber
 AND b.lapnumber = a.lapnumber + 1
GROUP BY a.series, a.season, a.roundnumber, a.mode_code, a.drivernumber
""")

LAP_POSITION_CHANGES_SQL = _laps_sql("""
SELECT a.series, a.season, a.roundnumber, a.mode_code, a.drivernumber,
       arg_min_null(a.position, a.lapnumber) AS first_position,
       arg_max_null(a.position, a.lapnumber) AS last_position,
       coalesce(sum(CASE WHEN p.position - a.position > 0 THEN p.position - a.position END), 0) AS gained,
       coalesce(sum(CASE WHEN a.position - p.position > 0 THEN a.position - p.position END), 0) AS lost
FROM lo a LEFT JOIN lo p ON a.series = p.series AND a.season = p.season
 AND a.roundnumber = p.roundnumber AND a.mode_code = p.mode_code AND a.drivernumber = p.drivernumber
 AND p.lapnumber = a.lapnumber - 1
GROUP BY a.series, a.season, a.roundnumber, a.mode_code, a.drivernumber
""")

THEORETICAL_BEST_LAPS_SQL = _laps_sql("""
SELECT series, season, roundnumber, mode_code, drivernumber,
       min(sector1_ms) AS best_s1, min(sector2_ms) AS best_s2, min(sector3_ms) AS best_s3,
       min(sector1_ms) + min(sector2_ms) + min(sector3_ms) AS theoretical_ms,
       min(laptime_ms) AS best_lap_ms
FROM lo WHERE coalesce(deleted, false) = false
GROUP BY series, season, roundnumber, mode_code, drivernumber
""")

LAP_GAP_TO_LEADER_SQL = _laps_sql("""
SELECT series, season, roundnumber, mode_code, lapnumber, drivernumber,
       min(lapstartdate) OVER w AS leader_start,
       CAST(floor((epoch_us(lapstartdate) - epoch_us(min(lapstartdate) OVER w)) / 1000) AS BIGINT) AS gap_ms,
       count(*) OVER w AS cars
FROM lo
WINDOW w AS (PARTITION BY series, season, roundnumber, mode_code, lapnumber)
""")

TRACK_STATUS_LAPS_SQL = _laps_sql("""
SELECT series, season, roundnumber, mode_code, count(*) AS car_laps,
       count(*) FILTER (WHERE trackstatus = '1') AS green,
       count(*) FILTER (WHERE contains(trackstatus, '2')) AS yellow,
       count(*) FILTER (WHERE contains(trackstatus, '4')) AS safety_car,
       count(*) FILTER (WHERE contains(trackstatus, '6') OR contains(trackstatus, '7')) AS virtual_sc,
       max(lapnumber) AS laps
FROM lo GROUP BY series, season, roundnumber, mode_code
""")

LAP_TIME_CONSISTENCY_SQL = _laps_sql(_CARS + """
SELECT c.driverid, cl.season, count(*) AS laps, avg(laptime_ms) AS mean_ms,
       stddev_pop(laptime_ms) AS std_ms, stddev_pop(laptime_ms) / avg(laptime_ms) AS cv
FROM cl JOIN cars c ON c.series = cl.series AND c.season = cl.season AND c.roundnumber = cl.roundnumber
 AND c.mode_code = cl.mode_code AND c.drivernumber = cl.drivernumber
WHERE cl.mode_code = 'R'
GROUP BY c.driverid, cl.season
""", with_results=True)

LAP_TIME_ANOMALIES_SQL = _laps_sql("""
, s AS (
  SELECT *, avg(laptime_ms) OVER w AS mean_ms, stddev_pop(laptime_ms) OVER w AS sd,
         count(*) OVER w AS n
  FROM cl WINDOW w AS (PARTITION BY series, season, roundnumber, mode_code, drivernumber)
)
SELECT series, season, roundnumber, mode_code, drivernumber, lapnumber, laptime_ms, mean_ms,
       (laptime_ms - mean_ms) / sd AS z
FROM s WHERE n >= 2 AND sd > 0 AND abs(laptime_ms - mean_ms) > 3 * sd
""")

TEAM_PACE_GAP_SQL = _laps_sql("""
, tb AS (SELECT series, season, roundnumber, mode_code, team, min(laptime_ms) AS team_best
         FROM cl GROUP BY ALL)
, sb AS (SELECT series, season, roundnumber, mode_code, min(laptime_ms) AS session_best
         FROM cl GROUP BY ALL)
SELECT tb.series, tb.season, tb.team, count(*) AS sessions,
       avg(100.0 * (team_best - session_best) / session_best) AS mean_gap_pct
FROM tb JOIN sb USING (series, season, roundnumber, mode_code)
GROUP BY tb.series, tb.season, tb.team
""")

TYRE_DEGRADATION_FIT_SQL = _laps_sql("""
SELECT series, season, roundnumber, mode_code, compound, count(*) AS laps,
       regr_slope(laptime_ms, tyrelife) AS slope_ms, regr_intercept(laptime_ms, tyrelife) AS intercept_ms
FROM cl WHERE compound IS NOT NULL AND tyrelife IS NOT NULL
GROUP BY series, season, roundnumber, mode_code, compound
HAVING count(*) >= 3 AND count(DISTINCT tyrelife) >= 2
""")

PIT_STOP_LOSSES_SQL = _laps_sql("""
, pace AS (
  SELECT series, season, roundnumber, mode_code, drivernumber, avg(laptime_ms) AS pace_ms
  FROM cl GROUP BY ALL
)
SELECT a.series, a.season, a.roundnumber, a.mode_code, a.drivernumber, a.lapnumber,
       a.laptime_ms AS in_lap_ms,
       CASE WHEN b.pitouttime_ms IS NOT NULL THEN b.laptime_ms END AS out_lap_ms,
       p.pace_ms,
       a.laptime_ms + CASE WHEN b.pitouttime_ms IS NOT NULL THEN b.laptime_ms END - 2 * p.pace_ms
         AS loss_ms
FROM lo a
LEFT JOIN lo b ON a.series = b.series AND a.season = b.season AND a.roundnumber = b.roundnumber
 AND a.mode_code = b.mode_code AND a.drivernumber = b.drivernumber AND b.lapnumber = a.lapnumber + 1
LEFT JOIN pace p ON a.series = p.series AND a.season = p.season AND a.roundnumber = p.roundnumber
 AND a.mode_code = p.mode_code AND a.drivernumber = p.drivernumber
WHERE a.pitintime_ms IS NOT NULL
""")
