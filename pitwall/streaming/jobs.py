"""Incremental jobs over landed deliveries.

* ``publish_deliveries``: keep bronze equal to each session's latest readable
  result delivery as deliveries land (upsert by session key).
* ``driver_points``: each driver's points over the current deliveries; a
  session's newer delivery retracts its older contribution.
* ``lap_pace_windows``: per session and ten-minute window of lap start time,
  car-laps, clean laps and mean clean lap time; a lap counts once, with the
  values of the latest delivery holding it, however late it lands.
* ``late_corrections``: every readable delivery that replaces an earlier one
  of its session, with its delay and the number of drivers it changed.
* ``stopped_cars``: cars that start no further lap while their session goes on,
  and when they resume; a late lap that fills the gap withdraws the alarm.

Each runs a file stream with ``foreachBatch`` until it has caught up with
what has landed; progress lives in the stream checkpoint and state in
tables by session (:mod:`pitwall.streaming.state`), so a job can be
stopped and restarted at any point.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.current import current_rows
from pitwall.operators.enrich import with_enriched
from pitwall.operators.laps import is_clean
from pitwall.operators.quality import COMPARED
from pitwall import schemas
from pitwall.schemas import SESSION_KEY
from pitwall.session import checkpoint_dir
from pitwall.sources import sinks
from pitwall.sources.bronze import BATCH, DELIVERED, follow_schedule, publish_rows, published_rows
from pitwall.sources.tables import path_exists
from pitwall.streaming.sources import FileStream
from pitwall.streaming.state import merge_sessions, replace_sessions, run_until_caught_up, stored_sessions


def _version():
    return F.struct("landed_at", "delivery_id")


def _scheduled(race_sessions: DataFrame) -> DataFrame:
    return race_sessions.select(*SESSION_KEY).distinct()


# --------------------------------------------------------------------------- bronze


def _with_batch(stored: DataFrame, rows: DataFrame, batch_id: int) -> DataFrame:
    """Stored rows and a batch's rows together; what an earlier attempt of the batch stored is replaced."""
    this = F.lit(batch_id).cast("long")
    return stored.filter(~F.col("batch_id").eqNullSafe(this)).unionByName(rows.withColumn("batch_id", this))


def _held_results(spark: SparkSession, bronze_path: str, waiting_path: str,
                  touched: DataFrame | None = None) -> DataFrame:
    """Result rows as delivered: published ones, and those of sessions that wait for the schedule."""
    published = published_rows(spark, bronze_path, touched)
    waiting = stored_sessions(spark, waiting_path, DELIVERED, touched)
    return published.select(*DELIVERED.fieldNames()).unionByName(
        waiting.join(published.select(*SESSION_KEY).distinct(), SESSION_KEY, "left_anti")
        .select(*DELIVERED.fieldNames()))


def publish_batch(spark: SparkSession, batch: DataFrame, race_sessions: DataFrame,
                  bronze_path: str, waiting_path: str, batch_id: int) -> None:
    """Upsert one batch of result rows: each touched session keeps its latest readable delivery.

    A delivery may be spread over batches. Sessions not yet scheduled are kept aside.
    """
    checkpoint_dir(spark)
    rows = batch.select(*schemas.SESSION_RESULTS.fieldNames())
    stored = _held_results(spark, bronze_path, waiting_path, rows.select(*SESSION_KEY).distinct())
    latest = current_rows(_with_batch(stored, rows, batch_id)).checkpoint()
    publish_rows(latest, race_sessions, bronze_path)
    unscheduled = latest.join(_scheduled(race_sessions), SESSION_KEY, "left_anti").select(*DELIVERED.fieldNames())
    if not unscheduled.isEmpty():
        replace_sessions(unscheduled, waiting_path)


def publish_waiting(spark: SparkSession, race_sessions: DataFrame, bronze_path: str, waiting_path: str) -> None:
    """Publish the sessions that have been scheduled since their results landed."""
    if path_exists(spark, waiting_path):
        published = published_rows(spark, bronze_path).select(*SESSION_KEY).distinct()
        rows = (stored_sessions(spark, waiting_path, DELIVERED).join(published, SESSION_KEY, "left_anti")
                .select(*DELIVERED.fieldNames()).checkpoint())
        publish_rows(rows, race_sessions, bronze_path)


def publish_deliveries(spark: SparkSession, stream: FileStream, race_sessions: DataFrame,
                       bronze_path: str, waiting_path: str, checkpoint_path: str) -> DataFrame:
    """Publish landed result deliveries into bronze; return bronze."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_batch(spark, batch, race_sessions, bronze_path, waiting_path, batch_id)

    run_until_caught_up(stream, handle, checkpoint_path)
    publish_waiting(spark, race_sessions, bronze_path, waiting_path)
    if not path_exists(spark, bronze_path):
        return schemas.empty_frame(spark, schemas.ENRICHED_RESULTS)
    follow_schedule(spark, race_sessions, bronze_path)
    return sinks.read_session_results(spark, bronze_path)


# --------------------------------------------------------------------------- driver points

POINTS_STATE = T.StructType([
    *[T.StructField(c, t) for c, t in (("series", T.StringType()), ("season", T.IntegerType()),
                                      ("roundnumber", T.IntegerType()), ("mode_code", T.StringType()))],
    T.StructField("driverid", T.StringType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("delivery_id", T.LongType()),
    BATCH,
])


def _latest_version_only(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy(*SESSION_KEY).agg(F.max(_version()).alias("v"))
    return (rows.join(latest, SESSION_KEY)
            .filter(_version() == F.col("v")).drop("v"))


def points_batch(spark: SparkSession, batch: DataFrame, state_path: str, batch_id: int) -> None:
    """Merge one batch into the per-session driver contributions, latest delivery winning."""
    contributions = (current_rows(batch)
                     .groupBy(*SESSION_KEY, "driverid", "landed_at", "delivery_id")
                     .agg(F.sum("points").alias("points")))
    merge_sessions(spark, state_path, POINTS_STATE, contributions,
                   lambda stored, new: _latest_version_only(_with_batch(stored, new, batch_id)))


def driver_points_totals(state: DataFrame) -> DataFrame:
    """Per driver: total points over the current deliveries and the sessions they count in."""
    return state.groupBy("driverid").agg(
        F.sum("points").alias("total_points"),
        F.count_distinct(*SESSION_KEY).alias("sessions"))


def driver_points(spark: SparkSession, stream: FileStream, race_sessions: DataFrame,
                  state_path: str, checkpoint_path: str) -> DataFrame:
    """Maintain driver point totals from landed result deliveries; return the totals."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        points_batch(spark, batch, state_path, batch_id)

    run_until_caught_up(stream, handle, checkpoint_path)
    return driver_points_totals(stored_sessions(spark, state_path, POINTS_STATE, _scheduled(race_sessions)))


# --------------------------------------------------------------------------- lap windows

LAP_STATE = T.StructType([
    *POINTS_STATE.fields[:4],
    T.StructField("drivernumber", T.StringType()),
    T.StructField("lapnumber", T.IntegerType()),
    T.StructField("lapstartdate", T.TimestampType()),
    T.StructField("laptime_ms", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("trackstatus", T.StringType()),
    T.StructField("pitintime_ms", T.LongType()),
    T.StructField("pitouttime_ms", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("delivery_id", T.LongType()),
])

WINDOW_STATE = T.StructType([
    *POINTS_STATE.fields[:4],
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("car_laps", T.LongType()),
    T.StructField("clean_laps", T.LongType()),
    T.StructField("mean_clean_ms", T.DoubleType()),
])

_LAP_KEY = [*SESSION_KEY, "drivernumber", "lapnumber"]


def _latest_lap_versions(laps: DataFrame) -> DataFrame:
    """Each lap once, with the values of the latest delivery holding it.

    Few laps are delivered twice, so rows are sorted once where their session is gathered, not also before that.
    """
    others = [c for c in laps.columns if c not in _LAP_KEY]
    return (laps.repartition(*SESSION_KEY).groupBy(*_LAP_KEY)
            .agg(F.max_by(F.struct(*others), _version()).alias("v"))
            .select(*_LAP_KEY, "v.*"))


def lap_windows(laps: DataFrame, minutes: int = 10) -> DataFrame:
    """Per session and tumbling window of lap start time: car-laps, clean laps, mean clean time."""
    clean = F.when(is_clean(), F.col("laptime_ms"))
    return (laps.groupBy(*SESSION_KEY, F.window("lapstartdate", f"{minutes} minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("car_laps"),
                 F.count(clean).alias("clean_laps"),
                 F.avg(clean).alias("mean_clean_ms"))
            .select(*SESSION_KEY, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "car_laps", "clean_laps", "mean_clean_ms"))


def lap_windows_batch(spark: SparkSession, batch: DataFrame, lap_state_path: str, window_path: str) -> None:
    laps = batch.select(*LAP_STATE.fieldNames())
    merged = merge_sessions(spark, lap_state_path, LAP_STATE, laps,
                            lambda stored, new: _latest_lap_versions(stored.unionByName(new)))
    replace_sessions(lap_windows(merged), window_path)


def lap_pace_windows(spark: SparkSession, stream: FileStream, race_sessions: DataFrame,
                     lap_state_path: str, window_path: str, checkpoint_path: str) -> DataFrame:
    """Maintain ten-minute lap pace windows per session from landed laps; return the windows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lap_windows_batch(spark, batch, lap_state_path, window_path)

    run_until_caught_up(replace(stream, columns=LAP_STATE.fieldNames()), handle, checkpoint_path)
    return stored_sessions(spark, window_path, WINDOW_STATE, _scheduled(race_sessions))


# --------------------------------------------------------------------------- corrections

HISTORY_STATE = T.StructType([
    *POINTS_STATE.fields[:4],
    T.StructField("delivery_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("driverid", T.StringType()),
    T.StructField("position", T.DoubleType()),
    T.StructField("gridposition", T.DoubleType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

CORRECTION_STATE = T.StructType([
    *POINTS_STATE.fields[:4],
    T.StructField("delivery_id", T.LongType()),
    T.StructField("previous_delivery_id", T.LongType()),
    T.StructField("delay_s", T.LongType()),
    T.StructField("changed_drivers", T.LongType()),
])


def corrections(history: DataFrame) -> DataFrame:
    """Every delivery with an earlier readable delivery of its session, and what it changed."""
    deliveries = history.select(*SESSION_KEY, "delivery_id", "landed_at").distinct()
    w = Window.partitionBy(*SESSION_KEY).orderBy("landed_at", "delivery_id")
    pairs = deliveries.select(
        *SESSION_KEY, "delivery_id", "landed_at",
        F.lag("delivery_id").over(w).alias("previous_delivery_id"),
        F.lag("landed_at").over(w).alias("previous_landed_at")).filter(
        F.col("previous_delivery_id").isNotNull())
    cur = history.select(*SESSION_KEY, "delivery_id", "driverid",
                         *[F.col(c).alias(f"new_{c}") for c in COMPARED])
    prev = history.select(*SESSION_KEY, F.col("delivery_id").alias("previous_delivery_id"),
                          "driverid", *[F.col(c).alias(f"old_{c}") for c in COMPARED])
    a = pairs.join(cur, [*SESSION_KEY, "delivery_id"])
    b = pairs.join(prev, [*SESSION_KEY, "previous_delivery_id"])
    key = [*SESSION_KEY, "delivery_id", "previous_delivery_id", "driverid"]
    both = (a.select(*key, *[f"new_{c}" for c in COMPARED], F.lit(True).alias("in_new"))
            .join(b.select(*key, *[f"old_{c}" for c in COMPARED], F.lit(True).alias("in_old")),
                  key, "full_outer"))
    differs = F.col("in_new").isNull() | F.col("in_old").isNull()
    for c in COMPARED:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    changed = (both.groupBy(*SESSION_KEY, "delivery_id")
               .agg(F.count_if(differs).alias("changed_drivers")))
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("previous_landed_at")) / 1_000_000)
    return (pairs.join(changed, [*SESSION_KEY, "delivery_id"], "left")
            .select(*SESSION_KEY, "delivery_id", "previous_delivery_id",
                    delay.cast("long").alias("delay_s"),
                    F.coalesce(F.col("changed_drivers"), F.lit(0)).cast("long")
                    .alias("changed_drivers")))


def _one_per_driver(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*SESSION_KEY, "delivery_id", "landed_at", "driverid")
            .agg(*[F.first(c).alias(c) for c in COMPARED]))


def corrections_batch(spark: SparkSession, batch: DataFrame, history_path: str,
                      corrections_path: str) -> None:
    merged = merge_sessions(spark, history_path, HISTORY_STATE, _one_per_driver(batch),
                            lambda stored, new: _one_per_driver(stored.unionByName(new)))
    replace_sessions(corrections(merged), corrections_path)


def late_corrections(spark: SparkSession, stream: FileStream, history_path: str,
                     corrections_path: str, checkpoint_path: str) -> DataFrame:
    """Report deliveries that replace an earlier readable delivery of their session."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        corrections_batch(spark, batch, history_path, corrections_path)

    run_until_caught_up(replace(stream, columns=HISTORY_STATE.fieldNames()), handle, checkpoint_path)
    return stored_sessions(spark, corrections_path, CORRECTION_STATE)


# --------------------------------------------------------------------------- stopped cars

START_STATE = T.StructType([LAP_STATE[name] for name in [*_LAP_KEY, "lapstartdate", "landed_at", "delivery_id"]])

STOP_STATE = T.StructType([
    *[LAP_STATE[name] for name in _LAP_KEY],
    T.StructField("started_at", T.TimestampType()),
    T.StructField("resumed_at", T.TimestampType()),
])


def stops(laps: DataFrame, minutes: int = 5) -> DataFrame:
    """The laps on which a car stopped: no further start within ``minutes``, but one of any car after them.

    ``resumed_at`` is the car's next start, null if there is none.
    """
    started = laps.filter(F.col("lapstartdate").isNotNull()).withColumn("at", F.unix_micros("lapstartdate"))
    # in falling order the rows before a start are the later ones, so the running minimum is the next start
    later = (Window.partitionBy(*SESSION_KEY, "drivernumber").orderBy(F.desc("at"))
             .rangeBetween(Window.unboundedPreceding, -1))
    limit = F.col("at") + minutes * 60_000_000
    ends = started.groupBy(*SESSION_KEY).agg(F.max("at").alias("last_start"))
    return (started.withColumn("next_start", F.min("at").over(later)).join(ends, SESSION_KEY)
            .filter((F.col("last_start") > limit) & (F.col("next_start").isNull() | (F.col("next_start") > limit)))
            .select(*_LAP_KEY, F.col("lapstartdate").alias("started_at"),
                    F.timestamp_micros("next_start").alias("resumed_at")))


def stopped_cars_batch(spark: SparkSession, batch: DataFrame, lap_path: str, stop_path: str, minutes: int = 5) -> None:
    """Merge one batch of laps and replace the alarms of its sessions.

    A session without alarms keeps one row without a car, so that its earlier alarms are overwritten.
    """
    merged = merge_sessions(spark, lap_path, START_STATE, batch.select(*START_STATE.fieldNames()),
                            lambda stored, new: _latest_lap_versions(stored.unionByName(new)))
    alarms = merged.select(*SESSION_KEY).distinct().join(stops(merged, minutes), SESSION_KEY, "left")
    replace_sessions(alarms.select(*STOP_STATE.fieldNames()), stop_path)


def stopped_cars(spark: SparkSession, stream: FileStream, lap_path: str, stop_path: str,
                 checkpoint_path: str, minutes: int = 5) -> DataFrame:
    """Maintain the alarms for stopped cars from landed laps; return them."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stopped_cars_batch(spark, batch, lap_path, stop_path, minutes)

    run_until_caught_up(replace(stream, columns=START_STATE.fieldNames()), handle, checkpoint_path)
    return stored_sessions(spark, stop_path, STOP_STATE).filter("started_at is not null")


# DuckDB statements over the landed tables stating the final results of the
# incremental jobs once every landed file has been processed.
_RESULTS_NAN_FREE = """
  SELECT * REPLACE (
    CASE WHEN lower(CAST(position AS VARCHAR)) NOT IN ('nan', '-nan') THEN position END AS position,
    CASE WHEN lower(CAST(gridposition AS VARCHAR)) NOT IN ('nan', '-nan') THEN gridposition END
      AS gridposition,
    CASE WHEN lower(CAST(points AS VARCHAR)) NOT IN ('nan', '-nan') THEN points END AS points)
  FROM session_results"""

STREAM_DRIVER_POINTS_SQL = with_enriched("""
SELECT driverid, sum(points) AS total_points,
       count(DISTINCT (series, season, roundnumber, mode_code)) AS sessions
FROM enriched GROUP BY driverid
""")

STREAM_LAP_PACE_WINDOWS_SQL = """
WITH l AS (
  SELECT * FROM session_laps s
  WHERE EXISTS (SELECT 1 FROM race_sessions r WHERE r.series = s.series AND r.season = s.season
                AND r.roundnumber = s.roundnumber AND r.mode_code = s.mode_code)
  QUALIFY row_number() OVER (PARTITION BY series, season, roundnumber, mode_code, drivernumber,
                                          lapnumber ORDER BY landed_at DESC, delivery_id DESC) = 1
), b AS (
  SELECT *, to_timestamp(floor(epoch(lapstartdate) / 600) * 600) AS window_start,
         laptime_ms IS NOT NULL AND coalesce(deleted, false) = false AND trackstatus = '1'
           AND lapnumber > 1 AND pitintime_ms IS NULL AND pitouttime_ms IS NULL AS clean
  FROM l
)
SELECT series, season, roundnumber, mode_code, window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS car_laps, count(*) FILTER (WHERE clean) AS clean_laps,
       avg(laptime_ms) FILTER (WHERE clean) AS mean_clean_ms
FROM b GROUP BY series, season, roundnumber, mode_code, window_start
"""

STREAM_LATE_CORRECTIONS_SQL = f"""
WITH res AS ({_RESULTS_NAN_FREE}
), drv AS (
  SELECT series, season, roundnumber, mode_code, delivery_id, driverid,
         any_value(position) AS position, any_value(gridposition) AS gridposition,
         any_value(points) AS points, any_value(status) AS status
  FROM res GROUP BY ALL
), dl AS (
  SELECT DISTINCT series, season, roundnumber, mode_code, delivery_id, landed_at FROM res
), pairs AS (
  SELECT * FROM (
    SELECT *, lag(delivery_id) OVER w AS previous_delivery_id, lag(landed_at) OVER w AS previous_landed_at
    FROM dl WINDOW w AS (PARTITION BY series, season, roundnumber, mode_code
                         ORDER BY landed_at, delivery_id))
  WHERE previous_delivery_id IS NOT NULL
), n AS (
  SELECT p.delivery_id AS d, v.driverid, v.position, v.gridposition, v.points, v.status
  FROM pairs p JOIN drv v ON v.delivery_id = p.delivery_id
), o AS (
  SELECT p.delivery_id AS d, v.driverid, v.position, v.gridposition, v.points, v.status
  FROM pairs p JOIN drv v ON v.delivery_id = p.previous_delivery_id
), x AS (
  SELECT coalesce(n.d, o.d) AS d,
         n.driverid IS NULL OR o.driverid IS NULL
         OR n.position IS DISTINCT FROM o.position OR n.gridposition IS DISTINCT FROM o.gridposition
         OR n.points IS DISTINCT FROM o.points OR n.status IS DISTINCT FROM o.status AS differs
  FROM n FULL OUTER JOIN o ON n.d = o.d AND n.driverid = o.driverid
), cmp AS (
  SELECT d AS delivery_id, count(*) FILTER (WHERE differs) AS changed FROM x GROUP BY d
)
SELECT p.series, p.season, p.roundnumber, p.mode_code, p.delivery_id, p.previous_delivery_id,
       CAST(floor((epoch_us(p.landed_at) - epoch_us(p.previous_landed_at)) / 1000000) AS BIGINT) AS delay_s,
       coalesce(c.changed, 0) AS changed_drivers
FROM pairs p LEFT JOIN cmp c ON c.delivery_id = p.delivery_id
"""

STREAM_STOPPED_CARS_SQL = """
WITH l AS (
  SELECT * FROM session_laps
  QUALIFY row_number() OVER (PARTITION BY series, season, roundnumber, mode_code, drivernumber,
                                          lapnumber ORDER BY landed_at DESC, delivery_id DESC) = 1
), ends AS (
  SELECT series, season, roundnumber, mode_code, max(lapstartdate) AS last_start FROM l GROUP BY ALL
)
SELECT a.series, a.season, a.roundnumber, a.mode_code, a.drivernumber, a.lapnumber, a.lapstartdate AS started_at,
       min(b.lapstartdate) AS resumed_at
FROM l a JOIN ends e ON a.series = e.series AND a.season = e.season AND a.roundnumber = e.roundnumber
 AND a.mode_code = e.mode_code AND e.last_start > a.lapstartdate + INTERVAL 5 MINUTE
LEFT JOIN l b ON a.series = b.series AND a.season = b.season AND a.roundnumber = b.roundnumber
 AND a.mode_code = b.mode_code AND a.drivernumber = b.drivernumber AND b.lapstartdate > a.lapstartdate
GROUP BY ALL
HAVING min(b.lapstartdate) IS NULL OR min(b.lapstartdate) > a.lapstartdate + INTERVAL 5 MINUTE
"""
