"""What was stored when: versions of each driver's result, and files behind each object key."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.keys import destination_key
from pitwall.schemas import SESSION_KEY, SESSION_RESULTS, nan_to_null

VERSIONED = ["teamid", "position", "classifiedposition", "gridposition", "points", "status", "laps", "time_ms"]
HISTORY_SCHEMA = T.StructType([
    *[SESSION_RESULTS[name] for name in [*SESSION_KEY, "driverid", "delivery_id"]],
    T.StructField("known_from", T.TimestampType()), T.StructField("known_to", T.TimestampType()),
    *[SESSION_RESULTS[name] for name in VERSIONED]])


def results_history(results: DataFrame) -> DataFrame:
    """Every state of each driver's result, with the time span in which it was current.

    A state lasts over the deliveries of its session that repeat it; a change or an absence
    ends it. Deliveries are numbered per session on a table with one row per delivery, so
    the result rows are only grouped by driver and session.
    """
    by_time = Window.partitionBy(*SESSION_KEY).orderBy("landed_at", "delivery_id")
    deliveries = (results.groupBy(*SESSION_KEY, "delivery_id").agg(F.max("landed_at").alias("landed_at"))
                  .select("*", F.row_number().over(by_time).alias("number"),
                          F.lead("landed_at").over(by_time).alias("replaced_at")))
    values = [nan_to_null(name).alias(name) if SESSION_RESULTS[name].dataType == T.DoubleType() else name
              for name in VERSIONED]
    states = (results.select(*SESSION_KEY, "driverid", "delivery_id", *values)
              .dropDuplicates([*SESSION_KEY, "driverid", "delivery_id"])
              .select(*SESSION_KEY, "driverid", "delivery_id", F.struct(*VERSIONED).alias("state"))
              .join(deliveries, [*SESSION_KEY, "delivery_id"]))
    driver = Window.partitionBy(*SESSION_KEY, "driverid").orderBy("number")
    same = (F.col("state").eqNullSafe(F.lag("state").over(driver))
            & (F.lag("number").over(driver) == F.col("number") - 1))
    return (states.withColumn("starts", (~F.coalesce(same, F.lit(False))).cast("int"))
            .withColumn("version", F.sum("starts").over(driver))
            .groupBy(*SESSION_KEY, "driverid", "version")
            .agg(F.min_by(F.struct("delivery_id", "landed_at", "state"), "number").alias("first"),
                 F.max_by("replaced_at", "number").alias("known_to"))
            .select(*SESSION_KEY, "driverid", "first.delivery_id", F.col("first.landed_at").alias("known_from"),
                    "known_to", "first.state.*"))


def results_known_at(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """Each session's results as they were known at ``moment``."""
    at = F.lit(moment)
    return history.filter((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))


def published_objects(deliveries: DataFrame, results: DataFrame, laps: DataFrame, prefix: str) -> DataFrame:
    """Which file each object key holds once every landed file is uploaded, and the last readable one.

    Later files replace earlier ones under the same key. A file is readable if it gave rows.
    ``sessions`` above 1 shows that a misnamed file shares the key of another session.
    """
    readable = (results.select(F.lit("results").alias("dataset"), "delivery_id").distinct()
                .unionByName(laps.select(F.lit("laps").alias("dataset"), "delivery_id").distinct())
                .withColumn("readable", F.lit(True)))
    upload = F.struct("landed_at", "delivery_id", "readable")
    return (deliveries.join(readable, ["dataset", "delivery_id"], "left")
            .select(destination_key(prefix, F.col("file_name")).alias("object_key"), *SESSION_KEY,
                    "landed_at", "delivery_id", F.coalesce("readable", F.lit(False)).alias("readable"))
            .groupBy("object_key", *SESSION_KEY)
            .agg(F.count(F.lit(1)).alias("files"), F.max(upload).alias("held"),
                 F.max(F.when(F.col("readable"), upload)).alias("restore"))
            .groupBy("object_key")
            .agg(F.max("held").alias("held"), F.sum("files").alias("uploads"),
                 F.count(F.lit(1)).alias("sessions"), F.max("restore").alias("restore"))
            .select("object_key", "held.delivery_id", "uploads", "sessions", "held.readable",
                    F.col("restore.delivery_id").alias("restore_id")))


# DuckDB statements over the landed tables stating what the jobs return.
RESULTS_HISTORY_SQL = """
WITH rows AS (
  SELECT DISTINCT series, season, roundnumber, mode_code, driverid, delivery_id, landed_at, teamid,
    CASE WHEN NOT isnan(position) THEN position END AS position, classifiedposition,
    CASE WHEN NOT isnan(gridposition) THEN gridposition END AS gridposition,
    CASE WHEN NOT isnan(points) THEN points END AS points, status,
    CASE WHEN NOT isnan(laps) THEN laps END AS laps, time_ms
  FROM session_results
), files AS (
  SELECT *, row_number() OVER w AS number, lead(landed_at) OVER w AS next_at
  FROM (SELECT DISTINCT series, season, roundnumber, mode_code, delivery_id, landed_at FROM session_results)
  WINDOW w AS (PARTITION BY series, season, roundnumber, mode_code ORDER BY landed_at, delivery_id)
), states AS (
  SELECT r.*, f.number, f.next_at,
         coalesce(to_json((teamid, position, classifiedposition, gridposition, points, status, laps, time_ms)),
                  '') AS state
  FROM rows r JOIN files f USING (series, season, roundnumber, mode_code, delivery_id)
), runs AS (
  SELECT *, number - row_number() OVER (
    PARTITION BY series, season, roundnumber, mode_code, driverid, state ORDER BY number) AS run
  FROM states
)
SELECT series, season, roundnumber, mode_code, driverid, arg_min(delivery_id, number) AS delivery_id,
       min(landed_at) AS known_from,
       CASE WHEN max(number) FILTER (next_at IS NULL) IS NULL THEN max(next_at) END AS known_to,
       any_value(teamid) AS teamid, any_value(position) AS position,
       any_value(classifiedposition) AS classifiedposition, any_value(gridposition) AS gridposition,
       any_value(points) AS points, any_value(status) AS status, any_value(laps) AS laps,
       any_value(time_ms) AS time_ms
FROM runs GROUP BY series, season, roundnumber, mode_code, driverid, state, run
"""

PUBLISHED_OBJECTS_SQL = """
WITH files AS (
  SELECT 'bronze/' || file_name AS object_key, (series, season, roundnumber, mode_code) AS session,
         delivery_id, (landed_at, delivery_id) AS uploaded,
         CASE dataset WHEN 'results' THEN delivery_id IN (SELECT delivery_id FROM session_results)
                      WHEN 'laps' THEN delivery_id IN (SELECT delivery_id FROM session_laps)
                      ELSE false END AS readable
  FROM deliveries
)
SELECT object_key, arg_max(delivery_id, uploaded) AS delivery_id, count(*) AS uploads,
       count(DISTINCT session) AS sessions, arg_max(readable, uploaded) AS readable,
       arg_max(delivery_id, uploaded) FILTER (readable) AS restore_id
FROM files GROUP BY object_key
"""
