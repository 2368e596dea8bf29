"""Enrichment of current results and laps with the published schedule.

``enrich_results`` yields the bronze ``driver_results`` rows that every
feature job reads: each current result row plus the session's name (``mode``),
start time (``date``), its UTC year and the event attributes. ``enrich_laps``
adds the round's event date, name, location and country to each current lap.
Rows of sessions missing from the schedule are dropped (inner join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.timeutil import utc_year
from pitwall.functions.joins import bounded_broadcast
from pitwall.operators.current import current_deliveries, latest_schedule
from pitwall.schemas import LAP_ENRICHMENT, RESULT_ENRICHMENT, SESSION_KEY


_RESULT_SCHEDULE = ["session_name", "session_ts", "officialeventname", "eventname", "country",
                    "location", "published_at"]
_LAP_SCHEDULE = ["event_date", "eventname", "location", "country", "published_at"]


def result_schedule(race_sessions: DataFrame) -> DataFrame:
    """The attributes that results take from each session's current schedule row."""
    return latest_schedule(race_sessions, _RESULT_SCHEDULE).select(
        *SESSION_KEY,
        F.col("session_name").alias("mode"),
        F.col("session_ts").alias("date"),
        "officialeventname", "eventname", "country", "location")


def _lap_schedule(race_sessions: DataFrame) -> DataFrame:
    return latest_schedule(race_sessions, _LAP_SCHEDULE).select(
        *SESSION_KEY,
        F.col("event_date"),
        F.col("eventname").alias("event_name"),
        F.col("location").alias("event_location"),
        F.col("country").alias("event_country"))


def _result_columns(results: DataFrame) -> list:
    added = {f.name for f in RESULT_ENRICHMENT.fields}
    base = [F.col(c) for c in results.columns if c not in added]
    return [*base, "mode", utc_year("date").alias("year"), "date",
            "officialeventname", "eventname", "country", "location"]


def _lap_columns(laps: DataFrame) -> list:
    added = {f.name for f in LAP_ENRICHMENT.fields}
    base = [F.col(c) for c in laps.columns if c not in added]
    return [*base, "event_date", "event_name", "event_location", "event_country"]


def join_schedule_to_results(results: DataFrame, race_sessions: DataFrame) -> DataFrame:
    """Append the schedule columns to result rows that are already current."""
    schedule = bounded_broadcast(result_schedule(race_sessions))
    return results.join(schedule, SESSION_KEY, "inner").select(*_result_columns(results))


def _current_versions(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per scheduled session: its latest delivery and schedule attributes (size-checked broadcast)."""
    latest = current_deliveries(rows).select(*SESSION_KEY, "delivery_id")
    return bounded_broadcast(latest.join(schedule, SESSION_KEY, "inner"))


def enrich_results(session_results: DataFrame, race_sessions: DataFrame) -> DataFrame:
    """Current result rows with session name, date, year and event attributes.

    One join does both steps: the table of each scheduled session's latest
    delivery and schedule attributes is built from narrow aggregates and
    broadcast after a size check, so the result rows are filtered and
    enriched where they are scanned.
    """
    versions = _current_versions(session_results, result_schedule(race_sessions))
    return (session_results.join(versions, [*SESSION_KEY, "delivery_id"], "inner")
            .select(*_result_columns(session_results)))


def join_schedule_to_laps(laps: DataFrame, race_sessions: DataFrame) -> DataFrame:
    """Append the round's event columns to lap rows that are already current."""
    schedule = bounded_broadcast(_lap_schedule(race_sessions))
    return laps.join(schedule, SESSION_KEY, "inner").select(*_lap_columns(laps))


def enrich_laps(session_laps: DataFrame, race_sessions: DataFrame) -> DataFrame:
    """Current lap rows with the event date, name, location and country of their round."""
    versions = _current_versions(session_laps, _lap_schedule(race_sessions))
    return (session_laps.join(versions, [*SESSION_KEY, "delivery_id"], "inner")
            .select(*_lap_columns(session_laps)))


# DuckDB statement over the landed tables, registered as views under their
# names, that states what enrich_results returns; the tests compare with it.
ENRICHED_RESULTS_SQL = """
WITH res AS (
  SELECT * REPLACE (
    CASE WHEN lower(CAST(position AS VARCHAR)) NOT IN ('nan', '-nan') THEN position END AS position,
    CASE WHEN lower(CAST(gridposition AS VARCHAR)) NOT IN ('nan', '-nan') THEN gridposition END AS gridposition,
    CASE WHEN lower(CAST(points AS VARCHAR)) NOT IN ('nan', '-nan') THEN points END AS points)
  FROM session_results
), cur AS (
  SELECT series, season, roundnumber, mode_code,
         arg_max(delivery_id, (landed_at, delivery_id)) AS delivery_id
  FROM res GROUP BY series, season, roundnumber, mode_code
), sched AS (
  SELECT DISTINCT ON (series, season, roundnumber, mode_code) *
  FROM race_sessions
  ORDER BY series, season, roundnumber, mode_code, published_at DESC
)
SELECT r.*, s.session_name AS mode,
       CAST(year(timezone('UTC', s.session_ts)) AS INTEGER) AS year,
       s.session_ts AS date, s.officialeventname, s.eventname, s.country, s.location
FROM res r
JOIN cur c ON r.series = c.series AND r.season = c.season AND r.roundnumber = c.roundnumber
          AND r.mode_code = c.mode_code AND r.delivery_id = c.delivery_id
JOIN sched s ON r.series = s.series AND r.season = s.season AND r.roundnumber = s.roundnumber
            AND r.mode_code = s.mode_code
"""

# DuckDB statement for enrich_laps over the landed tables.
ENRICHED_LAPS_SQL = """
WITH lap AS (
  SELECT * REPLACE (CASE WHEN lower(CAST(position AS VARCHAR)) NOT IN ('nan', '-nan') THEN position END AS position)
  FROM session_laps
), cur AS (
  SELECT series, season, roundnumber, mode_code,
         arg_max(delivery_id, (landed_at, delivery_id)) AS delivery_id
  FROM lap GROUP BY series, season, roundnumber, mode_code
), sched AS (
  SELECT DISTINCT ON (series, season, roundnumber, mode_code) *
  FROM race_sessions
  ORDER BY series, season, roundnumber, mode_code, published_at DESC
)
SELECT l.*, s.event_date, s.eventname AS event_name, s.location AS event_location,
       s.country AS event_country
FROM lap l
JOIN cur c ON l.series = c.series AND l.season = c.season AND l.roundnumber = c.roundnumber
          AND l.mode_code = c.mode_code AND l.delivery_id = c.delivery_id
JOIN sched s ON l.series = s.series AND l.season = s.season AND l.roundnumber = s.roundnumber
            AND l.mode_code = s.mode_code
"""


def with_enriched(body: str) -> str:
    """Prefix a DuckDB statement over view ``enriched`` with the enriched-results CTE."""
    return f"WITH enriched AS ({ENRICHED_RESULTS_SQL})\n{body}"


def with_enriched_laps(body: str) -> str:
    """Prefix a DuckDB statement over view ``enriched_laps`` with the enriched-laps CTE."""
    return f"WITH enriched_laps AS ({ENRICHED_LAPS_SQL})\n{body}"
