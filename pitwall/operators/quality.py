"""Delivery bookkeeping and data-quality checks on landed results and laps.

All checks are grouped aggregates and key joins over the landed tables; the
only per-delivery state needed (row counts per delivery) is a partial
aggregate, so the wide tables are scanned once and never shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.enrich import ENRICHED_LAPS_SQL, with_enriched
from pitwall.schemas import SESSION_KEY

COMPARED = ("position", "gridposition", "points", "status")


def delivery_row_counts(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Rows per (dataset, delivery_id) in the results and laps tables."""
    r = results.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("dataset", F.lit("results"))
    lp = laps.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("dataset", F.lit("laps"))
    return r.unionByName(lp)


def latest_deliveries(deliveries: DataFrame, results: DataFrame, laps: DataFrame) -> DataFrame:
    """Per declared session key and dataset: deliveries, unreadable ones, and the current one."""
    counts = delivery_row_counts(results, laps)
    d = deliveries.join(counts, ["dataset", "delivery_id"], "left")
    readable = F.col("rows").isNotNull()
    current = F.max(F.when(readable, F.struct("landed_at", "delivery_id", "rows")))
    agg = d.groupBy(*SESSION_KEY, "dataset").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(~readable).alias("unreadable"),
        current.alias("cur"))
    return agg.select(*SESSION_KEY, "dataset", "deliveries", "unreadable",
                      F.col("cur.delivery_id").alias("current_delivery_id"),
                      F.col("cur.landed_at").alias("current_landed_at"),
                      F.coalesce(F.col("cur.rows"), F.lit(0)).cast("long").alias("current_rows"))


def _delivery_pair(results: DataFrame) -> DataFrame:
    """Per session with at least two deliveries with rows: the first and the current delivery."""
    per_delivery = results.select(*SESSION_KEY, "landed_at", "delivery_id").distinct()
    return (per_delivery.groupBy(*SESSION_KEY)
            .agg(F.min(F.struct("landed_at", "delivery_id")).alias("first"),
                 F.max(F.struct("landed_at", "delivery_id")).alias("cur"),
                 F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2)
            .select(*SESSION_KEY, F.col("first.delivery_id").alias("first_delivery_id"),
                    F.col("cur.delivery_id").alias("current_delivery_id")))


def _driver_rows(results: DataFrame, delivery_col: str, prefix: str, pairs: DataFrame) -> DataFrame:
    """Each driver's row of the chosen delivery of each session, taken once."""
    chosen = pairs.select(*SESSION_KEY, F.col(delivery_col).alias("delivery_id"))
    rows = results.join(chosen, [*SESSION_KEY, "delivery_id"], "left_semi")
    return (rows.groupBy(*SESSION_KEY, "driverid")
            .agg(*[F.first(c).alias(f"{prefix}_{c}") for c in COMPARED]))


def result_corrections(results: DataFrame) -> DataFrame:
    """Drivers added, removed or changed between each session's first and current delivery."""
    pairs = _delivery_pair(results)
    old = _driver_rows(results, "first_delivery_id", "old", pairs)
    new = _driver_rows(results, "current_delivery_id", "new", pairs)
    both = (old.withColumn("in_old", F.lit(True))
            .join(new.withColumn("in_new", F.lit(True)), [*SESSION_KEY, "driverid"], "full_outer")
            .join(pairs, SESSION_KEY))
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (F.when(F.col("in_old").isNull(), "added")
              .when(F.col("in_new").isNull(), "removed")
              .when(differs, "changed"))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*SESSION_KEY, "driverid", "first_delivery_id", "current_delivery_id", "change",
                    "old_position", "new_position", "old_gridposition", "new_gridposition",
                    "old_points", "new_points", "old_status", "new_status"))


def _is_nan(c: str):
    return F.coalesce(F.isnan(F.col(c)), F.lit(False))


def classify_results(raw_results: DataFrame, race_sessions: DataFrame) -> DataFrame:
    """Groups of identical raw rows with their copy count and the rules each group breaks.

    ``raw_results`` must keep NaN values (read without the NaN-to-NULL cast).
    Columns: every input column, ``copies`` and ``reasons`` (array, possibly
    empty, of the rules broken by every copy: nan, unknown_session,
    status_variant).
    """
    cols = raw_results.columns
    scheduled = race_sessions.select(*SESSION_KEY).distinct().withColumn("known", F.lit(True))
    groups = raw_results.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    groups = groups.join(scheduled, SESSION_KEY, "left")
    status = F.col("status")
    variant = (status != "Finished") & (F.lower(F.trim(status)) == "finished")
    reasons = F.array_compact(F.array(
        F.when(_is_nan("position") | _is_nan("gridposition") | _is_nan("points"), F.lit("nan")),
        F.when(F.col("known").isNull(), F.lit("unknown_session")),
        F.when(F.coalesce(variant, F.lit(False)), F.lit("status_variant"))))
    return groups.select(*cols, "copies", reasons.alias("reasons"))


def validate_results(raw_results: DataFrame, race_sessions: DataFrame) -> DataFrame:
    """Failing raw rows counted per (delivery_id, driverid, reason)."""
    groups = classify_results(raw_results, race_sessions)
    per_reason = groups.select(
        "delivery_id", "driverid", *SESSION_KEY, "copies",
        F.explode(F.concat(
            F.transform("reasons", lambda r: F.struct(r.alias("reason"), F.col("copies").alias("n"))),
            F.when(F.col("copies") > 1,
                   F.array(F.struct(F.lit("repeat").alias("reason"),
                                    (F.col("copies") - 1).alias("n"))))
            .otherwise(F.array().cast("array<struct<reason:string,n:bigint>>")))).alias("f"))
    return (per_reason.groupBy("delivery_id", "driverid", F.col("f.reason").alias("reason"),
                               *SESSION_KEY)
            .agg(F.sum("f.n").cast("long").alias("rows"))
            .select("delivery_id", "driverid", "reason", *SESSION_KEY, "rows"))


def clean_and_quarantine(raw_results: DataFrame, race_sessions: DataFrame):
    """Split raw rows into (clean rows, quarantined rows with their reasons).

    A clean row breaks no rule: one copy of each group of identical rows that
    is otherwise valid. Every other row is quarantined once, with ``reasons`` and the number of copies it
    stands for: the further copies of a valid row carry ``repeat``.
    """
    groups = classify_results(raw_results, race_sessions)
    cols = raw_results.columns
    clean = groups.filter(F.size("reasons") == 0).select(*cols)
    failing_all = groups.filter(F.size("reasons") > 0) \
        .select(*cols, "reasons", F.col("copies").alias("failing_copies"))
    repeats = groups.filter((F.size("reasons") == 0) & (F.col("copies") > 1)) \
        .select(*cols, F.array(F.lit("repeat")).alias("reasons"),
                (F.col("copies") - 1).alias("failing_copies"))
    quarantine = failing_all.unionByName(repeats)
    return clean, quarantine


def session_completeness(race_sessions: DataFrame, deliveries: DataFrame, enriched_results: DataFrame,
                         enriched_laps: DataFrame, raw_results: DataFrame,
                         raw_laps: DataFrame) -> DataFrame:
    """Per scheduled session: schedule versions, current row counts, unreadable deliveries, state."""
    sched = (race_sessions.groupBy(*SESSION_KEY)
             .agg(F.count_distinct("published_at").alias("versions"),
                  F.max_by("session_ts", "published_at").alias("session_ts")))
    res = enriched_results.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("result_rows"))
    lap = enriched_laps.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("lap_rows"))
    counts = delivery_row_counts(raw_results, raw_laps)
    unreadable = (deliveries.join(counts, ["dataset", "delivery_id"], "left_anti")
                  .groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("unreadable")))
    out = (sched.join(res, SESSION_KEY, "left").join(lap, SESSION_KEY, "left")
           .join(unreadable, SESSION_KEY, "left")
           .na.fill(0, ["result_rows", "lap_rows", "unreadable"]))
    state = (F.when((F.col("result_rows") > 0) & (F.col("lap_rows") > 0), "complete")
             .when(F.col("result_rows") > 0, "results_only")
             .when(F.col("lap_rows") > 0, "laps_only").otherwise("missing"))
    return out.select(*SESSION_KEY, F.col("versions").cast("long"), "session_ts",
                      F.col("result_rows").cast("long"), F.col("lap_rows").cast("long"),
                      F.col("unreadable").cast("long"), state.alias("state"))


def reconcile_laps_results(enriched_results: DataFrame, enriched_laps: DataFrame) -> DataFrame:
    """Cars whose classified laps differ from the distinct laps delivered for them."""
    res = (enriched_results.groupBy(*SESSION_KEY, "drivernumber")
           .agg(F.first("driverid").alias("driverid"), F.first("laps").alias("result_laps"), F.lit(True).alias("in_results")))
    lap = (enriched_laps.select(*SESSION_KEY, "drivernumber", "lapnumber").distinct()
           .groupBy(*SESSION_KEY, "drivernumber")
           .agg(F.count("lapnumber").alias("lap_rows"), F.max("lapnumber").alias("max_lap"), F.lit(True).alias("in_laps")))
    # only sessions with both results and laps count; that is told from one row per car
    session = Window.partitionBy(*SESSION_KEY)
    out = (res.join(lap, [*SESSION_KEY, "drivernumber"], "full_outer")
           .withColumns({"has_results": F.max("in_results").over(session), "has_laps": F.max("in_laps").over(session)})
           .filter("has_results and has_laps")
           .withColumn("lap_rows", F.coalesce(F.col("lap_rows"), F.lit(0)).cast("long")))
    disagree = F.col("result_laps").isNull() | (F.col("result_laps") != F.col("lap_rows"))
    return out.filter(disagree).select(*SESSION_KEY, "drivernumber", "driverid", "result_laps",
                                       "lap_rows", "max_lap")


# DuckDB statements over the landed tables stating what the checks return.
_NAN_FREE_RESULTS = """
  SELECT * REPLACE (
    CASE WHEN lower(CAST(position AS VARCHAR)) NOT IN ('nan', '-nan') THEN position END AS position,
    CASE WHEN lower(CAST(gridposition AS VARCHAR)) NOT IN ('nan', '-nan') THEN gridposition END AS gridposition,
    CASE WHEN lower(CAST(points AS VARCHAR)) NOT IN ('nan', '-nan') THEN points END AS points)
  FROM session_results"""

LATEST_DELIVERIES_SQL = """
WITH counts AS (
  SELECT 'results' AS dataset, delivery_id, count(*) AS nrows FROM session_results GROUP BY delivery_id
  UNION ALL
  SELECT 'laps' AS dataset, delivery_id, count(*) AS nrows FROM session_laps GROUP BY delivery_id
), d AS (
  SELECT x.*, c.nrows FROM deliveries x
  LEFT JOIN counts c ON c.dataset = x.dataset AND c.delivery_id = x.delivery_id
)
SELECT series, season, roundnumber, mode_code, dataset,
  count(*) AS deliveries,
  count(*) FILTER (WHERE nrows IS NULL) AS unreadable,
  arg_max(delivery_id, (landed_at, delivery_id)) FILTER (WHERE nrows IS NOT NULL) AS current_delivery_id,
  arg_max(landed_at, (landed_at, delivery_id)) FILTER (WHERE nrows IS NOT NULL) AS current_landed_at,
  coalesce(arg_max(nrows, (landed_at, delivery_id)) FILTER (WHERE nrows IS NOT NULL), 0) AS current_rows
FROM d GROUP BY series, season, roundnumber, mode_code, dataset
"""

RESULT_CORRECTIONS_SQL = f"""
WITH res AS ({_NAN_FREE_RESULTS}
), dl AS (
  SELECT DISTINCT series, season, roundnumber, mode_code, landed_at, delivery_id FROM res
), pairs AS (
  SELECT series, season, roundnumber, mode_code,
         arg_min(delivery_id, (landed_at, delivery_id)) AS first_delivery_id,
         arg_max(delivery_id, (landed_at, delivery_id)) AS current_delivery_id
  FROM dl GROUP BY series, season, roundnumber, mode_code HAVING count(*) >= 2
), o AS (
  SELECT DISTINCT r.series, r.season, r.roundnumber, r.mode_code, r.driverid,
         r.position, r.gridposition, r.points, r.status
  FROM res r JOIN pairs p ON r.series = p.series AND r.season = p.season
   AND r.roundnumber = p.roundnumber AND r.mode_code = p.mode_code
   AND r.delivery_id = p.first_delivery_id
), n AS (
  SELECT DISTINCT r.series, r.season, r.roundnumber, r.mode_code, r.driverid,
         r.position, r.gridposition, r.points, r.status
  FROM res r JOIN pairs p ON r.series = p.series AND r.season = p.season
   AND r.roundnumber = p.roundnumber AND r.mode_code = p.mode_code
   AND r.delivery_id = p.current_delivery_id
), j AS (
  SELECT coalesce(o.series, n.series) AS series, coalesce(o.season, n.season) AS season,
         coalesce(o.roundnumber, n.roundnumber) AS roundnumber,
         coalesce(o.mode_code, n.mode_code) AS mode_code,
         coalesce(o.driverid, n.driverid) AS driverid,
         o.driverid IS NOT NULL AS in_old, n.driverid IS NOT NULL AS in_new,
         o.position AS old_position, n.position AS new_position,
         o.gridposition AS old_gridposition, n.gridposition AS new_gridposition,
         o.points AS old_points, n.points AS new_points,
         o.status AS old_status, n.status AS new_status
  FROM o FULL OUTER JOIN n ON o.series = n.series AND o.season = n.season
   AND o.roundnumber = n.roundnumber AND o.mode_code = n.mode_code AND o.driverid = n.driverid
)
SELECT j.series, j.season, j.roundnumber, j.mode_code, j.driverid,
       p.first_delivery_id, p.current_delivery_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       old_position, new_position, old_gridposition, new_gridposition,
       old_points, new_points, old_status, new_status
FROM j JOIN pairs p ON j.series = p.series AND j.season = p.season
 AND j.roundnumber = p.roundnumber AND j.mode_code = p.mode_code
WHERE NOT in_old OR NOT in_new
   OR old_position IS DISTINCT FROM new_position
   OR old_gridposition IS DISTINCT FROM new_gridposition
   OR old_points IS DISTINCT FROM new_points
   OR old_status IS DISTINCT FROM new_status
"""

VALIDATE_RESULTS_SQL = """
WITH g AS (
  SELECT *, count(*) AS copies FROM session_results GROUP BY ALL
), k AS (
  SELECT DISTINCT series, season, roundnumber, mode_code FROM race_sessions
), f AS (
  SELECT delivery_id, driverid, 'nan' AS reason, series, season, roundnumber, mode_code, copies AS n
  FROM g WHERE lower(CAST(position AS VARCHAR)) IN ('nan', '-nan')
     OR lower(CAST(gridposition AS VARCHAR)) IN ('nan', '-nan')
     OR lower(CAST(points AS VARCHAR)) IN ('nan', '-nan')
  UNION ALL
  SELECT delivery_id, driverid, 'repeat', series, season, roundnumber, mode_code, copies - 1
  FROM g WHERE copies > 1
  UNION ALL
  SELECT delivery_id, driverid, 'unknown_session', series, season, roundnumber, mode_code, copies
  FROM g WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.series = g.series AND k.season = g.season
                           AND k.roundnumber = g.roundnumber AND k.mode_code = g.mode_code)
  UNION ALL
  SELECT delivery_id, driverid, 'status_variant', series, season, roundnumber, mode_code, copies
  FROM g WHERE status <> 'Finished' AND lower(trim(status)) = 'finished'
)
SELECT delivery_id, driverid, reason, series, season, roundnumber, mode_code,
       CAST(sum(n) AS BIGINT) AS rows
FROM f GROUP BY delivery_id, driverid, reason, series, season, roundnumber, mode_code
"""

RECONCILE_LAPS_RESULTS_SQL = with_enriched(f"""
, laps_cur AS ({ENRICHED_LAPS_SQL})
, both_sessions AS (
  SELECT DISTINCT series, season, roundnumber, mode_code FROM enriched
  INTERSECT
  SELECT DISTINCT series, season, roundnumber, mode_code FROM laps_cur
), res AS (
  SELECT DISTINCT e.series, e.season, e.roundnumber, e.mode_code, e.drivernumber, e.driverid,
         e.laps AS result_laps
  FROM enriched e JOIN both_sessions USING (series, season, roundnumber, mode_code)
), lap AS (
  SELECT l.series, l.season, l.roundnumber, l.mode_code, l.drivernumber,
         count(DISTINCT lapnumber) AS lap_rows, max(lapnumber) AS max_lap
  FROM laps_cur l JOIN both_sessions USING (series, season, roundnumber, mode_code)
  GROUP BY ALL
)
SELECT coalesce(res.series, lap.series) AS series, coalesce(res.season, lap.season) AS season,
       coalesce(res.roundnumber, lap.roundnumber) AS roundnumber,
       coalesce(res.mode_code, lap.mode_code) AS mode_code,
       coalesce(res.drivernumber, lap.drivernumber) AS drivernumber,
       res.driverid, res.result_laps, coalesce(lap.lap_rows, 0) AS lap_rows, lap.max_lap
FROM res FULL OUTER JOIN lap ON res.series = lap.series AND res.season = lap.season
 AND res.roundnumber = lap.roundnumber AND res.mode_code = lap.mode_code
 AND res.drivernumber = lap.drivernumber
WHERE res.result_laps IS NULL OR res.result_laps <> coalesce(lap.lap_rows, 0)
""")

SESSION_COMPLETENESS_SQL = with_enriched(f"""
, laps_cur AS ({ENRICHED_LAPS_SQL})
, sched AS (
  SELECT series, season, roundnumber, mode_code, count(DISTINCT published_at) AS versions,
         arg_max(session_ts, published_at) AS session_ts
  FROM race_sessions GROUP BY series, season, roundnumber, mode_code
), rc AS (
  SELECT series, season, roundnumber, mode_code, count(*) AS n FROM enriched GROUP BY ALL
), lc AS (
  SELECT series, season, roundnumber, mode_code, count(*) AS n FROM laps_cur GROUP BY ALL
), ids AS (
  SELECT DISTINCT 'results' AS dataset, delivery_id FROM session_results
  UNION ALL SELECT DISTINCT 'laps', delivery_id FROM session_laps
), un AS (
  SELECT series, season, roundnumber, mode_code, count(*) AS n FROM deliveries d
  WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.dataset = d.dataset AND ids.delivery_id = d.delivery_id)
  GROUP BY ALL
)
SELECT s.series, s.season, s.roundnumber, s.mode_code, s.versions, s.session_ts,
       coalesce(rc.n, 0) AS result_rows, coalesce(lc.n, 0) AS lap_rows, coalesce(un.n, 0) AS unreadable,
       CASE WHEN coalesce(rc.n, 0) > 0 AND coalesce(lc.n, 0) > 0 THEN 'complete'
            WHEN coalesce(rc.n, 0) > 0 THEN 'results_only'
            WHEN coalesce(lc.n, 0) > 0 THEN 'laps_only' ELSE 'missing' END AS state
FROM sched s
LEFT JOIN rc USING (series, season, roundnumber, mode_code)
LEFT JOIN lc USING (series, season, roundnumber, mode_code)
LEFT JOIN un USING (series, season, roundnumber, mode_code)
""")
