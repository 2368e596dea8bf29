"""Runnable ingestion jobs: scans, session walks, collection, bronze publication.

Every function takes a SparkSession and the folder of landed tables. Jobs that
store data take an output location; when none is given they write to a fresh
folder under the shared ``spark.checkpoint.dir`` and return the stored table
read back, so the stored content is what is returned.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import quality, sessions
from pitwall.operators.current import current_deliveries, current_rows
from pitwall.operators.enrich import enrich_laps, enrich_results
from pitwall.schemas import SESSION_KEY
from pitwall.session import checkpoint_dir, scratch_path
from pitwall.sources import sinks
from pitwall.sources.bronze import follow_schedule, publish_rows, published_versions
from pitwall.sources.files import landed_files, load_files
from pitwall.sources import tables as src
from pitwall.sources.tables import RacingTables, path_exists


def scan_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed result row under the declared schema."""
    return RacingTables(spark, base_dir).session_results


def scan_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed lap row under the declared schema."""
    return RacingTables(spark, base_dir).session_laps


def scan_results_tolerant(spark: SparkSession, base_dir: str, report_dir: str | None = None) -> DataFrame:
    """Result rows of every readable delivery; unreadable files skipped, missing location empty.

    The deliveries that gave no rows are written to the report ``unreadable`` under ``report_dir``.
    """
    t = RacingTables(spark, base_dir)
    rows = src.scan_results_tolerant(spark, t.path("session_results"))
    if path_exists(spark, t.path("deliveries")):
        sinks.write_report(src.unreadable_deliveries(t.deliveries, rows, "results"),
                           report_dir or scratch_path(spark, "scan_results"), "unreadable")
    return rows


def scan_laps_tolerant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lap rows of every readable delivery; unreadable files skipped, missing location empty."""
    return src.scan_laps_tolerant(spark, RacingTables(spark, base_dir).path("session_laps"))


def unreadable_result_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids and keys of listed result deliveries that contributed no rows."""
    t = RacingTables(spark, base_dir)
    rows = src.scan_results_tolerant(spark, t.path("session_results"))
    return src.unreadable_deliveries(t.deliveries, rows, "results")


def select_sessions(spark: SparkSession, base_dir: str, seasons: Sequence[int] | None = None,
                    season_range: tuple[int, int] | None = None,
                    modes: Sequence[str] = sessions.DEFAULT_MODES) -> DataFrame:
    """Scheduled session keys of the chosen seasons and modes."""
    return sessions.select_sessions(RacingTables(spark, base_dir).race_sessions, seasons,
                                    season_range, modes)


def session_grid(spark: SparkSession, base_dir: str, seasons: Sequence[int] | None = None,
                 season_range: tuple[int, int] | None = None,
                 modes: Sequence[str] = sessions.DEFAULT_MODES) -> DataFrame:
    """Every session a collection run requests, with its request order."""
    return sessions.session_grid(RacingTables(spark, base_dir).race_sessions, seasons,
                                 season_range, modes)


def nonempty_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled sessions with current results and their row counts."""
    t = RacingTables(spark, base_dir)
    return sessions.nonempty_sessions(t.race_sessions, t.enriched_results)


def season_cutoff(spark: SparkSession, base_dir: str,
                  modes: Sequence[str] = sessions.DEFAULT_MODES) -> DataFrame:
    """Sessions with results that the season walk keeps, with each season's stopping round."""
    present = RacingTables(spark, base_dir).enriched_results.select(*SESSION_KEY).distinct()
    return sessions.season_cutoff(present, modes)


def ingest_audit(spark: SparkSession, base_dir: str, seasons: Sequence[int] | None = None,
                 season_range: tuple[int, int] | None = None,
                 modes: Sequence[str] = sessions.DEFAULT_MODES) -> DataFrame:
    """Outcome of every requested session: loaded, no_data or after_cutoff."""
    t = RacingTables(spark, base_dir)
    grid = sessions.session_grid(t.race_sessions, seasons, season_range, modes)
    current = enrich_results(_chosen(t.session_results, seasons, season_range, modes),
                             _chosen(t.race_sessions, seasons, season_range, modes))
    counts = current.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("row_count"))
    return sessions.ingest_audit(grid, counts, modes)


def session_file_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session key parsed from each landed file name and whether it matches the declared key."""
    return sessions.session_file_key(RacingTables(spark, base_dir).deliveries)


def latest_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session and dataset: deliveries landed, unreadable, and the current one."""
    t = RacingTables(spark, base_dir)
    return quality.latest_deliveries(t.deliveries, t.session_results, t.session_laps)


def result_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """What later deliveries changed in each session's results."""
    return quality.result_corrections(RacingTables(spark, base_dir).session_results)


def _raw_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result rows typed but with NaN kept, for validation."""
    path = RacingTables(spark, base_dir).path("session_results")
    return schemas.conform(spark.read.parquet(path), schemas.SESSION_RESULTS)


def validate_results(spark: SparkSession, base_dir: str, clean_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Write clean and quarantined raw result rows; return failure counts per delivery, driver, reason.

    Both tables are partitioned by season and replace only the sessions
    validated, so rerunning over the same deliveries leaves the same tables.
    """
    t = RacingTables(spark, base_dir)
    raw = _raw_results(spark, base_dir)
    clean, quarantine = quality.clean_and_quarantine(raw, t.race_sessions)
    sinks.write_by_season(clean, clean_path or scratch_path(spark, "results_clean"))
    sinks.write_by_season(quarantine, quarantine_path or scratch_path(spark, "results_quarantine"))
    return quality.validate_results(raw, t.race_sessions)


def session_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scheduled session: versions, rows arrived, unreadable deliveries and state."""
    t = RacingTables(spark, base_dir)
    return quality.session_completeness(t.race_sessions, t.deliveries, t.enriched_results,
                                        t.enriched_laps, t.session_results, t.session_laps)


def reconcile_laps_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cars whose classified lap count disagrees with the laps delivered."""
    t = RacingTables(spark, base_dir)
    return quality.reconcile_laps_results(t.enriched_results, t.enriched_laps)


# --------------------------------------------------------------------------- collection


def _chosen(rows: DataFrame, seasons, season_range, modes) -> DataFrame:
    """The rows of the sessions that a collection run may request."""
    return rows.filter(sessions.chosen_seasons(seasons, season_range) & F.col("mode_code").isin(list(modes))
                       & F.col("roundnumber").between(1, sessions.MAX_ROUND))


def _collected(enrich, rows: DataFrame, race_sessions: DataFrame, seasons, season_range, modes) -> DataFrame:
    """Enriched rows of the sessions a season walk keeps, over the chosen seasons and modes.

    Seasons and modes are chosen on the landed tables, so other seasons are neither read
    nor searched for their current deliveries.
    """
    chosen = enrich(_chosen(rows, seasons, season_range, modes),
                    _chosen(race_sessions, seasons, season_range, modes))
    kept = sessions.season_cutoff(chosen.select(*SESSION_KEY).distinct(), modes).select(*SESSION_KEY)
    return chosen.join(kept, SESSION_KEY, "left_semi").select(*chosen.columns)


def collect_results(spark: SparkSession, base_dir: str, results_path: str | None = None,
                    seasons: Sequence[int] | None = None,
                    season_range: tuple[int, int] | None = None,
                    modes: Sequence[str] = sessions.DEFAULT_MODES) -> DataFrame:
    """Collect the chosen seasons' results up to each season's first missing race and store them.

    One partition per session; only the collected sessions are replaced.
    """
    results_path = results_path or scratch_path(spark, "driver_results")
    t = RacingTables(spark, base_dir)
    rows = _collected(enrich_results, t.session_results, t.race_sessions, seasons, season_range, modes)
    sinks.write_session_results(rows, results_path)
    return sinks.read_session_results(spark, results_path)


def collect_laps(spark: SparkSession, base_dir: str, laps_path: str | None = None,
                 seasons: Sequence[int] | None = None,
                 season_range: tuple[int, int] | None = None,
                 modes: Sequence[str] = sessions.DEFAULT_MODES) -> DataFrame:
    """Collect the chosen seasons' laps up to each season's first race without laps and store them."""
    return collect_laps_report(spark, base_dir, laps_path, seasons, season_range, modes).laps


def collect_laps_saved(spark: SparkSession, base_dir: str, laps_path: str | None = None,
                       seasons: Sequence[int] | None = None,
                       season_range: tuple[int, int] | None = None,
                       modes: Sequence[str] = sessions.DEFAULT_MODES) -> DataFrame:
    """Per requested session of a lap collection: rows written and whether its laps were saved."""
    return collect_laps_report(spark, base_dir, laps_path, seasons, season_range, modes).saved


@dataclass
class LapCollection:
    laps: DataFrame
    saved: DataFrame


def collect_laps_report(spark: SparkSession, base_dir: str, laps_path: str | None = None,
                        seasons: Sequence[int] | None = None,
                        season_range: tuple[int, int] | None = None,
                        modes: Sequence[str] = sessions.DEFAULT_MODES) -> LapCollection:
    """Collect laps and report, for each requested session, whether its laps were saved."""
    laps_path = laps_path or scratch_path(spark, "session_laps")
    t = RacingTables(spark, base_dir)
    rows = _collected(enrich_laps, t.session_laps, t.race_sessions, seasons, season_range, modes)
    written = sinks.write_session_laps(rows, laps_path)
    grid = sessions.session_grid(t.race_sessions, seasons, season_range, modes)
    saved = (grid.join(written, SESSION_KEY, "left")
             .select(*SESSION_KEY, "request_order",
                     F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                     F.col("rows").isNotNull().alias("saved")))
    return LapCollection(sinks.read_session_laps(spark, laps_path),
                         sinks.write_report(saved, laps_path, "collected"))


def write_session_results(spark: SparkSession, base_dir: str,
                          results_path: str | None = None) -> DataFrame:
    """Store all enriched results partitioned by session key and return them read back."""
    results_path = results_path or scratch_path(spark, "driver_results")
    sinks.write_session_results(RacingTables(spark, base_dir).enriched_results, results_path)
    return sinks.read_session_results(spark, results_path)


def write_session_laps(spark: SparkSession, base_dir: str, laps_path: str | None = None) -> DataFrame:
    """Store all enriched laps partitioned by session key and return them read back."""
    laps_path = laps_path or scratch_path(spark, "session_laps")
    sinks.write_session_laps(RacingTables(spark, base_dir).enriched_laps, laps_path)
    return sinks.read_session_laps(spark, laps_path)


# --------------------------------------------------------------------------- bronze


@dataclass
class Publication:
    bronze: DataFrame
    replaced: DataFrame
    pending: DataFrame


def sessions_to_replace(spark: SparkSession, incoming: DataFrame, bronze_path: str) -> DataFrame:
    """Session keys whose incoming current delivery is newer than the one stored in bronze.

    The key list is checkpointed so that the later overwrite of bronze does not
    read the partitions it replaces.
    """
    checkpoint_dir(spark)
    stored = published_versions(spark, bronze_path).select(*SESSION_KEY, F.struct("landed_at", "delivery_id").alias("stored"))
    return (incoming.join(stored, SESSION_KEY, "left")
            .filter(F.col("stored").isNull() | (F.struct("landed_at", "delivery_id") > F.col("stored")))
            .select(*SESSION_KEY).checkpoint())


def publish_results(spark: SparkSession, results: DataFrame, race_sessions: DataFrame,
                    deliveries: DataFrame, bronze_path: str) -> Publication:
    """Publish each session's latest readable result delivery into bronze.

    Sessions whose stored delivery is already the latest are left untouched unless their
    schedule row has changed, so publishing the same tables again changes nothing. The report
    ``published`` beside the table lists the rows stored for every delivered session, and for
    those still pending their unreadable deliveries.
    """

    replace = sessions_to_replace(spark, current_deliveries(results), bronze_path)
    if not replace.isEmpty() or not path_exists(spark, bronze_path):
        publish_rows(current_rows(results).join(replace, SESSION_KEY, "left_semi"), race_sessions, bronze_path)
    replace = replace.union(follow_schedule(spark, race_sessions, bronze_path))
    unreadable = src.unreadable_deliveries(deliveries, results, "results")
    report = (unreadable.groupBy(*SESSION_KEY).agg(F.sort_array(F.collect_list("delivery_id")).alias("unreadable"))
              .join(published_versions(spark, bronze_path), SESSION_KEY, "full")
              .select(*SESSION_KEY, F.coalesce("rows", F.lit(0)).alias("rows"),
                      F.when(F.col("rows").isNull(), F.col("unreadable")).alias("unreadable_delivery_ids")))
    pending = (sinks.write_report(report, bronze_path, "published").filter("rows = 0")
               .select(*SESSION_KEY, "unreadable_delivery_ids"))
    return Publication(sinks.read_session_results(spark, bronze_path), replace, pending)


def publish_bronze(spark: SparkSession, base_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Publish every landed results delivery into bronze; return the bronze table.

    Each landed file is read under its own types, whole or not at all. The report ``landed_files`` beside the table names
    damaged ones with the reason; their sessions keep what an earlier delivery published, or stay pending.
    """
    bronze_path = bronze_path or scratch_path(spark, "bronze_driver_results")
    t = RacingTables(spark, base_dir)
    landed = load_files(landed_files(spark, t.path("session_results")), schemas.SESSION_RESULTS)
    results = schemas.conform(landed.rows.drop("file"), schemas.SESSION_RESULTS, schemas.NAN_AS_NULL["session_results"])
    bronze = publish_results(spark, results, t.race_sessions, t.deliveries, bronze_path).bronze
    sinks.write_report(landed.files, bronze_path, "landed_files")
    return bronze


@dataclass
class Refresh:
    bronze: DataFrame
    audit: DataFrame
    season: int


def refresh_season(spark: SparkSession, base_dir: str, bronze_path: str,
                   season: int | None = None) -> Refresh:
    """One refresh cycle: collect season Y's races and sprints and replace those sessions in bronze."""
    t = RacingTables(spark, base_dir)
    year = datetime.date.today().year if season is None else season
    rows = _collected(enrich_results, t.session_results, t.race_sessions, [year], None, sessions.DEFAULT_MODES)
    counts = sinks.write_counted(rows, bronze_path, schemas.ENRICHED_RESULTS).withColumnRenamed("rows", "row_count")
    grid = sessions.session_grid(t.race_sessions, [year], None, sessions.DEFAULT_MODES)
    bronze = sinks.read_session_results(spark, bronze_path)
    audit = sessions.ingest_audit(grid, counts, sessions.DEFAULT_MODES)
    return Refresh(bronze, sinks.write_report(audit, bronze_path, "refreshed"), year)


def refresh_current_season(spark: SparkSession, base_dir: str, bronze_path: str | None = None,
                           season: int | None = None) -> DataFrame:
    """Bronze after one refresh cycle of season ``season`` (default: this calendar year)."""
    bronze_path = bronze_path or scratch_path(spark, "bronze_driver_results")
    return refresh_season(spark, base_dir, bronze_path, season).bronze
