"""Runnable analytics jobs over a storage folder of landed tables.

Each function takes a SparkSession and the folder of landed tables and
returns a lazy DataFrame built from the enriched (current) results and laps.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import approx, battles, cycles, effects, graph, history, laps, live, models, pace, standings
from pitwall.operators import summaries, title
from pitwall.operators import features as feat
from pitwall.operators import snapshots as snap
from pitwall.session import checkpoint_dir, scratch_path
from pitwall.sources import sinks
from pitwall.sources.tables import RacingTables


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    return RacingTables(spark, base_dir).enriched_results


def _laps(spark: SparkSession, base_dir: str) -> DataFrame:
    return RacingTables(spark, base_dir).enriched_laps


def driver_career_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver: career span, entries, series, seasons and teams."""
    return standings.driver_career_spans(_results(spark, base_dir))


def driver_season_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver, series and season: entries, wins, podiums, points, best finish, retirements."""
    return standings.driver_season_stats(_results(spark, base_dir))


def driver_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers' championship standings per series and season."""
    return standings.driver_standings(_results(spark, base_dir))


def team_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teams' championship standings per series and season."""
    return standings.team_standings(_results(spark, base_dir))


def standings_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative points and standing of each driver after each round."""
    return standings.standings_progression(_results(spark, base_dir))


def teammate_head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-mate pairs: shared sessions and finishes ahead."""
    return standings.teammate_head_to_head(_results(spark, base_dir))


def points_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest and current runs of scoring races per driver."""
    return standings.points_streaks(_results(spark, base_dir))


def driver_form_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling five-race mean points per driver and race."""
    return standings.driver_form_rolling(_results(spark, base_dir))


def circuit_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Races held, distinct winners and most frequent winner per venue."""
    return standings.circuit_winners(_results(spark, base_dir))


def grid_finish_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race results counted by grid and finishing place."""
    return standings.grid_finish_matrix(_results(spark, base_dir))


def championship_clinch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The round after which each season's champion could no longer be caught."""
    return standings.championship_clinch(_results(spark, base_dir),
                                         RacingTables(spark, base_dir).race_sessions)


def driver_lap_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-lap count, mean and best per car and session."""
    t = RacingTables(spark, base_dir)
    return laps.driver_lap_pace(t.enriched_laps, t.enriched_results)


def fastest_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three fastest valid laps of every session."""
    return laps.fastest_laps(_laps(spark, base_dir))


def stint_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tyre stints per car and session."""
    return laps.stint_summary(_laps(spark, base_dir))


def pit_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pit stops and pit-lane time per car and session."""
    return laps.pit_stops(_laps(spark, base_dir))


def pit_stop_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time lost per pit stop against the car's clean-lap pace."""
    return laps.pit_stop_losses(_laps(spark, base_dir))


def lap_position_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running places gained and lost per car and session."""
    return laps.lap_position_changes(_laps(spark, base_dir))


def theoretical_best_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best sectors, theoretical best and actual best lap per car and session."""
    return laps.theoretical_best_laps(_laps(spark, base_dir))


def lap_gap_to_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap to the first car on each lap, for every car and lap."""
    return laps.lap_gap_to_leader(_laps(spark, base_dir))


def track_status_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Car-laps per flag condition per session."""
    return laps.track_status_laps(_laps(spark, base_dir))


def lap_time_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consistency of clean race laps per driver and season."""
    t = RacingTables(spark, base_dir)
    return laps.lap_time_consistency(t.enriched_laps, t.enriched_results)


def lap_time_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean laps more than three deviations from the car's session mean."""
    return laps.lap_time_anomalies(_laps(spark, base_dir))


def team_pace_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean percentage gap of each team's best clean lap to the session best."""
    return laps.team_pace_gap(_laps(spark, base_dir))


def tyre_degradation_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares lap time against tyre age per session and compound."""
    return laps.tyre_degradation_fit(_laps(spark, base_dir))


def approx_distinct_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct drivers per season."""
    return approx.approx_distinct_drivers(_results(spark, base_dir))


def approx_heavy_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teams holding a large share of all lap rows."""
    return approx.approx_heavy_teams(_laps(spark, base_dir))


def approx_lap_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of clean lap times per series and season."""
    return approx.approx_lap_time_quantiles(_laps(spark, base_dir))


def teammate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of drivers linked by shared team entries."""
    return graph.teammate_components(_results(spark, base_dir))


def driver_beat_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of drivers over who finished ahead of whom."""
    return graph.driver_beat_rank(_results(spark, base_dir))


def driver_strength_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plackett-Luce driver strengths fitted to all race finishing orders."""
    return graph.driver_strength_ratings(_results(spark, base_dir))


def podium_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the podium classifier, save it with its test AUC, and return the test scores."""
    model_path = model_path or scratch_path(spark, "podium_model")
    training = snap.training_set_asof(_results(spark, base_dir))
    return models.podium_model(training, model_path).scores


def driver_style_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers clustered by career profile."""
    return models.driver_style_clusters(feat.driver_features(_results(spark, base_dir)))


def race_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per race: winner, pole, fastest car, retirements, stops, passes and changes of the lead."""
    return summaries.race_summaries(_results(spark, base_dir), _laps(spark, base_dir))


def double_booked_drivers(spark: SparkSession, base_dir: str, hours: float = summaries.TRAVEL_HOURS) -> DataFrame:
    """Driver ids recorded at two places within a day."""
    return summaries.double_booked_drivers(_results(spark, base_dir), hours)


def overtakes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pass in every session, and whether a pit stop was involved."""
    return battles.overtakes(_laps(spark, base_dir))


def undercuts(spark: SparkSession, base_dir: str, window: int = battles.UNDERCUT_WINDOW) -> DataFrame:
    """Attempts to pass the car ahead by pitting first, with the time gained."""
    return battles.undercuts(_laps(spark, base_dir), window)


def driver_car_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each driver's race results is their own and how much the car's."""
    checkpoint_dir(spark)
    return effects.driver_car_effects(_results(spark, base_dir))


def forecast_remaining_races(spark: SparkSession, base_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Podium chances in the races still to come, from results before ``as_of`` (default: today, UTC)."""
    checkpoint_dir(spark)
    as_of = as_of or datetime.datetime.now(datetime.timezone.utc).date()
    return models.forecast_remaining_races(_results(spark, base_dir), RacingTables(spark, base_dir).race_sessions,
                                           as_of)


def results_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Every state of each driver's result and when it was current, stored by season.

    ``history.results_known_at`` reads the results of any past moment from it.
    """
    path = path or scratch_path(spark, "results_history")
    rows = history.results_history(RacingTables(spark, base_dir).session_results)
    sinks.write_ranges(rows, path, "season", ["series", "roundnumber", "driverid"])
    return sinks.read_partitioned(spark, path, history.HISTORY_SCHEMA)


def published_objects(spark: SparkSession, base_dir: str, prefix: str = "bronze") -> DataFrame:
    """Which landed file each destination key holds after uploading all of them."""
    t = RacingTables(spark, base_dir)
    return history.published_objects(t.deliveries, t.session_results, t.session_laps, prefix)


def ingest_cycle_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, bytes, rows and failure rate of every 120-hour load cycle, and what is stored after it."""
    t = RacingTables(spark, base_dir)
    return cycles.cycle_metrics(t.deliveries, t.session_results, t.session_laps)


def true_race_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each car's pace per race without fuel load, tyre wear and compound."""
    return pace.true_race_pace(_laps(spark, base_dir))


def title_odds(spark: SparkSession, base_dir: str, plays: int = title.PLAYS) -> DataFrame:
    """After each round from the fifth on, every driver's chance of winning the title."""
    return title.title_odds(standings_progression(spark, base_dir), RacingTables(spark, base_dir).race_sessions, plays)


def live_podium_chances(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Each car's podium chance after every lap of the latest races; the model is saved with its test AUC."""
    checkpoint_dir(spark)
    model_path = model_path or scratch_path(spark, "live_podium_model")
    return live.live_podium_model(_laps(spark, base_dir), _results(spark, base_dir), model_path).scores
