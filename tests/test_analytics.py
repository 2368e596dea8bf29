"""Standings, lap analytics, approximations, graphs and models."""

import math
import warnings
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from pitwall.operators import approx, graph, laps, standings
from pitwall.operators.enrich import ENRICHED_LAPS_SQL
from pitwall.plans import analytics


@pytest.mark.parametrize("job,sql", [
    ("driver_career_spans", standings.DRIVER_CAREER_SPANS_SQL),
    ("driver_season_stats", standings.DRIVER_SEASON_STATS_SQL),
    ("driver_standings", standings.DRIVER_STANDINGS_SQL),
    ("team_standings", standings.TEAM_STANDINGS_SQL),
    ("standings_progression", standings.STANDINGS_PROGRESSION_SQL),
    ("teammate_head_to_head", standings.TEAMMATE_HEAD_TO_HEAD_SQL),
    ("points_streaks", standings.POINTS_STREAKS_SQL),
    ("driver_form_rolling", standings.DRIVER_FORM_ROLLING_SQL),
    ("circuit_winners", standings.CIRCUIT_WINNERS_SQL),
    ("grid_finish_matrix", standings.GRID_FINISH_MATRIX_SQL),
    ("driver_lap_pace", laps.DRIVER_LAP_PACE_SQL),
    ("fastest_laps", laps.FASTEST_LAPS_SQL),
    ("stint_summary", laps.STINT_SUMMARY_SQL),
    ("pit_stops", laps.PIT_STOPS_SQL),
    ("pit_stop_losses", laps.PIT_STOP_LOSSES_SQL),
    ("lap_position_changes", laps.LAP_POSITION_CHANGES_SQL),
    ("theoretical_best_laps", laps.THEORETICAL_BEST_LAPS_SQL),
    ("lap_gap_to_leader", laps.LAP_GAP_TO_LEADER_SQL),
    ("track_status_laps", laps.TRACK_STATUS_LAPS_SQL),
    ("lap_time_consistency", laps.LAP_TIME_CONSISTENCY_SQL),
    ("lap_time_anomalies", laps.LAP_TIME_ANOMALIES_SQL),
    ("team_pace_gap", laps.TEAM_PACE_GAP_SQL),
    ("tyre_degradation_fit", laps.TYRE_DEGRADATION_FIT_SQL),
])
def test_jobs_match_oracle(spark, sf_dir, job, sql):
    assert_same(getattr(analytics, job)(spark, sf_dir), duck(sf_dir), sql)


def test_odd_tables(spark, odd_dir):
    con = duck(odd_dir)
    for job, sql in [("driver_standings", standings.DRIVER_STANDINGS_SQL),
                     ("points_streaks", standings.POINTS_STREAKS_SQL),
                     ("pit_stops", laps.PIT_STOPS_SQL),
    ("pit_stop_losses", laps.PIT_STOP_LOSSES_SQL),
                     ("stint_summary", laps.STINT_SUMMARY_SQL)]:
        assert_same(getattr(analytics, job)(spark, odd_dir), con, sql)


def test_approx_distinct_drivers_within_bound(spark, sf_dir):
    est = {r.season: r.drivers_est for r in analytics.approx_distinct_drivers(spark, sf_dir).collect()}
    exact = dict(duck(sf_dir).execute(approx.EXACT_DISTINCT_DRIVERS_SQL).fetchall())
    assert est.keys() == exact.keys()
    for season, n in exact.items():
        assert abs(est[season] - n) <= max(2, 0.05 * n)


def test_heavy_teams(spark, sf_dir):
    got = {r.team: r.rows_est for r in analytics.approx_heavy_teams(spark, sf_dir).collect()}
    sql = with_enriched_laps_once("SELECT team, count(*) FROM lo GROUP BY team")
    exact = dict(duck(sf_dir).execute(sql).fetchall())
    total = sum(exact.values())
    for team, n in exact.items():
        if n >= 0.05 * total:
            assert team in got
        if n < 0.04 * total:
            assert team not in got
    for team, n in got.items():
        assert abs(n - exact[team]) <= 0.005 * total


def with_enriched_laps_once(body):
    return (f"WITH enriched_laps AS ({ENRICHED_LAPS_SQL}), lo AS (SELECT DISTINCT series, season, "
            "roundnumber, mode_code, drivernumber, lapnumber, team, laptime_ms, deleted, trackstatus, "
            "pitintime_ms, pitouttime_ms FROM enriched_laps) " + body)


def test_lap_time_quantiles_rank_error(spark, sf_dir):
    got = analytics.approx_lap_time_quantiles(spark, sf_dir).collect()
    sql = with_enriched_laps_once(
        "SELECT series, season, list(laptime_ms ORDER BY laptime_ms) FROM lo "
        "WHERE laptime_ms IS NOT NULL AND coalesce(deleted, false) = false AND trackstatus = '1' "
        "AND pitintime_ms IS NULL AND pitouttime_ms IS NULL AND lapnumber > 1 GROUP BY ALL")
    exact = {(s, y): v for s, y, v in duck(sf_dir).execute(sql).fetchall()}
    assert len(got) == len(exact)
    for r in got:
        times = exact[(r.series, r.season)]
        n = len(times)
        assert r.clean_laps == n
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            target = math.ceil(q * n)
            lo = times.index(est) + 1
            hi = n - times[::-1].index(est)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _race_entries(spark, sf_dir):
    res = analytics._results(spark, sf_dir)
    rows = (res.filter((F.col("mode") == "Race") & F.col("position").isNotNull())
            .select("series", "season", "roundnumber", "mode_code", "driverid", "position")
            .distinct().collect())
    races = defaultdict(list)
    for r in rows:
        races[(r.series, r.season, r.roundnumber, r.mode_code)].append((r.driverid, r.position))
    return races


def test_beat_rank_matches_power_iteration(spark):
    import os
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    races = _race_entries(spark, sf_dir)
    drivers = sorted({d for entries in races.values() for d, _ in entries})
    idx = {d: i for i, d in enumerate(drivers)}
    n = len(drivers)
    w = np.zeros((n, n))
    for entries in races.values():
        for i, pi in entries:
            for j, pj in entries:
                if pi > pj:
                    w[idx[i], idx[j]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = (r / np.where(out > 0, out, 1) * (out > 0)) @ w
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row.driverid: row for row in analytics.driver_beat_rank(spark, sf_dir).collect()}
    assert set(got) == set(drivers)
    for d in drivers:
        assert abs(got[d].rank - r[idx[d]]) <= 1e-6 * r[idx[d]]
        assert got[d].beaten == int(w[:, idx[d]].sum())
    assert abs(sum(g.rank for g in got.values()) - 1) < 1e-9


def test_teammate_components_match_union_find(spark, sf_dir):
    res = analytics._results(spark, sf_dir)
    rows = res.select("series", "season", "roundnumber", "mode_code", "teamid", "driverid").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in rows:
        find(r.driverid)
        if r.teamid is not None:
            groups[(r.series, r.season, r.roundnumber, r.mode_code, r.teamid)].append(r.driverid)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for d in list(parent):
        comps[find(d)].append(d)
    expected = {d: (min(ms), len(ms)) for ms in comps.values() for d in ms}
    got = {r.driverid: (r.component, r.component_size)
           for r in analytics.teammate_components(spark, sf_dir).collect()}
    assert got == expected


def test_style_clusters_cover_every_driver(spark, sf_dir):
    got = analytics.driver_style_clusters(spark, sf_dir)
    n_drivers = analytics._results(spark, sf_dir).select("driverid").distinct().count()
    assert got.count() == n_drivers
    assert got.select("cluster").distinct().count() <= 4


def test_championship_clinch(spark, sf_dir):
    got = analytics.championship_clinch(spark, sf_dir).collect()
    champions = {(r.series, r.season): r.driverid
                 for r in analytics.driver_standings(spark, sf_dir).filter("place = 1").collect()}
    assert {(r.series, r.season) for r in got} == set(champions)
    for r in got:
        assert r.clinch_round is None or 1 <= r.clinch_round <= r.rounds


def test_strength_ratings_match_minorise_maximise(spark):
    import os
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    races = _race_entries(spark, sf_dir)
    drivers = sorted({d for entries in races.values() for d, _ in entries})
    idx = {d: i for i, d in enumerate(drivers)}
    orders = [[idx[d] for d, _ in sorted(e, key=lambda x: (x[1], x[0]))] for e in races.values()]
    wins = np.zeros(len(drivers))
    for o in orders:
        for i in o[:-1]:
            wins[i] += 1
    g = np.ones(len(drivers))
    for _ in range(3000):
        denom = np.zeros(len(drivers))
        for o in orders:
            suffix = np.cumsum(g[o][::-1])[::-1]
            inv = np.where(np.arange(len(o)) < len(o) - 1, 1.0 / suffix, 0.0)
            denom[o] += np.cumsum(inv)
        g = (wins + 1) / (denom + 2 / (g + 1))
    g = g / np.exp(np.log(g).mean())
    got = {r.driverid: r for r in analytics.driver_strength_ratings(spark, sf_dir).collect()}
    assert set(got) == set(drivers)
    for d in drivers:
        assert abs(got[d].strength - g[idx[d]]) <= 1e-5 * g[idx[d]]


def test_many_steps_of_joins_stay_small(spark):
    def halve(state):
        return state.select("id", "value").join(state.select("id", F.col("value").alias("last")), "id").select(
            "id", F.col("last").alias("previous"), (F.col("value") / 2 + 1).alias("value"))

    start = spark.range(5).select("id", F.lit(1e3).alias("value"))
    settled = graph._iterate(start, halve, "value", "previous", 1e-9).select("value").collect()
    assert len(settled) == 5 and all(abs(row.value - 2) < 1e-8 for row in settled)
