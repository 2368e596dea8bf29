"""Physical plans: no Python UDFs, no cartesian products, no unpartitioned windows."""

import os

import pytest

from pitwall.plans import analytics, features, ingest
from pitwall.streaming import jobs

PLANNED = {
    "features": ["enrich_results", "enrich_laps", "driver_features", "feature_snapshots",
                 "driver_features_asof", "training_set_asof", "reference_dates"],
    "ingest": ["select_sessions", "session_grid", "nonempty_sessions", "season_cutoff",
               "ingest_audit", "session_file_key", "latest_deliveries", "result_corrections",
               "session_completeness", "reconcile_laps_results"],
    "analytics": ["driver_career_spans", "driver_season_stats", "driver_standings",
                  "team_standings", "standings_progression", "teammate_head_to_head",
                  "points_streaks", "driver_form_rolling", "circuit_winners", "grid_finish_matrix",
                  "championship_clinch", "driver_lap_pace", "fastest_laps", "stint_summary",
                  "pit_stops", "pit_stop_losses", "lap_position_changes", "theoretical_best_laps",
                  "lap_gap_to_leader", "track_status_laps", "lap_time_consistency",
                  "lap_time_anomalies", "team_pace_gap", "tyre_degradation_fit",
                  "approx_distinct_drivers", "approx_heavy_teams", "approx_lap_time_quantiles"],
}
MODULES = {"features": features, "ingest": ingest, "analytics": analytics}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _single_partition_only_for_global_aggregates(plan: str) -> bool:
    """A single-partition exchange may only gather the partial results of a global aggregate."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "Aggregate(keys=[]" not in child:
                return False
    return True


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(m, n) for m, names in PLANNED.items() for n in names])
def test_plan_shape(spark, module, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(MODULES[module], name)(spark, base))
    for marker in FORBIDDEN:
        assert marker not in plan, f"{name}: {marker} in plan"
    assert _single_partition_only_for_global_aggregates(plan), f"{name}: rows gathered in one task"


def test_snapshots_are_one_plan_not_a_union_per_date(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = _plan(features.feature_snapshots(spark, base))
    assert plan.count("Union") <= 1


def test_scan_prunes_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = analytics.track_status_laps(spark, base)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "deletedreason" not in plan and "headshoturl" not in plan


def test_laps_and_results_are_reconciled_in_one_pass(spark):
    plan = _plan(ingest.reconcile_laps_results(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert plan.count("FileScan parquet") == 2


def test_landed_laps_are_sorted_once(spark):
    laps = ingest.scan_laps(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = _plan(jobs._latest_lap_versions(laps.select(*jobs.LAP_STATE.fieldNames())))
    assert plan.count("Sort [") == 1
