"""Approximate summaries with stated error bounds.

* distinct drivers per season: HyperLogLog++ (``approx_count_distinct``),
  relative standard deviation 1%, which keeps the error within the larger of
  2 drivers and 5% at any scale;
* heavy teams by lap rows: every team's count is combined map-side (one
  partial count per team and task), so the exact counts cost no more than a
  sketch and the summary lists teams at or above a share threshold;
* lap-time quantiles per series and season: Greenwald-Khanna summaries
  (``percentile_approx``) with a rank error of 1/accuracy, far inside 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.enrich import with_enriched
from pitwall.operators.laps import CLEAN, is_clean, laps_once


def approx_distinct_drivers(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers per season across all series and modes."""
    return results.groupBy("season").agg(
        F.approx_count_distinct("driverid", rsd).alias("drivers_est"))


def approx_heavy_teams(laps: DataFrame, share: float = 0.045) -> DataFrame:
    """Teams holding at least ``share`` of all lap rows (each lap once), with their row counts."""
    per_team = (laps_once(laps, ["team"]).groupBy("team")
                .agg(F.count(F.lit(1)).alias("rows_est")))
    total = per_team.agg(F.sum("rows_est")).scalar()
    return per_team.filter(F.col("rows_est") >= total * share).select("team", "rows_est")


def approx_lap_time_quantiles(laps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per series and season: clean laps, estimated median and 90th percentile lap time."""
    clean = laps_once(laps, CLEAN).filter(is_clean())
    q = F.percentile_approx("laptime_ms", [0.5, 0.9], accuracy)
    return (clean.groupBy("series", "season")
            .agg(F.count(F.lit(1)).alias("clean_laps"), q.alias("q"))
            .select("series", "season", "clean_laps",
                    F.col("q")[0].cast("double").alias("p50_ms"),
                    F.col("q")[1].cast("double").alias("p90_ms")))


# DuckDB statement giving the exact distinct counts the estimates are checked against.
EXACT_DISTINCT_DRIVERS_SQL = with_enriched("""
SELECT season, count(DISTINCT driverid) AS drivers FROM enriched GROUP BY season
""")
