"""Runnable driver-feature jobs over a storage folder of landed tables.

Each function takes a SparkSession and the folder holding the landed tables
(``<base>/<table>.parquet``) and returns a lazy DataFrame; the store builders
also write their silver table and return it read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import drift
from pitwall.operators import features as feat
from pitwall.operators import snapshots as snap
from pitwall.plans.ingest import publish_bronze
from pitwall.schemas import ENRICHED_RESULTS
from pitwall.session import scratch_path
from pitwall.sources import sinks
from pitwall.sources.catalog import load_table, table_path
from pitwall.sources.tables import RacingTables

FIRST_YEAR = 2001


def _last_year(last_year: int | None) -> int:
    return datetime.date.today().year if last_year is None else last_year


def enrich_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze driver_results: current result rows with session and event attributes."""
    return RacingTables(spark, base_dir).enriched_results


def enrich_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lap rows with their round's event date, name, location and country."""
    return RacingTables(spark, base_dir).enriched_laps


def driver_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's 42 all-time features, ordered by driver."""
    return feat.driver_features(RacingTables(spark, base_dir).enriched_results).orderBy("driverid")


def _family(name: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        results = RacingTables(spark, base_dir).enriched_results
        return feat.features_family(results, name).orderBy("driverid")
    run.__name__ = f"features_{name}"
    run.__doc__ = f"Per driver, the {name} feature family."
    return run


features_participation = _family("participation")
features_wins = _family("wins")
features_points = _family("points")
features_podiums = _family("podiums")
features_grid = _family("grid")
features_averages = _family("averages")
features_conversion = _family("conversion")
features_places = _family("places")


def reference_dates(spark: SparkSession, base_dir: str, first_year: int = FIRST_YEAR,
                    last_year: int | None = None) -> DataFrame:
    """Distinct session days from first_year to last_year (default: this year)."""
    return snap.reference_dates(RacingTables(spark, base_dir).enriched_results,
                                first_year, _last_year(last_year))


def feature_snapshots(spark: SparkSession, base_dir: str, first_year: int = FIRST_YEAR,
                      last_year: int | None = None) -> DataFrame:
    """All-time features stamped on every reference date (dates x drivers)."""
    return snap.feature_snapshots(RacingTables(spark, base_dir).enriched_results,
                                  first_year, _last_year(last_year))


def driver_features_asof(spark: SparkSession, base_dir: str, first_year: int = FIRST_YEAR,
                         last_year: int | None = None, silver_path: str | None = None) -> DataFrame:
    """Point-in-time features per reference date, written as a table partitioned by snapshot year."""
    silver_path = silver_path or scratch_path(spark, "driver_features_asof")
    rows = snap.driver_features_asof(RacingTables(spark, base_dir).enriched_results,
                                     first_year, _last_year(last_year))
    sinks.save_feature_snapshots(rows, silver_path)
    return sinks.read_feature_snapshots(spark, silver_path)


def driver_features_from_bronze(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish the bronze results under ``root``, load them by name and compute the 42 features.

    Feature jobs that run often read the published table, so only the
    publication looks for current deliveries in the raw rows.
    """
    root = root or scratch_path(spark, "lake")
    publish_bronze(spark, base_dir, table_path(root, "bronze", "driver_results"))
    published = load_table(spark, "bronze", "driver_results", root, by_session=ENRICHED_RESULTS)
    return feat.driver_features(published).orderBy("driverid")


def training_set_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per race entry: features from strictly earlier days, and the podium label."""
    return snap.training_set_asof(RacingTables(spark, base_dir).enriched_results)


def build_driver_feature_store(spark: SparkSession, base_dir: str, silver_path: str | None = None,
                               first_year: int = FIRST_YEAR,
                               last_year: int | None = None) -> DataFrame:
    """Write the silver feature table (all-time features per date), partitioned by year.

    Only the snapshot years present are replaced; a rerun leaves the same table.
    """
    silver_path = silver_path or scratch_path(spark, "driver_feature_store")
    rows = snap.feature_snapshots(RacingTables(spark, base_dir).enriched_results,
                                  first_year, _last_year(last_year))
    sinks.save_feature_snapshots(rows, silver_path)
    return sinks.read_feature_snapshots(spark, silver_path)


def save_feature_snapshots(spark: SparkSession, base_dir: str, silver_path: str | None = None,
                           first_year: int = FIRST_YEAR,
                           last_year: int | None = None) -> DataFrame:
    """Build the point-in-time features up to and from a middle year apart, and save them as one table."""
    silver_path = silver_path or scratch_path(spark, "feature_snapshots")
    last_year = _last_year(last_year)
    middle = (first_year + last_year) // 2
    results = RacingTables(spark, base_dir).enriched_results
    parts = [snap.driver_features_asof(results, a, b)
             for a, b in ((first_year, middle), (middle + 1, last_year)) if a <= b]
    sinks.save_feature_snapshots(snap.union_snapshots(*parts), silver_path)
    return sinks.read_feature_snapshots(spark, silver_path)


def championship_feature_store(spark: SparkSession, base_dir: str, root: str | None = None,
                               first_season: int = FIRST_YEAR) -> DataFrame:
    """Season-end features per series and across all series, from published results, as one silver table."""
    root = root or scratch_path(spark, "lake")
    publish_bronze(spark, base_dir, table_path(root, "bronze", "driver_results"))
    rows = snap.championship_features(load_table(spark, "bronze", "driver_results", root, by_session=ENRICHED_RESULTS), first_season)
    path = table_path(root, "silver", "championship_features")
    sinks.write_ranges(rows, path, "season", ["series", "driverid"])
    return sinks.read_partitioned(spark, path, sinks.CHAMPIONSHIP_SCHEMA)


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature and year, how far its distribution over race entries moved since the year before."""
    return drift.feature_drift(training_set_asof(spark, base_dir))
