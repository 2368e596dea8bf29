"""Enrichment, the 42 features and the dated snapshots against DuckDB statements."""

import pytest

from oracle import assert_same, duck
from pitwall.operators import enrich, features
from pitwall.plans import features as jobs


def test_enrich_results_matches_oracle(spark, sf_dir):
    n = assert_same(jobs.enrich_results(spark, sf_dir), duck(sf_dir), enrich.ENRICHED_RESULTS_SQL)
    assert n > 0


def test_enrich_laps_matches_oracle(spark, sf_dir):
    assert_same(jobs.enrich_laps(spark, sf_dir), duck(sf_dir), enrich.ENRICHED_LAPS_SQL)


def test_driver_features_matches_oracle(spark, sf_dir):
    assert_same(jobs.driver_features(spark, sf_dir), duck(sf_dir), features.DRIVER_FEATURES_SQL)


@pytest.mark.parametrize("name", features.FAMILIES)
def test_feature_families_match_oracle(spark, sf_dir, name):
    df = getattr(jobs, f"features_{name}")(spark, sf_dir)
    assert_same(df, duck(sf_dir), features.family_sql(name))
