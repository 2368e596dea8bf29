"""Jobs that must not stop early, double rows or touch stored partitions, on small hand-made tables."""

import datetime
import glob
import os

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.joins import bounded_broadcast
from pitwall.operators import graph, quality, standings
from pitwall.operators.current import current_rows
from pitwall.plans import analytics, features
from pitwall.sources import sinks

DAY = datetime.datetime(2024, 3, 1, 12)


def rows(spark, schema, values):
    """Rows with the given columns and null in all others."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schema)


def result(driver, round_, points, **more):
    return {"series": "s", "season": 2024, "roundnumber": round_, "mode_code": "R", "mode": "Race",
            "driverid": driver, "points": points, "position": 1.0, "teamid": "t", "delivery_id": round_,
            "landed_at": DAY, "date": DAY + datetime.timedelta(days=round_), **more}


def test_a_long_chain_of_team_mates_is_one_component(spark):
    """Driver i shares a session and team with driver i + 1 only."""
    chain = [result(f"d{i + side:04d}", i, 1.0) for i in range(150) for side in (0, 1)]
    lone = [result("solo", 999, 1.0, teamid=None)]
    got = graph.teammate_components(rows(spark, schemas.ENRICHED_RESULTS, chain + lone)).collect()
    assert {(r.component, r.component_size) for r in got} == {("d0000", 151), ("solo", 1)}


def test_a_title_is_open_while_scheduled_rounds_can_change_it(spark):
    """After two of four rounds a leads b by 30 points, with 25 to win in each round left."""
    results = rows(spark, schemas.ENRICHED_RESULTS, [
        result("a", 1, 25.0), result("b", 1, 10.0), result("a", 2, 25.0), result("b", 2, 10.0)])

    def schedule(rounds):
        return rows(spark, schemas.RACE_SESSIONS, [
            {"series": "s", "season": 2024, "roundnumber": r, "mode_code": "R", "published_at": DAY,
             "session_ts": DAY + datetime.timedelta(days=r)} for r in range(1, rounds + 1)])
    assert standings.championship_clinch(results, schedule(4)).first().clinch_round is None
    assert standings.championship_clinch(results, schedule(3)).first().clinch_round == 2
    assert standings.championship_clinch(results, schedule(2)).first().clinch_round == 2


def test_a_series_whose_results_arrive_late_stays_open(spark):
    """The other series already has results from after the last round here."""
    results = rows(spark, schemas.ENRICHED_RESULTS, [
        result("a", 1, 25.0), result("b", 1, 10.0),
        {**result("c", 1, 25.0), "series": "t", "date": DAY + datetime.timedelta(days=9)}])
    schedule = rows(spark, schemas.RACE_SESSIONS, [
        {"series": "s", "season": 2024, "roundnumber": r, "mode_code": "R", "published_at": DAY,
         "session_ts": DAY + datetime.timedelta(days=r)} for r in (1, 2)])
    found = {row.series: row.clinch_round for row in standings.championship_clinch(results, schedule).collect()}
    assert found == {"s": None, "t": 1}


def test_repeated_invalid_rows_are_quarantined_once_each(spark):
    nan = {"series": "s", "season": 2024, "roundnumber": 1, "mode_code": "R", "driverid": "a",
           "points": float("nan"), "delivery_id": 1}
    good = {**nan, "driverid": "b", "points": 1.0}
    raw = rows(spark, schemas.SESSION_RESULTS, [nan, nan, good, good, good])
    schedule = rows(spark, schemas.RACE_SESSIONS, [{k: nan[k] for k in schemas.SESSION_KEY}])
    clean, quarantine = quality.clean_and_quarantine(raw, schedule)
    assert [r.driverid for r in clean.collect()] == ["b"]
    assert {(r.driverid, tuple(r.reasons), r.failing_copies) for r in quarantine.collect()} == {
        ("a", ("nan",), 2), ("b", ("repeat",), 2)}


def test_a_year_is_written_by_several_tasks_in_order(spark, tmp_out):
    def year(y, value):
        dates = spark.range(300).select(F.expr(f"date_add(date'{y}-01-01', cast(id as int))").alias("date_ref"))
        snapshots = dates.crossJoin(spark.range(20).select(F.format_string("d%02d", "id").alias("driverid")))
        return snapshots.select("*", *[F.lit(value).cast(f.dataType).alias(f.name)
                                       for f in sinks.SNAPSHOT_SCHEMA.fields[2:]])
    sinks.save_feature_snapshots(year(2020, 1).unionByName(year(2021, 1)), tmp_out, tasks=8)
    untouched = {f: os.path.getmtime(f) for f in glob.glob(f"{tmp_out}/snapshot_year=2020/*.parquet")}
    sinks.save_feature_snapshots(year(2021, 2), tmp_out, tasks=4)
    assert untouched == {f: os.path.getmtime(f) for f in glob.glob(f"{tmp_out}/snapshot_year=2020/*.parquet")}
    files = sorted(glob.glob(f"{tmp_out}/snapshot_year=2021/*.parquet"))
    assert len(files) > 2
    stored = [(r.date_ref, r.driverid, r.seasons_count) for f in files for r in spark.read.parquet(f).collect()]
    assert stored == sorted(stored) and len(stored) == 6000 and {n for _, _, n in stored} == {2}


def test_features_from_published_bronze(spark, sf_dir):
    direct = features.driver_features(spark, sf_dir)
    published = features.driver_features_from_bronze(spark, sf_dir)
    assert published.columns == direct.columns
    assert published.exceptAll(direct).isEmpty() and published.count() == direct.count()


def test_a_side_over_the_bound_gives_the_same_join(spark, sf_dir, monkeypatch):
    raw = analytics.RacingTables(spark, sf_dir).session_results
    expected = current_rows(raw).count()
    monkeypatch.setattr("pitwall.operators.current.bounded_broadcast", lambda df: bounded_broadcast(df, 0))
    assert current_rows(raw).count() == expected > 0
