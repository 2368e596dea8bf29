"""Scans, session walks, collection, sinks and bronze publication."""

import datetime
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from pitwall import schemas
from pitwall.operators import enrich, quality, sessions
from pitwall.plans import ingest
from pitwall.sources import catalog, sinks
from pitwall.sources import tables as src


@pytest.mark.parametrize("job,sql", [
    ("scan_results", src.SCAN_RESULTS_SQL),
    ("scan_laps", src.SCAN_LAPS_SQL),
    ("scan_results_tolerant", src.SCAN_RESULTS_SQL),
    ("select_sessions", sessions.SELECT_SESSIONS_SQL),
    ("session_grid", sessions.SESSION_GRID_SQL),
    ("nonempty_sessions", sessions.NONEMPTY_SESSIONS_SQL),
    ("season_cutoff", sessions.SEASON_CUTOFF_SQL),
    ("ingest_audit", sessions.INGEST_AUDIT_SQL),
    ("session_file_key", sessions.SESSION_FILE_KEY_SQL),
    ("latest_deliveries", quality.LATEST_DELIVERIES_SQL),
    ("result_corrections", quality.RESULT_CORRECTIONS_SQL),
    ("validate_results", quality.VALIDATE_RESULTS_SQL),
    ("session_completeness", quality.SESSION_COMPLETENESS_SQL),
    ("reconcile_laps_results", quality.RECONCILE_LAPS_RESULTS_SQL),
    ("collect_results", sessions.COLLECT_RESULTS_SQL),
    ("collect_laps", sessions.COLLECT_LAPS_SQL),
    ("publish_bronze", enrich.ENRICHED_RESULTS_SQL),
    ("write_session_results", enrich.ENRICHED_RESULTS_SQL),
    ("write_session_laps", enrich.ENRICHED_LAPS_SQL),
])
def test_jobs_match_oracle(spark, sf_dir, job, sql):
    assert_same(getattr(ingest, job)(spark, sf_dir), duck(sf_dir), sql)


def test_refresh_current_season(spark, sf_dir, tmp_out):
    out = ingest.refresh_season(spark, sf_dir, os.path.join(tmp_out, "bronze"), 2026)
    assert_same(out.bronze, duck(sf_dir), sessions.REFRESH_CURRENT_SEASON_SQL)
    loaded = out.audit.filter("outcome = 'loaded'").count()
    assert loaded == out.bronze.select(*schemas.SESSION_KEY).distinct().count()
    again = ingest.refresh_season(spark, sf_dir, os.path.join(tmp_out, "bronze"), 2026)
    assert sorted(again.bronze.collect()) == sorted(out.bronze.collect())


def test_odd_tables(spark, odd_dir):
    con = duck(odd_dir)
    for job, sql in [("collect_results", sessions.COLLECT_RESULTS_SQL),
                     ("validate_results", quality.VALIDATE_RESULTS_SQL),
                     ("result_corrections", quality.RESULT_CORRECTIONS_SQL),
                     ("latest_deliveries", quality.LATEST_DELIVERIES_SQL)]:
        assert_same(getattr(ingest, job)(spark, odd_dir), con, sql)


def _present(spark, keys):
    rows = [("x", 2024, int(k[:-1]), k[-1]) for k in keys]
    return spark.createDataFrame(rows, "series string, season int, roundnumber int, mode_code string")


@pytest.mark.parametrize("modes,kept", [
    (("R", "S"), ["1R", "2R", "2S"]),
    (("S", "R"), ["1R", "2R", "2S", "3S"]),
    (("R",), ["1R", "2R"]),
    (("S",), ["2S", "3S", "4S"]),
])
def test_season_cutoff_walk(spark, modes, kept):
    present = _present(spark, ["1R", "2R", "2S", "3S", "4R", "4S"])
    got = sessions.season_cutoff(present, modes).collect()
    assert sorted(f"{r.roundnumber}{r.mode_code}" for r in got) == sorted(kept)


def test_season_cutoff_edges(spark):
    no_first_race = _present(spark, ["1S", "2R"])
    assert sessions.season_cutoff(no_first_race, ("R", "S")).count() == 0
    full = _present(spark, [f"{r}R" for r in range(1, 31)])
    got = sessions.season_cutoff(full, ("R", "S")).collect()
    assert sorted(r.roundnumber for r in got) == list(range(1, 30))
    assert all(r.cutoff_round is None for r in got)


def test_session_results_replace_only_written_sessions(spark, sf_dir, tmp_out):
    rows = ingest.scan_results(spark, sf_dir)
    enriched = enrich.enrich_results(rows, src.RacingTables(spark, sf_dir).race_sessions)
    keys = enriched.select(*schemas.SESSION_KEY).distinct().orderBy(*schemas.SESSION_KEY).limit(2).collect()
    a, b = [enriched.filter((F.col("series") == k.series) & (F.col("season") == k.season)
                            & (F.col("roundnumber") == k.roundnumber)
                            & (F.col("mode_code") == k.mode_code)) for k in keys]
    path = os.path.join(tmp_out, "results")
    sinks.write_session_results(a.unionByName(b), path)
    changed_b = b.withColumn("points", F.lit(99.0))
    sinks.write_session_results(changed_b, path)
    sinks.write_session_results(changed_b.limit(0), path)
    stored = sinks.read_session_results(spark, path)
    expected = a.unionByName(changed_b)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))


def test_publish_is_idempotent_and_session_scoped(spark, sf_dir, tmp_out):
    t = src.RacingTables(spark, sf_dir)
    path = os.path.join(tmp_out, "bronze")
    first = ingest.publish_results(spark, t.session_results, t.race_sessions, t.deliveries, path)
    before = sorted(map(tuple, first.bronze.collect()))
    second = ingest.publish_results(spark, t.session_results, t.race_sessions, t.deliveries, path)
    assert second.replaced.count() == 0
    assert sorted(map(tuple, second.bronze.collect())) == before
    readable = {r[0] for r in t.session_results.select("delivery_id").distinct().collect()}
    stored = {tuple(r) for r in first.bronze.select(*schemas.SESSION_KEY).distinct().collect()}
    waiting = {}
    for d in t.deliveries.filter("dataset = 'results'").collect():
        key = tuple(d[name] for name in schemas.SESSION_KEY)
        if key not in stored and d.delivery_id not in readable:
            waiting.setdefault(key, []).append(d.delivery_id)
    assert {tuple(p[:4]): p.unreadable_delivery_ids for p in first.pending.collect()} == \
        {key: sorted(ids) for key, ids in waiting.items()}
    reports = sinks.read_reports(spark, path, "published")
    assert reports.select("reported_at").distinct().count() == 2
    assert {tuple(r[:4]) for r in reports.filter("rows > 0").collect()} == stored


def test_scan_fails_on_missing_or_incompatible_column(spark, tmp_out):
    path = os.path.join(tmp_out, "bad.parquet")
    spark.createDataFrame([("x", 1)], "series string, season int").write.parquet(path)
    with pytest.raises(schemas.SchemaMismatch):
        src.scan_results(spark, path)
    path2 = os.path.join(tmp_out, "bad2.parquet")
    df = spark.createDataFrame([], schemas.SESSION_RESULTS).withColumn("position", F.lit(True))
    df.write.parquet(path2)
    with pytest.raises(schemas.SchemaMismatch):
        src.scan_results(spark, path2)


def test_tolerant_scan_missing_location_is_typed_empty(spark, tmp_out):
    df = src.scan_results_tolerant(spark, os.path.join(tmp_out, "nowhere"))
    assert df.count() == 0
    assert df.schema == schemas.SESSION_RESULTS


def test_tolerant_scan_skips_corrupt_file(spark, sf_dir, tmp_out):
    folder = os.path.join(tmp_out, "landed")
    spark.read.parquet(os.path.join(sf_dir, "session_results.parquet")).write.parquet(folder)
    with open(os.path.join(folder, "2024_02_R.parquet"), "w") as fh:
        fh.write("this is not parquet")  # deliberately corrupt file made up for the test
    tolerant = src.scan_results_tolerant(spark, folder)
    assert tolerant.count() == spark.read.parquet(os.path.join(sf_dir, "session_results.parquet")).count()
    with pytest.raises(Exception):
        src.scan_results(spark, folder).count()


def test_tolerant_scan_reads_files_of_other_number_types(spark, sf_dir, tmp_out):
    landed = spark.read.parquet(os.path.join(sf_dir, "session_results.parquet"))
    folder = os.path.join(tmp_out, "mixed")
    odd = F.col("roundnumber") % 2 == 1
    landed.filter(odd).write.parquet(f"{folder}/a")
    (landed.filter(~odd).withColumn("season", F.col("season").cast("long"))
     .withColumn("laps", F.col("laps").cast("long")).write.parquet(f"{folder}/b"))
    read = src.scan_results_tolerant(spark, folder)
    assert read.schema == schemas.SESSION_RESULTS
    assert read.count() == len(read.collect()) == landed.count()
    assert_same(read, duck(sf_dir), src.SCAN_RESULTS_SQL)


def test_tolerant_scans_keep_files_without_some_values(spark, tmp_out):
    """Made-up files as pandas writes them: columns missing, without values, or stored as other types."""
    time = datetime.datetime(2018, 3, 25, 5, 10, 0, 123456)
    lap = {"series": "s", "season": 2018, "roundnumber": 1, "mode_code": "R", "drivernumber": "44", "lapnumber": 1,
           "compound": "SOFT", "deleted": False, "deletedreason": "", "lapstartdate": time}
    files = {"full": lap, "missing": {k: v for k, v in lap.items() if k not in ("compound", "deletedreason")},
             "untyped": {**lap, "compound": None, "deletedreason": None, "deleted": None},
             "nan": {**lap, "compound": float("nan"), "deleted": float("nan"), "drivernumber": 44.0}}
    for delivery, (name, row) in enumerate(files.items()):
        frame = pd.DataFrame([{**row, "delivery_id": delivery}] * 2)
        frame["lapstartdate"] = frame["lapstartdate"].astype("datetime64[ns]").dt.tz_localize("UTC")
        frame.to_parquet(os.path.join(tmp_out, f"{name}.parquet"))
    pd.DataFrame({"other": [1]}).to_parquet(os.path.join(tmp_out, "other.parquet"))
    read = src.scan_laps_tolerant(spark, tmp_out)
    assert read.schema == schemas.SESSION_LAPS
    found = {(r.delivery_id, r.drivernumber, r.compound, r.deleted, r.deletedreason, r.micros) for r in read.select(
        "*", F.unix_micros("lapstartdate").alias("micros")).collect()}
    micros = int(time.replace(tzinfo=datetime.timezone.utc).timestamp()) * 10**6 + 123456
    assert found == {(0, "44", "SOFT", False, "", micros), (1, "44", None, False, None, micros),
                     (2, "44", None, None, None, micros), (3, "44", None, None, "", micros),
                     (None, None, None, None, None, None)}
    assert read.count() == 9


def test_a_result_delivery_without_some_values_is_readable(spark, tmp_out):
    row = {"series": "s", "season": 2018, "roundnumber": 1, "mode_code": "R", "driverid": "a", "headshoturl": None}
    for delivery in (1, 2):
        pd.DataFrame([{**row, "delivery_id": delivery}]).to_parquet(os.path.join(tmp_out, f"{delivery}.parquet"))
    listed = spark.createDataFrame([(i, "results", "s", 2018, 1, "R", f"{i}.parquet", None, 1, 1) for i in (1, 2, 3)],
                                   schemas.DELIVERIES)
    rows = src.scan_results_tolerant(spark, tmp_out)
    assert [r.delivery_id for r in src.unreadable_deliveries(listed, rows, "results").collect()] == [3]


def test_strict_scan_keeps_columns_that_only_some_files_have(spark, sf_dir, tmp_out):
    landed = spark.read.parquet(os.path.join(sf_dir, "session_results.parquet"))
    path = os.path.join(tmp_out, "extra")
    landed.write.parquet(path)
    landed.withColumn("tyre", F.lit("soft")).write.mode("append").parquet(path)
    assert src.scan_results(spark, path).filter("tyre = 'soft'").count() == landed.count()


def test_tolerant_lap_scan(spark, sf_dir, tmp_out):
    assert_same(ingest.scan_laps_tolerant(spark, sf_dir), duck(sf_dir), src.SCAN_LAPS_SQL)
    assert src.scan_laps_tolerant(spark, os.path.join(tmp_out, "nowhere")).count() == 0


def test_layered_tables_round_trip(spark, sf_dir, tmp_out):
    from pitwall.sources import catalog
    rows = ingest.write_session_results(spark, sf_dir, os.path.join(tmp_out, "staged"))
    catalog.save_table(rows, tmp_out, "bronze", "driver_results", schemas.SESSION_KEY)
    loaded = catalog.load_table(spark, "bronze", "driver_results", root=tmp_out)
    assert spark.sql("SELECT count(*) AS n FROM driver_results").first().n == rows.count()
    assert loaded.count() == rows.count()


def test_published_results_and_laps_join_without_a_shuffle(spark, sf_dir, tmp_out):
    t = src.RacingTables(spark, sf_dir)
    layer = f"bronze_{os.path.basename(tmp_out).replace('-', '_')}"
    for name, rows in (("results", t.enriched_results), ("laps", t.enriched_laps)):
        catalog.publish_bucketed(rows, tmp_out, layer, name, schemas.SESSION_KEY, 4)
    results, laps = (catalog.load_table(spark, layer, name) for name in ("results", "laps"))
    joined = results.select(*schemas.SESSION_KEY, "driverid", "drivernumber").hint("merge").join(
        laps.select(*schemas.SESSION_KEY, "drivernumber", "lapnumber"), schemas.SESSION_KEY)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    expected = t.enriched_results.join(t.enriched_laps.select(*schemas.SESSION_KEY, "lapnumber"), schemas.SESSION_KEY)
    assert joined.count() == expected.count() > 0


def test_key_names(spark):
    from pitwall.functions import keys
    row = spark.createDataFrame([("abc", "laps", 2024, 3, "R")],
                                "series string, dataset string, season int, roundnumber int,"
                                " mode_code string").select(
        keys.landed_path(F.col("series"), F.col("dataset"), F.col("season"), F.col("roundnumber"),
                         F.col("mode_code")).alias("p"),
        keys.destination_key("bronze/results", F.lit("2024_03_R.parquet")).alias("d")).first()
    assert row.p == "abc/laps/2024_03_R.parquet"
    assert row.d == "bronze/results/2024_03_R.parquet"


def test_lap_collection_reports_saved_sessions(spark, tmp_out):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    report = ingest.collect_laps_report(spark, base, os.path.join(tmp_out, "laps"))
    stored = {tuple(r) for r in report.laps.select(*schemas.SESSION_KEY).distinct().collect()}
    saved = {tuple(r[:4]): r for r in report.saved.collect()}
    assert stored
    for key in stored:
        assert saved[key].saved and saved[key].rows > 0
    for key, row in saved.items():
        if key not in stored:
            assert not row.saved and row.rows == 0
    kept = sinks.read_reports(spark, os.path.join(tmp_out, "laps"), "collected")
    assert {tuple(r[:4]) for r in kept.filter("saved").collect()} == stored


def test_a_refresh_reads_one_season_only(spark, sf_dir, tmp_out):
    t = src.RacingTables(spark, sf_dir)
    rows = ingest._chosen(t.session_results, [2022], None, ["R"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(season,2022)" in plan or "In(season, [2022])" in plan


def test_a_counted_write_computes_its_input_once(spark, tmp_out):
    base, path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), os.path.join(tmp_out, "laps")
    laps, seen = src.RacingTables(spark, base).enriched_laps, spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    sinks.write_session_laps(laps, path)
    first_rounds = laps.filter("roundnumber = 1")
    written = sinks.write_session_laps(first_rounds.mapInPandas(count, first_rounds.schema), path)
    rows = {tuple(row) for row in first_rounds.groupBy(*schemas.SESSION_KEY).count().collect()}
    assert {tuple(row) for row in written.collect()} == rows
    assert seen.value == first_rounds.count() > 0
    assert sinks.read_session_laps(spark, path).count() == laps.count()


def test_any_series_name_survives_storage_by_session(spark, tmp_out):
    """Made-up names that folders and URIs escape, or that look like numbers."""
    from pitwall.sources import catalog
    names = ["007", "a b", "a+b", "50%", "a%2Fb", "a/b:c", "é ü", "x=y"]
    keys = spark.createDataFrame([(name, 2000 + i, i + 1, "R") for i, name in enumerate(names)],
                                 "series string, season int, roundnumber int, mode_code string")
    rows = schemas.empty_frame(spark, schemas.ENRICHED_RESULTS).unionByName(keys, allowMissingColumns=True)
    sinks.write_session_results(rows, catalog.table_path(tmp_out, "bronze", "odd_names"))
    stored = catalog.load_table(spark, "bronze", "odd_names", tmp_out, by_session=schemas.ENRICHED_RESULTS)
    assert stored.schema == schemas.ENRICHED_RESULTS
    assert sorted(map(tuple, stored.select(*schemas.SESSION_KEY).collect())) == sorted(map(tuple, keys.collect()))


def test_new_sessions_are_written_as_spark_lays_them_out(spark, tmp_out):
    """Made-up names; the second write holds a stored session, a new one and one without a series."""
    def rows(*sessions):
        keys = spark.createDataFrame([(series, 2024, number, "R", driver) for series, number, driver in sessions],
                                     "series string, season int, roundnumber int, mode_code string, driverid string")
        return schemas.empty_frame(spark, schemas.ENRICHED_RESULTS).unionByName(keys, allowMissingColumns=True)

    def folders(path):
        return {os.path.relpath(folder, path) for folder, _, files in os.walk(path)
                if any(name.endswith(".parquet") for name in files)}

    first = rows(("a b+é", 1, "x"), ("a b+é", 1, "x"), ("5%/:=?[]{}^'*#\"\\", 2, "y"), ("c", 3, "z"))
    path, plain = os.path.join(tmp_out, "sessions"), os.path.join(tmp_out, "plain")
    sinks.write_session_results(first, path)
    first.write.partitionBy(*schemas.SESSION_KEY).parquet(plain)
    assert folders(path) == folders(plain)
    # Spark's local writer leaves a checksum file, and starts a process, for each file
    assert not [name for _, _, files in os.walk(path) for name in files if name.endswith(".crc")]
    for _ in range(2):
        sinks.write_session_results(rows(("c", 3, "new"), ("d", 1, "w"), (None, 1, "n")), path)
        stored = sinks.read_session_results(spark, path)
        assert sorted(r.driverid for r in stored.collect()) == ["n", "new", "w", "x", "x", "y"]


def test_validated_rows_take_a_folder_per_season(spark, tmp_out):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clean, quarantine = os.path.join(tmp_out, "clean"), os.path.join(tmp_out, "quarantine")
    ingest.validate_results(spark, base, clean, quarantine)
    stored = spark.read.parquet(clean)
    seasons = stored.select("season").distinct().count()
    assert len([name for name in os.listdir(clean) if "=" in name]) == seasons
    assert not [name for season in os.listdir(clean) if "=" in season
                for name in os.listdir(os.path.join(clean, season)) if "=" in name]

    before = sorted(map(str, stored.collect()))
    ingest.validate_results(spark, base, clean, quarantine)
    assert sorted(map(str, spark.read.parquet(clean).collect())) == before


def test_a_write_by_season_leaves_other_sessions(spark, tmp_out):
    def rows(*sessions):
        return spark.createDataFrame([("s", season, number, "R", value) for season, number, value in sessions],
                                     "series string, season int, roundnumber int, mode_code string, value string")

    path = os.path.join(tmp_out, "rows")
    for written in (rows((2023, 1, "a"), (2024, 1, "b"), (2024, None, "c"), (2024, 2, "d"), (None, 1, "e")),
                    rows((2024, 1, "B"), (2024, None, "C"), (None, 1, "E"))):
        sinks.write_by_season(written, path)
    assert sorted(r.value for r in spark.read.parquet(path).collect()) == ["B", "C", "E", "a", "d"]
