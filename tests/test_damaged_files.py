"""Landed files that are damaged or typed differently. All damage is done on purpose, to copies made for the tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from pitwall import schemas
from pitwall.operators import enrich
from pitwall.plans import ingest
from pitwall.sources import footers, sinks
from pitwall.sources import tables as src
from pitwall.sources.files import landed_files, load_files


def damage(path, where):
    """Overwrite bytes in the last row group or in the footer; the end marker stays."""
    found = pq.ParquetFile(path).metadata
    group = found.row_group(found.num_row_groups - 1)
    at = group.column(4).data_page_offset if where == "row group" else os.path.getsize(path) - 8 - found.serialized_size
    with open(path, "r+b") as file:
        file.seek(at)
        file.write(b"\xff" * 40)


@pytest.fixture
def landing(tmp_out):
    """A results folder of five files: a plain one, one of other types, and three damaged copies of others."""
    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "session_results.parquet"))
    ids = table["delivery_id"]
    odd = pa.compute.equal(pa.compute.bit_wise_and(ids, 1), 1)
    folder = os.path.join(tmp_out, "base", "session_results.parquet")
    os.makedirs(folder)
    pq.write_table(table.filter(odd), os.path.join(folder, "plain.parquet"))
    other = table.filter(pa.compute.invert(odd))
    for name in ("laps", "season"):
        other = other.set_column(other.column_names.index(name), name, other[name].cast(pa.int64()))
    pq.write_table(other, os.path.join(folder, "types.parquet"))
    for name, where in (("footer", "footer"), ("group", "row group")):
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"), row_group_size=len(table) // 2)
        damage(os.path.join(folder, f"{name}.parquet"), where)
    with open(os.path.join(folder, "text.parquet"), "w") as file:
        file.write("this is not parquet")
    for name in ("race_sessions", "deliveries"):
        os.symlink(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"),
                   os.path.join(tmp_out, "base", f"{name}.parquet"))
    return os.path.join(tmp_out, "base"), folder


DAMAGED = {"footer.parquet", "group.parquet", "text.parquet"}


def names(rows):
    return {os.path.basename(row["file"]) for row in rows.collect()}


def test_files_are_read_whole_or_not_at_all(spark, landing):
    base, folder = landing
    loaded = load_files(landed_files(spark, folder), schemas.SESSION_RESULTS)
    assert names(loaded.files.filter("problem is not null and rows = 0")) == DAMAGED
    assert names(loaded.files.filter("problem is null")) == names(loaded.rows.select("file").distinct())
    read = schemas.conform(loaded.rows.drop("file"), schemas.SESSION_RESULTS, schemas.NAN_AS_NULL["session_results"])
    assert_same(read, duck(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")), src.SCAN_RESULTS_SQL)


def test_tolerant_scans_name_damaged_files(spark, landing):
    _, folder = landing
    assert names(footers.damaged_files(spark, folder, schemas.SESSION_RESULTS)) == DAMAGED
    assert src.scan_results_tolerant(spark, folder).count() >= 317


def test_publication_carries_on(spark, landing, tmp_out):
    base, folder = landing
    bronze = os.path.join(tmp_out, "bronze")
    whole = duck(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert_same(ingest.publish_bronze(spark, base, bronze), whole, enrich.ENRICHED_RESULTS_SQL)
    assert names(sinks.read_reports(spark, bronze, "landed_files").filter("problem is not null")) == DAMAGED


def test_strict_scans_check_every_file(spark, landing, tmp_out):
    _, folder = landing
    strict = os.path.join(tmp_out, "strict")
    os.makedirs(strict)
    for name in ("plain", "types"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(strict, f"{name}.parquet"))
    assert_same(src.scan_results(spark, strict), duck(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")),
                src.SCAN_RESULTS_SQL)
    pq.write_table(pq.read_table(os.path.join(folder, "plain.parquet")).drop(["points"]),
                   os.path.join(strict, "no_points.parquet"))
    with pytest.raises(schemas.SchemaMismatch, match="no_points.*points"):
        src.scan_results(spark, strict)


def test_columns_left_out_are_still_checked(spark, tmp_out):
    for name, points in (("good", "1"), ("bad", "many")):
        pq.write_table(pa.table({"driverid": ["a"], "points": [points]}), os.path.join(tmp_out, f"{name}.parquet"))
    loaded = load_files(landed_files(spark, tmp_out), schemas.SESSION_RESULTS, ["driverid"])
    assert loaded.rows.columns == ["driverid", "file"] and loaded.rows.count() == 1
    assert loaded.files.filter("problem is not null and file like '%bad.parquet'").count() == 1
