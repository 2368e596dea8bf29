"""Scans of the landed tables under their declared schemas.

``RacingTables`` binds a storage folder holding ``race_sessions``,
``session_results``, ``session_laps`` and ``deliveries`` (one Parquet dataset
each, ``<base>/<name>.parquet``) and hands out conformed DataFrames plus the
derived current and enriched views. Reads are strict by default: a missing
column or an incompatible type fails the scan. ``scan_results_tolerant`` is the
lenient variant for result deliveries.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators.enrich import enrich_laps, enrich_results
from pitwall.sources.footers import read_by_types, read_strictly


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at a Hadoop path."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _strict(spark: SparkSession, path: str, schema, nan_columns: tuple[str, ...] = ()) -> DataFrame:
    """All files of a dataset; a file without a declared column or with one of another kind fails the scan."""
    return read_strictly(spark, path, lambda part: schemas.conform(part, schema, nan_columns))


def _tolerant(spark: SparkSession, path: str, schema, nan_columns: tuple[str, ...]) -> DataFrame:
    """The declared columns of every decodable file, each read under its own number types."""
    empty = schemas.empty_frame(spark, schema)
    if not path_exists(spark, path):
        return empty
    parts = [schemas.conform(part.drop("file_path"), schema, nan_columns)
             for part in read_by_types(spark, path, schema)]
    return reduce(DataFrame.unionByName, parts) if parts else empty


def scan_results(spark: SparkSession, path: str) -> DataFrame:
    """Every landed result row, typed, names lower-cased, NaN places and points as NULL."""
    return _strict(spark, path, schemas.SESSION_RESULTS, schemas.NAN_AS_NULL["session_results"])


def scan_laps(spark: SparkSession, path: str) -> DataFrame:
    """Every landed lap row, typed, NaN running place as NULL, provider columns kept."""
    return _strict(spark, path, schemas.SESSION_LAPS, schemas.NAN_AS_NULL["session_laps"])


def scan_race_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Every published schedule row, all versions and repeats."""
    return _strict(spark, path, schemas.RACE_SESSIONS)


def scan_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The landing manifest, one row per landed file."""
    return _strict(spark, path, schemas.DELIVERIES)


def scan_results_tolerant(spark: SparkSession, path: str) -> DataFrame:
    """Result rows read leniently: corrupt files are skipped, a missing location is empty.

    Which deliveries gave no rows is reported by :func:`unreadable_deliveries`.
    """
    return _tolerant(spark, path, schemas.SESSION_RESULTS, schemas.NAN_AS_NULL["session_results"])


def scan_laps_tolerant(spark: SparkSession, path: str) -> DataFrame:
    """Lap rows read leniently: corrupt files are skipped, a missing location is empty."""
    return _tolerant(spark, path, schemas.SESSION_LAPS, schemas.NAN_AS_NULL["session_laps"])


def unreadable_deliveries(deliveries: DataFrame, rows: DataFrame, dataset: str) -> DataFrame:
    """Deliveries of ``dataset`` listed in the manifest that contributed no rows."""
    readable = rows.select("delivery_id").distinct()
    return (deliveries.filter(F.col("dataset") == dataset)
            .join(readable, "delivery_id", "left_anti")
            .select("delivery_id", *schemas.SESSION_KEY, "file_name", "landed_at"))


class RacingTables:
    """The four landed tables of one storage folder, scanned lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    @cached_property
    def race_sessions(self) -> DataFrame:
        return scan_race_sessions(self.spark, self.path("race_sessions"))

    @cached_property
    def session_results(self) -> DataFrame:
        return scan_results(self.spark, self.path("session_results"))

    @cached_property
    def session_laps(self) -> DataFrame:
        return scan_laps(self.spark, self.path("session_laps"))

    @cached_property
    def deliveries(self) -> DataFrame:
        return scan_deliveries(self.spark, self.path("deliveries"))

    @property
    def enriched_results(self) -> DataFrame:
        """Bronze ``driver_results``: current result rows with schedule attributes."""
        return enrich_results(self.session_results, self.race_sessions)

    @property
    def enriched_laps(self) -> DataFrame:
        """Current lap rows with their round's event attributes."""
        return enrich_laps(self.session_laps, self.race_sessions)


# DuckDB statements stating what the scans return over the landed tables.
SCAN_RESULTS_SQL = """
SELECT * REPLACE (
  CASE WHEN lower(CAST(position AS VARCHAR)) NOT IN ('nan', '-nan') THEN position END AS position,
  CASE WHEN lower(CAST(gridposition AS VARCHAR)) NOT IN ('nan', '-nan') THEN gridposition END AS gridposition,
  CASE WHEN lower(CAST(points AS VARCHAR)) NOT IN ('nan', '-nan') THEN points END AS points)
FROM session_results
"""

SCAN_LAPS_SQL = """
SELECT * REPLACE (CASE WHEN lower(CAST(position AS VARCHAR)) NOT IN ('nan', '-nan') THEN position END AS position) FROM session_laps
"""
