"""Per-session landed result files, as a provider client writes them.

Each delivery is one Parquet file written by pandas, kept in a folder of its
own so that re-deliveries of a session never overwrite each other:
``<landing>/<delivery_id>/<SERIES>/<SEASON>_<RR>_<M>.parquet``. The file holds
the provider's columns under their own capitalisation plus the session name
(``Mode``), its ``Year`` and ``Date``, the latter as pandas nanoseconds; the
session key exists only in the file name.

The reader reads each file under its own number types and casts them to a
declared schema (names match case-insensitively, the nanosecond time is read as
a long and converted to a microsecond timestamp),
takes the key from each file's path, turns NaN into NULL, and skips files
that cannot be decoded. Joined with the landing manifest it also gains each
delivery's ``landed_at``, and the manifest's declared key replaces the one in
a file name that disagrees with it (``session_file_key`` lists such files).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.sources.footers import read_by_types

_PROVIDER = [f for f in schemas.SESSION_RESULTS.fields
             if f.name not in (*schemas.SESSION_KEY, "delivery_id", "landed_at")]

# Columns of a landed result file; ``date`` holds nanoseconds since the epoch.
LANDED_RESULT_FILE = T.StructType(_PROVIDER + [
    T.StructField("mode", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("date", T.LongType()),
])

_NAME = r"^(\d+)_(\d+)_([^./]+)\.parquet$"


def read_landed_results(spark: SparkSession, landing: str, deliveries: DataFrame | None = None,
                        tolerant: bool = True) -> DataFrame:
    """Rows of every decodable landed result file, keyed by the session in its name."""
    if tolerant:
        declared = [F.col(f.name).cast(f.dataType) for f in LANDED_RESULT_FILE.fields]
        raw = reduce(DataFrame.unionByName,
                     [part.select(*declared, "file_path") for part in read_by_types(spark, landing, LANDED_RESULT_FILE)],
                     schemas.empty_frame(spark, T.StructType([*LANDED_RESULT_FILE.fields,
                                                              T.StructField("file_path", T.StringType())])))
    else:
        raw = (spark.read.schema(LANDED_RESULT_FILE).option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet").parquet(landing)
               .select("*", F.col("_metadata.file_path").alias("file_path")))
    parts = F.split("file_path", "/")
    name = F.element_at(parts, -1)
    keyed = raw.select(
        F.element_at(parts, -2).alias("series"),
        F.regexp_extract(name, _NAME, 1).cast("int").alias("season"),
        F.regexp_extract(name, _NAME, 2).cast("int").alias("roundnumber"),
        F.regexp_extract(name, _NAME, 3).alias("mode_code"),
        *[F.col(f.name) for f in _PROVIDER],
        F.element_at(parts, -3).cast("long").alias("delivery_id"),
        F.col("mode"),
        F.col("year").cast("int").alias("year"),
        F.timestamp_micros(F.expr("date div 1000")).alias("date"))
    for c in schemas.NAN_AS_NULL["session_results"]:
        keyed = keyed.withColumn(c, schemas.nan_to_null(c))
    if deliveries is None:
        return keyed.withColumn("landed_at", F.lit(None).cast("timestamp"))
    # the manifest's declared key wins over a file name that names another round
    manifest = deliveries.filter(F.col("dataset") == "results").select(
        "delivery_id", "landed_at", *[F.col(k).alias(f"declared_{k}") for k in schemas.SESSION_KEY])
    out = keyed.join(manifest, "delivery_id", "left")
    for k in schemas.SESSION_KEY:
        out = out.withColumn(k, F.coalesce(F.col(f"declared_{k}"), F.col(k)))
    cols = [c for c in schemas.SESSION_RESULTS.fieldNames()] + ["mode", "year", "date"]
    return out.select(*cols)
