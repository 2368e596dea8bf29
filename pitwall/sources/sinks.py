"""Partitioned Parquet sinks with partition-scoped replacement.

Every sink replaces whole partitions: a write replaces exactly
the partitions present in its rows and leaves all others as stored, and
writing the same rows twice leaves the same dataset. Rows are clustered by the
partition columns before the write so that each partition is written by one
task (one file per session or year rather than one per task and partition).

Plain Parquet has no atomic multi-partition commit; a failed write is
recovered by rerunning it, which the partition-scoped overwrite makes safe.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.operators.features import FEATURES, MEAN, SUM
from pitwall.schemas import SESSION_KEY
from pitwall.session import checkpoint_dir
from pitwall.sources.session_files import local_folder, stored_keys, write_new_sessions
from pitwall.sources.tables import path_exists

FEATURE_FIELDS = [T.StructField(f.name, T.DoubleType() if f.kind in (SUM, MEAN) else T.LongType())
                  for f in FEATURES]
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("date_ref", T.DateType()), T.StructField("driverid", T.StringType())]
    + FEATURE_FIELDS)

CHAMPIONSHIP_SCHEMA = T.StructType(
    [T.StructField("series", T.StringType()), T.StructField("season", T.IntegerType())]
    + SNAPSHOT_SCHEMA.fields)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str],
                     sort_cols: list[str] | None = None, tasks: int | None = None,
                     sent: Observation | None = None) -> None:
    """Replace the partitions present in ``df`` under ``path``; others stay untouched.

    Rows are dealt to ``tasks`` writers (default: ``spark.sql.shuffle.partitions``) in ranges of the
    partition columns, so neighbouring partitions share the folders above them. The count is given explicitly
    so that adaptive execution keeps every writer instead of coalescing many
    small partitions into a few serial writers. A new dataset has nothing to replace, so its
    partitions are not moved into place one by one.
    """
    new = not path_exists(df.sparkSession, path)
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # finding ranges computes the rows once more, which a counted write must not do
    out = df.repartition(n, *partition_cols) if sent else df.repartitionByRange(n, *partition_cols)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    if sent:
        out = out.observe(sent, F.count(F.lit(1)).alias("rows"))
    (out.write.mode("append" if new else "overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned dataset with declared types, columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _key_in_path(field: T.StructField) -> Column:
    """A session key column, as the folders of a row's file name it."""
    value = F.regexp_extract("_metadata.file_path", f".*/{field.name}=([^/]*)/", 1)
    value = F.when(value != "__HIVE_DEFAULT_PARTITION__", value)
    if isinstance(field.dataType, T.StringType):
        # escaped once as the name of a folder and once more as part of a URI; in neither does a plus stand for a space
        for _ in range(2):
            value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return value.cast(field.dataType).alias(field.name)


def read_sessions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset partitioned by session key with declared types, columns in declared order.

    Spark's discovery of partitions takes time with the square of their number, and there may be hundreds of
    thousands of sessions. So files are listed without it, and a row's key is taken from the path of its file.
    A filter on the key applies to rows; it doesn't spare reading files.
    """
    held = T.StructType([field for field in schema if field.name not in SESSION_KEY])
    return (spark.read.schema(held).option("recursiveFileLookup", "true").parquet(path)
            .select(*[_key_in_path(field) if field.name in SESSION_KEY else field.name for field in schema]))


def write_sessions(df: DataFrame, path: str, sent: Observation | None = None) -> None:
    """Replace the sessions present in ``df`` under ``path``, one partition each; others stay untouched.

    On a mounted file system, sessions that aren't stored yet are written without Spark's own writer, which takes
    several times as long for many small partitions. A counted write to a stored table computes its rows only once,
    so its sessions aren't told apart.
    """
    spark = df.sparkSession
    folder, new = local_folder(spark, path), not path_exists(spark, path)
    if folder is None or (sent and not new):
        write_partitions(df, path, SESSION_KEY, sent=sent)
    elif new:
        write_new_sessions(df, folder, sent)
    else:
        checkpoint_dir(spark)
        rows = df.withColumn("session", F.struct(*SESSION_KEY)).checkpoint()
        stored = stored_keys(rows.select("session").distinct(), folder).checkpoint()
        write_new_sessions(rows.join(stored, "session", "left_anti").select(*df.columns), folder)
        if not stored.isEmpty():
            write_partitions(rows.join(stored, "session", "left_semi").select(*df.columns), path, SESSION_KEY)


def write_session_results(df: DataFrame, path: str) -> None:
    """Store enriched result rows partitioned by session key."""
    write_sessions(df, path)


def read_session_results(spark: SparkSession, path: str) -> DataFrame:
    return read_sessions(spark, path, schemas.ENRICHED_RESULTS)


def write_counted(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Store rows partitioned by session key; return the rows that each written session now holds.

    The input is computed once. What was written is told by the files that are new, whose rows are
    counted from their footers; Spark counts the rows on their way there, and a difference is an error.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    file = F.col("_metadata.file_path").alias("file")
    earlier = (read_sessions(spark, path, schema).select(file).distinct() if path_exists(spark, path)
               else spark.createDataFrame([], "file string")).checkpoint()
    sent = Observation()
    write_sessions(df, path, sent)
    stored = (read_sessions(spark, path, schema).groupBy(*SESSION_KEY, file).agg(F.count(F.lit(1)).alias("rows"))
              .join(earlier, "file", "left_anti").groupBy(*SESSION_KEY).agg(F.sum("rows").alias("rows")).checkpoint())
    arrived = stored.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    if arrived != sent.get["rows"]:
        raise RuntimeError(f"{path} holds {arrived} of {sent.get['rows']} rows written")
    return stored


def write_session_laps(df: DataFrame, path: str) -> DataFrame:
    """Store enriched lap rows partitioned by session key; return how many rows each session now holds.

    The counts are taken from the stored table and kept beside it as the report ``written``.
    """
    return write_report(write_counted(df, path, schemas.ENRICHED_LAPS), path, "written")


def _report_path(table_path: str, name: str) -> str:
    # readers of the table skip folders whose name starts with an underscore
    return f"{table_path.rstrip('/')}/_reports/{name}"


def write_report(df: DataFrame, table_path: str, name: str) -> DataFrame:
    """Add a report on a stored table, kept beside it, and return it as stored.

    Earlier reports stay; ``reported_at`` tells them apart.
    """
    at = F.lit(datetime.datetime.now(datetime.timezone.utc))
    path = _report_path(table_path, name)
    df.withColumn("reported_at", at).write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path).filter(F.col("reported_at") == at).select(*df.columns)


def read_reports(spark: SparkSession, table_path: str, name: str) -> DataFrame:
    """All reports of one name on a stored table, each row with its ``reported_at``."""
    return spark.read.parquet(_report_path(table_path, name))


def read_session_laps(spark: SparkSession, path: str) -> DataFrame:
    return read_sessions(spark, path, schemas.ENRICHED_LAPS)


def write_ranges(df: DataFrame, path: str, partition: str, order: list[str], tasks: int | None = None,
                 emptied: Iterable[int] = ()) -> None:
    """Replace the values of ``partition`` present in ``df``; others stay untouched.

    Ranges of ``partition`` and ``order`` are spread over the writers, so a large partition
    is written by several tasks. Each file is sorted, and the files of a partition follow each other.
    Each value of ``emptied`` is replaced by a single row of nulls.
    """
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blank = df.sparkSession.createDataFrame([(value,) for value in emptied], f"{partition} int")
    (df.unionByName(blank, allowMissingColumns=True)
     .repartitionByRange(n, partition, *order).sortWithinPartitions(partition, *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def write_by_season(df: DataFrame, path: str) -> None:
    """Store rows by season, replacing the sessions present in ``df``; others stay.

    There are few seasons and many sessions, and a folder for each session takes longer to write than its rows. The other
    sessions of a season are written again with it.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        checkpoint_dir(spark)
        # as a struct, keys with nulls equal each other
        session = F.struct(*SESSION_KEY).alias("session")
        written = df.select(session).distinct()
        seasons = written.select(F.struct("session.season").alias("of")).distinct()
        stored = spark.read.schema(df.schema).parquet(path).select("*", session, F.struct("season").alias("of"))
        others = stored.join(seasons, "of", "left_semi").join(written, "session", "left_anti")
        df = df.unionByName(others.select(*df.columns).checkpoint())
    write_ranges(df, path, "season", [name for name in SESSION_KEY if name != "season"])


def save_feature_snapshots(df: DataFrame, path: str, tasks: int | None = None, emptied: Iterable[int] = ()) -> None:
    """Save dated feature rows partitioned by year of date_ref, in order of date and driver; ``emptied`` years have none."""
    write_ranges(df.withColumn("snapshot_year", F.year("date_ref")), path, "snapshot_year",
                 ["date_ref", "driverid"], tasks, emptied)


def read_feature_snapshots(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(SNAPSHOT_SCHEMA.fields + [T.StructField("snapshot_year", T.IntegerType())])
    return read_partitioned(spark, path, schema).filter("date_ref is not null").select(*SNAPSHOT_SCHEMA.fieldNames())
