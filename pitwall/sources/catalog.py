"""Tables addressed by lakehouse layer and name.

``load_table`` binds ``<layer>.<name>`` for SQL: a catalog table when the
session's catalog has one, else the Parquet dataset under
``<root>/<layer>/<name>``. ``save_table`` writes a frame to the layered
location with partition-scoped overwrite, so saving rows of some partitions
replaces exactly those. ``publish_bucketed`` puts a whole table into the catalog, dealt
to buckets by key: tables with equal buckets join on that key without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.sources.sinks import read_sessions, write_partitions


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def load_table(spark: SparkSession, layer: str, name: str, root: str | None = None,
               view: str | None = None, by_session: T.StructType | None = None) -> DataFrame:
    """The table ``layer.name``, also registered as a temporary view (default: its name).

    ``by_session`` is the schema of a dataset that is partitioned by session key, which is then read as such.
    """
    if spark.catalog.tableExists(f"{layer}.{name}"):
        df = spark.read.table(f"{layer}.{name}")
    elif root is not None and by_session is not None:
        df = read_sessions(spark, table_path(root, layer, name), by_session)
    elif root is not None:
        df = spark.read.parquet(table_path(root, layer, name))
    else:
        raise ValueError(f"no catalog table {layer}.{name} and no storage root given")
    df.createOrReplaceTempView(view or name)
    return df


def save_table(df: DataFrame, root: str, layer: str, name: str, partition_cols: list[str],
               sort_cols: list[str] | None = None) -> str:
    """Write ``df`` to ``<root>/<layer>/<name>``, replacing only the partitions it holds."""
    path = table_path(root, layer, name)
    write_partitions(df, path, partition_cols, sort_cols)
    return path


def publish_bucketed(df: DataFrame, root: str, layer: str, name: str, keys: list[str], buckets: int) -> DataFrame:
    """Store ``df`` as the catalog table ``layer.name``, sorted into ``buckets`` by ``keys``; return it as stored.

    Each bucket is one file, so choose as many as keep a file within a few hundred megabytes. The table is replaced as a whole.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    (df.repartition(buckets, *keys).write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", table_path(root, layer, name)).saveAsTable(f"{layer}.{name}"))
    return spark.read.table(f"{layer}.{name}")
