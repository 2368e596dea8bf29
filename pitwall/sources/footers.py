"""Grouping Parquet files by the column types in their footers.

Files that a provider client writes one by one differ in their types: a column of whole
numbers is an integer in one file and a double in the next, and a column without values
has no type or is missing. Spark reads a dataset under one set of types, so each group
is read under its own and cast afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial, reduce
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.schemas import SchemaMismatch
from pitwall.sources.files import ROW_GROUPS, Damaged, checked, decoding, landed_files, row_groups

# The types that are read as they are stored, whatever is declared, by the names that _kind gives.
_OWN_TYPES = {
    "int8": T.ByteType(), "int16": T.ShortType(), "int32": T.IntegerType(), "int64": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "nanoseconds": T.LongType(),
    "timestamp": T.TimestampType(), "bool": T.BooleanType(), "string": T.StringType(),
}
_FILES_PER_TASK = 200


def _kind(field: pa.Field, stored: str) -> str:
    """Arrow's name of a column's type; times are told apart by whether Spark reads them as times or only as numbers."""
    if pa.types.is_timestamp(field.type):
        return "nanoseconds" if field.type.unit == "ns" and stored != "INT96" else "timestamp"
    return str(field.type)


def _types(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each file's column types, null where its footer can't be decoded."""
    for frame in frames:
        found = []
        for path in frame["file"]:
            try:
                with decoding(path) as file:
                    stored = {column.path: column.physical_type for column in file.schema}
                    found.append(json.dumps(sorted([f.name.lower(), _kind(f, stored.get(f.name, ""))]
                                                   for f in file.schema_arrow)))
            except Damaged:
                found.append(None)
        yield frame.assign(types=found)


def _declared(field: T.StructField, kind: str | None) -> Column:
    """A declared column from one that files store as ``kind``.

    Numbers declared as numbers keep their type, and times declared as numbers are nanoseconds.
    """
    column, own = F.col(field.name), _OWN_TYPES.get(kind, field.dataType)
    if kind in (None, "null"):
        return F.lit(None).cast(field.dataType).alias(field.name)
    if own == field.dataType or isinstance(own, T.NumericType) and isinstance(field.dataType, T.NumericType):
        return column
    if kind == "nanoseconds" and isinstance(field.dataType, T.TimestampType):
        return F.timestamp_micros(F.expr(f"{field.name} div 1000")).alias(field.name)
    if kind == "timestamp" and isinstance(field.dataType, T.NumericType):
        return (F.unix_micros(column) * 1000).alias(field.name)
    if isinstance(own, T.FractionalType):
        # pandas stores whole numbers and flags as doubles when some are missing
        column = F.when(~F.isnan(column), column)
        if isinstance(field.dataType, T.StringType):
            whole = column.try_cast("long")
            column = F.when(whole == column, whole.cast("string")).otherwise(column.cast("string"))
    return column.try_cast(field.dataType).alias(field.name)


def _types_of(spark: SparkSession, files: list[str]) -> DataFrame:
    """The column types (``types``) of every file; null where its footer can't be decoded."""
    return (spark.createDataFrame([(file,) for file in files], "file string")
            .repartition(1 + len(files) // _FILES_PER_TASK).mapInPandas(_types, "file string, types string"))


def read_by_types(spark: SparkSession, path: str, schema: T.StructType) -> list[DataFrame]:
    """The decodable files under ``path``, one frame for each set of column types.

    A frame has the columns of ``schema``, numbers under the types of its files, and ``file_path``. Columns
    that a file lacks or that have no type in it are null. Files that can't be decoded are left out, and of damaged
    ones the part that can't be; :func:`damaged_files` names both.
    """
    reader = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
              .option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true"))
    files = [unquote(file) for file in reader.schema(schema).parquet(path).inputFiles()]
    if not files:
        return []
    groups = (_types_of(spark, files).filter("types is not null").groupBy("types")
              .agg(F.collect_list("file").alias("files")).collect())
    frames = []
    for group in groups:
        types = dict(json.loads(group["types"]))
        own = T.StructType([T.StructField(f.name, _OWN_TYPES.get(types[f.name], f.dataType))
                            for f in schema if types.get(f.name, "null") != "null"])
        frames.append(reader.schema(own).parquet(*group["files"])
                      .select(*[_declared(f, types.get(f.name)) for f in schema],
                              F.col("_metadata.file_path").alias("file_path")))
    return frames


def read_strictly(spark: SparkSession, path: str, conform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All files of a dataset, each set of column types read and conformed on its own.

    ``conform`` raises an error for a set that lacks a column or has one of a wrong type; a file with it is named. Columns
    that only some files have are null in the others.
    """
    whole = spark.read.parquet(path)
    files = [unquote(file) for file in whole.inputFiles()]
    if len(files) < 2:
        return conform(whole)
    groups = _types_of(spark, files).groupBy("types").agg(F.min("file").alias("one"), F.count("*").alias("n")).collect()
    frames = []
    for group in groups:
        if group["types"] is None:
            raise SchemaMismatch(f"{group['one']} is not a readable Parquet file")
        own = whole if len(groups) == 1 else spark.read.parquet(*[row["file"] for row in _types_of(spark, files).filter(
            F.col("types") == group["types"]).select("file").collect()])
        try:
            frames.append(conform(own))
        except SchemaMismatch as error:
            raise SchemaMismatch(f"{group['one']}: {error}") from error
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), frames)


def damaged_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The files under ``path`` that can't be read whole: ``file`` and ``problem``.

    Every declared column of every row is decoded once, in the tasks; no rows are kept.
    """
    return (landed_files(spark, path).mapInPandas(row_groups, ROW_GROUPS)
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
            .mapInPandas(partial(checked, names=schema.fieldNames()), "file string, problem string")
            .groupBy("file").agg(F.max("problem").alias("problem")).filter("problem is not null"))
