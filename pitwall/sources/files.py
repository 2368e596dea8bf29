"""Reading separately written Parquet files one by one.

Files that a provider client writes session by session differ in their column types, and some arrive damaged.
Here each file is decoded under its own types, converted to one declared schema, and counted as a whole or
not at all: a file of which any part can't be decoded gives no rows and is named with the reason.
Large files are split by row groups, so no task holds more than one batch of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.session import checkpoint_dir

_CHUNK = 1 << 22
ROW_GROUPS = "file string, row_group int, problem string"


class Damaged(ValueError):
    """A file that storage delivers but that can't be decoded, or not under the declared schema."""


def open_file(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a file as Spark names it."""
    parts = urlsplit(quote(path, safe=":/%"))
    if parts.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parts.path)
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def decoding(path: str) -> Iterator[pq.ParquetFile]:
    """A Parquet file to read from; whatever is wrong with its content raises :class:`Damaged`.

    Decoders report damage and storage errors alike. Only if storage still delivers all bytes is the file to blame;
    otherwise the storage error is raised, so that the task is tried again.
    """
    system, name = open_file(path)
    with system.open_input_file(name) as source:
        try:
            yield pq.ParquetFile(source)
        except (pa.ArrowException, OSError, ValueError) as error:
            with system.open_input_stream(name) as content:
                while content.read(_CHUNK):
                    pass
            raise Damaged(str(error).split("\n")[0]) from error


def _converted(column: pa.ChunkedArray, target: pa.DataType) -> pa.ChunkedArray:
    """A column under its declared type.

    Clients store whole numbers and flags as doubles when some are missing, and a column without values
    has no type. Values without a counterpart in the declared type raise an error.
    """
    kind = column.type
    if pa.types.is_dictionary(kind):
        column, kind = column.cast(kind.value_type), kind.value_type
    if kind == target or pa.types.is_null(kind):
        return column.cast(target)
    if pa.types.is_floating(kind) and not pa.types.is_floating(target):
        column = pc.if_else(pc.is_nan(column), None, column)
        if pa.types.is_string(target):
            # 44.0 in a column of numbers like 44 that are names
            whole = pc.if_else(pc.equal(pc.floor(column), column), column, None).cast(pa.int64(), safe=False)
            return pc.coalesce(whole.cast(target), column.cast(target))
    if pa.types.is_boolean(target) and (pa.types.is_floating(kind) or pa.types.is_integer(kind)):
        return pc.not_equal(column, pa.scalar(0, kind))
    if pa.types.is_timestamp(target) and pa.types.is_timestamp(kind):
        # times without a zone are UTC
        return column.cast(pa.timestamp("us", kind.tz), safe=False).cast(target)
    return column.cast(target, safe=pa.types.is_string(kind))


def _conformed(table: pa.Table, schema: pa.Schema) -> pa.Table:
    names = [name.lower() for name in table.column_names]
    if len(set(names)) < len(names):
        raise ValueError("column names differ only in case")
    found = dict(zip(names, table.columns))
    return pa.table([_converted(found[field.name], field.type) if field.name in found
                     else pa.nulls(len(table), field.type) for field in schema], schema=schema)


def row_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every file's row groups; one row without a group for an empty file or one whose footer is damaged."""
    for frame in frames:
        rows = []
        for path in frame["file"]:
            try:
                with decoding(path) as file:
                    rows += [(path, group, None) for group in range(file.num_row_groups)] or [(path, None, None)]
            except Damaged as damage:
                rows.append((path, None, str(damage)))
        yield pd.DataFrame(rows, columns=["file", "row_group", "problem"]).astype({"row_group": "Int32"})


def checked(frames: Iterator[pd.DataFrame], names: list[str]) -> Iterator[pd.DataFrame]:
    """Decode the named columns of row groups and say what was wrong with them, if anything."""
    for frame in frames:
        problems = []
        for path, group, problem in zip(frame["file"], frame["row_group"], frame["problem"]):
            if problem is None and not pd.isna(group):
                try:
                    with decoding(path) as file:
                        held = [name for name in file.schema_arrow.names if name.lower() in names]
                        for _ in file.iter_batches(row_groups=[int(group)], columns=held):
                            pass
                except Damaged as damage:
                    problem = str(damage)
            problems.append(problem)
        yield pd.DataFrame({"file": frame["file"], "problem": problems})


def _decoder(schema: T.StructType, columns: list[str]):
    """Decode row groups and hand on some columns. A damaged one ends with a row that names the problem."""
    declared = to_arrow_schema(schema)
    kept = pa.schema([declared.field(name) for name in columns])
    output = kept.append(pa.field("file", pa.string())).append(pa.field("problem", pa.string()))

    def marked(table: pa.Table, path: str, problem: str | None) -> Iterator[pa.RecordBatch]:
        size = len(table)
        columns = [*table.columns, pa.array([path] * size, pa.string()), pa.array([problem] * size, pa.string())]
        return iter(pa.table(columns, schema=output).to_batches())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                path = row["file"]
                try:
                    with decoding(path) as file:
                        for part in file.iter_batches(row_groups=[row["row_group"]]):
                            yield from marked(_conformed(pa.table(part), declared).select(columns), path, None)
                except Damaged as damage:
                    yield from marked(pa.table([pa.nulls(1, f.type) for f in kept], schema=kept),
                                      path, str(damage))

    return decode


@dataclass
class LoadedFiles:
    """``rows`` has the declared columns and ``file``; ``files`` one row for each with ``rows`` and ``problem``."""

    rows: DataFrame
    files: DataFrame


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The name (``file``) of every Parquet file under a path. Nothing is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(path).select(F.col("path").alias("file")))


def load_files(files: DataFrame, schema: T.StructType, columns: list[str] | None = None) -> LoadedFiles:
    """Read the named files (column ``file``) under ``schema``, each whole or not at all.

    Names match in any case, further columns are left out, and columns that a file lacks are null. ``problem``
    says why a file gave no rows and is null for all others. Rows are decoded once and kept in the checkpoint folder,
    with the given ``columns`` only, if any; the others are decoded and checked all the same.
    """
    spark = files.sparkSession
    checkpoint_dir(spark)
    groups = files.select("file").distinct().mapInPandas(row_groups, ROW_GROUPS).checkpoint()
    whole = groups.filter("row_group is not null")
    tasks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), whole.count()))
    columns = columns or schema.fieldNames()
    fields = [*[schema[name] for name in columns], T.StructField("file", T.StringType()), T.StructField("problem", T.StringType())]
    decoded = whole.repartition(tasks).mapInArrow(_decoder(schema, columns), T.StructType(fields)).checkpoint()
    # the largest of texts needs sorted rows, so it is taken of the damaged ones alone
    found = decoded.groupBy("file").agg(F.count("*").alias("rows"))
    damages = decoded.filter("problem is not null").groupBy("file").agg(F.max("problem").alias("damage"))
    problems = groups.groupBy("file").agg(F.max("problem").alias("problem"))
    outcome = problems.join(found, "file", "left").join(damages, "file", "left").select(
        "file", F.coalesce("problem", "damage").alias("problem"),
        F.when(F.coalesce("problem", "damage").isNull(), F.coalesce("rows", F.lit(0))).otherwise(0).alias("rows")).checkpoint()
    damaged = outcome.filter("problem is not null").select("file")
    return LoadedFiles(decoded.filter("problem is null").drop("problem").join(damaged, "file", "left_anti")
                       .select(*columns, "file"), outcome)
