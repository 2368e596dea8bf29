"""Declared schemas of the landed tables and the conforming cast.

Providers deliver files whose column names vary in case and whose numeric
types drift (int vs long, float vs double, naive vs zoned timestamps). Every
scan lower-cases names, requires the declared columns, casts them to the
declared types when the cast is safe, turns NaN into NULL where a NaN would
otherwise win every comparison, and passes any further provider columns
through unchanged after the declared ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSION_KEY = ["series", "season", "roundnumber", "mode_code"]


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype], True))
    return T.StructType(fields)


RACE_SESSIONS = _schema(
    "series string, season int, roundnumber int, mode_code string, session_name string,"
    " session_ts timestamp, event_date date, officialeventname string, eventname string,"
    " country string, location string, published_at timestamp")

SESSION_RESULTS = _schema(
    "series string, season int, roundnumber int, mode_code string, driverid string,"
    " drivernumber string, abbreviation string, broadcastname string, fullname string,"
    " countrycode string, headshoturl string, teamname string, teamid string,"
    " teamcolor string, position double, classifiedposition string, gridposition double,"
    " points double, status string, laps double, time_ms bigint, delivery_id bigint,"
    " landed_at timestamp")

SESSION_LAPS = _schema(
    "series string, season int, roundnumber int, mode_code string, drivernumber string,"
    " driver string, team string, lapnumber int, laptime_ms bigint, sector1_ms bigint,"
    " sector2_ms bigint, sector3_ms bigint, pitintime_ms bigint, pitouttime_ms bigint,"
    " stint double, compound string, tyrelife double, freshtyre boolean, speedi1 double,"
    " speedi2 double, speedfl double, speedst double, ispersonalbest boolean,"
    " lapstartdate timestamp, trackstatus string, position double, deleted boolean,"
    " deletedreason string, isaccurate boolean, delivery_id bigint, landed_at timestamp")

DELIVERIES = _schema(
    "delivery_id bigint, dataset string, series string, season int, roundnumber int,"
    " mode_code string, file_name string, landed_at timestamp, file_bytes bigint,"
    " declared_rows int")

# Columns appended to a result row by enrichment with its schedule entry.
RESULT_ENRICHMENT = _schema(
    "mode string, year int, date timestamp, officialeventname string, eventname string,"
    " country string, location string")

# Columns appended to a lap row by enrichment with its round's event.
LAP_ENRICHMENT = _schema(
    "event_date date, event_name string, event_location string, event_country string")

ENRICHED_RESULTS = T.StructType(SESSION_RESULTS.fields + RESULT_ENRICHMENT.fields)
ENRICHED_LAPS = T.StructType(SESSION_LAPS.fields + LAP_ENRICHMENT.fields)

# Double columns in which a NaN is read as NULL.
NAN_AS_NULL = {
    "session_results": ("position", "gridposition", "points"),
    "session_laps": ("position",),
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)
_TEMPORAL = (T.TimestampType, T.TimestampNTZType, T.DateType)


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or carries one of an incompatible type."""


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    if isinstance(target, _NUMERIC) and isinstance(source, _NUMERIC):
        return True
    if isinstance(target, (T.TimestampType, T.DateType)) and isinstance(source, _TEMPORAL):
        return True
    return isinstance(source, T.NullType)


def nan_to_null(column: str | Column) -> Column:
    """NULL where the double value is NaN, the value otherwise."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))


def conform(df: DataFrame, schema: T.StructType, nan_columns: tuple[str, ...] = ()) -> DataFrame:
    """Lower-case names, require and cast the declared columns, keep extra columns after them."""
    lowered: dict[str, str] = {}
    for name in df.columns:
        key = name.lower()
        if key in lowered:
            raise SchemaMismatch(f"columns {lowered[key]!r} and {name!r} differ only in case")
        lowered[key] = name
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    declared = []
    for field in schema.fields:
        if field.name not in lowered:
            raise SchemaMismatch(f"required column {field.name!r} is missing")
        source_type = actual[field.name]
        if not _castable(source_type, field.dataType):
            raise SchemaMismatch(
                f"column {field.name!r} has type {source_type.simpleString()},"
                f" expected {field.dataType.simpleString()}")
        c = F.col(f"`{lowered[field.name]}`")
        if source_type != field.dataType:
            c = c.cast(field.dataType)
        if field.name in nan_columns:
            c = nan_to_null(c)
        declared.append(c.alias(field.name))
    names = {f.name for f in schema.fields}
    extra = [F.col(f"`{orig}`").alias(low) for low, orig in lowered.items() if low not in names]
    return df.select(*declared, *extra)


def empty_frame(spark, schema: T.StructType) -> DataFrame:
    """A typed frame with no rows."""
    return spark.createDataFrame([], schema)
