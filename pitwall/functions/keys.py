"""Names derived from session keys.

A landed session file is named ``SEASON_RR_M.parquet`` (round zero-padded to
two digits) under its series, laps under ``SERIES/laps/``; a published object
sits under a destination prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def session_file_name(season: Column, roundnumber: Column, mode_code: Column) -> Column:
    """``SEASON_RR_M.parquet`` for a session key."""
    return F.format_string("%d_%02d_%s.parquet", season, roundnumber, mode_code)


def landed_path(series: Column, dataset: Column, season: Column, roundnumber: Column,
                mode_code: Column) -> Column:
    """``SERIES[/laps]/SEASON_RR_M.parquet``: where a session's delivery lands."""
    return F.concat_ws("/", series, F.when(dataset == "laps", F.lit("laps")),
                       session_file_name(season, roundnumber, mode_code))


def destination_key(prefix: str | Column, name: Column) -> Column:
    """Object key of a published file: the prefix, a slash, the file name."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat_ws("/", p, name)
