"""Pick the current version of re-delivered data.

A session can be delivered several times and the schedule republished; the
latest delivery of a session (largest ``landed_at``, then ``delivery_id``) and
the latest schedule version (largest ``published_at``) are the true ones.

Both choices are made with a narrow aggregate over the key columns only
(partial aggregation, so the shuffle carries one row per session and map task)
followed by a join back to the wide rows. The per-session table is small; it
is materialised once, counted, and broadcast when within bounds, so the wide
table is filtered where it is scanned, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.joins import bounded_broadcast
from pitwall.schemas import SESSION_KEY


def latest_schedule(race_sessions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per session key: the schedule version with the largest ``published_at``.

    ``columns`` limits the carried attributes, so the scan reads only those.
    """
    others = [c for c in (columns or race_sessions.columns) if c not in SESSION_KEY]
    return (race_sessions
            .groupBy(*SESSION_KEY)
            .agg(F.max_by(F.struct(*others), F.col("published_at")).alias("v"))
            .select(*SESSION_KEY, "v.*"))


def current_deliveries(rows: DataFrame) -> DataFrame:
    """Per session key, the latest delivery present in ``rows``: key, delivery_id, landed_at.

    Rows are first reduced to one per delivery with a hash aggregate on
    primitive columns; the ordering on (landed_at, delivery_id) then runs on
    that table of deliveries only.
    """
    per_delivery = (rows.groupBy(*SESSION_KEY, "delivery_id")
                    .agg(F.max("landed_at").alias("landed_at")))
    latest = (per_delivery
              .groupBy(*SESSION_KEY)
              .agg(F.max(F.struct("landed_at", "delivery_id")).alias("cur")))
    return latest.select(*SESSION_KEY, F.col("cur.delivery_id").alias("delivery_id"),
                         F.col("cur.landed_at").alias("landed_at"))


def current_rows(rows: DataFrame) -> DataFrame:
    """The rows of each session's latest delivery, exact repeats kept.

    The table of latest deliveries (one row per session) is broadcast after a
    check of its size, so the wide rows are filtered where they are read.
    """
    latest = bounded_broadcast(current_deliveries(rows).select(*SESSION_KEY, "delivery_id"))
    return rows.join(latest, [*SESSION_KEY, "delivery_id"], "left_semi").select(*rows.columns)
