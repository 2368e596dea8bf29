"""Size-checked broadcast of small join sides.

A side is broadcast only after its size is known: it is materialised once
with ``checkpoint()`` in the shared checkpoint folder (which also spares
recomputing it for the join), its rows are counted, and it is marked for
broadcast only when the count is within the bound. Beyond the bound the join
falls back to a shuffle join planned by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir

# Per-session tables (one row per session or delivery, a few short columns) up
# to this many rows are broadcast, about 100 MB at most.
SESSION_TABLE_LIMIT = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = SESSION_TABLE_LIMIT) -> DataFrame:
    """``df`` materialised, and marked for broadcast if it has at most ``max_rows`` rows."""
    checkpoint_dir(df.sparkSession)
    materialised = df.checkpoint()
    return F.broadcast(materialised) if materialised.count() <= max_rows else materialised
