"""Volume of the recurring load: what each 120-hour cycle brought, and how much is stored after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CYCLE = "120 hours"


def _cycle(landed_at: str = "landed_at"):
    return F.window(landed_at, CYCLE).start.alias("cycle_start")


def _rows_per_file(results: DataFrame, laps: DataFrame) -> DataFrame:
    counted = [table.groupBy(F.lit(dataset).alias("dataset"), "delivery_id").agg(F.count(F.lit(1)).alias("rows"))
               for dataset, table in (("results", results), ("laps", laps))]
    return counted[0].unionByName(counted[1])


def _stored_changes(files: DataFrame) -> DataFrame:
    """Per cycle, by how much the number and size of the stored files grew.

    A name keeps its latest file. Files are first reduced to the last one of each name and
    cycle, so a name that is delivered again and again has at most one row per cycle.
    """
    by_time = Window.partitionBy("file_name").orderBy("cycle_start")
    held = (files.groupBy("file_name", "cycle_start")
            .agg(F.max(F.struct("landed_at", "delivery_id", "file_bytes")).alias("last"))
            .select("cycle_start", F.col("last.file_bytes").alias("now"),
                    F.lag("last.file_bytes").over(by_time).alias("before"),
                    (F.row_number().over(by_time) == 1).alias("new_name")))
    return held.groupBy("cycle_start").agg(
        F.count_if("new_name").alias("more_files"),
        F.sum(F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("more_bytes"))


def cycle_metrics(deliveries: DataFrame, results: DataFrame, laps: DataFrame) -> DataFrame:
    """Files, bytes, failures and rows of every load cycle, and the files in storage at its end.

    Cycles without files are listed too. A file has failed if none of its rows arrived. The
    running totals go over one row per cycle, about 73 a year.
    """
    files = (deliveries.filter(F.col("dataset").isin("results", "laps"))
             .select("dataset", "delivery_id", "file_name", "file_bytes", "landed_at", _cycle()))
    landed = (files.join(_rows_per_file(results, laps), ["dataset", "delivery_id"], "left")
              .groupBy("cycle_start")
              .agg(F.count(F.lit(1)).alias("files"), F.sum("file_bytes").alias("bytes"),
                   F.count_if(F.col("rows").isNull()).alias("failed"), F.sum("rows").alias("rows")))
    cycles = (files.agg(F.min("cycle_start").alias("first"), F.max("cycle_start").alias("last"))
              .select(F.explode(F.sequence("first", "last", F.expr(f"interval {CYCLE}"))).alias("cycle_start")))
    so_far = Window.orderBy("cycle_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (cycles.join(landed, "cycle_start", "left").join(_stored_changes(files), "cycle_start", "left")
            .select("cycle_start",
                    *[F.coalesce(name, F.lit(0)).alias(name) for name in ("files", "bytes", "failed")],
                    (F.col("failed") / F.col("files")).alias("failure_rate"),
                    F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.sum("more_files").over(so_far).alias("stored_files"),
                    F.sum("more_bytes").over(so_far).alias("stored_bytes")))


# DuckDB statement over the landed tables stating what the job returns.
CYCLE_METRICS_SQL = """
WITH files AS (
  SELECT *, CAST(floor(epoch(landed_at) / 432000) AS BIGINT) AS cycle,
         CASE dataset WHEN 'results' THEN (SELECT count(*) FROM session_results r WHERE r.delivery_id = d.delivery_id)
                      ELSE (SELECT count(*) FROM session_laps l WHERE l.delivery_id = d.delivery_id) END AS n
  FROM deliveries d
), replaced AS (
  SELECT *, lead(cycle) OVER (PARTITION BY file_name ORDER BY landed_at, delivery_id) AS until FROM files
), cycles AS (
  SELECT unnest(range((SELECT min(cycle) FROM files), (SELECT max(cycle) FROM files) + 1)) AS cycle
), landed AS (
  SELECT cycle, count(*) AS files, sum(file_bytes) AS bytes, count(*) FILTER (n = 0) AS failed, sum(n) AS rows
  FROM files GROUP BY cycle
), stored AS (
  SELECT c.cycle, count(*) AS files, sum(file_bytes) AS bytes
  FROM cycles c JOIN replaced r ON r.cycle <= c.cycle AND (r.until IS NULL OR r.until > c.cycle)
  GROUP BY c.cycle
)
SELECT to_timestamp(c.cycle * 432000) AS cycle_start, coalesce(l.files, 0) AS files,
       CAST(coalesce(l.bytes, 0) AS BIGINT) AS bytes, coalesce(l.failed, 0) AS failed,
       l.failed / l.files AS failure_rate, CAST(coalesce(l.rows, 0) AS BIGINT) AS rows,
       s.files AS stored_files, CAST(s.bytes AS BIGINT) AS stored_bytes
FROM cycles c LEFT JOIN landed l USING (cycle) JOIN stored s USING (cycle)
"""
