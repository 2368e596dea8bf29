"""How far the distribution of each model input moved from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.features import FEATURE_NAMES
from pitwall.operators.snapshots import TRAINING_SET_ASOF_SQL


def feature_drift(training: DataFrame) -> DataFrame:
    """Per feature and year, the Kolmogorov-Smirnov distance to the year before.

    Rows are first counted per value. Each count then serves its own year and, as the past, the
    next one, so a window holds one row per distinct value and no two years are joined.
    """
    values = (training.select(F.year("race_day").alias("year"),
                              *[F.col(name).cast("double").alias(name) for name in FEATURE_NAMES])
              .unpivot("year", FEATURE_NAMES, "feature", "value")
              .groupBy("year", "feature", "value").agg(F.count(F.lit(1)).alias("rows")))
    none = F.lit(0).cast("long")
    now = F.struct("year", F.col("rows").alias("now"), none.alias("past"))
    later = F.struct((F.col("year") + 1).alias("year"), none.alias("now"), F.col("rows").alias("past"))
    counts = (values.select("feature", "value", F.explode(F.array(now, later)).alias("count"))
              .groupBy("count.year", "feature", "value")
              .agg(F.sum("count.now").alias("now"), F.sum("count.past").alias("past")))
    known = F.col("value").isNotNull()
    group = Window.partitionBy("year", "feature")
    so_far = group.orderBy("value")

    def share(name: str):
        count = F.when(known, F.col(name)).otherwise(0)
        return F.sum(count).over(so_far) / F.nullif(F.sum(count).over(group), none)

    return (counts.withColumn("gap", F.abs(share("now") - share("past")))
            .groupBy("year", "feature")
            .agg(F.sum(F.when(known, F.col("now")).otherwise(0)).alias("n"),
                 F.sum(F.when(known, F.col("past")).otherwise(0)).alias("n_previous"),
                 F.max("gap").alias("ks"), F.sum("now").alias("rows"), F.sum("past").alias("past_rows"))
            .filter("rows > 0 and past_rows > 0")
            .select("year", "feature", "n", "n_previous", "ks"))


# DuckDB statement over the landed tables stating what feature_drift returns.
FEATURE_DRIFT_SQL = f"""
WITH training AS ({TRAINING_SET_ASOF_SQL}), wide AS (
  SELECT CAST(year(race_day) AS INTEGER) AS year,
         {", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in FEATURE_NAMES)}
  FROM training
), long AS (
  SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURE_NAMES)}))
), sizes AS (
  SELECT year, feature, count(value) AS n FROM long GROUP BY ALL
), points AS (
  SELECT DISTINCT s.year, s.feature, l.value AS v FROM sizes s
  JOIN long l ON l.feature = s.feature AND l.year IN (s.year, s.year - 1)
), shares AS (
  SELECT p.year, p.feature, p.v,
         count(*) FILTER (l.year = p.year AND l.value <= p.v) AS now,
         count(*) FILTER (l.year = p.year - 1 AND l.value <= p.v) AS past
  FROM points p JOIN long l ON l.feature = p.feature AND l.year IN (p.year, p.year - 1)
  GROUP BY ALL
)
SELECT a.year, a.feature, a.n, b.n AS n_previous, max(abs(s.now / nullif(a.n, 0) - s.past / nullif(b.n, 0))) AS ks
FROM sizes a JOIN sizes b ON b.feature = a.feature AND b.year = a.year - 1
JOIN shares s ON s.year = a.year AND s.feature = a.feature
GROUP BY ALL
"""
