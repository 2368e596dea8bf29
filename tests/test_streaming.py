"""Incremental jobs: results after stops and restarts equal the batch definitions."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same, duck
from pitwall.operators import enrich
from pitwall.plans.ingest import publish_results
from pitwall.schemas import SESSION_KEY
from pitwall.sources.tables import RacingTables
from pitwall.streaming import jobs


def _land(spark, table_path, landing, parts):
    """Split a landed table into ``parts`` folders of whole deliveries, in landing order."""
    df = spark.read.parquet(table_path)
    order = (df.select("delivery_id", "landed_at").distinct()
             .withColumn("part", F.ntile(parts).over(Window.orderBy("landed_at", "delivery_id"))))
    tagged = df.join(order.select("delivery_id", "part"), "delivery_id").select(*df.columns, "part")
    for i in range(1, parts + 1):
        tagged.filter(F.col("part") == i).drop("part").coalesce(1) \
            .write.parquet(os.path.join(landing, f"part_{i:03d}"))


def _stage(landing_all, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for name in sorted(os.listdir(landing_all))[:upto]:
        target = os.path.join(landing, name)
        if not os.path.exists(target):
            os.symlink(os.path.join(landing_all, name), target)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    root = str(tmp_path_factory.mktemp("landing"))
    _land(spark, os.path.join(base, "session_results.parquet"), os.path.join(root, "results"), 6)
    _land(spark, os.path.join(base, "session_laps.parquet"), os.path.join(root, "laps"), 4)
    return base, root


def test_a_reschedule_reaches_published_results(spark, tmp_out):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = RacingTables(spark, base)
    bronze = os.path.join(tmp_out, "bronze")
    earlier = t.race_sessions.withColumn("session_ts", F.col("session_ts") - F.expr("interval 400 days"))
    publish_results(spark, t.session_results, earlier, t.deliveries, bronze)
    moved = publish_results(spark, t.session_results.limit(0), t.race_sessions, t.deliveries, bronze)
    assert moved.replaced.count() > 0
    assert_same(moved.bronze, duck(base), enrich.ENRICHED_RESULTS_SQL)


def _files(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}
