"""Graph jobs over drivers: team-mate components and a beat-based PageRank.

Neither job materialises driver pairs. Team-mate links are kept as the
membership of drivers in (session, team) groups, and each member is linked to
the smallest driverid of its group only. The PageRank
edge "i finished behind j" is never built either: within one race the rank
flowing into j from everyone who finished behind j is a suffix sum over that
race ordered by position, so each iteration is one join of the current ranks
onto race entries, one window per race and one aggregate per driver.

The rank and strength jobs are iterative over a small state (one row per
driver). Each step's state is stored in the shared checkpoint folder and read
back, so plans stay short and a lost executor recomputes at most one step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.components import connected_components
from pitwall.schemas import SESSION_KEY
from pitwall.session import checkpoint_dir, scratch_path


def _memberships(results: DataFrame) -> DataFrame:
    """(group, driverid) for every (session, team) group, each membership once."""
    return (results.select(F.struct(*SESSION_KEY, "teamid").alias("grp"), "driverid")
            .filter(F.col("grp.teamid").isNotNull())
            .distinct())


def teammate_components(results: DataFrame) -> DataFrame:
    """Per driver: the smallest driverid reachable through shared team entries, and its size."""
    members = _memberships(results)
    smallest = members.groupBy("grp").agg(F.min("driverid").alias("mate"))
    linked = connected_components(members.join(smallest, "grp"), "driverid", "mate")
    labels = results.select("driverid").distinct().join(
        linked.withColumnRenamed("node", "driverid"), "driverid", "left").select(
        "driverid", F.coalesce("component", "driverid").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("driverid", "component", "component_size")


class NotConverging(RuntimeError):
    """An iteration stopped coming closer to its fixed point."""


class _Progress:
    """Watches the change of each step; a long stretch without improvement is an error."""

    def __init__(self, tolerance: float, patience: int = 100):
        self.tolerance, self.patience = tolerance, patience
        self.best, self.idle = math.inf, 0

    def done(self, change: float | None) -> bool:
        if change is None or change < self.tolerance:
            return True
        self.idle = 0 if change < self.best else self.idle + 1
        self.best = min(self.best, change)
        if self.idle > self.patience:
            raise NotConverging(f"no improvement on a relative change of {self.best:.3g}")
        return False


def _stored(state: DataFrame) -> DataFrame:
    """The state of one step, written to the shared folder and read back.

    Spark then knows its size from the files. A checkpoint keeps the estimate of the plan behind it; joins
    multiply those, so over many steps the estimate becomes a number that fills the memory of the driver.
    """
    path = scratch_path(state.sparkSession, "step")
    state.write.parquet(path)
    return state.sparkSession.read.schema(state.schema).parquet(path)


def _iterate(state: DataFrame, step, value: str, previous: str, tolerance: float) -> DataFrame:
    """Apply ``step`` until the largest relative change of ``value`` is below ``tolerance``.

    Each step reads its input state more than once, so every new state (one
    row per driver) is stored: that cuts its lineage, which would
    otherwise grow with every step, and the convergence check then reads
    the stored state.
    """
    progress = _Progress(tolerance)
    while True:
        state = _stored(step(state))
        if progress.done(state.agg(F.max(F.abs(F.col(value) - F.col(previous)) / F.col(value))).first()[0]):
            return state


def _race_entries(results: DataFrame) -> DataFrame:
    """Race rows with a position, once per (session, driver)."""
    return (results.filter((F.col("mode") == "Race") & F.col("position").isNotNull())
            .dropDuplicates([*SESSION_KEY, "driverid"])
            .select(*SESSION_KEY, "driverid", "position"))


def driver_beat_rank(results: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """PageRank over 'finished behind' edges between drivers in races.

    ``rank`` is the stationary rank (summing to 1); ``beaten`` is the total
    weight of edges into a driver: over all races, the number of drivers who
    finished behind them.
    """
    spark = results.sparkSession
    checkpoint_dir(spark)
    race = Window.partitionBy(*SESSION_KEY)
    entries = _race_entries(results).select(
        "*",
        (F.rank().over(race.orderBy("position")) - 1).alias("ahead"),
        (F.rank().over(race.orderBy(F.desc("position"))) - 1).alias("behind"))
    weights = entries.groupBy("driverid").agg(
        F.sum("ahead").alias("out_weight"), F.sum("behind").alias("beaten"))
    n = weights.count()
    if n == 0:
        return weights.select("driverid", F.lit(0.0).alias("rank"), F.col("beaten").cast("long"))
    entries = (entries.select(*SESSION_KEY, "driverid", "position")
               .join(weights.select("driverid", "out_weight"), "driverid").checkpoint())
    ranks = weights.select("driverid", F.lit(1.0 / n).alias("rank"), "out_weight").checkpoint()
    asc = race.orderBy("position").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def step(state: DataFrame) -> DataFrame:
        dangling = state.filter(F.col("out_weight") == 0).agg(F.sum("rank")).scalar()
        share = entries.join(state.select("driverid", "rank"), "driverid").select(
            *SESSION_KEY, "driverid", "position",
            F.when(F.col("out_weight") > 0, F.col("rank") / F.col("out_weight"))
            .otherwise(F.lit(0.0)).alias("c"))
        # rank flowing into a driver from those who finished strictly behind in the same race
        inflow = share.select(
            "driverid",
            (F.sum("c").over(race) - F.sum("c").over(asc)).alias("flow"))
        incoming = inflow.groupBy("driverid").agg(F.sum("flow").alias("flow"))
        return (state.join(incoming, "driverid", "left")
                .select("driverid", "out_weight", F.col("rank").alias("prev_rank"),
                        (F.lit((1 - damping) / n)
                         + damping * (F.coalesce(F.col("flow"), F.lit(0.0))
                                      + F.coalesce(dangling, F.lit(0.0)) / n)).alias("rank")))

    ranks = _iterate(ranks, lambda state: step(state.select("driverid", "rank", "out_weight")),
                     "rank", "prev_rank", tolerance)
    return (ranks.join(weights.select("driverid", "beaten"), "driverid")
            .select("driverid", "rank", F.col("beaten").cast("long")))


def driver_strength_ratings(results: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Plackett-Luce strengths of drivers fitted to every race's finishing order.

    A race with finishing order p1, p2, ..., pn has probability
    prod_t g[p_t] / sum_{s>=t} g[p_s]. The strengths g are fitted with the
    minorise-maximise iteration for this model (Hunter, 2004),
    g_i <- wins_i / sum over races and stages t up to i's place of
    1 / sum_{s>=t} g, with one virtual win and one virtual loss against a
    reference driver of strength 1 so that every strength is finite. Within a
    race the stage sums are suffix sums over the finishing order and a
    driver's denominator is a prefix sum of their inverses, both windows over
    the race, so no pairs of drivers are built. Drivers finishing on the same
    place are ordered by driverid. Strengths are reported scaled to a
    geometric mean of 1, with their natural logarithm and the races counted.

    Plain steps converge slowly, so every two of them are extrapolated along
    their common direction (squared extrapolation on the log scale), which
    reaches the same fixed point in a fraction of the steps. The fit ends when a plain
    step changes no strength by more than ``tolerance``.
    """
    spark = results.sparkSession
    checkpoint_dir(spark)
    race = Window.partitionBy(*SESSION_KEY)
    ordered = race.orderBy("position", "driverid")
    entries = _race_entries(results).select(
        *SESSION_KEY, "driverid",
        F.row_number().over(ordered).alias("place"),
        F.count(F.lit(1)).over(race).alias("n"))
    # a stage is won by the driver placed at it; the last place wins no stage
    wins = entries.groupBy("driverid").agg(
        F.count_if(F.col("place") < F.col("n")).alias("wins"),
        F.count(F.lit(1)).alias("races"))
    entries = entries.checkpoint()
    strength = wins.select("driverid", F.lit(1.0).alias("g"), "wins", "races").checkpoint()
    suffix = race.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow)
    prefix = race.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def step(state: DataFrame) -> DataFrame:
        staged = entries.join(state.select("driverid", "g"), "driverid")
        inv = staged.select(
            *SESSION_KEY, "driverid", "place",
            F.when(F.col("place") < F.col("n"), 1.0 / F.sum("g").over(suffix))
            .otherwise(F.lit(0.0)).alias("inv"))
        denom = (inv.select("driverid", F.sum("inv").over(prefix).alias("d"))
                 .groupBy("driverid").agg(F.sum("d").alias("d")))
        return (state.join(denom, "driverid", "left")
                .select("driverid", "wins", "races", F.col("g").alias("g_prev"),
                        ((F.col("wins") + 1)
                         / (F.coalesce(F.col("d"), F.lit(0.0)) + 2.0 / (F.col("g") + 1.0)))
                        .alias("g")))

    progress, longest = _Progress(tolerance), 4.0
    while True:
        once = _stored(step(strength).withColumnRenamed("g_prev", "g0"))
        if progress.done(once.agg(F.max(F.abs(F.col("g") - F.col("g0")) / F.col("g"))).first()[0]):
            strength = once
            break
        twice = _stored(step(once.select("driverid", "wins", "races", "g"))
                        .join(once.select("driverid", "g0"), "driverid")
                        .withColumn("r", F.log("g_prev") - F.log("g0"))
                        .withColumn("v", F.log("g") - F.log("g_prev") - F.col("r")))
        first, turn = twice.agg(F.sum(F.col("r") ** 2), F.sum(F.col("v") ** 2)).first()
        reach = min(longest, max(1.0, math.sqrt(first / turn) if turn else 1.0))
        longest = 4 * longest if reach == longest else longest
        strength = twice.select("driverid", "wins", "races", F.exp(
            F.log("g0") + 2 * reach * F.col("r") + reach**2 * F.col("v")).alias("g"))
    log_mean = strength.agg(F.avg(F.log("g"))).scalar()
    return strength.select(
        "driverid", F.exp(F.log("g") - log_mean).alias("strength"),
        (F.log("g") - log_mean).alias("log_strength"), F.col("races").cast("long"))
