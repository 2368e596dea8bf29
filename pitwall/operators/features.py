"""The 42 career features of a driver.

Each feature is declared once as a combinable aggregate: a count of rows
meeting a condition, a sum of a value over rows meeting a condition, a mean
rounded to whole places or to hundredths, or the number of distinct calendar
years. Every kind is expressed through *partials* that add up across
partitions, days and window frames, so the same declaration builds

* the all-time table (``driver_features``: one grouped aggregate, partial then
  final, over all enriched result rows), and
* the point-in-time tables in :mod:`pitwall.operators.snapshots` (daily
  partials, then running sums over a per-driver window).

Conditions follow the original feature job literally, including its names
that mislead: a "pole" is a start from grid 3 or better, grid 0 included,
and the "top 5 classification" tests the grid, not the finish. ``R`` rows are
those whose mode is exactly ``'Race'`` and ``S`` rows exactly ``'Sprint'``;
other modes count only in unscoped features. A comparison with NULL is false.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.rounding import rounded_mean
from pitwall.operators.enrich import with_enriched

COUNT, SUM, MEAN, YEARS = "count", "sum", "mean", "years"
# Different years are counted as bits, so that they combine like sums. Years outside these 192 share the first or last bit.
FIRST_YEAR, YEAR_BITS, WORD = 1900, 192, 64


@dataclass(frozen=True)
class Feature:
    """One feature: its kind, family, and SQL text of its row condition and value."""
    name: str
    kind: str
    family: str
    condition: str | None = None
    value: str | None = None
    decimals: int = 0

    def partial_names(self) -> list[str]:
        """Names of the partials, in the order :meth:`partials` returns them."""
        if self.kind == COUNT:
            return [f"{self.name}__n"]
        if self.kind == YEARS:
            return [f"{self.name}__bits{word}" for word in range(YEAR_BITS // WORD)]
        if self.kind == SUM:
            return [f"{self.name}__s"]
        return [f"{self.name}__s2", f"{self.name}__n"]

    def partials(self) -> list[tuple[str, Column]]:
        """Name and per-row contribution of each partial; see :func:`combined`."""
        if self.kind == YEARS:
            bit = f"greatest(0, least({YEAR_BITS - 1}, year - {FIRST_YEAR}))"
            return [(name, F.expr(f"CASE WHEN year IS NOT NULL AND {bit} div {WORD} = {word}"
                                  f" THEN shiftleft(1L, {bit} % {WORD}) ELSE 0L END"))
                    for word, name in enumerate(self.partial_names())]
        cond = None if self.condition is None else F.expr(self.condition)
        if self.kind == COUNT:
            hit = F.lit(True) if cond is None else cond
            return [(f"{self.name}__n", F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("long"))]
        value = F.expr(self.value)
        v = value if cond is None else F.when(cond, value)
        if self.kind == SUM:
            return [(f"{self.name}__s", v)]
        if self.kind == MEAN:
            return [(f"{self.name}__s2", v * 2),
                    (f"{self.name}__n",
                     F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"))]
        raise ValueError(self.kind)

    def finish(self) -> Column:
        """The feature from its combined partials."""
        if self.kind == COUNT:
            return F.coalesce(F.col(f"{self.name}__n"), F.lit(0)).cast("long").alias(self.name)
        if self.kind == YEARS:
            years = [F.coalesce(F.bit_count(name), F.lit(0)) for name in self.partial_names()]
            return reduce(Column.__add__, years).cast("long").alias(self.name)
        if self.kind == SUM:
            return F.col(f"{self.name}__s").cast("double").alias(self.name)
        if self.kind == MEAN:
            n = F.coalesce(F.col(f"{self.name}__n"), F.lit(0))
            return rounded_mean(F.col(f"{self.name}__s2"), n, self.decimals).alias(self.name)
        raise ValueError(self.kind)


R = "mode = 'Race'"
S = "mode = 'Sprint'"


def _and(*conds: str) -> str:
    return " AND ".join(f"({c})" for c in conds)


def _count(name, family, *conds):
    return Feature(name, COUNT, family, _and(*conds) if conds else None)


FEATURES: list[Feature] = [
    _count("total_sessions", "participation"),
    _count("total_races", "participation", R),
    _count("total_sprints", "participation", S),
    _count("finished_races", "participation", "status = 'Finished'", R),
    _count("finished_sprints", "participation", "status = 'Finished'", S),
    _count("total_victories", "wins", "position = 1"),
    _count("race_victories_count", "wins", "position = 1", R),
    _count("sprint_victories_count", "wins", "position = 1", S),
    Feature("total_points", SUM, "points", None, "points"),
    Feature("total_race_points", SUM, "points", R, "points"),
    Feature("total_sprint_points", SUM, "points", S, "points"),
    _count("races_with_points", "points", "points >= 1", R),
    _count("sprints_with_points", "points", "points >= 1", S),
    _count("total_podiums", "podiums", "position <= 3"),
    _count("total_sprint_podiums", "podiums", "position <= 3", S),
    _count("total_race_podiums", "podiums", "position <= 3", R),
    _count("pole_positions_count", "grid", "gridposition <= 3"),
    _count("race_pole_positions_count", "grid", "gridposition IN (1, 2, 3)", R),
    _count("sprint_pole_positions_count", "grid", "gridposition IN (1, 2, 3)", S),
    _count("total_sessions_started_first", "grid", "gridposition = 1"),
    _count("total_races_started_first", "grid", "gridposition = 1", R),
    _count("total_sprint_started_first", "grid", "gridposition = 1", S),
    _count("race_top_5_classification_count", "grid", "gridposition <= 5", R),
    _count("sprint_top_5_classification_count", "grid", "gridposition <= 5", S),
    Feature("avg_gridposition", MEAN, "averages", None, "gridposition", 0),
    Feature("avg_race_gridposition", MEAN, "averages", R, "gridposition", 0),
    Feature("avg_sprint_gridposition", MEAN, "averages", S, "gridposition", 0),
    Feature("avg_finished_position", MEAN, "averages", None, "position", 0),
    Feature("avg_race_finished_position", MEAN, "averages", R, "position", 0),
    Feature("avg_sprint_finished_position", MEAN, "averages", S, "position", 0),
    _count("started_and_finished_first", "conversion", "position = 1", "gridposition = 1"),
    _count("started_poleposition_and_finished_first", "conversion", "position = 1",
           "gridposition <= 3"),
    _count("finished_position_negative", "places", "position > gridposition"),
    _count("race_finished_position_negative", "places", "position > gridposition", R),
    _count("sprint_finished_position_negative", "places", "position > gridposition", S),
    _count("sessions_with_overtake", "places", "position < gridposition"),
    _count("races_with_overtake", "places", "position < gridposition", R),
    _count("sprints_with_overtake", "places", "position < gridposition", S),
    Feature("avg_overtakes", MEAN, "places", None, "gridposition - position", 2),
    Feature("avg_race_overtakes", MEAN, "places", R, "gridposition - position", 2),
    Feature("avg_sprint_overtakes", MEAN, "places", S, "gridposition - position", 2),
    Feature("seasons_count", YEARS, "participation"),
]

FEATURE_NAMES = [f.name for f in FEATURES]
FAMILIES = ["participation", "wins", "points", "podiums", "grid", "averages", "conversion", "places"]


def row_partials(features: list[Feature] = FEATURES) -> list[Column]:
    """Per-row contributions of every partial."""
    return [expr.alias(name) for f in features for name, expr in f.partials()]


def partial_names(features: list[Feature] = FEATURES) -> list[str]:
    return [name for f in features for name in f.partial_names()]


def combined(name: str) -> Column:
    """The partials of one name put together, by an aggregate that also runs over windows."""
    return F.bit_or(name) if "__bits" in name else F.sum(name)


def finish_all(features: list[Feature] = FEATURES) -> list[Column]:
    return [f.finish() for f in features]


def family(name: str) -> list[Feature]:
    """Features of one family, in output order (seasons_count closes participation)."""
    chosen = [f for f in FEATURES if f.family == name]
    if name == "participation":
        chosen = [f for f in chosen if f.kind != YEARS] + [f for f in chosen if f.kind == YEARS]
    return chosen


def driver_features(results: DataFrame, features: list[Feature] = FEATURES) -> DataFrame:
    """One row per driverid with its all-time features over every enriched result row.

    A single hash aggregate (partial, then final after the shuffle on
    driverid); a driver holding a large share of the rows costs nothing extra
    because map-side combining leaves one row per driver and task.
    """
    return (results.select("driverid", *row_partials(features)).groupBy("driverid")
            .agg(*[combined(name).alias(name) for name in partial_names(features)])
            .select("driverid", *finish_all(features)))


def features_family(results: DataFrame, name: str) -> DataFrame:
    """The columns of one feature family per driver."""
    return driver_features(results, family(name))


def _mean_sql(value: str, cond: str | None, decimals: int) -> str:
    v = value if cond is None else f"CASE WHEN {cond} THEN {value} END"
    s, n = f"sum(CAST(2 * ({v}) AS BIGINT))", f"count({v})"
    scale = 10 ** decimals
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((({scale} * abs({s})) + {n}) // (2 * {n}))"
            f" AS DOUBLE) / {scale} + 0.0 END")


def features_sql(source: str, group_cols: str) -> str:
    """DuckDB aggregate of the 42 features over ``source`` grouped by ``group_cols``.

    Written apart from the DataFrame declarations above so that the tests
    compare two independent statements of the same features.
    """
    return f"""
SELECT {group_cols},
  count(*) AS total_sessions,
  count(*) FILTER (WHERE mode = 'Race') AS total_races,
  count(*) FILTER (WHERE mode = 'Sprint') AS total_sprints,
  count(*) FILTER (WHERE status = 'Finished' AND mode = 'Race') AS finished_races,
  count(*) FILTER (WHERE status = 'Finished' AND mode = 'Sprint') AS finished_sprints,
  count(*) FILTER (WHERE position = 1) AS total_victories,
  count(*) FILTER (WHERE position = 1 AND mode = 'Race') AS race_victories_count,
  count(*) FILTER (WHERE position = 1 AND mode = 'Sprint') AS sprint_victories_count,
  sum(points) AS total_points,
  sum(points) FILTER (WHERE mode = 'Race') AS total_race_points,
  sum(points) FILTER (WHERE mode = 'Sprint') AS total_sprint_points,
  count(*) FILTER (WHERE points >= 1 AND mode = 'Race') AS races_with_points,
  count(*) FILTER (WHERE points >= 1 AND mode = 'Sprint') AS sprints_with_points,
  count(*) FILTER (WHERE position <= 3) AS total_podiums,
  count(*) FILTER (WHERE position <= 3 AND mode = 'Sprint') AS total_sprint_podiums,
  count(*) FILTER (WHERE position <= 3 AND mode = 'Race') AS total_race_podiums,
  count(*) FILTER (WHERE gridposition <= 3) AS pole_positions_count,
  count(*) FILTER (WHERE gridposition IN (1, 2, 3) AND mode = 'Race') AS race_pole_positions_count,
  count(*) FILTER (WHERE gridposition IN (1, 2, 3) AND mode = 'Sprint') AS sprint_pole_positions_count,
  count(*) FILTER (WHERE gridposition = 1) AS total_sessions_started_first,
  count(*) FILTER (WHERE gridposition = 1 AND mode = 'Race') AS total_races_started_first,
  count(*) FILTER (WHERE gridposition = 1 AND mode = 'Sprint') AS total_sprint_started_first,
  count(*) FILTER (WHERE gridposition <= 5 AND mode = 'Race') AS race_top_5_classification_count,
  count(*) FILTER (WHERE gridposition <= 5 AND mode = 'Sprint') AS sprint_top_5_classification_count,
  {_mean_sql("gridposition", None, 0)} AS avg_gridposition,
  {_mean_sql("gridposition", "mode = 'Race'", 0)} AS avg_race_gridposition,
  {_mean_sql("gridposition", "mode = 'Sprint'", 0)} AS avg_sprint_gridposition,
  {_mean_sql("position", None, 0)} AS avg_finished_position,
  {_mean_sql("position", "mode = 'Race'", 0)} AS avg_race_finished_position,
  {_mean_sql("position", "mode = 'Sprint'", 0)} AS avg_sprint_finished_position,
  count(*) FILTER (WHERE position = 1 AND gridposition = 1) AS started_and_finished_first,
  count(*) FILTER (WHERE position = 1 AND gridposition <= 3) AS started_poleposition_and_finished_first,
  count(*) FILTER (WHERE position > gridposition) AS finished_position_negative,
  count(*) FILTER (WHERE position > gridposition AND mode = 'Race') AS race_finished_position_negative,
  count(*) FILTER (WHERE position > gridposition AND mode = 'Sprint') AS sprint_finished_position_negative,
  count(*) FILTER (WHERE position < gridposition) AS sessions_with_overtake,
  count(*) FILTER (WHERE position < gridposition AND mode = 'Race') AS races_with_overtake,
  count(*) FILTER (WHERE position < gridposition AND mode = 'Sprint') AS sprints_with_overtake,
  {_mean_sql("gridposition - position", None, 2)} AS avg_overtakes,
  {_mean_sql("gridposition - position", "mode = 'Race'", 2)} AS avg_race_overtakes,
  {_mean_sql("gridposition - position", "mode = 'Sprint'", 2)} AS avg_sprint_overtakes,
  count(DISTINCT year) AS seasons_count
FROM {source}
GROUP BY {group_cols}
"""


# DuckDB statement over the landed tables: the all-time features per driver.
DRIVER_FEATURES_SQL = with_enriched(features_sql("enriched", "driverid"))


def family_sql(name: str) -> str:
    """DuckDB statement for one feature family per driver."""
    cols = ", ".join(f.name for f in family(name))
    return f"SELECT driverid, {cols} FROM ({DRIVER_FEATURES_SQL})"

