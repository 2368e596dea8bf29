"""Which sessions a collection run requests, finds and keeps.

A collection run walks each series and chosen season through rounds 1 to 29
and, within a round, the requested mode codes in list order. The walk of a
season stops at the first round whose race (mode ``R``) has no data: later
rounds are dropped and that round keeps only sessions of modes listed before
``R``. Without ``R`` in the list there is no cutoff.

The walk is expressed set-wise: the grid of requested sessions is generated
with ``sequence``/``posexplode`` per (series, season), the stopping round of
each season is a grouped minimum over the races that are absent, and the
kept sessions are a join against that per-season table (one row per series and
season, which the adaptive planner broadcasts when its measured size allows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.keys import landed_path
from pitwall.operators.enrich import ENRICHED_LAPS_SQL, with_enriched
from pitwall.schemas import SESSION_KEY

DEFAULT_SEASONS = (2021, 2025)
DEFAULT_MODES = ("R", "S")
MAX_ROUND = 29
RACE = "R"


def chosen_seasons(seasons: Sequence[int] | None = None,
                   season_range: tuple[int, int] | None = None):
    """A predicate on ``season``: the list if given, else the inclusive range, else 2021..2025."""
    if seasons is not None:
        return F.col("season").isin(list(seasons)) if seasons else F.lit(False)
    start, stop = season_range if season_range is not None else DEFAULT_SEASONS
    return F.col("season").between(start, stop)


def select_sessions(race_sessions: DataFrame, seasons: Sequence[int] | None = None,
                    season_range: tuple[int, int] | None = None,
                    modes: Sequence[str] = DEFAULT_MODES) -> DataFrame:
    """Distinct scheduled session keys of the chosen seasons and listed mode codes."""
    return (race_sessions
            .filter(chosen_seasons(seasons, season_range) & F.col("mode_code").isin(list(modes)))
            .select(*SESSION_KEY).distinct())


def _mode_positions(modes: Sequence[str]) -> DataFrame:
    """Column expression exploding the mode list into (mode_index, mode_code)."""
    return F.posexplode(F.array(*[F.lit(m) for m in modes]))


def session_grid(race_sessions: DataFrame, seasons: Sequence[int] | None = None,
                 season_range: tuple[int, int] | None = None,
                 modes: Sequence[str] = DEFAULT_MODES) -> DataFrame:
    """Every requested session: series and chosen season x rounds 1..29 x modes in list order."""
    n_modes = len(modes)
    series_seasons = (race_sessions.filter(chosen_seasons(seasons, season_range))
                      .select("series", "season").distinct())
    rounds = series_seasons.select(
        "series", "season", F.explode(F.sequence(F.lit(1), F.lit(MAX_ROUND))).alias("roundnumber"))
    grid = rounds.select("series", "season", "roundnumber",
                         _mode_positions(modes).alias("mode_index", "mode_code"))
    return grid.select(
        "series", "season", "roundnumber", "mode_code",
        ((F.col("roundnumber") - 1) * n_modes + F.col("mode_index") + 1).cast("int")
        .alias("request_order"))


def nonempty_sessions(race_sessions: DataFrame, enriched: DataFrame) -> DataFrame:
    """Scheduled sessions with current results, and their row counts."""
    scheduled = race_sessions.select(*SESSION_KEY).distinct()
    counts = enriched.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(scheduled, SESSION_KEY, "left_semi").select(*SESSION_KEY, "row_count")


def _cutoff_rounds(present: DataFrame, scope: DataFrame) -> DataFrame:
    """Per (series, season) of ``scope``: g, the first round 1..29 whose race is absent, or NULL."""
    races = (present.filter(F.col("mode_code") == RACE)
             .select("series", "season", "roundnumber").distinct())
    walk = scope.select("series", "season",
                        F.explode(F.sequence(F.lit(1), F.lit(MAX_ROUND))).alias("roundnumber"))
    missing = walk.join(races, ["series", "season", "roundnumber"], "left_anti")
    firsts = missing.groupBy("series", "season").agg(F.min("roundnumber").alias("cutoff_round"))
    return scope.join(firsts, ["series", "season"], "left")


def _kept(sessions: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Rows of ``sessions`` (with cutoff_round) that the walk reaches and keeps."""
    order = F.array_position(F.array(*[F.lit(m) for m in modes]), F.col("mode_code"))
    in_walk = F.col("mode_code").isin(list(modes)) & F.col("roundnumber").between(1, MAX_ROUND)
    if RACE not in modes:
        return sessions.filter(in_walk)
    race_pos = list(modes).index(RACE) + 1
    reached = (F.col("cutoff_round").isNull()
               | (F.col("roundnumber") < F.col("cutoff_round"))
               | ((F.col("roundnumber") == F.col("cutoff_round")) & (order < race_pos)))
    return sessions.filter(in_walk & reached)


def season_cutoff(present: DataFrame, modes: Sequence[str] = DEFAULT_MODES) -> DataFrame:
    """Present sessions the season walk keeps, with each season's stopping round g.

    ``present`` holds the session keys that have data (one row per key).
    """
    keys = present.select(*SESSION_KEY).distinct()
    scope = keys.select("series", "season").distinct()
    if RACE in modes:
        cut = _cutoff_rounds(keys, scope)
    else:
        cut = scope.withColumn("cutoff_round", F.lit(None).cast("int"))
    joined = keys.join(cut, ["series", "season"])
    return _kept(joined, modes).select(*SESSION_KEY, F.col("cutoff_round").cast("int"))


def ingest_audit(grid: DataFrame, counts: DataFrame, modes: Sequence[str] = DEFAULT_MODES) -> DataFrame:
    """Outcome of each requested session: loaded, no_data, or after_cutoff.

    ``grid`` is :func:`session_grid`; ``counts`` has (key, row_count) for
    sessions with data.
    """
    rows = (grid.join(counts, SESSION_KEY, "left")
            .withColumn("row_count", F.coalesce(F.col("row_count"), F.lit(0)).cast("long")))
    scope = grid.select("series", "season").distinct()
    present = rows.filter(F.col("row_count") > 0).select(*SESSION_KEY)
    if RACE in modes:
        cut = _cutoff_rounds(present, scope)
        race_pos = list(modes).index(RACE) + 1
        order = F.array_position(F.array(*[F.lit(m) for m in modes]), F.col("mode_code"))
        after = (F.col("roundnumber") > F.col("cutoff_round")) | (
            (F.col("roundnumber") == F.col("cutoff_round")) & (order > race_pos))
        rows = rows.join(cut, ["series", "season"], "left")
    else:
        after = F.lit(False)
    outcome = (F.when(F.coalesce(after, F.lit(False)), "after_cutoff")
               .when(F.col("row_count") > 0, "loaded").otherwise("no_data"))
    return rows.select(*SESSION_KEY, "row_count", outcome.alias("outcome"))


_FILE_PATTERN = r"^(\d+)_(\d+)_([^.]+)\.parquet$"


def session_file_key(deliveries: DataFrame) -> DataFrame:
    """Key parsed from each landed file name, the name the declared key implies, and whether they agree."""
    parts = F.split(F.col("file_name"), "/")
    last = F.element_at(parts, -1)

    def grab(i: int):
        value = F.regexp_extract(last, _FILE_PATTERN, i)
        return F.when(value != "", value)

    file_series = F.element_at(parts, 1)
    file_season = grab(1).cast("int")
    file_round = grab(2).cast("int")
    file_mode = grab(3)
    expected = landed_path(F.col("series"), F.col("dataset"), F.col("season"),
                           F.col("roundnumber"), F.col("mode_code"))
    out = deliveries.select(
        "delivery_id", "dataset", "series", "season", "roundnumber", "mode_code",
        file_series.alias("file_series"), file_season.alias("file_season"),
        file_round.alias("file_round"), file_mode.alias("file_mode"),
        expected.alias("expected_name"))
    matches = F.coalesce(
        (F.col("file_series") == F.col("series")) & (F.col("file_season") == F.col("season"))
        & (F.col("file_round") == F.col("roundnumber")) & (F.col("file_mode") == F.col("mode_code")),
        F.lit(False))
    return out.select("delivery_id", "dataset", "file_series", "file_season", "file_round",
                      "file_mode", matches.alias("name_matches"), "expected_name")


# DuckDB statements over the landed tables stating what the session walks
# return with the default parameters (seasons 2021..2025, modes R then S).
SELECT_SESSIONS_SQL = """
SELECT DISTINCT series, season, roundnumber, mode_code FROM race_sessions
WHERE season BETWEEN 2021 AND 2025 AND mode_code IN ('R', 'S')
"""

SESSION_GRID_SQL = """
WITH ss AS (SELECT DISTINCT series, season FROM race_sessions WHERE season BETWEEN 2021 AND 2025)
SELECT ss.series, ss.season, CAST(t.r AS INTEGER) AS roundnumber, m.mode_code,
       CAST((t.r - 1) * 2 + m.idx AS INTEGER) AS request_order
FROM ss, generate_series(1, 29) t(r), (VALUES ('R', 1), ('S', 2)) m(mode_code, idx)
"""

NONEMPTY_SESSIONS_SQL = with_enriched("""
SELECT series, season, roundnumber, mode_code, count(*) AS row_count FROM enriched e
WHERE EXISTS (SELECT 1 FROM race_sessions s WHERE s.series = e.series AND s.season = e.season
              AND s.roundnumber = e.roundnumber AND s.mode_code = e.mode_code)
GROUP BY series, season, roundnumber, mode_code
""")

_CUTOFF_CTES = """
, ss AS (SELECT DISTINCT series, season FROM present)
, g AS (
  SELECT ss.series, ss.season, min(t.r) AS g
  FROM ss, generate_series(1, 29) t(r)
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.series = ss.series AND p.season = ss.season
                    AND p.roundnumber = t.r AND p.mode_code = 'R')
  GROUP BY ss.series, ss.season
)
"""

SEASON_CUTOFF_SQL = with_enriched("""
, present AS (SELECT DISTINCT series, season, roundnumber, mode_code FROM enriched)
""" + _CUTOFF_CTES + """
SELECT p.series, p.season, p.roundnumber, p.mode_code, CAST(g.g AS INTEGER) AS cutoff_round
FROM present p LEFT JOIN g ON p.series = g.series AND p.season = g.season
WHERE p.mode_code IN ('R', 'S') AND p.roundnumber BETWEEN 1 AND 29
  AND (g.g IS NULL OR p.roundnumber < g.g)
""")

INGEST_AUDIT_SQL = with_enriched("""
, grid AS (""" + SESSION_GRID_SQL + """)
, counts AS (SELECT series, season, roundnumber, mode_code, count(*) AS row_count
             FROM enriched GROUP BY series, season, roundnumber, mode_code)
, present AS (SELECT c.* FROM counts c JOIN grid USING (series, season, roundnumber, mode_code))
, ss AS (SELECT DISTINCT series, season FROM grid)
, g AS (
  SELECT ss.series, ss.season, min(t.r) AS g
  FROM ss, generate_series(1, 29) t(r)
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.series = ss.series AND p.season = ss.season
                    AND p.roundnumber = t.r AND p.mode_code = 'R')
  GROUP BY ss.series, ss.season
)
SELECT gr.series, gr.season, gr.roundnumber, gr.mode_code,
       CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count,
       CASE WHEN gr.roundnumber > g.g OR (gr.roundnumber = g.g AND gr.mode_code = 'S')
            THEN 'after_cutoff'
            WHEN coalesce(c.row_count, 0) > 0 THEN 'loaded' ELSE 'no_data' END AS outcome
FROM grid gr
LEFT JOIN counts c USING (series, season, roundnumber, mode_code)
LEFT JOIN g ON gr.series = g.series AND gr.season = g.season
""")


def collect_sql(season_filter: str) -> str:
    """DuckDB statement over view ``enriched`` for a collection run with modes R then S."""
    return f"""
, chosen AS (SELECT * FROM enriched WHERE {season_filter} AND mode_code IN ('R', 'S')
             AND roundnumber BETWEEN 1 AND 29)
, present AS (SELECT DISTINCT series, season, roundnumber, mode_code FROM chosen)
{_CUTOFF_CTES}
SELECT c.* FROM chosen c LEFT JOIN g ON c.series = g.series AND c.season = g.season
WHERE g.g IS NULL OR c.roundnumber < g.g
"""


COLLECT_RESULTS_SQL = with_enriched(collect_sql("season BETWEEN 2021 AND 2025"))

SESSION_FILE_KEY_SQL = r"""
SELECT delivery_id, dataset,
  split_part(file_name, '/', 1) AS file_series,
  TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]+$'),
           '^(\d+)_(\d+)_([^.]+)\.parquet$', 1), '') AS INTEGER) AS file_season,
  TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]+$'),
           '^(\d+)_(\d+)_([^.]+)\.parquet$', 2), '') AS INTEGER) AS file_round,
  NULLIF(regexp_extract(regexp_extract(file_name, '[^/]+$'),
         '^(\d+)_(\d+)_([^.]+)\.parquet$', 3), '') AS file_mode,
  coalesce(file_series = series AND file_season = season AND file_round = roundnumber
           AND file_mode = mode_code, false) AS name_matches,
  series || '/' || CASE WHEN dataset = 'laps' THEN 'laps/' ELSE '' END
    || season || '_' || lpad(CAST(roundnumber AS VARCHAR), 2, '0') || '_' || mode_code
    || '.parquet' AS expected_name
FROM deliveries
"""

# DuckDB statement for collect_laps with default parameters: the walk stops at
# the first race without laps.
COLLECT_LAPS_SQL = ("WITH enriched AS (" + ENRICHED_LAPS_SQL + ")\n"
                    + collect_sql("season BETWEEN 2021 AND 2025"))



def refresh_season_sql(season: int) -> str:
    """DuckDB statement for one refresh cycle of ``season`` on an empty bronze."""
    return with_enriched(collect_sql(f"season = {season}"))


# DuckDB statement for refresh_current_season with season 2026 on an empty bronze.
REFRESH_CURRENT_SEASON_SQL = refresh_season_sql(2026)
