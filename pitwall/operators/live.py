"""Podium chances during a race, lap by lap.

A logistic regression learns from every lap of earlier races how a car's place, grid place and past
results turn into a podium as the race goes on. What it knows at a lap is the race up to that
lap, the entry list, and earlier days.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.fits import fit
from pitwall.operators.laps import CAR, LAP, laps_once
from pitwall.operators.models import PodiumModel, rate, save_with_auc, split_by_race_day
from pitwall.operators.snapshots import training_set_asof
from pitwall.schemas import SESSION_KEY

# Known before the race, and known at a lap.
_BEFORE = ["grid", "grid_share", "podium_rate", "points_rate", "finish_rate", "past_place", "newcomer"]
_DURING = ["place", "place_share", "in_front", "gained", "stops"]


def _entrants(results: DataFrame) -> DataFrame:
    """One row per car of a race: its grid place, the size of the field, its driver's record and the outcome."""
    races = results.filter(F.col("mode_code") == "R")
    entry = F.struct("driverid", "position", "gridposition")
    field = F.count(F.lit(1)).over(Window.partitionBy(*SESSION_KEY))
    cars = (races.groupBy(*CAR).agg(F.min(entry).alias("entry")).withColumn("field", field)
            .select(*CAR, "entry.*", "field"))
    record = training_set_asof(results).select(
        *SESSION_KEY, "driverid", "race_day",
        rate("total_race_podiums", "total_races").alias("podium_rate"),
        rate("total_race_points", "total_races").alias("points_rate"),
        rate("finished_races", "total_races").alias("finish_rate"),
        F.col("avg_race_finished_position").alias("past_place"),
        (F.coalesce("total_races", F.lit(0)) == 0).cast("double").alias("newcomer"))
    # a start from the pit lane (0) or without a place is one from behind the field
    grid = F.when(F.col("gridposition") > 0, F.col("gridposition")).otherwise(F.col("field") + 1)
    return (cars.join(record, [*SESSION_KEY, "driverid"])
            .select(*CAR, "race_day", "field", F.log(grid).alias("grid"), (grid / F.col("field")).alias("grid_share"),
                    grid.alias("start"), "podium_rate", "points_rate", "finish_rate",
                    (F.coalesce("past_place", F.col("field") / 2) / F.col("field")).alias("past_place"), "newcomer",
                    F.coalesce(F.col("position") <= 3, F.lit(False)).cast("double").alias("label")))


def race_states(laps: DataFrame, results: DataFrame) -> DataFrame:
    """One row per car and lap of every race, with what is known at that lap and whether the car ended on the podium.

    A lap without a running place has the car's last known one, at first that of the grid.
    """
    so_far = Window.partitionBy(*CAR).orderBy("lapnumber").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = laps_once(laps.filter(F.col("mode_code") == "R"), ["position", "pitintime_ms"]).select(
        *LAP, F.last("position", ignorenulls=True).over(so_far).alias("running"),
        F.count("pitintime_ms").over(so_far).cast("double").alias("stops"))
    place = F.coalesce("running", "start")
    return (running.join(_entrants(results), CAR)
            .select(*LAP, "race_day", "label", *_BEFORE, F.log(place).alias("place"),
                    (place / F.col("field")).alias("place_share"), (place <= 3).cast("double").alias("in_front"),
                    (F.col("start") - place).alias("gained"), "stops"))


def _race_length(states: DataFrame) -> DataFrame:
    """Mean number of laps of a race, per series and (null) over all."""
    lengths = states.groupBy(*SESSION_KEY).agg(F.max("lapnumber").alias("laps"))
    return lengths.rollup("series").agg(F.avg("laps").alias("expected"))


def _inputs(states: DataFrame, lengths: DataFrame) -> tuple[DataFrame, list[str]]:
    """The model's columns: everything known, on its own and growing with the distance covered."""
    overall = lengths.filter("series is null").select(F.col("expected").alias("usual"))
    of_series = lengths.filter("series is not null")
    covered: Column = F.least(F.col("lapnumber") / F.coalesce("expected", "usual"), F.lit(1.0))
    known = [*_BEFORE, *_DURING]
    rows = (states.join(of_series, "series", "left").join(F.broadcast(overall))
            .withColumn("covered", covered)
            .withColumns({f"late_{name}": F.col(name) * F.col("covered") for name in known}))
    return rows, [*known, "covered", *[f"late_{name}" for name in known]]


def live_podium_model(laps: DataFrame, results: DataFrame, model_path: str | None = None) -> PodiumModel:
    """Fit on the laps of earlier race days; score every lap of the latest 20% of them.

    The model and its test AUC are saved under ``model_path``. Chances are rounded to six decimals, so the
    order in which Spark adds numbers doesn't show. Without earlier days to learn from,
    every car has the same chance, and the AUC is 0.5.
    """
    states = race_states(laps, results).checkpoint()
    train, test = split_by_race_day(states)
    if train.isEmpty():
        even = F.round(F.least(F.lit(1.0), F.lit(3.0) / F.count(F.lit(1)).over(
            Window.partitionBy(*SESSION_KEY, "lapnumber"))), 6)
        return PodiumModel(None, test.select(*LAP[:4], "lapnumber", "drivernumber", even.alias("p_podium")), 0.5)
    lengths = _race_length(train).checkpoint()
    rows, columns = _inputs(train, lengths)
    fitted = fit([
        VectorAssembler(inputCols=columns, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=500),
    ], rows)
    scored = fitted.transform(_inputs(test, lengths)[0]).select(
        *SESSION_KEY, "lapnumber", "drivernumber", "label",
        F.round(vector_to_array("probability")[1], 6).alias("p_podium")).checkpoint()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_podium").evaluate(scored)
    if model_path:
        save_with_auc(fitted, auc, model_path, results.sparkSession)
        lengths.write.parquet(f"{model_path}/race_lengths")
    return PodiumModel(fitted, scored.drop("label"), auc)
