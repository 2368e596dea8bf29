"""Driver and car: whose share of a race result is whose."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.fits import fit
from pitwall.schemas import SESSION_KEY

CAR = ["series", "season", "teamid"]


def race_scores(results: DataFrame) -> DataFrame:
    """Per race and classified driver, the share of rivals beaten minus the share lost to: 1 for first, -1 for last."""
    race = Window.partitionBy(*SESSION_KEY)
    ahead = F.rank().over(race.orderBy("position"))
    behind = F.rank().over(race.orderBy(F.desc("position")))
    return (results.filter((F.col("mode") == "Race") & F.col("position").isNotNull())
            .select(*SESSION_KEY, "driverid", "teamid", "position")
            .dropDuplicates([*SESSION_KEY, "driverid"])
            .withColumn("field", F.count(F.lit(1)).over(race)).filter("field > 1")
            .select(*CAR, "driverid", ((behind - ahead) / (F.col("field") - 1)).alias("score")))


def driver_car_effects(results: DataFrame) -> DataFrame:
    """One effect per driver, over all seasons, and one per car of a team and season.

    Both are the coefficients of a ridge regression of the race scores on who drove and in
    which car, with a penalty of 1 per squared effect. Races are first averaged per driver and car, which leaves
    the solution as it is, and Spark fits the sparse rows. The driver program holds one
    number per driver and car.
    """
    pairs = (race_scores(results).groupBy("driverid", *CAR)
             .agg(F.count(F.lit(1)).alias("races"), F.avg("score").alias("mean_result"))
             .withColumn("car", F.to_json(F.struct(*CAR))).checkpoint())
    result = array_to_vector(F.array("mean_result"))
    total, spread = pairs.agg(F.sum("races"), Summarizer.std(result, F.col("races").cast("double"))).first()
    if not total or not spread[0]:
        return pairs.select("driverid", *CAR, "races", "mean_result", F.lit(0.0).alias("driver_effect"),
                            F.lit(0.0).alias("car_effect"))
    # the regression minimises the mean squared error and divides the penalty by the label's deviation
    fitted = fit([
        StringIndexer(inputCols=["driverid", "car"], outputCols=["driver_index", "car_index"]),
        OneHotEncoder(inputCols=["driver_index", "car_index"], outputCols=["drivers", "cars"], dropLast=False),
        VectorAssembler(inputCols=["drivers", "cars"], outputCol="entry"),
        LinearRegression(featuresCol="entry", labelCol="mean_result", weightCol="races", fitIntercept=False,
                         standardization=False, regParam=float(spread[0]) / total, solver="l-bfgs", tol=1e-15, maxIter=10_000),
    ], pairs)
    drivers, cars = fitted.stages[0].labelsArray
    effects = fitted.stages[-1].coefficients.toArray()
    spark = results.sparkSession
    by_driver = spark.createDataFrame(pd.DataFrame({"driverid": drivers, "driver_effect": effects[:len(drivers)]}))
    by_car = spark.createDataFrame(pd.DataFrame({"car": cars, "car_effect": effects[len(drivers):]}))
    return (pairs.join(by_driver, "driverid").join(by_car, "car")
            .select("driverid", *CAR, "races", "mean_result", "driver_effect", "car_effect"))
