"""Predict delays with Spark MLlib.

``late_departure_classifier`` predicts late departures from what is known
before them: carrier, origin, destination, month, day of week, day of month,
scheduled elapsed time and distance. The label is the reporting model's late
flag (``dep_delay`` above 0).

``arrival_delay_forecast`` predicts at takeoff how late a flight will arrive,
from its departure delay, taxi time, scheduled time and distance.

Training runs as distributed MLlib stages; evaluation is a Spark aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import tables
from contrail.plans.gold import flights_late_binary
from contrail.plans.schemas import SILVER_COLUMNS
from contrail.session import pin

CATEGORICAL = ["op_unique_carrier", "origin_airport_id", "dest_airport_id"]
NUMERIC = ["crs_elapsed_time", "distance"]
CALENDAR = ["month", "weekday", "day_of_month"]
HOLDOUT = 0.2
SEED = 20240101

KNOWN_AT_TAKEOFF = ["dep_delay", "taxi_out", "crs_elapsed_time", "distance"]
FORECAST_DAYS = 30


def schedule_features(facts: DataFrame, *keep: Column) -> DataFrame:
    """Label and raw features; a missing number becomes 0 with a missing flag."""
    labelled = flights_late_binary(facts)
    return labelled.select(
        *keep, F.col("is_late").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        F.month("fl_date").cast("double").alias("month"),
        (F.weekday("fl_date") + 1).cast("double").alias("weekday"),
        F.dayofmonth("fl_date").cast("double").alias("day_of_month"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC],
    )


def classifier_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    calendar = OneHotEncoder(inputCols=CALENDAR, outputCols=[f"{c}_vec" for c in CALENDAR], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL + CALENDAR] + NUMERIC + [f"{c}_missing" for c in NUMERIC],
        outputCol="features")
    model = LogisticRegression(maxIter=max_iter, regParam=reg, standardization=True)
    return Pipeline(stages=[indexer, encoder, calendar, assembler, model])


def late_departure_classifier(facts: DataFrame, holdout: float = HOLDOUT, seed: int = SEED) -> DataFrame:
    """Train, then report per split: rows, late share, accuracy, baseline and ROC area.

    A hash of the flight's values splits the rows, so repeats of a flight fall
    into the same split. ``baseline_accuracy`` is the accuracy of always
    predicting the training split's majority class, the bar the model has to clear.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *SILVER_COLUMNS), F.lit(10_000))
    rows = schedule_features(facts, F.when(draw < holdout * 10_000, "test").otherwise("train").alias("split"))
    model = classifier_pipeline().fit(rows.filter("split = 'train'"))
    scored = pin(model.transform(rows).select("split", "label", "prediction", "rawPrediction"))
    late = scored.groupBy("split").agg(F.avg("label")).collect()  # one row per split
    majority = float(dict(map(tuple, late)).get("train", 0.0) >= 0.5)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    area = {split: evaluator.evaluate(scored.filter(F.col("split") == split)) for split, _ in late}
    area_of = F.create_map(*(F.lit(x) for pair in area.items() for x in pair))
    return scored.groupBy("split").agg(
        F.count("*").alias("flights"),
        F.avg("label").alias("late_share"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == majority).cast("double")).alias("baseline_accuracy"),
    ).withColumn("area_under_roc", area_of[F.col("split")])


def arrival_delay_forecast(facts: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast the arrival delay of the last ``days`` days of flights from all earlier ones.

    Returns ``(id, arr_delay, forecast)``, one row per later flight. A missing
    value counts as 0, with a feature of its own that says so. Raises
    ``ValueError`` when no earlier flight has an arrival delay.
    """
    last = facts.agg(F.date_sub(F.max("fl_date"), days)).first()[0]
    known = facts.select("id", "fl_date", "arr_delay",
                         *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in KNOWN_AT_TAKEOFF),
                         *(F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in KNOWN_AT_TAKEOFF))
    assembler = VectorAssembler(inputCols=[c + end for end in ("", "_missing") for c in KNOWN_AT_TAKEOFF],
                                outputCol="features")
    earlier = known.filter((F.col("fl_date") <= F.lit(last)) & F.col("arr_delay").isNotNull())
    if earlier.isEmpty():
        raise ValueError("no earlier flight with an arrival delay to learn from")
    model = LinearRegression(labelCol="arr_delay", predictionCol="forecast", solver="normal").fit(
        assembler.transform(earlier))
    return model.transform(assembler.transform(known.filter(F.col("fl_date") > F.lit(last)))) \
        .select("id", "arr_delay", "forecast")


def run_late_departure_classifier(spark: SparkSession, root: str) -> DataFrame:
    return late_departure_classifier(tables.flight_facts(spark, root))


def run_arrival_delay_forecast(spark: SparkSession, root: str) -> DataFrame:
    return arrival_delay_forecast(tables.flight_facts(spark, root))
