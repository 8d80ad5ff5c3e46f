"""Delay classifier: will a flight arrive more than 15 minutes late?

Trained with Spark ML on facts known before departure only (airports, carrier,
flight number, calendar, scheduled times, planned duration and distance); actual
times, delays, causes, cancellations and diversions are never features.  Flights
dated before the split date train the model, the rest test it.  The fitted
pipeline is saved and every test flight is scored and stored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning
from tarmac.operators.delays import DELAY_THRESHOLD
from tarmac.sources import tables
from tarmac.sources.workdir import job_folder

SPLIT_DATE = "2026-10-01"

CATEGORICAL = ["ORIGIN", "DEST", "OP_CARRIER"]
HOURS = ["dep_hour", "arr_hour", "weekday"]
NUMERIC = ["CRS_ELAPSED_TIME", "DISTANCE", "OP_CARRIER_FL_NUM"]


def schedule_features(clean: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Label and pre-departure facts of each clean flight with a date."""
    return clean.where(F.col("FL_DATE").isNotNull()).select(
        "FL_DATE",
        *CATEGORICAL,
        F.pmod(F.floor(F.col("CRS_DEP_TIME") / 100), F.lit(24)).cast("double").alias("dep_hour"),
        F.pmod(F.floor(F.col("CRS_ARR_TIME") / 100), F.lit(24)).cast("double").alias("arr_hour"),
        (F.dayofweek("FL_DATE") - 1).cast("double").alias("weekday"),
        F.col("CRS_ELAPSED_TIME").cast("double").alias("CRS_ELAPSED_TIME"),
        F.col("DISTANCE").cast("double").alias("DISTANCE"),
        F.col("OP_CARRIER_FL_NUM").cast("double").alias("OP_CARRIER_FL_NUM"),
        (F.col("ARR_DELAY") > F.lit(threshold)).cast("double").alias("label"),
    )


def classifier_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL] + HOURS,
        outputCols=[f"{c}_vec" for c in CATEGORICAL + HOURS],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    numeric = VectorAssembler(inputCols=[f"{c}_imp" for c in NUMERIC], outputCol="numeric_raw")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL + HOURS] + ["numeric"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, imputer, numeric, scaler, features, model])


def train_and_test(flights: DataFrame, model_dir: str, scores_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Fit on flights before ``split_date``, save the model, score every later flight; one row of results."""
    spark = flights.sparkSession
    data = schedule_features(cleaning.clean_flights(flights))
    train = data.where(F.col("FL_DATE") < F.lit(split_date).cast("date"))
    test = data.where(F.col("FL_DATE") >= F.lit(split_date).cast("date"))
    train = train.persist()  # each stage of the pipeline passes over the training rows
    try:
        classifier_pipeline().fit(train).write().overwrite().save(model_dir)
    finally:
        train.unpersist()
    # Test flights are scored by the saved model, as a scoring job would load it.
    scored = PipelineModel.load(model_dir).transform(test).select(
        "FL_DATE", "ORIGIN", "DEST", "OP_CARRIER", "label", vector_to_array("probability")[1].alias("score")
    )
    scored.write.mode("overwrite").parquet(scores_dir)
    stored = spark.read.parquet(scores_dir)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
    area = auc.evaluate(stored)
    counts = train.agg(F.count(F.lit(1)).alias("n_train")).crossJoin(
        stored.agg(F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("test_positive_rate"))
    )
    return counts.select("n_train", "n_test", "test_positive_rate", F.lit(area).alias("auc"))


def delay_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = job_folder(spark, "delay_classifier")
    return train_and_test(tables.flight_rows(spark, tables_dir), f"{work}/model", f"{work}/scores")
