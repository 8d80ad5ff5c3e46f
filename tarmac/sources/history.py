"""The flight history store: every distinct flight record once, however often it is delivered.

Records lie in one folder per month of their flight date, each with the digest of its 27
columns.  A delivery is reduced to distinct digests, those the months concerned hold
already are left out, and the rest is appended.  Only the digests of those months are read,
so the cost of a delivery follows the delivery.  Storing anything again changes nothing; a
job that dies half-way is simply run again.  One job at a time may write to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.records import record_digest
from tarmac.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from tarmac.sources.workdir import path_exists

STORE_SCHEMA = T.StructType([*FLIGHT_SCHEMA.fields, T.StructField("digest", T.BinaryType()), T.StructField("month", T.StringType())])
NO_DATE = "none"

# Tasks among which one month is dealt, so that a month with most of the flights is no bottleneck.
SHARES_PER_MONTH = 32


def _stored(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, store):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def add_flights(flights: DataFrame, store: str) -> None:
    """Append the records the store lacks; ``flights`` needs the 27 flight columns, others are ignored."""
    spark = flights.sparkSession
    month = F.coalesce(F.date_format("FL_DATE", "yyyy-MM"), F.lit(NO_DATE))
    keyed = flights.select(*FLIGHT_COLUMNS, record_digest().alias("digest"), month.alias("month"))
    # Months of the calendar: a short list, which prunes the store's folders.
    months = [r["month"] for r in flights.select(month.alias("month")).distinct().collect()]
    share = F.pmod(F.xxhash64("digest"), F.lit(SHARES_PER_MONTH)).alias("share")
    known = _stored(spark, store).where(F.col("month").isin(months)).select("month", share, "digest")
    place = ["month", "share", "digest"]
    # One shuffle by month and share serves the distinct records, the comparison and the files written.
    fresh = keyed.withColumn("share", share).repartition("month", "share").dropDuplicates(place)
    fresh = fresh.join(known.repartition("month", "share").hint("merge"), place, "left_anti")
    fresh.drop("share").write.mode("append").partitionBy("month").parquet(store)


def stored_flights(spark: SparkSession, store: str) -> DataFrame:
    """Every distinct record of the store, its 27 columns."""
    return _stored(spark, store).select(*FLIGHT_COLUMNS)
