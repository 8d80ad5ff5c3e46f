"""Audits: repeated rows and one-row counts of the whole pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows occurring more than once (nulls equal nulls), with ``copies``.

    Few rows repeat, so a 64-bit hash of each row is counted first; only rows whose hash
    occurs again are then compared on every column.
    """
    keyed = df.select(*columns, F.xxhash64(*columns).alias("_hash"))
    again = keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    return keyed.join(again, "_hash", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def row_audit(flights: DataFrame, clean_condition, batch: DataFrame, messages: DataFrame,
              distinct: DataFrame, speed: DataFrame) -> DataFrame:
    """One row of counts; every input is reduced to a one-row aggregate before the cross join."""
    f = flights.agg(F.count(F.lit(1)).alias("loaded_rows"), F.count_if(clean_condition).alias("clean_rows"))
    b = batch.agg(F.count(F.lit(1)).alias("batch_airports"))
    m = messages.agg(F.count(F.lit(1)).alias("deliveries"))
    d = distinct.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("ok")).alias("bad"),
        F.count_if("valid").alias("valid"),
    )
    s = speed.agg(F.count(F.lit(1)).alias("speed_airports"))
    return f.crossJoin(b).crossJoin(m).crossJoin(d).crossJoin(s).select(
        "loaded_rows", "clean_rows", "batch_airports", "deliveries", "messages", "bad", "valid", "speed_airports"
    )
