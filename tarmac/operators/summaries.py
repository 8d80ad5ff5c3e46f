"""One-row summaries of the views.

Global means are plain means of airport means: every airport weighs the same,
whatever its number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import pearson


def global_summary(batch: DataFrame) -> DataFrame:
    return batch.agg(
        F.count(F.lit(1)).alias("airports"),
        F.coalesce(F.sum("total_flights"), F.lit(0)).cast("bigint").alias("total_flights"),
        F.avg("avg_delay").alias("mean_avg_delay"),
    )


def delay_distribution(batch: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation (null under 2 rows), min and max of avg_delay."""
    return batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("avg_delay").alias("mean"),
        F.stddev_samp("avg_delay").alias("stddev"),
        F.min("avg_delay").alias("min"),
        F.max("avg_delay").alias("max"),
    )


def overview_kpis(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Headline figures of both layers; each side is a one-row aggregate, so the cross join is 1 x 1."""
    b = batch.agg(
        F.count(F.lit(1)).alias("batch_airports"),
        F.coalesce(F.sum("total_flights"), F.lit(0)).cast("bigint").alias("batch_flights"),
        F.avg("avg_delay").alias("batch_mean_delay"),
    )
    s = speed.agg(F.count(F.lit(1)).alias("speed_airports"), F.avg("recent_delay").alias("speed_mean_delay"))
    return b.crossJoin(s).select(
        "batch_airports",
        "speed_airports",
        "batch_flights",
        "speed_mean_delay",
        "batch_mean_delay",
        (F.col("speed_mean_delay") - F.col("batch_mean_delay")).alias("speed_minus_batch"),
    )


def comparison_extent(comparison: DataFrame) -> DataFrame:
    return comparison.agg(
        F.count(F.lit(1)).alias("n_common"),
        F.min("batch_delay").alias("min_batch_delay"),
        F.max("batch_delay").alias("max_batch_delay"),
    )


def layer_correlation(comparison: DataFrame) -> DataFrame:
    return comparison.agg(
        F.count(F.lit(1)).alias("n"), pearson("batch_delay", "speed_delay").alias("correlation")
    )
