"""Approximate aggregates with bounded error and bounded memory per group.

* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``); with an
  accuracy of A the rank error is at most 1/A of the group's rows (0.1% here, against
  a 1% allowance), and the sketch per group stays small.
* Distinct counts use HyperLogLog++ (``approx_count_distinct``); at a relative
  standard deviation of 1%, the 5% bound holds with a wide margin.

Both are partial aggregates, so each scan task builds its own summary and
only summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 1_000
DISTINCT_RSD = 0.01


def delay_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("ARR_DELAY", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy(F.col("ORIGIN").alias("origin"))
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select("origin", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def destination_counts(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return clean.groupBy(F.col("ORIGIN").alias("origin")).agg(
        F.count(F.lit(1)).alias("flights"), F.approx_count_distinct("DEST", rsd).alias("destinations")
    )
