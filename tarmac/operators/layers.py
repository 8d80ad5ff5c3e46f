"""Serving: the batch layer (historical) against the speed layer (current).

Both layers hold one row per airport, so every join here is one-to-one and small;
Spark's adaptive execution turns them into broadcast joins from the measured
size of each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import is_known, minutes_label
from tarmac.operators.ranking import rank_all, top_k

BATCH_SOURCE = "Batch Layer"
SPEED_SOURCE = "Speed Layer"


def complete_speed_rows(recent: DataFrame) -> DataFrame:
    """The speed layer as served: rows whose two means are both known."""
    return recent.where(is_known("recent_delay") & is_known("recent_dep_delay"))


def conformed_layers(batch: DataFrame, speed: DataFrame) -> DataFrame:
    b = batch.select("origin", F.lit(BATCH_SOURCE).alias("source"), "avg_delay", "avg_dep_delay")
    s = speed.select(
        "origin",
        F.lit(SPEED_SOURCE).alias("source"),
        F.col("recent_delay").alias("avg_delay"),
        F.col("recent_dep_delay").alias("avg_dep_delay"),
    )
    return b.unionByName(s)


def layer_comparison(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Airports in both layers with the change in minutes; positive means worse now."""
    b = batch.select("origin", F.col("avg_delay").alias("batch_delay"), F.col("avg_dep_delay").alias("batch_dep_delay"))
    s = speed.select(
        "origin", F.col("recent_delay").alias("speed_delay"), F.col("recent_dep_delay").alias("speed_dep_delay")
    )
    return b.join(s, "origin", "inner").select(
        "origin",
        "batch_delay",
        "batch_dep_delay",
        "speed_delay",
        "speed_dep_delay",
        (F.col("speed_delay") - F.col("batch_delay")).alias("diff_delay"),
        (F.col("speed_dep_delay") - F.col("batch_dep_delay")).alias("diff_dep_delay"),
    )


def serving_view(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Every airport of either layer with the measures of both; those of a missing side are null."""
    return batch.join(speed, "origin", "full").withColumns(
        {
            "diff_delay": F.col("recent_delay") - F.col("avg_delay"),
            "diff_dep_delay": F.col("recent_dep_delay") - F.col("avg_dep_delay"),
        }
    )


def drift_direction(comparison: DataFrame) -> DataFrame:
    d = F.col("diff_delay")
    direction = F.when(d > 0, "increased").when(d < 0, "decreased").when(d == 0, "stable")
    return comparison.select("origin", "diff_delay", direction.alias("direction"))


def airport_profile(batch: DataFrame, speed: DataFrame, code: str) -> DataFrame:
    """One airport in both layers side by side; either side may be missing."""
    b = batch.where(F.col("origin") == F.lit(code)).select(
        "origin", F.col("avg_delay").alias("batch_delay"), F.col("avg_dep_delay").alias("batch_dep_delay"),
        F.lit(True).alias("_b"),
    )
    s = speed.where(F.col("origin") == F.lit(code)).select(
        "origin", F.col("recent_delay").alias("speed_delay"), F.col("recent_dep_delay").alias("speed_dep_delay"),
        F.lit(True).alias("_s"),
    )
    return b.join(s, "origin", "full").select(
        "origin",
        F.coalesce("_b", F.lit(False)).alias("in_batch"),
        F.coalesce("_s", F.lit(False)).alias("in_speed"),
        "batch_delay",
        "batch_dep_delay",
        "speed_delay",
        "speed_dep_delay",
    )


def airport_series(batch: DataFrame, speed: DataFrame, code: str) -> DataFrame:
    """The grouped bar chart of one airport: arrival and departure mean per layer (0, 2 or 4 rows)."""
    layers = conformed_layers(batch, speed).where(F.col("origin") == F.lit(code))
    return layers.select(
        "origin",
        "source",
        F.inline(
            F.array(
                F.struct(F.lit("arrival").alias("metric"), F.col("avg_delay").alias("minutes")),
                F.struct(F.lit("departure").alias("metric"), F.col("avg_dep_delay").alias("minutes")),
            )
        ),
    )


def all_airports(batch: DataFrame, speed: DataFrame) -> DataFrame:
    return batch.select("origin").union(speed.select("origin")).distinct()


def common_airports(batch: DataFrame, speed: DataFrame) -> DataFrame:
    return batch.select("origin").distinct().join(speed.select("origin"), "origin", "left_semi")


def changes(comparison: DataFrame, k: int, increases: bool) -> DataFrame:
    """The k largest (or smallest) changes, whatever their sign."""
    top = top_k(comparison, "diff_delay", k, descending=increases)
    return top.select("rank", "origin", "batch_delay", "speed_delay", "diff_delay")


def formatted_changes(comparison: DataFrame) -> DataFrame:
    return comparison.select(
        "origin",
        minutes_label("batch_delay").alias("batch_label"),
        minutes_label("speed_delay").alias("speed_label"),
        minutes_label("diff_delay", signed=True).alias("diff_label"),
    )


def delay_anomalies(comparison: DataFrame, z_min: float = 3.0) -> DataFrame:
    """Airports whose change is more than z_min sample standard deviations from the mean change."""
    stats = comparison.agg(
        F.count(F.lit(1)).alias("_n"), F.avg("diff_delay").alias("_m"), F.stddev_samp("diff_delay").alias("_s")
    )
    z = (F.col("diff_delay") - F.col("_m")) / F.col("_s")
    return (
        comparison.crossJoin(stats)
        .where((F.col("_n") >= 3) & (F.col("_s") > 0) & (F.abs(F.col("diff_delay") - F.col("_m")) > F.lit(z_min) * F.col("_s")))
        .select("origin", "diff_delay", z.alias("z"))
    )


def rank_shift(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Historical against current rank of each common airport; positive shift means worse now."""
    b = rank_all(batch, "avg_delay", name="batch_rank").select("origin", "batch_rank")
    s = rank_all(speed, "recent_delay", name="speed_rank").select("origin", "speed_rank")
    return b.join(s, "origin", "inner").select(
        "origin", "batch_rank", "speed_rank", (F.col("batch_rank") - F.col("speed_rank")).alias("shift")
    )

