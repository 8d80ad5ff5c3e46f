"""Delay statistics over clean flights, grouped by any key.

Every statistic is an algebraic aggregate (sums and counts), so Spark computes a
partial aggregate in each scan task before the shuffle: a hub airport holding a
large share of all flights adds one partial row per task, not its flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import is_known, nan_to_null, percent

DELAY_THRESHOLD = 15.0


def delayed(threshold: float = DELAY_THRESHOLD) -> Column:
    """Arrived strictly more than ``threshold`` minutes late (exactly 15 does not count)."""
    return F.col("ARR_DELAY") > F.lit(threshold)


def delay_stats(clean: DataFrame, keys: list[Column], threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """The seven batch statistics per key; each mean has its own denominator."""
    return (
        clean.groupBy(*keys)
        .agg(
            F.avg("ARR_DELAY").alias("avg_delay"),
            F.avg(nan_to_null("DEP_DELAY")).alias("avg_dep_delay"),
            F.count(F.lit(1)).alias("total_flights"),
            F.count_if(delayed(threshold)).alias("delayed_flights"),
            F.avg(nan_to_null("DISTANCE")).alias("avg_distance"),
            F.avg(nan_to_null("AIR_TIME")).alias("avg_air_time"),
        )
        .withColumn("delay_rate", percent("delayed_flights", "total_flights"))
    )


def airport_delay_stats(clean: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """The batch view: one row per origin airport."""
    return delay_stats(clean, [F.col("ORIGIN").alias("origin")], threshold)


def carrier_delay_stats(clean: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    return delay_stats(clean, [F.col("OP_CARRIER").alias("carrier")], threshold)


def route_delay_stats(clean: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    stats = delay_stats(clean, [F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest")], threshold)
    return stats.select(
        "origin", "dest", "total_flights", "avg_delay", "avg_dep_delay", "delayed_flights", "delay_rate", "avg_distance"
    )


def monthly_airport_delays(clean: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    return (
        clean.groupBy(F.col("ORIGIN").alias("origin"), F.trunc("FL_DATE", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            F.avg("ARR_DELAY").alias("avg_delay"),
            F.count_if(delayed(threshold)).alias("delayed_flights"),
        )
        .withColumn("delay_rate", percent("delayed_flights", "total_flights"))
    )


def daily_airport_delays(clean: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Daily flights and mean arrival delay per airport, with a trailing flight-weighted mean.

    The flights are first reduced to one row per (airport, day); the trailing window then
    runs over days, so its per-airport partition holds at most one row per calendar day
    whatever the airport's traffic.
    """
    from pyspark.sql import Window

    daily = (
        clean.where(F.col("FL_DATE").isNotNull())
        .groupBy(F.col("ORIGIN").alias("origin"), F.col("FL_DATE").alias("day"))
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("ARR_DELAY").alias("delay_sum"))
    )
    day_number = F.unix_date("day")
    trailing = Window.partitionBy("origin").orderBy(day_number).rangeBetween(-(trailing_days - 1), 0)
    return daily.select(
        "origin",
        "day",
        "flights",
        (F.col("delay_sum") / F.col("flights")).alias("avg_delay"),
        F.sum("flights").over(trailing).alias("flights_7d"),
        (F.sum("delay_sum").over(trailing) / F.sum("flights").over(trailing)).alias("avg_delay_7d"),
    )


def delay_cause_breakdown(clean: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Minutes per delay cause over flights that arrived at least ``threshold`` minutes late."""
    causes = [
        ("CARRIER_DELAY", "carrier_min"),
        ("WEATHER_DELAY", "weather_min"),
        ("NAS_DELAY", "nas_min"),
        ("SECURITY_DELAY", "security_min"),
        ("LATE_AIRCRAFT_DELAY", "late_aircraft_min"),
    ]
    sums = clean.where(F.col("ARR_DELAY") >= F.lit(threshold)).groupBy(F.col("ORIGIN").alias("origin")).agg(
        F.count(F.lit(1)).alias("late_flights"), *[F.sum(nan_to_null(c)).alias(a) for c, a in causes]
    )
    names = [a for _, a in causes]
    any_known = F.lit(False)
    total = F.lit(0.0)
    for a in names:
        any_known = any_known | F.col(a).isNotNull()
        total = total + F.coalesce(F.col(a), F.lit(0.0))
    return sums.withColumn("attributed_min", F.when(any_known, total))


def cancellation_summary(flights: DataFrame) -> DataFrame:
    """Cancellations (split by reason code) and diversions per origin airport."""
    cancelled = F.col("CANCELLED") != 0
    code = F.col("CANCELLATION_CODE")
    return (
        flights.where(F.col("ORIGIN").isNotNull() & is_known("CANCELLED"))
        .groupBy(F.col("ORIGIN").alias("origin"))
        .agg(
            F.count(F.lit(1)).alias("scheduled"),
            F.count_if(cancelled).alias("cancelled"),
            F.count_if(cancelled & (code == "A")).alias("code_a"),
            F.count_if(cancelled & (code == "B")).alias("code_b"),
            F.count_if(cancelled & (code == "C")).alias("code_c"),
            F.count_if(cancelled & (code == "D")).alias("code_d"),
            F.count_if(F.col("DIVERTED") == 1).alias("diverted"),
        )
        .select(
            "origin",
            "scheduled",
            "cancelled",
            percent("cancelled", "scheduled").alias("cancel_rate"),
            "code_a",
            "code_b",
            "code_c",
            "code_d",
            "diverted",
        )
    )


def hourly_delay_profile(clean: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Delay statistics by scheduled departure hour (2400 is hour 0)."""
    hour = F.pmod(F.floor(F.col("CRS_DEP_TIME") / 100), F.lit(24)).cast("int")
    return (
        clean.where(F.col("CRS_DEP_TIME").isNotNull())
        .groupBy(hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(nan_to_null("DEP_DELAY")).alias("avg_dep_delay"),
            F.avg("ARR_DELAY").alias("avg_delay"),
            F.count_if(delayed(threshold)).alias("delayed_flights"),
        )
        .withColumn("delay_rate", percent("delayed_flights", "flights"))
    )


def weekday_airport_delays(clean: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Per origin airport and ISO day of week of the flight date (1 Monday .. 7 Sunday)."""
    weekday = (F.pmod(F.dayofweek("FL_DATE") + 5, F.lit(7)) + 1).cast("int")
    return (
        clean.where(F.col("FL_DATE").isNotNull())
        .groupBy(F.col("ORIGIN").alias("origin"), weekday.alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("ARR_DELAY").alias("avg_delay"),
            F.avg(nan_to_null("DEP_DELAY")).alias("avg_dep_delay"),
            F.count_if(delayed(threshold)).alias("delayed_flights"),
        )
        .withColumn("delay_rate", percent("delayed_flights", "flights"))
    )
