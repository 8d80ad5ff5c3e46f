"""Forecasts of an airport's mean arrival delay for the coming day, from earlier days only.

A forecast is the airport's own mean so far, drawn towards the mean of all airports while
the airport has few flights, plus what the past week added to the delays of all airports:

    (airport sum + PRIOR_FLIGHTS * overall mean) / (airport flights + PRIOR_FLIGHTS)
    + (week's sum - week's flights * overall mean) / (week's flights + WEEK_PRIOR_FLIGHTS)

All of it follows from running sums over one row per airport and day, so flights are read
once and no window holds more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How many flights at the overall mean an airport, and a week, start out with.
PRIOR_FLIGHTS = 100
WEEK_PRIOR_FLIGHTS = 1_000


def airport_day_forecast(clean: DataFrame, first_day: str) -> DataFrame:
    """One row per airport and day with flights from ``first_day`` on, and one for the day after the last.

    Columns: origin, day, flights, actual_delay (null for the coming day), forecast_delay.
    Before any flight at all the forecast is 0.  Flights without a date are left out.
    """
    daily = clean.where(F.col("FL_DATE").isNotNull()).groupBy(F.col("ORIGIN").alias("origin"), F.col("FL_DATE").alias("day")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("ARR_DELAY").alias("delay")
    )
    last = daily.agg(F.date_add(F.max("day"), 1).alias("day"))
    coming = daily.select("origin").distinct().crossJoin(last).select("origin", "day", F.lit(0).cast("bigint").alias("flights"), F.lit(0.0).alias("delay"))
    daily = daily.unionByName(coming)

    # One row per day of the calendar: small enough for one task.
    by_day = Window.orderBy("number")
    before, week = by_day.rangeBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(-7, -1)
    days = daily.groupBy("day").agg(F.sum("flights").alias("n"), F.sum("delay").alias("d")).withColumn("number", F.unix_date("day"))
    days = days.select(
        "day", (F.sum("d").over(before) / F.sum("n").over(before)).alias("overall"),
        F.sum("n").over(week).alias("week_flights"), F.sum("d").over(week).alias("week_delay"),
    )
    so_far = Window.partitionBy("origin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    own = daily.withColumns({
        "own_flights": F.coalesce(F.sum("flights").over(so_far), F.lit(0)),
        "own_delay": F.coalesce(F.sum("delay").over(so_far), F.lit(0.0)),
    }).where(F.col("day") >= F.lit(first_day).cast("date"))
    level = F.expr(f"(own_delay + {PRIOR_FLIGHTS} * overall) / (own_flights + {PRIOR_FLIGHTS})")
    trend = F.expr(f"(week_delay - week_flights * overall) / (week_flights + {WEEK_PRIOR_FLIGHTS})")
    return own.join(days, "day").select(
        "origin", "day", "flights", F.when(F.col("flights") > 0, F.col("delay") / F.col("flights")).alias("actual_delay"),
        F.coalesce(level + F.coalesce(trend, F.lit(0.0)), F.lit(0.0)).alias("forecast_delay"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: root mean squared and mean absolute error per flight over the days that are known."""
    error, known = F.col("forecast_delay") - F.col("actual_delay"), F.sum("flights")
    return forecasts.where(F.col("flights") > 0).agg(
        F.sqrt(F.sum(F.col("flights") * error * error) / known).alias("rmse"),
        (F.sum(F.col("flights") * F.abs(error)) / known).alias("mae"),
    )
