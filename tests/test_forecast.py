"""Forecasts look at earlier days only and beat the plain mean."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tarmac.operators import forecast
from tarmac.plans import batch
from tests.oracle import data_dir

DAY = datetime.date(2026, 7, 1)


def test_known_forecasts(spark):
    day = lambda n: DAY + datetime.timedelta(n)
    # Made-up flights: AAA is late on the first day and early on the third; BBB starts on the third.
    rows = [("AAA", day(0), 30.0), ("AAA", day(0), 50.0), ("AAA", day(2), -10.0), ("BBB", day(2), 7.0), ("AAA", None, 999.0)]
    flights = spark.createDataFrame(rows, "ORIGIN string, FL_DATE date, ARR_DELAY double")
    got = {(r.origin, r.day): r for r in forecast.airport_day_forecast(flights, "2026-07-01").collect()}
    assert set(got) == {("AAA", day(0)), ("AAA", day(2)), ("BBB", day(2)), ("AAA", day(3)), ("BBB", day(3))}
    assert got["AAA", day(0)].forecast_delay == 0.0 and got["AAA", day(0)].actual_delay == 40.0
    # Two flights of 40 minutes so far: every airport is forecast at the mean of 40.
    assert got["AAA", day(2)].forecast_delay == got["BBB", day(2)].forecast_delay == 40.0
    overall, coming = 77 / 4, got["BBB", day(3)]
    assert (coming.flights, coming.actual_delay) == (0, None)
    assert abs(coming.forecast_delay - (7 + 100 * overall) / 101) < 1e-9
    assert forecast.airport_day_forecast(flights.limit(0), "2026-07-01").count() == 0


def test_later_flights_change_nothing_and_errors_beat_the_mean(spark):
    clean = batch.clean_flights(spark, data_dir("sf0.01"))
    first = {(r.origin, r.day): r.forecast_delay for r in forecast.airport_day_forecast(clean, "2026-07-01").collect()}
    changed = clean.withColumn("ARR_DELAY", F.when(F.col("FL_DATE") >= "2026-09-01", 5000.0).otherwise(F.col("ARR_DELAY")))
    second = {(r.origin, r.day): r.forecast_delay for r in forecast.airport_day_forecast(changed, "2026-07-01").collect()}
    until = datetime.date(2026, 9, 1)
    assert {k: v for k, v in first.items() if k[1] <= until} == {k: v for k, v in second.items() if k[1] <= until}

    daily = clean.where("FL_DATE IS NOT NULL").groupBy("FL_DATE").agg(F.count("*").alias("n"), F.sum("ARR_DELAY").alias("d")).orderBy("FL_DATE").collect()
    mean, n, d = {}, 0, 0.0
    for r in daily:
        mean[r.FL_DATE] = d / n if n else 0.0
        n, d = n + r.n, d + r.d
    rows = [r for r in forecast.airport_day_forecast(clean, "2026-07-01").collect() if r.flights]
    error = sum(r.flights * (r.forecast_delay - r.actual_delay) ** 2 for r in rows)
    assert error < sum(r.flights * (mean[r.day] - r.actual_delay) ** 2 for r in rows)
