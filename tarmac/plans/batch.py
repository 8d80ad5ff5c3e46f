"""Batch-layer queries over the flight history.

Each public function takes a session and the folder holding the input tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over views named after the tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import cleaning, delays, forecast, ranking, sketches, summaries
from tarmac.operators.audit import duplicate_rows
from tarmac.schemas import FLIGHT_COLUMNS
from tarmac.sources import tables
from tarmac.sources.workdir import job_folder

log = logging.getLogger(__name__)

TOP_K = 20
BACKTEST_FROM = "2026-07-01"
BUSIEST_K = 10
DEFAULT_AIRPORT = "JFK"


def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flown flights with an arrival delay and an origin, all 27 columns, repeats kept."""
    return cleaning.clean_flights(tables.flight_rows(spark, tables_dir))


def airport_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch view: seven delay statistics per origin airport."""
    return delays.airport_delay_stats(clean_flights(spark, tables_dir))


def ranked_batch_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_all(airport_delay_stats(spark, tables_dir), "avg_delay")


def top_batch_detail(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return ranking.top_k(airport_delay_stats(spark, tables_dir), "avg_delay", k)


def top_delays(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return ranking.delay_report(airport_delay_stats(spark, tables_dir), k, worst_first=True)


def low_delays(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return ranking.delay_report(airport_delay_stats(spark, tables_dir), k, worst_first=False)


def busiest_airports(spark: SparkSession, tables_dir: str, k: int = BUSIEST_K) -> DataFrame:
    return ranking.busiest_airports(airport_delay_stats(spark, tables_dir), k)


def batch_airport_lookup(spark: SparkSession, tables_dir: str, code: str = DEFAULT_AIRPORT) -> DataFrame:
    return ranking.lookup(airport_delay_stats(spark, tables_dir), code)


def batch_global_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.global_summary(airport_delay_stats(spark, tables_dir))


def avg_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.delay_distribution(airport_delay_stats(spark, tables_dir))


def duplicate_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rows(tables.flight_rows(spark, tables_dir), FLIGHT_COLUMNS)


def carrier_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.carrier_delay_stats(clean_flights(spark, tables_dir))


def route_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.route_delay_stats(clean_flights(spark, tables_dir))


def monthly_airport_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.monthly_airport_delays(clean_flights(spark, tables_dir))


def daily_airport_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.daily_airport_delays(clean_flights(spark, tables_dir))


def delay_cause_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_cause_breakdown(clean_flights(spark, tables_dir))


def cancellation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.cancellation_summary(tables.flight_rows(spark, tables_dir))


def hourly_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.hourly_delay_profile(clean_flights(spark, tables_dir))


def airport_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay statistics per origin airport and day of week, for weekly staffing and schedule planning."""
    return delays.weekday_airport_delays(clean_flights(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.delay_quantiles(clean_flights(spark, tables_dir))


def approx_destination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.destination_counts(clean_flights(spark, tables_dir))


def airport_day_forecast(spark: SparkSession, tables_dir: str, first_day: str = BACKTEST_FROM) -> DataFrame:
    """Every airport's mean arrival delay for the coming day, and the same forecast for past days.

    The errors over the past days are reported in the log.
    """
    path = job_folder(spark, "airport_day_forecast")
    forecasts = forecast.airport_day_forecast(clean_flights(spark, tables_dir), first_day)
    forecasts.write.parquet(path)
    stored = spark.read.schema(forecasts.schema).parquet(path)
    errors = forecast.forecast_errors(stored).first()
    log.info("forecasts since %s: RMSE %s, MAE %s minutes", first_day, errors["rmse"], errors["mae"])
    return stored


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), over views named after the tables.
# ---------------------------------------------------------------------------

CLEAN_FLIGHTS_SQL = """
SELECT * FROM flight_rows
WHERE CANCELLED = 0 AND ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY) AND ORIGIN IS NOT NULL
"""

_CLEAN = f"clean AS ({CLEAN_FLIGHTS_SQL})"


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


AIRPORT_DELAY_STATS_SQL = f"""
WITH {_CLEAN}
SELECT ORIGIN AS origin,
       avg(ARR_DELAY) AS avg_delay,
       avg({_nn('DEP_DELAY')}) AS avg_dep_delay,
       count(*) AS total_flights,
       count(*) FILTER (WHERE ARR_DELAY > 15) AS delayed_flights,
       avg({_nn('DISTANCE')}) AS avg_distance,
       avg({_nn('AIR_TIME')}) AS avg_air_time,
       count(*) FILTER (WHERE ARR_DELAY > 15) / count(*) * 100 AS delay_rate
FROM clean GROUP BY ORIGIN
"""

_STATS = f"stats AS ({AIRPORT_DELAY_STATS_SQL})"

RANKED_BATCH_VIEW_SQL = f"""
WITH {_STATS}
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, origin ASC) AS INTEGER) AS rank, *
FROM stats
"""

TOP_BATCH_DETAIL_SQL = f"""
WITH ranked AS ({RANKED_BATCH_VIEW_SQL})
SELECT * FROM ranked WHERE rank <= 20
"""

TOP_DELAYS_SQL = f"""
WITH ranked AS ({RANKED_BATCH_VIEW_SQL})
SELECT rank, origin, total_flights,
       CAST(trunc(avg_delay) AS INTEGER) AS avg_delay_min,
       CAST(trunc(avg_dep_delay) AS INTEGER) AS avg_dep_delay_min
FROM ranked WHERE rank <= 20
"""

LOW_DELAYS_SQL = f"""
WITH {_STATS},
ranked AS (SELECT CAST(row_number() OVER (ORDER BY avg_delay ASC, origin ASC) AS INTEGER) AS rank, * FROM stats)
SELECT rank, origin, total_flights,
       CAST(trunc(avg_delay) AS INTEGER) AS avg_delay_min,
       CAST(trunc(avg_dep_delay) AS INTEGER) AS avg_dep_delay_min
FROM ranked WHERE rank <= 20
"""

BUSIEST_AIRPORTS_SQL = f"""
WITH {_STATS},
ranked AS (SELECT CAST(row_number() OVER (ORDER BY total_flights DESC, origin ASC) AS INTEGER) AS rank, * FROM stats)
SELECT rank, origin, total_flights, CAST(trunc(avg_delay) AS INTEGER) AS avg_delay_min
FROM ranked WHERE rank <= 10
"""

BATCH_AIRPORT_LOOKUP_SQL = f"""
WITH {_STATS}
SELECT * FROM stats WHERE origin = 'JFK'
"""

BATCH_GLOBAL_SUMMARY_SQL = f"""
WITH {_STATS}
SELECT count(*) AS airports, CAST(coalesce(sum(total_flights), 0) AS BIGINT) AS total_flights,
       avg(avg_delay) AS mean_avg_delay
FROM stats
"""

AVG_DELAY_DISTRIBUTION_SQL = f"""
WITH {_STATS}
SELECT count(*) AS n, avg(avg_delay) AS mean, stddev_samp(avg_delay) AS stddev,
       min(avg_delay) AS min, max(avg_delay) AS max
FROM stats
"""

DUPLICATE_FLIGHTS_SQL = f"""
SELECT {', '.join(FLIGHT_COLUMNS)}, count(*) AS copies
FROM flight_rows GROUP BY ALL HAVING count(*) > 1
"""

CARRIER_DELAY_STATS_SQL = f"""
WITH {_CLEAN}
SELECT OP_CARRIER AS carrier,
       avg(ARR_DELAY) AS avg_delay,
       avg({_nn('DEP_DELAY')}) AS avg_dep_delay,
       count(*) AS total_flights,
       count(*) FILTER (WHERE ARR_DELAY > 15) AS delayed_flights,
       avg({_nn('DISTANCE')}) AS avg_distance,
       avg({_nn('AIR_TIME')}) AS avg_air_time,
       count(*) FILTER (WHERE ARR_DELAY > 15) / count(*) * 100 AS delay_rate
FROM clean GROUP BY OP_CARRIER
"""

ROUTE_DELAY_STATS_SQL = f"""
WITH {_CLEAN}
SELECT ORIGIN AS origin, DEST AS dest,
       count(*) AS total_flights,
       avg(ARR_DELAY) AS avg_delay,
       avg({_nn('DEP_DELAY')}) AS avg_dep_delay,
       count(*) FILTER (WHERE ARR_DELAY > 15) AS delayed_flights,
       count(*) FILTER (WHERE ARR_DELAY > 15) / count(*) * 100 AS delay_rate,
       avg({_nn('DISTANCE')}) AS avg_distance
FROM clean GROUP BY ORIGIN, DEST
"""

MONTHLY_AIRPORT_DELAYS_SQL = f"""
WITH {_CLEAN}
SELECT ORIGIN AS origin, CAST(date_trunc('month', FL_DATE) AS DATE) AS month,
       count(*) AS total_flights,
       avg(ARR_DELAY) AS avg_delay,
       count(*) FILTER (WHERE ARR_DELAY > 15) AS delayed_flights,
       count(*) FILTER (WHERE ARR_DELAY > 15) / count(*) * 100 AS delay_rate
FROM clean GROUP BY 1, 2
"""

DAILY_AIRPORT_DELAYS_SQL = f"""
WITH {_CLEAN},
daily AS (
  SELECT ORIGIN AS origin, FL_DATE AS day, count(*) AS flights, sum(ARR_DELAY) AS delay_sum
  FROM clean WHERE FL_DATE IS NOT NULL GROUP BY 1, 2)
SELECT d.origin, d.day, d.flights, d.delay_sum / d.flights AS avg_delay,
       CAST(sum(w.flights) AS BIGINT) AS flights_7d,
       sum(w.delay_sum) / sum(w.flights) AS avg_delay_7d
FROM daily d JOIN daily w
  ON w.origin = d.origin AND w.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY d.origin, d.day, d.flights, d.delay_sum
"""

DELAY_CAUSE_BREAKDOWN_SQL = f"""
WITH {_CLEAN},
sums AS (
  SELECT ORIGIN AS origin, count(*) AS late_flights,
         sum({_nn('CARRIER_DELAY')}) AS carrier_min,
         sum({_nn('WEATHER_DELAY')}) AS weather_min,
         sum({_nn('NAS_DELAY')}) AS nas_min,
         sum({_nn('SECURITY_DELAY')}) AS security_min,
         sum({_nn('LATE_AIRCRAFT_DELAY')}) AS late_aircraft_min
  FROM clean WHERE ARR_DELAY >= 15 GROUP BY ORIGIN)
SELECT *,
       CASE WHEN coalesce(carrier_min, weather_min, nas_min, security_min, late_aircraft_min) IS NULL THEN NULL
            ELSE coalesce(carrier_min, 0) + coalesce(weather_min, 0) + coalesce(nas_min, 0)
                 + coalesce(security_min, 0) + coalesce(late_aircraft_min, 0) END AS attributed_min
FROM sums
"""

CANCELLATION_SUMMARY_SQL = """
SELECT ORIGIN AS origin, count(*) AS scheduled,
       count(*) FILTER (WHERE CANCELLED <> 0) AS cancelled,
       count(*) FILTER (WHERE CANCELLED <> 0) / count(*) * 100 AS cancel_rate,
       count(*) FILTER (WHERE CANCELLED <> 0 AND CANCELLATION_CODE = 'A') AS code_a,
       count(*) FILTER (WHERE CANCELLED <> 0 AND CANCELLATION_CODE = 'B') AS code_b,
       count(*) FILTER (WHERE CANCELLED <> 0 AND CANCELLATION_CODE = 'C') AS code_c,
       count(*) FILTER (WHERE CANCELLED <> 0 AND CANCELLATION_CODE = 'D') AS code_d,
       count(*) FILTER (WHERE DIVERTED = 1) AS diverted
FROM flight_rows
WHERE ORIGIN IS NOT NULL AND CANCELLED IS NOT NULL AND NOT isnan(CANCELLED)
GROUP BY ORIGIN
"""

HOURLY_DELAY_PROFILE_SQL = f"""
WITH {_CLEAN}
SELECT CAST(floor(CRS_DEP_TIME / 100) % 24 AS INTEGER) AS hour,
       count(*) AS flights,
       avg({_nn('DEP_DELAY')}) AS avg_dep_delay,
       avg(ARR_DELAY) AS avg_delay,
       count(*) FILTER (WHERE ARR_DELAY > 15) AS delayed_flights,
       count(*) FILTER (WHERE ARR_DELAY > 15) / count(*) * 100 AS delay_rate
FROM clean WHERE CRS_DEP_TIME IS NOT NULL GROUP BY 1
"""

AIRPORT_WEEKDAY_PROFILE_SQL = f"""
WITH {_CLEAN}
SELECT ORIGIN AS origin, CAST(isodow(FL_DATE) AS INTEGER) AS weekday,
       count(*) AS flights,
       avg(ARR_DELAY) AS avg_delay,
       avg({_nn('DEP_DELAY')}) AS avg_dep_delay,
       count(*) FILTER (WHERE ARR_DELAY > 15) AS delayed_flights,
       count(*) FILTER (WHERE ARR_DELAY > 15) / count(*) * 100 AS delay_rate
FROM clean WHERE FL_DATE IS NOT NULL GROUP BY 1, 2
"""
