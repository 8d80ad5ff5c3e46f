"""Serving queries: the batch layer against the speed layer.

The batch layer is ``airport_delay_stats``; the speed layer is the recent-delay
table after the topic was applied to its prior content, keeping rows whose two
means are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import audit, cleaning, layers, messages, summaries
from tarmac.plans import batch as batch_plans
from tarmac.plans import speed as speed_plans
from tarmac.schemas import BATCH_VIEW_SCHEMA, BATCH_VIEW_TABLE, SERVING_VIEW_SCHEMA, SERVING_VIEW_TABLE
from tarmac.sources import tables, views

DEFAULT_AIRPORT = "JFK"
CHANGES_K = 10
Z_MIN = 3.0


def _layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return batch_plans.airport_delay_stats(spark, tables_dir), speed_plans.speed_layer(spark, tables_dir)


def stored_layers(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Both layers read from the stored views, as a deployed dashboard serves them.

    Every serving operator in ``tarmac.operators.layers`` and ``tarmac.operators.summaries``
    takes these two frames; nothing is recomputed from the flight history or the topic.
    """
    batch = views.scan_view(spark, BATCH_VIEW_TABLE, BATCH_VIEW_SCHEMA)
    return batch, layers.complete_speed_rows(views.scan_speed_view(spark))


def _comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.layer_comparison(*_layers(spark, tables_dir))


def conformed_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.conformed_layers(*_layers(spark, tables_dir))


def layer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _comparison(spark, tables_dir)


def drift_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.drift_direction(_comparison(spark, tables_dir))


def airport_profile(spark: SparkSession, tables_dir: str, code: str = DEFAULT_AIRPORT) -> DataFrame:
    return layers.airport_profile(*_layers(spark, tables_dir), code)


def airport_series(spark: SparkSession, tables_dir: str, code: str = DEFAULT_AIRPORT) -> DataFrame:
    return layers.airport_series(*_layers(spark, tables_dir), code)


def all_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.all_airports(*_layers(spark, tables_dir))


def common_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.common_airports(*_layers(spark, tables_dir))


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.overview_kpis(*_layers(spark, tables_dir))


def comparison_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.comparison_extent(_comparison(spark, tables_dir))


def layer_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.layer_correlation(_comparison(spark, tables_dir))


def top_increases(spark: SparkSession, tables_dir: str, k: int = CHANGES_K) -> DataFrame:
    return layers.changes(_comparison(spark, tables_dir), k, increases=True)


def top_decreases(spark: SparkSession, tables_dir: str, k: int = CHANGES_K) -> DataFrame:
    return layers.changes(_comparison(spark, tables_dir), k, increases=False)


def formatted_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.formatted_changes(_comparison(spark, tables_dir))


def delay_anomalies(spark: SparkSession, tables_dir: str, z_min: float = Z_MIN) -> DataFrame:
    return layers.delay_anomalies(_comparison(spark, tables_dir), z_min)


def rank_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.rank_shift(*_layers(spark, tables_dir))


def serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the serving view, one row per airport of either layer, and return what is stored.

    Other sessions read it with ``views.scan_view``, or by name in SQL after ``views.attach_view``.
    """
    view = layers.serving_view(*_layers(spark, tables_dir))
    return views.save_view(view, SERVING_VIEW_TABLE, SERVING_VIEW_SCHEMA)


def row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = tables.flight_rows(spark, tables_dir)
    msgs = tables.flight_messages(spark, tables_dir)
    distinct = messages.distinct_messages(msgs)
    return audit.row_audit(
        flights,
        cleaning.clean_condition(),
        batch_plans.airport_delay_stats(spark, tables_dir),
        msgs,
        distinct,
        speed_plans.speed_view_snapshot(spark, tables_dir),
    )


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_BOTH = f"""WITH batch AS ({batch_plans.AIRPORT_DELAY_STATS_SQL}),
speedl AS ({speed_plans.COMPLETE_SPEED_ROWS_SQL})"""

_CMP = f"""{_BOTH},
cmp AS (
  SELECT b.origin, b.avg_delay AS batch_delay, b.avg_dep_delay AS batch_dep_delay,
         s.recent_delay AS speed_delay, s.recent_dep_delay AS speed_dep_delay,
         s.recent_delay - b.avg_delay AS diff_delay,
         s.recent_dep_delay - b.avg_dep_delay AS diff_dep_delay
  FROM batch b JOIN speedl s ON b.origin = s.origin)"""

CONFORMED_LAYERS_SQL = f"""{_BOTH}
SELECT origin, 'Batch Layer' AS source, avg_delay, avg_dep_delay FROM batch
UNION ALL
SELECT origin, 'Speed Layer' AS source, recent_delay AS avg_delay, recent_dep_delay AS avg_dep_delay FROM speedl
"""

LAYER_COMPARISON_SQL = f"""{_CMP}
SELECT * FROM cmp
"""

SERVING_VIEW_SQL = f"""{_BOTH}
SELECT coalesce(b.origin, s.origin) AS origin, b.* EXCLUDE (origin), s.recent_delay, s.recent_dep_delay,
       s.recent_delay - b.avg_delay AS diff_delay, s.recent_dep_delay - b.avg_dep_delay AS diff_dep_delay
FROM batch b FULL JOIN speedl s ON b.origin = s.origin
"""

DRIFT_DIRECTION_SQL = f"""{_CMP}
SELECT origin, diff_delay,
       CASE WHEN diff_delay > 0 THEN 'increased' WHEN diff_delay < 0 THEN 'decreased'
            WHEN diff_delay = 0 THEN 'stable' END AS direction
FROM cmp
"""

AIRPORT_PROFILE_SQL = f"""{_BOTH},
b AS (SELECT * FROM batch WHERE origin = 'JFK'),
s AS (SELECT * FROM speedl WHERE origin = 'JFK')
SELECT coalesce(b.origin, s.origin) AS origin, b.origin IS NOT NULL AS in_batch, s.origin IS NOT NULL AS in_speed,
       b.avg_delay AS batch_delay, b.avg_dep_delay AS batch_dep_delay,
       s.recent_delay AS speed_delay, s.recent_dep_delay AS speed_dep_delay
FROM b FULL OUTER JOIN s ON b.origin = s.origin
"""

AIRPORT_SERIES_SQL = f"""{_BOTH},
layer AS (
  SELECT origin, 'Batch Layer' AS source, avg_delay, avg_dep_delay FROM batch WHERE origin = 'JFK'
  UNION ALL
  SELECT origin, 'Speed Layer', recent_delay, recent_dep_delay FROM speedl WHERE origin = 'JFK')
SELECT origin, source, 'arrival' AS metric, avg_delay AS minutes FROM layer
UNION ALL
SELECT origin, source, 'departure' AS metric, avg_dep_delay AS minutes FROM layer
"""

ALL_AIRPORTS_SQL = f"""{_BOTH}
SELECT origin FROM batch UNION SELECT origin FROM speedl
"""

COMMON_AIRPORTS_SQL = f"""{_BOTH}
SELECT origin FROM batch INTERSECT SELECT origin FROM speedl
"""

OVERVIEW_KPIS_SQL = f"""{_BOTH},
b AS (SELECT count(*) AS batch_airports, CAST(coalesce(sum(total_flights), 0) AS BIGINT) AS batch_flights,
             avg(avg_delay) AS batch_mean_delay FROM batch),
s AS (SELECT count(*) AS speed_airports, avg(recent_delay) AS speed_mean_delay FROM speedl)
SELECT batch_airports, speed_airports, batch_flights, speed_mean_delay, batch_mean_delay,
       speed_mean_delay - batch_mean_delay AS speed_minus_batch
FROM b, s
"""

COMPARISON_EXTENT_SQL = f"""{_CMP}
SELECT count(*) AS n_common, min(batch_delay) AS min_batch_delay, max(batch_delay) AS max_batch_delay FROM cmp
"""

LAYER_CORRELATION_SQL = f"""{_CMP}
SELECT count(*) AS n,
       CASE WHEN stddev_samp(batch_delay) * stddev_samp(speed_delay) > 0
            THEN covar_samp(batch_delay, speed_delay) / (stddev_samp(batch_delay) * stddev_samp(speed_delay)) END
         AS correlation
FROM cmp
"""

TOP_INCREASES_SQL = f"""{_CMP}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY diff_delay DESC, origin ASC) AS INTEGER) AS rank,
         origin, batch_delay, speed_delay, diff_delay FROM cmp)
WHERE rank <= 10
"""

TOP_DECREASES_SQL = f"""{_CMP}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY diff_delay ASC, origin ASC) AS INTEGER) AS rank,
         origin, batch_delay, speed_delay, diff_delay FROM cmp)
WHERE rank <= 10
"""

DELAY_ANOMALIES_SQL = f"""{_CMP},
st AS (SELECT count(*) AS n, avg(diff_delay) AS m, stddev_samp(diff_delay) AS s FROM cmp)
SELECT origin, diff_delay, (diff_delay - m) / s AS z
FROM cmp, st WHERE n >= 3 AND s > 0 AND abs(diff_delay - m) > 3 * s
"""

RANK_SHIFT_SQL = f"""{_BOTH},
br AS (SELECT origin, CAST(row_number() OVER (ORDER BY avg_delay DESC, origin ASC) AS INTEGER) AS batch_rank FROM batch),
sr AS (SELECT origin, CAST(row_number() OVER (ORDER BY recent_delay DESC, origin ASC) AS INTEGER) AS speed_rank
       FROM speedl)
SELECT br.origin, batch_rank, speed_rank, batch_rank - speed_rank AS shift
FROM br JOIN sr ON br.origin = sr.origin
"""

ROW_AUDIT_SQL = f"""WITH {speed_plans._FIRST_DELIVERY}, {speed_plans._DECODED}, {speed_plans._MEANS},
{speed_plans._LATEST},
speed AS (
  SELECT origin FROM latest
  UNION ALL
  SELECT r.origin FROM recent_delays r WHERE r.origin NOT IN (SELECT origin FROM latest)),
batch AS ({batch_plans.AIRPORT_DELAY_STATS_SQL})
SELECT
  (SELECT count(*) FROM flight_rows) AS loaded_rows,
  (SELECT count(*) FROM flight_rows WHERE CANCELLED = 0 AND ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY)
                                        AND ORIGIN IS NOT NULL) AS clean_rows,
  (SELECT count(*) FROM batch) AS batch_airports,
  (SELECT count(*) FROM flight_messages) AS deliveries,
  (SELECT count(*) FROM decoded) AS messages,
  (SELECT count(*) FROM decoded WHERE NOT ok) AS bad,
  (SELECT count(*) FROM valid) AS valid,
  (SELECT count(*) FROM speed) AS speed_airports
"""

# Gaps and islands: within an airport, windows of one run have the same difference of their two ranks.
DELAY_ALERTS_SQL = f"""WITH stats AS ({batch_plans.AIRPORT_DELAY_STATS_SQL}), means AS ({speed_plans.WINDOW_MEANS_SQL}),
judged AS (
  SELECT m.origin, window_id, recent_delay - avg_delay AS excess, recent_delay - avg_delay > 15 AS high
  FROM means m JOIN stats s ON m.origin = s.origin),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY window_id)
            - row_number() OVER (PARTITION BY origin, high ORDER BY window_id) AS run,
         max(window_id) OVER (PARTITION BY origin) AS newest
  FROM judged)
SELECT origin, min(window_id) AS first_window, max(window_id) AS last_window, count(*) AS windows,
       max(excess) AS peak_excess, max(window_id) = max(newest) AS is_open
FROM ranked WHERE high GROUP BY origin, run
"""
