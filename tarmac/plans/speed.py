"""Speed-layer queries over the flight topic, stated over the whole topic at once.

These are the results the streaming job (``tarmac.streaming``) converges to once it
has read the topic and flushed its last window; they are computed here in one
batch pass, which is also how the serving queries obtain the speed layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import layers, messages, windows
from tarmac.sources import tables
from tarmac.sources.workdir import job_folder

WINDOW_SIZE = messages.WINDOW_SIZE
DEFAULT_AIRPORT = "JFK"
TOP_K = 20
PREVIEW_N = 10
UPSERT_WINDOWS = 10


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.distinct_messages(tables.flight_messages(spark, tables_dir), WINDOW_SIZE)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_messages(tables.flight_messages(spark, tables_dir), WINDOW_SIZE)


def bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that do not decode, appended to a quarantine table and read from it."""
    path = job_folder(spark, "quarantine")
    bad = messages.bad_messages(tables.flight_messages(spark, tables_dir), WINDOW_SIZE)
    bad.write.mode("append").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def valid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.valid_messages(tables.flight_messages(spark, tables_dir), WINDOW_SIZE)


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.duplicate_messages(tables.flight_messages(spark, tables_dir))


def message_preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_N) -> DataFrame:
    return messages.message_preview(tables.flight_messages(spark, tables_dir), n)


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, how many valid topic messages arrived more than a day after their flight date."""
    return messages.late_messages(_distinct(spark, tables_dir))


def window_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_means(_distinct(spark, tables_dir))


def latest_window_per_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.latest_window_per_airport(window_means(spark, tables_dir))


def window_update_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_update_progress(_distinct(spark, tables_dir))


def flush_tail_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = tables.flight_messages(spark, tables_dir)
    # The last window follows from seq alone; only its messages are then read whole and decoded.
    last = topic.agg(F.max("seq")).first()[0] or 0
    distinct = messages.distinct_messages(topic.where(F.col("seq") >= last // WINDOW_SIZE * WINDOW_SIZE), WINDOW_SIZE)
    return windows.tail_window_means(distinct, windows.window_means(distinct), WINDOW_SIZE)


def window_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_quality(_distinct(spark, tables_dir))


def speed_view_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recent-delay table after the whole topic was upserted into its prior content."""
    return windows.speed_view(_distinct(spark, tables_dir), tables.recent_delays(spark, tables_dir))


def speed_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed layer as served: snapshot rows whose two means are known."""
    return layers.complete_speed_rows(speed_view_snapshot(spark, tables_dir))


def complete_speed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_layer(spark, tables_dir)


def speed_airport_lookup(spark: SparkSession, tables_dir: str, code: str = DEFAULT_AIRPORT) -> DataFrame:
    from tarmac.operators.ranking import lookup

    return lookup(speed_view_snapshot(spark, tables_dir), code)


def top_recent(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    from tarmac.operators.ranking import top_k

    return top_k(speed_layer(spark, tables_dir), "recent_delay", k).select(
        "rank", "origin", "recent_delay", "recent_dep_delay"
    )


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).  The JSON decoding is stated with
# DuckDB's JSON functions; the batch-form speed view follows from it.
# ---------------------------------------------------------------------------

# One row per seq from the delivery with the smallest (partition, offset), decoded.
_FIRST_DELIVERY = """
first AS (
  SELECT seq, kafka_partition, kafka_offset, broker_ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY kafka_partition, kafka_offset) AS rn
    FROM flight_messages) WHERE rn = 1)
"""

# DuckDB oracle for the decoding rules.  The bare NaN token is rewritten to null before parsing.
_DECODED = """
texts AS (
  SELECT seq, kafka_partition, kafka_offset, broker_ts, value,
         CAST(floor(seq / 100) AS BIGINT) AS window_id,
         CASE WHEN value IS NULL THEN NULL
              WHEN NOT utf8_valid THEN NULL ELSE decode(value) END AS txt,
         utf8_valid
  FROM (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) IS NOT NULL END AS utf8_valid FROM first)),
parsed AS (
  SELECT *, try(json(regexp_replace(txt, '(:\\s*)NaN(\\s*[,}])', '\\1null\\2', 'g'))) AS j FROM texts),
typed AS (
  SELECT *,
    json_type(j) AS jt,
    CASE WHEN json_exists(j, '$.ORIGIN') THEN json_type(j, '$.ORIGIN') END AS t_origin,
    CASE WHEN json_exists(j, '$.ARR_DELAY') THEN json_type(j, '$.ARR_DELAY') END AS t_arr,
    CASE WHEN json_exists(j, '$.DEP_DELAY') THEN json_type(j, '$.DEP_DELAY') END AS t_dep,
    CASE WHEN json_exists(j, '$.CANCELLED') THEN json_type(j, '$.CANCELLED') END AS t_can
  FROM parsed),
reasons AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT utf8_valid THEN 'bad_utf8'
         WHEN j IS NULL OR jt <> 'OBJECT' THEN 'bad_json'
         WHEN coalesce(t_origin, 'NULL') NOT IN ('NULL', 'VARCHAR')
           OR coalesce(t_arr, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
           OR coalesce(t_dep, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
           OR coalesce(t_can, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_type'
    END AS reason
  FROM typed),
decoded AS (
  SELECT seq, window_id, kafka_partition, kafka_offset, value, reason, reason IS NULL AS ok,
    CASE WHEN reason IS NULL AND t_origin = 'VARCHAR' THEN json_extract_string(j, '$.ORIGIN') END AS ORIGIN,
    CASE WHEN reason IS NULL AND t_arr <> 'NULL' THEN CAST(json_extract(j, '$.ARR_DELAY') AS DOUBLE) END AS ARR_DELAY,
    CASE WHEN reason IS NULL AND t_dep <> 'NULL' THEN CAST(json_extract(j, '$.DEP_DELAY') AS DOUBLE) END AS DEP_DELAY,
    CASE WHEN reason IS NOT NULL THEN NULL
         WHEN t_can IS NULL THEN 0.0
         WHEN t_can = 'NULL' THEN NULL
         ELSE CAST(json_extract(j, '$.CANCELLED') AS DOUBLE) END AS CANCELLED,
    CASE WHEN reason IS NULL AND json_type(j, '$.FL_DATE') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.FL_DATE'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(j, '$.FL_DATE') AS DATE) END AS FL_DATE,
    broker_ts
  FROM reasons),
valid AS (
  SELECT seq, window_id, kafka_partition, ORIGIN, ARR_DELAY, DEP_DELAY, FL_DATE, broker_ts FROM decoded
  WHERE ok AND CANCELLED = 0 AND ORIGIN IS NOT NULL AND ORIGIN <> ''
    AND ARR_DELAY IS NOT NULL AND DEP_DELAY IS NOT NULL)
"""

_MESSAGES = f"WITH {_FIRST_DELIVERY}, {_DECODED}"

DECODE_MESSAGES_SQL = f"""{_MESSAGES}
SELECT seq, window_id, ok, ORIGIN, ARR_DELAY, DEP_DELAY, CANCELLED FROM decoded
"""

BAD_MESSAGES_SQL = f"""{_MESSAGES}
SELECT seq, kafka_partition, kafka_offset, reason, value FROM decoded WHERE NOT ok
"""

VALID_MESSAGES_SQL = f"""{_MESSAGES}
SELECT seq, window_id, ORIGIN, ARR_DELAY, DEP_DELAY FROM valid
"""

_MEANS = """
means AS (
  SELECT window_id, ORIGIN AS origin, count(*) AS n_valid,
         avg(ARR_DELAY) AS recent_delay, avg(DEP_DELAY) AS recent_dep_delay
  FROM valid GROUP BY 1, 2)
"""

WINDOW_MEANS_SQL = f"""{_MESSAGES}, {_MEANS}
SELECT * FROM means
"""

_LATEST = """
latest AS (
  SELECT origin, window_id, recent_delay, recent_dep_delay FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY window_id DESC) AS rn FROM means)
  WHERE rn = 1)
"""

LATEST_WINDOW_PER_AIRPORT_SQL = f"""{_MESSAGES}, {_MEANS}, {_LATEST}
SELECT * FROM latest
"""

WINDOW_UPDATE_PROGRESS_SQL = f"""{_MESSAGES}, {_MEANS},
wins AS (SELECT DISTINCT CAST(floor(seq / 100) AS BIGINT) AS window_id FROM flight_messages),
per AS (
  SELECT w.window_id, CAST(count(m.origin) AS BIGINT) AS updated
  FROM wins w LEFT JOIN means m ON m.window_id = w.window_id GROUP BY w.window_id)
SELECT window_id, updated, CAST(sum(updated) OVER (ORDER BY window_id) AS BIGINT) AS total FROM per
"""

FLUSH_TAIL_WINDOW_SQL = f"""{_MESSAGES}, {_MEANS},
last AS (
  SELECT CAST(floor(seq / 100) AS BIGINT) AS window_id, count(DISTINCT seq) AS messages
  FROM flight_messages GROUP BY 1 ORDER BY 1 DESC LIMIT 1)
SELECT m.window_id, m.origin, m.n_valid, m.recent_delay, m.recent_dep_delay
FROM means m JOIN last l ON m.window_id = l.window_id WHERE l.messages < 100
"""

WINDOW_QUALITY_SQL = f"""{_MESSAGES},
per_seq AS (SELECT seq, count(*) AS deliveries FROM flight_messages GROUP BY seq)
SELECT d.window_id, count(*) AS messages,
       CAST(sum(p.deliveries) - count(*) AS BIGINT) AS extra_deliveries,
       count(*) FILTER (WHERE NOT d.ok) AS bad,
       count(*) FILTER (WHERE d.ok AND v.seq IS NULL) AS invalid,
       count(v.seq) AS valid,
       count(DISTINCT v.ORIGIN) AS airports
FROM decoded d JOIN per_seq p USING (seq) LEFT JOIN valid v USING (seq)
GROUP BY d.window_id
"""

_SPEED_VIEW = f"""{_MESSAGES}, {_MEANS}, {_LATEST},
speed AS (
  SELECT origin, recent_delay, recent_dep_delay FROM latest
  UNION ALL
  SELECT r.origin, r.recent_delay, r.recent_dep_delay FROM recent_delays r
  WHERE r.origin NOT IN (SELECT origin FROM latest))
"""

SPEED_VIEW_SQL = f"""{_SPEED_VIEW}
SELECT * FROM speed
"""

# Without sequence numbers: one row per record, windows by partition and offset, the newest by broker time.
PLAIN_TOPIC_SPEED_VIEW_SQL = f"""WITH
first AS (SELECT DISTINCT kafka_offset AS seq, kafka_partition, kafka_offset, broker_ts, value FROM flight_messages),
{_DECODED},
times AS (SELECT kafka_partition, window_id, max(broker_ts) AS latest FROM decoded GROUP BY ALL),
means AS (
  SELECT kafka_partition, window_id, ORIGIN AS origin, avg(ARR_DELAY) AS recent_delay, avg(DEP_DELAY) AS recent_dep_delay
  FROM valid GROUP BY ALL),
newest AS (
  SELECT origin, recent_delay, recent_dep_delay FROM means JOIN times USING (kafka_partition, window_id)
  QUALIFY row_number() OVER (PARTITION BY origin ORDER BY latest DESC, kafka_partition DESC, window_id DESC) = 1)
SELECT * FROM newest
UNION ALL
SELECT origin, recent_delay, recent_dep_delay FROM recent_delays WHERE origin NOT IN (SELECT origin FROM newest)
"""

# The history holds complete windows only.
STREAM_WINDOW_MEANS_SQL = f"""{_MESSAGES}, {_MEANS},
complete AS (SELECT window_id FROM decoded GROUP BY window_id HAVING count(*) = 100)
SELECT * FROM means WHERE window_id IN (SELECT window_id FROM complete)
"""

COMPLETE_SPEED_ROWS_SQL = f"""{_SPEED_VIEW}
SELECT * FROM speed
WHERE recent_delay IS NOT NULL AND NOT isnan(recent_delay)
  AND recent_dep_delay IS NOT NULL AND NOT isnan(recent_dep_delay)
"""

SPEED_AIRPORT_LOOKUP_SQL = f"""{_SPEED_VIEW}
SELECT * FROM speed WHERE origin = 'JFK'
"""

TOP_RECENT_SQL = f"""WITH complete AS ({COMPLETE_SPEED_ROWS_SQL})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY recent_delay DESC, origin ASC) AS INTEGER) AS rank,
         origin, recent_delay, recent_dep_delay FROM complete)
WHERE rank <= 20
"""

DUPLICATE_MESSAGES_SQL = """
SELECT seq, count(*) AS deliveries,
       count(DISTINCT (kafka_partition, kafka_offset)) AS records,
       (count(value) = 0) OR (count(value) = count(*) AND min(value) = max(value)) AS same_value
FROM flight_messages GROUP BY seq HAVING count(*) > 1
"""

MESSAGE_PREVIEW_SQL = f"""WITH {_FIRST_DELIVERY}
SELECT seq, kafka_partition, kafka_offset, value FROM first ORDER BY seq LIMIT 10
"""

RUNNING_AIRPORT_MEANS_SQL = f"""{_MESSAGES}
SELECT ORIGIN AS origin, count(*) AS n_valid, avg(ARR_DELAY) AS mean_delay, avg(DEP_DELAY) AS mean_dep_delay
FROM valid GROUP BY ORIGIN
"""

UPSERT_RECENT_DELAYS_SQL = f"""{_MESSAGES}, {_MEANS},
firstw AS (SELECT DISTINCT CAST(floor(seq / 100) AS BIGINT) AS window_id FROM flight_messages
           ORDER BY window_id LIMIT 10),
upd AS (
  SELECT origin, recent_delay, recent_dep_delay FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY window_id DESC) AS rn
    FROM means WHERE window_id IN (SELECT window_id FROM firstw))
  WHERE rn = 1)
SELECT * FROM upd
UNION ALL
SELECT r.origin, r.recent_delay, r.recent_dep_delay FROM recent_delays r WHERE r.origin NOT IN (SELECT origin FROM upd)
"""

LATE_MESSAGES_SQL = f"""{_MESSAGES},
aged AS (
  SELECT ORIGIN, CAST(floor(epoch(broker_ts) / 86400) AS BIGINT) - (FL_DATE - DATE '1970-01-01') AS late_days
  FROM valid WHERE FL_DATE IS NOT NULL)
SELECT ORIGIN AS origin, count(*) AS messages, count(*) FILTER (WHERE late_days > 1) AS late_messages,
       CAST(max(late_days) AS BIGINT) AS max_late_days,
       count(*) FILTER (WHERE late_days > 1) / count(*) * 100 AS late_share
FROM aged GROUP BY ORIGIN
"""
