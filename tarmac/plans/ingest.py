"""Ingest and publish jobs: delivered CSV files to the batch view, flight rows to the topic.

The batch job runs in three steps, each reading what the previous one wrote:

1. land the delivered files into the raw zone (``tarmac.sources.landing``);
2. parse every landed line once into a Parquet table partitioned by status, so
   flight records and quarantined lines come from the same single parse;
3. clean the records, aggregate per origin airport and replace the stored batch
   view, checking the stored row count and reporting loaded and clean rows.
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.messages import encode_flight
from tarmac.operators import cleaning, corrections, delays, flightfiles, numbering
from tarmac.plans import speed as speed_plans
from tarmac.schemas import (
    BATCH_VIEW_SCHEMA,
    BATCH_VIEW_TABLE,
    FLIGHT_FIELDS,
    FLIGHT_HEADER,
    SPEED_VIEW_SCHEMA,
    SPEED_VIEW_TABLE,
)
from tarmac.session import cluster_session
from tarmac.sources import files, history, landing, tables, topic, views
from tarmac.sources.workdir import job_folder

log = logging.getLogger(__name__)


# ---------------------------------------------------------------------------
# Reusable steps.
# ---------------------------------------------------------------------------


def parse_landed(spark: SparkSession, raw_zone: str, parsed_dir: str) -> None:
    """Parse every landed line once and store it partitioned by status (record, rejected, skipped).

    Readers select a status by partition pruning; filtering on the computed status before
    the write would make Catalyst inline the whole parse into the filter.
    """
    _classified(landing.landed_lines(spark, raw_zone)).write.mode("overwrite").partitionBy("status").parquet(parsed_dir)


def _classified(lines: DataFrame) -> DataFrame:
    return flightfiles.classified_lines(lines).drop("blank", "header", "well_formed", "load_ts")


def _parsed(spark: SparkSession, parsed_dir: str) -> DataFrame:
    # Without any line there is no file to take the schema from.
    schema = _classified(spark.createDataFrame([], landing.LANDED_SCHEMA)).schema
    return spark.read.schema(schema).parquet(parsed_dir)


def parsed_records(spark: SparkSession, parsed_dir: str) -> DataFrame:
    return flightfiles.flight_records(_parsed(spark, parsed_dir))


def parsed_rejects(spark: SparkSession, parsed_dir: str) -> DataFrame:
    return flightfiles.rejected_lines(_parsed(spark, parsed_dir))


def run_batch_job(
    spark: SparkSession, lines: DataFrame, work_dir: str, table: str = BATCH_VIEW_TABLE
) -> tuple[DataFrame, dict]:
    """Land, parse, aggregate and replace the stored batch view; returns the stored rows and the run's counts.

    Deliveries without a valid line give an empty view and counts of 0.  On any error, a
    stored row count that is not one per origin included, the table stays as it was.
    """
    raw_zone, parsed_dir = f"{work_dir}/raw", f"{work_dir}/parsed"
    landing.land_files(spark, lines, raw_zone)
    parse_landed(spark, raw_zone, parsed_dir)
    records = parsed_records(spark, parsed_dir)
    return store_batch_view(records, table)


def store_batch_view(records: DataFrame, table: str = BATCH_VIEW_TABLE) -> tuple[DataFrame, dict]:
    """Aggregate flight records per airport and make the result the stored batch view."""
    spark, loaded, made = records.sparkSession, Observation("loaded"), Observation("made")
    # Counted on the way through, so the records are read and parsed once.
    seen = records.observe(loaded, F.count(F.lit(1)).alias("rows"))
    view = delays.airport_delay_stats(cleaning.clean_flights(seen)).observe(made, F.count(F.lit(1)).alias("rows"))
    root = views.table_root(spark, table)
    folder = views.write_version(view.select(*BATCH_VIEW_SCHEMA.names), root)
    stored = spark.read.schema(BATCH_VIEW_SCHEMA).parquet(folder)
    counts = stored.agg(
        F.coalesce(F.sum("total_flights"), F.lit(0)).alias("clean_rows"), F.count_distinct("origin").alias("airports"),
        F.count(F.lit(1)).alias("stored_airports"),
    ).first().asDict()
    # Spark skips the counting where it finds nothing to aggregate.
    expected = made.get["rows"] if counts["stored_airports"] else 0
    counts["loaded_rows"] = loaded.get["rows"] if counts["stored_airports"] else records.count()
    if not counts["stored_airports"] == counts["airports"] == expected:
        raise RuntimeError(f"{folder} holds {counts['stored_airports']} rows, expected {expected}, one per airport")
    views.set_current(spark, root, folder)
    views.attach_view(spark, table, BATCH_VIEW_SCHEMA)
    log.info("batch view: %(loaded_rows)d rows loaded, %(clean_rows)d clean, %(airports)d airports", counts)
    return stored, counts


# ---------------------------------------------------------------------------
# Queries over a folder of input tables.
# ---------------------------------------------------------------------------


def land_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the delivered files into a fresh raw zone and list what is landed."""
    raw_zone = job_folder(spark, "raw_zone")
    landing.land_files(spark, tables.flight_lines(spark, tables_dir), raw_zone)
    return landing.landed_files(spark, raw_zone)


def _landed_and_parsed(spark: SparkSession, tables_dir: str) -> str:
    work = job_folder(spark, "flight_files")
    landing.land_files(spark, tables.flight_lines(spark, tables_dir), f"{work}/raw")
    parse_landed(spark, f"{work}/raw", f"{work}/parsed")
    return f"{work}/parsed"


def read_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight rows of the landed files, with file_name and line_no; malformed lines dropped."""
    return parsed_records(spark, _landed_and_parsed(spark, tables_dir))


def malformed_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: landed lines that are neither blank, header nor well formed, with the reason."""
    return parsed_rejects(spark, _landed_and_parsed(spark, tables_dir))


def late_filed_lines(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """Data lines whose flight date lies before the month their file is named for, with counts per file."""
    month = F.regexp_extract("file_name", r"^[^_]*_[^_]*_(0[1-9]|1[0-2])(?:_|$)", 1)
    rows = read_flight_files(spark, tables_dir).withColumn("file_month", F.try_to_date(F.concat_ws("-", F.lit(year), month, F.lit("01"))))
    late = F.col("FL_DATE") < F.col("file_month")
    files_seen = rows.groupBy("file_name").agg(F.count_if(late).alias("file_late"), F.count(F.lit(1)).alias("file_lines"))
    return rows.where(late).join(files_seen, "file_name").select(
        "file_name", "line_no", "file_month", "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST",
        F.date_diff("file_month", "FL_DATE").alias("days_before"), "file_late", "file_lines",
    )


def corrected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights whose arrival delay was corrected when their file was delivered again."""
    path = job_folder(spark, "file_copies")
    rows = corrections.comparable_rows(tables.flight_lines(spark, tables_dir))
    rows.write.parquet(path)
    return corrections.corrected_rows(spark.read.schema(rows.schema).parquet(path))


def flight_history_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put the flight history and the newly delivered files into one store of distinct records."""
    store = job_folder(spark, "flight_history")
    history.add_flights(tables.flight_rows(spark, tables_dir), store)
    history.add_flights(read_flight_files(spark, tables_dir), store)
    return history.stored_flights(spark, store)


def build_batch_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job over the delivered files and return the stored batch view."""
    return run_batch_job(spark, tables.flight_lines(spark, tables_dir), job_folder(spark, "batch_job"))[0]


def batch_job_from_csv(spark: SparkSession, path: str, table: str = BATCH_VIEW_TABLE) -> DataFrame:
    """Run the batch job over header CSV files (a folder, path or glob) and return the stored batch view.

    Columns are found by their names in each file's header; others may come and go.
    """
    return store_batch_view(files.read_batch_columns(spark, path), table)[0]


def publish_flight_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every flight row as a compressed JSON message with a gap-free seq; read the topic back."""
    topic_dir = job_folder(spark, "topic")
    flights = tables.flight_rows(spark, tables_dir)
    messages = numbering.with_sequence(flights, "seq").select("seq", encode_flight().alias("value"))
    topic.publish_files(messages, topic_dir)
    return spark.read.parquet(topic_dir).select("seq", "value")


def export_speed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the recent-delay table as CSV files with a header and read the folder back."""
    path = job_folder(spark, "speed_view_export")
    views.export_csv(speed_plans.speed_view_snapshot(spark, tables_dir), path)
    return views.read_csv_export(spark, path, SPEED_VIEW_SCHEMA)


def describe_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog check: build and store both views, then list their columns and types."""
    build_batch_view(spark, tables_dir)
    views.save_speed_view(speed_plans.speed_view_snapshot(spark, tables_dir))
    return views.describe_tables(spark, [BATCH_VIEW_TABLE, SPEED_VIEW_TABLE])


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m tarmac.plans.ingest <CSV files, or a .parquet table of lines> [work folder]``."""
    argv = sys.argv[1:] if argv is None else argv
    logging.basicConfig(level=logging.INFO)
    spark = cluster_session("tarmac-batch-job")
    try:
        if argv[0].rstrip("/").endswith(".parquet"):
            work = argv[1] if len(argv) > 1 else job_folder(spark, "batch_job")
            run_batch_job(spark, spark.read.parquet(argv[0]), work)
        else:
            batch_job_from_csv(spark, argv[0])
        return 0
    except Exception:
        log.exception("batch job failed")
        return 1
    finally:
        spark.stop()


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_LANDED = """
landed_copy AS (SELECT file_name, max(load_ts) AS load_ts, count(DISTINCT load_ts) AS copies
                FROM flight_lines GROUP BY file_name),
landed AS (SELECT f.* FROM flight_lines f JOIN landed_copy c USING (file_name, load_ts))
"""

LAND_FLIGHT_FILES_SQL = f"""WITH {_LANDED}
SELECT c.file_name, c.load_ts, c.copies, count(*) AS lines, CAST(sum(strlen(l.line) + 1) AS BIGINT) AS bytes
FROM landed_copy c JOIN landed l USING (file_name, load_ts)
GROUP BY c.file_name, c.load_ts, c.copies
"""


# Stated apart from the parser's patterns, so that a fault in those shows.
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'
_INT = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _duck_typed(i: int, name: str, dtype) -> tuple[str, str]:
    t = f"t{i}"
    kind = dtype.typeName()
    if kind == "integer":
        return f"TRY_CAST({t} AS INTEGER)", f"regexp_full_match({t}, '{_INT}') AND TRY_CAST({t} AS INTEGER) IS NOT NULL"
    if kind == "double":
        return f"TRY_CAST({t} AS DOUBLE)", f"regexp_full_match({t}, '{_DECIMAL}') AND TRY_CAST({t} AS DOUBLE) IS NOT NULL"
    if kind == "date":
        return f"TRY_CAST({t} AS DATE)", f"regexp_full_match({t}, '{_DATE}') AND TRY_CAST({t} AS DATE) IS NOT NULL"
    return t, "TRUE"


_TOKENS = ",\n".join(
    f"CASE WHEN tok[{i + 1}] LIKE '\"%\"' AND length(tok[{i + 1}]) >= 2 "
    f"THEN replace(tok[{i + 1}][2:-2], '\"\"', '\"') ELSE tok[{i + 1}] END AS t{i}"
    for i in range(len(FLIGHT_FIELDS))
)
_CHECKS = " AND ".join(
    f"(t{i} IS NULL OR t{i} = '' OR ({_duck_typed(i, n, d)[1]}))" for i, (n, d) in enumerate(FLIGHT_FIELDS)
)
_VALUES = ",\n".join(
    f"CASE WHEN t{i} IS NULL OR t{i} = '' THEN NULL ELSE {_duck_typed(i, n, d)[0]} END AS {n}"
    for i, (n, d) in enumerate(FLIGHT_FIELDS)
)

_PARSED = f"""
prepared AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') AS prep
  FROM landed),
tokens AS (
  SELECT *, trim(prep) = '' AS blank, prep = '{FLIGHT_HEADER}' AS header,
         regexp_extract_all(',' || prep, '{_FIELD}', 1) AS tok
  FROM prepared),
texts AS (SELECT *, len(tok) AS field_count, {_TOKENS} FROM tokens),
checked AS (SELECT *, field_count = {len(FLIGHT_FIELDS)} AND ({_CHECKS}) AS well_formed FROM texts)
"""

READ_FLIGHT_FILES_SQL = f"""WITH {_LANDED}, {_PARSED}
SELECT file_name, line_no, {_VALUES}
FROM checked WHERE NOT blank AND NOT header AND well_formed
"""

MALFORMED_FLIGHT_LINES_SQL = f"""WITH {_LANDED}, {_PARSED}
SELECT file_name, line_no,
       CASE WHEN field_count <> {len(FLIGHT_FIELDS)} THEN 'field_count' ELSE 'bad_value' END AS reason,
       CAST(field_count AS INTEGER) AS field_count, line
FROM checked WHERE NOT blank AND NOT header AND NOT well_formed
"""

LATE_FILED_LINES_SQL = f"""WITH {_LANDED}, {_PARSED},
records AS (SELECT file_name, line_no, {_VALUES} FROM checked WHERE NOT blank AND NOT header AND well_formed),
dated AS (SELECT *, try_cast('2026-' || split_part(file_name, '_', 3) || '-01' AS DATE) AS file_month FROM records),
counted AS (SELECT *, count(*) FILTER (WHERE FL_DATE < file_month) OVER (PARTITION BY file_name) AS file_late,
                   count(*) OVER (PARTITION BY file_name) AS file_lines FROM dated)
SELECT file_name, line_no, file_month, FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST,
       CAST(date_diff('day', FL_DATE, file_month) AS INTEGER) AS days_before, file_late, file_lines
FROM counted WHERE FL_DATE < file_month
"""

BUILD_BATCH_VIEW_SQL = f"""WITH {_LANDED}, {_PARSED},
records AS (SELECT file_name, line_no, {_VALUES} FROM checked WHERE NOT blank AND NOT header AND well_formed),
clean AS (SELECT * FROM records
          WHERE CANCELLED = 0 AND ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY) AND ORIGIN IS NOT NULL)
SELECT ORIGIN AS origin,
       avg(ARR_DELAY) AS avg_delay,
       avg(CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END) AS avg_dep_delay,
       count(*) AS total_flights,
       count(*) FILTER (WHERE ARR_DELAY > 15) AS delayed_flights,
       avg(CASE WHEN isnan(DISTANCE) THEN NULL ELSE DISTANCE END) AS avg_distance,
       avg(CASE WHEN isnan(AIR_TIME) THEN NULL ELSE AIR_TIME END) AS avg_air_time,
       count(*) FILTER (WHERE ARR_DELAY > 15) / count(*) * 100 AS delay_rate
FROM clean GROUP BY ORIGIN
"""

# 0.0 is added to make a negative zero positive; the sign of a zero does not tell records apart.
_DISTINCT_COLUMNS = ", ".join(f"{n} + 0.0::DOUBLE AS {n}" if d.typeName() == "double" else n for n, d in FLIGHT_FIELDS)

FLIGHT_HISTORY_STORE_SQL = f"""WITH delivered AS ({READ_FLIGHT_FILES_SQL})
SELECT {_DISTINCT_COLUMNS} FROM flight_rows UNION SELECT {_DISTINCT_COLUMNS} FROM delivered
"""

_OTHERS = ", ".join(n for n, _ in FLIGHT_FIELDS if n != "ARR_DELAY")

CORRECTED_ROWS_SQL = f"""WITH landed AS (SELECT *, line_no * 1000000 + dense_rank() OVER (PARTITION BY file_name ORDER BY load_ts) AS place FROM flight_lines),
{_PARSED.replace("file_name, line_no, line,", "file_name, place AS line_no, line,", 1)},
records AS (SELECT file_name, line_no // 1000000 AS line_no, line_no % 1000000 AS copy, line, {_VALUES}
            FROM checked WHERE NOT blank AND NOT header AND well_formed),
nth AS (SELECT *, row_number() OVER (PARTITION BY file_name, copy, {_OTHERS} ORDER BY line_no) AS nth FROM records),
copies AS (SELECT file_name, load_ts, dense_rank() OVER (PARTITION BY file_name ORDER BY load_ts) AS copy
           FROM (SELECT DISTINCT file_name, load_ts FROM flight_lines))
SELECT b.file_name, cb.load_ts, b.line_no, ca.load_ts AS old_load_ts, a.line_no AS old_line_no,
       a.ARR_DELAY AS old_delay, b.ARR_DELAY AS new_delay, b.line
FROM nth b JOIN nth a ON a.file_name = b.file_name AND a.copy = b.copy - 1 AND a.nth = b.nth
  AND {" AND ".join(f"a.{n} IS NOT DISTINCT FROM b.{n}" for n, _ in FLIGHT_FIELDS if n != "ARR_DELAY")}
JOIN copies ca ON ca.file_name = a.file_name AND ca.copy = a.copy
JOIN copies cb ON cb.file_name = b.file_name AND cb.copy = b.copy
WHERE a.ARR_DELAY IS DISTINCT FROM b.ARR_DELAY
"""

DESCRIBE_VIEWS_SQL = """
SELECT * FROM (VALUES
  ('batch_views.airport_delay_stats', 1, 'origin', 'string'),
  ('batch_views.airport_delay_stats', 2, 'avg_delay', 'double'),
  ('batch_views.airport_delay_stats', 3, 'avg_dep_delay', 'double'),
  ('batch_views.airport_delay_stats', 4, 'total_flights', 'bigint'),
  ('batch_views.airport_delay_stats', 5, 'delayed_flights', 'bigint'),
  ('batch_views.airport_delay_stats', 6, 'avg_distance', 'double'),
  ('batch_views.airport_delay_stats', 7, 'avg_air_time', 'double'),
  ('batch_views.airport_delay_stats', 8, 'delay_rate', 'double'),
  ('realtime.recent_delays', 1, 'origin', 'string'),
  ('realtime.recent_delays', 2, 'recent_delay', 'double'),
  ('realtime.recent_delays', 3, 'recent_dep_delay', 'double'))
  AS t(table_name, position, column_name, data_type)
"""

if __name__ == "__main__":
    sys.exit(main())
