"""Reading the raw input tables of a data folder.

Each input is one Parquet table named after its content.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_ROWS = "flight_rows"
FLIGHT_LINES = "flight_lines"
FLIGHT_MESSAGES = "flight_messages"
RECENT_DELAYS = "recent_delays"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight history: one row per flight leg, the 27 source columns."""
    return read_table(spark, tables_dir, FLIGHT_ROWS)


def flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of delivered CSV files: file_name, load_ts, line_no, line."""
    return read_table(spark, tables_dir, FLIGHT_LINES)


def flight_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight topic as read: seq, kafka_partition, kafka_offset, broker_ts, value."""
    return read_table(spark, tables_dir, FLIGHT_MESSAGES)


def recent_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior content of the recent-delay table: origin, recent_delay, recent_dep_delay."""
    return read_table(spark, tables_dir, RECENT_DELAYS)
