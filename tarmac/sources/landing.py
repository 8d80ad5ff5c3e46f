"""The raw zone: delivered flight CSV files, landed one folder per file name.

A delivered file arrives as lines (file_name, load_ts, line_no, line).  A *copy*
of a file is the set of lines sharing (file_name, load_ts); a later copy (greater
load_ts) is a corrected version and replaces the earlier one.

Layout under the raw-zone folder:

* ``lines/file_name=<name>/`` holds the landed copy of each file (load_ts,
  line_no, line), written with dynamic partition overwrite so that landing a file
  replaces only that file's folder;
* ``copies/`` is an append-only log of every copy ever delivered (file_name,
  load_ts), from which the landed copy and the number of copies follow.

Landing is idempotent and order-free: a copy is written only when it is newer than
every copy already logged for its name, and re-landing a copy changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.workdir import path_exists

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("load_ts", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
    ]
)
LINES_PER_WRITER = 1_000_000

COPIES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True), T.StructField("load_ts", T.TimestampType(), True)]
)


def _lines_path(raw_zone: str) -> str:
    return f"{raw_zone.rstrip('/')}/lines"


def _copies_path(raw_zone: str) -> str:
    return f"{raw_zone.rstrip('/')}/copies"


def logged_copies(spark: SparkSession, raw_zone: str) -> DataFrame:
    path = _copies_path(raw_zone)
    if not path_exists(spark, path):
        return spark.createDataFrame([], COPIES_SCHEMA)
    return spark.read.schema(COPIES_SCHEMA).parquet(path)


def land_files(spark: SparkSession, lines: DataFrame, raw_zone: str) -> None:
    """Land delivered lines into the raw zone; newer copies replace older ones per file name."""
    incoming = lines.groupBy("file_name").agg(F.max("load_ts").alias("load_ts"))
    landed = logged_copies(spark, raw_zone).groupBy("file_name").agg(F.max("load_ts").alias("landed_ts"))
    winners = (
        incoming.join(landed, "file_name", "left")
        .where(F.col("landed_ts").isNull() | (F.col("load_ts") > F.col("landed_ts")))
        .select("file_name", "load_ts")
    )
    new_lines = lines.join(winners, ["file_name", "load_ts"], "left_semi")
    (
        new_lines.select("load_ts", "line_no", "line", "file_name")
        # One writer per chunk of a file, so a very large file is not written by a single task.
        .repartition("file_name", F.floor(F.col("line_no") / F.lit(LINES_PER_WRITER)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(_lines_path(raw_zone))
    )
    # Logged only once the lines are written, so a failed landing is simply redone.
    (
        lines.select("file_name", "load_ts")
        .distinct()
        .write.mode("append")
        .parquet(f"{_copies_path(raw_zone)}/landing={uuid.uuid4().hex}")
    )


def landed_lines(spark: SparkSession, raw_zone: str) -> DataFrame:
    """The lines of every landed copy: file_name, load_ts, line_no, line."""
    path = _lines_path(raw_zone)
    if not path_exists(spark, path):
        return spark.createDataFrame([], LANDED_SCHEMA).select("file_name", "load_ts", "line_no", "line")
    return (
        spark.read.schema(LANDED_SCHEMA)
        .option("basePath", path)
        .parquet(path)
        .select("file_name", "load_ts", "line_no", "line")
    )


def landed_files(spark: SparkSession, raw_zone: str) -> DataFrame:
    """One row per landed file: file_name, load_ts, copies, lines, bytes (UTF-8 plus one newline per line)."""
    per_file = landed_lines(spark, raw_zone).groupBy("file_name").agg(
        F.max("load_ts").alias("load_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )
    copies = logged_copies(spark, raw_zone).groupBy("file_name").agg(
        F.count_distinct("load_ts").alias("copies")
    )
    return per_file.join(copies, "file_name", "left").select(
        "file_name", "load_ts", F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"), "lines", "bytes"
    )
