"""Reading delivered flight CSV files directly from storage.

``read_flight_csv`` reads header CSV files with the explicit 27-column schema (no
inference, so one bad token cannot change a column's type).  Spark's CSV reader
drops malformed records per selected columns, so the set of dropped lines can
depend on the projection; for a result that does not, land the files as lines and
parse them with ``tarmac.plans.ingest`` (every line parsed once, in full).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import csvline
from tarmac.schemas import FLIGHT_SCHEMA


def read_flight_csv(spark: SparkSession, path: str, drop_malformed: bool = True) -> DataFrame:
    """Header CSV files under ``path`` (a folder or glob) as typed flight rows."""
    return (
        spark.read.schema(FLIGHT_SCHEMA)
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "DROPMALFORMED" if drop_malformed else "PERMISSIVE")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered files under ``path`` as lines (file_name, load_ts, line_no, line), ready to land.

    A large file is read in several splits; each split's lines are numbered in order,
    and each split is offset by the lines of the earlier splits of the same file (a
    window over the splits of one file, never over its lines).  load_ts is the file's
    modification time.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    rows = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("load_ts"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    line_no = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return rows.join(offsets, ["_path", "_block"]).select(
        "file_name", "load_ts", line_no.cast(T.LongType()).alias("line_no"), "line"
    )


BATCH_COLUMNS = ("ORIGIN", "CANCELLED", "ARR_DELAY", "DEP_DELAY", "DISTANCE", "AIR_TIME")


def read_batch_columns(spark: SparkSession, path: str) -> DataFrame:
    """The columns the batch view needs, from header CSV files with any columns in any order.

    Each file's header is the line at its start; one row per file is kept of it, and the
    lines are matched to it by file.  A line with another number of fields than its header,
    or with text where a number belongs, is dropped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), csvline.prepared_line("value").alias("line"),
    )
    # The first line of a file is the one with the smallest id in the split that starts at 0.
    headers = lines.where("block = 0").groupBy("file").agg(F.min_by("line", "id").alias("header"), F.min("id").alias("first"))
    names = F.transform(csvline.raw_fields(F.col("header")), csvline.unquote)
    places = headers.select("file", "first", F.size(names).alias("width"), *(F.array_position(names, c).alias(f"at_{c}") for c in BATCH_COLUMNS))
    rows = lines.join(places, "file").where(F.col("id") != F.col("first")).withColumn("fields", csvline.raw_fields(F.col("line")))
    rows = rows.where((F.trim("line") != "") & (F.size("fields") == F.col("width")))
    text = {c: csvline.unquote(F.get("fields", F.col(f"at_{c}").cast("int") - 1)) for c in BATCH_COLUMNS}
    rows = rows.select(*(F.when(t != "", t).alias(c) for c, t in text.items()))
    numbers = {c: F.when(F.col(c).rlike(csvline.DECIMAL_PATTERN), F.col(c).try_cast("double")) for c in BATCH_COLUMNS[1:]}
    sound = [F.col(c).isNull() | n.isNotNull() for c, n in numbers.items()]
    return rows.where(reduce(Column.__and__, sound)).select("ORIGIN", *(n.alias(c) for c, n in numbers.items()))
