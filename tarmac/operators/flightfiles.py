"""Landed CSV lines to typed flight records and quarantined lines.

Every line of a landed copy is exactly one of: blank, a header, a well-formed
flight record, or a rejected line (quarantined with its reason).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.csvline import N_FIELDS, with_parsed_line
from tarmac.schemas import FLIGHT_COLUMNS

STATUS_RECORD = "record"
STATUS_REJECTED = "rejected"
STATUS_SKIPPED = "skipped"


def classified_lines(landed: DataFrame) -> DataFrame:
    """Each landed line with ``status`` (record, rejected, skipped), ``reason`` and the typed columns."""
    parsed = with_parsed_line(landed, "line")
    status = (
        F.when(F.col("blank") | F.col("header"), STATUS_SKIPPED)
        .when(F.col("well_formed"), STATUS_RECORD)
        .otherwise(STATUS_REJECTED)
    )
    reason = F.when(F.col("field_count") != N_FIELDS, "field_count").otherwise("bad_value")
    return parsed.withColumn("status", status).withColumn(
        "reason", F.when(F.col("status") == STATUS_REJECTED, reason)
    ).withColumn("line", F.when(F.col("status") == STATUS_REJECTED, F.col("line")))


def flight_records(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == STATUS_RECORD).select("file_name", "line_no", *FLIGHT_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == STATUS_REJECTED).select(
        "file_name", "line_no", "reason", "field_count", "line"
    )
