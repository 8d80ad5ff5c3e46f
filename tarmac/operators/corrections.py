"""What changed between successive delivered copies of a file.

Rows carry no id, so a row of one copy is matched with the next copy's row that has the
same values in all columns but the one under audit.  Where a copy repeats those values, its
first such row matches the other's first, the second its second, and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.csvline import with_parsed_line
from tarmac.operators.records import record_digest
from tarmac.schemas import FLIGHT_COLUMNS


def comparable_rows(lines: DataFrame) -> DataFrame:
    """The lines of files delivered more than once, each with the digest of all its values but the delay.

    ``lines`` are delivered lines (file_name, load_ts, line_no, line) of every copy.  ``copy``
    numbers the copies of a file by delivery; the digest is null unless the line is a flight record.
    Store the result before ``corrected_rows``, or Spark parses each line once for every use of a value.
    """
    copies = lines.select("file_name", "load_ts").distinct()
    of_file = Window.partitionBy("file_name")
    copies = copies.select(
        "file_name", "load_ts", F.row_number().over(of_file.orderBy("load_ts")).alias("copy"), F.count("*").over(of_file).alias("copies")
    ).where("copies > 1").drop("copies")
    record = F.col("well_formed") & ~F.col("blank") & ~F.col("header")
    digest = F.when(record, record_digest([c for c in FLIGHT_COLUMNS if c != "ARR_DELAY"])).alias("digest")
    parsed = with_parsed_line(lines.join(copies, ["file_name", "load_ts"]))
    return parsed.select("file_name", "load_ts", "copy", "line_no", "line", "ARR_DELAY", digest)


def corrected_rows(rows: DataFrame) -> DataFrame:
    """Flights whose arrival delay a later copy of the same file changed; ``rows`` are comparable rows.

    Returns file_name, load_ts, line_no and line of the later copy, old_load_ts and old_line_no
    of the one before it, old_delay and new_delay.  Rows without a match are no corrections.
    """
    # Both windows are served by one shuffle on the file and the row's values.
    alike = Window.partitionBy("file_name", "digest", "copy").orderBy("line_no")
    records = rows.where("digest IS NOT NULL").repartition("file_name", "digest")
    nth = records.withColumn("nth", F.row_number().over(alike))
    over_copies = Window.partitionBy("file_name", "digest", "nth").orderBy("copy")
    old = {c: F.lag(c).over(over_copies) for c in ("copy", "load_ts", "line_no", "ARR_DELAY")}
    matched = nth.withColumns({f"old_{c}": v for c, v in old.items()}).where("old_copy = copy - 1")
    return matched.where("NOT ARR_DELAY <=> old_ARR_DELAY").select(
        "file_name", "load_ts", "line_no", "old_load_ts", "old_line_no",
        F.col("old_ARR_DELAY").alias("old_delay"), F.col("ARR_DELAY").alias("new_delay"), "line",
    )
