"""Dense sequence numbers 0..n-1 over a DataFrame without moving its rows.

Rows keep their input partitions: each row gets its position within its partition,
and each partition an offset equal to the number of rows in the partitions before
it.  The offsets table has one row per partition, so its size is bounded by the
partition count whatever the number of rows, and it is broadcast.  No window runs
over the rows, so nothing is funnelled into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_sequence(df: DataFrame, name: str = "seq") -> DataFrame:
    """Add a column of distinct numbers 0..n-1 following partition order then row order.

    ``df`` must be deterministic in its partitioning and row order (for instance a file
    scan), since it is evaluated once to count rows per partition and once to number them.
    """
    tagged = df.withColumns({"_part": F.spark_partition_id(), "_row_id": F.monotonically_increasing_id()})
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset")
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    position = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + position).cast("bigint"))
        .drop("_part", "_row_id", "_offset")
    )
