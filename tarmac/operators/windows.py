"""Count windows over the topic: per-window airport means and what the speed view keeps.

The speed layer cuts the topic into windows of a fixed number of consecutive
messages (bad and invalid messages use up slots) and, for each window, upserts the
mean delays of the airports that had a valid message into a table keyed by
airport.  The net effect of those upserts is: each airport keeps the means of the
greatest window in which it appeared, and airports never seen keep their prior row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schemas import SPEED_VIEW_COLUMNS

# Windows per block when running totals are computed blockwise.
RUNNING_TOTAL_BLOCK = 4096


def window_means(distinct: DataFrame) -> DataFrame:
    """Per (window, airport) with a valid message: count and mean delays.

    ``distinct`` is the output of ``distinct_messages``; it is already partitioned by
    window, so this aggregation adds no shuffle.
    """
    return (
        distinct.where("valid")
        .groupBy("window_id", F.col("ORIGIN").alias("origin"))
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.avg("ARR_DELAY").alias("recent_delay"),
            F.avg("DEP_DELAY").alias("recent_dep_delay"),
        )
    )


def _newest(order: Column) -> list[Column]:
    # One max_by per measure keeps fixed-width aggregation buffers, so Spark can hash-aggregate
    # (a max_by over a struct would force a sort-based aggregation).  Window ids are unique per
    # airport, so the measures come from the same row.
    return [
        F.max_by("window_id", order).alias("window_id"),
        F.max_by("recent_delay", order).alias("recent_delay"),
        F.max_by("recent_dep_delay", order).alias("recent_dep_delay"),
    ]


def latest_window_per_airport(means: DataFrame) -> DataFrame:
    """Each airport's row from its greatest window: the net effect of upserting windows in order."""
    return means.groupBy("origin").agg(*_newest(F.col("window_id")))


def upsert_latest(prior: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge per-window updates into a keyed table: the greatest window wins per airport.

    ``prior`` rows carry a ``window_id`` (null for rows whose window is unknown, which lose
    to any update); ``updates`` has origin, window_id and the two means.  Returns
    origin, window_id, recent_delay, recent_dep_delay.  Merging the same updates again
    changes nothing.
    """
    cols = ["origin", "window_id", "recent_delay", "recent_dep_delay"]
    both = prior.select(*cols).unionByName(updates.select(*cols))
    rank = F.coalesce(F.col("window_id"), F.lit(-1).cast("bigint"))
    return both.groupBy("origin").agg(*_newest(rank))


def prior_table(recent: DataFrame) -> DataFrame:
    """A stored recent-delay table as merge input, its window unknown."""
    return recent.select(*SPEED_VIEW_COLUMNS).withColumn("window_id", F.lit(None).cast("bigint"))


def speed_view(distinct: DataFrame, prior: DataFrame) -> DataFrame:
    """The recent-delay table after every window of the topic was upserted into ``prior``."""
    latest = latest_window_per_airport(window_means(distinct))
    return upsert_latest(prior_table(prior), latest).select(*SPEED_VIEW_COLUMNS)


def running_total(df: DataFrame, order_col: str, value_col: str, total_col: str,
                  block: int = RUNNING_TOTAL_BLOCK) -> DataFrame:
    """Add the running sum of ``value_col`` over a dense integer ``order_col``.

    Computed in two levels so that no window sees more than ``block`` rows: sums per
    block of consecutive keys, a prefix over those block sums, then a running sum within
    each block.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("bigint")
    with_block = df.withColumn("_block", blk)
    sums = with_block.groupBy("_block").agg(F.sum(value_col).alias("_block_sum"))
    before = sums.select(
        "_block",
        (F.sum("_block_sum").over(Window.orderBy("_block")) - F.col("_block_sum")).alias("_before"),
    )
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_block.join(before, "_block")
        .withColumn(total_col, (F.col("_before") + F.sum(value_col).over(inside)).cast("bigint"))
        .drop("_block", "_before")
    )


def window_update_progress(distinct: DataFrame) -> DataFrame:
    """Airports updated per window (0 for a window without a valid message) and the running total."""
    per_window = window_quality(distinct).select("window_id", F.col("airports").alias("updated"))
    return running_total(per_window, "window_id", "updated", "total").select("window_id", "updated", "total")


def tail_window_means(distinct: DataFrame, means: DataFrame, size: int) -> DataFrame:
    """The airport means of the last window when it is unfinished (fewer than ``size`` messages)."""
    last = distinct.groupBy("window_id").agg(F.count(F.lit(1)).alias("messages")).orderBy(
        F.col("window_id").desc()
    ).limit(1)
    open_last = last.where(F.col("messages") < F.lit(size)).select("window_id")
    return means.join(F.broadcast(open_last), "window_id", "left_semi").select(
        "window_id", "origin", "n_valid", "recent_delay", "recent_dep_delay"
    )


def window_quality(distinct: DataFrame) -> DataFrame:
    """Per window: distinct messages, extra deliveries, bad / invalid / valid counts, airports touched."""
    return distinct.groupBy("window_id").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("deliveries") - F.count(F.lit(1))).cast("bigint").alias("extra_deliveries"),
        F.count_if(~F.col("ok")).alias("bad"),
        F.count_if(F.col("ok") & ~F.col("valid")).alias("invalid"),
        F.count_if("valid").alias("valid"),
        F.count_distinct(F.when(F.col("valid"), F.col("ORIGIN"))).alias("airports"),
    )


def first_windows(distinct: DataFrame, k: int) -> DataFrame:
    """The k smallest window ids present among the messages."""
    return distinct.select("window_id").distinct().orderBy("window_id").limit(k)
