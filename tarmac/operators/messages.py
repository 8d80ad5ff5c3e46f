"""Topic messages: decoding, de-duplication, quarantine and audits.

A message is identified by ``seq``; a seq delivered more than once (replays and
producer retries) is one message, taken from its delivery with the smallest
``(kafka_partition, kafka_offset)``.  Messages are decoded in the scan tasks, so
the shuffle that removes duplicates carries a few small decoded fields, never the
payload; the raw bytes travel only for messages that fail to decode.

Window w holds seq ``w * size`` to ``w * size + size - 1``.  The de-duplication
shuffle is partitioned by window, so the per-window aggregations that follow it
need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.messages import with_decoded_message
from tarmac.operators.cleaning import valid_condition

WINDOW_SIZE = 100


def window_of(seq_col: str = "seq", size: int = WINDOW_SIZE):
    return F.floor(F.col(seq_col) / F.lit(size)).cast("bigint")


def decoded_deliveries(messages: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Every delivery decoded; the payload is kept only when it does not decode."""
    base = messages.select("seq", "kafka_partition", "kafka_offset", "broker_ts", "value")
    return with_decoded_message(base, "value").select(
        "seq",
        window_of("seq", size).alias("window_id"),
        "kafka_partition",
        "kafka_offset",
        "reason",
        "ok",
        "ORIGIN",
        "ARR_DELAY",
        "DEP_DELAY",
        "CANCELLED",
        "FL_DATE",
        "broker_ts",
        F.when(~F.col("ok"), F.col("value")).alias("bad_value"),
    )


def distinct_messages(messages: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """One decoded row per seq, with ``deliveries`` and a ``valid`` flag.

    Columns: seq, window_id, kafka_partition, kafka_offset, reason, ok, ORIGIN,
    ARR_DELAY, DEP_DELAY, CANCELLED, FL_DATE, broker_ts, bad_value, deliveries, valid.
    """
    rows = decoded_deliveries(messages, size)
    payload = [c for c in rows.columns if c not in ("seq", "window_id")]
    first = F.min_by(F.struct(*payload), F.struct("kafka_partition", "kafka_offset"))
    return (
        rows.repartition("window_id")
        .groupBy("window_id", "seq")
        .agg(first.alias("m"), F.count(F.lit(1)).alias("deliveries"))
        .select("seq", "window_id", *[F.col(f"m.{c}").alias(c) for c in payload], "deliveries")
        .withColumn("valid", F.coalesce(valid_condition(), F.lit(False)))
    )


def decode_messages(messages: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    return distinct_messages(messages, size).select(
        "seq", "window_id", "ok", "ORIGIN", "ARR_DELAY", "DEP_DELAY", "CANCELLED"
    )


def valid_messages(messages: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    return (
        distinct_messages(messages, size)
        .where("valid")
        .select("seq", "window_id", "ORIGIN", "ARR_DELAY", "DEP_DELAY")
    )


def bad_messages(messages: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    return (
        distinct_messages(messages, size)
        .where(~F.col("ok"))
        .select("seq", "kafka_partition", "kafka_offset", "reason", F.col("bad_value").alias("value"))
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Seqs delivered more than once: deliveries, distinct records, and whether all payloads are equal.

    The seqs with several deliveries are found first from the seq column alone; only
    their deliveries are then compared byte for byte.
    """
    repeated = messages.groupBy("seq").count().where(F.col("count") > 1).select("seq")
    rows = messages.join(repeated, "seq", "left_semi")
    return rows.groupBy("seq").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("kafka_partition", "kafka_offset").alias("records"),
        (
            (F.count("value") == 0)
            | ((F.count("value") == F.count(F.lit(1))) & (F.min("value") == F.max("value")))
        ).alias("same_value"),
    )


def smallest_seqs(messages: DataFrame, n: int) -> DataFrame:
    """The n smallest distinct seq values, without shuffling the whole topic.

    Each try takes the L smallest deliveries with a top-k (every task keeps its own L
    smallest), and doubles L until those hold n distinct seqs; L stays within n times the
    largest number of deliveries of one seq.
    """
    limit = n
    while True:
        head = messages.select("seq").orderBy("seq").limit(limit)
        distinct = head.distinct()
        if distinct.count() >= n or head.count() < limit:
            return distinct.orderBy("seq").limit(n)
        limit *= 2


def message_preview(messages: DataFrame, n: int = 10) -> DataFrame:
    """The n smallest distinct seq, each from its delivery with the smallest (partition, offset), raw."""
    first_seqs = smallest_seqs(messages, n)
    # At most n keys: a broadcast of bounded size.
    rows = messages.join(F.broadcast(first_seqs), "seq", "left_semi")
    first = F.min_by(F.struct("kafka_partition", "kafka_offset", "value"), F.struct("kafka_partition", "kafka_offset"))
    return rows.groupBy("seq").agg(first.alias("m")).select(
        "seq", "m.kafka_partition", "m.kafka_offset", "m.value"
    )


LATE_AFTER_DAYS = 1


def late_messages(distinct: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per airport, valid messages whose flight date lies more than ``late_after_days`` before delivery.

    Lateness is counted in whole UTC days between the delivery time of the message's first
    delivery and its flight date, independent of the session time zone.  Messages without a
    flight date are left out.
    """
    delivered_day = F.floor(F.unix_timestamp("broker_ts") / F.lit(86400)).cast("bigint")
    lateness = delivered_day - F.unix_date("FL_DATE")
    return (
        distinct.where(F.col("valid") & F.col("FL_DATE").isNotNull())
        .withColumn("_late_days", lateness)
        .groupBy(F.col("ORIGIN").alias("origin"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_late_days") > F.lit(late_after_days)).alias("late_messages"),
            F.max("_late_days").cast("bigint").alias("max_late_days"),
        )
        .withColumn("late_share", F.col("late_messages") / F.col("messages") * 100)
    )
