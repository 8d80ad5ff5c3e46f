"""Exact de-duplication against a persistent digest index.

The index is a table bucketed and sorted by the SHA-256 digest of the normalised
text, one row per distinct text ever taken in.  A delivery is reduced to one row per
digest, a sort-merge anti-join finds the digests the index lacks, and these are
appended.  Only the delivery is shuffled, never the index, so the cost of a delivery
follows the delivery.

Texts are equal when identical after lower-casing A-Z; a null text counts as empty.
Of equal texts in one delivery the row with the largest id stays; a text that an
earlier delivery brought stays with that delivery.  Rows without an id lose to rows
with one; rows repeating both id and text count as one document.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import ascii_lower, documents, stored

INDEX_BUCKETS = 64
DELIVERIES = 3  # a table as a whole is taken in in this many parts


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256))


def new_index(spark: SparkSession) -> str:
    """A name for an index of its own; it comes to exist with the first delivery."""
    return f"digest_index_{uuid.uuid4().hex}"


def digested(docs: DataFrame) -> DataFrame:
    """doc_id and digest of every row, stored."""
    return stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")


def take_in(digests: DataFrame, index: str, delivery: str | None = None, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Add a delivery of (doc_id, digest) rows to the index and judge each of its rows.

    Returns doc_id, digest, keep_id (the id of the row that stays), group_size (rows
    with that text in the delivery that brought it) and kept, one row per input row.
    A job that may be run again names its delivery: taken in twice, it is judged as the first time.
    """
    spark, delivery = digests.sparkSession, delivery or uuid.uuid4().hex
    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.lit(delivery).alias("delivery")
    )
    if spark.catalog.tableExists(index):
        fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    else:
        fresh = groups
    # Each bucket comes from one task, which writes one file for it.
    fresh = fresh.repartition(buckets, F.pmod(F.hash("digest"), F.lit(buckets)))
    fresh.write.bucketBy(buckets, "digest").sortBy("digest").mode("append").saveAsTable(index)
    # One row per digest of the delivery.  Written before the join with the rows, so that both
    # sides of that join are shuffled and a text with very many copies can be split over tasks.
    found = stored(
        spark.table(index).join(digests.select("digest").distinct(), "digest"), "digests_found"
    )
    return digests.join(found.hint("merge"), "digest").select(
        "doc_id",
        "digest",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("delivery") == delivery)).alias("kept"),
    )


def without_copies(docs: DataFrame, index: str | None = None, delivery: str | None = None) -> DataFrame:
    """The rows of the delivery that stay, with all their columns; repeated rows come out once.

    Without an index the rows are compared with each other only.
    """
    own = None if index else new_index(docs.sparkSession)
    kept = take_in(digested(docs), index or own, delivery).filter("kept").select("doc_id", "digest").distinct().hint("merge")
    if own:
        docs.sparkSession.sql(f"DROP TABLE {own}")
    keyed = docs.withColumn("__digest", text_digest(F.col("text"))).alias("d")
    same = F.col("d.doc_id").eqNullSafe(kept["doc_id"]) & (F.col("d.__digest") == kept["digest"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__digest"]).select(
        *(F.col(f"`{c}`") for c in docs.columns)
    )


def copies(docs: DataFrame, deliveries: int = DELIVERIES) -> DataFrame:
    """doc_id, digest, keep_id, group_size and kept of every row; of equal texts the largest id stays.

    The rows are taken in as deliveries of similar size, largest ids first and rows without an
    id last, so each delivery is compared with an index of those before and not with their rows.
    """
    digests, index = digested(docs), new_index(docs.sparkSession)
    cuts = digests.approxQuantile("doc_id", [i / deliveries for i in range(1, deliveries)], 0.01)
    number = sum((F.coalesce(F.col("doc_id") <= int(cut), F.lit(True)).cast("int") for cut in set(cuts)), F.lit(0))
    parts = [take_in(digests.filter(number == i), index) for i in range(len(set(cuts)) + 1)]
    docs.sparkSession.sql(f"DROP TABLE {index}")
    judged = reduce(DataFrame.union, parts).drop("group_size")
    sizes = stored(digests.groupBy("digest").agg(F.count("*").alias("group_size")), "digests_sizes")
    return judged.join(sizes.hint("merge"), "digest")


def copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: which equal text stays, how many there are, and the text's digest."""
    return copies(documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


COPIES_OF_DOCUMENTS_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       text_sha256
FROM d WINDOW same AS (PARTITION BY text_sha256)
"""
