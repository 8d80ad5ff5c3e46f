"""Finding licence notices in documents by diagonal voting.

Templates and documents are words.  Every run of k words of a document is joined by hash
with the positions it has in the templates.  A match votes for the diagonal it lies on,
the document position less the template position; a notice that was copied piles its
votes on one diagonal, and words put in or left out move the rest to one close by.  So
votes are gathered per diagonal, neighbouring diagonals merged, and the span they cover is
accepted when enough different parts of the template stand there in their order.

Short phrases are templates that must be found whole; the paragraphs of notices and licences
may be altered, and each counts by its own length.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import LOWER, UPPER, documents
from tarmac.llm.licence_texts import PARAGRAPHS, SHORT_FORMS

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
PHRASE_RUN, NOTICE_RUN = 2, 4
NOTICE_SHIFT = 5  # words put in or left out between two parts of one notice
NOTICE_SHARE = 0.5  # share of a notice's word runs that must be found

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession, kind: str, texts: list[tuple[str, str]], run: int, share: float) -> DataFrame:
    """(hash, template, label, at, needed) for each run of words of each template, given as (label, text)."""
    rows = []
    for number, (label, text) in enumerate(texts):
        words = re.findall(r"[a-z0-9]+", text)
        count = len(words) - run + 1
        rows += [(" ".join(words[i : i + run]), f"{kind}:{number}", label, i, share * count) for i in range(count)]
    table = spark.createDataFrame(rows, "words string, template string, label string, at int, needed double")
    hashes = F.transform(F.split("words", " "), lambda w: F.xxhash64(w))
    return table.select(F.element_at(_runs(hashes, run), 1).alias("hash"), "template", "label", "at", "needed")


def _runs(hashes, run: int):
    """Hashes of all runs of 2 or 4 words, given those of single words."""
    span = 1
    while span < run:
        n = F.greatest(F.size(hashes) - span, F.lit(0))
        hashes = F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(span + 1), n), lambda a, b: F.xxhash64(a, b))
        span *= 2
    return hashes


def _found_in_order(hits):
    """How many different template positions follow each other in order, given (position, at) of every match.

    The longest rising run of positions: ``ends`` holds the smallest last one of each length.
    """
    placed = lambda ends, at: F.size(F.filter(ends, lambda end: end < at))
    return F.size(F.aggregate(
        F.transform(F.array_sort(hits), lambda hit: hit["at"]),
        F.array().cast("array<int>"),
        lambda ends, at: F.concat(F.slice(ends, F.lit(1), placed(ends, at)), F.array(at), F.slice(ends, placed(ends, at) + 2, F.size(ends))),
    ))


def licence_spans(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_words, and places, the notices found in it.

    A place has label, first (word position from 0), exact (one of PHRASES) and share
    (of the template found).  Null and empty texts have no words and no places.
    """
    spark = docs.sparkSession
    phrases = [(label, phrase) for phrase, label in PHRASES.items()]
    templates = _templates(spark, "phrase", phrases, PHRASE_RUN, 1.0)
    templates = templates.union(_templates(spark, "short", SHORT_FORMS, PHRASE_RUN, 1.0))
    templates = templates.union(_templates(spark, "paragraph", PARAGRAPHS, NOTICE_RUN, NOTICE_SHARE))
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), UPPER, LOWER)
    words = F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    # The scan is read once, so the number tells rows apart even where they repeat each other.
    df = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.transform(words, lambda w: F.xxhash64(w)).alias("one"))
    df = df.select("doc_id", "row", F.size("one").cast("long").alias("n_words"), _runs(F.col("one"), 2).alias("two"))
    df = df.select("doc_id", "row", "n_words", "two", F.zip_with(
        F.slice("two", F.lit(1), F.greatest(F.size("two") - 2, F.lit(0))),
        F.slice("two", F.lit(3), F.greatest(F.size("two") - 2, F.lit(0))),
        lambda a, b: F.xxhash64(a, b),
    ).alias("four"))
    placed = lambda c: F.transform(c, lambda h, i: F.struct(i.alias("position"), h.alias("hash")))
    # A row without hash stands for the document itself, also when nothing is found in it.
    itself = F.array(F.struct(F.lit(-1).alias("position"), F.lit(None).cast("bigint").alias("hash")))
    grams = df.select("doc_id", "row", "n_words", F.inline(F.concat(itself, placed("two"), placed("four"))))
    # The templates are a fixed list of about a thousand word runs.
    votes = grams.join(F.broadcast(templates), "hash", "left").filter("position = -1 OR template IS NOT NULL")
    document = ["doc_id", "row", "n_words"]
    diagonals = votes.groupBy(*document, "template", "label", "needed", (F.col("position") - F.col("at")).alias("diagonal")).agg(
        F.collect_list(F.struct("position", "at")).alias("hits"), F.min("position").alias("first")
    )
    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    exact, whole = F.col("template").startswith("phrase:"), ~F.col("template").startswith("paragraph:")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(whole, 0).otherwise(NOTICE_SHIFT)
    spans = diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("span", F.sum("apart").over(along))
    spans = spans.groupBy(*document, "template", "label", "needed", "span").agg(F.flatten(F.collect_list("hits")).alias("hits"), F.min("first").alias("first"))
    spans = spans.withColumn("votes", _found_in_order(F.col("hits")))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("needed") * F.when(whole, 1.0).otherwise(NOTICE_SHARE))
    place = F.struct("label", F.col("first").cast("long").alias("first"), exact.alias("exact"), share.alias("share"))
    found = spans.groupBy(*document).agg(F.collect_list(F.when(F.col("votes") >= F.col("needed"), place)).alias("places"))
    return found.select("doc_id", "n_words", "places")


def licences_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licence phrases in it, where they stand, and all licences it names or quotes."""
    phrases = F.filter("places", lambda p: p["exact"])
    joined = lambda places: F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(phrases, lambda p: p["first"])
    return licence_spans(documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
