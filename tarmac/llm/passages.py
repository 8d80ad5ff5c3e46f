"""Removing passages that an earlier document already holds.

A window is WINDOW consecutive words of one document.  Every word covered by a window
that also occurs in a document with a smaller id is removed; windows are judged on the
documents as given, not on what is left of them.

Every document is reference as well as query.  So that not every shard of the references
has to meet the whole corpus, texts are sent to the shards they can match in:

* Each window is represented by its smallest hash among the word runs in it (its
  anchor).  Neighbouring windows mostly share an anchor, so a document has few of them,
  and equal windows have equal anchors wherever they occur.
* An anchor found in one document only settles its windows: they stay.  When all
  documents have the same text around an anchor, the smallest id keeps it and the others
  lose it.  This settles exact copies and the inner part of shared passages.
* Of the other anchors, each different piece of text around one is a reference, held by
  the smallest id that has it.  Pieces are dealt to shards by anchor, and each shard builds
  a suffix automaton of its pieces.  Matching statistics of a piece against the automaton
  name, for every window, the smallest id that holds it; that goes back to all documents
  with this piece.
* An anchor within more than CROWD different pieces (a phrase shorter than a window that
  very many documents use) would outgrow a shard.  Its windows are compared one by one, by
  hash, which spreads them over all tasks.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return.  Null texts stay null; rows without an id are neither searched nor cut.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.automaton import SuffixAutomaton
from tarmac.llm.common import (
    STEP, STEP_INVERSE, WordHashes, documents, in_batches, mixed, powers, sequence_hashes, stored,
)

WINDOW = 50
ANCHOR = 16
SHARD_PIECES = 1_000  # pieces of text in one automaton, on average
CROWD = 1_000
SPACED_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of ANCHOR consecutive words within each window."""
    low = sequence_hashes(words, min(ANCHOR, window))
    width = window - min(ANCHOR, window) + 1
    if len(low) < width:
        return low[:0]
    reach = 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def anchored_runs(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of neighbouring windows with one anchor: the anchor, a hash of all words of the run, its first window."""
    anchors = window_anchors(words, window)
    if not len(anchors):
        return anchors, anchors, np.empty(0, np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    end = np.append(first[1:], len(anchors)) + window - 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(STEP, len(words)), out=sums[1:])
    content = (sums[end] - sums[first]) * powers(STEP_INVERSE, len(words))[first]
    return anchors[first], mixed(content + mixed((end - first).astype(np.uint64))), first


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _runs(docs: DataFrame, window: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("anchors", pa.list_(pa.int64())), ("contents", pa.list_(pa.int64()))])

    def find(batches):
        hashes = WordHashes()

        def rows():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    words = (text.as_py() or b"").split()
                    if len(words) >= window:
                        anchors, contents, _ = anchored_runs(hashes.of(words), window)
                        yield doc_id, _signed(anchors), _signed(contents)

        return in_batches(rows(), schema)

    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary"))
    found = rows.mapInArrow(find, "doc_id bigint, anchors array<bigint>, contents array<bigint>")
    return found.select("doc_id", F.inline(F.arrays_zip("anchors", "contents")).alias("anchor", "content"))


def _wanted_parts(docs: DataFrame, pieces: DataFrame, crowded: DataFrame, shards: int, window: int) -> DataFrame:
    """The words of pieces and the hashes of crowded windows, taken from the texts in one pass.

    ``pieces`` has anchor, content, and the first and last id with that piece of text; the
    first one supplies the words.  ``crowded`` has (doc_id, anchor).  Rows are either
    (doc_id, hash) or (doc_id, shard, content, last, words).
    """
    wanted = (
        pieces.select(F.col("first").alias("doc_id"), F.struct("content", "last").alias("piece"))
        .unionByName(crowded.select("doc_id", "anchor"), allowMissingColumns=True)
        .groupBy("doc_id").agg(F.collect_list("piece").alias("pieces"), F.collect_set("anchor").alias("anchors"))
    )
    schema = pa.schema([
        ("doc_id", pa.int64()), ("hash", pa.int64()),
        ("shard", pa.int64()), ("content", pa.int64()), ("last", pa.int64()), ("words", pa.list_(pa.int64())),
    ])

    def find(batches):
        hashes = WordHashes()

        def rows():
            for batch in batches:
                for doc_id, text, held, crowd in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                    words = hashes.of((text.as_py() or b"").split())
                    last = {piece["content"]: piece["last"] for piece in held.as_py()}
                    if last:
                        anchors, contents, starts = anchored_runs(words, window)
                        ends = np.append(starts[1:], len(words) - window + 1) + window - 1
                        for anchor, content, start, end in zip(anchors.tolist(), _signed(contents).tolist(), starts, ends):
                            if content in last:
                                yield doc_id, None, anchor % shards, content, last.pop(content), _signed(words[start:end])
                    if len(crowd):
                        hit = np.isin(_signed(window_anchors(words, window)), crowd.values.to_numpy())
                        for value in np.unique(_signed(sequence_hashes(words, window))[hit]).tolist():
                            yield doc_id, value, None, None, None, None

        return in_batches(rows(), schema)

    texts = docs.select("doc_id", F.col("text").cast("binary")).join(wanted.hint("merge"), "doc_id")
    return texts.mapInArrow(find, "doc_id bigint, hash bigint, shard bigint, content bigint, last bigint, words array<bigint>")


def _first_holders(references: DataFrame, window: int) -> DataFrame:
    """(content, holders): for each window of a piece, the smallest id that has this window.

    Pieces all of whose windows are new to every document that has them are left out.
    """
    out = pa.schema([("content", pa.int64()), ("holders", pa.list_(pa.int64()))])

    def match(shard: pa.Table) -> pa.Table:
        firsts, contents, lasts, words = (shard.column(c).to_pylist() for c in ("doc_id", "content", "last", "words"))
        automaton = SuffixAutomaton(zip(firsts, words))
        found = [(c, automaton.window_owners(w, window), last) for c, w, last in zip(contents, words, lasts)]
        found = [(c, holders) for c, holders, last in found if min(holders) < last]
        return pa.table([[c for c, _ in found], [h for _, h in found]], schema=out)

    return references.groupBy("shard").applyInArrow(match, "content bigint, holders array<bigint>")


def repeated_parts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document repeats from an earlier one, at most one row per doc_id.

    closed: anchors all of whose windows are repeated; pieces: (content, holders) of pieces
    with some repeated windows; windows: hashes of single repeated windows.
    """
    runs = stored(_runs(docs, window), "passages_runs")
    shared = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("content") != F.max("content")).alias("open")
    )
    # Written first, so that both sides of the join are shuffled and an anchor of very many documents can be split.
    shared = stored(shared.filter("first < last").drop("last"), "passages_shared")
    marks = runs.join(shared, "anchor").filter("open OR first < doc_id").select("doc_id", "anchor", "content", "open")
    marks = stored(marks, "passages_marks")
    closed, opened = marks.filter("NOT open"), marks.filter("open")

    pieces = opened.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    pieces = stored(pieces, "passages_pieces")
    crowded = stored(pieces.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor"), "passages_crowded")
    pieces = pieces.join(crowded, "anchor", "left_anti")
    in_crowds = opened.join(crowded, "anchor", "left_semi")
    found = stored(_wanted_parts(docs, pieces, in_crowds, pieces.count() // SHARD_PIECES + 1, window), "passages_found")
    holders = stored(_first_holders(found.filter("shard IS NOT NULL").drop("hash"), window), "passages_holders")
    windows = found.filter("hash IS NOT NULL").select("doc_id", "hash")
    repeated = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = stored(repeated.filter("first < last").drop("last"), "passages_repeated")

    in_pieces = opened.join(holders.hint("merge"), "content").filter(F.array_min("holders") < F.col("doc_id"))
    in_windows = windows.join(repeated, "hash").filter("first < doc_id").select("doc_id", "hash")
    parts = (
        closed.select("doc_id", "anchor")
        .unionByName(in_pieces.select("doc_id", F.struct("content", "holders").alias("piece")), allowMissingColumns=True)
        .unionByName(in_windows, allowMissingColumns=True)
    )
    return parts.groupBy("doc_id").agg(
        F.collect_set("anchor").alias("closed"), F.collect_list("piece").alias("pieces"), F.collect_list("hash").alias("windows")
    )


def covered_words(doc_id: int, words: np.ndarray, parts: dict, window: int) -> np.ndarray:
    """Which words lie in a window that the parts name as repeated."""
    hit = np.isin(_signed(window_anchors(words, window)), parts["closed"])
    hit |= np.isin(_signed(sequence_hashes(words, window)), parts["windows"])
    if parts["pieces"]:
        holders = {piece["content"]: piece["holders"] for piece in parts["pieces"]}
        _, contents, starts = anchored_runs(words, window)
        for content, start in zip(_signed(contents).tolist(), starts.tolist()):
            if content in holders:
                hit[start : start + len(holders[content])] |= np.array(holders[content]) < doc_id
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(hit)
    change[starts] += 1
    change[starts + window] -= 1
    return np.cumsum(change[:-1]) > 0


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut from ``text``, plus n_words (before) and n_removed.

    The white space after a removed word goes with it; texts without repeats come out unchanged.
    """
    parts = repeated_parts(docs, window).select(F.col("doc_id").alias("__id"), F.struct("closed", "pieces", "windows").alias("__parts"))
    names = docs.columns
    at, key = names.index("text"), names.index("doc_id")
    given = docs.withColumn("text", F.col("text").cast("binary"))
    rows = given.join(parts.hint("merge"), given["doc_id"] == parts["__id"], "left").drop("__id")
    outgoing = given.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    def cut(batches):
        hashes = WordHashes()
        for batch in batches:
            texts, totals, gone = [], [], []
            for doc_id, value, found in zip(batch.column(key), batch.column(at), batch.column(len(names))):
                text = value.as_py()
                words, removed = (text or b"").split(), 0
                if found.is_valid and len(words) >= window:
                    covered = covered_words(doc_id.as_py(), hashes.of(words), found.as_py(), window)
                    removed = int(covered.sum())
                    if removed == len(words):
                        text = b""
                    elif removed:
                        text = b"".join(compress(SPACED_WORD.findall(text), (~covered).tolist()))
                texts.append(text)
                totals.append(len(words))
                gone.append(removed)
            columns = batch.columns[: len(names)]
            columns[at] = pa.array(texts, columns[at].type)
            columns += [pa.array(totals, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "n_words", "n_removed"])

    return rows.mapInArrow(cut, outgoing).withColumn("text", F.col("text").cast("string"))


def passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words removed as repeated passages, and a digest of the words kept."""
    cut = without_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
    # Single blanks, by far the most frequent, are left alone.
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "), F.lit(" "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def with_new_passages(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, columns as given; those with nothing left are dropped."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    held = docs.select("doc_id", "text", F.struct(F.lit(0), *(F.col(f"`{c}`") for c in others)).alias("others"))
    cut = without_repeated_passages(held).filter("n_removed = 0 OR n_removed < n_words")
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(columns["n_chars"])
    return cut.select(*(v.alias(k) for k, v in columns.items()))
