"""Near-duplicate documents: an exact Jaccard join on word n-grams.

The corpus is a sparse matrix of documents by n-grams.  The overlap of two documents is
an entry of the matrix times its transpose, and the Jaccard similarity follows from it
and the two set sizes.  The product is never formed as a whole:

* Documents with the same n-gram set form one class; one of them stands for all.
* The columns are dealt into blocks.  Two sets above the threshold differ in a number of
  n-grams bounded by their sizes; with a few more blocks than that, some blocks are equal
  in both.  Documents that share an equal block, found by hash, form a candidate group.
  No linked pair is missed, and unrelated documents hardly ever meet, whatever common
  phrases they share.
* Each group's part of the product is computed in tiles of bounded size: overlap counts
  add up over column blocks, and pairs below the bound their sizes set are discarded.
  A tile returns a spanning forest of its links, never its pairs.
* The product is formed twice.  First every n-gram has two bytes only.  Sets never differ in
  more of these than in their n-grams, so no linked pair is missed; documents that merely
  have a passage in common part here.  The others, few, are compared on their whole n-grams.

A document without words, or without an id, links with nothing.  Rows that repeat an id
count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import WordHashes, documents, in_batches, mixed, sequence_hashes, stored
from tarmac.llm.components import smallest_reachable

TILE_DOCUMENTS = 2_048
TILE_NGRAMS = 2_000_000
COLUMN_BLOCK = 4_096
SIZE_STEP = 1.5  # documents are compared within size classes this wide
SPARE_BLOCKS = 3


def ngram_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; a shorter text is one n-gram as a whole."""
    return np.unique(sequence_hashes(words, min(n, len(words)) or 1))


def sketch(grams: np.ndarray) -> np.ndarray:
    """The distinct last two bytes of the n-grams."""
    return np.unique(grams.astype(np.uint16))


def size_classes(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """(lower size, differences allowed) of each class a set of this size is compared in."""
    low, high = 1, 2
    while high <= size:
        low, high = high, max(high + 1, int(high * SIZE_STEP))
    smallest_partner = -(-percent * size // 100)
    if smallest_partner < low:
        below = 1
        top = 2
        while top < low:
            below, top = top, max(top + 1, int(top * SIZE_STEP))
        yield below, _differences(low - 1, percent)
    yield low, _differences(high - 1, percent)


def _differences(smaller: int, percent: int) -> int:
    """The most n-grams in only one of two linked sets, the smaller of which has at most this size."""
    return (100 - percent) * (smaller + 100 * smaller // percent) // (100 + percent)


@cache
def block_count(low: int, differences: int) -> int:
    """How many column blocks the sets of a size class are cut into.

    At least SPARE_BLOCKS more than linked sets may differ in, and, where that can be had,
    more than a set of the smallest size is likely to leave empty.
    """
    for blocks in range(differences + SPARE_BLOCKS, low):
        empty = blocks * math.exp(-low / blocks)
        if blocks - differences > empty + 2 * math.sqrt(empty):
            return blocks
    return differences + SPARE_BLOCKS


def block_signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """One hash per column block of the set, for each size class.

    Blocks are ranges of the hash space.  At most as many blocks differ in two linked sets
    as n-grams do.  With more blocks filled than that, a filled one is equal in both, and
    the empty ones need no signature.
    """
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mixed(grams), out=sums[1:])
    out = []
    for low, differences in size_classes(len(grams), percent):
        if differences == 0:
            continue  # linked sets of this size are equal, and equal sets are one class already
        blocks = block_count(low, differences)
        starts = np.arange(blocks, dtype=np.uint64) * np.uint64((1 << 64) // blocks)
        edges = np.append(np.searchsorted(grams, starts), len(grams))
        key = mixed(sums[edges[1:]] - sums[edges[:-1]] + mixed(starts + np.uint64(low)))
        filled = edges[1:] > edges[:-1]
        out.append(key[filled] if filled.sum() > differences else key)
    return np.concatenate(out) if out else grams[:0]


def _sets(batches: Iterator[pa.RecordBatch], n: int, hashes: WordHashes) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or b"").lower().split()
            yield doc_id, ngram_set(hashes.of(words), n) if words else np.empty(0, np.uint64)


def _described(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), signatures and sketch of every document."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("signatures", pa.list_(pa.int64())), ("sketch", pa.binary())]
    )

    def describe(batches):
        hashes = WordHashes()

        def rows():
            for doc_id, grams in _sets(batches, n, hashes):
                key = xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None
                signatures = block_signatures(grams, percent).view(np.int64) if len(grams) else []
                yield doc_id, len(grams), key, signatures, sketch(grams).tobytes()

        return in_batches(rows(), schema)

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(describe, "doc_id bigint, n_shingles bigint, set_key binary, signatures array<bigint>, sketch binary")


def tile_links(ids: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the linked pairs between the rows of side 0 and those of side 1.

    With one side only, pairs within it are meant.  ``sizes`` are those of the n-gram sets;
    ``sets`` may be their sketches, and then pairs that may be linked are returned.
    """
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    held = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), held)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], columns[shared]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    new = np.append(True, columns[1:] != columns[:-1]) if len(columns) else np.empty(0, bool)
    columns = np.cumsum(new) - 1
    overlap = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMN_BLOCK):
        a, b = np.searchsorted(columns, (start, start + COLUMN_BLOCK))
        block = np.zeros((len(sets), min(COLUMN_BLOCK, int(columns[-1]) + 1 - start)), np.float32)
        block[rows[a:b], columns[a:b] - start] = 1
        overlap += block[left] @ block[right].T
    differing = held[left][:, None] + held[right][None, :] - 2 * overlap.astype(np.int64)
    linked = np.argwhere((100 + percent) * differing <= (100 - percent) * (sizes[left][:, None] + sizes[right][None, :]))
    parent = list(range(len(sets)))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    forest = []
    for a, b in zip(left[linked[:, 0]].tolist(), right[linked[:, 1]].tolist()):
        x, y = top(a), top(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            forest.append((int(ids[a]), int(ids[b])))
    return forest


def _group_links(groups: DataFrame, sets: DataFrame, element: str, percent: int) -> DataFrame:
    """Links (grp, u, v) within each candidate group of (grp, doc_id, n_shingles) rows.

    ``sets`` has doc_id, size and grams: integers of the type ``element``, as bytes.
    """
    sizes = groups.groupBy("grp").agg(
        F.greatest(
            F.ceil(F.count("*") / TILE_DOCUMENTS), F.ceil(F.sum("n_shingles") / TILE_NGRAMS)
        ).cast("int").alias("parts")
    )
    placed = groups.join(sizes, "grp").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(
            F.least("part", other).alias("i"), F.greatest("part", other).alias("j"), (F.col("part") > other).cast("int").alias("side")
        ),
    )
    rows = placed.join(sets.hint("merge"), "doc_id").select("grp", "doc_id", "size", "grams", F.inline(tiles))
    out = pa.schema([("grp", pa.int64()), ("u", pa.int64()), ("v", pa.int64())])

    def product(tile: pa.Table) -> pa.Table:
        columns = [np.frombuffer(g.as_buffer(), element) for g in tile.column("grams")]
        ids, size, side = (tile.column(c).to_numpy() for c in ("doc_id", "size", "side"))
        found = tile_links(ids, columns, size, side, percent)
        return pa.table([[tile.column("grp")[0].as_py()] * len(found), [u for u, _ in found], [v for _, v in found]], schema=out)

    return rows.groupBy("grp", "i", "j").applyInArrow(product, "grp bigint, u bigint, v bigint")


def _whole_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """doc_id, size and grams (64-bit) of the documents whose doc_id is wanted."""
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("grams", pa.binary())])

    def to_sets(batches):
        hashes = WordHashes()
        return in_batches(((i, len(s), s.tobytes()) for i, s in _sets(batches, n, hashes)), schema, 100)

    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(wanted.hint("merge"), "doc_id", "left_semi")
        .mapInArrow(to_sets, "doc_id bigint, size bigint, grams binary")
    )


def near_copy_groups(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id for every row.

    Two documents link when the Jaccard similarity of their sets of distinct n-grams is
    at least ``percent`` per cent; component_id is the smallest doc_id reachable by links.
    """
    described = stored(_described(docs, n, percent), "near_copies_sets")
    known = described.filter("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = stored(known.groupBy("set_key").agg(F.min("doc_id").alias("stands")), "near_copies_classes")
    signed = known.select("doc_id", F.explode("signatures").alias("signature"))
    # Nearly every signature occurs once.  They are counted without anything beside them, and only those of
    # several documents go on.  Written first, so that both sides of the join are shuffled and a signature of
    # very many documents can be split.
    repeated = stored(signed.groupBy("signature").count().filter("count > 1").select("signature"), "near_copies_repeated")
    shared = stored(signed.join(repeated.hint("merge"), "signature"), "near_copies_shared")
    labels = shared.groupBy("signature").agg(F.min("doc_id").alias("grp"), F.max("doc_id").alias("last")).filter("grp < last").drop("last")
    labels = stored(labels, "near_copies_labels")
    members = stored(shared.join(labels.hint("merge"), "signature").select("grp", "doc_id").distinct(), "near_copies_members")
    # Of equal sets one is compared.
    first = known.join(classes.withColumnRenamed("stands", "doc_id").hint("merge"), ["doc_id", "set_key"], "left_semi")
    first = stored(first.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "near_copies_first")
    groups = members.join(first.hint("merge"), "doc_id")
    several = groups.groupBy("grp").agg(F.count("*").alias("size")).filter("size > 1").select("grp")
    groups = stored(groups.join(several, "grp", "left_semi").select("grp", "doc_id", "n_shingles"), "near_copies_groups")
    sketches = known.select("doc_id", F.col("n_shingles").alias("size"), F.col("sketch").alias("grams"))
    likely = stored(_group_links(groups, sketches, "u2", percent), "near_copies_likely")
    likely = stored(likely.select("grp", F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "near_copies_likely")
    groups = stored(groups.join(likely.hint("merge"), ["grp", "doc_id"], "left_semi"), "near_copies_groups")
    whole = _whole_sets(docs.filter("doc_id IS NOT NULL"), groups.select("doc_id").distinct(), n)
    links = _group_links(groups, whole, "u8", percent).select("u", "v")
    # A repeated id can stand for one text and be a copy of another.
    links = links.union(known.join(classes, "set_key").filter("doc_id <> stands").select("stands", "doc_id"))
    roots = smallest_reachable(links)
    return described.join(roots, described["doc_id"] == roots["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near copies: word 3-grams, similarity 0.9 or more."""
    return near_copy_groups(documents(spark, tables_dir))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; rows without an id stay.

    Copies are meant here as for training: word 5-grams, similarity 0.8 or more.
    """
    dropped = near_copy_groups(docs, n=5, percent=80).filter("doc_id <> component_id").select("doc_id").distinct().hint("merge")
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
