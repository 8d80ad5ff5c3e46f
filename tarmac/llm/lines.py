"""Removing lines that repeat an earlier line, exactly or nearly.

A line is the set of its distinct words.  It is removed when some earlier line, in order
of doc_id and line number, has a Jaccard similarity of at least PERCENT per cent; lines
are judged on the documents as given.  The join is exact:

* Lines with equal sets form one class, which its first line stands for.
* The words of a set are ordered by rarity in the corpus.  Two sets above the threshold
  share a word among the first few of each (prefix filter), have similar sizes (length
  filter), and have enough words left from the shared one on (position filter).
* Every set has a parity sketch of 128 bits, each word flipping one.  Two sketches never
  differ in more bits than the sets do in words, which tells nearly all other pairs apart.
* Each class meets the earlier ones of each of its prefix words in order, until LIKELY of
  them have passed all filters, so a family of variants costs few comparisons per variant
  and not one per pair.  These pairs are verified on whole sets.  Classes for which all of
  them fail meet all earlier ones that pass the filters, by the words that had more of them.
* The words are dealt into TURNS parts, compared one after the other, so that only one part
  of all prefix words is on disk at a time.

Lines without words stay, as do rows without an id.  Rows that repeat each other whole
are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import STEP, documents, in_batches, mixed, stored

PERCENT = 80
# Words whose rarity is told apart; all others are rarer than these and ordered by hash.
RANKED_WORDS = 65_536
RANK_BITS = 17

TEXT_SLICE = 1 << 19  # bytes of text worked on at once
COUNTED_WORDS = 4_000_000  # words counted at once
ENTRIES = 100_000  # prefix words matched at once
LIKELY = 4
TURNS = 2
SLOTS = 1 << 20  # most rows sent to every executor to tell which rows a join may need

SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
PLACE = ["doc_id", "line", "key"]


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, in order, and the number of words in every line."""
    held = b"\n" + b"\n".join(texts) + b"\n" * 9
    data = np.frombuffer(held, np.uint8, len(held) - 8)
    eights = np.ndarray(len(data), "<u8", held, strides=(1,))  # the eight bytes from each position on
    space = SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, length = edges[::2], edges[1::2] - edges[::2]
    hashes = mixed((eights[starts] & LOW_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * np.uint64(STEP))
    rest, done = np.flatnonzero(length > 8), 8
    while len(rest):
        left = length[rest] - done
        part = eights[starts[rest] + done] & LOW_BYTES[np.minimum(left, 8)]
        hashes[rest] = mixed(hashes[rest] * np.uint64(STEP) ^ part)
        rest, done = rest[left > 8], done + 8
    return hashes, np.diff(np.searchsorted(starts, np.flatnonzero(data == 10)))


def _line_sets(texts: list[bytes], ranked: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The word sets of all lines with a word.

    Returned are the number of each such line, counted through all texts, where its words
    start, the distinct words line by line, rarest first, and the key of each set.
    """
    words, counts = _words(texts)
    line = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    at = np.searchsorted(ranked, words)
    rarity = np.where(np.append(ranked, np.uint64(0))[at] == words, np.append(ranks, np.uint64(0))[at], np.uint64(0))
    # Line, rarity and as much of the hash as fits in one number, which sorts faster than all three.
    free = 64 - len(counts).bit_length() - RANK_BITS
    joint = (line << np.uint64(free + RANK_BITS)) | (rarity << np.uint64(free)) | (words >> np.uint64(64 - free))
    order = np.argsort(joint)
    joint, ordered = joint[order], words[order]
    if np.any((joint[1:] == joint[:-1]) & (ordered[1:] != ordered[:-1])):
        ordered = words[np.lexsort((words, rarity, line))]
    new = np.ones(len(words), bool)
    new[1:] = (line[1:] != line[:-1]) | (ordered[1:] != ordered[:-1])
    words, line = ordered[new], line[new]
    first = np.ones(len(words), bool)
    first[1:] = line[1:] != line[:-1]
    starts = np.flatnonzero(first)
    keys = mixed(np.add.reduceat(mixed(words), starts)) if len(words) else words
    return line[starts].astype(np.int64), starts, words, keys.view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """The first column and the texts in the second, about TEXT_SLICE bytes of text at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for i, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(i)
            texts.append(value.as_py() or b"")
            size += len(texts[-1])
            if size >= TEXT_SLICE:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def _word_ranks(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The RANKED_WORDS most frequent words: their hashes, sorted, and the rank of each by frequency.

    A word that is met once in a few million is not counted there.  Ranks decide how many
    comparisons are made, never what is found.
    """
    schema = pa.schema([("word", pa.int64()), ("n", pa.int64())])

    def counted(held):
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words[n > 1].view(np.int64)), pa.array(n[n > 1])], schema=schema)

    def count(batches):
        held, size = [], 0
        for _, texts in _slices(batches):
            held.append(_words(texts)[0])
            size += len(held[-1])
            if size >= COUNTED_WORDS:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    counts = rows.mapInArrow(count, "word bigint, n bigint")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(RANKED_WORDS).collect()
    words = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], (len(top) - order).astype(np.uint64)


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of its rarest words a set is found by; none where only an equal set is similar enough."""
    return np.where(100 * size < percent * (size + 1), 0, size - -(-percent * size // 100) + 1)


def _classes(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The place of every line, and per distinct set its first place, size, sketch and rarest words."""
    rows = docs.select("doc_id", F.col("text").cast("binary"))
    ranked, ranks = _word_ranks(rows)
    longs = [*PLACE, "size", "low", "high"]
    schema = pa.schema([(c, pa.int64()) for c in longs] + [("prefix", pa.list_(pa.int64()))])

    def describe(batches):
        for ids, texts in _slices(batches):
            number, starts, words, keys = _line_sets(texts, ranked, ranks)
            if not len(words):
                continue
            n_lines = np.array([t.count(b"\n") + 1 for t in texts])
            row = np.repeat(np.arange(len(texts)), n_lines)[number]
            size = np.diff(np.append(starts, len(words)))
            bit, upper = np.uint64(1) << (words & np.uint64(63)), (words & np.uint64(64)) > 0
            low, high = (np.bitwise_xor.reduceat(bit * half, starts).view(np.int64) for half in (~upper, upper))
            prefix = prefix_length(size, percent)
            rare = np.arange(len(words)) - np.repeat(starts, size) < np.repeat(prefix, size)
            ends = np.append(0, np.cumsum(prefix)).astype(np.int32)
            columns = [np.array(ids, np.int64)[row], number - (np.cumsum(n_lines) - n_lines)[row], keys, size, low, high]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(words[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], schema=schema)

    lines = stored(rows.mapInArrow(describe, ", ".join(f"{c} bigint" for c in longs) + ", prefix array<bigint>"), "lines")
    firsts = lines.groupBy("key").agg(F.min(F.struct(*longs, "prefix")).alias("first"))
    return lines.select(PLACE), stored(firsts.select("first.*"), "lines_firsts")


def _entries(firsts: DataFrame) -> DataFrame:
    """One row per class and prefix word."""
    rows = firsts.select(*PLACE, "size", "low", "high", F.posexplode("prefix").alias("at", "word"))
    return rows.select("doc_id", "line", "size", F.col("at").cast("bigint"), "word", "key", "low", "high")


def _maybe_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` may be in that of ``wanted``: all that are, and few others while those are few.

    The values are told apart by SLOTS hashes, so what every executor gets stays small, and a
    join with ``wanted`` need not shuffle the whole of ``rows``.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS)).alias("slot")
    return rows.withColumn("slot", slot).join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi").drop("slot")


def _first_likely(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of a class and the first earlier ones that pass the filters, by each of its prefix words.

    ``word`` is set where the class has further earlier ones by that word, which were not looked at.
    """
    ends = [f"{end}_{c}" for end in ("later", "earlier") for c in PLACE]
    schema = pa.schema([(c, pa.int64()) for c in [*ends, "word"]])

    def pairs(table: pa.Table) -> pa.RecordBatch:
        word = table.column("word").to_numpy()
        same = word[1:] == word[:-1]
        shared = np.flatnonzero(np.append(False, same) | np.append(same, False)[: len(word)])
        places = [table.column(c).to_numpy()[shared] for c in PLACE]
        order = np.lexsort((*places[::-1], word[shared]))
        shared, places = shared[order], [c[order] for c in places]
        word, size, at = (table.column(c).to_numpy()[shared] for c in ("word", "size", "at"))
        low, high = (table.column(c).to_numpy()[shared].view(np.uint64) for c in ("low", "high"))
        new = np.append(True, word[1:] != word[:-1])[: len(word)]
        begin = np.flatnonzero(new)[np.cumsum(new) - 1]
        later, step = np.flatnonzero(~new), 0
        found = np.zeros(len(word), np.int64)
        pairs = [(later[:0], later[:0], new[:0])]
        while len(later):
            earlier = begin[later] + step
            a, b = size[later], size[earlier]
            near = np.flatnonzero(100 * np.minimum(a, b) >= percent * np.maximum(a, b))
            x, y, a, b = later[near], earlier[near], a[near], b[near]
            most = np.minimum(at[x], at[y]) + np.minimum(a - at[x], b - at[y])
            differing = np.bitwise_count(low[x] ^ low[y]).astype(np.int64) + np.bitwise_count(high[x] ^ high[y])
            passes = ((100 + percent) * most >= percent * (a + b)) & ((100 + percent) * differing <= (100 - percent) * (a + b))
            x, y = x[passes], y[passes]
            found[x] += 1
            pairs.append((x, y, (found[x] == LIKELY) & (y + 1 < x)))
            later = later[(found[later] < LIKELY) & (earlier + 1 < later)]
            step += 1
        x, y, more = map(np.concatenate, zip(*pairs))
        columns = [pa.array(c[end]) for end in (x, y) for c in places]
        return pa.RecordBatch.from_arrays([*columns, pa.array(word[x], mask=~more)], schema=schema)

    def match(batches):
        held, size, enough = [], 0, ENTRIES
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= enough:
                table = pa.Table.from_batches(held)
                words = table.column("word").to_numpy()
                whole = int(np.searchsorted(words, words[-1]))  # the last word may go on in the next batch
                yield pairs(table.slice(0, whole))
                held, size = table.slice(whole).to_batches(), size - whole
                enough = max(ENTRIES, 2 * size)
        if size:
            yield pairs(pa.Table.from_batches(held))

    dealt = entries.repartition("word").sortWithinPartitions("word")
    found = dealt.mapInArrow(match, ", ".join(f"{c} bigint" for c in schema.names)).distinct()
    later, earlier = (F.struct(*(F.col(f"{end}_{c}").alias(c) for c in PLACE)) for end in ("later", "earlier"))
    return found.select(later.alias("later"), earlier.alias("earlier"), "word")


def _all_likely(some: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """All pairs of a class in ``some`` and an earlier one that pass the filters: later and earlier place."""
    a, b = some.alias("a"), entries.alias("b")
    later, earlier = (F.struct(*(F.col(f"{end}.{c}") for c in PLACE)) for end in ("a", "b"))
    total = F.col("a.size") + F.col("b.size")
    most = F.least("a.at", "b.at") + F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    differing = sum(F.bit_count(F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}"))) for half in ("low", "high"))
    passes = (
        (F.col("a.word") == F.col("b.word"))
        & (later > earlier)
        & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
        & ((100 + percent) * most >= percent * total)
        & ((100 + percent) * differing <= (100 - percent) * total)
    )
    return a.join(b, passes).select(later.alias("later"), earlier.alias("earlier")).distinct()


def _wanted_sets(texts: list[bytes], wanted: list[list]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(row, line, key, words) of the wanted lines of each text that have the wanted key."""
    places, lines = [], []
    for row, (text, some) in enumerate(zip(texts, wanted)):
        if some:
            given = text.split(b"\n")
            for x in some:
                if x["line"] < len(given):
                    places.append((row, x["line"], x["key"]))
                    lines.append(given[x["line"]])
    none = np.empty(0, np.uint64)
    number, starts, words, keys = _line_sets(lines, none, none)
    for i, found, key in zip(number.tolist(), np.split(words, starts[1:]), keys.tolist()):
        if places and places[i][2] == key:
            yield *places[i], found


def _matched(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The later places of the stored (later, earlier) pairs that are similar enough, verified on whole sets."""
    ends = pairs.select("later.*").union(pairs.select("earlier.*")).distinct()
    ends = stored(ends.groupBy("doc_id").agg(F.collect_list(F.struct("line", "key")).alias("lines")), "lines_ends")
    types = pa.struct([(c, pa.int64()) for c in PLACE])
    schema = pa.schema([("place", types), ("words", pa.list_(pa.int64()))])

    def fetch(batches):
        def rows():
            for ids, texts in _slices(batches):
                for row, line, key, words in _wanted_sets(texts, [x["lines"] for x in ids]):
                    yield {"doc_id": ids[row]["doc_id"], "line": line, "key": key}, words.view(np.int64)

        return in_batches(rows(), schema)

    texts = _maybe_in(docs.select("doc_id", F.col("text").cast("binary")), "doc_id", ends)
    texts = texts.join(ends.hint("merge"), "doc_id").select(F.struct("doc_id", "lines"), "text")
    place = "struct<doc_id:bigint,line:bigint,key:bigint>"
    sets = stored(texts.mapInArrow(fetch, f"place {place}, words array<bigint>"), "lines_sets")
    a, b = (sets.select(F.col("place").alias(end), F.col("words").alias(f"{end}_words")) for end in ("later", "earlier"))
    shared = F.size(F.array_intersect("later_words", "earlier_words"))
    similar = (100 + percent) * shared >= percent * (F.size("later_words") + F.size("earlier_words"))
    return stored(pairs.join(a, "later").join(b, "earlier").filter(similar).select("later").distinct(), "lines_matched")


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, line (from 0) and key of every line to remove."""
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    lines, firsts = _classes(docs, percent)
    entries = _entries(firsts)
    turns = [entries.filter(F.pmod("word", F.lit(TURNS)) == turn) for turn in range(TURNS)]
    likely = reduce(DataFrame.union, [stored(_first_likely(turn, percent), "lines_likely") for turn in turns])
    near = _matched(docs, stored(likely.select("later", "earlier").distinct(), "lines_pairs"), percent)
    undecided = likely.filter("word IS NOT NULL").join(near, "later", "left_anti").select("later.*", "word").distinct()
    undecided = stored(undecided, "lines_undecided")
    if not undecided.isEmpty():
        some = _entries(firsts.join(undecided, PLACE, "left_semi")).join(undecided, [*PLACE, "word"], "left_semi")
        some = stored(some, "lines_undecided")
        pairs = _all_likely(some, _maybe_in(entries, "word", some), percent)
        near = near.union(_matched(docs, stored(pairs, "lines_pairs"), percent))
    copies = lines.distinct().join(firsts, PLACE, "left_anti")
    return copies.union(near.select("later.*"))


def without_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id and text without repeated lines, plus n_lines (before) and n_removed, one row per input row."""
    removed = repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_list(F.struct("line", "key")).alias("removed"))
    removed = removed.withColumnRenamed("doc_id", "id").hint("merge")
    rows = docs.select("doc_id", F.col("text").cast("binary")).join(removed, F.col("doc_id") == F.col("id"), "left").drop("id")
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("n_lines", pa.int64()), ("n_removed", pa.int64())])

    def cut(batches):
        def kept():
            for batch in batches:
                ids, texts, removed = (batch.column(c).to_pylist() for c in range(3))
                drop = [set() for _ in ids]
                for row, line, _, _ in _wanted_sets(texts, removed):
                    drop[row].add(line)
                for doc_id, text, gone in zip(ids, texts, drop):
                    given = [] if text is None else text.split(b"\n")
                    if gone:
                        text = b"\n".join(x for n, x in enumerate(given) if n not in gone)
                    yield doc_id, text, len(given), len(gone)

        return in_batches(kept(), schema)

    cut_rows = rows.mapInArrow(cut, "doc_id bigint, text binary, n_lines bigint, n_removed bigint")
    return cut_rows.withColumn("text", F.col("text").cast("string"))


def lines_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, the lines removed as repeats of earlier ones, and a digest of the text kept."""
    cut = without_repeated_lines(documents(spark, tables_dir))
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
