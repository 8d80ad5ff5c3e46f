"""Phrases of 2 to 4 words that stand together more often than their parts suggest.

Texts are read once and kept as word hashes.  Phrases are then counted level by level: a
phrase can only be frequent if it extends a frequent one by a word and ends in another, so
the frequent phrases of one level go into double-array tries, which are broadcast; every
task advances the states of all its text positions at once, a word at a time, and counts
the words that follow where a phrase was accepted.  Spark adds up the tasks' counts.

A trie holds at most ``PHRASES_PER_TRIE`` phrases.  A larger level is split over several
tries and the texts are passed once for each, so a task's memory does not grow with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import WordHashes, documents, stored

LONGEST_PHRASE = 4
LEAST_COUNT = 30
PHRASES_PER_LANG = 2_000
PHRASES_PER_TRIE = 1_000_000
NO_LANG = "und"

# Short texts share a row of this many words; rows are small, as readers hold thousands at a time.
POSITIONS_PER_ROW = 1_000
ROWS_AT_ONCE = 500

# Text positions whose states advance together, and distinct words a task counts at a time.
POSITIONS_AT_ONCE = 200_000
COUNTED_AT_ONCE = 80_000

# A phrase does not reach over these characters; any other run without blanks is a word.
BREAKS = b".,;:!?\n\x0b\x0c\r"
TOKEN = re.compile(b"[" + BREAKS + b"]|[^ \t" + BREAKS + b"]+")


class Codes(WordHashes):
    """The hash of each word; 0 stands for a place that no phrase reaches over."""

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > COUNTED_AT_ONCE:
            self.clear()
        return super().of(words)

    def __missing__(self, word: bytes) -> int:
        if len(word) == 1 and word in BREAKS:
            self[word] = 0
            return 0
        return super().__missing__(word)


def coded_texts(docs: DataFrame) -> DataFrame:
    """Rows of two kinds per language: texts as word hashes (``codes``), and words with their counts.

    Texts of one language follow each other, 0 between them.
    """

    fields = {"lang": pa.string(), "codes": pa.binary(), "word": pa.binary(), "hash": pa.int64(), "n": pa.int64()}

    def made(rows: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * rows), t) for c, t in fields.items()], list(fields))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, counts, ready = Codes(), {}, {}, []

        def words_of(lang: str) -> Iterator[pa.RecordBatch]:
            words = counts.pop(lang)
            for mark in BREAKS:
                words.pop(bytes([mark]), None)
            words = list(words.items())
            for i in range(0, len(words), 10_000):
                some, n = zip(*words[i:i + 10_000])
                yield made(len(some), lang=[lang] * len(some), word=some, hash=hashes.of(some).view(np.int64), n=n)

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                # Only A-Z are lower-cased, as everything else has bytes of its own.
                lang, tokens = lang.as_py(), TOKEN.findall(text.as_py().encode().lower())
                before = held.pop(lang, b"")
                codes = before + hashes.of(tokens).tobytes() + bytes(8)
                if len(codes) < 8 * POSITIONS_PER_ROW:
                    held[lang] = codes
                else:
                    ready.append((lang, codes))
                counts.setdefault(lang, Counter()).update(tokens)
                if len(counts[lang]) > COUNTED_AT_ONCE:
                    yield from words_of(lang)
                if len(ready) >= ROWS_AT_ONCE or len(codes) > 8 * POSITIONS_AT_ONCE:
                    langs, texts = zip(*ready)
                    ready = []
                    yield made(len(langs), lang=langs, codes=texts)
        if ready or held:
            langs, texts = zip(*ready, *held.items())
            yield made(len(langs), lang=langs, codes=texts)
        for lang in list(counts):
            yield from words_of(lang)

    rows = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(code, "lang string, codes binary, word binary, hash bigint, n bigint")


class Trie:
    """A double-array trie over phrases of equal length, given as rows of word hashes.

    A state's successor by word c is ``base[state] + c``, if ``parent`` there names the state.
    """

    def __init__(self, phrases: np.ndarray):
        self.length = phrases.shape[1]
        self.words = np.unique(phrases)
        symbols = np.searchsorted(self.words, phrases) + 1
        order = np.lexsort(symbols.T[::-1])
        symbols = symbols[order]
        room = 4 * symbols.size + 3 * len(self.words) + 64
        self.tries, self.failed = np.random.default_rng(0), 0
        self.base, self.parent = np.zeros(room, np.int32), np.full(room, -1, np.int32)
        # The root is state 0; its successors lie at their own symbols.
        states = np.zeros(len(symbols), np.int32)
        self.parent[0], lowest = 0, len(self.words) + 1
        for level in range(self.length):
            new = np.ones(len(symbols), bool)
            new[1:] = (states[1:] != states[:-1]) | (symbols[1:, level] != symbols[:-1, level])
            firsts = np.flatnonzero(new)
            if level == 0:
                self.parent[symbols[firsts, 0]] = 0
            else:
                starts = np.flatnonzero(np.r_[True, states[firsts][1:] != states[firsts][:-1]])
                groups = np.split(symbols[firsts, level], starts[1:])
                parents = states[firsts[starts]]
                # States with many successors are placed first, while there is room.
                many = [i for i in range(len(groups)) if len(groups[i]) > 1]
                for i in sorted(many, key=lambda i: -len(groups[i])):
                    base = self._room_for(groups[i], lowest)
                    self.base[parents[i]] = base
                    self.parent[base + groups[i]] = parents[i]
                # A single successor fits on any free place.
                lone = np.array([i for i in range(len(groups)) if len(groups[i]) == 1], np.int64)
                self._grow(len(lone))
                free = np.flatnonzero(self.parent[lowest:] == -1)[: len(lone)] + lowest
                self.base[parents[lone]] = free - np.array([groups[i][0] for i in lone], np.int64)
                self.parent[free] = parents[lone]
            states = (self.base[states] + symbols[:, level]).astype(np.int32)
        # Which phrase a last state stands for.
        self.phrase = np.full(len(self.base), -1, np.int32)
        self.phrase[states] = order

    def _grow(self, more: int) -> None:
        self.base = np.r_[self.base, np.zeros(more, np.int32)]
        self.parent = np.r_[self.parent, np.full(more, -1, np.int32)]

    def _room_for(self, after: np.ndarray, lowest: int) -> int:
        """A base at which all successors fall on free places, behind those of the root.

        Places are tried at random: most of the table is free, so few tries are needed.
        """
        while True:
            bases = self.tries.integers(lowest, len(self.base) - int(after[-1]), 64)
            for word in after:
                bases = bases[self.parent[bases + word] == -1]
                if not len(bases):
                    break
            else:
                return int(bases[0])
            self.failed += 1
            if self.failed > len(self.base) // 64:
                self.failed = 0
                self._grow(len(self.base) // 2)

    def accepted(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a phrase starts, and which one."""
        found = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        symbols = np.where(self.words[found] == codes, found + 1, 0)
        at = np.flatnonzero(symbols[: max(len(codes) - self.length + 1, 0)])
        states = np.zeros(len(at), np.int32)
        for ahead in range(self.length):
            word = symbols[at + ahead]
            after = self.base[states] + word
            after = np.where(after < len(self.parent), after, 0)
            live = (word > 0) & (after > 0) & (self.parent[after] == states)
            at, states = at[live], after[live]
        return at, self.phrase[states]


def followers(trie: Trie, codes: np.ndarray, whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which phrases are followed by which word how often.

    If the trie holds the ``whole`` level, the last words of a longer phrase must be in it too.
    """
    at, phrases = trie.accepted(codes)
    keep = at + trie.length < len(codes)
    if whole:
        starts = np.zeros(len(codes) + 1, bool)
        starts[at] = True
        keep &= starts[at + 1]
    after = codes[at[keep] + trie.length]
    phrases, after = phrases[keep][after > 0], after[after > 0]
    words, word = np.unique(after, return_inverse=True)
    pairs, counts = np.unique(phrases.astype(np.int64) * (len(words) + 1) + word, return_counts=True)
    return pairs // (len(words) + 1), words[pairs % (len(words) + 1)], counts


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """The texts of a task, joined per language to about as many positions as are looked at together."""
    held, sizes = {}, Counter()
    for batch in batches:
        for lang, codes in zip(batch.column(0), batch.column(1)):
            lang = lang.as_py()
            held.setdefault(lang, []).append(codes.as_py())
            sizes[lang] += len(held[lang][-1])
            if sizes[lang] >= 8 * POSITIONS_AT_ONCE:
                sizes[lang] = 0
                yield lang, np.frombuffer(b"".join(held.pop(lang)), np.uint64)
    for lang, parts in held.items():
        yield lang, np.frombuffer(b"".join(parts), np.uint64)


def _longer(texts: DataFrame, level: DataFrame, words: DataFrame, least: int, per_trie: int) -> DataFrame:
    """The frequent phrases one word longer than those of ``level``: lang, phrase, codes, a."""
    spark, counted, sent = texts.sparkSession, None, []
    tries = -(-level.count() // per_trie)
    for part in range(tries):
        # A bounded number of phrases, as the number of tries grows with the level.
        mine = level.where(F.pmod(F.xxhash64("phrase"), F.lit(tries)) == part)
        mine = mine.select("lang", F.xxhash64("lang", "phrase").alias("key"), "codes").toArrow().combine_chunks()
        if len(mine) == 0:
            continue
        codes = mine["codes"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(mine), -1)
        langs, keys, held = mine["lang"].to_numpy(), mine["key"].to_numpy(), {}
        for lang in set(langs):
            rows = np.flatnonzero(langs == lang)
            held[lang] = (Trie(codes[rows]), keys[rows])
        shared = spark.sparkContext.broadcast(held)
        sent.append(shared)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for lang, codes in _together(batches):
                if lang in shared.value:
                    trie, keys = shared.value[lang]
                    phrases, after, n = followers(trie, codes, tries == 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[phrases]), pa.array(after.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "code", "n"]
                    )

        found = texts.mapInArrow(count, "key bigint, code bigint, n bigint")
        counted = found if counted is None else counted.union(found)
    if counted is None:
        return level.limit(0)
    frequent = counted.groupBy("key", "code").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    before = level.select(F.xxhash64("lang", "phrase").alias("key"), "lang", "phrase", "codes")
    last = words.select("lang", F.col("phrase").alias("word"), F.col("codes")[0].alias("code"))
    longer = stored(frequent.join(before, "key").join(last, ["lang", "code"]).select(
        "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("codes", F.array("code")).alias("codes"), "a"
    ), "phrases")
    for shared in sent:
        shared.unpersist()
    return longer


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Rows reach Python a thousand at a time meanwhile, as each holds a text."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1000")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, per_trie: int = PHRASES_PER_TRIE) -> tuple[DataFrame, DataFrame]:
    """All words and phrases of up to four words that occur ``least`` times in a language, and its word count.

    The first frame has lang, phrase (words joined by one blank), codes and a (occurrences), the
    second lang and n.
    """
    rows = stored(coded_texts(docs), "phrase_texts")
    texts = rows.where("codes IS NOT NULL").select("lang", "codes")
    counts = stored(rows.where("codes IS NULL").groupBy("lang", "hash", "word").agg(F.sum("n").alias("a")), "phrase_words")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    words = counts.where(F.col("a") >= least).select("lang", F.col("word").cast("string").alias("phrase"), F.array("hash").alias("codes"), "a")
    words = level = found = stored(words, "phrases")
    for _ in range(2, LONGEST_PHRASE + 1):
        level = _longer(texts, level, words, least, per_trie)
        found = found.union(level)
    return found, totals


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = PHRASES_PER_LANG, per_trie: int = PHRASES_PER_TRIE) -> DataFrame:
    """The phrases of every language whose words belong together most.

    A phrase of ``a`` occurrences is cut in two after each of its words; a cut scores 2,000,000 a
    over the sum of both parts' occurrences, rounded down, and the lowest counts.  Phrases
    that stand within one longer phrase at least 80% of the time are left out.

    Returns lang, rank (1 to ``top``), phrase, a, l and r (the parts' occurrences), n (words
    of the language) and score.  Null texts are empty, a null language is ``und``; repeated rows
    count each time, other columns are ignored.
    """
    with _small_batches(docs.sparkSession):
        found, totals = frequent_phrases(docs, least, per_trie)
    split = F.split("phrase", " ", -1)
    phrases = found.select("lang", "phrase", "a", split.alias("w"), F.size(split).alias("size")).where("size > 1")
    part = lambda first, length: F.array_join(F.slice("w", first, length), " ")

    inner = phrases.where("size > 2").select("lang", "a", "size", "w", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("first"))
    within = inner.groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = phrases.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * a")

    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right"))
    times = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(times("left", "l"), ["lang", "left"]).join(times("right", "r"), ["lang", "right"])
    score = F.expr("CAST(CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r) AS BIGINT)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def phrases_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of the documents, by language."""
    return collocations(documents(spark, tables_dir))
