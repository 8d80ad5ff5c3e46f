"""Helpers shared by the corpus operators: input tables, stored steps, ASCII folding, word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table
from tarmac.sources.workdir import job_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Words remembered by one Python worker before it starts over; bounds its memory, not its results.
REMEMBERED_WORDS = 500_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, job: str) -> DataFrame:
    """The frame written once to the shared work folder and read back.

    Later steps then start from files every executor can reach, so a lost executor
    costs no recomputation of the steps before.  What was shuffled on the way is of no
    more use then, and Spark removes it at once instead of when the driver collects garbage.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is.  Null stays null."""
    pure_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(pure_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    """Record batches of ``size`` rows each, for Arrow functions that make their rows one by one."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


class WordHashes(dict):
    """64-bit hash of each word (bytes), computed once per word and worker."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


# Odd multipliers of the polynomial hash over word sequences, and the inverse of the first modulo 2**64.
STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """The hashes with all bits stirred, so that any part of a value can serve as a random order."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; equal runs get equal hashes anywhere."""
    n = len(words)
    if n < length:
        return words[:0]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * powers(STEP, n), out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * powers(STEP_INVERSE, n - length + 1))
