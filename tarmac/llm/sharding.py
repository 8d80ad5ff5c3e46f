"""Dealing rows into shards: a uniform random permutation with exact shard sizes.

How many rows of each input partition go to each shard is a random matrix with fixed
margins, row sums given by the partitions and column sums by the shards.  Drawn from the
multivariate hypergeometric distribution, it has the law a uniform permutation of all
rows would give it.  Each partition then deals its own rows in random order, the rows are
exchanged, and each shard orders what it got at random.

The matrix is never held as a whole.  Partitions are halved again and again; each half's
share of every column is drawn with a seed of its own, so a task walks down to its
partition and finds the same row of the matrix as any other attempt of that task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import documents, stored

SHARDS = 16
# A shard is exchanged and ordered in cells of at most this many rows and about this many bytes, as stored.
CELL_ROWS, CELL_BYTES = 1_000_000, 64 << 20


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without replacement, are good; exact for any population.

    numpy's sampler stops at 10**9 items.  Beyond, ratio-of-uniforms rejection under a
    table-mountain hat (Stadlober) does the same from the logarithm of the density.
    """
    total = good + bad
    if total < 10**9:
        return int(rng.hypergeometric(good, bad, drawn))
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    log_density = lambda k: -sum(map(math.lgamma, (k + 1, good - k + 1, drawn - k + 1, bad - drawn + k + 1)))
    mean = drawn * good / total
    spread = math.sqrt(mean * (bad / total) * ((total - drawn) / (total - 1)) + 0.5)
    peak = log_density(min(high, max(low, (drawn + 1) * (good + 1) // (total + 2))))
    width = 2 * math.sqrt(2 / math.e) * spread + 3 - 2 * math.sqrt(3 / math.e)
    while True:
        u, v = 1 - rng.random(), rng.random()
        k = math.floor(mean + 0.5 + width * (v - 0.5) / u)
        if low <= k <= high and 2 * math.log(u) <= log_density(k) - peak:
            return k


def matrix_row(sizes: np.ndarray, columns: list[int], row: int, seed: int) -> list[int]:
    """The given row of the random matrix with row sums ``sizes`` and column sums ``columns``."""
    sums = np.append(0, np.cumsum(sizes))
    low, high = 0, len(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        population, drawn, left = int(sums[high] - sums[low]), int(sums[middle] - sums[low]), []
        for column in columns:
            population -= column
            taken = hypergeometric(rng, column, population, drawn)
            left.append(taken)
            drawn -= taken
        if row < middle:
            columns, high = left, middle
        else:
            columns, low = [c - x for c, x in zip(columns, left)], middle
    return columns


def even_parts(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def sharded(rows: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """All rows and columns as given, with shard (0 .. shards-1) and slot (0, 1, .. within the shard).

    Shard sizes differ by one row at most.  Nulls and repeated rows are rows like any other.
    Columns named shard or slot are replaced.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    # Written first: a row then has a fixed place, its file and its number there, however tasks share the files.
    # The files are the partitions of the method.
    held = stored(rows.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("__given")), "sharding_rows")
    file = F.element_at(F.split("_metadata.file_path", "/"), -1)
    counted = sorted(tuple(r) for r in held.groupBy(file).agg(F.count("*"), F.max("_metadata.file_size")).collect())
    sizes = np.array([n for _, n, _ in counted], np.int64)
    numbers = {name: i for i, (name, _, _) in enumerate(counted)}
    by_bytes = -(-sum(b for _, _, b in counted) // (shards * CELL_BYTES))
    cells = [  # (rows, shard, first slot)
        (size, shard, start)
        for shard, of_shard in enumerate(even_parts(int(sizes.sum()), shards))
        for parts in [even_parts(of_shard, max(1, by_bytes, -(-of_shard // CELL_ROWS)))]
        for size, start in zip(parts, np.cumsum([0, *parts]).tolist())
    ]
    extra = {"__cell": "int", "shard": "int", "__first": "bigint", "__order": "bigint", "__partition": "int", "__row": "bigint"}
    shard_of, first_of = np.array([c[1] for c in cells], np.int32), np.array([c[2] for c in cells], np.int64)

    def dealt(partition: int) -> tuple[np.ndarray, np.ndarray]:
        """The cell of every row of a partition, and its random order there."""
        rng = np.random.default_rng([seed, partition])
        targets = np.repeat(np.arange(len(cells), dtype=np.int32), matrix_row(sizes, [c[0] for c in cells], partition, seed))
        rng.shuffle(targets)
        return targets, rng.integers(0, 1 << 63, len(targets), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, targets, order = None, None, None
        for batch in batches:
            files, places = batch.column(1).to_pylist(), batch.column(2).to_numpy()
            start = 0
            for name, same in groupby(files):
                end = start + len(list(same))
                if name != current:
                    current, (targets, order) = name, dealt(numbers[name])
                at = places[start:end]
                to = targets[at]
                columns = [to, shard_of[to], first_of[to], order[at], np.full(end - start, numbers[name], np.int32), at]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], *map(pa.array, columns)], names=["__given", *extra])
                start = end

    schema = held.withColumns({k: F.lit(None).cast(v) for k, v in extra.items()}).schema
    within = Window.partitionBy("__cell").orderBy("__order", "__partition", "__row")
    placed = held.select("__given", file.alias("file"), F.col("_metadata.row_index").alias("row"))
    return placed.mapInArrow(deal, schema).select(
        "__given", "shard", (F.col("__first") + F.row_number().over(within) - 1).cast("bigint").alias("slot")
    ).select(*(F.col(f"__given.`{c}`") for c in names), "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its size, a checksum of its text, and its place in one of SHARDS shards."""
    # Whole documents are dealt and written, and described as they stand in their shards.
    dealt = stored(sharded(documents(spark, tables_dir)), "sharded_documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
