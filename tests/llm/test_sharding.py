from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm import sharding
from tests.llm.helpers import corpus, written


def test_every_row_has_one_place_and_sizes_are_exact(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 9)
    docs = corpus(spark, [(i % 500 or None, None if i % 7 == 0 else f"t{i}") for i in range(1003)]).repartition(7)
    got = sharding.sharded(docs.withColumnRenamed("lang", "slot_"), 16).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_few_rows_and_none(spark):
    assert sharding.sharded(corpus(spark, {})).count() == 0
    assert {(r["shard"], r["slot"]) for r in sharding.sharded(corpus(spark, {1: "a", 2: None})).collect()} == {(0, 0), (1, 0)}


def test_given_places_are_replaced(spark):
    docs = corpus(spark, [(1, "a"), (1, "a"), (None, None)]).withColumnRenamed("lang", "shard").withColumnRenamed("source", "slot")
    got = sharding.sharded(docs.withColumn("__cell", F.lit("x")), 2)
    assert got.columns == ["doc_id", "text", "n_chars", "__cell", "shard", "slot"]
    assert sorted((r["shard"], r["slot"]) for r in got.collect()) == [(0, 0), (0, 1), (1, 0)]


def test_matrix_rows_fit_together_and_follow_the_law():
    sizes, columns = np.array([5, 0, 3, 8]), [6, 6, 4]
    first = Counter()
    for seed in range(4_000):
        rows = [sharding.matrix_row(sizes, columns, i, seed) for i in range(4)]
        assert [sum(r) for r in rows] == sizes.tolist() and [sum(c) for c in zip(*rows)] == columns
        first[rows[0][0]] += 1
    # 5 of 16 rows are in the first partition, 6 of 16 places in the first column: mean 1.875.
    assert abs(sum(k * n for k, n in first.items()) / 4_000 - 1.875) < 0.06


def test_sampler_for_large_populations_has_the_right_mean_and_spread():
    rng = np.random.default_rng(1)
    good, bad, drawn = 4 * 10**9, 6 * 10**9, 10**6
    values = [sharding.hypergeometric(rng, good, bad, drawn) for _ in range(4_000)]
    assert abs(np.mean(values) - 400_000) < 40
    assert abs(np.std(values) / 489.9 - 1) < 0.05


def test_whole_documents_are_dealt_and_described_afterwards(spark, scratch_dir, monkeypatch):
    deal = sharding.sharded

    def marked(rows):
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        return deal(rows).withColumn("text", F.concat("text", F.lit("!")))

    monkeypatch.setattr(sharding, "sharded", marked)
    got = sharding.sharded_documents(spark, written(spark, scratch_dir, {1: "é", 2: None, 3: "long " * 9_000})).collect()
    want = {1: "é!", 2: "", 3: "long " * 9_000 + "!"}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in want.items()}
