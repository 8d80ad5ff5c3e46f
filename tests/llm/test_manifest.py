from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tarmac.llm import manifest
from tests.llm.helpers import SCHEMA


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return H(*fields)


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([H(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings_of(levels: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for nodes in levels[:-1]:
        first = i // 8 * 8
        out.append((nodes[first:i], nodes[i + 1:first + 8]))
        i //= 8
    return out


def by_hand(rows: list[tuple]) -> dict:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    levels = {lang: levels_of([leaf_of(r) for r in rows]) for lang, rows in trees.items()}
    top = levels_of([levels[lang][-1][0] for lang in langs])
    out = {}
    for at, lang in enumerate(langs):
        for i, row in enumerate(trees[lang]):
            steps = siblings_of(levels[lang], i) + siblings_of(top, at)
            altered = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None
            fold = leaf_of((row[0], "".join(c.lower() if c.isascii() else c for c in row[1]), *row[2:])) if altered else leaf_of(row)
            for before, after in steps:
                fold = H(*before, fold, *after)
            root = top[-1][0]
            out[row[0]] = (leaf_of(row), levels[lang][-1][0], root, H(*(d for b, a in steps for d in b + a)), fold, fold == root)
    return out


@pytest.mark.parametrize("block_levels", [1, 4])
def test_manifest_by_hand(spark, scratch_dir, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**block_levels)
    sizes = {"en": 700, "de": 65, "es": 64, "fr": 9, "it": 8, "é": 1, "": 2, "pt": 3, "nl": 1, None: 5}
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 7
            text = [None, "", "plain", "Mixed É Case", "x" * 3000][i % 5]
            rows.append((i % 6271 * 3 + 1, text, lang, [None, "web", "Ünicode"][i % 3], None if i % 11 == 0 else i))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in manifest.manifest_of_documents(spark, scratch_dir).collect()}
    want = by_hand(rows)
    assert len(got) == len(rows) and got == want
    assert {r[-1] for r in want.values()} == {True, False}


def test_repeated_rows_and_empty_tables(spark):
    leaf = lambda tree, i, x: (tree, i, hashlib.sha256(x).digest(), x.decode())
    leaves = [leaf("a", 1, b"x"), leaf("a", 1, b"x"), leaf("a", None, b"y"), leaf("b", 2, b"z")]
    df = spark.createDataFrame(leaves, "tree string, id bigint, digest binary, note string")
    rows = manifest.manifest(df).withColumn("folded", manifest.folded(F.col("digest"), F.col("witness")))
    got = rows.collect()
    assert len(got) == 4 and all(r["folded"] == bytes(r["root"]).hex() for r in got)
    assert sorted(r["note"] for r in got) == ["x", "x", "y", "z"]
    assert manifest.manifest(df.limit(0)).count() == 0
