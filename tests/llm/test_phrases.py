from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import phrases
from tests.llm.helpers import SCHEMA


def by_hand(rows: list[tuple], least: int, top: int) -> set:
    counts, out = {}, set()
    for text, lang in rows:
        f = counts.setdefault("und" if lang is None else lang, Counter())
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            f.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(11)
    words = ["the", "The", "new", "york", "stock", "É", "ß", "x", "\xa0", "日本", "of", "a", "in", "spite"]
    sets = ["new york stock exchange", "in spite of", "É ß", "x x x x x"]
    text = lambda: "".join(rng.choice([*words, *sets]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! ", ":"]) for _ in range(rng.randrange(40)))
    rows = [(text(), rng.choice(["en", "en", "en", "de", None, "und", ""])) for _ in range(300)]
    return rows + [(None, "en"), ("", "en"), (" ", "fr"), ("x " * 3_000, "en"), ("a b c d", "en")]


@pytest.mark.parametrize("per_trie", [1_000_000, 7])
def test_collocations_by_hand(spark, per_trie):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, lang, "s", 1) for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = phrases.collocations(docs, 12, 25, per_trie)
    assert {tuple(r) for r in got.collect()} == by_hand(rows, 12, 25)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie_accepts_its_phrases_only():
    rng = np.random.default_rng(2)
    for length in (1, 2, 3):
        held = np.unique(rng.integers(1, 40, (500, length)).astype(np.uint64) * np.uint64(2**58 + 1), axis=0)
        trie = phrases.Trie(held[rng.permutation(len(held))])
        text = rng.integers(0, 45, 5_000).astype(np.uint64) * np.uint64(2**58 + 1)
        known = {tuple(row) for row in held.tolist()}
        at, _ = trie.accepted(text)
        assert at.tolist() == [i for i in range(len(text) - length + 1) if tuple(text[i:i + length].tolist()) in known]
