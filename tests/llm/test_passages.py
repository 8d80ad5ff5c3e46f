from __future__ import annotations

import hashlib
import random

from tarmac.llm import passages
from tests.llm.helpers import corpus, written


def brute_force(texts: dict, window: int = 50) -> dict:
    first = {}
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    for i in sorted(split):
        for s in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][s : s + window]), i)
    out = {}
    for i, words in split.items():
        gone = set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] < i:
                gone |= set(range(s, s + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(seed: int) -> dict:
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 200, 700)]
    texts = {1: None, 2: "", 3: " \n", 4: "a " * 60, 5: "a " * 49, 6: "x " + "a " * 50, 7: "a b " * 40, 8: "b a " * 30}
    for k in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(shared)
            lo = rng.randrange(0, 30) if rng.random() < 0.4 else 0
            parts.append([word() for _ in range(rng.randrange(0, 120))] if rng.random() < 0.5 else passage[lo:])
        texts[rng.randrange(10, 9000)] = rng.choice((" ", "\n", " \t")).join(w for p in parts for w in p)
    texts |= {9001: texts[max(texts)], 9002: texts[max(texts)]}
    return texts


def test_cuts_equal_a_plain_search(spark, scratch_dir):
    texts = made_up_texts(1)
    got = passages.passages_of_documents(spark, written(spark, scratch_dir, texts)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == brute_force(texts)


def test_crowded_anchors_are_compared_by_window(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(passages, "CROWD", 3)
    monkeypatch.setattr(passages, "SHARD_PIECES", 5)
    texts = made_up_texts(2)
    got = passages.passages_of_documents(spark, written(spark, scratch_dir, texts)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == brute_force(texts)


def test_white_space_and_columns_of_what_stays(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    docs = corpus(spark, {1: f"one\ntwo  {passage}", 2: f"three\n four {passage}\nfive \n", 3: passage, 4: None})
    docs = docs.withColumnRenamed("lang", "anchor").withColumnRenamed("source", "n_words")
    kept = passages.with_new_passages(docs)
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: (r["text"], r["n_chars"]) for r in kept.collect()}
    assert rows[2] == ("three\n four five \n", 18)
    assert set(rows) == {1, 2, 4} and rows[4] == (None, 0)


def test_odd_tables(spark):
    assert passages.with_new_passages(corpus(spark, {})).count() == 0
    text = " ".join(f"p{i}" for i in range(60))
    rows = passages.without_repeated_passages(corpus(spark, [(None, text), (1, text), (1, text), (2, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 60)]
