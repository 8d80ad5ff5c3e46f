from __future__ import annotations

import random

import numpy as np

from tarmac.llm import near_copies
from tests.llm.helpers import corpus


def shingles(text: str | None, n: int = 3) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_force(texts: dict) -> dict:
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up_texts(seed: int) -> dict:
    """Families of copies with a few words changed, so that similarities lie around the threshold."""
    rng = random.Random(seed)
    texts = {1: None, 2: "", 3: "a b", 4: "A b", 5: "a", 6: "a b c", 7: " \t\n"}
    common = [f"c{i}" for i in range(60)]
    for family in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice((5, 12, 21, 40, 90, 300, 900)))]
        base = (common + base) if family % 3 == 0 else base
        for _ in range(rng.randrange(1, 9)):
            words = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 40)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            if rng.random() < 0.3:
                words = words[: int(len(words) * rng.uniform(0.85, 1))]
            texts[10 + len(texts) * 7 % 5000] = " ".join(words)
    return texts


def test_components_equal_all_pairs(spark):
    for seed in (1, 2):
        texts = made_up_texts(seed)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(corpus(spark, texts)).collect()}
        assert got == brute_force(texts)


def test_linked_sets_always_share_a_signature():
    rng = np.random.default_rng(3)
    for size in (10, 11, 18, 25, 60, 333, 2000):
        for _ in range(40):
            grams = np.unique(rng.integers(0, 2**64, size, np.uint64))
            # As many n-grams removed, or replaced, as 90 per cent similarity allows.
            removed = grams[rng.permutation(len(grams))[: int(len(grams) * 0.9 + 0.999)]]
            k = len(grams) // 19
            replaced = np.append(grams[rng.permutation(len(grams))[k:]], rng.integers(0, 2**64, k, np.uint64))
            for other in (np.unique(removed), np.unique(replaced)):
                if len(other) == len(grams) and (other == grams).all():
                    continue
                a, b = (set(near_copies.block_signatures(x, 90).tolist()) for x in (grams, other))
                assert a & b


def test_large_groups_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_DOCUMENTS", 7)
    texts = made_up_texts(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(corpus(spark, texts)).collect()}
    assert got == brute_force(texts)


def test_odd_tables(spark):
    assert near_copies.near_copy_groups(corpus(spark, {})).count() == 0
    text = " ".join(f"w{i}" for i in range(50))
    docs = corpus(spark, [(None, text), (3, text), (3, text), (8, text), (9, None), (9, "z")]).withColumnRenamed("lang", "node")
    rows = sorted(tuple(r) for r in near_copies.near_copy_groups(docs.filter("doc_id IS NOT NULL")).collect())
    assert rows == [(3, 48, 3), (3, 48, 3), (8, 48, 3), (9, 0, 9), (9, 1, 9)]
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 3, 9, 9]


def test_sets_just_similar_enough_share_a_signature_at_80_per_cent():
    rng = np.random.default_rng(4)
    for size in (5, 10, 13, 18, 25, 60, 333, 2000):
        for _ in range(40):
            grams = np.unique(rng.integers(0, 2**64, size, np.uint64))
            removed = grams[rng.permutation(len(grams))[: -(-len(grams) * 4 // 5)]]
            replaced = np.append(grams[rng.permutation(len(grams))[len(grams) // 9 :]], rng.integers(0, 2**64, len(grams) // 9, np.uint64))
            for other in (np.unique(removed), np.unique(replaced)):
                if len(other) == len(grams) and (other == grams).all():
                    continue
                a, b = (set(near_copies.block_signatures(x, 80).tolist()) for x in (grams, other))
                assert a & b


def test_unrelated_sets_share_no_signature_at_80_per_cent():
    rng = np.random.default_rng(5)
    for size in (150, 700, 3000):
        seen = [set(near_copies.block_signatures(np.unique(rng.integers(0, 2**64, size, np.uint64)), 80).tolist()) for _ in range(60)]
        assert len(set().union(*seen)) == sum(map(len, seen))


def test_copies_are_dropped_from_a_similarity_of_80_per_cent_on(spark):
    words = [f"w{i}" for i in range(1_000)]
    # Every replaced word changes five 5-grams: 20 of them leave 896 of 996 (similarity 0.818), 23 leave 881 (0.793).
    changed = lambda n, name: " ".join(f"{name}{i}" if i % 40 == 20 and i < 40 * n else w for i, w in enumerate(words))
    longer = lambda n: " ".join([*(f"v{i}" for i in range(1_000)), *(f"y{i}" for i in range(n))])
    texts = {1: " ".join(words), 2: changed(20, "x"), 3: changed(23, "z"), 11: longer(0), 12: longer(240), 13: longer(260)}
    sets = {i: shingles(t, 5) for i, t in texts.items()}
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert 0.8 < alike(1, 2) < 0.83 and 0.78 < alike(1, 3) < 0.8 and 0.8 < alike(11, 12) < 0.81 and 0.79 < alike(11, 13) < 0.8
    kept = lambda *ids: {r["doc_id"] for r in near_copies.without_near_copies(corpus(spark, {i: texts[i] for i in ids})).collect()}
    assert kept(1, 2, 11, 12) == {1, 11}
    assert kept(1, 3, 11, 13) == {1, 3, 11, 13}


def test_sketches_lose_no_link_and_tell_common_passages_apart():
    rng = np.random.default_rng(6)
    for size in (5, 60, 2000, 90_000):
        grams = np.unique(rng.integers(0, 2**64, size, np.uint64))
        other = np.unique(np.append(grams[len(grams) // 9 :], rng.integers(0, 2**64, len(grams) // 9, np.uint64)))
        half = np.unique(np.append(grams[len(grams) // 2 :], rng.integers(0, 2**64, len(grams) // 2, np.uint64)))
        linked = lambda *sets: near_copies.tile_links(
            np.arange(2), [near_copies.sketch(s) for s in sets], np.array([len(s) for s in sets]), np.zeros(2, int), 80
        )
        assert linked(grams, other) == [(0, 1)]
        assert size > 2000 or linked(grams, half) == []


def test_texts_with_a_common_passage_are_not_fetched_again(spark, monkeypatch):
    fetched = []
    whole_sets = near_copies._whole_sets

    def seen(docs, wanted, n):
        fetched.extend(r["doc_id"] for r in wanted.collect())
        return whole_sets(docs, wanted, n)

    monkeypatch.setattr(near_copies, "_whole_sets", seen)
    passage = " ".join(f"p{i}" for i in range(300))
    texts = {k: passage + " " + " ".join(f"w{k}_{i}" for i in range(100)) for k in range(1, 9)}
    texts[9] = texts[8] + " end"
    got = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(corpus(spark, texts), 5, 80).collect()}
    assert got == {k: min(k, 8) for k in texts}
    assert sorted(fetched) == [8, 9]
