from __future__ import annotations

import random

import pytest

from tarmac.llm import lines
from tarmac.sources import workdir
from tests.llm.helpers import corpus


def brute_force(texts: dict) -> dict:
    earlier, out = [], {}
    for i in sorted(texts):
        given = [] if texts[i] is None else texts[i].split("\n")
        kept = []
        for line in given:
            words = set(line.encode().split())
            if not words:
                kept.append(line)
                continue
            if not any(100 * len(words & e) >= 80 * len(words | e) for e in earlier):
                kept.append(line)
            earlier.append(words)
        out[i] = (None if texts[i] is None else "\n".join(kept), len(given), len(given) - len(kept))
    return out


def made_up_texts(seed: int) -> dict:
    rng = random.Random(seed)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 700}"
    bases = [[word() for _ in range(rng.choice((1, 2, 4, 5, 9, 12, 30, 80)))] for _ in range(40)]
    texts = {1: None, 2: "", 3: "\n \n", 4: "a b c d\na b c d e\n\na b c d", 5: "e d c b a"}
    for _ in range(70):
        rows = []
        for _ in range(rng.randrange(1, 9)):
            line = list(rng.choice(bases)) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(1, 15))]
            for _ in range(rng.randrange(0, 1 + len(line) // 6)):
                line[rng.randrange(len(line))] = word()
            rows.append(" ".join(line))
        texts[rng.randrange(10, 99_999)] = "\n".join(rows)
    return texts


@pytest.mark.parametrize("ranked", (65_536, 20))
def test_kept_lines_equal_all_comparisons(spark, monkeypatch, ranked):
    monkeypatch.setattr(lines, "RANKED_WORDS", ranked)
    texts = made_up_texts(ranked)
    got = lines.without_repeated_lines(corpus(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == brute_force(texts)


def test_lines_whose_first_likely_partners_fail_meet_all_others(spark, monkeypatch):
    monkeypatch.setattr(lines, "LIKELY", 1)
    texts = made_up_texts(7)
    got = lines.without_repeated_lines(corpus(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == brute_force(texts)


def test_prefix_words_are_compared_in_parts(spark, monkeypatch):
    seen, compare = [], lines._first_likely
    monkeypatch.setattr(lines, "_first_likely", lambda entries, percent: seen.append(entries.count()) or compare(entries, percent))
    texts = made_up_texts(11)
    got = lines.without_repeated_lines(corpus(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == brute_force(texts)
    assert max(seen) < 0.7 * sum(seen)


def test_partners_after_failed_ones_are_sought_only_by_words_that_had_more(spark, monkeypatch):
    monkeypatch.setattr(lines, "LIKELY", 1)
    seen, compare = [], lines._all_likely
    monkeypatch.setattr(lines, "_all_likely", lambda some, *rest: seen.extend(some.collect()) or compare(some, *rest))
    names = [f"w{i}" for i in range(4_000)]
    by_hash = sorted(zip(lines._words([" ".join(names).encode()])[0].tolist(), names))
    base = [name for _, name in by_hash[-10:]]
    # Made-up words that flip the same bit, so the sketches of the first and last text are equal, though the texts are not similar.
    a, b, c, d = [name for value, name in by_hash if value % 128 == 5][:4]
    texts = {1: " ".join([*base, a, b]), 2: " ".join(base), 3: " ".join([*base, c, d])}
    got = lines.without_repeated_lines(corpus(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == brute_force(texts)
    assert [(r["doc_id"], r["at"]) for r in seen] == [(3, 2)]


def test_stored_steps_take_less_room_than_the_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workdir, "checkpoint_root", lambda spark: str(tmp_path))
    rng = random.Random(5)
    texts = {i: "\n".join(" ".join(f"w{rng.randrange(3_000)}" for _ in range(40)) for _ in range(20)) for i in range(400)}
    assert lines.without_repeated_lines(corpus(spark, texts)).agg({"n_removed": "sum"}).first()[0] == 0
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts.values()))


def test_odd_tables(spark):
    assert lines.without_repeated_lines(corpus(spark, {})).count() == 0
    rows = lines.without_repeated_lines(corpus(spark, [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b\nc")])).collect()
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in rows)) == [(0, "a b"), (1, "a b"), (1, "a b"), (2, "c")]
