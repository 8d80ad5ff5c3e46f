from __future__ import annotations

import random
import re
from collections import Counter

from tarmac.llm import quality
from tests.llm.helpers import corpus

PROSE = "the quick brown fox met a lazy dog near an old stone bridge and they walked home together through quiet green fields"


def brute_force(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered |= set(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_equal_a_plain_count(spark):
    texts = {
        1: None,
        2: "",
        3: " \t\r\n ",
        4: PROSE,
        5: f"{PROSE}\n{PROSE}\n\n x\n x\nx",
        6: "a " * 40,
        7: "a b " * 9 + "c " + "a b " * 9,
        8: "$$$ é𝄞 <b>&amp;</b> one word |#|",
        9: " ".join(str(i % 97) for i in range(60_000)),
        10: "a b c d e f g h a b c d e f g h",
        11: " a\na\n a",
    }
    got = quality.measured(corpus(spark, texts)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in got} == {k: brute_force(v) for k, v in texts.items()}


def test_junk_of_each_kind_goes_and_prose_stays(spark):
    words = PROSE.split()
    prose = {i: " ".join(words[(i * j + j * j) % len(words)] for j in range(60)) for i in range(200)}
    junk = {1000 + i: " ".join(w + "$$#" for w in prose[i].split()) for i in range(12)}
    junk |= {1100 + i: prose[i].upper() + "!" for i in range(12)}
    kept = {r["doc_id"] for r in quality.good_documents(corpus(spark, prose | junk)).collect()}
    clean = {i for i, t in prose.items() if brute_force(t)[4] <= 18}
    assert clean <= kept
    assert not kept & set(junk)


def test_a_corpus_without_junk_is_kept_whole():
    alike = {(False,) * len(quality.RULES): 5000, (None,) + (False,) * (len(quality.RULES) - 1): 300}
    good, rates = quality.fit(alike)
    assert all(quality._log_odds(votes, good, rates) > 0 for votes in alike)


def combination(*bad: str) -> tuple:
    return tuple(name in bad for name in quality.RULES)


def test_a_rule_that_often_errs_is_outvoted():
    junk = [combination("symbols", "oddities"), combination("capitals", "oddities"), combination("repeats", "echoes", "lines")]
    seen = {combination(): 900, combination("word_length"): 60} | dict.fromkeys(junk, 35)
    good, rates = quality.fit(seen)
    assert quality._log_odds(combination("word_length"), good, rates) > 0
    assert all(quality._log_odds(votes, good, rates) < 0 for votes in junk)


def test_a_good_text_with_one_bad_vote_stays(spark):
    rng = random.Random(1)
    prose = {i: " ".join(rng.choices(PROSE.split(), k=60)) for i in range(200)}
    # Made up: every tenth text is prose in a language with very long words, every twentieth is junk.
    long_words = {i: " ".join(w * 4 for w in prose[i].split()) for i in range(0, 200, 10)}
    junk = {1000 + i: " ".join(w + "$$#" for w in prose[i].split()) for i in range(1, 200, 20)}
    got = {r["doc_id"]: r for r in quality.judged(corpus(spark, prose | long_words | junk)).collect()}
    clean = [r for i, r in got.items() if i not in junk and not r["base_failed"]]
    assert len(clean) > 100 and any(r["doc_id"] in long_words for r in clean)
    assert all(r["kept"] for r in clean)
    assert not any(got[i]["kept"] for i in junk)


def test_base_rules_reject_whatever_the_votes_say(spark):
    texts = {1: "only a few plain words", 2: PROSE, 3: None, 4: " ".join([PROSE] * 3)}
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.judged(corpus(spark, texts)).collect()}
    want = {i: brute_force(t)[0] < 20 or 100 * brute_force(t)[4] > 30 * brute_force(t)[0] for i, t in texts.items()}
    assert {i: failed for i, (failed, _) in got.items()} == want == {1: True, 2: False, 3: True, 4: True}
    assert got[2][1] and not any(got[i][1] for i in (1, 3, 4))


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert quality.judged(corpus(spark, {})).count() == 0
    rows = corpus(spark, [(None, PROSE + " again"), (1, PROSE + " again"), (1, PROSE + " again")])
    assert quality.judged(rows).count() == 3
    assert quality.good_documents(rows).count() == 3
