from __future__ import annotations

import re

from tarmac.llm import licences
from tests.llm.helpers import corpus, written

NOTICE = next(text for label, text in licences.PARAGRAPHS if label == "bsd")


def base(text: str | None) -> tuple:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(licences.WORD, lower)
    places = [
        (i, label)
        for phrase, label in licences.PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_a_plain_search(spark, scratch_dir):
    texts = {
        1: None, 2: "", 3: "MIT License", 4: "mit license mit license, MIT-License; mit  mit license", 5: "the GNU General Public\nLicense",
        6: "general license public license", 7: "Mİt license ümit license mit licensé", 8: "Apache License 2.0 or mit license " * 300,
        9: "x " * 70_000 + "apache license", 10: "general public public license general public", 11: "mit_license `mit` {license}", 12: "mit7 license",
    }
    rows = [*texts.items(), (3, "MIT License"), (None, "mit license")]
    got = licences.licences_of_documents(spark, written(spark, scratch_dir, rows)).collect()
    assert len(got) == len(rows)
    texts[None] = "mit license"
    for r in got:
        assert tuple(r)[1:6] == base(texts[r["doc_id"]]), r
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert r["score"] == (1.0 if r["n_base"] else 0.0)


def test_altered_notices_are_found_and_scattered_words_are_not(spark):
    words = NOTICE.split()
    altered = " ".join([*words[:9], "some", "extra", "words", *words[9:]])
    texts = {1: f"intro {NOTICE}.", 2: altered.upper(), 3: " ".join(words[:6]), 4: " ".join(sorted(words)), 5: ""}
    labels = {r["doc_id"]: {p["label"] for p in r["places"]} for r in licences.licence_spans(corpus(spark, texts)).collect()}
    assert labels == {1: {"bsd"}, 2: {"bsd"}, 3: set(), 4: set(), 5: set()}
    assert licences.licence_spans(corpus(spark, {})).count() == 0


def test_short_notices_and_later_paragraphs_are_found(spark):
    # Notices as authors write them, around made-up words.
    texts = {
        1: "tion the. Licensed under CC BY-NC 4.0. The end", 2: "Released under the BSD 3-Clause License", 3: "Subject to the Mozilla Public License, v. 2.0",
        4: "GNU Lesser General Public License", 5: "please cc by mail", 6: "mozilla license public",
        7: "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
        8: "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    }
    labels = {r["doc_id"]: {p["label"] for p in r["places"]} for r in licences.licence_spans(corpus(spark, texts)).collect()}
    assert labels == {1: {"cc"}, 2: {"bsd"}, 3: {"mpl"}, 4: {"gpl", "lgpl"}, 5: set(), 6: set(), 7: {"mit"}, 8: {"bsd"}}


def test_repeated_or_misplaced_parts_do_not_make_a_notice(spark):
    words = NOTICE.split()
    backwards = " ".join(" ".join(words[i : i + 4]) for i in range(len(words) - 4, -1, -1))
    texts = {1: "free of charge to " * 40, 2: backwards, 3: "free of charge to " * 3 + licences.PARAGRAPHS[0][1]}
    labels = {r["doc_id"]: {p["label"] for p in r["places"]} for r in licences.licence_spans(corpus(spark, texts)).collect()}
    assert labels == {1: set(), 2: set(), 3: {"mit"}}


def test_names_of_licences_in_ordinary_sentences(spark):
    texts = {
        1: "Arsenal won the EPL 2-0", 2: "She studied under MIT professor Smith", 3: "An Apache 2.0.55 server answered",
        4: "Licensed under Apache 2.0", 5: "the EPL 2.0 license", 6: "is MIT licensed",
    }
    labels = {r["doc_id"]: {p["label"] for p in r["places"]} for r in licences.licence_spans(corpus(spark, texts)).collect()}
    assert labels == {1: set(), 2: set(), 3: set(), 4: {"apache"}, 5: {"epl"}, 6: {"mit"}}
