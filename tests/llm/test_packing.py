from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import packing
from tests.llm.helpers import corpus, written


def made_up_texts() -> dict:
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeéßñ.,'!") for _ in range(rng.randrange(1, 9)))
    texts = {i: " ".join(word() for _ in range(rng.randrange(1, 900))) for i in range(1, 80)}
    texts |= {
        100: None, 101: "", 102: " ", 103: "ΑΣ ΣΑ. Σ", 104: "é ́x İİ", 105: "  a\n\n b c\x1cd  ",
        106: "it's THE'S ab., x.,y 12,5. <|endoftext|> 中文.", 107: "x " * 20_000, 109: "İ\u0323 aİ\u0327b İ\u0301", 110: "İSTANBUL Σİ", 108: "long" * 5_000,
    }
    return texts


def test_pieces_hold_the_tokenizer_ids(spark):
    texts = made_up_texts()
    direct = Tokenizer.from_file(packing.word_tokenizer_file())
    direct.encode_special_tokens = True
    got = defaultdict(dict)
    for r in packing.token_pieces(corpus(spark, texts), packing.word_tokenizer_file(), 512).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 512
        got[r["doc_id"]][r["start"]] = ids
    for i, text in texts.items():
        want = direct.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert [x for s in sorted(got[i]) for x in got[i][s]] == want, i


def test_words_are_known_whatever_surrounds_them():
    with open(packing.word_tokenizer_file(), encoding="utf-8") as f:
        known = packing.ChunkIds(f.read())
    texts = ["Ends here.\nNext ends\n\nhere", "here!! next$$$ ends.\nhere,%%% next...", "next's here' 'ends' it'll! a1! 1a?'s x'!s é.\n\u0301 <\u0338 a<\u0338", "\u0130. \u0130!"]
    for text in texts:
        assert np.frombuffer(known.of(text), "<u4").tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids
    assert not [chunk for chunk in known if "\n" in chunk]


def test_sequences_are_full_and_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 5)
    rng = random.Random(1)
    rows = [(i % 300, i // 300, rng.choice((1, 7, 7, 7, 50, rng.randrange(1, 129)))) for i in range(900)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, start bigint, length bigint")
    placed = packing.packed(pieces, 128).collect()
    assert sorted((r["doc_id"], r["start"], r["length"]) for r in placed) == sorted(rows)
    held = defaultdict(list)
    for r in placed:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(held) == list(range(len(held)))
    for spans in held.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 128
    assert len(held) <= 1.05 * sum(r[2] for r in rows) / 128 + 1


def test_odd_tables(spark):
    assert packing.training_sequences(corpus(spark, {})).count() == 0
    rows = packing.training_sequences(corpus(spark, [(None, "a"), (None, "a"), (1, None), (1, None)])).collect()
    assert len(rows) == 4 and {r["sequence_id"] for r in rows} == {0}
    assert "TOKENIZER_DIR" in os.environ


def test_token_ids_travel_into_the_sequences(spark, scratch_dir, monkeypatch):
    place = packing.packed

    def marked(pieces):
        assert "ids" in pieces.columns
        return place(pieces).withColumn("ids", F.concat("ids", F.lit(b"!")))

    texts = {1: "some words", 2: None}
    pieces = packing.token_pieces(corpus(spark, texts), packing.word_tokenizer_file()).collect()
    monkeypatch.setattr(packing, "packed", marked)
    got = packing.packed_documents(spark, written(spark, scratch_dir, texts))
    assert got.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert {r["doc_id"]: r["ids_crc32"] for r in got.collect()} == {r["doc_id"]: zlib.crc32(r["ids"] + b"!") for r in pieces}
