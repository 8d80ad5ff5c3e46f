from __future__ import annotations

import random

import numpy as np
import tiktoken

from tarmac.llm import byte_bpe
from tests.llm.helpers import corpus


def test_ids_equal_the_public_library_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.multilingual_rank_file())
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    pick = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    texts = {i: pick("ab é中'st  \n\t1.,! \x1c", rng.randrange(0, 60)) for i in range(2_000)}
    texts |= {3000 + i: pick("aeiounrstlößñ 🙂", 2_000) for i in range(20)}
    texts |= {4000: None, 4001: "", 4002: "a" * 30_000, 4003: pick("abcdefgh", 50_000), 4004: " " * 999 + "x", 4005: "<|endoftext|>"}
    got = byte_bpe.decoded(byte_bpe.encoded(corpus(spark, texts), ranks), ranks).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == public.encode_ordinary(text), r["doc_id"]
        assert bytes(r["decoded"]) == text.encode()


def test_pretokens_merged_together_or_alone_give_the_same_ids():
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(byte_bpe.multilingual_rank_file()))
    rng = random.Random(6)
    pieces = ["".join(rng.choice("aenostéß") for _ in range(rng.randrange(1, 30))).encode() for _ in range(3_000)]
    together = encoder.merge_many([*pieces, b"a" * 64])
    assert together == [np.array(encoder.merge(p), "<u4").tobytes() for p in [*pieces, b"a" * 64]]


def test_a_pretoken_that_is_a_token_is_taken_whole():
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256}  # "abc" cannot be reached by merging pairs
    assert byte_bpe.Encoder(ranks).encode(["abc", ""]) == [np.array([256], "<u4").tobytes(), b""]


def test_empty_table(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.multilingual_rank_file())
    assert byte_bpe.decoded(byte_bpe.encoded(corpus(spark, {}), ranks), ranks).count() == 0


def test_queue_gives_ranks_and_positions_in_order():
    rng = random.Random(2)
    queue = byte_bpe.RankQueue(50_000)
    entries = [(rng.choice((0, 63, 64, 4095, 4096, rng.randrange(50_000))), i) for i in range(3_000)]
    for entry in rng.sample(entries, len(entries)):
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries)
    assert queue.pop() is None
