from __future__ import annotations

import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarmac.llm import token_counts
from tests.llm.helpers import corpus, written


def test_counts_equal_the_tokenizer(spark, scratch_dir):
    rng = random.Random(5)
    parts = [*"ab ét▁ \n\t日.e\U0001f600\x00", "<s>", "</s>", "<unk>", "<0x0A>", "the ", " of", "ing", "    ", " " * 40]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randrange(60))) for i in range(400)}
    texts |= {1000: None, 1001: "", 1002: " ", 1003: "▁", 1004: "x" * 100_000, 1005: "a b " * 50_000, 1006: " " * 5_000, 1007: "ß" * 70 + " " + "ß" * 70}
    model = SentencePieceProcessor(model_file=token_counts.piece_model_file())
    got = {r["doc_id"]: r for r in token_counts.tokens_of_documents(spark, written(spark, scratch_dir, texts)).collect()}
    for i, text in texts.items():
        want = len(model.encode(text or ""))
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (want, len((text or "").encode()), want > 4096), i


def test_odd_tables(spark):
    model = token_counts.piece_model_file()
    assert token_counts.token_counts(corpus(spark, {}), model).count() == 0
    rows = corpus(spark, [(1, "a b"), (1, "a b"), (None, "a")]).withColumn("n_tokens", F.lit("clash"))
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in token_counts.token_counts(rows, model).collect()) == [("1", 2), ("1", 2), ("None", 1)]
