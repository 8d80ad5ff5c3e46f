from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.helpers import written


def test_each_stage_takes_out_what_it_should(spark, scratch_dir):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeioubdfgklmnprst") for _ in range(rng.randrange(2, 9))) for _ in range(3_000)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    texts = {i: prose(300) for i in range(1, 41)}
    passage = prose(60)
    # Made up: junk, copies and a passage that two documents share.
    texts[100] = [w + "$$#" for w in prose(100)]
    texts[101] = [w.upper() for w in texts[1]]
    texts[102] = [*texts[2][:150], "changed", *texts[2][151:]]
    texts[103] = prose(100) + passage + prose(100)
    texts[104] = prose(100) + passage + prose(100)
    folder = written(spark, scratch_dir, {i: " ".join(w) for i, w in texts.items()} | {105: None})
    docs, kept = corpus_pipeline.documents(spark, folder), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test_stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    good, distinct, apart, cut = kept
    assert set(texts) - set(good) <= {100, 101} and 100 not in good
    assert set(distinct) == set(good)
    assert set(distinct) - set(apart) == {102}
    assert apart[104].split() == texts[104]
    assert cut[104].split() == texts[104][:100] + texts[104][160:]
    assert all(cut[i].split() == texts[i] for i in range(3, 41))
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == set(cut)
