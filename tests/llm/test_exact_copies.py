from __future__ import annotations

from tarmac.llm import exact_copies
from tests.llm.helpers import corpus, written
from tests.oracle import rows_of_duck, rows_of_spark

import duckdb

TEXTS = [(1, "Same"), (5, "same"), (9, "SAME"), (2, "É"), (3, "é"), (4, None), (6, ""), (7, " "), (8, "x" * 200_000), (8, "x" * 200_000)]


def test_verdicts_match_sql(spark, scratch_dir):
    folder = written(spark, scratch_dir, TEXTS)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet/*.parquet'")
    got = exact_copies.copies_of_documents(spark, folder)
    assert rows_of_spark(got) == rows_of_duck(con, exact_copies.COPIES_OF_DOCUMENTS_SQL)


def test_later_deliveries_meet_the_index(spark):
    index = exact_copies.new_index(spark)
    first = {r["doc_id"]: r for r in exact_copies.take_in(exact_copies.digested(corpus(spark, {1: "a", 2: "A", 3: "b"})), index).collect()}
    assert [i for i, r in first.items() if r["kept"]] == [2, 3] or {i for i, r in first.items() if r["kept"]} == {2, 3}
    second = {r["doc_id"]: r for r in exact_copies.take_in(exact_copies.digested(corpus(spark, {2: "a", 9: "B", 10: "c"})), index).collect()}
    assert {i: (r["keep_id"], r["kept"]) for i, r in second.items()} == {2: (2, False), 9: (3, False), 10: (10, True)}
    assert spark.table(index).count() == 3


def test_rows_that_stay_keep_their_columns(spark):
    docs = corpus(spark, [(1, "a"), (2, "a"), (2, "a"), (None, "a"), (None, "n"), (3, None)]).withColumnRenamed("lang", "digest")
    kept = exact_copies.without_copies(docs, exact_copies.new_index(spark))
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == [(2, "a"), (3, None), (None, "n")]
    assert exact_copies.without_copies(corpus(spark, {}), exact_copies.new_index(spark)).count() == 0


def test_a_delivery_taken_in_again_is_judged_the_same(spark):
    index, docs = exact_copies.new_index(spark), corpus(spark, {1: "a", 2: "A", 3: "b"})
    exact_copies.take_in(exact_copies.digested(corpus(spark, {9: "b"})), index, "monday")
    first, again = (sorted(r["doc_id"] for r in exact_copies.without_copies(docs, index, "tuesday").collect()) for _ in range(2))
    assert first == again == [2]
    assert spark.table(index).count() == 2


def test_no_index_is_left_behind(spark):
    before = {t.name for t in spark.catalog.listTables()}
    assert exact_copies.copies(corpus(spark, TEXTS)).count() == len(TEXTS)
    assert exact_copies.copies(corpus(spark, {})).count() == 0
    assert exact_copies.without_copies(corpus(spark, TEXTS)).count() == 6
    assert {t.name for t in spark.catalog.listTables()} == before


def test_a_delivery_adds_one_file_to_a_bucket(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before, index = spark.conf.get(coalesce), exact_copies.new_index(spark)
    spark.conf.set(coalesce, "false")
    try:
        exact_copies.take_in(exact_copies.digested(corpus(spark, {i: f"text {i}" for i in range(400)})), index, buckets=8)
    finally:
        spark.conf.set(coalesce, before)
    assert len(spark.table(index).inputFiles()) == 8
    assert spark.table(index).count() == 400
