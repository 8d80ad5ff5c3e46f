"""Approximate queries within their error bounds, checked against exact computations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tarmac.plans import batch, model
from tests.oracle import data_dir


def test_quantiles_within_rank_error(spark):
    tables_dir = data_dir("sf0.01")
    approx = {r.origin: r for r in batch.approx_delay_quantiles(spark, tables_dir).collect()}
    values = (
        batch.clean_flights(spark, tables_dir)
        .groupBy(F.col("ORIGIN").alias("origin"))
        .agg(F.collect_list("ARR_DELAY").alias("v"))
        .collect()
    )
    assert len(values) == len(approx)
    for row in values:
        v = sorted(row.v)
        a = approx[row.origin]
        assert a.flights == len(v)
        assert a.p50 <= a.p90 <= a.p99
        for q, got in ((0.5, a.p50), (0.9, a.p90), (0.99, a.p99)):
            assert got in v
            at_most = sum(1 for x in v if x <= got)
            below = sum(1 for x in v if x < got)
            assert at_most >= (q - 0.01) * len(v) - 1e-9
            assert below <= (q + 0.01) * len(v) + 1e-9


def test_destination_counts_within_bound(spark):
    tables_dir = data_dir("sf0.01")
    approx = {r.origin: r.destinations for r in batch.approx_destination_counts(spark, tables_dir).collect()}
    exact = {
        r.origin: r.n
        for r in batch.clean_flights(spark, tables_dir)
        .groupBy(F.col("ORIGIN").alias("origin"))
        .agg(F.count_distinct("DEST").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for origin, e in exact.items():
        bound = 1 if e < 20 else 0.05 * e
        assert abs(approx[origin] - e) <= bound


def test_classifier_beats_the_floor(spark):
    row = model.delay_classifier(spark, data_dir("sf0.01")).first()
    clean = batch.clean_flights(spark, data_dir("sf0.01")).where(F.col("FL_DATE").isNotNull())
    assert row.n_train + row.n_test == clean.count()
    assert 0 < row.test_positive_rate < 1
    assert not math.isnan(row.auc) and row.auc >= 0.64
