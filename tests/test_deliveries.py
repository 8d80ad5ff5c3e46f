"""Corrections between delivered copies of a file, and the store of distinct flight records."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from tarmac.operators import corrections
from tarmac.schemas import FLIGHT_HEADER, FLIGHT_SCHEMA
from tarmac.sources import history

# A made-up flight; the delay is filled in.
ROW = "2026-02-08,UO,{},ECL,SHF,915,903.0,-12.0,13.0,916.0,1226.0,6.0,1253,1232.0,{},0.0,,0.0,218.0,209.0,190.0,1368.0,,,,,"


def test_corrections_between_successive_copies(spark, scratch_dir):
    day = lambda n: datetime.datetime(2026, 3, n)
    copies = {
        # Flight 1 stands twice with different delays, flight 2 has none yet, flight 3 goes.
        day(1): [(1, 10.0), (1, 20.0), (2, ""), (3, 5.0)],
        day(2): [(2, 7.0), (1, 10.0), (1, 21.0), (1, 30.0), (4, 1.0)],
        # Flight 3 comes back: the copy before lacks it, so it is no correction.
        day(3): [(3, 6.0), (2, 7.0), (1, 10.0), (1, 21.0)],
    }
    lines = [("f.csv", t, 1, FLIGHT_HEADER) for t in copies] + [("f.csv", day(2), 99, "broken,line"), ("once.csv", day(1), 2, ROW.format(1, 9))]
    lines += [("f.csv", t, i + 2, ROW.format(*v) + ("\r" if t == day(2) else "")) for t, rows in copies.items() for i, v in enumerate(rows)]
    df = spark.createDataFrame(lines, "file_name string, load_ts timestamp, line_no bigint, line string")
    path = os.path.join(scratch_dir, "copies")
    corrections.comparable_rows(df).write.parquet(path)
    got = corrections.corrected_rows(spark.read.parquet(path)).orderBy("line_no").collect()
    assert [(r.load_ts, r.line_no, r.old_load_ts, r.old_line_no, r.old_delay, r.new_delay) for r in got] == [
        (day(2), 2, day(1), 4, None, 7.0), (day(2), 4, day(1), 3, 20.0, 21.0),
    ]
    assert got[0].line == ROW.format(2, 7.0) + "\r"


def test_store_holds_every_distinct_record_once(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    base = dict.fromkeys(FLIGHT_SCHEMA.names)
    jan, feb = datetime.date(2026, 1, 5), datetime.date(2026, 2, 5)
    distinct = [
        base, base | {"FL_DATE": jan}, base | {"FL_DATE": jan, "ORIGIN": "AAA"}, base | {"FL_DATE": jan, "DEST": "AAA"},
        base | {"FL_DATE": jan, "ORIGIN": "aaa"}, base | {"FL_DATE": jan, "ORIGIN": ""}, base | {"FL_DATE": feb, "ARR_DELAY": float("nan")},
        base | {"FL_DATE": feb, "ARR_DELAY": 0.0}, base | {"FL_DATE": feb, "DEP_DELAY": 0.0},
    ]
    again = [base | {"FL_DATE": feb, "ARR_DELAY": -0.0}, distinct[2], distinct[6]]
    frame = lambda rows: spark.createDataFrame([tuple(r[c] for c in FLIGHT_SCHEMA.names) for r in rows], FLIGHT_SCHEMA)
    assert history.stored_flights(spark, store).count() == 0
    history.add_flights(frame(distinct[:5] + again), store)
    history.add_flights(frame(again + distinct).withColumn("file_name", F.lit("x")), store)
    history.add_flights(frame(distinct[::-1]), store)
    stored = history.stored_flights(spark, store)
    assert stored.columns == FLIGHT_SCHEMA.names and stored.count() == len(distinct)
    assert stored.distinct().count() == len(distinct)
