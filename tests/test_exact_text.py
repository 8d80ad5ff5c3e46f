"""Lines, messages and stored text with unusual content, against rows stated by hand (made up for the test)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.functions.csvline import prepared_line, raw_fields, unquote
from tarmac.functions.messages import with_decoded_message
from tarmac.plans import ingest


def test_quoted_fields_of_any_length_and_broken_quotes(spark):
    long = "x" * 200_000
    lines = {
        f'a,"{long}",b': ["a", long, "b"],
        f'a,"{long}': ["a", f'"{long}'],
        '"UO"XYZ,1': ['"UO"XYZ', "1"],
        '"a ""b"" c",': ['a "b" c', ""],
        '"a,b","c': ["a,b", '"c'],
        '"",""""': ["", '"'],
        '"UO"X",2': ['"UO"X"', "2"],
    }
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    got = df.select("line", F.transform(raw_fields(prepared_line("line")), unquote).alias("f")).collect()
    assert {r["line"]: r["f"] for r in got} == lines


def test_nan_and_repeated_keys_in_messages(spark):
    payloads = {
        '{"ORIGIN":NaN,"ARR_DELAY":1}': ("bad_type", None, None, None),
        '{"ORIGIN":"AA","ARR_DELAY":NaN,"DEP_DELAY":2.5}': (None, "AA", None, 2.5),
        '{"ORIGIN":"AA","X":1,"X":2,"ARR_DELAY":3}': (None, "AA", 3.0, None),
        '{"ORIGIN":"AA","ARR_DELAY":3,"ARR_DELAY":4}': (None, "AA", 4.0, None),
        '{"ORIGIN":"a, NaN, b","ARR_DELAY":5}': (None, "a, NaN, b", 5.0, None),
        '{"ORIGIN":"AA"} x': ("bad_json", None, None, None),
    }
    df = spark.createDataFrame([(k, k.encode()) for k in payloads], "text string, value binary")
    got = with_decoded_message(df).collect()
    assert {r["text"]: (r["reason"], r["ORIGIN"], r["ARR_DELAY"], r["DEP_DELAY"]) for r in got} == payloads


ORIGINS = [" ABC", "ABC ", "ABC", "", '"Q', 'a"b', "\\", "x,y"]


def test_batch_job_over_nothing_and_over_csv_files(spark, scratch_dir):
    table = "batch_views.small_check"
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    header = "ORIGIN,CANCELLED,ARR_DELAY,DEP_DELAY,DISTANCE,AIR_TIME,"
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(f'{header}\nJFK,0.0,10.0,,100.0,50.0,\nJFK,0.0,30.0,4,100,50,\n" B",0,x,1,1,1,\n,0,1,1,1,1,\nJFK,1,5,,,,\nJFK,0,1\n')
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write('AIR_TIME,DISTANCE,ARR_DELAY,DEP_DELAY,CANCELLED,ORIGIN\r\n60,200,-2,1,0," B"\r\n')
    first = ingest.batch_job_from_csv(spark, folder + "/*.csv", table)
    want = [(" B", -2.0, 1.0, 1, 0, 200.0, 60.0, 0.0), ("JFK", 20.0, 4.0, 2, 1, 100.0, 50.0, 50.0)]
    assert sorted(map(tuple, first.collect())) == want
    lines = spark.createDataFrame([], "file_name string, load_ts timestamp, line_no bigint, line string")
    empty, counts = ingest.run_batch_job(spark, lines, os.path.join(scratch_dir, "job"), table)
    assert empty.count() == 0 and counts["loaded_rows"] == counts["airports"] == 0
    assert spark.table(table).count() == 0
    assert sorted(map(tuple, first.collect())) == want  # a frame read earlier keeps its rows
