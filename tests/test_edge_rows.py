"""Hand-built rows with nulls, NaN, repeats, ties and malformed values.

All rows below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tarmac.functions.csvline import with_parsed_line
from tarmac.functions.numeric import minutes_label
from tarmac.operators import cleaning, delays, layers, messages, ranking, summaries, windows
from tarmac.schemas import FLIGHT_HEADER, FLIGHT_SCHEMA

BATCH_ROWS = [
    ("AAA", 0.0, 15.0, 10.0, 100.0, 30.0),
    ("AAA", 0.0, 16.0, None, 200.0, None),
    ("AAA", 0.0, -1.0, 2.0, 300.0, 60.0),
    ("AAA", 1.0, 99.0, 99.0, 100.0, 30.0),
    ("AAA", None, 99.0, 99.0, 100.0, 30.0),
    ("AAA", 0.0, None, 99.0, 100.0, 30.0),
    (None, 0.0, 99.0, 99.0, 100.0, 30.0),
    ("BBB", 0.0, -2.0, None, 400.0, 70.0),
    ("BBB", 0.0, -5.0, None, 600.0, 90.0),
    ("CCC", 0.0, 20.0, 4.0, 50.0, 20.0),
    ("CCC", 0.0, 0.0, 4.0, 50.0, 20.0),
    ("DDD", 1.0, None, None, 50.0, None),
    ("EEE", 0.0, float("nan"), 1.0, 1.0, 1.0),
]


@pytest.fixture()
def flights(spark):
    cols = "ORIGIN string, CANCELLED double, ARR_DELAY double, DEP_DELAY double, DISTANCE double, AIR_TIME double"
    return spark.createDataFrame(BATCH_ROWS, cols)


def test_batch_view_edge_cases(flights):
    view = delays.airport_delay_stats(cleaning.clean_flights(flights))
    got = {r["origin"]: r for r in view.collect()}
    assert sorted(got) == ["AAA", "BBB", "CCC"]
    aaa = got["AAA"]
    assert (aaa.avg_delay, aaa.avg_dep_delay, aaa.total_flights, aaa.delayed_flights) == (10.0, 6.0, 3, 1)
    assert (aaa.avg_distance, aaa.avg_air_time) == (200.0, 45.0)
    assert aaa.delay_rate == pytest.approx(100 / 3)
    assert got["BBB"].avg_dep_delay is None and got["BBB"].delay_rate == 0.0
    assert got["CCC"].delay_rate == 50.0


def test_reports_truncate_toward_zero_and_break_ties_by_origin(flights):
    view = delays.airport_delay_stats(cleaning.clean_flights(flights))
    top = ranking.delay_report(view, 20).collect()
    assert [r.origin for r in top] == ["AAA", "CCC", "BBB"]
    assert top[2].avg_delay_min == -3 and top[2].avg_dep_delay_min is None
    busiest = ranking.busiest_airports(view, 10).collect()
    assert [r.origin for r in busiest] == ["AAA", "BBB", "CCC"]
    summary = summaries.global_summary(view).first()
    assert summary.airports == 3 and summary.total_flights == 7 and summary.mean_avg_delay == pytest.approx(5.5)
    dist = summaries.delay_distribution(view).first()
    assert dist.stddev == pytest.approx(7.794229, abs=1e-6) and (dist.min, dist.max) == (-3.5, 10.0)


def _msg_frame(spark, payloads):
    rows = [Row(seq=i, kafka_partition=0, kafka_offset=i, broker_ts=None, value=p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "seq long, kafka_partition int, kafka_offset long, broker_ts timestamp, value binary")


STREAM_PAYLOADS = [
    b'{"ORIGIN":"AAA","ARR_DELAY":10,"DEP_DELAY":4,"CANCELLED":0}',
    b'{"ORIGIN":"AAA","ARR_DELAY":20,"DEP_DELAY":6}',
    b'{"ORIGIN":"BBB","ARR_DELAY":-8,"DEP_DELAY":0,"CANCELLED":0.0}',
    b"{oops",
    b'{"ORIGIN":"AAA","ARR_DELAY":40,"DEP_DELAY":30,"CANCELLED":0}',
    b'{"ORIGIN":"BBB","ARR_DELAY":99,"DEP_DELAY":99,"CANCELLED":null}',
    b'{"ORIGIN":"","ARR_DELAY":99,"DEP_DELAY":99,"CANCELLED":0}',
    b'{"ORIGIN":"CCC","ARR_DELAY":99,"DEP_DELAY":null,"CANCELLED":0}',
    b'{"ORIGIN":"EEE","ARR_DELAY":0,"DEP_DELAY":0,"CANCELLED":0}',
    b'{"ORIGIN":"AAA","ARR_DELAY":99,"DEP_DELAY":99,"CANCELLED":1}',
]


def test_count_windows_of_four(spark):
    msgs = _msg_frame(spark, STREAM_PAYLOADS)
    distinct = messages.distinct_messages(msgs, size=4)
    valid = [r.seq for r in distinct.where("valid").orderBy("seq").collect()]
    assert valid == [0, 1, 2, 4, 8]
    means = {(r.window_id, r.origin): (r.recent_delay, r.recent_dep_delay) for r in windows.window_means(distinct).collect()}
    assert means == {(0, "AAA"): (15.0, 5.0), (0, "BBB"): (-8.0, 0.0), (1, "AAA"): (40.0, 30.0), (2, "EEE"): (0.0, 0.0)}
    progress = windows.window_update_progress(distinct).orderBy("window_id").collect()
    assert [(r.updated, r.total) for r in progress] == [(2, 2), (1, 3), (1, 4)]
    tail = windows.tail_window_means(distinct, windows.window_means(distinct), 4).collect()
    assert [(r.window_id, r.origin) for r in tail] == [(2, "EEE")]


def test_decoding_tells_absent_null_and_mistyped_apart(spark):
    payloads = [
        None,
        b"\xc3\x28",
        b'{"ORIGIN":"AAA","ARR_DELAY":1} trailing',
        b"[1, 2]",
        b'{"ORIGIN":"AAA","ARR_DELAY":"12","DEP_DELAY":1}',
        b'{"ORIGIN":"AAA","ARR_DELAY":1,"DEP_DELAY":1,"CANCELLED":false}',
        b'{"ORIGIN":7,"ARR_DELAY":1,"DEP_DELAY":1}',
        b'{"ORIGIN":"aaa","ARR_DELAY":3,"DEP_DELAY":NaN,"CANCELLED":0.0}',
        b'{"DEP_DELAY":2.5,"REMARKS":"x: NaN, y","ARR_DELAY":1.5,"ORIGIN":" AAA"}',
        # A bare NaN beside one inside text, and one after a quote and a backslash inside text.
        b'{"ORIGIN":"A,NaN,B","ARR_DELAY":NaN,"DEP_DELAY":-1}',
        b'{"ORIGIN":"A\\",NaN,\\\\","ARR_DELAY": NaN , "DEP_DELAY":4,"CANCELLED":0}',
        b'{"ORIGIN":"A","ARR_DELAY":-NaN,"DEP_DELAY":4}',
    ]
    got = messages.decode_messages(_msg_frame(spark, payloads)).orderBy("seq").collect()
    bad = {r.seq: r.reason for r in messages.bad_messages(_msg_frame(spark, payloads)).collect()}
    assert bad == {0: "null_value", 1: "bad_utf8", 2: "bad_json", 3: "bad_json", 4: "bad_type", 5: "bad_type", 6: "bad_type", 11: "bad_json"}
    assert (got[7].ok, got[7].ORIGIN, got[7].ARR_DELAY, got[7].DEP_DELAY, got[7].CANCELLED) == (True, "aaa", 3.0, None, 0.0)
    assert (got[8].ORIGIN, got[8].ARR_DELAY, got[8].DEP_DELAY, got[8].CANCELLED) == (" AAA", 1.5, 2.5, 0.0)
    assert [(r.ORIGIN, r.ARR_DELAY, r.DEP_DELAY) for r in got[9:11]] == [("A,NaN,B", None, -1.0), ('A",NaN,\\', None, 4.0)]


def test_line_parsing(spark):
    good = "2026-02-08,UO,1245,ECL,SHF,915,903.0,-12.0,13.0,916.0,1226.0,6.0,1253,1232.0,-21.0,0.0,,0.0,218.0,209.0,190.0,1368.0,,,,,"
    lines = [
        ("\ufeff" + FLIGHT_HEADER + "\r"),
        ("\r"),
        (good + "\r"),
        (good.replace(",UO,", ',"U""O",')),
        (good.replace("1245", "12 min")),
        (good.replace("1245", " 1245")),
        (good + ",extra"),
        ("2026-02-08,UO,1245"),
        (good.replace("-12.0", "NA")),
        (good.replace("2026-02-08", "2026-02-30")),
    ]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no long, line string")
    rows = with_parsed_line(df).orderBy("line_no").collect()
    assert rows[0].header and rows[1].blank
    assert rows[2].well_formed and rows[2].OP_CARRIER_FL_NUM == 1245 and rows[2].DEP_DELAY == -12.0
    assert rows[2].CANCELLATION_CODE is None and rows[2].CARRIER_DELAY is None
    assert rows[3].well_formed and rows[3].OP_CARRIER == 'U"O'
    assert [r.well_formed for r in rows[4:]] == [False] * 6
    assert [r.field_count for r in rows[6:8]] == [28, 3]
    assert set(FLIGHT_SCHEMA.fieldNames()) <= set(rows[2].asDict())


def test_layer_comparison_and_labels(spark):
    batch = spark.createDataFrame(
        [("AAA", 10.0, 6.0, 3), ("BBB", -3.5, None, 2), ("CCC", 10.0, 4.0, 2)],
        "origin string, avg_delay double, avg_dep_delay double, total_flights long",
    )
    speed = spark.createDataFrame(
        [("AAA", 40.0, 30.0), ("BBB", -8.0, 0.0), ("EEE", 0.0, 0.0), ("NUL", None, 1.0)],
        "origin string, recent_delay double, recent_dep_delay double",
    )
    speed = layers.complete_speed_rows(speed)
    cmp = layers.layer_comparison(batch, speed)
    got = {r.origin: (r.diff_delay, r.diff_dep_delay) for r in cmp.collect()}
    assert got == {"AAA": (30.0, 24.0), "BBB": (-4.5, None)}
    assert [r.origin for r in layers.changes(cmp, 10, increases=True).collect()] == ["AAA", "BBB"]
    labels = {r.origin: r.diff_label for r in layers.formatted_changes(cmp).collect()}
    assert labels == {"AAA": "+30.0 min", "BBB": "-4.5 min"}
    assert sorted(r.origin for r in layers.all_airports(batch, speed).collect()) == ["AAA", "BBB", "CCC", "EEE"]
    profile = layers.airport_profile(batch, speed, "ZZZ").collect()
    assert profile == []
    series = layers.airport_series(batch, speed, "AAA").collect()
    assert len(series) == 4
    kpis = summaries.overview_kpis(batch, speed.limit(0)).first()
    assert kpis.speed_mean_delay is None and kpis.speed_minus_batch is None and kpis.batch_airports == 3
    assert spark.range(1).select(minutes_label(F.lit(None).cast("double"))).first()[0] is None
