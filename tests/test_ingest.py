"""Landing, parsing, the batch job, publishing and exports."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.functions.messages import decode_flight
from tarmac.plans import batch, cli, ingest, speed
from tarmac.schemas import BATCH_VIEW_TABLE, FLIGHT_COLUMNS, FLIGHT_HEADER
from tarmac.sources import landing, tables
from tests.oracle import assert_same, data_dir, duck, rows_of_spark

SQL_CASES = [
    (ingest.land_flight_files, ingest.LAND_FLIGHT_FILES_SQL),
    (ingest.read_flight_files, ingest.READ_FLIGHT_FILES_SQL),
    (ingest.malformed_flight_lines, ingest.MALFORMED_FLIGHT_LINES_SQL),
    (ingest.build_batch_view, ingest.BUILD_BATCH_VIEW_SQL),
    (ingest.late_filed_lines, ingest.LATE_FILED_LINES_SQL),
    (ingest.export_speed_view, speed.SPEED_VIEW_SQL),
    (ingest.describe_views, ingest.DESCRIBE_VIEWS_SQL),
    (cli.batch_query_entry, batch.TOP_DELAYS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_query_matches_sql(spark, dataset, query, sql):
    tables_dir = data_dir(dataset)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql)


def test_lines_cover_every_landed_line_once(spark):
    tables_dir = data_dir("odd")
    con = duck(tables_dir)
    records = ingest.read_flight_files(spark, tables_dir).count()
    rejected = ingest.malformed_flight_lines(spark, tables_dir).count()
    landed = ingest.land_flight_files(spark, tables_dir).agg(F.sum("lines")).first()[0]
    skipped = con.execute(
        f"""WITH landed AS (SELECT l.* FROM flight_lines l JOIN (SELECT file_name, max(load_ts) AS load_ts
             FROM flight_lines GROUP BY 1) USING (file_name, load_ts)),
           prep AS (SELECT regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') AS p FROM landed)
           SELECT count(*) FROM prep WHERE trim(p) = '' OR p = '{FLIGHT_HEADER}'"""
    ).fetchall()[0][0]
    assert records + rejected + skipped == landed


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, load_ts timestamp, line_no long, line string")


def test_landing_is_idempotent_and_order_free(spark, scratch_dir):
    # Made-up deliveries: two copies of a.csv, one of b.csv.
    early, late = datetime(2026, 1, 1), datetime(2026, 2, 1)
    a_old = [("a.csv", early, 1, FLIGHT_HEADER), ("a.csv", early, 2, "old")]
    a_new = [("a.csv", late, 1, FLIGHT_HEADER), ("a.csv", late, 2, "new"), ("a.csv", late, 3, "more")]
    b = [("b.csv", early, 1, FLIGHT_HEADER)]
    zone1, zone2 = os.path.join(scratch_dir, "z1"), os.path.join(scratch_dir, "z2")
    landing.land_files(spark, _lines(spark, a_old + b), zone1)
    landing.land_files(spark, _lines(spark, a_new), zone1)
    landing.land_files(spark, _lines(spark, a_new), zone2)
    landing.land_files(spark, _lines(spark, a_old + b), zone2)
    landing.land_files(spark, _lines(spark, a_old + b), zone2)
    for zone in (zone1, zone2):
        files = {r["file_name"]: r for r in landing.landed_files(spark, zone).collect()}
        assert files["a.csv"]["load_ts"] == late and files["a.csv"]["lines"] == 3 and files["a.csv"]["copies"] == 2
        assert files["b.csv"]["copies"] == 1
        lines = sorted(r["line"] for r in landing.landed_lines(spark, zone).where("file_name = 'a.csv'").collect())
        assert lines == sorted([FLIGHT_HEADER, "new", "more"])


def test_batch_job_replaces_the_stored_table(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    lines = tables.flight_lines(spark, tables_dir)
    first = ingest.run_batch_job(spark, lines, os.path.join(scratch_dir, "run1"))[1]
    second = ingest.run_batch_job(spark, lines, os.path.join(scratch_dir, "run2"))[1]
    assert first == second
    assert spark.table(BATCH_VIEW_TABLE).count() == first["airports"]
    assert first["clean_rows"] == spark.table(BATCH_VIEW_TABLE).agg(F.sum("total_flights")).first()[0]


def test_publish_round_trip(spark):
    tables_dir = data_dir("odd")
    published = ingest.publish_flight_messages(spark, tables_dir)
    n = tables.flight_rows(spark, tables_dir).count()
    stats = published.agg(F.count(F.lit(1)), F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()
    assert tuple(stats) == (n, n, 0, n - 1)
    decoded = published.select(decode_flight("value").alias("f")).select("f.*")
    assert rows_of_spark(decoded) == rows_of_spark(tables.flight_rows(spark, tables_dir).select(*FLIGHT_COLUMNS))
    # Every key is present, nulls written as null.
    keys = published.select(F.size(F.json_object_keys(F.col("value").cast("string"))).alias("k")).distinct()
    assert [r["k"] for r in keys.collect()] == [27]


def test_cli_rejects_unknown_query_type(spark):
    with pytest.raises(ValueError, match="top_delays, low_delays, by_airport, stats"):
        cli.batch_report(spark, "nope")
    titles = [t for t, _ in cli.batch_report(spark, "stats")]
    assert titles == ["summary", "distribution", "busiest"]


def test_files_read_as_lines_then_parsed(spark, scratch_dir):
    from tarmac.sources.files import read_flight_csv, read_lines

    # Made-up delivered file: a header, two flights, a blank line and a malformed line.
    good = "2026-02-08,UO,1245,ECL,SHF,915,903.0,-12.0,13.0,916.0,1226.0,6.0,1253,1232.0,-21.0,0.0,,0.0,218.0,209.0,190.0,1368.0,,,,,"
    text = "\n".join([FLIGHT_HEADER, good, good.replace("ECL", "ABC"), "", good.replace("903.0", "n/a")]) + "\n"
    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "ontime_0000_02_0001.csv"), "w") as f:
        f.write(text)
    lines = read_lines(spark, folder)
    got = [(r.file_name, r.line_no) for r in lines.orderBy("line_no").collect()]
    assert got == [("ontime_0000_02_0001.csv", i) for i in range(1, 6)]
    counts = ingest.run_batch_job(spark, lines, os.path.join(scratch_dir, "job"), table="batch_views.files_check")[1]
    assert (counts["loaded_rows"], counts["clean_rows"], counts["airports"]) == (2, 2, 2)
    # Spark's reader drops the malformed line only when its columns are parsed: a full read
    # gives 2 rows while a bare count() gives 3, which is why the batch job parses lines itself.
    assert len(read_flight_csv(spark, folder).collect()) == 2
