"""Command-line reports over the stored batch view.

    python -m tarmac.plans.cli [query_type] [airport_code] [limit]

``query_type`` is one of ``top_delays`` (default), ``low_delays``, ``by_airport`` and
``stats``; the airport code defaults to JFK and the limit to 20.  Every report
reads the stored batch view table, never the raw flights.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import ranking, summaries
from tarmac.plans import batch as batch_plans
from tarmac.schemas import BATCH_VIEW_SCHEMA, BATCH_VIEW_TABLE
from tarmac.session import cluster_session
from tarmac.sources import views

QUERY_TYPES = ("top_delays", "low_delays", "by_airport", "stats")


def batch_report(spark: SparkSession, query_type: str = "top_delays", code: str = "JFK", limit: int = 20,
                 table: str = BATCH_VIEW_TABLE) -> list[tuple[str, DataFrame]]:
    """The titled result frames of one report type over the stored batch view."""
    # Registers the table over its stored files when this session's catalog does not know it.
    views.attach_view(spark, table, BATCH_VIEW_SCHEMA)
    return report_frames(spark.table(table), query_type, code, limit)


def report_frames(view: DataFrame, query_type: str = "top_delays", code: str = "JFK", limit: int = 20) -> list[tuple[str, DataFrame]]:
    if query_type == "top_delays":
        return [("top_delays", ranking.delay_report(view, limit, worst_first=True))]
    if query_type == "low_delays":
        return [("low_delays", ranking.delay_report(view, limit, worst_first=False))]
    if query_type == "by_airport":
        return [("by_airport", ranking.lookup(view, code))]
    if query_type == "stats":
        return [
            ("summary", summary_lines(view)),
            ("distribution", summaries.delay_distribution(view)),
            ("busiest", ranking.busiest_airports(view, 10)),
        ]
    raise ValueError(f"unknown query type {query_type!r}; available: {', '.join(QUERY_TYPES)}")


def summary_lines(view: DataFrame) -> DataFrame:
    """The global figures as display text: counts with thousands separators, the mean to two decimals."""
    s = summaries.global_summary(view)
    return s.select(
        F.format_number("airports", 0).alias("airports"),
        F.format_number("total_flights", 0).alias("total_flights"),
        F.when(F.col("mean_avg_delay").isNotNull(), F.format_number("mean_avg_delay", 2)).alias("mean_avg_delay_min"),
    )


def batch_query_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the batch view of the flight history, then answer the default report (top_delays, k = 20)."""
    stored = views.save_batch_view(batch_plans.airport_delay_stats(spark, tables_dir))
    return report_frames(stored)[0][1]


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    query_type = argv[0] if len(argv) > 0 else "top_delays"
    code = argv[1] if len(argv) > 1 else "JFK"
    limit = int(argv[2]) if len(argv) > 2 else 20
    if query_type not in QUERY_TYPES:
        print(f"unknown query type {query_type!r}; available: {', '.join(QUERY_TYPES)}", file=sys.stderr)
        return 2
    spark = cluster_session("tarmac-batch-report")
    try:
        for title, frame in batch_report(spark, query_type, code, limit):
            print(f"== {title}")
            frame.show(max(limit, 20), truncate=False)
        return 0
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
