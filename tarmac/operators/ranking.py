"""Rankings, top-k reports and lookups over per-airport views.

Orders always end with ``origin`` ascending so that ties rank the same way on
every run.  A top-k is a sort followed by a limit, which Spark executes as
``TakeOrderedAndProject``: every task keeps its own k best rows and only those
reach the final merge.  Full rankings number the rows of a per-airport view,
whose size is bounded by the number of airports, not by the number of flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import truncate_minutes


def _order(by: str, descending: bool) -> list[Column]:
    first = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return [first, F.col("origin").asc()]


def rank_all(view: DataFrame, by: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """Every row of a per-airport view with its 1-based position in the order."""
    order = _order(by, descending)
    return view.select(F.row_number().over(Window.orderBy(*order)).alias(name), *view.columns)


def top_k(view: DataFrame, by: str, k: int, descending: bool = True) -> DataFrame:
    """The first k rows in the order, ranked before any later rounding."""
    order = _order(by, descending)
    head = view.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *view.columns)


def delay_report(view: DataFrame, k: int, worst_first: bool = True) -> DataFrame:
    """Airports ranked by mean arrival delay, with means truncated to whole minutes."""
    top = top_k(view, "avg_delay", k, descending=worst_first)
    return top.select(
        "rank",
        "origin",
        "total_flights",
        truncate_minutes("avg_delay").alias("avg_delay_min"),
        truncate_minutes("avg_dep_delay").alias("avg_dep_delay_min"),
    )


def busiest_airports(view: DataFrame, k: int = 10) -> DataFrame:
    top = top_k(view, "total_flights", k, descending=True)
    return top.select("rank", "origin", "total_flights", truncate_minutes("avg_delay").alias("avg_delay_min"))


def lookup(view: DataFrame, code: str) -> DataFrame:
    """The row whose origin equals code exactly (case-sensitive, no trimming): zero or one row."""
    return view.where(F.col("origin") == F.lit(code))
