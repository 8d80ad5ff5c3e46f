"""Row filters of the two layers, which clean differently.

The batch layer keeps a flight when it was flown (``CANCELLED = 0``) and has an
arrival delay and an origin; a null departure delay or an empty origin passes.
The speed layer additionally needs both delays and a non-empty origin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import is_known


def clean_condition() -> Column:
    # A null or NaN CANCELLED fails the comparison; NaN delays count as null.
    return (F.col("CANCELLED") == 0) & is_known("ARR_DELAY") & F.col("ORIGIN").isNotNull()


def clean_flights(flights: DataFrame) -> DataFrame:
    """Flown flights with an arrival delay and an origin; all columns unchanged, repeats kept."""
    return flights.where(clean_condition())


def valid_condition(prefix: str = "") -> Column:
    """A decoded message counts toward the speed layer's means."""
    origin = F.col(f"{prefix}ORIGIN")
    return (
        F.col(f"{prefix}ok")
        & (F.col(f"{prefix}CANCELLED") == 0)
        & origin.isNotNull()
        & (origin != "")
        & F.col(f"{prefix}ARR_DELAY").isNotNull()
        & F.col(f"{prefix}DEP_DELAY").isNotNull()
    )
