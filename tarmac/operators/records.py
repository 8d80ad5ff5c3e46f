"""Flight records compared by value: two rows are one record when all their columns are equal.

A null equals a null, NaN equals NaN and 0.0 equals -0.0; text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schemas import FLIGHT_SCHEMA


def record_digest(columns: list[str] = FLIGHT_SCHEMA.names) -> Column:
    """SHA-256 of the values of flight columns; equal exactly where the values are equal."""
    values = []
    for name in columns:
        value = F.col(name)
        if FLIGHT_SCHEMA[name].dataType.typeName() == "double":
            value = value + F.lit(0.0)  # turns -0.0 into 0.0
        values.append(value.alias(name))
    # Null fields are left out of the JSON text, so they differ from every value.
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
