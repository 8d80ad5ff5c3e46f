"""Schemas of the raw inputs and of the stored views."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 columns of a flight record, in source-file order, with their types.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("FL_DATE", T.DateType()),
    ("OP_CARRIER", T.StringType()),
    ("OP_CARRIER_FL_NUM", T.IntegerType()),
    ("ORIGIN", T.StringType()),
    ("DEST", T.StringType()),
    ("CRS_DEP_TIME", T.IntegerType()),
    ("DEP_TIME", T.DoubleType()),
    ("DEP_DELAY", T.DoubleType()),
    ("TAXI_OUT", T.DoubleType()),
    ("WHEELS_OFF", T.DoubleType()),
    ("WHEELS_ON", T.DoubleType()),
    ("TAXI_IN", T.DoubleType()),
    ("CRS_ARR_TIME", T.IntegerType()),
    ("ARR_TIME", T.DoubleType()),
    ("ARR_DELAY", T.DoubleType()),
    ("CANCELLED", T.DoubleType()),
    ("CANCELLATION_CODE", T.StringType()),
    ("DIVERTED", T.DoubleType()),
    ("CRS_ELAPSED_TIME", T.DoubleType()),
    ("ACTUAL_ELAPSED_TIME", T.DoubleType()),
    ("AIR_TIME", T.DoubleType()),
    ("DISTANCE", T.DoubleType()),
    ("CARRIER_DELAY", T.DoubleType()),
    ("WEATHER_DELAY", T.DoubleType()),
    ("NAS_DELAY", T.DoubleType()),
    ("SECURITY_DELAY", T.DoubleType()),
    ("LATE_AIRCRAFT_DELAY", T.DoubleType()),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

# The header line of a delivered flight CSV file.
FLIGHT_HEADER = ",".join(FLIGHT_COLUMNS)

# One delivered record of the flight topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# One physical line of a delivered CSV file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("load_ts", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The batch view, one row per origin airport.
BATCH_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType(), True),
        T.StructField("avg_delay", T.DoubleType(), True),
        T.StructField("avg_dep_delay", T.DoubleType(), True),
        T.StructField("total_flights", T.LongType(), True),
        T.StructField("delayed_flights", T.LongType(), True),
        T.StructField("avg_distance", T.DoubleType(), True),
        T.StructField("avg_air_time", T.DoubleType(), True),
        T.StructField("delay_rate", T.DoubleType(), True),
    ]
)
BATCH_VIEW_COLUMNS = [f.name for f in BATCH_VIEW_SCHEMA.fields]

# The speed view (recent-delay table), keyed by origin airport.
SPEED_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType(), True),
        T.StructField("recent_delay", T.DoubleType(), True),
        T.StructField("recent_dep_delay", T.DoubleType(), True),
    ]
)
SPEED_VIEW_COLUMNS = [f.name for f in SPEED_VIEW_SCHEMA.fields]

# The serving view: both layers of an airport side by side.
SERVING_VIEW_SCHEMA = T.StructType(
    [*BATCH_VIEW_SCHEMA.fields, *SPEED_VIEW_SCHEMA.fields[1:]]
    + [T.StructField(name, T.DoubleType(), True) for name in ("diff_delay", "diff_dep_delay")]
)

# Names of the stored views in the catalog.
BATCH_VIEW_TABLE = "batch_views.airport_delay_stats"
SPEED_VIEW_TABLE = "realtime.recent_delays"
SERVING_VIEW_TABLE = "serving.airport_delays"
