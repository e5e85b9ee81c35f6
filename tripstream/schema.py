"""Declared schemas of the trip feed, the action log and the outputs.

Streams never infer a schema: every reader here is given one of these.
"""

from pyspark.sql import types as T

#: Number of positional text fields a feed line is split into.
FEED_FIELDS = 22

#: Names of the positional fields, ``col_1`` ... ``col_22``.
FIELD_NAMES = [f"col_{i}" for i in range(1, FEED_FIELDS + 1)]

#: A feed line split into 22 nullable text fields.
RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in FIELD_NAMES]
)

#: A split feed record together with the file it came in and its arrival.
TRIP_RECORD_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

#: Raw feed lines: one row per line of a landed file.
TRIP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

#: Action log rows: an action name and an epoch-second time.
ACTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("action", T.StringType(), True),
        T.StructField("time", T.LongType(), True),
    ]
)

#: Free text, one line per row.
TEXT_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

#: Canonical trip: yellow and green layouts mapped onto named fields.
#: Each entry is (name, type, yellow field number, green field number);
#: ``None`` means the layout has no such field.
CANONICAL_FIELDS = [
    ("vendor_id", "string", 2, 2),
    ("pickup_ts", "timestamp", 3, 3),
    ("dropoff_ts", "timestamp", 4, 4),
    ("passengers", "int", 5, 11),
    ("distance", "double", 6, 12),
    ("pickup_lon", "double", 7, 7),
    ("pickup_lat", "double", 8, 8),
    ("rate_code", "string", 9, 6),
    ("store_flag", "string", 10, 5),
    ("dropoff_lon", "double", 11, 9),
    ("dropoff_lat", "double", 12, 10),
    ("payment_type", "string", 13, 21),
    ("fare", "double", 14, 13),
    ("extra", "double", 15, 14),
    ("tax", "double", 16, 15),
    ("tip", "double", 17, 16),
    ("tolls", "double", 18, 17),
    ("surcharge", "double", 19, 19),
    ("total", "double", 20, 20),
    ("trip_type", "string", None, 22),
]

#: The two trip layouts this package reads coordinates from.
YELLOW = "yellow"
GREEN = "green"
