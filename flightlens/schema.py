"""The flight record and the fixed schemas built on it."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven kept fields of an on-time record, in file order: CSV header names.
HEADER_FIELDS = [
    "DayOfWeek", "FlightDate", "UniqueCarrier", "FlightNum", "Origin", "Dest",
    "DepTime", "DepDelay", "ArrTime", "ArrDelay", "Flights",
]

# Our column names for the same fields, in the same order.
FLIGHT_COLUMNS = [
    "day_of_week", "flight_date", "carrier", "flight_num", "origin", "dest",
    "dep_time", "dep_delay", "arr_time", "arr_delay", "flights",
]

HEADER_LINE = ",".join(HEADER_FIELDS)

FLIGHT_SCHEMA = T.StructType([
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight_num", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("dep_time", T.StringType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_time", T.StringType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("flights", T.DoubleType()),
])

# All eleven fields as text, the shape of a CSV line before typing.
FLIGHT_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FLIGHT_COLUMNS])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

TRIP_SCHEMA = T.StructType([
    T.StructField("flight_date", T.DateType()),
    T.StructField("x_airport", T.StringType()),
    T.StructField("y_airport", T.StringType()),
    T.StructField("z_airport", T.StringType()),
    T.StructField("leg1_flight", T.StringType()),
    T.StructField("leg1_time", T.StringType()),
    T.StructField("leg2_flight", T.StringType()),
    T.StructField("leg2_time", T.StringType()),
    T.StructField("delay", T.DoubleType()),
])

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Serving tables: keyed by col_id, the key columns joined by ':'.
CARRIER_ITEM_SCHEMA = T.StructType([
    T.StructField("col_id", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("delay", T.DoubleType()),
])
DEST_ITEM_SCHEMA = T.StructType([
    T.StructField("col_id", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("delay", T.DoubleType()),
])
ROUTE_ITEM_SCHEMA = T.StructType([
    T.StructField("col_id", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("mean_delay", T.DoubleType()),
])
TRIP_ITEM_SCHEMA = T.StructType([
    T.StructField("col_id", T.StringType()),
    T.StructField("flight_date", T.StringType()),
    T.StructField("x_airport", T.StringType()),
    T.StructField("y_airport", T.StringType()),
    T.StructField("z_airport", T.StringType()),
    T.StructField("leg1_flight", T.StringType()),
    T.StructField("leg1_time", T.StringType()),
    T.StructField("leg2_flight", T.StringType()),
    T.StructField("leg2_time", T.StringType()),
    T.StructField("delay", T.DoubleType()),
])

FLIGHT_RECORD_SCHEMA = T.StructType([*FLIGHT_SCHEMA.fields, T.StructField("source_file", T.StringType())])

LOOKUP_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("item_table", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("other_key", T.StringType()),
    T.StructField("min_delay", T.DoubleType()),
    T.StructField("max_delay", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType()),
])

# Declared schemas of the stored tables: reading with them skips footer
# inference on every read.
STORED_SCHEMAS = {
    "flight_records": FLIGHT_RECORD_SCHEMA,
    "flight_messages": MESSAGE_SCHEMA,
    "archives": ARCHIVE_SCHEMA,
    "carrier_origin_items": CARRIER_ITEM_SCHEMA,
    "dest_origin_items": DEST_ITEM_SCHEMA,
    "route_delay_items": ROUTE_ITEM_SCHEMA,
    "lookup_requests": LOOKUP_REQUEST_SCHEMA,
}
