"""Declared schemas of every stored table and request table. Nothing is inferred."""

from pyspark.sql import types as T

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("free_bikes", T.IntegerType()),
        T.StructField("empty_slots", T.IntegerType()),
    ]
)

HISTORY_PARTITIONED = T.StructType(HISTORY.fields + [T.StructField("date", T.DateType())])

SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("network_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

STATE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("hour_timestamp", T.StringType()),
        T.StructField("free_bikes_current", T.DoubleType()),
        T.StructField("empty_slots_current", T.DoubleType()),
    ]
)

VECTOR_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("free_bikes_current", T.DoubleType()),
        T.StructField("empty_slots_current", T.DoubleType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("free_bikes_t_minus_1", T.DoubleType()),
        T.StructField("free_bikes_t_minus_2", T.DoubleType()),
        T.StructField("free_bikes_t_minus_3", T.DoubleType()),
        T.StructField("delta_1h", T.DoubleType()),
        T.StructField("delta_3h", T.DoubleType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("record", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

LABELLED_COLUMNS = [
    "station_id",
    "hour_timestamp",
    "free_bikes_current",
    "empty_slots_current",
    "latitude",
    "longitude",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "free_bikes_next_hour",
]

LAG_DELTA_COLUMNS = [
    "free_bikes_t_minus_1",
    "free_bikes_t_minus_2",
    "free_bikes_t_minus_3",
    "delta_1h",
    "delta_3h",
]

TRAINING_COLUMNS = LABELLED_COLUMNS + LAG_DELTA_COLUMNS

TABLES = {
    "stations": STATIONS,
    "availability_history": HISTORY,
    "snapshots": SNAPSHOTS,
    "state_requests": STATE_REQUESTS,
    "vector_requests": VECTOR_REQUESTS,
}
