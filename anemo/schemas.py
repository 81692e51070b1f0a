"""Declared schemas of the datasets.

Declaring the schema avoids Spark's inference pass over JSON and pins the
types the summaries depend on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine measures a station driver returns with every reading.
RAW_MEASURES = [
    "hum_out", "temp_out", "hum_in", "temp_in", "abs_pressure",
    "wind_gust", "wind_ave", "wind_dir", "rain",
]

RAW_READING = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("idx", T.TimestampType()),
    T.StructField("rec_time", T.TimestampNTZType()),
    T.StructField("status", T.StructType([
        T.StructField("lost_connection", T.BooleanType()),
        T.StructField("rain_overflow", T.BooleanType()),
    ])),
    T.StructField("hum_out", T.LongType()),
    T.StructField("temp_out", T.DoubleType()),
    T.StructField("hum_in", T.LongType()),
    T.StructField("temp_in", T.DoubleType()),
    T.StructField("abs_pressure", T.DoubleType()),
    T.StructField("wind_gust", T.DoubleType()),
    T.StructField("wind_ave", T.DoubleType()),
    T.StructField("wind_dir", T.LongType()),
    T.StructField("rain", T.DoubleType()),
])

# Field order of a message body, as the device formats it.
BODY_FIELDS = [
    "deviceId", "rec_time", "hum_out", "temp_out", "hum_in", "temp_in",
    "abs_pres", "wind_gust", "wind_avg", "wind_dir", "wind_pos", "rain_total",
]

BODY = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("rec_time", T.StringType()),
    T.StructField("hum_out", T.LongType()),
    T.StructField("temp_out", T.DoubleType()),
    T.StructField("hum_in", T.LongType()),
    T.StructField("temp_in", T.DoubleType()),
    T.StructField("abs_pres", T.DoubleType()),
    T.StructField("wind_gust", T.DoubleType()),
    T.StructField("wind_avg", T.DoubleType()),
    T.StructField("wind_dir", T.LongType()),
    T.StructField("wind_pos", T.StringType()),
    T.StructField("rain_total", T.DoubleType()),
])

# An archived record: the body plus the router's envelope fields.  IoTHub is
# a map so that both spellings of the message id key can be read.
ARCHIVE_RECORD = T.StructType(
    list(BODY.fields)
    + [
        T.StructField("EventProcessedUtcTime", T.StringType()),
        T.StructField("EventEnqueuedUtcTime", T.StringType()),
        T.StructField("PartitionId", T.LongType()),
        T.StructField("IoTHub", T.MapType(T.StringType(), T.StringType())),
    ]
)

ENVELOPE = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("correlation_id", T.StringType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.StringType()),
])

ARCHIVE_LINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Typed message columns shared by the archive and hub decoders.
MESSAGE_MEASURES = [
    "hum_out", "temp_out", "hum_in", "temp_in", "abs_pres",
    "wind_gust", "wind_avg", "wind_dir", "wind_pos", "rain_total",
]

MESSAGE_COLUMNS = [
    "device_id", "message_id", "seq", "rec_time", "enqueued_at",
    *MESSAGE_MEASURES, "temperature_alert",
]

HOURLY_COLUMNS = [
    "deviceID", "rec_datetime", "enq_utctime", "rainfall_hour", "temp_min",
    "temp_max", "wind_gust_max", "wind_avg", "humidity_min", "humidity_max",
    "air_pressure_min", "air_pressure_max",
]

HOURLY = T.StructType([
    T.StructField("deviceID", T.StringType()),
    T.StructField("rec_datetime", T.TimestampNTZType()),
    T.StructField("enq_utctime", T.TimestampType()),
    T.StructField("rainfall_hour", T.DecimalType(10, 1)),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("wind_gust_max", T.DoubleType()),
    T.StructField("wind_avg", T.DecimalType(10, 1)),
    T.StructField("humidity_min", T.LongType()),
    T.StructField("humidity_max", T.LongType()),
    T.StructField("air_pressure_min", T.DoubleType()),
    T.StructField("air_pressure_max", T.DoubleType()),
])

COMMAND = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("command_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("payload", T.StringType()),
])

RAIN_MODEL = T.StructType([
    T.StructField("model_version", T.LongType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coef_temp_out", T.DoubleType()),
    T.StructField("coef_hum_out", T.DoubleType()),
    T.StructField("coef_abs_pres", T.DoubleType()),
    T.StructField("center_temp_out", T.DoubleType()),
    T.StructField("center_hum_out", T.DoubleType()),
    T.StructField("center_abs_pres", T.DoubleType()),
])
