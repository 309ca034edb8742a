"""Declared schemas of every input and stored table.

Schemas are never inferred: streams require them, and results must not change
shape with the data.
"""

from pyspark.sql import types as T

# Payload fields a device message may carry; all arrive as text.
PAYLOAD_FIELDS = ("Serial_ID", "power", "X", "Y", "Z", "temperature", "humidity")

PAYLOAD = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])

SENSOR_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("payload", PAYLOAD),
    T.StructField("received_at", T.TimestampType()),
])

MESSAGE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
])

SENSOR_REGISTRY = T.StructType([
    T.StructField("sensor_display_name", T.StringType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("sid", T.StringType()),
])

REGISTRY_ADDS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sensor_display_name", T.StringType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("sid", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

REGISTRY_DELETES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

THRESHOLD_SETS = T.StructType([
    T.StructField("set_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("humid", T.DoubleType()),
    T.StructField("label", T.StringType()),
])

# Channel columns of a reading, in output order.
CHANNELS = ("x", "y", "z", "temp", "humid")

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sid", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("power", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in CHANNELS],
    T.StructField("received_at", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("sid", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

LINE_QUARANTINE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("reason", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("recipients", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "sensor_messages": SENSOR_MESSAGES,
    "message_lines": MESSAGE_LINES,
    "sensor_registry": SENSOR_REGISTRY,
    "registry_adds": REGISTRY_ADDS,
    "registry_deletes": REGISTRY_DELETES,
    "threshold_sets": THRESHOLD_SETS,
}
