"""Normalising device messages into readings.

A reading is a flattened message: device id, event time (``ts_ms`` as sent
and ``ts`` in whole seconds), battery text and five nullable channels.  Each
payload field is read on its own, so one bad field never hides the others.
Messages whose event time cannot be read go to a quarantine with the raw row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.text import (finite, integer_from_stripped, number_from_stripped,
                                     parse_epoch_ms, strip_edges)
from fleetlens.functions.time import epoch_seconds, seconds_to_time

# Payload field -> reading column.
CHANNEL_FIELDS = {"x": "X", "y": "Y", "z": "Z", "temp": "temperature", "humid": "humidity"}

READING_COLUMNS = ("seq", "sid", "ts_ms", "ts", "power", "x", "y", "z", "temp", "humid")


def parse_readings(df: DataFrame, seq: Column, timestamp: Column, payload: Column,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Reading columns (seq .. humid) from a sequence number, event-time text
    and a payload struct, plus the ``keep`` columns of ``df``.

    Parsing runs as three stacked projections (strip, convert, finish) so that
    each field is stripped, checked and cast once per row; Spark does not
    merge projections when that would repeat such work.  It does copy the
    parsing of a column into every filter on it, except through ``explode``:
    so the event time, which all jobs filter by, is a list of one.
    """
    stripped = df.select(
        *keep, seq.alias("seq"), payload["Serial_ID"].alias("sid"), payload["power"].alias("power"),
        strip_edges(timestamp).alias("_ts"),
        *[strip_edges(payload[field]).alias(col) for col, field in CHANNEL_FIELDS.items()])
    converted = stripped.select(
        *keep, "seq", "sid", "power", F.explode(F.array(integer_from_stripped(F.col("_ts")))).alias("ts_ms"),
        *[number_from_stripped(F.col(c)).alias(c) for c in CHANNEL_FIELDS])
    with_secs = converted.withColumn("_secs", epoch_seconds(F.col("ts_ms")))
    return with_secs.select(
        *keep, "seq", "sid", "ts_ms", seconds_to_time(F.col("_secs")).alias("ts"), "power",
        *[finite(F.col(c)).alias(c) for c in CHANNEL_FIELDS])


def flatten_messages(messages: DataFrame) -> DataFrame:
    """All messages as readings, unreadable event times included (ts_ms null)."""
    return parse_readings(messages, F.col("seq"), F.col("timestamp"), F.col("payload"),
                          keep=["received_at"]).select(*READING_COLUMNS, "received_at")


def readings_from_messages(messages: DataFrame) -> DataFrame:
    """Readings of the messages whose event time reads as an epoch integer.

    Columns: seq, sid, ts_ms, ts, power, x, y, z, temp, humid, received_at.
    Repeated messages all stay; nothing is trimmed or re-cased in ``sid``.
    """
    return flatten_messages(messages).where(F.col("ts_ms").isNotNull())


def quarantine_from_messages(messages: DataFrame) -> DataFrame:
    """Messages left out of the readings, with the reason.

    ``missing`` when the event time is null or blank, else ``unreadable``.
    """
    stripped = strip_edges(F.col("timestamp"))
    reason = F.when(F.col("timestamp").isNull() | (stripped == ""), F.lit("missing")) \
        .otherwise(F.lit("unreadable"))
    return (messages
            .where(parse_epoch_ms(F.col("timestamp")).isNull())
            .select("seq", "timestamp", F.col("payload.Serial_ID").alias("sid"), "received_at",
                    reason.alias("reason")))


# ---------------------------------------------------------------------------
# Gateway JSON lines

_LINE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("payload", schemas.PAYLOAD),
    T.StructField("_corrupt", T.StringType()),
])

# Strict JSON: double quotes only, no NaN/Infinity tokens; a syntax error
# anywhere marks the whole line corrupt.
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def _parse_line(body: Column) -> tuple[Column, Column]:
    """(parsed struct, is one strict JSON object with timestamp and object payload)."""
    parsed = F.from_json(body, _LINE_SCHEMA, _STRICT_JSON)
    # The object parser stops after the first value; wrapping the body in
    # brackets makes trailing text or a second value a syntax error and lets
    # the element count prove there is exactly one value.
    single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    valid = (F.coalesce(single_value, F.lit(False))
             & parsed.isNotNull()
             & parsed["_corrupt"].isNull()
             & parsed["payload"].isNotNull())
    return parsed, valid


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``valid`` (usable reading) and the reading columns."""
    parsed, valid = _parse_line(F.col("body"))
    staged = lines.select("line_no", "body", parsed.alias("j"), valid.alias("json_ok"))
    readings = parse_readings(staged, F.col("line_no"), F.col("j.timestamp"), F.col("j.payload"),
                              keep=["line_no", "body", "json_ok"])
    return readings.withColumn("valid", F.col("json_ok") & F.col("ts_ms").isNotNull())


def readings_from_lines(lines: DataFrame) -> DataFrame:
    """Readings of valid gateway lines; ``seq`` is the line number."""
    return parse_lines(lines).where(F.col("valid")).select(*READING_COLUMNS)


def quarantine_from_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one valid message, with their line number and body."""
    reason = F.when(F.col("json_ok"), F.lit("unreadable_timestamp")).otherwise(F.lit("invalid_json"))
    return (parse_lines(lines).where(~F.col("valid"))
            .select("line_no", "body", reason.alias("reason")))


_ROUTE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StructType([T.StructField("fw", T.StringType())])),
])


def line_routes(lines: DataFrame) -> DataFrame:
    """Parsed lines with the gateway ``topic`` and device firmware ``fw``
    they carry (null when absent or when the line is not one JSON object)."""
    parsed = parse_lines(lines)
    route = F.from_json(F.col("body"), _ROUTE_SCHEMA, _STRICT_JSON)
    return parsed.select("*", F.when(F.col("json_ok"), route["topic"]).alias("topic"),
                         F.when(F.col("json_ok"), route["payload"]["fw"]).alias("fw"))
