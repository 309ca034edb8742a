"""Intake jobs: ingest, quarantine, gateway lines, duplicates, lateness, quality.

Stored messages carry event time as text (sometimes unreadable) and arrival
time ``received_at``.  These jobs build the readings table, divert what
cannot be used, and watch the quality of what arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.config import work_path
from fleetlens.functions.text import number_failed, parse_epoch_ms
from fleetlens.functions.time import epoch_millis, event_date
from fleetlens.operators.ingest import (CHANNEL_FIELDS, flatten_messages, line_routes,
                                        quarantine_from_lines,
                                        quarantine_from_messages, parse_readings,
                                        readings_from_lines, readings_from_messages)
from fleetlens.operators.reshape import to_long
from fleetlens.plans import inputs
from fleetlens.plans.reference_sql import (FLAT_MESSAGES_SQL, READINGS_SQL, epoch_sql,
                                           event_time_sql, number_sql)
from fleetlens.schemas import CHANNELS
from fleetlens.sources.readings_store import date_range, is_stored, read_readings, write_readings
from fleetlens.sources.snapshots import read_snapshot, write_snapshot
from fleetlens.sources.tables import read_lines, read_messages

READING_FIELDS = schemas.READINGS.fieldNames()
LINE_FIELDS = [f for f in READING_FIELDS if f != "received_at"]

# Arrival later than this after the event time counts as late (10 minutes).
LATENESS_MS = 600_000
# Event times this far after arrival cannot be right (one hour).
FUTURE_MS = 3_600_000
EPOCH_2000_MS = 946_684_800_000


def _store(spark: SparkSession, data_dir: str, table_path: str | None) -> str:
    return table_path or work_path(spark, "readings", data_dir)


def ingest_messages(spark: SparkSession, data_dir: str, table_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Parse stored messages into the readings table and quarantine the rest.

    Readings land in the ``source=messages`` event-date partitions of the
    table; unreadable event times go to the quarantine table.  Returns the
    stored message readings.
    """
    path = _store(spark, data_dir, table_path)
    messages = read_messages(spark, data_dir)
    write_readings(readings_from_messages(messages), path, "messages")
    write_snapshot(spark, quarantine_from_messages(messages),
                   quarantine_path or work_path(spark, "quarantine", data_dir))
    return read_readings(spark, path, "messages").select(*READING_FIELDS)


def quarantine_messages(spark: SparkSession, data_dir: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Stored messages whose event time is missing or unreadable, with the reason."""
    path = quarantine_path or work_path(spark, "quarantine", data_dir)
    write_snapshot(spark, quarantine_from_messages(read_messages(spark, data_dir)), path)
    return read_snapshot(spark, path, schemas.QUARANTINE)


def ingest_message_lines(spark: SparkSession, data_dir: str, table_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Parse gateway JSON lines into the readings table (``source=lines``).

    Lines that are not one valid message go to the line quarantine with their
    line number and body.  Returns the stored line readings (seq = line_no).
    """
    path = _store(spark, data_dir, table_path)
    lines = read_lines(spark, data_dir)
    write_readings(readings_from_lines(lines).withColumn("received_at", F.lit(None).cast("timestamp")),
                   path, "lines")
    write_snapshot(spark, quarantine_from_lines(lines),
                   quarantine_path or work_path(spark, "line_quarantine", data_dir))
    return read_readings(spark, path, "lines").select(*LINE_FIELDS)


def merge_message_sources(spark: SparkSession, data_dir: str,
                          table_path: str | None = None) -> DataFrame:
    """Ingest both sources into one readings table and return it with its source."""
    path = _store(spark, data_dir, table_path)
    ingest_messages(spark, data_dir, path)
    ingest_message_lines(spark, data_dir, path)
    stored = read_readings(spark, path)
    return stored.select("source", F.col("seq").alias("source_id"),
                         *[c for c in READING_FIELDS if c != "seq"])


def rebuild_readings_range(spark: SparkSession, data_dir: str, start=None, end=None,
                           table_path: str | None = None) -> DataFrame:
    """Re-ingest the messages of event dates ``start``..``end`` and replace those
    dates together, also where no message is left; other dates keep their files.

    A table that does not exist yet is built in full.  Returns the stored
    readings of the range with their event date.
    """
    path = _store(spark, data_dir, table_path)
    first, last = _date(start), _date(end)
    if is_stored(spark, path, "messages"):
        write_readings(readings_from_messages(read_messages(spark, data_dir)), path, "messages", first, last)
    else:
        ingest_messages(spark, data_dir, path)
    out = read_readings(spark, path, "messages").where(date_range(F.col("event_date"), first, last))
    return out.select("event_date", *READING_FIELDS)


def _date(value) -> dt.date | None:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def measure_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and payload field: values sent but unreadable as numbers."""
    messages = read_messages(spark, data_dir)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"payload.{f}").alias("text"))
                       for f in CHANNEL_FIELDS.values()])
    exploded = messages.select(F.col("payload.Serial_ID").alias("sid"), F.inline(fields))
    failed = exploded.where(number_failed(F.col("text")))
    return failed.groupBy("sid", "field").agg(F.count(F.lit(1)).alias("failures"),
                                              F.min("text").alias("example"))


def implausible_reason() -> Column:
    """Why a reading's event time cannot be right; null if it can."""
    arrived = epoch_millis(F.col("received_at"))
    return (F.when(F.col("ts_ms") < F.lit(EPOCH_2000_MS), F.lit("too_old"))
            .when(F.col("ts_ms") > arrived + F.lit(FUTURE_MS), F.lit("future")))


def implausible_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings timed before 2000 or more than an hour after they arrived."""
    readings = inputs.readings(spark, data_dir).withColumn("reason", implausible_reason())
    return readings.where(F.col("reason").isNotNull()).select("seq", "sid", "ts_ms", "received_at", "reason")


def _copy_groups(messages: DataFrame) -> DataFrame:
    """Messages grouped by identical content (event-time text and all payload
    fields, null equal to null).  Groups combine partially before the
    shuffle, so a heavily repeated message does not overload one task."""
    keyed = messages.select("seq", "received_at", "timestamp",
                            *[F.col(f"payload.{f}").alias(f) for f in schemas.PAYLOAD_FIELDS])
    return keyed.groupBy("timestamp", *schemas.PAYLOAD_FIELDS)


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with redelivered and repeated messages collapsed to one row each.

    A group of copies keeps its smallest seq and earliest arrival, and counts
    its copies.  Unreadable event times are dropped before grouping.  Most
    messages have no copy, so copies are brought together first: grouping what
    one file holds would keep nearly all of its rows in memory.
    """
    messages = read_messages(spark, data_dir).where(parse_epoch_ms(F.col("timestamp")).isNotNull())
    together = messages.repartition("timestamp", *[F.col(f"payload.{f}") for f in schemas.PAYLOAD_FIELDS])
    groups = _copy_groups(together).agg(
        F.min("seq").alias("seq"), F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"))
    payload = F.struct(*[F.col(f) for f in schemas.PAYLOAD_FIELDS])
    return parse_readings(groups, F.col("seq"), F.col("timestamp"), payload,
                          keep=["received_at", "copies"]).select(*READING_FIELDS, "copies")


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stored messages with identical content that arrived twice or more."""
    groups = _copy_groups(read_messages(spark, data_dir)).agg(
        F.min("seq").alias("min_seq"), F.count(F.lit(1)).alias("copies"),
        F.count_distinct("seq").alias("distinct_seqs"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return (groups.where(F.col("copies") >= 2)
            .select("min_seq", F.col("Serial_ID").alias("sid"), "timestamp", "copies",
                    "distinct_seqs", "first_received", "last_received"))


def _delay_ms() -> F.Column:
    return epoch_millis(F.col("received_at")) - F.col("ts_ms")


def late_arrivals(spark: SparkSession, data_dir: str, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Per device: readings that arrived more than ``lateness_ms`` late, and the worst delay."""
    readings = inputs.readings(spark, data_dir).withColumn("delay_ms", _delay_ms())
    late = F.col("delay_ms") > F.lit(lateness_ms)
    per_sid = readings.groupBy("sid").agg(
        F.count_if(late).alias("late"), F.max(F.when(late, F.col("delay_ms"))).alias("max_delay_ms"),
        F.count(F.lit(1)).alias("readings"))
    return per_sid.where(F.col("late") > 0).select("sid", "late", "max_delay_ms", "readings")


def hourly_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake per arrival hour (UTC): messages, unreadable, late, distinct devices."""
    flat = flatten_messages(read_messages(spark, data_dir))
    micros = F.unix_micros(F.col("received_at"))
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    readable = F.col("ts_ms").isNotNull()
    return (flat.withColumn("hour", hour).groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~readable).alias("unreadable"),
        F.count_if(readable & (_delay_ms() > F.lit(LATENESS_MS))).alias("late"),
        F.count_distinct("sid").alias("devices")))


def gateway_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway intake quality per topic and firmware: lines, usable readings,
    lines that are not one valid JSON message, and lines whose event time
    cannot be read.  Lines that are not JSON fall under a null topic."""
    routes = line_routes(read_lines(spark, data_dir))
    return routes.groupBy("topic", "fw").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("valid")).alias("readings"),
        F.count_if(~F.col("json_ok")).alias("invalid_json"),
        F.count_if(F.col("json_ok") & ~F.col("valid")).alias("unreadable_timestamp"))


# Rank error allowed for approximate quantiles is 1% of the group; an accuracy
# of 10,000 keeps the sketch's rank error at 0.01% of the group.
QUANTILE_ACCURACY = 10_000


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: exact count and approximate median, p95 and p99 of arrival delay."""
    readings = inputs.readings(spark, data_dir).where(F.col("sid").isNotNull())
    q = F.percentile_approx(_delay_ms(), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    per_sid = readings.groupBy("sid").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_sid.select("sid", "n", *[F.col("q")[i].cast("double").alias(name)
                                        for i, name in enumerate(("p50", "p95", "p99"))])


def channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and channel: exact count and approximate p01, median and p99."""
    named = inputs.named_readings_of(spark, data_dir).where(F.col("kind").isNotNull())
    ids = ["sensor_name", "kind"]
    long = to_long(named.select(*ids, *CHANNELS), ids).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    per = long.groupBy("sensor_name", "variable").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("sensor_name", "variable", "n",
                      *[F.col("q")[i].alias(name) for i, name in enumerate(("p01", "p50", "p99"))])


def distinct_devices_daily(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct reporting devices per event day (HyperLogLog++)."""
    readings = inputs.readings(spark, data_dir).withColumn("event_date", event_date(F.col("ts")))
    return readings.groupBy("event_date").agg(
        F.approx_count_distinct("sid", rsd).cast("double").alias("devices"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

INGEST_MESSAGES_SQL = READINGS_SQL

QUARANTINE_MESSAGES_SQL = f"""
SELECT seq, raw_timestamp AS timestamp, sid, received_at,
       CASE WHEN raw_timestamp IS NULL OR regexp_replace(raw_timestamp, '^[\\t\\n\\x0B\\f\\r ]+|[\\t\\n\\x0B\\f\\r ]+$', '', 'g') = ''
            THEN 'missing' ELSE 'unreadable' END AS reason
FROM ({FLAT_MESSAGES_SQL}) WHERE ts_ms IS NULL"""

IMPLAUSIBLE_TIMESTAMPS_SQL = f"""
SELECT seq, sid, ts_ms, received_at,
       CASE WHEN ts_ms < {EPOCH_2000_MS} THEN 'too_old' ELSE 'future' END AS reason
FROM ({READINGS_SQL})
WHERE ts_ms < {EPOCH_2000_MS} OR ts_ms > epoch_ms(received_at) + {FUTURE_MS}"""

_FIELDS = ", ".join(f"payload.{f} AS {f}" for f in schemas.PAYLOAD_FIELDS)

DUPLICATE_MESSAGES_SQL = f"""
SELECT min(seq) AS min_seq, Serial_ID AS sid, timestamp, count(*) AS copies, count(DISTINCT seq) AS distinct_seqs,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT seq, received_at, timestamp, {_FIELDS} FROM sensor_messages)
GROUP BY timestamp, {', '.join(schemas.PAYLOAD_FIELDS)} HAVING count(*) >= 2"""

DISTINCT_READINGS_SQL = f"""
WITH grouped AS (
  SELECT min(seq) AS seq, min(received_at) AS received_at, count(*) AS copies, timestamp,
         {', '.join(schemas.PAYLOAD_FIELDS)}
  FROM (SELECT seq, received_at, timestamp, {_FIELDS} FROM sensor_messages)
  GROUP BY timestamp, {', '.join(schemas.PAYLOAD_FIELDS)}),
parsed AS (SELECT *, {epoch_sql('timestamp')} AS ts_ms FROM grouped)
SELECT seq, Serial_ID AS sid, ts_ms, {event_time_sql('ts_ms')} AS ts, power,
       {number_sql('X')} AS x, {number_sql('Y')} AS y, {number_sql('Z')} AS z,
       {number_sql('temperature')} AS temp, {number_sql('humidity')} AS humid, received_at, copies
FROM parsed WHERE ts_ms IS NOT NULL"""

LATE_ARRIVALS_SQL = f"""
SELECT sid, count_if(epoch_ms(received_at) - ts_ms > {LATENESS_MS}) AS late,
       max(CASE WHEN epoch_ms(received_at) - ts_ms > {LATENESS_MS} THEN epoch_ms(received_at) - ts_ms END) AS max_delay_ms,
       count(*) AS readings
FROM ({READINGS_SQL}) GROUP BY sid HAVING count_if(epoch_ms(received_at) - ts_ms > {LATENESS_MS}) > 0"""

HOURLY_MESSAGE_COUNTS_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour, count(*) AS messages, count_if(ts_ms IS NULL) AS unreadable,
       count_if(ts_ms IS NOT NULL AND epoch_ms(received_at) - ts_ms > {LATENESS_MS}) AS late,
       count(DISTINCT sid) AS devices
FROM ({FLAT_MESSAGES_SQL}) GROUP BY date_trunc('hour', received_at)"""

_FAIL_UNION = "\nUNION ALL\n".join(
    f"SELECT payload.Serial_ID AS sid, '{f}' AS field, payload.{f} AS text, "
    f"{number_sql('payload.' + f)} AS value FROM sensor_messages"
    for f in CHANNEL_FIELDS.values())

MEASURE_PARSE_FAILURES_SQL = f"""
SELECT sid, field, count(*) AS failures, min(text) AS example
FROM ({_FAIL_UNION}) WHERE text IS NOT NULL AND value IS NULL GROUP BY sid, field"""
