"""Keyed tables kept current by streams: upserts and the aggregates behind them.

A streaming aggregation in update mode keeps per-key state in Spark's
versioned state store and emits the new absolute values of the keys a
micro-batch touched.  ``foreachBatch`` then upserts those rows into a stored
table.  Upserting absolute values is idempotent, so a micro-batch replayed
after a failure writes the same rows again and changes nothing.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.stats import exact_mean, micro_sum
from fleetlens.functions.time import event_date
from fleetlens.operators.ingest import readings_from_messages
from fleetlens.operators.naming import attach_sensors
from fleetlens.operators.ranking import ORDER
from fleetlens.operators.reshape import channel_rows
from fleetlens.schemas import CHANNELS
from fleetlens.sources.snapshots import log_state, read_snapshot, write_snapshot
from fleetlens.sources.tables import read_if_present
from fleetlens.streaming.sources import REFRESH, message_stream, start

CURRENT_FIELDS = ("sid", "seq", "ts_ms", "ts", "power", *CHANNELS)

CURRENT_VALUES = T.StructType([
    T.StructField("sid", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("power", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in CHANNELS],
])

DAILY_STATS = T.StructType([
    T.StructField("sensor_name", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("n_values", T.LongType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("mean_value", T.DoubleType()),
    T.StructField("event_date", T.DateType()),
])


def upsert_snapshot(spark: SparkSession, updates: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Replace the rows of ``keys`` present in ``updates`` and write a new version.

    For tables bounded by the fleet size (one row per device or per sensor
    and channel).  Repeating a write changes nothing.  The updates are kept
    while they are merged, so that a stream computes its batch once.
    """
    _, folder, _ = log_state(spark, root)
    updates = updates.persist()
    try:
        merged = updates if folder is None else (
            spark.read.schema(updates.schema).parquet(f"{root}/{folder}")
            .join(updates.select(*keys), list(keys), "left_anti").unionByName(updates))
        write_snapshot(spark, merged, root)
    finally:
        updates.unpersist()


def read_table_or_empty(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    snap = read_snapshot(spark, root, schema)
    return snap if snap is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# Current value per device

def latest_per_device(readings: DataFrame) -> DataFrame:
    """Each non-null device id's last reading by ORDER."""
    last = (readings.where(F.col("sid").isNotNull()).groupBy("sid")
            .agg(F.max_by(F.struct(*CURRENT_FIELDS[1:]), F.struct(*ORDER)).alias("r")))
    return last.select("sid", *[F.col(f"r.{c}").alias(c) for c in CURRENT_FIELDS[1:]])


def merge_current(spark: SparkSession, batch: DataFrame, root: str, token: str | None = None) -> None:
    """Merge readings into the current-values table: a device's row is replaced
    only by a later reading by ORDER, so an older late reading never wins and
    merging the same readings twice changes nothing.  ``token`` is kept in the log."""
    _, folder, _ = log_state(spark, root)
    fresh = latest_per_device(batch)
    merged = fresh if folder is None else latest_per_device(
        spark.read.schema(CURRENT_VALUES).parquet(f"{root}/{folder}").unionByName(fresh))
    write_snapshot(spark, merged, root, token)


def stream_current_values(spark: SparkSession, source_path: str, table_root: str,
                          checkpoint_path: str, trigger: str | None = REFRESH,
                          available_now: bool = False, max_files: int | None = None) -> StreamingQuery:
    """Keep one row per device holding its latest reading, from the message stream."""
    readings = readings_from_messages(message_stream(spark, source_path, max_files))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_current(batch.sparkSession, batch, table_root)

    writer = (readings.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_path))
    return start(writer, trigger, available_now)


# ---------------------------------------------------------------------------
# Daily channel statistics

def daily_state(named: DataFrame) -> DataFrame:
    """Per sensor, event date and kind: counts, extremes and exact sums."""
    known = named.where(F.col("kind").isNotNull()).withColumn("event_date", event_date(F.col("ts")))
    return known.groupBy("sensor_name", "event_date", "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(c)).alias(f"n_{c}") for c in CHANNELS],
        *[F.min(F.col(c)).alias(f"min_{c}") for c in CHANNELS],
        *[F.max(F.col(c)).alias(f"max_{c}") for c in CHANNELS],
        *[micro_sum(F.col(c)).alias(f"s_{c}") for c in CHANNELS])


def daily_rows(state: DataFrame) -> DataFrame:
    """Aggregate state to one row per sensor, date and channel of its kind."""
    long = channel_rows(state, ["sensor_name", "event_date", "kind", "rows"],
                        {"n_values": "n", "min_value": "min", "max_value": "max", "total": "s"})
    return long.withColumn("mean_value", exact_mean(F.col("total"), F.col("n_values"))).select(*DAILY_STATS.fieldNames())


def stream_daily_stats(spark: SparkSession, source_path: str, sensors: DataFrame, table_path: str,
                       checkpoint_path: str, trigger: str | None = REFRESH,
                       available_now: bool = False, max_files: int | None = None) -> StreamingQuery:
    """Maintain daily per-channel statistics; late rows update their own day.

    No watermark: the state keeps every (sensor, day) so that a row days late
    still counts.  Each micro-batch appends the rows it changed and nothing is
    overwritten, so a stop midway loses nothing; :func:`read_daily_stats` takes
    the newest row of each sensor, day and channel.
    """
    named = attach_sensors(readings_from_messages(message_stream(spark, source_path, max_files)),
                           sensors)

    def append(batch: DataFrame, batch_id: int) -> None:
        daily_rows(batch).write.mode("append").partitionBy("event_date").parquet(table_path)

    writer = (daily_state(named).writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint_path))
    return start(writer, trigger, available_now)


def read_daily_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """The table kept by :func:`stream_daily_stats`.

    A day's number of readings only grows, so its newest row is the one that
    counts most; a batch written twice left equal rows.
    """
    df = read_if_present(spark, table_path, DAILY_STATS)
    if df is None:
        df = spark.createDataFrame([], DAILY_STATS)
    values = ("rows", "n_values", "min_value", "max_value", "mean_value")
    newest = df.groupBy("sensor_name", "event_date", "variable").agg(F.max_by(F.struct(*values), "rows").alias("newest"))
    return newest.select("sensor_name", "event_date", "variable", "newest.*")


# ---------------------------------------------------------------------------
# Unregistered devices

def stream_unregistered_devices(spark: SparkSession, source_path: str, sensors: DataFrame,
                                table_root: str, checkpoint_path: str,
                                trigger: str | None = REFRESH, available_now: bool = False,
                                max_files: int | None = None) -> StreamingQuery:
    """Running volume and time span of devices that match no registered id."""
    readings = readings_from_messages(message_stream(spark, source_path, max_files))
    unknown = readings.where(F.col("sid").isNotNull()).join(
        sensors.select("sid").distinct(), "sid", "left_anti")
    state = unknown.groupBy("sid").agg(F.count(F.lit(1)).alias("readings"),
                                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(batch.sparkSession, batch, table_root, ["sid"])

    writer = (state.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    return start(writer, trigger, available_now)
