"""Live panel and chart kept current by streams.

Each refresh reduces its new readings per sensor and merges them into stored state:

* the last ``12 * minutes`` rows by ORDER (current value, accelerometer mean,
  chart rows);
* exact sums and counts of each channel over all rows (climate mean);
* the two rows with the lowest ``seq`` (the battery that the panel shows).

The state never grows past the panel window.  A late row with an old time
enters the last rows only if it belongs there, always counts in the sums, and can
change the battery, exactly as in the batch jobs, whose functions do the work.

State and result are tables of one :class:`~fleetlens.sources.table_set.TableSet`
and change together with the number of the micro-batch, so a batch that is
repeated after a failure counts once.  A stream with a new checkpoint reads
everything again and starts with empty state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.kinds import ACCEL, CLIMATE
from fleetlens.functions.stats import merge_sums, micro_sum, stored_sum
from fleetlens.operators.ingest import readings_from_messages
from fleetlens.operators.naming import attach_sensors
from fleetlens.operators.ranking import tail
from fleetlens.plans.panel import channel_summary, chart_rows, rows_for, sensor_titles, summary_values
from fleetlens.schemas import CHANNELS
from fleetlens.sources.table_set import TableSet, Version
from fleetlens.streaming.sources import REFRESH, message_stream, start

PANEL = T.StructType([
    T.StructField("sensor_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("current", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("battery", T.StringType()),
    T.StructField("title", T.StringType()),
])

CHART = T.StructType([
    T.StructField("sensor_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("variable", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

_NAMES = [T.StructField(c, T.StringType()) for c in ("sensor_name", "sensor_display_name", "kind")]
RECENT = T.StructType([*_NAMES, T.StructField("seq", T.LongType()), T.StructField("ts_ms", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
                       *[T.StructField(c, T.DoubleType()) for c in CHANNELS]])
LOWEST = T.StructType([_NAMES[0], T.StructField("seq", T.LongType()), T.StructField("power", T.StringType())])
SUMS = T.StructType([_NAMES[0], _NAMES[2], *[T.StructField(f"n_{c}", T.LongType()) for c in CHANNELS], *[T.StructField(f"s_{c}", stored_sum()) for c in CHANNELS]])


def _two_lowest(rows: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("sensor_name").orderBy("seq"))
    return rows.select(*LOWEST.fieldNames()).withColumn("rank", rank).where("rank <= 2").drop("rank")


def _sums(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("kind") == CLIMATE).groupBy("sensor_name", "kind").agg(
        *[F.count(c).alias(f"n_{c}") for c in CHANNELS], *[micro_sum(F.col(c)).alias(f"s_{c}") for c in CHANNELS])


def _merge(store: TableSet, batch: DataFrame, base: Version, run: str, size: int) -> None:
    """Write the state after ``batch``."""
    recent = store.read("recent", RECENT, base).unionByName(batch.where("kind is not null").select(*RECENT.fieldNames()))
    tail(recent, size).drop("rank").write.parquet(f"{run}/table=recent")
    _two_lowest(store.read("lowest", LOWEST, base).unionByName(_two_lowest(batch))).write.parquet(f"{run}/table=lowest")
    sums = store.read("sums", SUMS, base).unionByName(_sums(batch)).groupBy("sensor_name", "kind").agg(
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in CHANNELS], *[merge_sums(F.col(f"s_{c}")).alias(f"s_{c}") for c in CHANNELS])
    sums.write.parquet(f"{run}/table=sums")


def _titles(store: TableSet, state: Version) -> DataFrame:
    sensors = store.read("recent", RECENT, state).select("sensor_name", "sensor_display_name").distinct()
    return sensor_titles(sensors, store.read("lowest", LOWEST, state))


def _panel_rows(store: TableSet, state: Version) -> DataFrame:
    recent = store.read("recent", RECENT, state)
    latest = channel_summary(recent.where(F.col("kind") == CLIMATE)).select("sensor_name", "kind", "cur")
    climate = latest.join(store.read("sums", SUMS, state), ["sensor_name", "kind"])
    values = summary_values(channel_summary(recent.where(F.col("kind") == ACCEL)).unionByName(climate))
    return values.join(_titles(store, state), "sensor_name", "left").select(*PANEL.fieldNames())


def _keep_current(spark: SparkSession, source_path: str, sensors: DataFrame, table_root: str, checkpoint_path: str, minutes: int,
                  result: str, rows: Callable[[TableSet, Version], DataFrame], trigger: str | None, available_now: bool, max_files: int | None) -> StreamingQuery:
    named = attach_sensors(readings_from_messages(message_stream(spark, source_path, max_files)), sensors)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        store = TableSet(batch.sparkSession, table_root)
        stored = store.version()
        known = stored.notes.get("checkpoint") == checkpoint_path
        if known and stored.notes["batch"] >= batch_id:
            return
        batch, run = batch.persist(), store.new_run()
        try:
            _merge(store, batch, stored if known else Version(), run, rows_for(minutes))
            rows(store, Version(parts=store.parts_of(run))).write.parquet(f"{run}/table={result}")
            store.commit(run, stored, lambda part: True, {"checkpoint": checkpoint_path, "batch": batch_id})
        finally:
            batch.unpersist()

    return start(named.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_path), trigger, available_now)


def stream_panel(spark: SparkSession, source_path: str, sensors: DataFrame, table_root: str,
                 checkpoint_path: str, minutes: int = 1, trigger: str | None = REFRESH,
                 available_now: bool = False, max_files: int | None = None) -> StreamingQuery:
    """Keep every sensor's panel rows current, see :func:`read_panel`."""
    return _keep_current(spark, source_path, sensors, table_root, checkpoint_path, minutes, "panel", _panel_rows, trigger, available_now, max_files)


def stream_chart_series(spark: SparkSession, source_path: str, sensors: DataFrame, table_root: str,
                        checkpoint_path: str, minutes: int = 1, channels=None, guides=(),
                        trigger: str | None = REFRESH, available_now: bool = False,
                        max_files: int | None = None) -> StreamingQuery:
    """Keep every sensor's chart rows current, see :func:`read_chart`."""
    rows = lambda store, state: chart_rows(store.read("recent", RECENT, state), _titles(store, state), channels, guides).select(*CHART.fieldNames())
    return _keep_current(spark, source_path, sensors, table_root, checkpoint_path, minutes, "chart", rows, trigger, available_now, max_files)


def read_panel(spark: SparkSession, table_root: str) -> DataFrame:
    """Panel rows as of the last refresh of :func:`stream_panel`."""
    return TableSet(spark, table_root).read("panel", PANEL)


def read_chart(spark: SparkSession, table_root: str) -> DataFrame:
    """Chart rows as of the last refresh of :func:`stream_chart_series`."""
    return TableSet(spark, table_root).read("chart", CHART)
