"""Scheduled refresh of all stored tables from newly arrived messages.

One run takes in the messages of one arrival date and brings four tables up to
date together: readings, quarantine, each device's latest reading, and daily
summaries by device.  Only the new messages are parsed.  The latest readings are
merged with the run's own, and the summaries of the event dates that it touches
are added up with theirs, so late messages count on their own day.  All four
become visible in one step (see :mod:`fleetlens.sources.table_set`); a run that
stops before it leaves every table as it was, and the next one starts there again.

The log of runs is part of the same step: it tells which dates have been taken in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.config import work_path
from fleetlens.functions.stats import merge_sums, micro_sum, stored_sum
from fleetlens.functions.time import event_date
from fleetlens.operators.ingest import flatten_messages, quarantine_from_messages
from fleetlens.operators.naming import with_kind
from fleetlens.operators.ranking import ORDER
from fleetlens.plans.reference_sql import FLAT_MESSAGES_SQL
from fleetlens.plans.reports import daily_means
from fleetlens.schemas import CHANNELS
from fleetlens.sources.readings_store import DATED
from fleetlens.sources.table_set import NO_DATE, TableSet, Version
from fleetlens.sources.tables import read_messages
from fleetlens.streaming.tables import CURRENT_FIELDS, CURRENT_VALUES, latest_per_device

READINGS, QUARANTINE, CURRENT, DAILY = "messages", "quarantine", "current", "daily"
MOST_FOLDERS = 32  # of one event date, before they are merged

LOG = "run_date date, messages long, readings long, quarantined long, event_dates long, devices_updated long"

SUMMARIES = T.StructType([
    T.StructField("sid", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    *[T.StructField(f"{prefix}_{c}", kind) for c in CHANNELS
      for prefix, kind in (("n", T.LongType()), ("min", T.DoubleType()), ("max", T.DoubleType()), ("s", stored_sum()))],
])


def refresh_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> TableSet:
    return TableSet(spark, store_path or work_path(spark, "refreshed", data_dir))


def summaries_by_day(readings: DataFrame) -> DataFrame:
    """Rows, values, extremes and exact sums of every channel, per device and event date."""
    columns = [c for name in CHANNELS for c in (
        F.count(name).alias(f"n_{name}"), F.min(name).alias(f"min_{name}"), F.max(name).alias(f"max_{name}"), micro_sum(F.col(name)).alias(f"s_{name}"))]
    return readings.where("sid is not null").groupBy("sid", "event_date").agg(F.count(F.lit(1)).alias("rows"), *columns)


def merge_summaries(parts: DataFrame, *keys: str) -> DataFrame:
    """Add up summaries that share ``keys``."""
    columns = [c for name in CHANNELS for c in (
        F.sum(f"n_{name}").alias(f"n_{name}"), F.min(f"min_{name}").alias(f"min_{name}"), F.max(f"max_{name}").alias(f"max_{name}"),
        merge_sums(F.col(f"s_{name}")).alias(f"s_{name}"))]
    return parts.groupBy(*keys).agg(F.sum("rows").alias("rows"), *columns)


def _merge_latest(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Each device's latest reading, and whether it is later than the stored one."""
    order = F.struct(*ORDER)
    both = stored.withColumn("known", order).unionByName(fresh.withColumn("known", F.lit(None).cast("struct<ts_ms:long,seq:long>")))
    merged = both.groupBy("sid").agg(F.max_by(F.struct(*CURRENT_FIELDS[1:]), order).alias("r"), F.max("known").alias("known"))
    newer = F.col("known").isNull() | (F.struct("r.ts_ms", "r.seq") > F.col("known"))
    return merged.select("sid", *[F.col(f"r.{c}").alias(c) for c in CURRENT_FIELDS[1:]], newer.alias("updated"))


def take_in(store: TableSet, messages: DataFrame, run_date: dt.date | None) -> Version:
    """One run: add ``messages`` to all tables and commit them together."""
    spark, base, run = store.spark, store.version(), store.new_run()
    taken, updated = Observation(), Observation()

    flat = flatten_messages(messages.observe(taken, F.count(F.lit(1)).alias("messages"))).where("ts_ms is not null")
    readings = flat.withColumn("event_date", event_date(F.col("ts")))
    (readings.hint("rebalance", "event_date").sortWithinPartitions("event_date", "sid", "ts_ms")
     .write.partitionBy("event_date").parquet(f"{run}/table={READINGS}"))
    refused = Observation()
    quarantine_from_messages(messages).observe(refused, F.count(F.lit(1)).alias("n")).hint("rebalance").write.parquet(f"{run}/table={QUARANTINE}")

    days = {p.day for p in store.parts_of(run) if p.table == READINGS and p.day}
    new = Version(parts=store.parts_of(run))
    readings = store.read(READINGS, DATED, new)
    latest = _merge_latest(store.read(CURRENT, CURRENT_VALUES, base), latest_per_device(readings))
    (latest.observe(updated, F.count_if("updated").alias("devices")).drop("updated").write.parquet(f"{run}/table={CURRENT}"))
    summaries = store.read(DAILY, SUMMARIES, base, days).unionByName(summaries_by_day(readings))
    (merge_summaries(summaries, "sid", "event_date").select(*SUMMARIES.fieldNames()).hint("rebalance", "event_date")
     .write.partitionBy("event_date").parquet(f"{run}/table={DAILY}"))

    messages, quarantined = taken.get["messages"], refused.get["n"]
    entry = [run_date and run_date.isoformat(), messages, messages - quarantined, quarantined, len(days - {NO_DATE}), updated.get["devices"]]
    notes = {"sources": [READINGS], "runs": [*base.notes.get("runs", []), entry]}
    return store.commit(run, base, lambda p: p.table == CURRENT or (p.table == DAILY and p.day in days), notes)


def refresh_stored_tables(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Take in the messages of every arrival date (UTC) since the last finished run, one run a date.

    Returns the log: one row per run with the messages taken in, the readings and
    refused messages among them, the event dates they fall on, and the devices that
    are new or have a later reading.  Messages without an arrival time are taken in
    once, by the first run, which then has no date.
    """
    store = refresh_store(spark, data_dir, store_path)
    runs = store.version().notes.get("runs", [])
    messages, arrived = read_messages(spark, data_dir), F.col("received_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(arrived) / 86_400).cast("int"))
    last = max((r[0] for r in runs if r[0]), default=None)
    fresh = (day > F.lit(last).cast("date")) if last else F.lit(True) if not runs else day.isNotNull()
    dealt = store.deal_out(messages.where(fresh), "run_date", day)
    for (run_date,) in dealt.select("run_date").distinct().orderBy(F.asc_nulls_first("run_date")).collect():
        take_in(store, dealt.where(F.col("run_date").eqNullSafe(F.lit(run_date))).select(messages.columns), run_date)
    store.compact(READINGS, DATED, MOST_FOLDERS)
    store.compact(QUARANTINE, schemas.QUARANTINE, MOST_FOLDERS)
    return run_log(store)


def run_log(store: TableSet) -> DataFrame:
    rows = [(day and dt.date.fromisoformat(day), *numbers) for day, *numbers in store.version().notes.get("runs", [])]
    return store.spark.createDataFrame(rows, LOG)


def stored_current_values(store: TableSet) -> DataFrame:
    """Each device's latest reading as of the last run."""
    return store.read(CURRENT, CURRENT_VALUES).select(*CURRENT_FIELDS)


def stored_daily_stats(store: TableSet, sensors: DataFrame) -> DataFrame:
    """Daily count, extremes and mean of every channel of the registered sensors, as of the last run.

    Summaries are kept by device, so a change of the registry needs no new run.
    """
    named = store.read(DAILY, SUMMARIES).join(with_kind(sensors).select("sensor_name", "sid", "kind"), "sid").where("kind is not null")
    return daily_means(merge_summaries(named, "sensor_name", "event_date", "kind"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

REFRESH_STORED_TABLES_SQL = f"""
WITH flat AS (SELECT *, CAST(received_at AS DATE) AS run_date FROM ({FLAT_MESSAGES_SQL})),
latest AS (SELECT run_date, sid, max((ts_ms, seq)) AS last FROM flat WHERE ts_ms IS NOT NULL AND sid IS NOT NULL GROUP BY run_date, sid),
earlier AS (SELECT *, max(last) OVER (PARTITION BY sid ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM latest),
updated AS (SELECT run_date, count(*) AS devices FROM earlier WHERE before IS NULL OR last > before GROUP BY run_date)
SELECT run_date, count(*) AS messages, count(ts_ms) AS readings, count(*) - count(ts_ms) AS quarantined,
       count(DISTINCT CAST(ts AS DATE)) AS event_dates, coalesce(any_value(devices), 0) AS devices_updated
FROM flat LEFT JOIN updated USING (run_date) GROUP BY run_date"""
