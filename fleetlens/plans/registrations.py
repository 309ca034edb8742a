"""Readings under the names that their devices held at the time.

The registry says what sensors are called today.  Replaying the log of add and
delete requests gives every registration that was ever in force with its period,
so that a rename or removal leaves older readings as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import work_path
from fleetlens.operators.naming import with_kind
from fleetlens.operators.registry_requests import as_requests, request_statuses
from fleetlens.plans import inputs
from fleetlens.plans.reference_sql import KIND_SQL, READINGS_SQL
from fleetlens.plans.registry import REQUEST_STATUS_SQL, delivered_registry
from fleetlens.schemas import CHANNELS
from fleetlens.sources.snapshots import latest_path, write_snapshot
from fleetlens.sources.tables import read_table

PERIOD = ("registered_from", "registered_to")


def registration_periods(registry: DataFrame, adds: DataFrame, deletes: DataFrame) -> DataFrame:
    """Every registration ever in force: display name, name, sid and its period.

    ``registry`` holds what was registered before the first request, without a
    start.  A registration ends with the next delete that removed its name; the
    end is null if there is none.
    """
    times = adds.select("request_id", "requested_at").union(deletes.select("request_id", "requested_at"))
    changes = (request_statuses(registry, as_requests(adds, deletes)).where(F.col("status").isin("added", "deleted"))
               .join(times, "request_id"))
    columns = ["sensor_display_name", "sensor_name", "sid"]
    before = registry.select(F.lit(-1).cast("long").alias("request_id"), F.lit("added").alias("status"), *columns, F.lit(None).cast("timestamp").alias("requested_at"))
    later = Window.partitionBy("sensor_name").orderBy("request_id").rangeBetween(1, Window.unboundedFollowing)
    removed = F.first(F.when(F.col("status") == "deleted", F.col("requested_at")), ignorenulls=True).over(later)
    return (before.unionByName(changes.select(before.columns)).withColumn("registered_to", removed).where("status = 'added'")
            .select(*columns, F.col("requested_at").alias("registered_from"), "registered_to"))


def _from_ms(moment: Column) -> Column:
    """The first whole millisecond not before ``moment``."""
    return F.ceil(F.unix_micros(moment) / F.lit(1000))


def named_at_the_time(readings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each reading with every registration of its device that holds its event time.

    A period includes its start and not its end; a null bound is open.  The join is
    on the device id, and the planner broadcasts the registrations while they are
    small; bounds are compared in milliseconds, as devices send them.
    """
    periods = registrations.withColumn("_from", _from_ms(F.col("registered_from"))).withColumn("_to", _from_ms(F.col("registered_to")))
    inside = ((F.col("_from").isNull() | (F.col("ts_ms") >= F.col("_from")))
              & (F.col("_to").isNull() | (F.col("ts_ms") < F.col("_to"))))
    return readings.join(periods, "sid").where(inside).drop("_from", "_to")


def historical_named_readings(spark: SparkSession, data_dir: str, periods_path: str | None = None) -> DataFrame:
    """Readings attached to the names that their device held when they were taken.

    The registrations with their periods are stored as a table of their own.
    """
    path = periods_path or work_path(spark, "registrations", data_dir)
    periods = registration_periods(delivered_registry(spark, data_dir), *(read_table(spark, data_dir, n) for n in ("registry_adds", "registry_deletes")))
    write_snapshot(spark, periods, path)
    stored = with_kind(spark.read.schema(periods.schema).parquet(latest_path(spark, path)))
    return named_at_the_time(inputs.readings(spark, data_dir), stored).select(
        "sensor_name", "sensor_display_name", "kind", *PERIOD, "seq", "sid", "ts_ms", "ts", "power", *CHANNELS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

HISTORICAL_NAMED_READINGS_SQL = f"""{REQUEST_STATUS_SQL},
times AS (SELECT request_id, requested_at FROM registry_adds UNION ALL SELECT request_id, requested_at FROM registry_deletes),
changes AS (SELECT * FROM st JOIN times USING (request_id)),
held AS (SELECT -1 AS request_id, sensor_display_name, sensor_name, sid, NULL AS registered_from FROM sensor_registry
         UNION ALL SELECT request_id, sensor_display_name, sensor_name, sid, requested_at FROM changes WHERE status = 'added'),
periods AS (SELECT h.*, (SELECT arg_min(c.requested_at, c.request_id) FROM changes c
                         WHERE c.status = 'deleted' AND c.sensor_name = h.sensor_name AND c.request_id > h.request_id) AS registered_to FROM held h)
SELECT sensor_name, sensor_display_name, {KIND_SQL} AS kind, registered_from, registered_to,
       r.seq, r.sid, r.ts_ms, r.ts, r.power, r.x, r.y, r.z, r.temp, r.humid
FROM ({READINGS_SQL}) r JOIN periods p ON r.sid = p.sid
 AND (registered_from IS NULL OR r.ts_ms * 1000 >= epoch_us(registered_from))
 AND (registered_to IS NULL OR r.ts_ms * 1000 < epoch_us(registered_to))"""
