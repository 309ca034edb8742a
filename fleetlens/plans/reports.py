"""Date-range reports, exports and history statistics.

Reports cover ``start 00:00:00 <= ts <= (end + 1 day) 00:00:00`` in event time
without any display shift.  A range bound left as ``None`` leaves that side
open, so the defaults report the whole stored history.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import work_path
from fleetlens.functions.formatting import report_title
from fleetlens.functions.kinds import ACCEL_CHANNELS, CLIMATE_CHANNELS, channel_belongs
from fleetlens.functions.stats import exact_mean, micro_sum
from fleetlens.functions.time import clock_text, event_date, hour_start
from fleetlens.operators.naming import select_sensors
from fleetlens.operators.ranges import filter_dates
from fleetlens.operators.ranking import ordered_index, with_key_counts
from fleetlens.operators.reshape import channel_rows
from fleetlens.operators.thresholds import threshold_long
from fleetlens.plans import inputs
from fleetlens.plans.reference_sql import (BASE_CTE, KIND_SQL, exact_mean_sql, in_range_sql,
                                           micro_sum_sql)
from fleetlens.schemas import CHANNELS
from fleetlens.sources.export import read_export, write_export

# Readings a full day holds at the implied rate of one every 5 seconds.
SLOTS_PER_DAY = 17280.0


def in_range_named(spark: SparkSession, data_dir: str, start=None, end=None,
                   names: Iterable[str] | None = None) -> DataFrame:
    chosen = select_sensors(inputs.registry(spark, data_dir), names)
    return filter_dates(inputs.named_readings_of(spark, data_dir, chosen), start, end)


def report_rows(in_range: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Long report rows: each complete channel's readings, plus threshold lines.

    The sensors' counts are joined to the wide rows before they are melted, so
    the join carries one row per reading rather than one per reading and channel.
    """
    known = in_range.where(F.col("kind").isNotNull())
    kept = with_key_counts(known, "sensor_name", CHANNELS).select(
        "sensor_name", "kind", "seq", "ts", *CHANNELS,
        *[(F.col(f"n_{c}") == F.col("rows")).alias(f"complete_{c}") for c in CHANNELS])
    entries = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("value"),
                                 F.col(f"complete_{c}").alias("complete")) for c in CHANNELS])
    long = (kept.select("sensor_name", "kind", "seq", "ts", F.inline(entries))
            .where(F.col("complete") & channel_belongs(F.col("kind"), F.col("variable"))))
    rows = long.select("sensor_name", F.lit("reading").alias("role"), "seq", "ts", "variable", "value")
    if thresholds is not None:
        channels = F.when(F.col("kind") == "accel", F.array(*[F.lit(c) for c in ACCEL_CHANNELS])) \
            .otherwise(F.array(*[F.lit(c) for c in CLIMATE_CHANNELS]))
        sensors = known.select("sensor_name", "kind").distinct() \
            .select("sensor_name", F.explode(channels).alias("channel"))
        lines = (sensors.join(F.broadcast(threshold_long(thresholds)), "channel")
                 .select("sensor_name", F.lit("threshold").alias("role"),
                         F.lit(None).cast("long").alias("seq"),
                         F.lit(None).cast("timestamp_ntz").alias("ts"),
                         F.col("channel").alias("variable"), F.col("threshold").alias("value")))
        rows = rows.unionByName(lines)
    return rows.select("sensor_name", report_title(F.col("sensor_name")).alias("title"),
                       "role", "seq", "ts", "variable", "value")


def report_series(spark: SparkSession, data_dir: str, start=None, end=None,
                  names: Iterable[str] | None = None, set_id: int | None = None) -> DataFrame:
    """The data of the date-range report, with optional threshold lines."""
    rows = in_range_named(spark, data_dir, start, end, names)
    thresholds = inputs.threshold_set(spark, data_dir, set_id) if set_id is not None else None
    return report_rows(rows, thresholds)


def export_rows(in_range: DataFrame) -> DataFrame:
    """Per-sensor export: row_index, calendar parts and the kept channels.

    A channel is kept when it belongs to the sensor's kind (every channel for
    an unknown kind) and no in-range row of the sensor lacks it.  ``rows`` is the
    sensor's number of rows.
    """
    indexed = ordered_index(in_range, "sensor_name", counted=CHANNELS)
    kept = []
    for c in CHANNELS:
        belongs = F.col("kind").isNull() | channel_belongs(F.col("kind"), F.lit(c))
        kept.append(F.when(belongs & (F.col(f"n_{c}") == F.col("rows")), F.col(c)).alias(c))
    return indexed.select(
        "sensor_name", "row_index",
        F.year("ts").alias("year"), F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"),
        clock_text(F.col("ts")).alias("time"), *kept, "rows")


def export_table(spark: SparkSession, data_dir: str, start=None, end=None,
                 names: Iterable[str] | None = None) -> DataFrame:
    """Per-sensor export of the in-range readings of the chosen sensors."""
    return export_rows(in_range_named(spark, data_dir, start, end, names)).drop("rows")


def export_files(spark: SparkSession, data_dir: str, start=None, end=None,
                 names: Iterable[str] | None = None, export_path: str | None = None,
                 fmt: str = "csv") -> DataFrame:
    """Write the export as one folder per sensor and return the files read back."""
    path = export_path or work_path(spark, "export", data_dir)
    write_export(export_rows(in_range_named(spark, data_dir, start, end, names)), path, fmt)
    return read_export(spark, path, fmt)


def channel_completeness(spark: SparkSession, data_dir: str, start=None, end=None,
                         names: Iterable[str] | None = None) -> DataFrame:
    """Per sensor of known kind and channel: rows, values present, complete."""
    known = in_range_named(spark, data_dir, start, end, names).where(F.col("kind").isNotNull())
    flags = known.groupBy("sensor_name", "kind").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"n_{c}") for c in CHANNELS])
    long = channel_rows(flags, ["sensor_name", "kind", "rows"], {"n_values": "n"})
    return long.select("sensor_name", "variable", "rows", "n_values",
                       (F.col("n_values") == F.col("rows")).alias("complete"))


def _channel_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys, "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(c)).alias(f"n_{c}") for c in CHANNELS],
        *[F.min(F.col(c)).alias(f"min_{c}") for c in CHANNELS],
        *[F.max(F.col(c)).alias(f"max_{c}") for c in CHANNELS],
        *[micro_sum(F.col(c)).alias(f"s_{c}") for c in CHANNELS])


def daily_stats(named: DataFrame) -> DataFrame:
    """Daily rows, values, min, max and exact mean per sensor and channel."""
    known = named.where(F.col("kind").isNotNull()).withColumn("event_date", event_date(F.col("ts")))
    stats = _channel_stats(known, ["sensor_name", "event_date"])
    return daily_means(stats)


def daily_means(stats: DataFrame) -> DataFrame:
    """Daily counts, extremes and exact sums as one row per channel of the kind, with the mean."""
    long = channel_rows(stats, ["sensor_name", "event_date", "kind", "rows"],
                        {"n_values": "n", "min_value": "min", "max_value": "max", "total": "s"})
    return long.select("sensor_name", "event_date", "variable", "rows", "n_values", "min_value", "max_value",
                       exact_mean(F.col("total"), F.col("n_values")).alias("mean_value"))


def daily_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, min, max and mean of every channel of every registered sensor."""
    return daily_stats(inputs.named_readings_of(spark, data_dir))


def hourly_channel_means(spark: SparkSession, data_dir: str, start=None, end=None,
                         names: Iterable[str] | None = None) -> DataFrame:
    """Hourly downsampled mean per sensor and channel, for long-range charts."""
    known = in_range_named(spark, data_dir, start, end, names).where(F.col("kind").isNotNull())
    hourly = known.withColumn("hour", hour_start(F.col("ts_ms"))).groupBy("sensor_name", "hour", "kind").agg(
        *[F.count(F.col(c)).alias(f"n_{c}") for c in CHANNELS],
        *[micro_sum(F.col(c)).alias(f"s_{c}") for c in CHANNELS])
    long = channel_rows(hourly, ["sensor_name", "hour", "kind"], {"n_values": "n", "total": "s"})
    return long.select("sensor_name", "hour", "variable", "n_values", exact_mean(F.col("total"), F.col("n_values")).alias("mean_value"))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: readings, distinct seconds, share of 5-second slots filled."""
    named = inputs.named_readings_of(spark, data_dir).withColumn("event_date", event_date(F.col("ts")))
    per_day = named.groupBy("sensor_name", "event_date").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("ts").alias("seconds"))
    return per_day.select("sensor_name", "event_date", "readings", "seconds",
                          (F.col("seconds") / F.lit(SLOTS_PER_DAY)).alias("coverage"))


def sensor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered sensor: readings, first and last time, active days."""
    named = inputs.named_readings_of(spark, data_dir)
    activity = named.groupBy("sensor_name").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct(event_date(F.col("ts"))).alias("active_days"))
    registry = inputs.registry(spark, data_dir)
    return (registry.join(activity, "sensor_name", "left")
            .select("sensor_name", "sid",
                    F.when(F.col("sensor_name").contains("kasoku"), "accel")
                    .when(F.col("sensor_name").contains("onsitu"), "climate").alias("kind"),
                    F.coalesce("readings", F.lit(0)).alias("readings"), "first_ts", "last_ts",
                    F.coalesce("active_days", F.lit(0)).alias("active_days")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB; range bounds from variables range_start, range_end)

_CHAN_KIND = {**{c: "accel" for c in ACCEL_CHANNELS}, **{c: "climate" for c in CLIMATE_CHANNELS}}


def _union(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(c=c, kind=k) for c, k in _CHAN_KIND.items())


_IN_RANGE = f"in_range AS (SELECT * FROM named WHERE {in_range_sql()})"

REPORT_SERIES_SQL = f"""{BASE_CTE}, {_IN_RANGE},
flags AS (SELECT sensor_name, any_value(kind) AS kind, count(*) AS rows,
                 {', '.join(f'count({c}) AS n_{c}' for c in CHANNELS)}
          FROM in_range WHERE kind IS NOT NULL GROUP BY sensor_name)
{_union("SELECT r.sensor_name, 'Sensor-' || r.sensor_name AS title, 'reading' AS role, r.seq, r.ts, "
        "'{c}' AS variable, r.{c} AS value FROM in_range r JOIN flags f USING (sensor_name) "
        "WHERE f.kind = '{kind}' AND f.n_{c} = f.rows")}"""

EXPORT_TABLE_SQL = f"""{BASE_CTE}, {_IN_RANGE},
flags AS (SELECT sensor_name, count(*) AS rows, {', '.join(f'count({c}) AS n_{c}' for c in CHANNELS)}
          FROM in_range GROUP BY sensor_name)
SELECT r.sensor_name,
       CAST(row_number() OVER (PARTITION BY r.sensor_name ORDER BY r.ts_ms, r.seq) - 1 AS INTEGER) AS row_index,
       CAST(year(r.ts) AS INTEGER) AS year, CAST(month(r.ts) AS INTEGER) AS month,
       CAST(day(r.ts) AS INTEGER) AS day, strftime(r.ts, '%H:%M:%S') AS time,
       {', '.join(f"CASE WHEN (r.kind IS NULL OR r.kind = '{k}') AND f.n_{c} = f.rows THEN r.{c} END AS {c}" for c, k in _CHAN_KIND.items())}
FROM in_range r JOIN flags f USING (sensor_name)"""

EXPORT_FILES_SQL = EXPORT_TABLE_SQL

CHANNEL_COMPLETENESS_SQL = f"""{BASE_CTE}, {_IN_RANGE},
flags AS (SELECT sensor_name, any_value(kind) AS kind, count(*) AS rows,
                 {', '.join(f'count({c}) AS n_{c}' for c in CHANNELS)}
          FROM in_range WHERE kind IS NOT NULL GROUP BY sensor_name)
{_union("SELECT sensor_name, '{c}' AS variable, rows, n_{c} AS n_values, n_{c} = rows AS complete "
        "FROM flags WHERE kind = '{kind}'")}"""

DAILY_CHANNEL_STATS_SQL = f"""{BASE_CTE},
daily AS (SELECT sensor_name, CAST(ts AS DATE) AS event_date, any_value(kind) AS kind, count(*) AS rows,
          {', '.join(f'count({c}) AS n_{c}, min({c}) AS min_{c}, max({c}) AS max_{c}, {micro_sum_sql(c)} AS s_{c}' for c in CHANNELS)}
          FROM named WHERE kind IS NOT NULL GROUP BY sensor_name, CAST(ts AS DATE))
{_union("SELECT sensor_name, event_date, '{c}' AS variable, rows, n_{c} AS n_values, min_{c} AS min_value, "
        "max_{c} AS max_value, " + exact_mean_sql('s_{c}', 'n_{c}') + " AS mean_value FROM daily WHERE kind = '{kind}'")}"""

HOURLY_CHANNEL_MEANS_SQL = f"""{BASE_CTE}, {_IN_RANGE},
hourly AS (SELECT sensor_name, date_trunc('hour', ts) AS hour, any_value(kind) AS kind,
           {', '.join(f'count({c}) AS n_{c}, {micro_sum_sql(c)} AS s_{c}' for c in CHANNELS)}
           FROM in_range WHERE kind IS NOT NULL GROUP BY sensor_name, date_trunc('hour', ts))
{_union("SELECT sensor_name, hour, '{c}' AS variable, n_{c} AS n_values, "
        + exact_mean_sql('s_{c}', 'n_{c}') + " AS mean_value FROM hourly WHERE kind = '{kind}'")}"""

DAILY_COVERAGE_SQL = f"""{BASE_CTE}
SELECT sensor_name, CAST(ts AS DATE) AS event_date, count(*) AS readings, count(DISTINCT ts) AS seconds,
       count(DISTINCT ts) / 17280.0 AS coverage
FROM named GROUP BY sensor_name, CAST(ts AS DATE)"""

SENSOR_ACTIVITY_SQL = f"""{BASE_CTE},
act AS (SELECT sensor_name, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
               count(DISTINCT CAST(ts AS DATE)) AS active_days FROM named GROUP BY sensor_name)
SELECT g.sensor_name, g.sid, {KIND_SQL} AS kind, coalesce(a.readings, 0) AS readings, a.first_ts, a.last_ts,
       coalesce(a.active_days, 0) AS active_days
FROM sensor_registry g LEFT JOIN act a USING (sensor_name)"""
