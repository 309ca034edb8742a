"""Live panel jobs: current values, means, battery, recent series.

The panel shows, per sensor and channel, the latest value and a mean: over
the last ``12 * minutes`` rows for accelerometers (the implied rate is 12
readings a minute), over all history for climate sensors.  Panel times are
shown 9 hours ahead of UTC (Japan time), chart times 24 hours ahead.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.formatting import panel_title
from fleetlens.functions.kinds import ACCEL, CLIMATE
from fleetlens.functions.stats import micro_sum, rounded_mean
from fleetlens.functions.time import shift_hours
from fleetlens.operators.naming import NAMED_COLUMNS, select_sensors, with_kind
from fleetlens.operators.ranking import latest, nth_by_seq, tail
from fleetlens.operators.reshape import chosen_channels, channel_rows, guide_rows, to_long
from fleetlens.plans import inputs
from fleetlens.plans.reference_sql import BASE_CTE, NAMED_SQL, micro_sum_sql, rounded_mean_sql
from fleetlens.schemas import CHANNELS

ROWS_PER_MINUTE = 12
PANEL_SHIFT_HOURS = 9
CHART_SHIFT_HOURS = 24

_READING_FIELDS = ("seq", "ts_ms", "ts", "power", *CHANNELS)


def rows_for(minutes: int) -> int:
    return ROWS_PER_MINUTE * int(minutes)


def channel_summary(df: DataFrame) -> DataFrame:
    """Latest row, exact sums and counts per channel, per sensor."""
    return df.groupBy("sensor_name", "kind").agg(
        F.max_by(F.struct("ts", *CHANNELS), F.struct("ts_ms", "seq")).alias("cur"),
        *[micro_sum(F.col(c)).alias(f"s_{c}") for c in CHANNELS],
        *[F.count(F.col(c)).alias(f"n_{c}") for c in CHANNELS])


def panel_values(named: DataFrame, minutes: int = 1,
                 shift: int = PANEL_SHIFT_HOURS) -> DataFrame:
    """Per sensor and channel of its kind: ts (shifted), current and mean.

    Accelerometers and climate sensors are separate branches, so the
    accelerometer tail keeps its per-partition group limit and the climate
    history mean stays a partial aggregate.
    """
    accel = tail(named.where(F.col("kind") == ACCEL), rows_for(minutes))
    climate = named.where(F.col("kind") == CLIMATE)
    return summary_values(channel_summary(accel).unionByName(channel_summary(climate)), shift)


def summary_values(summary: DataFrame, shift: int = PANEL_SHIFT_HOURS) -> DataFrame:
    """Summaries of :func:`channel_summary` as one row per channel of the kind."""
    wide = summary.select(
        "sensor_name", "kind", F.col("cur.ts").alias("ts"),
        *[F.col(f"cur.{c}").alias(f"current_{c}") for c in CHANNELS],
        *[f"s_{c}" for c in CHANNELS], *[f"n_{c}" for c in CHANNELS])
    long = channel_rows(wide, ["sensor_name", "kind", "ts"], {"current": "current", "total": "s", "n": "n"})
    return long.select("sensor_name", "kind", "variable", shift_hours(F.col("ts"), shift).alias("ts"), "current",
                       rounded_mean(F.col("total"), F.col("n")).alias("mean"))


def named_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings attached to every registered name of their device, with the kind."""
    return inputs.named_readings_of(spark, data_dir).select(*NAMED_COLUMNS)


def fleet_current_means(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """For each registered sensor of known kind, each channel's current value and mean."""
    return panel_values(inputs.named_readings_of(spark, data_dir), minutes)


def battery_second(named: DataFrame) -> DataFrame:
    """Battery text as the panel reads it: the second row in scan (seq) order."""
    return nth_by_seq(named, 2, "sensor_name", "power", "battery")


def sensor_titles(chosen: DataFrame, named: DataFrame) -> DataFrame:
    return (chosen.select("sensor_name", "sensor_display_name")
            .join(battery_second(named), "sensor_name", "left")
            .select("sensor_name", "battery",
                    panel_title(F.col("sensor_display_name"), F.col("battery")).alias("title")))


def sensor_panel(spark: SparkSession, data_dir: str, names: Iterable[str] | None = None,
                 minutes: int = 1) -> DataFrame:
    """Panel rows of the chosen sensors: current, mean, battery and title.

    ``names`` defaults to every registered sensor; an empty list is an error.
    """
    chosen = select_sensors(inputs.registry(spark, data_dir), names, require=True)
    named = inputs.named_readings_of(spark, data_dir, chosen)
    values = panel_values(named, minutes)
    return (values.join(sensor_titles(chosen, named), "sensor_name", "left")
            .select("sensor_name", "kind", "variable", "ts", "current", "mean", "battery", "title"))


def chart_series(spark: SparkSession, data_dir: str, names: Iterable[str] | None = None,
                 minutes: int = 1, channels: Iterable[str] | None = None,
                 guides: Iterable[str] = (), shift: int = CHART_SHIFT_HOURS) -> DataFrame:
    """The long table behind each chosen sensor's chart.

    Per reading of the sensor's last ``12 * minutes`` rows: one row per chosen
    channel of its kind, plus one per chosen guide line on accelerometers.
    """
    chosen = select_sensors(inputs.registry(spark, data_dir), names)
    named = inputs.named_readings_of(spark, data_dir, chosen)
    recent = tail(named.where(F.col("kind").isNotNull()), rows_for(minutes))
    return chart_rows(recent, sensor_titles(chosen, named), channels, guides, shift)


def chart_rows(recent: DataFrame, titles: DataFrame, channels: Iterable[str] | None = None,
               guides: Iterable[str] = (), shift: int = CHART_SHIFT_HOURS) -> DataFrame:
    """The chart's long table for readings that are already cut to the window."""
    ids = ["sensor_name", "kind", "seq", "ts"]
    series = to_long(recent.select(*ids, *CHANNELS), ids, chosen_channels(channels))
    guide = guide_rows(recent, ids, guides)
    if guide is not None:
        series = series.unionByName(guide)
    return (series.join(titles, "sensor_name", "left")
            .select("sensor_name", "title", "seq", shift_hours(F.col("ts"), shift).alias("ts"),
                    "variable", "value"))


def recent_readings(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The last ``n`` readings of every registered sensor, rank 1 the newest."""
    named = inputs.named_readings_of(spark, data_dir)
    return tail(named, n).select("sensor_name", "rank", *_READING_FIELDS)


def latest_values(named: DataFrame) -> DataFrame:
    """Each sensor's last row by ORDER, values as they are in that row."""
    last = latest(named, ["sensor_name", "kind"], _READING_FIELDS)
    return last.select("sensor_name", "kind", *[F.col(f"latest.{c}").alias(c) for c in _READING_FIELDS])


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered sensor's latest row with all channels, gaps kept."""
    return latest_values(inputs.named_readings_of(spark, data_dir))


def channel_means(named: DataFrame) -> DataFrame:
    """Per sensor of known kind and channel: non-null count and rounded mean."""
    summary = named.where(F.col("kind").isNotNull()).groupBy("sensor_name", "kind").agg(
        *[micro_sum(F.col(c)).alias(f"s_{c}") for c in CHANNELS],
        *[F.count(F.col(c)).alias(f"n_{c}") for c in CHANNELS])
    long = channel_rows(summary, ["sensor_name", "kind"], {"n_values": "n", "total": "s"})
    return long.select("sensor_name", "variable", "n_values", rounded_mean(F.col("total"), F.col("n_values")).alias("mean"))


def tail_means(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """Channel means over each sensor's last ``12 * minutes`` rows, both kinds."""
    named = inputs.named_readings_of(spark, data_dir).where(F.col("kind").isNotNull())
    return channel_means(tail(named, rows_for(minutes)))


def history_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel means over each sensor's whole history, both kinds."""
    return channel_means(inputs.named_readings_of(spark, data_dir))


def battery_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery text per sensor: second scanned row and latest row, with row count."""
    named = inputs.named_readings_of(spark, data_dir)
    stats = named.groupBy("sensor_name").agg(
        F.max_by(F.col("power"), F.struct("ts_ms", "seq")).alias("battery_latest"),
        F.count(F.lit(1)).alias("readings"))
    second = nth_by_seq(named, 2, "sensor_name", "power", "battery_second")
    return (stats.join(second, "sensor_name", "left")
            .select("sensor_name", "battery_second", "battery_latest", "readings"))


def kind_counts(spark: SparkSession, data_dir: str, names: Iterable[str] | None = None) -> DataFrame:
    """Chosen registered sensors per kind, as the panel header shows."""
    chosen = with_kind(select_sensors(inputs.registry(spark, data_dir), names))
    return chosen.agg(F.count_if(F.col("kind") == ACCEL).alias("accel"),
                      F.count_if(F.col("kind") == CLIMATE).alias("climate"),
                      F.count_if(F.col("kind").isNull()).alias("unknown"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, default parameters)

def _per_channel_union(template: str) -> str:
    """``template`` formatted per channel of each kind, unioned."""
    parts = []
    for kind, chans in (("accel", ("x", "y", "z")), ("climate", ("temp", "humid"))):
        for c in chans:
            parts.append(template.format(kind=kind, c=c))
    return "\nUNION ALL\n".join(parts)


NAMED_READINGS_SQL = NAMED_SQL

_PANEL_POOL = f"""{BASE_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY sensor_name ORDER BY ts_ms DESC, seq DESC) AS rn
           FROM named WHERE kind IS NOT NULL),
last_row AS (SELECT * FROM ranked WHERE rn = 1),
pool AS (SELECT * FROM ranked WHERE kind = 'climate' OR rn <= 12),
sums AS (SELECT sensor_name, {', '.join(f'{micro_sum_sql(c)} AS s_{c}, count({c}) AS n_{c}' for c in CHANNELS)}
         FROM pool GROUP BY sensor_name),
panel AS (
{_per_channel_union(
    "SELECT l.sensor_name, l.kind, '{c}' AS variable, l.ts + INTERVAL 9 HOUR AS ts, l.{c} AS current, "
    + rounded_mean_sql('s.s_{c}', 's.n_{c}') + " AS mean "
    "FROM last_row l JOIN sums s USING (sensor_name) WHERE l.kind = '{kind}'")}
)"""

FLEET_CURRENT_MEANS_SQL = _PANEL_POOL + "\nSELECT sensor_name, kind, variable, ts, current, mean FROM panel"

SENSOR_PANEL_SQL = _PANEL_POOL + """,
second AS (SELECT sensor_name, power AS battery FROM
           (SELECT sensor_name, power, row_number() OVER (PARTITION BY sensor_name ORDER BY seq) AS pos
            FROM named) WHERE pos = 2)
SELECT p.sensor_name, p.kind, p.variable, p.ts, p.current, p.mean, b.battery,
       g.sensor_display_name || ' : 電池残量:  ' || coalesce(b.battery, '') AS title
FROM panel p JOIN sensor_registry g USING (sensor_name) LEFT JOIN second b USING (sensor_name)"""

CHART_SERIES_SQL = f"""{BASE_CTE},
recent AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_name ORDER BY ts_ms DESC, seq DESC) AS rn
           FROM named WHERE kind IS NOT NULL) WHERE rn <= 12),
second AS (SELECT sensor_name, power AS battery FROM
           (SELECT sensor_name, power, row_number() OVER (PARTITION BY sensor_name ORDER BY seq) AS pos
            FROM named) WHERE pos = 2),
series AS (
{_per_channel_union("SELECT sensor_name, seq, ts, '{c}' AS variable, {c} AS value FROM recent WHERE kind = '{kind}'")}
)
SELECT s.sensor_name, g.sensor_display_name || ' : 電池残量:  ' || coalesce(b.battery, '') AS title,
       s.seq, s.ts + INTERVAL 24 HOUR AS ts, s.variable, s.value
FROM series s JOIN sensor_registry g USING (sensor_name) LEFT JOIN second b USING (sensor_name)"""

RECENT_READINGS_SQL = f"""{BASE_CTE}
SELECT sensor_name, CAST(rn AS INTEGER) AS rank, seq, ts_ms, ts, power, x, y, z, temp, humid FROM
  (SELECT *, row_number() OVER (PARTITION BY sensor_name ORDER BY ts_ms DESC, seq DESC) AS rn FROM named)
WHERE rn <= 12"""

LATEST_READING_SQL = f"""{BASE_CTE}
SELECT sensor_name, kind, seq, ts_ms, ts, power, x, y, z, temp, humid FROM
  (SELECT *, row_number() OVER (PARTITION BY sensor_name ORDER BY ts_ms DESC, seq DESC) AS rn FROM named)
WHERE rn = 1"""


def _means_sql(pool_filter: str) -> str:
    return f"""{BASE_CTE},
pool AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_name ORDER BY ts_ms DESC, seq DESC) AS rn
         FROM named WHERE kind IS NOT NULL) WHERE {pool_filter}),
sums AS (SELECT sensor_name, any_value(kind) AS kind,
         {', '.join(f'{micro_sum_sql(c)} AS s_{c}, count({c}) AS n_{c}' for c in CHANNELS)}
         FROM pool GROUP BY sensor_name)
{_per_channel_union(
    "SELECT sensor_name, '{c}' AS variable, n_{c} AS n_values, "
    + rounded_mean_sql('s_{c}', 'n_{c}') + " AS mean FROM sums WHERE kind = '{kind}'")}"""


TAIL_MEANS_SQL = _means_sql("rn <= 12")
HISTORY_MEANS_SQL = _means_sql("true")

BATTERY_LEVELS_SQL = f"""{BASE_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY sensor_name ORDER BY seq) AS pos,
                  row_number() OVER (PARTITION BY sensor_name ORDER BY ts_ms DESC, seq DESC) AS rn,
                  count(*) OVER (PARTITION BY sensor_name) AS readings FROM named)
SELECT sensor_name,
       max(CASE WHEN pos = 2 THEN power END) AS battery_second,
       max(CASE WHEN rn = 1 THEN power END) AS battery_latest,
       max(readings) AS readings
FROM ranked GROUP BY sensor_name"""

KIND_COUNTS_SQL = """
SELECT count_if(contains(sensor_name, 'kasoku')) AS accel,
       count_if(NOT contains(sensor_name, 'kasoku') AND contains(sensor_name, 'onsitu')) AS climate,
       count_if(NOT contains(sensor_name, 'kasoku') AND NOT contains(sensor_name, 'onsitu')) AS unknown
FROM sensor_registry"""
