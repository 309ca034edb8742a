"""Naming readings through the sensor registry.

The registry maps a device id (``sid``) to a unique sensor name and a display
name.  Matching is exact: case, spaces and Unicode all count, so a padded or
lower-cased id is an unregistered device.  One device may be registered under
several names; its readings then appear under each.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.kinds import kind_of

NAMED_COLUMNS = ("sensor_name", "sensor_display_name", "kind", "seq", "sid", "ts_ms", "ts",
                 "power", "x", "y", "z", "temp", "humid")


def with_kind(sensors: DataFrame) -> DataFrame:
    """Add ``kind`` ('accel', 'climate' or null) read from ``sensor_name``."""
    return sensors.withColumn("kind", kind_of(F.col("sensor_name")))


def select_sensors(sensors: DataFrame, names: Iterable[str] | DataFrame | None = None,
                   require: bool = False) -> DataFrame:
    """Keep the chosen sensors; ``None`` keeps all.

    Names not in the registry are ignored.  With ``require``, an empty list of
    names is an error (the panel needs at least one sensor).
    """
    if names is None:
        return sensors
    if isinstance(names, DataFrame):
        return sensors.join(names.select("sensor_name").distinct(), "sensor_name", "left_semi")
    names = list(names)
    if require and not names:
        raise ValueError("choose at least one sensor")
    return sensors.where(F.col("sensor_name").isin(names))


def attach_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings joined to every registry row with the same ``sid``.

    Unregistered and null ids drop out.  The registry is a dimension: the
    planner broadcasts it while its measured size is under the broadcast
    threshold and falls back to a shuffled join beyond it.
    """
    registry = with_kind(sensors.select("sensor_display_name", "sensor_name", "sid"))
    joined = readings.join(registry, "sid", "inner")
    extra = ["event_date"] if "event_date" in readings.columns else []
    return joined.select(*NAMED_COLUMNS, *extra)


def named_from_messages(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Named readings straight from stored messages, joined before parsing.

    The registry is matched on the raw device id first, so unregistered
    messages are never parsed, and a job that keeps one sensor kind parses
    only that kind's messages (the kind filter applies to the registry side
    of the join).
    """
    from fleetlens.operators.ingest import parse_readings

    registry = with_kind(sensors.select("sensor_display_name", "sensor_name", "sid")) \
        .withColumnRenamed("sid", "_sid")
    joined = messages.withColumn("_sid", F.col("payload.Serial_ID")).join(registry, "_sid")
    parsed = parse_readings(joined, F.col("seq"), F.col("timestamp"), F.col("payload"),
                            keep=["sensor_name", "sensor_display_name", "kind"])
    return parsed.where(F.col("ts_ms").isNotNull()).select(*NAMED_COLUMNS)
