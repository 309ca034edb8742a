"""Inputs shared by the jobs: readings and named readings of a data folder.

Jobs take the folder holding the raw tables.  By default readings are parsed
from the stored messages on the fly.  A deployment that keeps the readings
table written by :func:`fleetlens.plans.intake.ingest_messages` sets the
session option ``fleetlens.readings.table`` to its path: jobs then read the
parsed readings from there, and date ranges prune its event-date partitions
instead of scanning all messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.ingest import readings_from_messages
from fleetlens.operators.naming import attach_sensors, named_from_messages
from fleetlens.sources.readings_store import read_readings
from fleetlens.sources.tables import read_messages, read_registry_table, read_thresholds


READINGS_TABLE_OPTION = "fleetlens.readings.table"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the stored messages (with ``event_date`` when read from
    the stored readings table)."""
    stored = spark.conf.get(READINGS_TABLE_OPTION, None)
    if stored:
        return read_readings(spark, stored, "messages").drop("source")
    return readings_from_messages(read_messages(spark, data_dir))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registry_table(spark, data_dir)


def named_readings_of(spark: SparkSession, data_dir: str,
                      sensors: DataFrame | None = None) -> DataFrame:
    """Readings joined to the registry (or to ``sensors``, a chosen part of it)."""
    sensors = registry(spark, data_dir) if sensors is None else sensors
    if spark.conf.get(READINGS_TABLE_OPTION, None):
        return attach_sensors(readings(spark, data_dir), sensors)
    return named_from_messages(read_messages(spark, data_dir), sensors)


def threshold_set(spark: SparkSession, data_dir: str, set_id: int = 1) -> DataFrame:
    """The one stored threshold setting ``set_id`` (x, y, z, temp, humid)."""
    return read_thresholds(spark, data_dir).where(f"set_id = {int(set_id)}")
