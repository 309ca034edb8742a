"""Threshold rules and breach tests.

Accelerometer axes breach when ``|value| > threshold`` (two-sided, strict);
climate channels when ``value >= threshold`` (upper side, inclusive).

Two rule sets decide which thresholds a sensor's latest values are tested
against:

* ``reference`` follows the alert mail as it has always been sent: every
  axis is tested against all three axis thresholds (the subject shows the Z
  threshold), and each climate breach is sent under both the ``_temp`` and
  the ``_humid`` label;
* ``per_channel`` tests each channel once, against its own threshold, under
  its own label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.kinds import ACCEL, ACCEL_CHANNELS, CLIMATE, CLIMATE_CHANNELS

# Sensor-key suffix per channel.
KEY_SUFFIX = {"x": "_X", "y": "_Y", "z": "_Z", "temp": "_temp", "humid": "_humid"}

DEFAULTS = {"x": 2.5, "y": 2.5, "z": 2.5, "temp": 20.0, "humid": 50.0}

RULE_COLUMNS = ("kind", "variable", "rule", "key_suffix")


def rule_rows(mode: str = "reference") -> list[tuple[str, str, str, str]]:
    """``(kind, variable, rule, key_suffix)``: test ``variable`` against the
    threshold of channel ``rule`` and label it with ``key_suffix``."""
    if mode == "reference":
        accel = [(ACCEL, a, r, KEY_SUFFIX[a]) for a in ACCEL_CHANNELS for r in ACCEL_CHANNELS]
        climate = [(CLIMATE, c, c, KEY_SUFFIX[s]) for s in CLIMATE_CHANNELS for c in CLIMATE_CHANNELS]
        return accel + climate
    if mode == "per_channel":
        return [(ACCEL, a, a, KEY_SUFFIX[a]) for a in ACCEL_CHANNELS] + \
               [(CLIMATE, c, c, KEY_SUFFIX[c]) for c in CLIMATE_CHANNELS]
    raise ValueError(f"unknown alert mode {mode!r}")


def rules_frame(spark: SparkSession, mode: str = "reference") -> DataFrame:
    """The rule set as a tiny DataFrame (at most nine rows)."""
    return spark.createDataFrame(rule_rows(mode), "kind string, variable string, rule string, "
                                                  "key_suffix string")


def threshold_long(thresholds: DataFrame) -> DataFrame:
    """Threshold settings as ``(set_id, channel, threshold)`` rows."""
    return thresholds.select(
        "set_id", F.inline(F.array(*[F.struct(F.lit(c).alias("channel"),
                                              F.col(c).cast("double").alias("threshold"))
                                     for c in (*ACCEL_CHANNELS, *CLIMATE_CHANNELS)])))


def accel_breach(value: Column, threshold: Column) -> Column:
    return F.abs(value) > threshold


def climate_breach(value: Column, threshold: Column) -> Column:
    return value >= threshold


def breaches(kind: Column, value: Column, threshold: Column) -> Column:
    """The breach test for a value of a channel of ``kind``; null value never breaches."""
    return F.coalesce(F.when(kind == ACCEL, accel_breach(value, threshold))
                      .when(kind == CLIMATE, climate_breach(value, threshold)), F.lit(False)) & value.isNotNull()
