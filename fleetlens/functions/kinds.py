"""Sensor kinds and their channels.

A sensor's kind is not stored; it is read from its registered name.  The
markers are Japanese: *kasoku* (acceleration) and *onsitu*/*onsitudo*
(temperature and humidity, called "climate" here).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCEL = "accel"
CLIMATE = "climate"

# Name markers, matched case-sensitively; the acceleration marker wins when a
# name carries both.
ACCEL_MARKER = "kasoku"
CLIMATE_MARKER = "onsitu"

ACCEL_CHANNELS = ("x", "y", "z")
CLIMATE_CHANNELS = ("temp", "humid")
KIND_CHANNELS = {ACCEL: ACCEL_CHANNELS, CLIMATE: CLIMATE_CHANNELS}


def kind_of(sensor_name: Column) -> Column:
    """'accel', 'climate' or null, from the registered name."""
    return (F.when(sensor_name.contains(ACCEL_MARKER), F.lit(ACCEL))
            .when(sensor_name.contains(CLIMATE_MARKER), F.lit(CLIMATE)))


def channel_belongs(kind: Column, variable: Column) -> Column:
    """True where ``variable`` is a channel of ``kind``."""
    return (((kind == ACCEL) & variable.isin(*ACCEL_CHANNELS))
            | ((kind == CLIMATE) & variable.isin(*CLIMATE_CHANNELS)))
