"""Wide readings to long series, per-channel aggregates to per-channel rows."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.kinds import ACCEL, ACCEL_CHANNELS, CLIMATE_CHANNELS, channel_belongs
from fleetlens.schemas import CHANNELS

# Guide lines drawn on accelerometer charts, with their constant levels.
GUIDES = {"+ Threshold": 0.8, "- Threshold": -0.8}


def chosen_channels(channels: Iterable[str] | None) -> list[str]:
    """The channel subset to keep; unknown names are ignored."""
    if channels is None:
        return list(CHANNELS)
    wanted = set(channels)
    return [c for c in CHANNELS if c in wanted]


def to_long(df: DataFrame, ids: Sequence[str], channels: Sequence[str] | None = None,
            kind_col: str | None = "kind") -> DataFrame:
    """Melt channel columns into ``(variable, value)`` rows, keeping nulls.

    With ``kind_col``, only the channels of each row's kind are emitted.
    """
    chans = list(channels) if channels is not None else list(CHANNELS)
    if not chans:
        return df.select(*ids, F.lit(None).cast("string").alias("variable"),
                         F.lit(None).cast("double").alias("value")).where(F.lit(False))
    long = df.unpivot(list(ids), chans, "variable", "value")
    if kind_col:
        long = long.where(channel_belongs(F.col(kind_col), F.col("variable")))
    return long


def guide_rows(df: DataFrame, ids: Sequence[str], guides: Iterable[str] = (),
               kind_col: str = "kind") -> DataFrame | None:
    """Constant guide series for accelerometer rows (one row per guide and row)."""
    chosen = [g for g in GUIDES if g in set(guides)]
    if not chosen:
        return None
    options = F.array(*[F.struct(F.lit(g).alias("variable"), F.lit(GUIDES[g]).alias("value"))
                        for g in chosen])
    return (df.where(F.col(kind_col) == ACCEL)
            .select(*ids, F.inline(options)))


def channel_rows(df: DataFrame, ids: Sequence[str], fields: dict[str, str],
                 kind_col: str = "kind") -> DataFrame:
    """Per-channel columns named ``<field>_<channel>`` into one row per channel.

    ``fields`` maps output column -> field prefix, e.g. ``{"n": "n"}`` turns
    ``n_x``, ``n_y`` ... into rows with a column ``n``.  Only channels of the
    row's kind are kept.
    """
    entries = []
    for chan in (*ACCEL_CHANNELS, *CLIMATE_CHANNELS):
        entries.append(F.struct(F.lit(chan).alias("variable"),
                                *[F.col(f"{prefix}_{chan}").alias(out)
                                  for out, prefix in fields.items()]))
    exploded = df.select(*ids, F.inline(F.array(*entries)))
    return exploded.where(channel_belongs(F.col(kind_col), F.col("variable")))


def per_channel(agg: callable, prefix: str, channels: Sequence[str] = CHANNELS) -> list[Column]:
    """``agg(col(c)).alias(prefix_c)`` for each channel."""
    return [agg(F.col(c)).alias(f"{prefix}_{c}") for c in channels]
