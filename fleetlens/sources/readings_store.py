"""The stored readings table.

Readings are kept as Parquet by source (``messages`` for the device store,
``lines`` for gateway text lines) and event date, as tables of a
:class:`~fleetlens.sources.table_set.TableSet`.  A write replaces all dates of
its range at once, also those for which it holds no rows; other dates keep their
files, and a write that stops midway changes nothing.  Each date is read from its
current folder alone, however often the table was rebuilt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.time import event_date
from fleetlens.sources.table_set import NO_DATE, Part, TableSet

DATED = T.StructType([*schemas.READINGS.fields, T.StructField("event_date", T.DateType())])
SOURCES = ("messages", "lines")


def is_stored(spark: SparkSession, path: str, source: str) -> bool:
    """Whether ``source`` has ever been written."""
    return source in TableSet(spark, path).version().notes.get("sources", [])


def date_range(day: Column, first: dt.date | None, last: dt.date | None) -> Column:
    """Whether ``day`` lies in first..last; a bound of None leaves its side open."""
    inside = F.lit(True)
    if first is not None:
        inside = inside & (day >= F.lit(first))
    if last is not None:
        inside = inside & (day <= F.lit(last))
    return inside


def _in_range(part: Part, first: dt.date | None, last: dt.date | None) -> bool:
    if part.day in (None, NO_DATE):
        return first is None and last is None
    return (first is None or part.day >= first.isoformat()) and (last is None or part.day <= last.isoformat())


def write_readings(readings: DataFrame, path: str, source: str,
                   first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Replace the event dates first..last of ``source`` (default: all) by ``readings``.

    Rows are rebalanced by event date (adaptive execution splits a heavy date
    over several tasks and merges light ones) and sorted by device and time
    inside each file, which keeps files few and makes device filters skip
    row groups.
    """
    tables = TableSet(readings.sparkSession, path)
    base, run = tables.version(), tables.new_run()
    staged = (readings.select(*schemas.READINGS.fieldNames())
              .withColumn("event_date", event_date(F.col("ts")))
              .where(date_range(F.col("event_date"), first, last)))
    (staged.hint("rebalance", "event_date")
     .sortWithinPartitions("event_date", "sid", "ts_ms")
     .write.partitionBy("event_date").parquet(f"{run}/table={source}"))
    notes = {**base.notes, "sources": sorted({*base.notes.get("sources", []), source})}
    tables.commit(run, base, lambda p: p.table == source and _in_range(p, first, last), notes)


def read_readings(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """The stored readings (with ``source`` and ``event_date``); empty if none."""
    tables = TableSet(spark, path)
    version, found = tables.version(), None
    for name in [source] if source else SOURCES:
        rows = tables.read(name, DATED, version).withColumn("source", F.lit(name))
        found = rows if found is None else found.unionByName(rows)
    return found
