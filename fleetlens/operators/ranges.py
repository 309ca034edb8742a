"""Date ranges for reports and alerts.

A report keeps ``start 00:00:00 <= ts <= (end + 1 day) 00:00:00`` (both ends
inclusive, so the first second of the next day is in).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import as_date, in_date_range, in_date_range_ms


def filter_dates(df: DataFrame, start=None, end=None, ts_col: str = "ts") -> DataFrame:
    """Rows whose ``ts`` falls in the inclusive report range.

    Readings are filtered on ``ts_ms`` (same rows, cheaper test); a stored
    readings table also gets a predicate on its ``event_date`` partitions,
    so only the dates in range are read.
    """
    if ts_col == "ts" and "ts_ms" in df.columns:
        out = df.where(in_date_range_ms(F.col("ts_ms"), start, end))
    else:
        out = df.where(in_date_range(F.col(ts_col), start, end))
    if "event_date" in df.columns:
        if start is not None:
            out = out.where(F.col("event_date") >= F.lit(as_date(start)))
        if end is not None:
            out = out.where(F.col("event_date") <= F.lit(as_date(end) + dt.timedelta(days=1)))
    return out
