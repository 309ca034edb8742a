"""The current-values table: each device's latest reading, kept by merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import work_path
from fleetlens.plans import inputs
from fleetlens.plans.reference_sql import READINGS_SQL
from fleetlens.sources.snapshots import newest_token, read_snapshot
from fleetlens.streaming.tables import CURRENT_FIELDS, CURRENT_VALUES, merge_current


def upsert_current_values(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge newly arrived readings into the current-values table and return it.

    The table's log keeps the latest arrival time (``received_at``) that has
    been merged.  A run merges all readings from that moment on in one batch;
    merging a reading twice changes nothing, so none is missed or counted double.
    """
    root = table_root or work_path(spark, "current_values", data_dir)
    readings = inputs.readings(spark, data_dir)
    merged_until = newest_token(spark, root)
    if merged_until:
        readings = readings.where(F.col("received_at") >= F.lit(merged_until).cast("timestamp"))
    latest = readings.agg(F.max("received_at").cast("string")).first()[0]
    if latest is not None:
        merge_current(spark, readings, root, latest)
    current = read_snapshot(spark, root, CURRENT_VALUES)
    if current is None:
        return spark.createDataFrame([], CURRENT_VALUES)
    return current.select(*CURRENT_FIELDS)


UPSERT_CURRENT_VALUES_SQL = f"""
SELECT sid, seq, ts_ms, ts, power, x, y, z, temp, humid FROM
  (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY ts_ms DESC, seq DESC) AS rn
   FROM ({READINGS_SQL}) WHERE sid IS NOT NULL)
WHERE rn = 1"""
