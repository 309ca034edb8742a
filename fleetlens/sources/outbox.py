"""The alert outbox: an append-only Parquet table of alert messages.

Each message is stored once per ``alert_id``: appending filters out ids the
table already holds, so rerunning a job or replaying a stream batch sends
nothing twice.  A failed append leaves no partial files behind (Spark commits
the whole write or nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.sources.tables import read_if_present


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The outbox content; empty (with its columns) before the first append."""
    stored = read_if_present(spark, path, schemas.OUTBOX)
    return spark.createDataFrame([], schemas.OUTBOX) if stored is None else stored


def append_outbox(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Append messages whose alert_id is not yet in the outbox.

    The outbox only grows, so it is never shuffled whole: its ids are first
    reduced to those of this run's messages (a semi join against the run's
    ids, at most one per sensor and rule), and the anti join then runs
    against that small set.
    """
    batch = messages.dropDuplicates(["alert_id"])
    seen = (read_outbox(spark, path).select("alert_id")
            .join(batch.select("alert_id"), "alert_id", "left_semi"))
    fresh = batch.join(seen, "alert_id", "left_anti")
    fresh.select(*schemas.OUTBOX.fieldNames()).write.mode("append").parquet(path)
