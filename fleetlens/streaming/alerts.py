"""Threshold alerts on the message stream.

On each refresh, every sensor's latest in-range reading is tested against
the thresholds and new alert messages are appended to the outbox.  The latest
reading and the in-range counts per sensor are streaming aggregation state,
so a reading that arrives late but is not the latest never raises an alert,
and a spike overtaken by a newer reading within one refresh is not seen
(the alert mail has always worked this way).  The outbox keeps each alert
once, so replayed micro-batches send nothing twice.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.ingest import readings_from_messages
from fleetlens.operators.naming import attach_sensors
from fleetlens.operators.ranges import filter_dates
from fleetlens.plans.alerts import (ALERT_COLUMNS, DEFAULT_RECIPIENTS, DEFAULT_SENDER,
                                    alert_messages, latest_channels, latest_summary, match_rules)
from fleetlens.sources.outbox import append_outbox
from fleetlens.streaming.sources import REFRESH, message_stream, start


def stream_alerts(spark: SparkSession, source_path: str, sensors: DataFrame, thresholds: DataFrame,
                  outbox_path: str, checkpoint_path: str, start_date=None, end_date=None,
                  mode: str = "reference", sender: str = DEFAULT_SENDER,
                  recipients: Iterable[str] = DEFAULT_RECIPIENTS, trigger: str | None = REFRESH,
                  available_now: bool = False, max_files: int | None = None) -> StreamingQuery:
    """Append alerts for each refreshed sensor's latest in-range reading."""
    named = attach_sensors(readings_from_messages(message_stream(spark, source_path, max_files)),
                           sensors)
    summary = latest_summary(filter_dates(named, start_date, end_date))
    recipients = list(recipients)

    def send(batch: DataFrame, batch_id: int) -> None:
        alerts = match_rules(latest_channels(batch), thresholds, mode).select(*ALERT_COLUMNS)
        append_outbox(batch.sparkSession, alert_messages(alerts, sender, recipients), outbox_path)

    writer = (summary.writeStream.outputMode("update").foreachBatch(send)
              .option("checkpointLocation", checkpoint_path))
    return start(writer, trigger, available_now)
