"""Small data folders built by tests, in the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from fleetlens import schemas

T0 = 1675036800000  # 2023-01-30 00:00:00 UTC in epoch milliseconds


def message(seq, ts_ms, sid, power=None, received_at=None, **fields):
    """A stored message row; payload values are text, as devices send them."""
    payload = {name: None for name in schemas.PAYLOAD_FIELDS}
    payload["Serial_ID"] = sid
    payload["power"] = None if power is None else str(power)
    for key, value in fields.items():
        payload[key] = None if value is None else str(value)
    if received_at is None and isinstance(ts_ms, int):
        received_at = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ts_ms + 500)
    if received_at is None:
        received_at = dt.datetime(2023, 1, 30, tzinfo=dt.timezone.utc)
    return (seq, None if ts_ms is None else str(ts_ms), payload, received_at)


def write_tables(spark: SparkSession, root: str, **tables) -> str:
    """Write each ``name=rows`` as ``<root>/<name>.parquet`` with its schema."""
    os.makedirs(root, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def golden_tables():
    """The hand-worked fixture: an accelerometer, a climate sensor, a spare
    registration without readings and one unregistered device."""
    registry = [("Press A", "kasoku_1", "A1"), ("Room B", "onsitudo_1", "B2"), ("Spare", "kasoku_2", "C3")]
    messages = []
    for i in range(14):
        ts = T0 + 5000 * i + 999
        messages.append(message(i, ts, "A1", 3000 - i, X=i / 4, Y=-2.5, Z=1 - i / 4))
        messages.append(message(100 + i, ts, "B2", 2800 - i, temperature=7 + i, humidity=60 - i))
    messages.append(message(200, T0, "D4", 2500, X=9, Y=9, Z=9))
    thresholds = [(1, 2.5, 2.5, 2.5, 20.0, 50.0, "default"), (2, 3.5, 2.4, 2.0, 20.0, 50.0, "mixed axes")]
    lines = [(1, '{"timestamp": 1675036805999, "payload": {"Serial_ID": "A1", "power": 3000, "X": 0, "Y": "-2.5", "Z": "1.5"}}')]
    adds = [(1, "New", "kasoku_9", "Z9", dt.datetime(2023, 1, 30, tzinfo=dt.timezone.utc))]
    deletes = [(2, "kasoku_2", dt.datetime(2023, 1, 30, tzinfo=dt.timezone.utc))]
    return dict(sensor_registry=registry, sensor_messages=messages, threshold_sets=thresholds,
                message_lines=lines, registry_adds=adds, registry_deletes=deletes)
