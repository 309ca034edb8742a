"""Jobs over a sensor's own history, and alert volumes, against their definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import alerts
from fleetlens.sources.tables import read_thresholds
from tests.compare import duck

DAY = 86_400_000


def test_alert_sweep_counts_the_alerts_of_each_setting(spark, small_dir):
    swept = {(r.set_id, r["mode"]): (r.alerts, r.sensors) for r in alerts.alert_sweep(spark, small_dir).collect()}
    settings = sorted(r.set_id for r in read_thresholds(spark, small_dir).select("set_id").collect())
    assert sorted(swept) == sorted((s, m) for s in settings for m in ("per_channel", "reference"))
    for set_id in settings:
        for mode, job in (("reference", alerts.threshold_alerts), ("per_channel", alerts.threshold_alerts_per_channel)):
            one = job(spark, small_dir, set_id=set_id).agg(F.count("*"), F.count_distinct("sensor_name")).first()
            assert swept[set_id, mode] == tuple(one)
