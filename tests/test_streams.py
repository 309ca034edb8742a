"""Streams end equal to the batch jobs over the same rows, across a restart,
with late rows arriving in the second chunk."""

from __future__ import annotations

import os

import pytest

from fleetlens import schemas
from fleetlens.plans import panel, reports
from fleetlens.sources.outbox import read_outbox
from fleetlens.streaming import alerts as live_alerts
from fleetlens.streaming import panel as live_panel
from fleetlens.streaming import tables as live_tables
from tests.builders import T0, golden_tables, message, write_tables


def _chunks():
    """Golden messages in two arrival chunks; the second adds newer rows and
    late rows with old event times (made-up values)."""
    tables = golden_tables()
    first = tables["sensor_messages"][:20]
    second = tables["sensor_messages"][20:] + [
        message(300, T0 - 60_000, "A1", 2990, X=0.5, Y=0.5, Z=0.5),        # late, older than all
        message(301, T0 + 5000 * 20, "A1", 2980, X=4.0, Y=-1.0, Z=0.0),     # newest accel row
        message(302, T0 - 5000, "B2", 2795, temperature=30, humidity=10),  # late climate row
        message(303, None, "A1", 2980, X=1),                                # unreadable time
        message(304, T0 - 9000, "B2", 2795, temperature="1e305", humidity="0.0000001"),  # as huge and tiny as text allows
    ]
    return tables, first, second


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("streams"))
    tables, first, second = _chunks()
    all_rows = dict(tables, sensor_messages=first + second)
    data = write_tables(spark, os.path.join(root, "all"), **all_rows)
    return root, data, first, second


def _land(spark, rows, folder):
    spark.createDataFrame(rows, schemas.SENSOR_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def _drive(spark, landing, name, start):
    root, data, first, second = landing
    base = os.path.join(root, name)
    source = os.path.join(base, "landing")
    _land(spark, first, source)
    start(source, base).awaitTermination()
    _land(spark, second, source)
    start(source, base).awaitTermination()
    return base, data


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_panel_stream_equals_batch(spark, landing):
    registry = spark.read.parquet(os.path.join(landing[1], "sensor_registry.parquet"))
    base, data = _drive(spark, landing, "panel", lambda src, b: live_panel.stream_panel(
        spark, src, registry, f"{b}/table", f"{b}/cp", available_now=True, max_files=1))
    got = live_panel.read_panel(spark, f"{base}/table")
    assert _rows(got) == _rows(panel.sensor_panel(spark, data))


def test_repeated_batch_counts_once_and_new_checkpoint_starts_over(spark, landing, monkeypatch):
    registry = spark.read.parquet(os.path.join(landing[1], "sensor_registry.parquet"))
    commit, stopped = live_panel.TableSet.commit, []

    def stops_after_second(self, *args):
        version = commit(self, *args)
        if version.number == 2 and not stopped:
            stopped.append(True)
            raise RuntimeError("stopped for the test")
        return version

    def start(src, b):
        query = live_panel.stream_panel(spark, src, registry, f"{b}/table", f"{b}/cp", available_now=True)
        try:
            query.awaitTermination()
        except Exception:
            query = live_panel.stream_panel(spark, src, registry, f"{b}/table", f"{b}/cp", available_now=True)
        return query

    monkeypatch.setattr(live_panel.TableSet, "commit", stops_after_second)
    base, data = _drive(spark, landing, "panel-again", start)
    expected = _rows(panel.sensor_panel(spark, data))
    assert stopped and _rows(live_panel.read_panel(spark, f"{base}/table")) == expected
    live_panel.stream_panel(spark, f"{base}/landing", registry, f"{base}/table", f"{base}/other", available_now=True).awaitTermination()
    assert _rows(live_panel.read_panel(spark, f"{base}/table")) == expected


def test_chart_stream_equals_batch(spark, landing):
    registry = spark.read.parquet(os.path.join(landing[1], "sensor_registry.parquet"))
    guides = ["+ Threshold"]
    base, data = _drive(spark, landing, "chart", lambda src, b: live_panel.stream_chart_series(
        spark, src, registry, f"{b}/table", f"{b}/cp", guides=guides, available_now=True, max_files=1))
    assert _rows(live_panel.read_chart(spark, f"{base}/table")) == \
        _rows(panel.chart_series(spark, data, guides=guides))


def test_daily_stats_stream_equals_batch(spark, landing):
    registry = spark.read.parquet(os.path.join(landing[1], "sensor_registry.parquet"))
    base, data = _drive(spark, landing, "daily", lambda src, b: live_tables.stream_daily_stats(
        spark, src, registry, f"{b}/table", f"{b}/cp", available_now=True, max_files=1))
    assert _rows(live_tables.read_daily_stats(spark, f"{base}/table")) == \
        _rows(reports.daily_channel_stats(spark, data))
    # A stream that starts over on the kept table changes nothing.
    again = live_tables.stream_daily_stats(
        spark, f"{base}/landing", registry, f"{base}/table", f"{base}/cp-new", available_now=True, max_files=1)
    again.awaitTermination()
    assert _rows(live_tables.read_daily_stats(spark, f"{base}/table")) == \
        _rows(reports.daily_channel_stats(spark, data))


def test_alert_stream_sends_each_alert_once(spark, landing):
    registry = spark.read.parquet(os.path.join(landing[1], "sensor_registry.parquet"))
    thresholds = spark.read.parquet(os.path.join(landing[1], "threshold_sets.parquet")).where("set_id = 1")
    base, _ = _drive(spark, landing, "alerts", lambda src, b: live_alerts.stream_alerts(
        spark, src, registry, thresholds, f"{b}/outbox", f"{b}/cp", available_now=True, max_files=1))
    box = read_outbox(spark, f"{base}/outbox").collect()
    assert len(box) == len({r.alert_id for r in box}) > 0
    # The newest accel reading (x = 4.0) was tested on the last refresh.
    assert any("kasoku_1_X" in r.subject and "4.0" in r.subject for r in box)
