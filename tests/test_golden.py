"""Hand-worked fixture: panel, chart, report, export and alert values."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetlens.plans import alerts, panel, reports
from tests.builders import golden_tables, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, root, **golden_tables())


def test_panel_values(spark, golden):
    rows = {(r.sensor_name, r.variable): r for r in panel.sensor_panel(spark, golden).collect()}
    assert set(rows) == {("kasoku_1", "x"), ("kasoku_1", "y"), ("kasoku_1", "z"),
                         ("onsitudo_1", "temp"), ("onsitudo_1", "humid")}
    expected = {("kasoku_1", "x"): (3.25, 1.875), ("kasoku_1", "y"): (-2.5, -2.5),
                ("kasoku_1", "z"): (-2.25, -0.875), ("onsitudo_1", "temp"): (20.0, 13.5),
                ("onsitudo_1", "humid"): (47.0, 53.5)}
    for key, (current, mean) in expected.items():
        assert (rows[key].current, rows[key].mean) == (current, mean)
        assert rows[key].ts == dt.datetime(2023, 1, 30, 9, 1, 5)
    assert rows[("kasoku_1", "x")].battery == "2999"
    assert rows[("kasoku_1", "x")].title == "Press A : 電池残量:  2999"
    assert rows[("onsitudo_1", "temp")].battery == "2799"


def test_panel_rejects_empty_choice(spark, golden):
    with pytest.raises(ValueError):
        panel.sensor_panel(spark, golden, names=[])


def test_battery_levels(spark, golden):
    rows = {r.sensor_name: r for r in panel.battery_levels(spark, golden).collect()}
    assert (rows["kasoku_1"].battery_second, rows["kasoku_1"].battery_latest, rows["kasoku_1"].readings) == \
        ("2999", "2987", 14)


def test_chart_rows_and_guides(spark, golden):
    plain = panel.chart_series(spark, golden)
    assert plain.count() == 60
    guided = panel.chart_series(spark, golden, guides=["+ Threshold", "- Threshold"])
    assert guided.count() == 84
    assert max(r.ts for r in guided.collect()) == dt.datetime(2023, 1, 31, 0, 1, 5)
    levels = {r.variable: r.value for r in guided.where("variable like '%Threshold'").collect()}
    assert levels == {"+ Threshold": 0.8, "- Threshold": -0.8}


def test_report_and_export(spark, golden):
    day = "2023-01-30"
    report = reports.report_series(spark, golden, day, day, set_id=1)
    assert report.where("role = 'reading'").count() == 70
    assert report.where("role = 'threshold'").count() == 5
    export = reports.export_table(spark, golden, day, day).collect()
    assert len(export) == 28
    a1 = sorted((r for r in export if r.sensor_name == "kasoku_1"), key=lambda r: r.row_index)
    assert [r.row_index for r in a1] == list(range(14))
    assert (a1[0].time, a1[-1].time) == ("00:00:00", "00:01:05")
    assert a1[0].temp is None and a1[0].x == 0.0


@pytest.mark.parametrize("set_id, reference, per_channel", [(1, 5, 2), (2, 7, 3)])
def test_alert_counts(spark, golden, set_id, reference, per_channel):
    day = "2023-01-30"
    assert alerts.threshold_alerts(spark, golden, day, day, set_id).count() == reference
    assert alerts.threshold_alerts_per_channel(spark, golden, day, day, set_id).count() == per_channel


def test_alert_subject_text(spark, golden):
    day = "2023-01-30"
    rows = alerts.threshold_alerts(spark, golden, day, day, 1).where("variable = 'x'").collect()
    assert {r.subject for r in rows} == {"しきい値:kasoku_1_X 2.5を超える：3.25 が 2023-01-30 00:01:05 検出されました"}
    assert len({r.alert_id for r in rows}) == 3


def test_outbox_sends_once(spark, golden, tmp_path):
    day = "2023-01-30"
    path = os.path.join(str(tmp_path), "outbox")
    first = alerts.alert_outbox(spark, golden, day, day, outbox_path=path).count()
    second = alerts.alert_outbox(spark, golden, day, day, outbox_path=path).count()
    assert first == second == 5
    row = alerts.alert_outbox(spark, golden, day, day, recipients=["a@x", "b@x"], outbox_path=path).first()
    assert row.body == "Values exceeding the standard values are detected."


def test_bulk_registry_operators(spark):
    from fleetlens import schemas
    from fleetlens.operators.registry_requests import add_sensors, delete_sensors
    sensors = spark.createDataFrame([("A", "kasoku_1", "A1")], schemas.SENSOR_REGISTRY)
    # Made-up requests: an empty field, an existing name, a name repeated in the batch.
    new = spark.createDataFrame([(1, "", "kasoku_2", "B2"), (2, "X", "kasoku_1", "C3"),
                                 (3, "N", "kasoku_3", "D4"), (4, "M", "kasoku_3", "E5")],
                                "request_id long, sensor_display_name string, sensor_name string, sid string")
    registry, outcomes = add_sensors(sensors, new)
    assert {r.request_id: r.status for r in outcomes.collect()} == \
        {1: "empty_field", 2: "duplicate", 3: "added", 4: "duplicate"}
    assert sorted(r.sensor_name for r in registry.collect()) == ["kasoku_1", "kasoku_3"]
    gone = spark.createDataFrame([(5, "kasoku_1 "), (6, "kasoku_1"), (7, None)], "request_id long, sensor_name string")
    registry, outcomes = delete_sensors(registry, gone)
    assert {r.request_id: r.status for r in outcomes.collect()} == {5: "not_found", 6: "deleted", 7: "empty_field"}
    assert [r.sensor_name for r in registry.collect()] == ["kasoku_3"]
