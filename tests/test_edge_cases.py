"""One small built case per documented behaviour of the jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.plans import alerts, panel, reports
from tests.builders import T0, message, write_tables

HOUR = 3_600_000


@pytest.fixture
def build(spark, tmp_path):
    counter = iter(range(1000))

    def make(registry, messages, thresholds=None):
        root = str(tmp_path / f"case{next(counter)}")
        return write_tables(spark, root, sensor_registry=registry, sensor_messages=messages,
                            threshold_sets=thresholds or [(1, 2.5, 2.5, 2.5, 20.0, 50.0, "default")])
    return make


def test_ids_match_exactly_and_shared_ids_name_twice(spark, build):
    registry = [("P", "kasoku_a", "a1n"), ("Q", "kasoku_b", "123"), ("R", "kasoku_c", "123")]
    msgs = [message(1, T0, "a1n", 3000, X=1, Y=1, Z=1), message(2, T0, "123", 3000, X=2, Y=2, Z=2),
            message(3, T0, "A1N", 3000, X=3, Y=3, Z=3), message(4, T0, "123 ", 3000, X=4, Y=4, Z=4)]
    named = panel.named_readings(spark, build(registry, msgs)).collect()
    assert sorted((r.sensor_name, r.seq) for r in named) == [("kasoku_a", 1), ("kasoku_b", 2), ("kasoku_c", 2)]


def test_kind_from_name(spark, build):
    registry = [("A", "onsitu_1", "A"), ("B", "kasoku_onsitu", "B"), ("C", "other_1", "C"), ("D", "Kasoku_2", "D")]
    kinds = {r.sensor_name: r.kind for r in panel.latest_reading(spark, build(registry, [
        message(i, T0, sid, 3000, X=1) for i, sid in enumerate("ABCD")])).collect()}
    assert kinds == {"onsitu_1": "climate", "kasoku_onsitu": "accel", "other_1": None, "Kasoku_2": None}


def test_tail_is_a_row_count_and_ties_break_by_seq(spark, build):
    msgs = [message(i, T0 + HOUR * i, "A", 3000, X=i, Y=0, Z=0) for i in range(13)]
    msgs.append(message(50, T0 + HOUR * 12 + 400, "A", 3000, X=100, Y=0, Z=0))  # same second, later seq
    data = build([("A", "kasoku_1", "A")], msgs)
    rows = {r.variable: r for r in panel.fleet_current_means(spark, data).collect()}
    assert rows["x"].current == 100.0
    # The last 12 rows by (ts_ms, seq): x = 2..12 and 100.
    assert rows["x"].mean == round((sum(range(2, 13)) + 100) / 12, 4)


def test_single_reading_has_no_battery(spark, build):
    data = build([("A", "kasoku_1", "A"), ("B", "onsitu_1", "B")],
                 [message(1, T0, "A", 3000, X=1, Y=1, Z=1),
                  message(2, T0, "B", 2000, temperature=1, humidity=2),
                  message(3, T0 + 5000, "B", 1999, temperature=1, humidity=2)])
    rows = {r.sensor_name: r for r in panel.sensor_panel(spark, data).collect()}
    assert rows["kasoku_1"].battery is None and rows["kasoku_1"].title == "A : 電池残量:  "
    assert rows["onsitu_1"].battery == "1999"


def test_guides_once_per_sensor_and_reading(spark, build):
    data = build([("A", "kasoku_1", "A"), ("B", "kasoku_2", "B")],
                 [message(i, T0 + 5000 * i, sid, 3000, X=1, Y=1, Z=1) for i in range(3) for sid in "AB"])
    rows = panel.chart_series(spark, data, guides=["+ Threshold", "- Threshold"]).collect()
    per_sensor = {}
    for r in rows:
        per_sensor.setdefault(r.sensor_name, set()).add(r.variable)
    assert per_sensor == {s: {"x", "y", "z", "+ Threshold", "- Threshold"} for s in ("kasoku_1", "kasoku_2")}
    assert len(rows) == 2 * 3 * 5


def test_missing_value_blanks_the_channel_not_the_row(spark, build):
    msgs = [message(i, T0 + 5000 * i, "A", 3000, X=i, Y=i, Z=None if i == 1 else i) for i in range(4)]
    data = build([("A", "kasoku_1", "A")], msgs)
    export = reports.export_table(spark, data).collect()
    assert len(export) == 4 and {r.z for r in export} == {None} and {r.x for r in export} == {0.0, 1.0, 2.0, 3.0}
    series = reports.report_series(spark, data).collect()
    assert {r.variable for r in series} == {"x", "y"}


def test_climate_breach_goes_out_under_both_labels(spark, build):
    data = build([("A", "onsitu_temp_room", "A")], [message(1, T0, "A", 3000, temperature=10, humidity=70)])
    rows = alerts.threshold_alerts(spark, data).collect()
    assert sorted(r.sensor_key for r in rows) == ["onsitu_temp_room_humid", "onsitu_temp_room_temp"]
    assert {r.variable for r in rows} == {"humid"}
    per_channel = alerts.threshold_alerts_per_channel(spark, data).collect()
    assert [(r.sensor_key, r.variable) for r in per_channel] == [("onsitu_temp_room_humid", "humid")]


def test_sensor_without_rows_in_range_gives_nothing(spark, build):
    data = build([("A", "kasoku_1", "A"), ("B", "kasoku_2", "B")],
                 [message(1, T0, "A", 3000, X=1, Y=1, Z=1)])
    assert {r.sensor_name for r in reports.export_table(spark, data).collect()} == {"kasoku_1"}
    day = "2023-01-30"
    assert reports.report_series(spark, data, day, day, set_id=1).where("sensor_name = 'kasoku_2'").count() == 0


def test_late_row_changes_history_mean_not_current(spark, build):
    msgs = [message(i, T0 + 5000 * i, "B", 3000, temperature=10, humidity=50) for i in range(3)]
    data = build([("B", "onsitu_1", "B")], msgs)
    before = {r.variable: r for r in panel.fleet_current_means(spark, data).collect()}
    late = msgs + [message(99, T0 - 5000, "B", 3000, temperature=40, humidity=50)]
    after = {r.variable: r for r in panel.fleet_current_means(spark, build([("B", "onsitu_1", "B")], late)).collect()}
    assert after["temp"].current == before["temp"].current == 10.0
    assert (before["temp"].mean, after["temp"].mean) == (10.0, 17.5)
    assert after["temp"].ts == dt.datetime(2023, 1, 30, 9, 0, 10)


def test_partitioning_changes_nothing(spark, small_dir):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(tuple(r) for r in panel.sensor_panel(spark, small_dir).collect()))
            results.append(sorted(tuple(r) for r in reports.export_table(spark, small_dir).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[2] and results[1] == results[3]
