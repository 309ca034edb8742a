"""Second runs on kept tables, extreme values and outputs that outlive a session."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from fleetlens.config import OUTPUTS_DIR, work_path
from fleetlens.plans import current, intake, panel, registry, reports
from fleetlens.sources.outbox import read_outbox
from fleetlens.sources.readings_store import read_readings
from tests.builders import T0, golden_tables, message, write_tables


def test_one_huge_value_changes_only_its_own_mean(spark, scratch_dir):
    tables = golden_tables()
    before = {(r.sensor_name, r.variable): r["mean"] for r in panel.fleet_current_means(spark, write_tables(spark, f"{scratch_dir}/a", **tables)).collect()}
    tables["sensor_messages"].append(message(300, T0 + 1, "B2", 1, temperature="1e15", humidity=50))
    folder = write_tables(spark, f"{scratch_dir}/b", **tables)
    after = {(r.sensor_name, r.variable): r["mean"] for r in panel.fleet_current_means(spark, folder).collect()}
    changed = {k for k in before if before[k] != after[k]}
    assert ("onsitudo_1", "temp") in changed and all(k[0] == "onsitudo_1" for k in changed)
    assert after["onsitudo_1", "temp"] == pytest.approx(1e15 / 15, rel=1e-9)
    daily = reports.daily_channel_stats(spark, folder).where("sensor_name = 'onsitudo_1' and variable = 'temp'").first()
    assert daily.n_values == 15 and daily.mean_value == pytest.approx(1e15 / 15, rel=1e-9)


def test_new_arrivals_of_a_merged_week_count(spark, scratch_dir):
    tables, root = golden_tables(), f"{scratch_dir}/current"
    current.upsert_current_values(spark, write_tables(spark, f"{scratch_dir}/a", **tables), root)
    tables["sensor_messages"].append(message(300, T0 + 90_000, "A1", 1, X=7))
    found = current.upsert_current_values(spark, write_tables(spark, f"{scratch_dir}/b", **tables), root)
    assert found.where("sid = 'A1'").first().x == 7.0
    assert found.count() == 3


def test_dates_without_messages_are_emptied(spark, scratch_dir):
    tables, store = golden_tables(), f"{scratch_dir}/readings"
    tables["sensor_messages"].append(message(300, T0 + 5 * 86_400_000, "A1", 1, X=7))
    intake.ingest_messages(spark, write_tables(spark, f"{scratch_dir}/a", **tables), store, f"{scratch_dir}/q")
    tables["sensor_messages"].pop()
    folder, day = write_tables(spark, f"{scratch_dir}/b", **tables), dt.datetime.fromtimestamp(T0 / 1000 + 5 * 86_400, dt.timezone.utc).date()
    before = read_readings(spark, store, "messages").count()
    assert intake.rebuild_readings_range(spark, folder, day, day, store).count() == 0
    assert read_readings(spark, store, "messages").count() == before - 1
    tables["sensor_messages"] = tables["sensor_messages"][:1]
    assert intake.ingest_messages(spark, write_tables(spark, f"{scratch_dir}/c", **tables), store, f"{scratch_dir}/q").count() == 1


def test_default_outputs_are_the_same_in_every_application():
    session = SimpleNamespace(conf={OUTPUTS_DIR: "/shared/"})
    assert work_path(session, "outbox", "x").startswith("/shared/fleetlens/outbox/")


def test_a_missing_outbox_reads_as_empty(spark, scratch_dir):
    assert read_outbox(spark, f"{scratch_dir}/none").collect() == []
