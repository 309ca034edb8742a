"""The scheduled refresh: stored tables equal the batch jobs, also after a stopped run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.ingest import quarantine_from_messages, readings_from_messages
from fleetlens.plans import refresh
from fleetlens.plans.reports import daily_stats
from fleetlens.operators.naming import attach_sensors
from fleetlens.sources.readings_store import read_readings
from fleetlens.sources.tables import read_messages, read_registry_table
from fleetlens.streaming.tables import latest_per_device
from tests.compare import assert_same_rows, duck
from tests.builders import T0, golden_tables, message, write_tables

DAY = 86_400_000


def at(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)


def tables_over_four_days() -> dict:
    """Made-up messages: repeats, late and unreadable ones, a device without an id."""
    tables = golden_tables()
    tables["sensor_messages"] += [
        message(300, T0 + 2 * DAY, "A1", 2900, X=1, Y=0.00001, Z=1e10), message(301, T0 + 2 * DAY, "B2", 2700, temperature=3),
        message(302, T0 + 5_000, "A1", 1, received_at=at(T0 + 2 * DAY), X=9), message(303, T0 + 2 * DAY, None, 1, X=1),
        message(304, "soon", "A1", 1, received_at=at(T0 + 2 * DAY + 5)), message(305, None, "A1", 1, received_at=at(T0 + 3 * DAY)),
        message(306, T0 - 9 * DAY, "E5", 1, received_at=at(T0 + 3 * DAY), X=4), message(300, T0 + 2 * DAY, "A1", 2900, received_at=at(T0 + 3 * DAY), X=1, Y=0.00001, Z=1e10)]
    return tables


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def assert_equals_batch(spark, store, messages, sensors):
    readings = readings_from_messages(messages)
    assert rows(read_readings(spark, store.root, "messages").select(readings.columns)) == rows(readings)
    assert rows(store.read(refresh.QUARANTINE, schemas.QUARANTINE)) == rows(quarantine_from_messages(messages))
    assert rows(refresh.stored_current_values(store)) == rows(latest_per_device(readings))
    assert rows(refresh.stored_daily_stats(store, sensors)) == rows(daily_stats(attach_sensors(readings, sensors)))


def test_runs_follow_arrival_dates(spark, scratch_dir, monkeypatch):
    folder, path = write_tables(spark, f"{scratch_dir}/a", **tables_over_four_days()), f"{scratch_dir}/store"
    messages, sensors = read_messages(spark, folder), read_registry_table(spark, folder)
    store = refresh.refresh_store(spark, folder, path)

    real, seen = refresh.merge_summaries, []

    def stops_in_second_run(*args):
        seen.append(store.version().number)
        if len(seen) == 2:
            raise RuntimeError("stopped for the test")
        return real(*args)

    monkeypatch.setattr(refresh, "merge_summaries", stops_in_second_run)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        refresh.refresh_stored_tables(spark, folder, path)
    first_day = messages.where(messages.received_at < at(T0 + DAY))
    assert_equals_batch(spark, store, first_day, sensors)

    log = refresh.refresh_stored_tables(spark, folder, path)
    day = at(T0).date()
    assert rows(log) == rows(spark.createDataFrame([
        (day, 29, 29, 0, 1, 3), (day + dt.timedelta(days=2), 5, 4, 1, 2, 2), (day + dt.timedelta(days=3), 3, 2, 1, 2, 1)], refresh.LOG))
    assert_equals_batch(spark, store, messages, sensors)

    assert_same_rows(log, duck(folder), refresh.REFRESH_STORED_TABLES_SQL)

    number = store.version().number
    assert rows(refresh.refresh_stored_tables(spark, folder, path)) == rows(log)
    assert store.version().number == number


def test_one_run_and_compaction_give_the_same_tables(spark, scratch_dir, monkeypatch):
    folder = write_tables(spark, f"{scratch_dir}/a", **tables_over_four_days())
    messages, sensors = read_messages(spark, folder), read_registry_table(spark, folder)
    store = refresh.refresh_store(spark, folder, f"{scratch_dir}/one")
    refresh.take_in(store, messages, None)
    assert_equals_batch(spark, store, messages, sensors)

    monkeypatch.setattr(refresh, "MOST_FOLDERS", 1)
    store = refresh.refresh_store(spark, folder, f"{scratch_dir}/many")
    refresh.refresh_stored_tables(spark, folder, store.root)
    parts = [(p.table, p.day) for p in store.version().parts]
    assert len(parts) == len(set(parts))
    assert_equals_batch(spark, store, messages, sensors)


def test_each_run_reads_files_of_its_own(spark, scratch_dir, monkeypatch):
    folder = write_tables(spark, f"{scratch_dir}/a", **tables_over_four_days())
    real, files = refresh.take_in, []

    def noted(store, messages, run_date):
        files.append({name for (name,) in messages.select(F.input_file_name()).distinct().collect()})
        return real(store, messages, run_date)

    monkeypatch.setattr(refresh, "take_in", noted)
    refresh.refresh_stored_tables(spark, folder, f"{scratch_dir}/store")
    assert len(files) == 3 and len(set().union(*files)) == sum(map(len, files))


def test_no_messages(spark, scratch_dir):
    folder = write_tables(spark, f"{scratch_dir}/a", **{**golden_tables(), "sensor_messages": []})
    assert refresh.refresh_stored_tables(spark, folder, f"{scratch_dir}/store").collect() == []
