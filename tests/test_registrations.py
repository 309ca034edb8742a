"""Names as they were: registration periods against a plain replay of the requests."""

from __future__ import annotations

import datetime as dt

from fleetlens.plans import registrations
from tests.builders import T0, message, write_tables
from tests.compare import assert_same_rows, duck


def at(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=T0 + 1000 * seconds)


def made_up_tables() -> dict:
    registry = [("Press", "kasoku_1", "A1"), ("Room", "onsitu_1", "B2")]
    adds = [(1, "New", "kasoku_2", "A1", at(10)), (3, "Again", "kasoku_1", "A1", at(30)), (4, "Refused", "kasoku_2", "B2", at(35)),
            (7, "Back", "kasoku_2", "B2", at(60.0005)), (8, "", "kasoku_3", "B2", at(61))]
    deletes = [(2, "kasoku_1", at(20)), (5, "kasoku_2", at(40)), (6, "unknown", at(50)), (9, "onsitu_1", at(70))]
    messages = [message(i, T0 + 5_000 * i, sid, 3000, X=i) for i in range(16) for sid in ("A1", "B2", "C3")]
    messages += [message(90, T0 + 20_000, "A1", 1, X=1)] * 2 + [message(91, T0 + 19_999, "A1", 1), message(92, T0 + 60_001, "B2", 1), message(93, "x", "A1", 1)]
    return dict(sensor_registry=registry, registry_adds=adds, registry_deletes=deletes, sensor_messages=messages)


def replay(tables: dict) -> list[tuple]:
    """(name, sid, from, to) of every registration, request by request."""
    open_now = {name: (name, sid, None) for _, name, sid in tables["sensor_registry"]}
    closed = []
    for request in sorted(tables["registry_adds"] + tables["registry_deletes"]):
        if len(request) == 5:
            _, display, name, sid, when = request
            if display and name and sid and name not in open_now:
                open_now[name] = (name, sid, when)
        elif request[1] in open_now:
            closed.append((*open_now.pop(request[1]), request[2]))
    return closed + [(*period, None) for period in open_now.values()]


def test_readings_keep_their_names(spark, scratch_dir):
    tables = made_up_tables()
    folder = write_tables(spark, f"{scratch_dir}/a", **tables)
    found = registrations.historical_named_readings(spark, folder, f"{scratch_dir}/periods")
    expected = []
    for seq, stamp, payload, _ in tables["sensor_messages"]:
        for name, sid, start, end in replay(tables):
            if sid == payload["Serial_ID"] and stamp.isdigit():
                moment = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=int(stamp))
                if (start is None or start <= moment) and (end is None or moment < end):
                    expected.append((name, seq, int(stamp)))
    assert sorted((r.sensor_name, r.seq, r.ts_ms) for r in found.collect()) == sorted(expected)


def test_reference_sql(spark, small_dir, odd_dir, scratch_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(registrations.historical_named_readings(spark, folder), duck(folder), registrations.HISTORICAL_NAMED_READINGS_SQL)
