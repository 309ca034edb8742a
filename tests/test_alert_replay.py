"""The alert history against a plain loop over all refreshes."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from fleetlens.operators.thresholds import rule_rows
from fleetlens.plans.alert_replay import alert_history
from fleetlens.plans.alerts import threshold_alerts
from tests.builders import T0, message, write_tables

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
THRESHOLDS = {"x": 2.5, "y": 2.0, "z": 3.0, "temp": 20.0, "humid": 50.0}
KINDS = {"A1": ("kasoku_1", "accel", "xyz"), "B2": ("onsitu_1", "climate", ("temp", "humid"))}
FIELDS = {"x": "X", "y": "Y", "z": "Z", "temp": "temperature", "humid": "humidity"}


def made_up_messages() -> list[tuple]:
    """An hour around midnight with late, repeated and incomplete messages."""
    rng, rows = random.Random(4), []
    start = T0 + 86_400_000 - 1_800_000
    for seq in range(160):
        sid = rng.choice(["A1", "B2", "C3"])
        ms = start + rng.randrange(3_600_000)
        late = rng.choice([0, 0, 0, 400_000])
        values = {"X": rng.uniform(-4, 4), "Y": rng.uniform(-3, 3), "Z": 1} if sid != "B2" else {"temperature": rng.uniform(10, 25), "humidity": 55}
        if seq > 120 and rng.random() < 0.1:
            values.popitem()
        rows.append(message(seq, ms, sid, 1, received_at=EPOCH + dt.timedelta(milliseconds=ms + late), **values))
    on_time = message(900, start, "A1", 1, received_at=EPOCH + dt.timedelta(milliseconds=start), X=9, Y=0, Z=0)  # arrives at a refresh
    return rows + [on_time, rows[0], rows[5]]


def every_refresh(messages: list[tuple]) -> list[tuple]:
    refresh = min(m[3] for m in messages).replace(second=0, microsecond=0)
    sent, before, days = set(), set(), defaultdict(lambda: [0, 0, None, None])
    while refresh <= max(m[3] for m in messages) + dt.timedelta(seconds=60):
        now = set()
        for sid, (name, kind, channels) in KINDS.items():
            own = [(int(m[1]), m[0], m[2]) for m in messages if m[2]["Serial_ID"] == sid and m[3] <= refresh]
            if not own:
                continue
            ms, seq, last = max(own, key=lambda r: r[:2])
            complete = [c for c in channels if all(r[2][FIELDS[c]] is not None for r in own)]
            for _, variable, rule, suffix in (r for r in rule_rows() if r[0] == kind and r[1] in complete):
                value = float(last[FIELDS[variable]])
                if abs(value) > THRESHOLDS[rule] if kind == "accel" else value >= THRESHOLDS[rule]:
                    now.add((name + suffix, variable, rule, ms, seq))
        for key in {a[0] for a in now}:
            day = days[key, refresh.date()]
            new = [a for a in now - sent if a[0] == key]
            day[0] += len(new)
            day[1] += key not in {a[0] for a in before}
            if new:
                day[2], day[3] = day[2] or refresh, refresh
        sent, before, refresh = sent | now, now, refresh + dt.timedelta(seconds=30)
    return sorted((*key, *day) for key, day in days.items() if day[0])


def test_history_equals_a_loop_over_all_refreshes(spark, scratch_dir):
    messages = made_up_messages()
    folder = write_tables(spark, f"{scratch_dir}/a", sensor_messages=messages, sensor_registry=[(n, n, s) for s, (n, _, _) in KINDS.items()] + [("C", "other", "C3")],
                          threshold_sets=[(1, *THRESHOLDS.values(), "made up")])
    expected = every_refresh(messages)
    found = alert_history(spark, folder).selectExpr("sensor_key", "sent_date", "alerts", "episodes", "unix_seconds(first_sent)", "unix_seconds(last_sent)").collect()
    assert sorted(map(tuple, found)) == [(*r[:4], r[4].timestamp(), r[5].timestamp()) for r in expected]
    assert len({r[1] for r in expected}) == 2 and max(r[3] for r in expected) > 2


def test_last_refresh_gives_the_current_alerts(spark, small_dir):
    """Every alert of the present state has been sent at some time."""
    history = {r.sensor_key: r.alerts for r in alert_history(spark, small_dir).groupBy("sensor_key").sum("alerts").withColumnRenamed("sum(alerts)", "alerts").collect()}
    for row in threshold_alerts(spark, small_dir).groupBy("sensor_key").count().collect():
        assert history[row.sensor_key] >= row["count"]
