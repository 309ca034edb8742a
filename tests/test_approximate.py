"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import math
from collections import defaultdict

from fleetlens.plans import inputs, intake


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1] <= got <= values[hi - 1]


def test_arrival_lag_quantiles(spark, medium_dir):
    rows = inputs.readings(spark, medium_dir).selectExpr(
        "sid", "unix_millis(received_at) - ts_ms AS d").where("sid IS NOT NULL").collect()
    delays = defaultdict(list)
    for r in rows:
        delays[r.sid].append(r.d)
    got = intake.arrival_lag_quantiles(spark, medium_dir).collect()
    assert {r.sid for r in got} == set(delays)
    for r in got:
        assert r.n == len(delays[r.sid])
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _within_rank(delays[r.sid], q, v), (r.sid, q)


def test_channel_quantiles(spark, medium_dir):
    named = inputs.named_readings_of(spark, medium_dir).where("kind IS NOT NULL").collect()
    values = defaultdict(list)
    for r in named:
        chans = ("x", "y", "z") if r.kind == "accel" else ("temp", "humid")
        for c in chans:
            if r[c] is not None:
                values[(r.sensor_name, c)].append(r[c])
    got = intake.channel_quantiles(spark, medium_dir).collect()
    assert {(r.sensor_name, r.variable) for r in got} == set(values)
    for r in got:
        vals = values[(r.sensor_name, r.variable)]
        assert r.n == len(vals)
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            assert _within_rank(vals, q, v)


def test_distinct_devices_daily(spark, medium_dir):
    exact = defaultdict(set)
    for r in inputs.readings(spark, medium_dir).selectExpr("to_date(ts) AS d", "sid").collect():
        exact[r.d]
        if r.sid is not None:
            exact[r.d].add(r.sid)
    got = {r.event_date: r.devices for r in intake.distinct_devices_daily(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for day, sids in exact.items():
        assert abs(got[day] - len(sids)) <= 0.02 * len(sids)


def test_gateway_line_quality_matches_strict_json(spark, medium_dir):
    import json
    import re
    from collections import Counter
    from fleetlens.sources.tables import read_lines

    def classify(body):
        try:
            obj = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            return None, None, "invalid"
        if not isinstance(obj, dict) or not isinstance(obj.get("payload"), dict):
            return None, None, "invalid"
        topic = obj.get("topic")
        fw = obj["payload"].get("fw")
        topic = None if topic is None else (topic if isinstance(topic, str) else json.dumps(topic))
        fw = None if fw is None else (fw if isinstance(fw, str) else json.dumps(fw))
        ts = obj.get("timestamp")
        text = None if ts is None else (ts if isinstance(ts, str) else json.dumps(ts))
        ok = text is not None and re.fullmatch(r"[+-]?[0-9]+", text.strip(" \t\n\r\f\x0b")) \
            and -2**63 <= int(text.strip(" \t\n\r\f\x0b")) < 2**63
        return topic, fw, "reading" if ok else "unreadable"

    want = Counter()
    for r in read_lines(spark, medium_dir).collect():
        topic, fw, kind = classify(r.body)
        want[(topic, fw, kind)] += 1
    got = Counter()
    for r in intake.gateway_line_quality(spark, medium_dir).collect():
        got[(r.topic, r.fw, "reading")] += r.readings
        got[(r.topic, r.fw, "invalid")] += r.invalid_json
        got[(r.topic, r.fw, "unreadable")] += r.unreadable_timestamp
    assert +got == +want
