"""Device text rules: numbers, epoch times, gateway JSON lines, number text."""

from __future__ import annotations

import json
import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.formatting import decimal_text
from fleetlens.functions.text import parse_epoch_ms, parse_number
from fleetlens.operators.ingest import parse_lines

_NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def expected_number(text):
    """The number rule stated directly: strip, match the ASCII grammar, finite."""
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\x0b")
    if not _NUMBER.fullmatch(s):
        return None
    value = float(s)
    return value if math.isfinite(value) else None


NUMBER_CASES = ["0", "", " ", "abc", "NaN", "nan", "Infinity", "-Infinity", "null", "-", "--", "1.2.3",
                " 0.351 ", "\t-0.416\n", "-1.170e+00", "7.700e-02", "１．０３４", "－０．７９３", "1e999",
                "-1e400", "1.", ".5", "+2", "1e5", "1E-3", "0x10", "1.5d", "2f", "1_000", "1 000", "e5", ".",
                "+", ".e1", "1.e2", "ERR:" + "F" * 2000, "3.0V", "0.0", "-0", None]


def test_number_rule(spark):
    df = spark.createDataFrame([(c,) for c in NUMBER_CASES], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    for text, value in zip(NUMBER_CASES, got):
        assert value == expected_number(text), text


EPOCH_CASES = ["1745460146865", " 1745460146865", "\t1745768792964\n", "+0", "-5", "N/A", "", None,
               "1743472667663.0", "2025-04-18T13:29:00Z", "99999999999999999999", "9223372036854775807",
               "12+3", "1744548862"]


def test_epoch_rule(spark):
    df = spark.createDataFrame([(c,) for c in EPOCH_CASES], "t string")
    got = [r.v for r in df.select(parse_epoch_ms(F.col("t")).alias("v")).collect()]
    for text, value in zip(EPOCH_CASES, got):
        s = None if text is None else text.strip(" \t\n\r\f\x0b")
        want = int(s) if s and re.fullmatch(r"[+-]?[0-9]+", s) and -2**63 <= int(s) < 2**63 else None
        assert value == want, text


# Gateway lines, made up for the test: valid, malformed and notice lines.
LINES = [
    '{"timestamp": 1675036805999, "payload": {"Serial_ID": "A1", "power": 3000, "X": 0}}',
    '{"timestamp": "1675036805999", "payload": {"Serial_ID": "A1", "X": "1.5"}, "rssi": -60}',
    '{"payload": {"Serial_ID": "A1"}, "timestamp": 1675036805999, "topic": "t"}',
    '{"timestamp": 1675036805999, "payload": {"X": 1}} trailing',
    '{"timestamp": 1675036805999, "payload": {"X": 1}}{"a": 1}',
    '{"timestamp": 1675036805999, "payload": {"X": 1},}',
    "{'timestamp': 1675036805999, 'payload': {'X': 1}}",
    '{"timestamp": 1675036805999, "payload": "text"}',
    '{"timestamp": 1675036805999, "payload": {"X": NaN}}',
    '{"timestamp": 1675036805999, "payload": {"X": 01}}',
    '{"timestamp": 1675036805999, "payload": {"X": 1}',
    '{"payload": {"X": 1}}',
    '{"timestamp": null, "payload": {"X": 1}}',
    '{"timestamp": "1675036805999.0", "payload": {"X": 1}}',
    '[1, 2]', 'GATEWAY RESTART code=70', '', '   ',
    '{"timestamp": "\\u0031675036805999", "payload": {"Serial_ID": "A\\u0042", "X": null}}',
    ' {"timestamp": 1675036805999, "payload": {}} ',
]


def expected_valid(body):
    try:
        obj = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False
    if not isinstance(obj, dict) or not isinstance(obj.get("payload"), dict) or obj.get("timestamp") is None:
        return False
    ts = obj["timestamp"]
    text = ts if isinstance(ts, str) else json.dumps(ts)
    return bool(re.fullmatch(r"[+-]?[0-9]+", text.strip(" \t\n\r\f\x0b")))


def test_line_validity(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(LINES)], "line_no long, body string")
    got = {r.line_no: r for r in parse_lines(df).collect()}
    for i, body in enumerate(LINES):
        assert got[i].valid == expected_valid(body), body
    assert got[18].sid == "AB" and got[18].ts_ms == 1675036805999 and got[18].x is None
    assert got[0].x == 0.0 and got[0].power == "3000"


@pytest.mark.parametrize("value, text", [(2.5, "2.5"), (20.0, "20.0"), (3.25, "3.25"), (0.0001, "0.0001"),
                                         (1e7, "10000000.0"), (-2.25, "-2.25"), (1.5e-7, "0.00000015"),
                                         (123456789.5, "123456789.5"), (0.0, "0.0"), (-0.001, "-0.001")])
def test_decimal_text(spark, value, text):
    assert spark.range(1).select(decimal_text(F.lit(value)).alias("t")).first().t == text


def test_items_from_json_files(spark, tmp_path):
    from fleetlens.operators.ingest import readings_from_messages
    from fleetlens.sources.tables import read_items
    # Made-up messages in two files: numbers bare or quoted, keys missing.
    (tmp_path / "a.json").write_text(
        '{"timestamp": 1675036805999, "payload": {"Serial_ID": "A1", "power": 3000, "X": 0, "Y": "-2.5", "Z": "1.5"}}\n')
    (tmp_path / "b.json").write_text(
        '{"timestamp": "1675036810000", "payload": {"Serial_ID": "B2", "power": "2800", "temperature": 20.0, "humidity": "50"}}\n'
        '{"timestamp": "N/A", "payload": {"Serial_ID": "B2"}}\n')
    rows = {r.sid: r for r in readings_from_messages(read_items(spark, str(tmp_path), "json")).collect()}
    assert set(rows) == {"A1", "B2"}
    assert (rows["A1"].x, rows["A1"].y, rows["A1"].z, rows["A1"].power) == (0.0, -2.5, 1.5, "3000")
    assert (rows["B2"].temp, rows["B2"].humid, rows["B2"].ts_ms) == (20.0, 50.0, 1675036810000)
    assert str(rows["A1"].ts) == "2023-01-30 00:00:05"


def test_decimal_text_has_the_fewest_digits(spark):
    rng = random.Random(6)
    values = [1e23, 2e-3, 1e22, 9.5e-322, 1.7976931348623157e308, -1e23, 0.1 + 0.2, 2.0 ** 70, 123456.789]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-30, 30) for _ in range(300)] + [round(rng.uniform(-99, 99), 3) for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", decimal_text(F.col("v")).alias("t")).collect():
        plain = format(Decimal(repr(r.v)), "f")
        assert r.t == (plain if "." in plain else plain + ".0")
