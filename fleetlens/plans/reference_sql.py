"""DuckDB building blocks for the reference SQL of each job.

The reference SQL states, over the raw tables registered as views under their
own names, what each job returns; tests run it in DuckDB and compare.  These
pieces are the shared parts: the readings view and the exact rounded mean.
"""

_EDGE = r"'^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$'"
_NUMBER = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def number_sql(text: str) -> str:
    """A text expression read as a finite ASCII decimal number, else NULL."""
    s = f"regexp_replace({text}, {_EDGE}, '', 'g')"
    v = f"CASE WHEN regexp_full_match({s}, {_NUMBER}) THEN TRY_CAST({s} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _number(field: str) -> str:
    return number_sql(f"payload.{field}")


def epoch_sql(text: str) -> str:
    """A text expression read as a signed integer epoch, else NULL."""
    s = f"regexp_replace({text}, {_EDGE}, '', 'g')"
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def event_time_sql(ts_ms: str) -> str:
    return (f"CASE WHEN floor({ts_ms} / 1000.0) BETWEEN -62135596800 AND 253402300799 "
            f"THEN make_timestamp(CAST(floor({ts_ms} / 1000.0) AS BIGINT) * 1000000) END")


_TS_MS = epoch_sql("timestamp")

# Every stored message with its parsed fields (ts_ms null when unreadable).
FLAT_MESSAGES_SQL = f"""
SELECT seq, payload.Serial_ID AS sid, ts_ms,
       {event_time_sql('ts_ms')} AS ts,
       payload.power AS power,
       {_number('X')} AS x, {_number('Y')} AS y, {_number('Z')} AS z,
       {_number('temperature')} AS temp, {_number('humidity')} AS humid,
       received_at, timestamp AS raw_timestamp
FROM (SELECT *, {_TS_MS} AS ts_ms FROM sensor_messages)
"""

READINGS_SQL = f"""
SELECT seq, sid, ts_ms, ts, power, x, y, z, temp, humid, received_at
FROM ({FLAT_MESSAGES_SQL}) WHERE ts_ms IS NOT NULL
"""

KIND_SQL = ("CASE WHEN contains(sensor_name, 'kasoku') THEN 'accel' "
            "WHEN contains(sensor_name, 'onsitu') THEN 'climate' END")

NAMED_SQL = f"""
SELECT g.sensor_name, g.sensor_display_name, {KIND_SQL} AS kind,
       r.seq, r.sid, r.ts_ms, r.ts, r.power, r.x, r.y, r.z, r.temp, r.humid
FROM ({READINGS_SQL}) r JOIN sensor_registry g ON r.sid = g.sid
"""

# WITH-clause defining ``readings`` and ``named`` for the job queries.
BASE_CTE = f"WITH readings AS ({READINGS_SQL}), named AS ({NAMED_SQL})"


def rounded_mean_sql(total: str, count: str) -> str:
    """Exact mean of micro-unit sum ``total`` over ``count``, half-even at 4 places."""
    d = f"(CAST({count} AS HUGEINT) * 100)"
    q0 = f"({total} // {d})"
    r0 = f"({total} - {q0} * {d})"
    q = f"(CASE WHEN {r0} < 0 THEN {q0} - 1 ELSE {q0} END)"
    r = f"(CASE WHEN {r0} < 0 THEN {r0} + {d} ELSE {r0} END)"
    bump = f"(CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 <> 0) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {count} > 0 THEN CAST({q} + {bump} AS DOUBLE) / 10000.0 END)"


def micro_sum_sql(value: str) -> str:
    return f"sum(CAST(round({value} * 1000000.0) AS HUGEINT))"


def exact_mean_sql(total: str, count: str) -> str:
    return f"(CASE WHEN {count} > 0 THEN CAST({total} AS DOUBLE) / CAST({count} * 1000000 AS DOUBLE) END)"


def in_range_sql(ts: str = "ts", start_var: str = "range_start", end_var: str = "range_end") -> str:
    """The inclusive report range; a range bound left unset leaves that side open.

    Bounds come from DuckDB variables (``SET VARIABLE range_start = DATE '...'``).
    """
    return (f"({ts} IS NOT NULL AND (getvariable('{start_var}') IS NULL OR "
            f"{ts} >= CAST(getvariable('{start_var}') AS TIMESTAMP)) AND "
            f"(getvariable('{end_var}') IS NULL OR "
            f"{ts} <= CAST(getvariable('{end_var}') AS TIMESTAMP) + INTERVAL 1 DAY))")
