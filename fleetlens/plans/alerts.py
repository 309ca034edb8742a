"""Threshold alerts, breach reports and the alert outbox.

Alerts test each registered sensor's latest in-range reading against one
stored threshold setting.  Breach reports test every in-range reading.  The
outbox keeps each alert message once, however often a job is rerun.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import work_path
from fleetlens.functions.formatting import ALERT_BODY, alert_subject, stable_id
from fleetlens.operators.ranking import ORDER
from fleetlens.operators.reshape import channel_rows, to_long
from fleetlens.operators.thresholds import breaches, rules_frame, threshold_long
from fleetlens.plans import inputs
from fleetlens.plans.reports import in_range_named
from fleetlens.plans.reference_sql import BASE_CTE, in_range_sql
from fleetlens.schemas import CHANNELS
from fleetlens.sources.outbox import append_outbox, read_outbox

ALERT_COLUMNS = ("alert_id", "sensor_name", "sensor_key", "variable", "rule", "ts", "value",
                 "threshold", "shown_threshold", "subject")

DEFAULT_SENDER = "sensor-alerts@example.com"
DEFAULT_RECIPIENTS = ("operations@example.com",)


def latest_summary(in_range: DataFrame) -> DataFrame:
    """Per sensor of known kind: its last in-range row and in-range counts.

    One aggregate that combines partially before the shuffle; streams keep
    it as state to follow the latest in-range reading across refreshes.
    """
    known = in_range.where(F.col("kind").isNotNull())
    return known.groupBy("sensor_name", "kind").agg(
        F.max_by(F.struct("seq", "ts_ms", "ts", *CHANNELS), F.struct(*ORDER)).alias("last"),
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(c)).alias(f"n_{c}") for c in CHANNELS])


def latest_channels(summary: DataFrame) -> DataFrame:
    """The latest row as one row per channel of the kind, with ``complete``
    (no in-range row of the sensor lacks the channel)."""
    wide = summary.select(
        "sensor_name", "kind", "last.seq", "last.ts_ms", "last.ts",
        *[F.col(f"last.{c}").alias(f"value_{c}") for c in CHANNELS],
        *[(F.col(f"n_{c}") == F.col("rows")).alias(f"complete_{c}") for c in CHANNELS])
    return channel_rows(wide, ["sensor_name", "kind", "seq", "ts_ms", "ts"],
                        {"value": "value", "complete": "complete"})


def latest_in_range(in_range: DataFrame) -> DataFrame:
    """Per sensor of known kind: its last in-range row, one row per channel.

    Columns: sensor_name, kind, seq, ts_ms, ts, variable, value, complete.
    """
    return latest_channels(latest_summary(in_range))


def match_rules(latest: DataFrame, thresholds: DataFrame, mode: str = "reference", keep: Sequence[str] = ()) -> DataFrame:
    """Pair latest channel values with the rules that apply and keep breaches.

    ``thresholds`` holds one or more settings (set_id, x, y, z, temp, humid);
    the result carries ``set_id`` and the ``keep`` columns of ``latest``.  Rules and settings are tiny tables joined
    by equality on kind, channel and rule channel.
    """
    spark = latest.sparkSession
    # Rules (at most nine rows) and threshold settings (a handful, not
    # growing with the readings) are broadcast.
    rules = F.broadcast(rules_frame(spark, mode))
    limits = F.broadcast(threshold_long(thresholds).withColumnRenamed("channel", "rule"))
    shown = F.broadcast(threshold_long(thresholds).where(F.col("channel") == "z")
                        .select("set_id", F.col("threshold").alias("z_threshold")))
    tested = latest if mode == "per_channel" else latest.where(F.col("complete"))
    paired = tested.join(rules, ["kind", "variable"]).join(limits, "rule")
    hits = paired.where(breaches(F.col("kind"), F.col("value"), F.col("threshold")))
    if mode == "reference":
        hits = hits.join(shown, "set_id").withColumn(
            "shown_threshold",
            F.when(F.col("kind") == "accel", F.col("z_threshold")).otherwise(F.col("threshold")))
    else:
        hits = hits.withColumn("shown_threshold", F.col("threshold"))
    key = F.concat(F.col("sensor_name"), F.col("key_suffix"))
    return hits.select(
        "set_id", *keep,
        stable_id(key, F.col("variable"), F.col("rule"), F.col("ts_ms"), F.col("seq")).alias("alert_id"),
        "sensor_name", key.alias("sensor_key"), "variable", "rule", "ts", "value", "threshold",
        "shown_threshold",
        alert_subject(key, F.col("shown_threshold"), F.col("value"), F.col("ts")).alias("subject"))


def alerts_for(in_range: DataFrame, thresholds: DataFrame, mode: str = "reference") -> DataFrame:
    return match_rules(latest_in_range(in_range), thresholds, mode).select(*ALERT_COLUMNS)


def threshold_alerts(spark: SparkSession, data_dir: str, start=None, end=None,
                     set_id: int = 1) -> DataFrame:
    """Alerts as the alert mail sends them: every axis against every axis
    threshold, climate breaches under both labels."""
    rows = in_range_named(spark, data_dir, start, end)
    return alerts_for(rows, inputs.threshold_set(spark, data_dir, set_id), "reference")


def threshold_alerts_per_channel(spark: SparkSession, data_dir: str, start=None, end=None,
                                 set_id: int = 1) -> DataFrame:
    """Alerts with each channel tested once against its own threshold."""
    rows = in_range_named(spark, data_dir, start, end)
    return alerts_for(rows, inputs.threshold_set(spark, data_dir, set_id), "per_channel")


def alert_messages(alerts: DataFrame, sender: str = DEFAULT_SENDER,
                   recipients: Iterable[str] = DEFAULT_RECIPIENTS) -> DataFrame:
    """Outbox rows for alerts: one message per alert_id."""
    return (alerts.select("alert_id", F.lit(sender).alias("sender"),
                          F.lit(", ".join(recipients)).alias("recipients"), "subject",
                          F.lit(ALERT_BODY).alias("body"))
            .dropDuplicates(["alert_id"]))


def alert_outbox(spark: SparkSession, data_dir: str, start=None, end=None, set_id: int = 1,
                 sender: str = DEFAULT_SENDER, recipients: Iterable[str] = DEFAULT_RECIPIENTS,
                 outbox_path: str | None = None) -> DataFrame:
    """Append the current alerts to the outbox table and return its content.

    Alerts already in the outbox (same alert_id) are skipped, so a rerun or
    replay sends nothing twice.
    """
    path = outbox_path or work_path(spark, "alert_outbox", data_dir)
    alerts = threshold_alerts(spark, data_dir, start, end, set_id)
    append_outbox(spark, alert_messages(alerts, sender, recipients), path)
    return read_outbox(spark, path)


# ---------------------------------------------------------------------------
# Every-reading breach reports

def breach_long(in_range: DataFrame, thresholds: DataFrame) -> DataFrame:
    """In-range readings of known-kind sensors, one row per channel of the
    kind, with the channel's threshold and whether the value breaches."""
    known = in_range.where(F.col("kind").isNotNull())
    ids = ["sensor_name", "kind", "seq", "ts_ms", "ts"]
    long = to_long(known.select(*ids, *CHANNELS), ids)
    limits = F.broadcast(threshold_long(thresholds).select(
        F.col("channel").alias("variable"), "threshold"))
    return (long.join(limits, "variable")
            .withColumn("breach", breaches(F.col("kind"), F.col("value"), F.col("threshold"))))


def breach_readings(spark: SparkSession, data_dir: str, start=None, end=None,
                    set_id: int = 1) -> DataFrame:
    """Every in-range reading and channel whose value breaches its threshold."""
    long = breach_long(in_range_named(spark, data_dir, start, end),
                       inputs.threshold_set(spark, data_dir, set_id))
    return long.where("breach").select("sensor_name", "seq", "ts", "variable", "value", "threshold")


def breach_counts(spark: SparkSession, data_dir: str, start=None, end=None,
                  set_id: int = 1) -> DataFrame:
    """Per sensor and channel: in-range rows, values present, breaching values."""
    long = breach_long(in_range_named(spark, data_dir, start, end),
                       inputs.threshold_set(spark, data_dir, set_id))
    return long.groupBy("sensor_name", "variable").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("n_values"),
        F.count_if(F.col("breach")).alias("breaches"))


def first_breach(spark: SparkSession, data_dir: str, start=None, end=None,
                 set_id: int = 1) -> DataFrame:
    """Per sensor and channel: first breach (seq, ts, value), last breach time, count."""
    long = breach_long(in_range_named(spark, data_dir, start, end),
                       inputs.threshold_set(spark, data_dir, set_id)).where("breach")
    order = F.struct(*ORDER)
    agg = long.groupBy("sensor_name", "variable").agg(
        F.min_by(F.struct("seq", "ts", "value"), order).alias("first"),
        F.max_by(F.col("ts"), order).alias("last_ts"),
        F.count(F.lit(1)).alias("breaches"))
    return agg.select("sensor_name", "variable", F.col("first.seq").alias("first_seq"),
                      F.col("first.ts").alias("first_ts"), F.col("first.value").alias("first_value"),
                      "last_ts", "breaches")


def top_breaching_sensors(spark: SparkSession, data_dir: str, start=None, end=None,
                          set_id: int = 1, k: int = 10) -> DataFrame:
    """The ``k`` sensors with most breaching readings, ranked 1 to k."""
    long = breach_long(in_range_named(spark, data_dir, start, end),
                       inputs.threshold_set(spark, data_dir, set_id)).where("breach")
    counts = long.groupBy("sensor_name").agg(F.count(F.lit(1)).alias("breaches"))
    # A global top-k: each partition keeps its best k before the final merge.
    top = counts.orderBy(F.col("breaches").desc(), F.col("sensor_name")).limit(int(k))
    ranking = Window.orderBy(F.col("breaches").desc(), F.col("sensor_name"))
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"),
                      "sensor_name", "breaches")


def alert_sweep(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Alert volume per stored threshold setting and test mode, zeros included."""
    from fleetlens.sources.tables import read_thresholds
    latest = latest_in_range(in_range_named(spark, data_dir, start, end))
    settings = read_thresholds(spark, data_dir)
    per_mode = [match_rules(latest, settings, mode).withColumn("mode", F.lit(mode))
                for mode in ("reference", "per_channel")]
    hits = per_mode[0].unionByName(per_mode[1])
    volume = hits.groupBy("set_id", "mode").agg(F.count(F.lit(1)).alias("alerts"),
                                                F.count_distinct("sensor_name").alias("sensors"))
    grid = settings.select("set_id", F.explode(F.array(F.lit("reference"), F.lit("per_channel")))
                           .alias("mode"))
    return (grid.join(volume, ["set_id", "mode"], "left")
            .select("set_id", "mode", F.coalesce("alerts", F.lit(0)).alias("alerts"),
                    F.coalesce("sensors", F.lit(0)).alias("sensors")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB; range from variables range_start/range_end, set 1)

def _fmt(expr: str) -> str:
    """DuckDB text of a double as the alert subjects print it."""
    return f"CAST({expr} AS VARCHAR)"


_LATEST_SQL = f"""{BASE_CTE},
in_range AS (SELECT * FROM named WHERE kind IS NOT NULL AND {in_range_sql()}),
flags AS (SELECT sensor_name, count(*) AS rows, {', '.join(f'count({c}) AS n_{c}' for c in CHANNELS)}
          FROM in_range GROUP BY sensor_name),
last_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_name ORDER BY ts_ms DESC, seq DESC) AS rn
             FROM in_range) WHERE rn = 1),
latest AS (
{chr(10).join(
    ('UNION ALL ' if i else '') +
    f"SELECT l.sensor_name, l.kind, l.seq, l.ts_ms, l.ts, '{c}' AS variable, l.{c} AS value, f.n_{c} = f.rows AS complete "
    f"FROM last_row l JOIN flags f USING (sensor_name) WHERE l.kind = '{'accel' if c in ('x', 'y', 'z') else 'climate'}'"
    for i, c in enumerate(CHANNELS))}
),
th AS (SELECT * FROM threshold_sets WHERE set_id = 1),
limits AS (SELECT 'x' AS channel, x AS threshold FROM th UNION ALL SELECT 'y', y FROM th UNION ALL
           SELECT 'z', z FROM th UNION ALL SELECT 'temp', temp FROM th UNION ALL SELECT 'humid', humid FROM th)"""


def _alerts_sql(rules: str, shown: str, complete_only: bool) -> str:
    cond = "l.complete AND " if complete_only else ""
    return f"""{_LATEST_SQL},
rules(kind, variable, rule, key_suffix) AS (VALUES {rules}),
hits AS (SELECT l.*, r.rule, l.sensor_name || r.key_suffix AS sensor_key, t.threshold
         FROM latest l JOIN rules r USING (kind, variable) JOIN limits t ON t.channel = r.rule
         WHERE {cond} l.value IS NOT NULL AND
               ((l.kind = 'accel' AND abs(l.value) > t.threshold) OR (l.kind = 'climate' AND l.value >= t.threshold))),
shown AS (SELECT *, {shown} AS shown_threshold FROM hits)
SELECT sha256(concat_ws(chr(31), sensor_key, variable, rule, CAST(ts_ms AS VARCHAR), CAST(seq AS VARCHAR))) AS alert_id,
       sensor_name, sensor_key, variable, rule, ts, value, threshold, shown_threshold,
       CASE WHEN suffix(sensor_key, '_humid') THEN 'しきい値（Humid）' || sensor_key || ' : ' || {_fmt('shown_threshold')} || '度を超える:' || {_fmt('value')} || ' 度が ' || strftime(ts, '%Y-%m-%d %H:%M:%S') || ' 検出されました'
            WHEN suffix(sensor_key, '_temp') THEN 'しきい値（Temp）' || sensor_key || ' : ' || {_fmt('shown_threshold')} || '度を超える:' || {_fmt('value')} || ' 度が ' || strftime(ts, '%Y-%m-%d %H:%M:%S') || ' 検出されました'
            ELSE 'しきい値:' || sensor_key || ' ' || {_fmt('shown_threshold')} || 'を超える：' || {_fmt('value')} || ' が ' || strftime(ts, '%Y-%m-%d %H:%M:%S') || ' 検出されました' END AS subject
FROM shown"""


_REFERENCE_RULES = ", ".join(
    [f"('accel', '{a}', '{r}', '_{a.upper()}')" for a in "xyz" for r in "xyz"]
    + [f"('climate', '{c}', '{c}', '_{s}')" for s in ("temp", "humid") for c in ("temp", "humid")])
_PER_CHANNEL_RULES = ", ".join(
    [f"('accel', '{a}', '{a}', '_{a.upper()}')" for a in "xyz"]
    + [f"('climate', '{c}', '{c}', '_{c}')" for c in ("temp", "humid")])

THRESHOLD_ALERTS_SQL = _alerts_sql(
    _REFERENCE_RULES,
    "CASE WHEN kind = 'accel' THEN (SELECT threshold FROM limits WHERE channel = 'z') ELSE threshold END",
    complete_only=True)
THRESHOLD_ALERTS_PER_CHANNEL_SQL = _alerts_sql(_PER_CHANNEL_RULES, "threshold", complete_only=False)

BREACH_SQL = f"""{BASE_CTE},
in_range AS (SELECT * FROM named WHERE kind IS NOT NULL AND {in_range_sql()}),
th AS (SELECT * FROM threshold_sets WHERE set_id = 1),
long AS (
{chr(10).join(
    ('UNION ALL ' if i else '') +
    f"SELECT r.sensor_name, r.kind, r.seq, r.ts_ms, r.ts, '{c}' AS variable, r.{c} AS value, th.{c} AS threshold "
    f"FROM in_range r, th WHERE r.kind = '{'accel' if c in ('x', 'y', 'z') else 'climate'}'"
    for i, c in enumerate(CHANNELS))}
),
marked AS (SELECT *, coalesce(value IS NOT NULL AND ((kind = 'accel' AND abs(value) > threshold)
                  OR (kind = 'climate' AND value >= threshold)), false) AS breach FROM long)"""

BREACH_READINGS_SQL = BREACH_SQL + "\nSELECT sensor_name, seq, ts, variable, value, threshold FROM marked WHERE breach"

BREACH_COUNTS_SQL = BREACH_SQL + """
SELECT sensor_name, variable, count(*) AS rows, count(value) AS n_values, count_if(breach) AS breaches
FROM marked GROUP BY sensor_name, variable"""

FIRST_BREACH_SQL = BREACH_SQL + """
SELECT sensor_name, variable, arg_min(seq, (ts_ms, seq)) AS first_seq, arg_min(ts, (ts_ms, seq)) AS first_ts,
       arg_min(value, (ts_ms, seq)) AS first_value, arg_max(ts, (ts_ms, seq)) AS last_ts, count(*) AS breaches
FROM marked WHERE breach GROUP BY sensor_name, variable"""

TOP_BREACHING_SENSORS_SQL = BREACH_SQL + """
SELECT CAST(row_number() OVER (ORDER BY breaches DESC, sensor_name) AS INTEGER) AS rank, sensor_name, breaches
FROM (SELECT sensor_name, count(*) AS breaches FROM marked WHERE breach GROUP BY sensor_name)
QUALIFY rank <= 10"""
