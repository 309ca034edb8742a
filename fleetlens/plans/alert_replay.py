"""What the alert job would have sent, refresh by refresh.

The alert job runs every 30 seconds on all messages that have arrived.  Its result
changes only when a message arrives that is later than a sensor's latest reading,
or that lacks a channel which was complete so far.  So instead of computing every
refresh, the arrivals of each sensor are summed up by refresh, running totals give
the state after each, and only the refreshes that change it are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.naming import with_kind
from fleetlens.operators.ranges import filter_dates
from fleetlens.operators.ranking import ORDER
from fleetlens.operators.reshape import channel_rows
from fleetlens.plans import inputs
from fleetlens.plans.alerts import match_rules
from fleetlens.schemas import CHANNELS

REFRESH_SECONDS = 30


def refresh_changes(arrivals: DataFrame, seconds: int = REFRESH_SECONDS) -> DataFrame:
    """The refreshes that change a sensor's latest reading or complete channels.

    ``arrivals`` holds in-range readings with sensor_name, kind and received_at.
    One row per sensor and changing refresh: number (1, 2, ... by sensor), refresh,
    is_new (there is a later reading than before), last (the latest reading) and
    complete_<channel>.  A busy sensor adds one row per refresh to the running
    totals, however many messages it sends.
    """
    at = F.timestamp_seconds(F.ceil(F.unix_micros("received_at") / F.lit(seconds * 1_000_000)) * F.lit(seconds))
    by_refresh = arrivals.where("received_at is not null").groupBy("sensor_name", "kind", at.alias("refresh")).agg(
        F.max(F.struct(*ORDER, "ts", *CHANNELS)).alias("last"), *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in CHANNELS])
    order = Window.partitionBy("sensor_name").orderBy("refresh")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = by_refresh.select("sensor_name", "kind", "refresh", F.max("last").over(so_far).alias("last"),
                               *[(F.sum(f"missing_{c}").over(so_far) == 0).alias(f"complete_{c}") for c in CHANNELS])
    reading, complete = F.struct("last.ts_ms", "last.seq"), F.struct(*[f"complete_{c}" for c in CHANNELS])
    changed = states.withColumn("is_new", F.coalesce(reading != F.lag(reading).over(order), F.lit(True))) \
        .withColumn("changed", F.col("is_new") | (complete != F.lag(complete).over(order)))
    return changed.where("changed").drop("changed").withColumn("number", F.row_number().over(order))


def summarize_alerts(changes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per sensor key and day (UTC): alerts sent, episodes, first and last sending refresh.

    An alert is sent when its reading becomes the latest.  An episode begins at a
    refresh with alerts for the key after one without.
    """
    wide = changes.select("sensor_name", "kind", "number", "refresh", "is_new", "last.seq", "last.ts_ms", "last.ts",
                          *[F.col(f"last.{c}").alias(f"value_{c}") for c in CHANNELS], *[f"complete_{c}" for c in CHANNELS])
    keep = ["number", "refresh", "is_new"]
    latest = channel_rows(wide, ["sensor_name", "kind", "seq", "ts_ms", "ts", *keep], {"value": "value", "complete": "complete"})
    by_state = match_rules(latest, thresholds, keep=keep).groupBy("sensor_key", "number", "refresh").agg(F.count_if("is_new").alias("sent"))
    before = F.lag("number").over(Window.partitionBy("sensor_key").orderBy("number"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("refresh") / 86_400).cast("int"))
    sending = F.when(F.col("sent") > 0, F.col("refresh"))
    return (by_state.withColumn("begins", F.coalesce(before < F.col("number") - 1, F.lit(True))).groupBy("sensor_key", day.alias("sent_date"))
            .agg(F.sum("sent").alias("alerts"), F.count_if("begins").alias("episodes"), F.min(sending).alias("first_sent"), F.max(sending).alias("last_sent"))
            .where("alerts > 0"))


def alert_history(spark: SparkSession, data_dir: str, start=None, end=None, set_id: int = 1) -> DataFrame:
    """Alerts sent and episodes begun per sensor key and day, to spot flapping thresholds."""
    sensors = with_kind(inputs.registry(spark, data_dir)).where("kind is not null").select("sensor_name", "sid", "kind")
    arrivals = filter_dates(inputs.readings(spark, data_dir), start, end).join(sensors, "sid")
    return summarize_alerts(refresh_changes(arrivals), inputs.threshold_set(spark, data_dir, set_id))
