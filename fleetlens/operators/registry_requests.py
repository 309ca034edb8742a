"""Applying add and delete requests to the sensor registry in bulk.

Requests share one increasing ``request_id`` sequence and are applied one at
a time in that order, each against the registry as the earlier ones left it:

* an add is ``empty_field`` if display name, name or id is null or empty
  text, else ``duplicate`` if the name exists, else ``added``;
* a delete is ``empty_field`` if the name is null or empty, else ``deleted``
  if the name exists, else ``not_found``.

Names are matched exactly.  Only one bit of state matters per name (does it
exist?), and after any non-empty request that bit equals "the request was an
add".  So a request's outcome depends only on the kind of the last non-empty
request before it on the same name, or on the initial registry when there is
none: one window per name replaces the sequential replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST_COLUMNS = ("request_id", "op", "sensor_display_name", "sensor_name", "sid")
REGISTRY_COLUMNS = ("sensor_display_name", "sensor_name", "sid")


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (c == "")


def as_requests(adds: DataFrame | None = None, deletes: DataFrame | None = None) -> DataFrame:
    """Adds and deletes as one request table with an ``op`` column."""
    parts = []
    if adds is not None:
        parts.append(adds.select("request_id", F.lit("add").alias("op"), "sensor_display_name",
                                 "sensor_name", "sid"))
    if deletes is not None:
        parts.append(deletes.select("request_id", F.lit("delete").alias("op"),
                                    F.lit(None).cast("string").alias("sensor_display_name"),
                                    "sensor_name", F.lit(None).cast("string").alias("sid")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def request_statuses(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with ``status`` (added, deleted, empty_field, duplicate, not_found)."""
    existing = registry.select("sensor_name").distinct().withColumn("existed", F.lit(True))
    empty = F.when(F.col("op") == "add",
                   _blank(F.col("sensor_display_name")) | _blank(F.col("sensor_name"))
                   | _blank(F.col("sid"))).otherwise(_blank(F.col("sensor_name")))
    marked = requests.withColumn("empty", empty)
    # Requests with an empty field never change the registry and need no
    # ordering; only the others are ranked per name.
    refused = marked.where(F.col("empty")).select(*REQUEST_COLUMNS, F.lit("empty_field").alias("status"))
    valid = marked.where(~F.col("empty")).join(existing, "sensor_name", "left")
    before = (Window.partitionBy("sensor_name").orderBy("request_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    last_kind = F.last(F.col("op") == "add").over(before)
    exists = F.coalesce(last_kind, F.col("existed"), F.lit(False))
    status = (F.when(F.col("op") == "add", F.when(exists, F.lit("duplicate")).otherwise(F.lit("added")))
              .otherwise(F.when(exists, F.lit("deleted")).otherwise(F.lit("not_found"))))
    return valid.withColumn("status", status).select(*REQUEST_COLUMNS, "status").unionByName(refused)


def final_registry(registry: DataFrame, statuses: DataFrame) -> DataFrame:
    """The registry after all requests.

    A name survives unless its last non-empty request is a delete.  A
    surviving name keeps the row of its latest ``added`` request, or its
    original row when it was never re-added.
    """
    valid = statuses.where(F.col("status") != "empty_field")
    last_op = valid.groupBy("sensor_name").agg(F.max_by("op", "request_id").alias("last_op"))
    candidates = (registry.select(*REGISTRY_COLUMNS, F.lit(-1).cast("long").alias("priority"))
                  .unionByName(statuses.where(F.col("status") == "added")
                               .select(*REGISTRY_COLUMNS, F.col("request_id").alias("priority"))))
    chosen = candidates.groupBy("sensor_name").agg(
        F.max_by(F.struct(*REGISTRY_COLUMNS), "priority").alias("row"))
    return (chosen.join(last_op, "sensor_name", "left")
            .where(F.coalesce(F.col("last_op"), F.lit("add")) == "add")
            .select(*[F.col(f"row.{c}").alias(c) for c in REGISTRY_COLUMNS]))


def apply_requests(registry: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new registry, per-request statuses)."""
    statuses = request_statuses(registry, requests)
    return final_registry(registry, statuses), statuses


def add_sensors(sensors: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk insert: (new registry, outcomes) for rows ``request_id,
    sensor_display_name, sensor_name, sid``; never updates existing rows."""
    registry, statuses = apply_requests(sensors, as_requests(adds=new))
    return registry, statuses.select("request_id", "sensor_name", "status")


def delete_sensors(sensors: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk delete by exact name: (new registry, outcomes) for rows
    ``request_id, sensor_name``.  Readings are not touched."""
    registry, statuses = apply_requests(sensors, as_requests(deletes=names))
    return registry, statuses.select("request_id", "sensor_name", "status")
