"""Registry maintenance: list, bulk add, bulk delete, replay of the request log.

The registry delivered with the data (``sensor_registry``) is the starting
point of a new store, a kept store continues from its newest snapshot; every maintenance job writes its result as a new complete snapshot in
a registry store (see :mod:`fleetlens.sources.snapshots`) and records one
status per request beside it.  Readings are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.config import work_path
from fleetlens.operators.naming import with_kind
from fleetlens.operators.registry_requests import apply_requests, as_requests
from fleetlens.plans.reference_sql import KIND_SQL
from fleetlens.sources.tables import read_if_present, read_table, table_path

STATUSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("sensor_display_name", T.StringType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("sid", T.StringType()),
    T.StructField("status", T.StringType()),
])


def _empty_registry(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.SENSOR_REGISTRY)


def delivered_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry table of a data folder; empty (typed) when it is missing."""
    delivered = read_if_present(spark, table_path(data_dir, "sensor_registry"), schemas.SENSOR_REGISTRY)
    return _empty_registry(spark) if delivered is None else delivered


def _store(spark: SparkSession, data_dir: str, registry_path: str | None) -> str:
    return registry_path or work_path(spark, "registry", data_dir)


def read_statuses(spark: SparkSession, registry_path: str, folder: str) -> DataFrame:
    """Per-request statuses recorded with the registry version ``folder``."""
    return spark.read.schema(STATUSES).parquet(f"{registry_path}/_statuses/{folder}")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

LIST_SENSORS_SQL = f"SELECT sensor_display_name, sensor_name, sid, {KIND_SQL} AS kind FROM sensor_registry"

_REQUESTS = """
req AS (SELECT request_id, 'add' AS op, sensor_display_name, sensor_name, sid FROM registry_adds
        UNION ALL
        SELECT request_id, 'delete', NULL, sensor_name, NULL FROM registry_deletes),"""


def _status_sql(requests: str) -> str:
    return f"""WITH {requests}
m AS (SELECT r.*, r.sensor_name IN (SELECT sensor_name FROM sensor_registry) AS existed,
             CASE WHEN op = 'add' THEN coalesce(sensor_display_name, '') = '' OR coalesce(sensor_name, '') = ''
                                       OR coalesce(sid, '') = ''
                  ELSE coalesce(sensor_name, '') = '' END AS empty FROM req r),
s AS (SELECT *, coalesce(last_value(CASE WHEN NOT empty THEN op = 'add' END IGNORE NULLS)
                  OVER (PARTITION BY sensor_name ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  existed, false) AS exists_before FROM m),
st AS (SELECT *, CASE WHEN empty THEN 'empty_field'
                      WHEN op = 'add' THEN CASE WHEN exists_before THEN 'duplicate' ELSE 'added' END
                      ELSE CASE WHEN exists_before THEN 'deleted' ELSE 'not_found' END END AS status FROM s)"""


REGISTER_SENSORS_SQL = _status_sql(
    "req AS (SELECT request_id, 'add' AS op, sensor_display_name, sensor_name, sid FROM registry_adds),"
) + "\nSELECT request_id, sensor_name, status FROM st"

DELETE_SENSORS_SQL = _status_sql(
    "req AS (SELECT request_id, 'delete' AS op, NULL AS sensor_display_name, sensor_name, NULL AS sid "
    "FROM registry_deletes),"
) + "\nSELECT request_id, sensor_name, status FROM st"

REQUEST_STATUS_SQL = _status_sql(_REQUESTS.strip())

APPLY_REGISTRY_REQUESTS_SQL = REQUEST_STATUS_SQL + """,
last_op AS (SELECT sensor_name, arg_max(op, request_id) AS last_op FROM st WHERE status <> 'empty_field' GROUP BY sensor_name),
cand AS (SELECT sensor_display_name, sensor_name, sid, -1 AS priority FROM sensor_registry
         UNION ALL SELECT sensor_display_name, sensor_name, sid, request_id FROM st WHERE status = 'added'),
chosen AS (SELECT sensor_name, arg_max(sensor_display_name, priority) AS sensor_display_name,
                  arg_max(sid, priority) AS sid FROM cand GROUP BY sensor_name)
SELECT c.sensor_display_name, c.sensor_name, c.sid FROM chosen c LEFT JOIN last_op l USING (sensor_name)
WHERE coalesce(l.last_op, 'add') = 'add'"""
