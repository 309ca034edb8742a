"""Registry requests applied as they are filed.

Add and delete requests land as files in two folders.  A micro-batch may hold a
delete whose add comes later from the other folder, so requests are not simply
applied as they come.  Each micro-batch looks up all earlier requests for the names
that it touches and replays these names in ``request_id`` order from the registry
as it was before the stream.  The result is the same for any split into files.

Every version keeps the statuses of the requests that it replayed; a request's
status is the one in the newest version that has it.  The commit carries the
stream's checkpoint and batch id, so a replayed batch is recognised and changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.operators.registry_requests import REQUEST_COLUMNS, apply_requests, as_requests
from fleetlens.plans.registry import STATUSES


def _statuses(spark: SparkSession, registry_path: str, folders: list[str]) -> DataFrame:
    """Requests with their statuses and ``v``, which grows with the version that holds them."""
    root, schema = f"{registry_path}/_statuses", T.StructType([*STATUSES.fields, T.StructField("v", T.StringType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*(f"{root}/{f}" for f in folders))
