"""Tables that the operators of this package write between their steps.

They lie below the shared folder of ``spark.checkpoint.dir``, so a lost
executor costs only the tasks that it ran, never an earlier step.  Each call
makes a new folder; the results of an operator read from these folders, which
can be removed once the results have been stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import checkpoint_root

BROADCAST_ROWS = 2_000_000


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(ids: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of one or two numbers a row as a join's side: broadcast if
    its counted rows stay within ``most`` (some 30 MB), else left to a shuffle."""
    return F.broadcast(ids) if ids.count() <= most else ids


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def plain_columns(df: DataFrame, **columns: str | Column) -> DataFrame:
    """Only the given columns under the given names, whatever else ``df`` holds."""
    return df.select(*(F.col(c).alias(k) if isinstance(c, str) else c.alias(k) for k, c in columns.items()))


def bounded_sample(df: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, picked by a hash of their ids."""
    share = min(1.0, most / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
