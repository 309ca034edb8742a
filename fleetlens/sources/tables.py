"""Reading the raw input tables.

A data folder holds one Parquet table per name (``sensor_messages.parquet``,
``sensor_registry.parquet``, ...).  Every table is read with its declared
schema, so a missing or extra column never changes a job's output shape.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing exists there; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored device messages: seq, timestamp text, payload struct, received_at."""
    return read_table(spark, data_dir, "sensor_messages")


def read_items(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Device messages from any number of files, as Parquet or JSON lines.

    JSON objects hold ``timestamp`` and ``payload``; payload fields are read as
    text whether they were sent as numbers or strings.  ``seq`` and
    ``received_at`` are null when the files do not carry them.
    """
    reader = spark.read.schema(schemas.SENSOR_MESSAGES)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway JSON text lines: line_no, body."""
    return read_table(spark, data_dir, "message_lines")


def read_registry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor registry as delivered: display name, unique name, device id."""
    return read_table(spark, data_dir, "sensor_registry")


def read_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alert threshold settings, one row per ``set_id``."""
    return read_table(spark, data_dir, "threshold_sets")
