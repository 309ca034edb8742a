"""Export files: one folder of files per sensor, rows in time order.

Each export run is a new committed version of the export table (see
:mod:`fleetlens.sources.snapshots`): readers see the newest complete export,
a rerun replaces it without deleting anything, and a run that stops midway
is never visible.

The export is written with ``partitionBy("sensor_name")``; Spark escapes
characters that are unsafe in folder names and reads them back unchanged,
so names with spaces or Unicode round-trip exactly.  A busy sensor is split
across several tasks (and files), each holding a contiguous run of its rows in
order, and the file names keep the task order, so a folder read in file order
yields ``row_index`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources.snapshots import latest_path, write_snapshot

EXPORT_SCHEMA = T.StructType([
    T.StructField("row_index", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("time", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in ("x", "y", "z", "temp", "humid")],
    T.StructField("sensor_name", T.StringType()),
])

FILE_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields if f.name != "sensor_name"]

# A sensor with more rows than this is split across tasks.
ROWS_PER_FILE = 100_000

# Most tasks that list the folders of an export.  By default Spark starts one for each
# folder, which takes longer than the listing.
LISTING_TASKS = 64
LISTING_OPTION = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _dealt_out(export: DataFrame, n: int) -> DataFrame:
    """Rows in ``n`` partitions, each sensor's ``row_index`` rising with the partition number.

    With the sensor's number of ``rows`` at hand each row's place is computed; without
    it Spark samples the export for range borders, which computes the export twice.
    """
    if "rows" not in export.columns:
        return export.repartitionByRange(n, "sensor_name", "row_index")
    parts = F.least(F.lit(n), F.ceil(F.col("rows") / F.lit(ROWS_PER_FILE))).cast("int")
    first = F.pmod(F.hash("sensor_name"), F.lit(n) - parts + 1)
    return export.repartitionById(n, (first + F.floor(F.col("row_index") * parts.cast("long") / F.col("rows"))).cast("int"))


def write_export(export: DataFrame, root: str, fmt: str = "csv",
                 partitions: int | None = None) -> str:
    """Write the export as the newest version under ``root``, one folder per
    sensor; returns the version's folder.

    CSV files carry a header; Parquet keeps types.  A sensor without rows
    gets no folder.  A column ``rows`` (the sensor's number of rows) is not
    written; it spares a pass over the export.
    """
    spark = export.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (_dealt_out(export, n)
               .sortWithinPartitions("sensor_name", "row_index")
               .select(*FILE_COLUMNS, "sensor_name"))

    def write(df: DataFrame, path: str) -> None:
        writer = df.write.mode("errorifexists").partitionBy("sensor_name")
        if fmt == "csv":
            writer.option("header", "true").csv(path)
        else:
            writer.format(fmt).save(path)

    _, folder = write_snapshot(spark, ordered, root, write=write)
    return f"{root}/{folder}"


def read_export(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    """Read the newest export back; ``sensor_name`` comes from the folder names."""
    path = latest_path(spark, root)
    if path is None:
        return spark.createDataFrame([], EXPORT_SCHEMA).select("sensor_name", *FILE_COLUMNS)
    reader = spark.read.schema(EXPORT_SCHEMA)
    before = spark.conf.get(LISTING_OPTION, None)
    spark.conf.set(LISTING_OPTION, str(min(LISTING_TASKS, int(before or LISTING_TASKS))))
    try:
        if fmt == "csv":
            df = reader.option("header", "true").csv(path)
        else:
            df = reader.format(fmt).load(path)
    finally:
        if before is None:
            spark.conf.unset(LISTING_OPTION)
        else:
            spark.conf.set(LISTING_OPTION, before)
    return df.select("sensor_name", *FILE_COLUMNS)
