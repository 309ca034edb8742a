"""Versions of the stored tables, and removing those that are no longer needed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.config import work_path
from fleetlens.operators.ingest import readings_from_messages
from fleetlens.operators.registry_requests import REGISTRY_COLUMNS, apply_requests, as_requests
from fleetlens.plans.registry import delivered_registry
from fleetlens.sources.table_set import TableSet
from fleetlens.sources.tables import read_messages, read_table
from fleetlens.streaming.tables import CURRENT_VALUES, latest_per_device

CURRENT, REGISTRY = "current_values", "registry"


def _day(moment: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def _on(moment: str, day: dt.date) -> Column:
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return (F.col(moment) >= F.lit(start)) & (F.col(moment) < F.lit(start + dt.timedelta(days=1)))


def write_version(store: TableSet, table: str, rows: DataFrame, day: dt.date) -> None:
    """Store ``rows`` as the whole content of ``table`` after the input of ``day``."""
    base, run, counted = store.version(), store.new_run(), Observation()
    rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(f"{run}/table={table}")
    history = [*base.notes.get("history", []), [base.number + 1, day.isoformat(), counted.get["rows"]]]
    store.commit(run, base, lambda part: True, {"history": history})


def _last_day(store: TableSet) -> str:
    """The date of the newest version; empty if there is none."""
    return max((day for _, day, _ in store.version().notes.get("history", [])), default="")


def _add_days(store: TableSet, table: str, days: DataFrame, content: Callable[[dt.date], DataFrame]) -> None:
    """One version for each date in ``days`` after the newest version's."""
    last = _last_day(store)
    for (day,) in sorted(days.distinct().collect()):
        if day.isoformat() > last:
            write_version(store, table, content(day), day)


def build_current_values(spark: SparkSession, data_dir: str, store: TableSet) -> None:
    """Each device's latest reading, one version per arrival date."""
    messages = read_messages(spark, data_dir).where("received_at is not null")
    arrived, last = _day("received_at"), _last_day(store)
    dealt = store.deal_out(messages.where(arrived > F.lit(last).cast("date")) if last else messages, "arrived", arrived)

    def content(day: dt.date) -> DataFrame:
        fresh = latest_per_device(readings_from_messages(dealt.where(F.col("arrived") == F.lit(day))))
        return latest_per_device(store.read(CURRENT, CURRENT_VALUES).unionByName(fresh))

    _add_days(store, CURRENT, dealt.select("arrived"), content)


def build_registry(spark: SparkSession, data_dir: str, store: TableSet) -> None:
    """The registry, one version per date with requests."""
    adds, deletes = (read_table(spark, data_dir, n).where("requested_at is not null") for n in ("registry_adds", "registry_deletes"))

    def content(day: dt.date) -> DataFrame:
        before = store.read(REGISTRY, schemas.SENSOR_REGISTRY) if store.versions() else delivered_registry(spark, data_dir)
        return apply_requests(before, as_requests(adds.where(_on("requested_at", day)), deletes.where(_on("requested_at", day))))[0].select(*REGISTRY_COLUMNS)

    _add_days(store, REGISTRY, adds.select(_day("requested_at")).union(deletes.select(_day("requested_at"))), content)


def clean_table_versions(spark: SparkSession, data_dir: str, keep: int = 2, root: str | None = None) -> DataFrame:
    """Bring two stored tables up to date, one version a date, and remove all but the newest ``keep`` of each.

    Returns every version ever written with its number of rows and whether it can
    still be read.  Only files that this call has written are deleted, those of
    writes that never finished included.  The two tables are built side by side.
    """
    root = root or work_path(spark, "table_versions", data_dir)
    stores = {CURRENT: TableSet(spark, f"{root}/{CURRENT}"), REGISTRY: TableSet(spark, f"{root}/{REGISTRY}")}
    with ThreadPoolExecutor(len(stores)) as pool:
        for done in [pool.submit(build, spark, data_dir, stores[table]) for table, build in ((CURRENT, build_current_values), (REGISTRY, build_registry))]:
            done.result()
    rows = []
    for table, store in stores.items():
        store.clean(keep)
        readable = set(store.versions())
        rows += [(table, dt.date.fromisoformat(day), n, number in readable) for number, day, n in store.version().notes.get("history", [])]
    return spark.createDataFrame(rows, "table_name string, version_date date, rows long, kept boolean")
