"""Web captures against dated URL lists, as the lists stood when each page was fetched.

A list changes by dated entries that block or allow a host with all below it.
Each entry holds until the next one for the same host, which turns the list into
validity intervals.  A capture is joined with the intervals that hold at its
fetch time for its host or a parent; the most specific one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import plain_columns

_END = "timestamp'9999-12-31 00:00:00'"


def host_of(url: Column) -> Column:
    """The lower-case host of a web address, without user, port and trailing dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def intervals(entries: DataFrame) -> DataFrame:
    """Entries (host, listed_at, blocked) as rows host, blocked, valid_from, valid_to (exclusive).

    Of several entries of one host and time, a blocking one wins.  Entries
    without a host, time or decision are ignored, and those that repeat the
    host's state don't start a new interval.
    """
    stated = (plain_columns(entries, host=F.lower("host"), at=F.col("listed_at").cast("timestamp"), blocked="blocked").dropna()
              .groupBy("host", "at").agg(F.max("blocked").alias("blocked")))
    changes = stated.withColumn("was", F.expr("lag(blocked) over (partition by host order by at)")).where("was is null or was != blocked")
    return changes.selectExpr("host", "blocked", "at as valid_from", f"lead(at, 1, {_END}) over (partition by host order by at) as valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """One row per capture: page_id, url, fetched_at, host, blocked, listed_host and listed_since.

    Captures without a host or time, and those that no entry covers, are not
    blocked and have no listed_host.  Other columns of ``captures`` are ignored.
    """
    captures = plain_columns(captures, page_id=id_col, url=url_col, fetched_at=F.col(time_col).cast("timestamp")).withColumn("host", host_of(F.col("url")))
    labels = F.split("host", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    # Every host and time is matched once, whatever the number of its captures.
    held = intervals(entries)
    hosts = captures.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    matched = (hosts.withColumn("name", F.explode(names)).alias("c")
               .join(held.withColumnRenamed("host", "name"), "name").where("valid_from <= fetched_at and fetched_at < valid_to")
               .groupBy("c.host", "fetched_at").agg(F.max(F.struct(F.length("name").alias("specific"), "name", "blocked", "valid_from")).alias("entry")))
    return captures.join(matched, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", F.coalesce("entry.blocked", F.lit(False)).alias("blocked"),
        F.col("entry.name").alias("listed_host"), F.col("entry.valid_from").alias("listed_since"))
