"""Per-sensor ordering: latest rows, tails, battery pick, row numbers, neighbours.

ORDER means ascending ``(ts_ms, seq)``: event time, then position in the
store.  Every operator here is written so that one very busy sensor does not
land in a single task:

* latest/first rows are aggregates (``max_by``/``min_by``) that combine
  partially before the shuffle;
* tails and picks by rank use a ranking filter that Spark turns into a
  per-partition group limit before the shuffle;
* full per-sensor numbering, neighbour lookups, sessions and counts split each
  sensor's rows into time buckets of fixed width, work inside buckets, and
  stitch buckets together through a small per-bucket summary.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

ORDER = ("ts_ms", "seq")

# Width of the time buckets: at one reading every 5 seconds a bucket holds 120,
# so summaries are about a hundredth of the rows and no sensor stays in one task.
BUCKET_MS = 600_000

# The longest tail that Spark cuts in each partition before the shuffle.
GROUP_LIMIT = 1000


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def newest_first(key: str | Sequence[str]) -> Window:
    return Window.partitionBy(*_keys(key)).orderBy(F.col("ts_ms").desc(), F.col("seq").desc())


def tail(df: DataFrame, n: int, key: str | Sequence[str] = "sensor_name",
         rank_col: str = "rank") -> DataFrame:
    """Each key's last ``n`` rows by ORDER (all if fewer), ranked 1 = latest.

    For a long tail the time buckets that it reaches into are found first, so that
    only their rows are sorted, not all rows of a busy key.
    """
    if n < 1:
        raise ValueError("a tail needs at least one row")
    if n > GROUP_LIMIT:
        df = _newest_buckets(df, n, key)
    ranked = df.withColumn(rank_col, F.row_number().over(newest_first(key)))
    return ranked.where(F.col(rank_col) <= n)


def latest(df: DataFrame, key: str | Sequence[str], columns: Sequence[str],
           alias: str = "latest") -> DataFrame:
    """One row per key: the struct of ``columns`` from its last row by ORDER.

    A value missing in that row stays missing.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(*_keys(key)).agg(F.max_by(row, F.struct(*ORDER)).alias(alias))


def nth_by_seq(df: DataFrame, n: int, key: str | Sequence[str], value: str,
               alias: str) -> DataFrame:
    """One row per key holding ``value`` of its ``n``-th row in ascending seq.

    Keys with fewer rows are absent.  Rows with equal ``seq`` may come in
    either order.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(F.col("seq"))
    ranked = df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n)
    return ranked.where(F.col("_pos") == n).select(*_keys(key), F.col(value).alias(alias))


def _bucketed(df: DataFrame, key: str | Sequence[str], bucket_ms: int) -> tuple[DataFrame, Window]:
    """Rows with their key and time bucket, and the window over both in ORDER.

    The key is kept as a struct, in which null equals null, so that the window
    and the join with a per-bucket summary share one shuffle of the rows.
    Summaries are aggregated from the rows before that shuffle.
    """
    staged = df.withColumn("_key", F.struct(*_keys(key))).withColumn(
        "_bucket", F.floor(F.col("ts_ms") / F.lit(float(bucket_ms))).cast("long"))
    return staged, Window.partitionBy("_key", "_bucket").orderBy(*ORDER)


def _newest_buckets(df: DataFrame, n: int, key: str | Sequence[str]) -> DataFrame:
    """The rows of each key's newest time buckets that together hold its last ``n`` rows."""
    staged, _ = _bucketed(df, key, BUCKET_MS)
    counts = staged.groupBy("_key", "_bucket").agg(F.count(F.lit(1)).alias("rows"))
    newer = Window.partitionBy("_key").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    reached = counts.withColumn("_newer", F.coalesce(F.sum("rows").over(newer), F.lit(0))).where(F.col("_newer") < n)
    return staged.join(reached.select("_key", "_bucket"), ["_key", "_bucket"], "left_semi").select(df.columns)


def _key_counts(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per bucket: the key's rows in earlier buckets, all its rows, and its values in each column."""
    per_bucket = staged.groupBy("_key", "_bucket").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_{c}") for c in columns])
    key = Window.partitionBy("_key")
    earlier = key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        "_key", "_bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_offset"),
        *[F.sum(c).over(key).alias(c) for c in ("rows", *[f"n_{c}" for c in columns])])


def with_key_counts(df: DataFrame, key: str | Sequence[str], columns: Sequence[str],
                    bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add each key's number of ``rows`` and of non-null values (``n_<column>``)."""
    staged, _ = _bucketed(df, key, bucket_ms)
    return staged.join(_key_counts(staged, columns), ["_key", "_bucket"]).drop("_key", "_bucket", "_offset")


def ordered_index(df: DataFrame, key: str | Sequence[str], index_col: str = "row_index",
                  bucket_ms: int = BUCKET_MS, counted: Sequence[str] | None = None) -> DataFrame:
    """Number each key's rows from 0 in ORDER.

    With ``counted``, the counts of :func:`with_key_counts` for these columns
    come along in the same join.
    """
    staged, local = _bucketed(df, key, bucket_ms)
    numbered = (staged.withColumn("_local", F.row_number().over(local) - 1)
                .join(_key_counts(staged, counted or ()), ["_key", "_bucket"])
                .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("int"))
                .drop("_key", "_bucket", "_local", "_offset"))
    return numbered.drop("rows") if counted is None else numbered


def with_previous_ms(df: DataFrame, key: str | Sequence[str], prev_col: str = "prev_ms",
                     bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add the ``ts_ms`` of each row's predecessor in ORDER within its key.

    Null for a key's first row.  Inside a bucket the predecessor comes from a
    lag; a bucket's first row takes the last ``ts_ms`` of the key's previous
    non-empty bucket.
    """
    staged, local = _bucketed(df, key, bucket_ms)
    last = staged.groupBy("_key", "_bucket").agg(F.max("ts_ms").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("_key").orderBy("_bucket"))
    return (staged.withColumn("_lag", F.lag("ts_ms").over(local))
            .join(last.select("_key", "_bucket", before.alias("_before")), ["_key", "_bucket"])
            .withColumn(prev_col, F.coalesce("_lag", "_before"))
            .drop("_key", "_bucket", "_lag", "_before"))


def flagged_runs(df: DataFrame, key: str | Sequence[str], flag: str, run_col: str = "run",
                 bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Number the unbroken runs of rows in ORDER for which ``flag`` holds, in each ``bucket`` of a key.

    The number is that of the bucket's earlier rows without the flag, so a run shares
    it with the row that ends it.  Most rows that neither belong to a run nor end one
    are dropped.  A run that crosses buckets has a number in each: sum up its parts,
    then put them together with :func:`joined_runs`.
    """
    staged, _ = _bucketed(df, key, bucket_ms)
    # Windows over the key's own columns: grouping by them then needs no further shuffle.
    staged = staged.withColumnRenamed("_bucket", "bucket").drop("_key")
    local = Window.partitionBy(*_keys(key), "bucket").orderBy(*ORDER)
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    return (staged.withColumn(run_col, F.count_if(~F.col(flag)).over(earlier))
            .withColumn("_after", F.coalesce(F.lag(flag).over(local), F.lit(True)))
            .where(F.col(flag) | F.col("_after")).drop("_after"))


def joined_runs(parts: DataFrame, key: str | Sequence[str], ended: Column, run_col: str = "run") -> GroupedData:
    """Group the parts of each run of :func:`flagged_runs`, one row per key, ``bucket`` and run.

    ``ended`` tells whether a part holds the row that ends its run.  Only a bucket's
    first part can go on from an earlier bucket and only one without an end into a
    later one, so a busy key brings at most two parts a bucket together.
    """
    inside = F.when((F.col(run_col) > 0) & ended, F.struct("bucket", run_col))
    earlier = (Window.partitionBy(*_keys(key), "_inside").orderBy("bucket", run_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("_inside", inside).withColumn("_run", F.count_if(ended).over(earlier))
            .groupBy(*_keys(key), "_inside", "_run"))


def _merge_runs(runs: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Merge runs (start_ms, end_ms, readings) that follow within ``gap_ms`` of the one before."""
    order = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    apart = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(order) > gap_ms, F.lit(True))
    marked = runs.withColumn("_first", F.when(apart, F.col("start_ms")))
    # Starts only grow, and the window's default frame holds all rows tied in time.
    return (marked.withColumn("_start", F.max("_first").over(order)).groupBy(*keys, "_start")
            .agg(F.max("end_ms").alias("end_ms"), F.sum("readings").alias("readings"))
            .withColumnRenamed("_start", "start_ms"))


def sessions(df: DataFrame, key: str | Sequence[str], gap_ms: int, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per reporting session of a key: start_ms, end_ms and readings.

    A session is a maximal run of a key's rows in ORDER whose neighbours lie at
    most ``gap_ms`` apart.  Runs are built inside each time bucket; only these,
    not the rows, are then merged across buckets.
    """
    staged, _ = _bucketed(df, key, bucket_ms)
    rows = staged.select("_key", "_bucket", F.col("ts_ms").alias("start_ms"), F.col("ts_ms").alias("end_ms"),
                         F.lit(1).cast("long").alias("readings"))
    runs = _merge_runs(rows, ["_key", "_bucket"], gap_ms).drop("_bucket")
    return _merge_runs(runs, ["_key"], gap_ms).select("_key.*", "start_ms", "end_ms", "readings")
