"""Session settings and the shared work folder.

Jobs that persist results (readings tables, registry snapshots, outboxes,
exports, stream checkpoints) take explicit output paths.  When a caller does
not give one, the job writes below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every fleetlens session should carry: adaptive execution re-plans
# joins and partition counts from measured sizes, skewed shuffle partitions are
# split, and all wall-clock arithmetic happens in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


OUTPUTS_DIR = "fleetlens.outputs.dir"


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings fleetlens relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder on shared storage).  Only a local
    session without one gets a fresh folder of its own, so that examples and
    tests can run without extra settings.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "that jobs can persist intermediate and output tables")
    root = tempfile.mkdtemp(prefix="fleetlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for ``job`` below ``fleetlens.outputs.dir``.

    Set that to shared storage to keep outputs (an outbox, a registry, current
    values) from one application to the next.  Without it they lie below the
    checkpoint folder, which is new in every application.

    ``parts`` (usually the input folder) are hashed into the name, so the same
    job over the same input always lands in the same place and a rerun
    replaces its earlier output instead of adding to it.
    """
    digest = hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:12]
    root = spark.conf.get(OUTPUTS_DIR, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/fleetlens/{job}/{digest}"
