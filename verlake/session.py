"""Spark session settings and the shared work folder.

Jobs that write tables or stream state keep them under the folder that the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only when it is unset in a local session (a local run or a test) is
a private folder created and set.  A cluster session without the setting is
refused, since executors cannot share a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalesces small shuffle
# partitions, splits skewed ones, switches to broadcast when a side is small
# at run time), UTC as the session zone, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app: str = "verlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the defaults above plus ``conf``."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="verlake-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local helpers can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Needed only by code that runs Python inside tasks (the paged source, the
    pandas-based steps).  The package is zipped once per session and added
    with ``addPyFile``.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="verlake-pkg-"), "verlake.zip")
    with zipfile.ZipFile(target, "w") as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


def sizing_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Shuffle and scan settings for a run over ``input_bytes`` on ``cores`` cores.

    Shuffle partitions are chosen so that each holds about
    ``target_partition_bytes`` of the input (at least two waves of tasks),
    and adaptive execution coalesces those that turn out small; file splits
    are capped at the same size, so a scan task's input fits comfortably in
    executor memory.  For example 100 TB on 8,000 cores gives about 400,000
    shuffle partitions of 256 MB.
    """
    parts = max(2 * cores, -(-int(input_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
