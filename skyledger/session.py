"""Spark session defaults and the shared work folder.

Jobs that write tables, checkpoint lineage or keep streaming state put their
files under the cluster's ``spark.checkpoint.dir``. That folder must be on
shared storage on a real cluster; the session setting is always read first.
Only a local session with no setting gets a fresh private folder, which is
what the tests use.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "skyledger", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (Arrow batch steps run there).

    The package is zipped once per Spark application and added with
    ``addPyFile``, which Spark copies to every executor. A local session
    builds the archive in a private folder; on a cluster it goes under the
    shared ``spark.checkpoint.dir`` when that is a mounted path. Otherwise
    (object stores, HDFS) the package must come with ``--py-files`` or be
    installed on the executors, and nothing is shipped here.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="skyledger-pkg-")
    else:
        base = checkpoint_dir(spark)
        if base.startswith("file:"):
            base = base[len("file:"):]
        if not base.startswith("/"):
            return
        folder = f"{base}/skyledger-package/{app}"
        os.makedirs(folder, exist_ok=True)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(folder, "skyledger"), "zip", os.path.dirname(package_dir),
                                  os.path.basename(package_dir))
    sc.addPyFile(archive)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results (time zone, ANSI arithmetic) and ship the package."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    ship_package(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none and runs in local mode, a private folder is
    created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive an executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running skyledger jobs")
    folder = tempfile.mkdtemp(prefix="skyledger-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def stream_state_dir(spark: SparkSession, name: str, feed: str) -> str:
    """The folder that keeps a stream's progress over one feed, the same on every run."""
    # Spark adds a folder per application to the setting, so the setting itself is read first.
    base = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")
    return f"{base}/skyledger-streams/{name}-{hashlib.sha256(feed.encode()).hexdigest()[:16]}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared work folder."""
    base = checkpoint_dir(spark)
    path = f"{base}/skyledger-runs/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
