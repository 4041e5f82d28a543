"""Spark session defaults for event analytics jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "eventflow",
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, AQE and skew-join handling switched on.

    On a cluster leave ``master`` unset so ``spark-submit`` decides; tests
    pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, never to a
    machine-local temporary folder.  When the setting is absent in a local
    session (tests), a folder under the system temporary directory is chosen
    once and recorded in the session so later calls agree; on a cluster the
    setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("eventflow.sharedDir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        base = os.environ.get("TMPDIR", "/tmp")
        path = os.path.join(base, f"eventflow-{uuid.uuid4().hex[:12]}")
        spark.conf.set("eventflow.sharedDir", path)  # Spark's own setting is fixed once a session runs
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/eventflow-out/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``eventflow`` importable by Python workers on every executor.

    User functions defined at module level are pickled by reference, so the
    workers need the package.  It is zipped once per session into a temporary
    folder of the machine that runs the driver; ``addPyFile`` serves it to all
    executors.
    """
    if spark.conf.get("eventflow.shipped", "false") == "true":
        return
    root = Path(__file__).resolve().parent
    target = os.path.join(tempfile.mkdtemp(prefix="eventflow-"), "eventflow.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    spark.sparkContext.addPyFile(target)
    spark.conf.set("eventflow.shipped", "true")
