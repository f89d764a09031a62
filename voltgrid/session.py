"""SparkSession construction with the settings the jobs rely on."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC session clock (event logs are UTC instants),
# adaptive execution (runtime broadcast decisions, skew splitting, coalescing),
# ANSI semantics (bad casts raise; raw input goes through try_* functions).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove reliable-checkpoint files once their frames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "voltgrid",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the base settings.

    A checkpoint folder is set only when the cluster did not name one in
    ``spark.checkpoint.dir``; the fallback is a fresh folder for this process,
    suitable for local runs and tests only.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Prepare a session for the jobs.

    Event instants and UTC calendar days assume a UTC session clock, and jobs
    cut lineage with ``checkpoint()``, which needs a checkpoint folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; a local session gets one if none is set.

    On a cluster, a folder on the driver's disk would scatter files over the
    machines, so the setting is required there.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="voltgrid-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, if any."""
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
        if value:
            spark.sparkContext.setCheckpointDir(value)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.voltgrid.outputDir`` wins; otherwise a ``voltgrid`` folder inside
    the shared checkpoint folder is used.
    """
    explicit = spark.conf.get("spark.voltgrid.outputDir", None)
    if explicit:
        return explicit.rstrip("/")
    return os.path.join(ensure_checkpoint_dir(spark).rstrip("/"), "voltgrid")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per Spark application.

    Per-key folds run Python on executors, which must import ``voltgrid``.
    When the package is not installed there, a zip of it is added with
    ``addPyFile`` (Spark serves it to every executor).
    """
    import zipfile

    sc = spark.sparkContext
    marker = "spark.voltgrid.shippedTo"
    if spark.conf.get(marker, None) == sc.applicationId:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="voltgrid-pkg-"), "voltgrid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    spark.conf.set(marker, sc.applicationId)
