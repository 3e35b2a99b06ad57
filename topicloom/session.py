"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "topicloom",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive query execution stays on so shuffle sizes, join strategies and
    skewed partitions are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, resumable state and stored tables below it.
    The folder must be visible to every executor (HDFS, S3, a shared mount);
    the library never falls back to a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = posixpath.dirname(current.rstrip("/"))
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a folder shared by all executors; "
            "the jobs store checkpoints and resumable state there."
        )
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Make ``DataFrame.checkpoint()`` write below ``root`` when unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(posixpath.join(root, "rdd-checkpoints"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Zips the installed ``topicloom`` sources and adds the archive with
    ``SparkContext.addPyFile``, which Spark copies to every executor. Needed
    when the package is not installed on the cluster's Python.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_topicloom_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="topicloom-"), "topicloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    sc._topicloom_shipped = True
