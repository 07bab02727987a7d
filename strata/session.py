"""Session helpers: time zone, shared work folder and a session for local runs.

Every job in the package computes calendar days and hours in UTC, and every job
that writes intermediate tables or streaming checkpoints writes them under the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which all day and hour rules assume."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key (the last value counts); plans built later follow it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local session without one gets a fresh
    folder of its own; a cluster session without one is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if found:
            sc.setCheckpointDir(found)
    if not found:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        found = tempfile.mkdtemp(prefix="strata-work-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int | None = None, app: str = "strata") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, Arrow)."""
    cores = cores or int(os.environ.get("STRATA_CORES", "8"))
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Partition functions (encoders, transports, tile scoring) are pickled by
    reference to their modules, so executors must import ``strata`` whatever
    their working directory.  The package's sources are zipped once per
    application on the driver and registered with ``addPyFile``, which copies
    them to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    import strata

    root = os.path.dirname(os.path.abspath(strata.__file__))
    fd, path = tempfile.mkstemp(prefix="strata-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
