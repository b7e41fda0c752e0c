"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; applied only when a session is built here.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WORK_SUBDIR = "apmlake-work"


def build_session(master: str | None = None, app_name: str = "apmlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one. In a local session without one, a folder under the
    SQL warehouse is used and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint()`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/{WORK_SUBDIR}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_root(spark), *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return work_dir(spark, job, f"run-{uuid.uuid4().hex[:12]}")


def ship_by_value(*modules) -> None:
    """Send the Python functions of ``modules`` to executors by value.

    Functions that run inside tasks (the fetch step, per-key stream state) are
    then usable even where the package is not installed on the executors.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
