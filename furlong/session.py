"""Spark session defaults and the shared work folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "furlong", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC session zone).

    Extra settings are keyword arguments with dots written as double underscores, e.g.
    `spark__sql__shuffle__partitions="400"`.  On a cluster, submit with the cluster's own
    master and `spark.checkpoint.dir`.
    """
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.constraintPropagation.enabled", "false")
         .config("spark.ui.enabled", "false"))
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`); jobs write their
    intermediate tables, export files and state under it.

    A local session without one gets a temporary folder; on a cluster its absence is an error."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jd = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jd.get() if jd.isDefined() else None
    if not d and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        d = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return d.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
