"""Session settings and shared storage locations.

All calendar fields (order date, hour, weekday, week) are defined in UTC, so
jobs pin the session time zone before building plans.  Intermediate tables,
stream checkpoints and run outputs live under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``); nothing is written to machine-local
temporary folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (calendar fields are UTC by definition)."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """Return the cluster-shared folder for checkpoints and run tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  When neither is set, a session that runs on one machine uses a
    ``platewise-work`` folder in its warehouse; on a cluster this is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/platewise-work"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where a job reads the same intermediate result several times, or
    where two passes must see exactly the same rows.  A reliable checkpoint
    (not a local one) survives the loss of the executors that computed it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (``addPyFile``).

    Needed before Python code of the package runs in tasks (``mapInPandas``).
    The archive is staged under the shared root when that is a file-system
    path; with object-store roots the package is expected to be submitted with
    the application (``--py-files``) and nothing is added.  Done once per
    application.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    target = new_run_dir(spark, "python-package")
    if target.startswith("file:"):
        target = target[len("file:"):]
    if "://" not in target:
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = shutil.make_archive(
            os.path.join(target, "platewise"), "zip", os.path.dirname(package_dir), os.path.basename(package_dir)
        )
        sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
