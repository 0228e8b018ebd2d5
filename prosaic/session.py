"""Session settings and the shared folder for stored tables.

Jobs that persist data (annotation tables, stream checkpoints, CSV exports)
write under the folder the cluster names in ``spark.checkpoint.dir``.  Only a
local session without that setting (tests, a laptop) gets a fresh temporary
folder, and the setting is then filled in so later calls agree.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling (one business or user can hold a large share of all reviews).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "prosaic", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for stored tables: ``spark.checkpoint.dir`` of the session.

    When the setting is absent and the session runs in local mode, a new
    temporary folder is created and recorded as the checkpoint folder.  On a
    cluster the setting is required, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="prosaic-")
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:
        pass
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared root for one job's output."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df, eager: bool = True):
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Jobs that run Python on executors (stemming, annotators, per-partition
    moment passes) pickle functions of this package by reference.  On a
    cluster the package is shipped with ``--py-files``; a local session
    started from another folder gets a zip of the package through
    ``addPyFile``, once per context.
    """
    sc = spark.sparkContext
    if getattr(sc, "_prosaic_shipped", False):
        return
    sc._prosaic_shipped = True
    if not (sc.master or "").startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = os.path.join(tempfile.mkdtemp(prefix="prosaic-lib-"), "prosaic.zip")
    with open(target, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(target)
