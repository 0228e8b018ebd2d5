"""Write-once table store under the shared folder.

``persist_once`` writes a DataFrame to a fresh attempt folder and marks it
complete; later calls (another job, or a rerun after a failure) read the
first completed attempt instead of recomputing.  Attempts that did not
finish are ignored, never deleted or overwritten, so a rerun cannot lose or
double rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from prosaic.session import shared_root

DONE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def input_version(df: DataFrame) -> str:
    """A key of the files that ``df`` reads: it changes with their names, sizes or times of change."""
    spark, seen = df.sparkSession, []
    for name in sorted(df.inputFiles()):
        fs, _, jvm = _fs(spark, name)
        status = fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)))
        seen.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:16]


def completed_attempt(spark: SparkSession, base: str) -> str | None:
    """The first (by name) attempt folder under ``base`` that holds a completion marker."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{name}/{DONE}")):
            return f"{base}/{name}"
    return None


def persist_once(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store ``df`` under ``<shared root>/<name>`` once and return the stored table."""
    spark = df.sparkSession
    base = f"{(root or shared_root(spark)).rstrip('/')}/{name}"
    found = completed_attempt(spark, base)
    if found is None:
        attempt = f"{base}/attempt-{uuid.uuid4().hex}"
        df.write.parquet(attempt)
        found = completed_attempt(spark, base) or attempt
    return spark.read.schema(df.schema).parquet(found)
