"""Distributed Gram matrices for models and principal directions.

``gram`` sums z z^T over rows, per group, where z is a sparse (indices,
values) or dense row.  Each partition accumulates its partial sums with
numpy and emits one row per matrix row; Spark then adds the partials with
the vector ``Summarizer`` (map-side combine, then a small shuffle).  The
driver receives only the finished p x p matrices, whose size depends on
the number of features, not on the number of rows.  No row pairs are ever
materialised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows are scattered into dense blocks of at most this many numbers (32 MB)
# so that each block adds block^T block in one BLAS call.
BLOCK_CELLS = 4_000_000
# Above this many features the driver-side matrices get too large.
MAX_FEATURES = 8192


def dense_blocks(idx, val, p: int):
    """Dense (rows x p) blocks of sparse rows (idx arrays or None for dense rows, val arrays)."""
    idx, val = list(idx), list(val)
    step = max(1, BLOCK_CELLS // max(p, 1))
    for start in range(0, len(val), step):
        ix, vv = idx[start:start + step], val[start:start + step]
        block = np.zeros((len(vv), p))
        if ix and ix[0] is None:
            block[:, :] = np.vstack([np.asarray(v, dtype=np.float64) for v in vv])
        else:
            lengths = np.fromiter((len(v) for v in vv), dtype=np.int64, count=len(vv))
            if lengths.sum():
                rows = np.repeat(np.arange(len(vv)), lengths)
                cols = np.concatenate([np.asarray(i, dtype=np.int64) for i in ix])
                block[rows, cols] = np.concatenate([np.asarray(v, dtype=np.float64) for v in vv])
        yield block


def gram(df: DataFrame, p: int, group: str | None = None, idx: str | None = "idx",
         val: str = "val", partitions: int | None = None) -> dict[int, np.ndarray]:
    """Per group value: the p x p matrix sum of z z^T.

    With ``idx`` None, ``val`` is a dense array of length p; otherwise
    ``idx`` (array<int>, 0-based) and ``val`` (array<double>) give a sparse
    row.  ``partitions`` bounds the number of partial matrices (default: the
    session's parallelism) by coalescing without a shuffle.
    """
    if p > MAX_FEATURES:
        raise ValueError(f"{p} features exceed the Gram limit of {MAX_FEATURES}")
    g = F.col(group).cast("int") if group else F.lit(0)
    cols = [g.alias("g"), F.col(val).cast("array<double>").alias("val")]
    cols.append(F.col(idx).cast("array<int>").alias("idx") if idx else F.lit(None).cast("array<int>").alias("idx"))
    data = df.select(*cols)
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    if data.rdd.getNumPartitions() > n_parts:
        data = data.coalesce(n_parts)

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            for gv, sub in pdf.groupby("g"):
                mat = acc.setdefault(int(gv), np.zeros((p, p)))
                for block in dense_blocks(sub["idx"], sub["val"], p):
                    mat += block.T @ block
        for gv, mat in acc.items():
            yield pd.DataFrame({"g": gv, "i": np.arange(p, dtype=np.int32), "row": list(mat)})

    schema = T.StructType([T.StructField("g", T.IntegerType()), T.StructField("i", T.IntegerType()),
                           T.StructField("row", T.ArrayType(T.DoubleType()))])
    summed = data.mapInPandas(partial, schema).groupBy("g", "i").agg(
        Summarizer.sum(array_to_vector(F.col("row"))).alias("s"))
    out: dict[int, np.ndarray] = {}
    for r in summed.collect():
        out.setdefault(r["g"], np.zeros((p, p)))[r["i"], :] = r["s"].toArray()
    return out
