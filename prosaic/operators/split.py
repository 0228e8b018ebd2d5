"""Reproducible train/test splits keyed by id and seed.

``exact_split`` puts exactly round(N * fraction) (half-to-even) ids in the
training part.  Each id gets a 64-bit hash of (id, seed); ids are ordered by
(hash, id).  Instead of sorting everything, the top 16 hash bits give 65,536
buckets whose counts (a bounded table) locate the bucket holding the cut;
only that bucket is ordered to find the exact cut row.  The result depends
only on the ids and the seed, not on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16


def _round_half_even(x: float) -> int:
    return int(round(x))


def exact_split(df: DataFrame, id_col: str, seed: int = 42, fraction: float = 0.5,
                part: str = "part") -> DataFrame:
    """Adds ``part`` = 'train' / 'test' with exactly round(N * fraction) training ids.

    ``df`` must hold each id once.
    """
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS))
    # signed hash order != unsigned bucket order; order by the unsigned bucket then hash
    counts = sorted((r["_b"], r["count"]) for r in keyed.groupBy("_b").count().collect())
    n = sum(c for _, c in counts)
    want = _round_half_even(n * fraction)
    if want <= 0:
        return df.withColumn(part, F.lit("test"))
    if want >= n:
        return df.withColumn(part, F.lit("train"))
    seen = 0
    for b, cnt in counts:
        if seen + cnt >= want:
            cut_bucket, rank_in_bucket = b, want - seen
            break
        seen += cnt
    cut = (keyed.filter(F.col("_b") == cut_bucket).select("_h", id_col)
           .orderBy("_h", id_col).offset(rank_in_bucket - 1).limit(1).first())
    is_train = (F.col("_b") < cut_bucket) | (
        (F.col("_b") == cut_bucket) &
        ((F.col("_h") < cut["_h"]) | ((F.col("_h") == cut["_h"]) & (F.col(id_col) <= cut[id_col]))))
    return keyed.withColumn(part, F.when(is_train, "train").otherwise("test")).drop("_h", "_b")
