"""Nearest stored vectors: every search is answered in the same pass, and keeps only its best k."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of search vectors that are sent to all executors at once; more searches take further passes.
SEARCH_CELLS = 8_000_000
#: Similarities that a task holds at once.
SCORE_CELLS = 1 << 22
DECIMALS = 6


def best_of(group: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, equal scores by smaller key."""
    order = np.lexsort((key, -score, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _best_matches(batches: Iterator[pa.RecordBatch], searches, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` rows that this task has seen for each search vector."""
    wanted = searches.value
    kept = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
    step = max(1, SCORE_CELLS // len(wanted))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            x = part.column("vec").flatten().to_numpy().reshape(part.num_rows, -1)
            keys = part.column("id").to_numpy()
            sims = np.round(wanted @ (x / np.linalg.norm(x, axis=1, keepdims=True)).T, DECIMALS)
            edge = np.partition(sims, -k, axis=1)[:, -k, None] if part.num_rows > k else -2.0
            search, row = np.nonzero(sims >= edge)
            kept = [np.concatenate(p) for p in zip(kept, (search, sims[search, row], keys[row]))]
            best = best_of(*kept, k)
            kept = [x[best] for x in kept]
    yield pa.RecordBatch.from_arrays([pa.array(kept[0], pa.int32()), pa.array(kept[2]), pa.array(kept[1])], names=["search", "id", "sim"])


def nearest_vectors(searches: DataFrame, search_col: str, stored: DataFrame, id_col: str, k: int = 10) -> DataFrame:
    """For each row of ``searches`` the ``k`` rows of ``stored`` with the most similar ``vec``.

    Both tables have vectors of one length in ``vec``; ``id_col`` holds whole
    numbers. Returns ``search_col, rank`` (from 1), ``id_col, sim``: the
    cosine, rounded to 6 decimals, equal ones by smaller id. Null and all-zero
    vectors take no part. Each task passes on ``k`` rows a search at most.
    """
    spark = stored.sparkSession
    used = F.exists("vec", lambda x: x != 0)
    rows = stored.filter(used).select(F.col(id_col).cast("long").alias("id"), F.col("vec").cast("array<double>").alias("vec"))
    asked = searches.filter(used).select(search_col, F.col("vec").cast("array<double>").alias("vec"))
    size = asked.agg(F.coalesce(F.sum(F.size("vec")), F.lit(0))).first()[0]
    parts, results = size // SEARCH_CELLS + 1, []
    for part in range(parts):
        block = asked.filter(F.pmod(F.xxhash64(search_col), F.lit(parts)) == part).collect()
        if not block:
            continue
        units = np.array([r.vec for r in block])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        hits = rows.mapInArrow(partial(_best_matches, searches=spark.sparkContext.broadcast(units), k=k), "search int, id long, sim double")
        names = spark.createDataFrame([(i, r[search_col]) for i, r in enumerate(block)], f"search int, name {asked.schema[search_col].dataType.simpleString()}")
        results.append(hits.join(F.broadcast(names), "search").select("name", "id", "sim"))
    found = reduce(DataFrame.unionAll, results) if results else asked.limit(0).crossJoin(rows.limit(0).drop("vec")).select(
        F.col(search_col).alias("name"), "id", F.lit(0.0).alias("sim"))
    order = Window.partitionBy("name").orderBy(F.desc("sim"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        F.col("name").alias(search_col), "rank", F.col("id").alias(id_col), "sim")
