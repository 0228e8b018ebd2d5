"""Exact top-k search by term-at-a-time accumulation.

Vectors become integer weights by dimension. Within a block of candidates every
dimension has a posting list of rows and weights; a query adds its weight times
each posting to a dense array of scores, and only the best k of the array leave
the task. Every query meets every candidate, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prosaic.session import cut_lineage
from prosaic.sources.tables import read_table

SCALE = 256.0
BLOCK_ROWS = 4096
QUERY_ROWS = 512
_BLOCK = "ids binary, rows binary, terms binary, weights binary"
_HITS = "query_id long, vec_id long, score long"


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``size`` vectors as sparse triples: row, dimension, weight."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            ids, rows, terms, weights = [], [], [], []
            part = batch.slice(at, size)
            for key, vector in zip(part.column("vec_id").to_pylist(), part.column("embedding")):
                if not vector.is_valid or vector.values.null_count:
                    continue
                x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if not np.isfinite(x).all():
                    continue
                whole = np.clip(np.floor(SCALE * x), -2.0**62, 2.0**62).astype(np.int64)
                used = np.flatnonzero(whole)
                rows.append(np.full(len(used), len(ids), np.int32))
                terms.append(used.astype(np.int32))
                weights.append(whole[used])
                ids.append(key)
            if ids:
                parts = [np.array(ids, np.int64), np.concatenate(rows), np.concatenate(terms), np.concatenate(weights)]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts],
                                                 names=["ids", "rows", "terms", "weights"])


def accumulate(queries: tuple[np.ndarray, ...], block: tuple[np.ndarray, ...]) -> np.ndarray:
    """Scores of every query (rows) against every candidate of a block (columns)."""
    ids, rows, terms, weights = block
    scores = np.zeros((len(queries[0]), len(ids)), np.int64)
    order = np.argsort(terms, kind="stable")
    postings = {int(terms[p[0]]): p for p in np.split(order, np.flatnonzero(np.diff(terms[order])) + 1) if len(p)}
    by_term = np.argsort(queries[2], kind="stable")
    for q in np.split(by_term, np.flatnonzero(np.diff(queries[2][by_term])) + 1):
        posting = postings.get(int(queries[2][q[0]])) if len(q) else None
        if posting is None:
            continue
        if len(posting) == len(ids) and len(q) == len(scores):
            scores += queries[3][q][:, None] * weights[posting]
        else:
            scores[np.ix_(queries[1][q], rows[posting])] += queries[3][q][:, None] * weights[posting]
    return scores


def _best(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` candidates that this task has seen for each query."""
    kinds = (np.int64, np.int32, np.int32, np.int64)
    best: dict[bytes, list[tuple[np.ndarray, np.ndarray]]] = {}

    def cut(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if scores.shape[1] > k:
            edge = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
            keep = [np.flatnonzero(s >= e) for s, e in zip(scores, edge)]
        else:
            keep = [np.arange(scores.shape[1])] * len(scores)
        return [(i[x][o], s[x][o]) for i, s, x in zip(ids, scores, keep) for o in [np.lexsort((i[x], -s[x]))[:k + 1]]]

    for batch in batches:
        for row in range(batch.num_rows):
            read = lambda side: tuple(np.frombuffer(batch.column(f"{side}_{c}")[row].as_py(), t)
                                      for c, t in zip(("ids", "rows", "terms", "weights"), kinds))
            queries, block = read("q"), read("c")
            scores = accumulate(queries, block)
            scores[queries[0][:, None] == block[0]] = np.iinfo(np.int64).min  # a query is no answer to itself
            found = cut(np.broadcast_to(block[0], scores.shape), scores)
            key = queries[0].tobytes()
            if key in best:
                both = [(np.concatenate([a, c]), np.concatenate([b, d])) for (a, b), (c, d) in zip(best[key], found)]
                found = [(i[o], s[o]) for i, s in both for o in [np.lexsort((i, -s))[:k + 1]]]
            best[key] = found
    for key, found in best.items():
        ids = np.frombuffer(key, np.int64)
        query = np.repeat(ids, [len(i) for i, _ in found])
        vec, score = (np.concatenate([f[n] for f in found]) for n in (0, 1))
        real = score > np.iinfo(np.int64).min
        yield pa.RecordBatch.from_arrays([pa.array(query[real]), pa.array(vec[real]), pa.array(score[real])],
                                         names=["query_id", "vec_id", "score"])


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; components become
    floor(256 * x). Rows whose vector is null or has a null, infinite or NaN
    component take no part; a dimension that one vector lacks counts as 0.
    Rows of the query's own id are no candidates. Returns ``query_id, rank``
    (from 1), ``vec_id, score``. Scores are 64-bit integers. Both sides are
    stored as packed blocks, and each pair of blocks is one unit of work.
    """
    stored = [cut_lineage(df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        partial(_packed, size=size), _BLOCK)).select(*[F.col(c).alias(f"{side}_{c}") for c in ("ids", "rows", "terms", "weights")])
        for df, size, side in ((queries, QUERY_ROWS, "q"), (candidates, BLOCK_ROWS, "c"))]
    hits = stored[1].crossJoin(stored[0]).mapInArrow(partial(_best, k=k), _HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_matches(vectors.filter("vec_id % 50 = 0"), vectors)
