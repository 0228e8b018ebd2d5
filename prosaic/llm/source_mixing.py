"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equal word counts. Slot ``i`` of the schedule takes the point ``i * golden
ratio`` on the unit circle and goes to the source whose stretch of cumulative
weight holds the point; the n-th slot of a source takes its n-th block, and
starts over when the blocks run out. Every prefix of the mix is thus close to
the weights, and a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.llm.running_totals import hash_stretch, with_running_total
from prosaic.session import cut_lineage
from prosaic.sources.tables import read_table

BLOCK_WORDS = 128
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2


def word_count(text: str) -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[float], weights: list[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size, and what is cut off is shared anew."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        rest = total - sum(t for i, t in enumerate(targets) if i not in free)
        whole = sum(weights[i] for i in free)
        share = {i: rest * weights[i] / whole for i in free}
        full = {i for i in free if share[i] >= most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else share[i]
        free = free - full if full else set()
    return targets


def _golden_slots(batches: Iterator[pa.RecordBatch], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The source of each slot: where i * 2**64 / golden ratio, modulo 2**64, falls among the bounds."""
    for batch in batches:
        slot = batch.column("id").to_numpy()
        point = slot.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        source = np.searchsorted(bounds, point, "right").astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(source)], names=["slot", "source_no"])


def golden_schedule(spark: SparkSession, shares: list[float], slots: int) -> DataFrame:
    """``(slot, source_no, turn)``: which source each slot takes, and its how-manieth slot that is, from 0."""
    edges = np.cumsum(np.asarray(shares, float) / sum(shares))[:-1]
    bounds = np.array([min(int(x * 2.0**64), 2**64 - 1) for x in edges], np.uint64)
    dealt = spark.range(slots).mapInArrow(partial(_golden_slots, bounds=bounds), "slot long, source_no int")
    stretch = F.floor(F.col("slot") / (isqrt(slots) + 1)).cast("int")
    return with_running_total(dealt.withColumn("one", F.lit(1)), "source_no", stretch, ["slot"], "one", "turn").select(
        "slot", "source_no", "turn")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                block_words: int = BLOCK_WORDS, shuffle_by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How much of each document a mix of ``share`` times all words takes.

    ``docs`` has a unique ``doc_id``, ``text`` and ``source``; a hash of the
    columns ``shuffle_by`` shuffles the documents of a source. The sources, by code
    point with null last, take ``weights`` in turn; a source may be used up
    to twice. Returns ``doc_id, size, source_size, target, taken``, and
    ``first_slot``, the place of the document's first block in the schedule
    (null if the mix leaves it out), and ``copies``, how often the mix takes
    the document's first word. Documents without words have size 0 and are
    never taken. Every source has a row on the driver, documents have none.
    """
    spark = docs.sparkSession
    sized = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64(*shuffle_by).alias("shuffled")))
    table = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(),
                   key=lambda r: (r.source is None, r.source or ""))
    sizes, rows = [r["size"] for r in table], sum(r.n for r in table)
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(table))], share * sum(sizes))
    sources = spark.createDataFrame([(i, r.source, r["size"], t) for i, (r, t) in enumerate(zip(table, targets))],
                                    "source_no int, name string, source_size long, target double")
    numbered = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_no", "source_size", "target", "shuffled")
    laid = cut_lineage(with_running_total(numbered, "source_no", hash_stretch("shuffled", rows),
                                          ["shuffled", "doc_id"], "size", "start").drop("shuffled"))
    slots = round(sum(targets) / block_words)
    if not slots:
        return laid.select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"),
                           F.lit(None).cast("long").alias("first_slot"), F.lit(0).cast("long").alias("copies"))
    blocks = F.ceil(F.col("source_size") / block_words)
    taken = golden_schedule(spark, targets, slots).join(sources, "source_no").filter(
        F.col("turn") < MOST_REPEATS * blocks).groupBy("source_no", (F.col("turn") % blocks).alias("block")).agg(
        F.count("*").alias("times"), F.min("slot").alias("slot"))
    pieces = laid.filter("size > 0").select("doc_id", "size", "start", "source_no", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
    low = F.greatest("start", F.col("block") * block_words)
    words = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - low
    by_doc = pieces.join(taken, ["source_no", "block"]).groupBy(F.col("doc_id").alias("id")).agg(
        F.sum(words * F.col("times")).alias("taken"),
        F.min(F.when(low == F.col("start"), F.col("slot"))).alias("first_slot"),
        F.max(F.when(low == F.col("start"), F.col("times"))).alias("copies"))
    return laid.join(by_doc, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot",
        F.coalesce("copies", F.lit(0)).alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: 150 % of all words, sources weighing 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents"))
