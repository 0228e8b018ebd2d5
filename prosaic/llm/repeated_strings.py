"""Exact removal of long strings that occur more than once, by distributed prefix doubling.

Every position gets a name for the string of length 1 that starts there, and
names of length h at distance h combine into names of length 2h. Positions whose
name is unique drop out, the rest go on to a greater length until it reaches
the threshold. Names are 64-bit hashes of the pairs, so a task works them out
alone and only the question "who else has this name?" needs a shuffle, in which
Spark brings equal names together and each task sorts its share.

Whole copies of a text need no names: all but the first are set aside before the
rounds. The first round, at 128 bytes, asks for only some of the positions: the one with
the least name in each stretch of 73. Two equal strings of 200 bytes choose the
same position, so none is missed, and a fortieth of the names is sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.llm.text_hashing import BYTE_VALUES, mix64, text_blocks
from prosaic.session import cut_lineage
from prosaic.sources.tables import read_table

LENGTH = 200
FIRST = 128
STRETCH = LENGTH - FIRST + 1
#: Text that one task handles at a time, and text whose names one task compares.
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
#: Text whose names fit in a core's cache.
BLOCK_BYTES = 1 << 16
_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)
_NAMES = "bucket long, slice long, round int, names binary"
_MARKS = "slice long, round int, bucket long, marks binary"
#: In place of a round: the row names, as its bucket, a text with copies; its mark is set for the first of them.
COPIES = -1


def _pair(x: np.ndarray, distance: int) -> np.ndarray:
    """Names of the strings made of the one named at a position and the one at ``distance``."""
    y = x[:-distance] * _A
    y += x[distance:]
    y ^= y >> np.uint64(32)
    y *= _B
    return y


def _extreme(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest value of every run of ``width`` values."""
    n = len(x) - width + 1
    rows = np.pad(x, (0, -len(x) % width), "edge").reshape(-1, width)
    left = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    return pick(left, pick.accumulate(rows, axis=1).ravel()[width - 1:width - 1 + n])


class _Block:
    """Names of the 200-byte strings of a block of whole texts, and the chosen name of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        n = len(data) - LENGTH + 1
        if n <= 0:
            self.whole = self.least = self.sampled = np.zeros(0, np.uint64)
            self.inside = np.zeros(0, bool)
            return
        names = BYTE_VALUES[data]
        length = 1
        while length < FIRST:
            names, length = _pair(names, length), 2 * length
        self.inside = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n) >= LENGTH
        self.whole = _pair(names, LENGTH - FIRST)
        self.least = np.where(self.inside, _extreme(names, STRETCH, np.minimum), 0)
        edge = np.zeros(STRETCH - 1, np.uint64)
        self.sampled = names[names == _extreme(np.concatenate([edge, self.least, edge]), STRETCH, np.maximum)]


def _set_aside(marks: pa.Table) -> tuple[set[int], set[int]]:
    """The documents of a slice that repeat an earlier text, and those that later ones repeat."""
    rows = [(r["bucket"], r["marks"]) for r in marks.filter(pc.equal(marks.column("round"), COPIES)).to_pylist()]
    return {doc for doc, first in rows if first == b"\0"}, {doc for doc, first in rows if first == b"\1"}


def _blocks(table: pa.Table, later: set[int]) -> tuple[pa.Table, list[_Block]]:
    """The rows that are compared, and the names of their strings."""
    table = table.filter(pc.invert(pc.is_in(table.column("doc_id"), pa.array(list(later), pa.int64()))))
    return table, [_Block(data, offsets) for _, data, offsets in text_blocks(table.column("text"), BLOCK_BYTES)]


class _Names:
    """The distinct names that a slice asks about, in the order of the buckets that answer."""

    def __init__(self, names: list[np.ndarray]):
        found = mix64(np.concatenate(names)) if names else np.zeros(0, np.uint64)
        self.names, self.places, counts = np.unique(found, return_inverse=True, return_counts=True)
        self.repeated = counts > 1

    def ask(self, slice_: int, round_: int, buckets: int) -> pa.Table:
        """One row of names for each bucket that has any."""
        bucket = (self.names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(1 << 63)))
        parts = np.split(self.names, cuts[1:]) if len(cuts) else []
        return pa.table({"bucket": pa.array(bucket[cuts].astype(np.int64)), "slice": pa.array([slice_] * len(parts), pa.int64()),
                         "round": pa.array([round_] * len(parts), pa.int32()), "names": pa.array([p.tobytes() for p in parts], pa.binary())})

    def learn(self, marks: pa.Table, round_: int, buckets: int) -> None:
        """Take in which names other slices have too."""
        bucket = ((self.names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        for row in marks.to_pylist():
            if row["round"] == round_:
                lo, hi = np.searchsorted(bucket, (row["bucket"], row["bucket"] + 1))
                self.repeated[lo:hi] |= np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=hi - lo).astype(bool)

    def holds_repeated(self, names: np.ndarray) -> np.ndarray:
        return self.repeated[np.searchsorted(self.names, mix64(names))]


def _compare(table: pa.Table) -> pa.Table:
    """For the names of each slice in one bucket and round, whether another slice has them."""
    rows = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("names")]
    names, counts = np.unique(np.concatenate(rows), return_counts=True)
    marks = [np.packbits(counts[np.searchsorted(names, r)] > 1).tobytes() for r in rows]
    return table.select(["slice", "round", "bucket"]).append_column("marks", pa.array(marks, pa.binary()))


def _candidates(block: _Block, sampled: _Names) -> np.ndarray:
    """Positions whose string may occur elsewhere: their chosen name does."""
    runs = np.flatnonzero(np.diff(block.least, prepend=~block.least[:1]))
    again = np.zeros(len(runs), bool)
    real = block.least[runs] > 0
    again[real] = sampled.holds_repeated(block.least[runs[real]])
    return np.flatnonzero(np.repeat(again, np.diff(np.append(runs, len(block.least)))) & block.inside)


def _cut(block: _Block, starts: np.ndarray) -> Iterator[tuple[int, int, int, str]]:
    """Size, removed bytes, removed runs and hash of what is left, for every text of a block."""
    hits = np.zeros(len(block.data) + 1, np.int32)
    hits[starts + 1] = 1
    hits = np.cumsum(hits, dtype=np.int32)
    gone = hits[1:] - np.concatenate([np.zeros(min(LENGTH, len(block.data)), np.int32), hits[1:-LENGTH]])[:len(block.data)] > 0
    for lo, hi in zip(block.offsets[:-1], block.offsets[1:]):
        own = gone[lo:hi]
        runs = int(np.count_nonzero(own[1:] & ~own[:-1])) + bool(len(own) and own[0])
        yield int(hi - lo), int(np.count_nonzero(own)), runs, hashlib.sha256(block.data[lo:hi][~own].tobytes()).hexdigest()


def _copies(texts: DataFrame) -> DataFrame:
    """Marks of the texts of at least 200 bytes that occur more than once."""
    hashed = texts.filter(F.octet_length("text") >= LENGTH).select("slice", "doc_id", F.md5("text").alias("digest"))
    groups = cut_lineage(hashed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    return cut_lineage(hashed.join(groups, "digest").select(
        "slice", F.lit(COPIES).alias("round"), F.col("doc_id").alias("bucket"),
        F.when(F.col("doc_id") == F.col("first"), F.lit(b"\1")).otherwise(F.lit(b"\0")).alias("marks")))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a 200-byte string that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``; texts count as UTF-8, null as empty.
    Strings do not cross texts, and all are judged on the input. Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (removed runs) and ``kept_sha256``
    of the bytes that stay. A slice of the texts is in memory at a time, and
    sends each distinct name once, however often a passage occurs in it.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices, buckets = size // SLICE_BYTES + 1, size // BUCKET_BYTES + 1
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))

    def survivors(table, marks):
        rest, blocks = _blocks(table, _set_aside(marks)[0])
        sampled = _Names([b.sampled for b in blocks])
        sampled.learn(marks, 0, buckets)
        starts = [_candidates(b, sampled) for b in blocks]
        return rest, blocks, starts, _Names([b.whole[at] for b, at in zip(blocks, starts)])

    def first_round(table, marks):
        blocks = _blocks(table, _set_aside(marks)[0])[1]
        return _Names([b.sampled for b in blocks]).ask(table.column("slice")[0].as_py(), 0, buckets)

    def second_round(table, marks):
        return survivors(table, marks)[3].ask(table.column("slice")[0].as_py(), 1, buckets)

    def result(table, marks):
        later, first = _set_aside(marks)
        rest, blocks, starts, whole = survivors(table, marks)
        whole.learn(marks, 1, buckets)
        again = np.split(whole.repeated[whole.places], np.cumsum([len(at) for at in starts])[:-1]) if blocks else []
        rows = [r for b, at, repeated in zip(blocks, starts, again) for r in _cut(b, at[repeated])]
        gone = lambda size: (size, size, 1, hashlib.sha256(b"").hexdigest())
        rows = [(doc, *(gone(r[0]) if doc in first else r)) for doc, r in zip(rest.column("doc_id").to_pylist(), rows)]
        sizes = pc.binary_length(table.column("text")).to_pylist()
        rows += [(doc, *gone(n)) for doc, n in zip(table.column("doc_id").to_pylist(), sizes) if doc in later]
        return pa.table([pa.array(x) for x in zip(*rows)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    by_slice = texts.groupBy("slice")
    meet = lambda marks, step, schema: by_slice.cogroup(marks.groupBy("slice")).applyInArrow(step, schema)
    compare = lambda asked: asked.groupBy("bucket").applyInArrow(_compare, _MARKS)
    copies = _copies(texts)
    first = copies.unionAll(compare(meet(copies, first_round, _NAMES)))
    second = compare(meet(first, second_round, _NAMES))
    return meet(first.unionAll(second), result, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated strings of 200 bytes."""
    return remove_repeated_strings(read_table(spark, folder, "documents"))
