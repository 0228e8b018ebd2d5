"""Packing tokenised documents into sequences with a grouping genetic algorithm.

A child takes whole well-filled bins of one
parent, keeps the bins of the other that hold none of the same pieces, and
best-fits what is displaced. Pieces are dealt at random into problems of a few
thousand; islands evolve each problem on their own and then exchange their best
packings through a shuffle.
"""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.session import cut_lineage
from prosaic.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
PROBLEM_PIECES = 4000
ISLANDS = 2
EPOCHS = 2
PARENTS = 4
GENERATIONS = 6
#: The split pattern of the byte-level vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: A bin is its fill, followed by its pieces.
Bins = list[list[int]]


class TokenIds:
    """The ids that a byte-level tokenizer file gives a text.

    `tiktoken` gives the same ids from the same vocabulary at several times the
    speed, so it does the work; its file of ranks lies beside the tokenizer's
    and differs in the ending. A text that spells out a special token goes
    through `tokenizers`, which turns it into that token, and so does one with
    a run of blanks too long for `tiktoken`'s pattern search.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(os.path.splitext(tokenizer_file)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if not any(x in text for x in self.special):
            try:
                return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
            except ValueError:  # the search ran out of stack
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, size: int) -> Iterator[pa.RecordBatch]:
    """Each text's ids and an end token, cut from the back into pieces of ``size`` tokens."""
    tokens = TokenIds(tokenizer_file)
    for batch in batches:
        rows = []
        for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.append(tokens(text.as_py() or ""), np.uint32(END_TOKEN))
            n = len(ids)
            cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
            rows += [(key, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                                         if rows else [pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())],
                                         names=["doc_id", "piece", "start", "length", "ids_crc32"])


def best_fit(bins: Bins, items: list[int], lengths: list[int], size: int) -> Bins:
    """Put ``items``, longest first, each into the fullest bin that has room; opens bins where none has."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0
    for i, members in enumerate(bins):
        by_room[size - members[0]].append(i)
        rooms |= 1 << size - members[0]
    for x in sorted(items, key=lengths.__getitem__, reverse=True):
        n = lengths[x]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, i = size, len(bins)
            bins.append([0])
        bins[i].append(x)
        bins[i][0] += n
        by_room[room - n].append(i)
        rooms |= 1 << room - n
    return bins


def fitness(bins: Bins) -> tuple[int, int]:
    """Fewer bins first, then bins as unequally filled as can be; lower is better."""
    return len(bins), -sum(b[0] * b[0] for b in bins)


def crossover(one: Bins, two: Bins, lengths: list[int], size: int, rng: random.Random) -> Bins:
    """Inject a random half of the well-filled bins of ``two`` into ``one``."""
    filled = [list(b) for b in two if 50 * b[0] >= 49 * size and rng.random() < 0.5]
    taken = set(chain.from_iterable(b[1:] for b in filled))
    whole, displaced = [], []
    for b in one:
        if taken.isdisjoint(b[1:]):
            whole.append(list(b))
        else:
            displaced += [x for x in b[1:] if x not in taken]
    whole.sort(key=lambda b: -b[0])
    for b in whole[len(whole) - 2 - len(whole) // 50:]:  # the emptiest bins go too, or no bin would ever be saved
        displaced += b[1:]
    return best_fit(filled + whole[:max(0, len(whole) - 2 - len(whole) // 50)], displaced, lengths, size)


def evolve(lengths: list[int], size: int, seeds: list[Bins], seed: int) -> Bins:
    """The best packing after some generations; ends at once when no packing can have fewer bins.

    A piece as long as a sequence is a bin of its own and takes no part.
    """
    alone = [[n, x] for x, n in enumerate(lengths) if n == size]
    items = [x for x, n in enumerate(lengths) if n < size]
    rng, least = random.Random(seed), -(-sum(lengths[x] for x in items) // size)
    parents = [[b for b in s if b[0] < size or len(b) > 2] for s in seeds] or [best_fit([], items, lengths, size)]
    while len(parents) < PARENTS and len(parents[0]) > least:
        first = rng.sample(items, len(items) // 3)
        rest = set(items).difference(first)
        parents.append(best_fit(best_fit([], first, lengths, size), sorted(rest), lengths, size))
    parents.sort(key=fitness)
    for _ in range(GENERATIONS):
        if len(parents[0]) <= least:
            break
        children = [crossover(*rng.sample(parents, 2), lengths, size, rng) for _ in range(PARENTS)]
        parents = sorted(parents + children, key=fitness)[:PARENTS]
    return parents[0] + alone


def _epoch(table: pa.Table, size: int) -> pa.Table:
    """Evolve one island of one problem from its own best packing and the one that has migrated to it."""
    problem, island, epoch = (table.column(c)[0].as_py() for c in ("problem", "island", "epoch"))
    lengths = np.frombuffer(table.column("lengths")[0].as_py(), np.int32).tolist()
    seeds = []
    for row in table.column("bins").to_pylist():
        if row:
            bins: Bins = [[0] for _ in range(max(np.frombuffer(row, np.int32)) + 1)]
            for x, b in enumerate(np.frombuffer(row, np.int32).tolist()):
                bins[b].append(x)
                bins[b][0] += lengths[x]
            seeds.append(bins)
    place = np.zeros(len(lengths), np.int32)
    found = evolve(lengths, size, seeds, hash((problem, island, epoch)))
    for b, members in enumerate(found):
        place[members[1:]] = b
    return pa.table({"problem": pa.array([problem], pa.int64()), "island": pa.array([island], pa.int32()),
                     "lengths": table.column("lengths")[:1].combine_chunks(), "bins": pa.array([place.tobytes()], pa.binary()),
                     "n_bins": pa.array([len(found)], pa.int32())})


def _problem(table: pa.Table) -> pa.Table:
    """The lengths of one problem's pieces, in the order of their keys."""
    table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("copy", "ascending")])
    return pa.table({"problem": table.column("problem")[:1].combine_chunks(),
                     "lengths": pa.array([table.column("length").to_numpy().astype(np.int32).tobytes()], pa.binary())})


def _placed(key, pieces: pa.Table, packing: pa.Table) -> pa.Table:
    """Give the pieces of one problem their sequence and their offset in it."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("copy", "ascending")])
    place = np.frombuffer(packing.column("bins")[0].as_py(), np.int32)
    length = pieces.column("length").to_numpy()
    order = np.argsort(place, kind="stable")
    before = np.cumsum(length[order]) - length[order]
    opens = np.r_[True, np.diff(place[order]) > 0]
    offset = np.empty(len(place), np.int64)
    offset[order] = before - np.maximum.accumulate(np.where(opens, before, 0))
    sequence = key[0].as_py() * (1 << 20) + place.astype(np.int64)
    return pieces.select(["doc_id", "piece", "start", "length", "ids_crc32"]).append_column(
        "sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack them into sequences of at most ``size`` tokens.

    A text's ids are followed by one end token; a null text is empty, so it
    has only that. Texts longer than a sequence are cut into whole sequences, and the
    piece at the front takes what is left over. Repeated rows are packed each.
    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_pieces, tokenizer_file=tokenizer_file, size=size), _PIECE)
    pieces = cut_lineage(pieces.withColumn("copy", F.monotonically_increasing_id()))
    problems = -(-pieces.count() // PROBLEM_PIECES)
    dealt = pieces.withColumn("problem", F.pmod(F.xxhash64("doc_id", "piece", "copy"), F.lit(max(1, problems))))
    lengths = dealt.groupBy("problem").applyInArrow(_problem, "problem long, lengths binary")
    state = cut_lineage(lengths).select("problem", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                                        "lengths", F.lit(None).cast("binary").alias("bins"), F.lit(None).cast("int").alias("n_bins"))
    for epoch in range(EPOCHS):
        state = cut_lineage(state.withColumn("epoch", F.lit(epoch)).groupBy("problem", "island").applyInArrow(
            lambda table: _epoch(table, size), "problem long, island int, lengths binary, bins binary, n_bins int"))
        if epoch < EPOCHS - 1:
            migrants = state.withColumn("island", (F.col("island") + 1) % ISLANDS)
            state = state.unionAll(migrants)
    best = state.groupBy("problem").agg(F.min_by("bins", F.struct("n_bins", "island")).alias("bins"))
    return dealt.groupBy("problem").cogroup(best.groupBy("problem")).applyInArrow(
        _placed, _PIECE + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens; the vocabulary defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file)
