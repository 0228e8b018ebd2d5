"""Spelling variants: words one edit apart, found by products of letter counts.

One edit changes a word's letter counts by a squared distance of at most two.
Words are stored in blocks of equal letter-group counts, and only blocks that
one edit can lead to meet. There a matrix product gives all squared distances
at once, and the few close pairs are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prosaic.llm.lexical_search import split_words
from prosaic.session import cut_lineage

#: The letters by how common they are in English text, dealt into groups of about equal weight.
_LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
_DEALT = 5
LETTER_GROUPS = [_LETTERS[i::2 * _DEALT] + _LETTERS[2 * _DEALT - 1 - i::2 * _DEALT] for i in range(_DEALT)]
#: Letters are counted in this many bins; letters that share one can only bring words closer.
BINS = 32
TILE_WORDS = 2048
TILE_BYTES = 1 << 22
#: A-Z in lower case, a-z and U+00C0 to U+00FF as they are, all else as blanks.
_FOLDED = bytes(b if b >= 0xC0 or chr(b) in _LETTERS + _LETTERS.upper() else 32 for b in range(256)).lower()
_TILE = "block array<int>, length int, first string, words binary, uses binary"
_NEAR = "word string, n_near long, best_n long, best string"


def _word_uses(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Uses of every word of at least ``least`` letters, summed up by batch."""
    for batch in batches:
        uses = Counter()
        for text in batch.column("text"):
            for words in split_words((text.as_py() or "").encode("latin-1", "replace").translate(_FOLDED)):
                uses.update(w for w in words if len(w) >= least)
        yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in uses], pa.string()), pa.array(uses.values(), pa.int64())],
                                         names=["word", "n"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words of one block, as a matrix of one byte for each letter."""
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch.column("block").flatten().to_numpy().reshape(batch.num_rows, -1)
        words, uses = batch.column("word").to_pylist(), batch.column("n").to_numpy()
        rows, edges = [], [0, *(np.flatnonzero((blocks[1:] != blocks[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges[:-1], edges[1:]):
            length = len(words[lo])
            step = max(1, min(TILE_WORDS, TILE_BYTES // length))
            rows += [(blocks[lo].tolist(), length, words[at], "".join(words[at:min(at + step, hi)]).encode("latin-1"),
                      uses[at:min(at + step, hi)].tobytes()) for at in range(lo, hi, step)]
        types = [pa.list_(pa.int32()), pa.int32(), pa.string(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                         names=["block", "length", "first", "words", "uses"])


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Letters of each word (a row of codes) by bin."""
    flat = (words & (BINS - 1)) + BINS * np.arange(len(words))[:, None]
    return np.bincount(flat.ravel(), minlength=BINS * len(words)).reshape(-1, BINS).astype(np.float32 if words.shape[1] < 2000 else float)


def close_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two word matrices whose letter counts are at most a squared distance of two apart."""
    x, y = letter_counts(a), letter_counts(b)
    ones = np.ones((len(a), 1), x.dtype), np.ones((len(b), 1), y.dtype)
    left = np.hstack([2 * x, -(x * x).sum(axis=1, keepdims=True), -ones[0]])
    right = np.hstack([y, ones[1], (y * y).sum(axis=1, keepdims=True)])
    return np.nonzero(left @ right.T >= -2)  # the product is the squared distance, negated


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one replaced letter or, if ``b`` is one longer, one inserted."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :length], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= length


def _strongest(own: np.ndarray, other: np.ndarray, at: np.ndarray, to: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    """For each row of ``own`` in ``at``: how many it is near to, and the one of most uses, the first of equals."""
    order = np.lexsort((to, -uses[to], at))
    rows, first, counts = np.unique(at[order], return_index=True, return_counts=True)
    best = to[order][first]
    text = lambda codes: pa.array(codes.astype(np.uint32).view(f"U{codes.shape[1]}").ravel().tolist(), pa.string())
    return pa.RecordBatch.from_arrays([text(own[rows]), pa.array(counts, pa.int64()), pa.array(uses[best]), text(other[best])],
                                      names=["word", "n_near", "best_n", "best"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words between the two tiles of each row, seen from both sides."""
    for batch in batches:
        for row in batch.to_pylist():
            a, b = (np.frombuffer(row[w], np.uint8).reshape(-1, row[n]) for w, n in (("words", "length"), ("words2", "length2")))
            i, j = close_pairs(a, b)
            if row["same"]:
                i, j = i[i < j], j[i < j]
            step = max(1, TILE_BYTES // a.shape[1])
            near = [one_edit_apart(a[i[at:at + step]], b[j[at:at + step]]) for at in range(0, len(i), step)]
            if near and (keep := np.concatenate(near)).any():
                i, j = i[keep], j[keep]
                yield _strongest(a, b, i, j, np.frombuffer(row["uses2"], np.int64))
                yield _strongest(b, a, j, i, np.frombuffer(row["uses"], np.int64))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n_near, best_n, best)`` for each word of ``vocabulary(word, n)`` that is one edit from another.

    ``best`` is the near word of most uses, the first in code-point order of
    equals. A range partitioning by block keeps blocks together and splits
    those that are too large for a task.
    """
    groups = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTER_GROUPS[:-1]]
    rest = F.length("word") - sum(groups[1:], groups[0])
    tiles = cut_lineage(vocabulary.withColumn("block", F.array(*groups, rest)).repartitionByRange("block", "word").sortWithinPartitions(
        "block", "word").select("block", "word", "n").mapInArrow(_tiles, _TILE))
    unit = np.eye(len(LETTER_GROUPS), dtype=int)
    steps = [0 * unit[0], *unit, *[x - y for i, x in enumerate(unit) for y in unit[:i]]]
    reached = F.transform(F.array(*[F.array(*map(F.lit, s.tolist())) for s in steps]), lambda s: F.zip_with("block", s, lambda x, y: x + y))
    ahead = tiles.withColumn("to", F.explode(reached))
    other = tiles.select(F.col("block").alias("to"), *[F.col(c).alias(c + "2") for c in ("length", "first", "words", "uses")])
    pairs = ahead.join(other, "to").filter((F.col("block") != F.col("to")) | (F.col("first") <= F.col("first2"))).select(
        "length", "words", "uses", "length2", "words2", "uses2", ((F.col("block") == F.col("to")) & (F.col("first") == F.col("first2"))).alias("same"))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return pairs.mapInArrow(_near_words, _NEAR).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.word").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of ``forms(word, root)`` that starts at each word ends; chains have no loops."""
    forms = cut_lineage(forms)
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = cut_lineage(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if forms.filter("next is not null").isEmpty():
            return forms.select("word", "root")
        forms = forms.drop("next")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_uses: int = 2, times: int = 10) -> DataFrame:
    """The words of ``docs``, each with the much more common word that it is a variant of.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF in ``text``, A-Z in lower
    case, of at least ``least_letters`` letters and ``least_uses`` uses in
    all documents. Two words are near if one inserted, deleted or replaced
    letter makes them equal. Returns ``word``; ``form``, its near word of most
    uses (the first in code-point order of equals), if it has at least
    ``times`` as many, else null; ``root``, the end of the chain of forms, the
    word itself without one; ``n`` uses, ``n_near`` near words and ``form_n``
    uses of the form. Null and empty texts have no words; repeated rows count
    each time.
    """
    vocabulary = cut_lineage(docs.select("text").mapInArrow(partial(_word_uses, least=least_letters), "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_uses))
    found = F.col("best_n") >= times * F.col("n")
    words = cut_lineage(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(found, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(found, F.col("best_n")).alias("form_n")))
    roots = last_forms(words.filter("form is not null").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
