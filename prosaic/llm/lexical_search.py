"""Ranked lexical search that scores each distinct bag of search words once.

Of every document only the words that some search uses are kept, with their
counts. Documents that agree on all of these and on their length weight form a
class: they get the same score in every search. Classes are found by hash and
confirmed by their full contents, scored once, and replaced by their members,
smallest id first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from prosaic.session import cut_lineage
from prosaic.sources.tables import read_table

#: Search text that is sent to all executors at once; more searches take further passes over the documents.
SEARCH_BYTES = 1 << 24
#: Scores that a task holds at once.
SCORE_CELLS = 1 << 22
PIECE_BYTES = 1 << 22
LENGTH_SHARE = 75  # percent of the length weight that depends on the document
#: A-Z in lower case, ASCII other than letters and digits as blanks.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_BAG = "doc_id long, n_terms long, terms array<int>, counts array<int>"
_HITS = "search int, members array<long>, score long"


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The words between blanks, in lists of a few megabytes: a long text's words are never all held at once."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def term_counts(text: bytes) -> Counter:
    """How often each word occurs in a UTF-8 text.

    Words are runs of ASCII letters, digits and all characters beyond ASCII;
    only A-Z is lower-cased.
    """
    counts = Counter()
    for words in split_words(text.translate(_FOLDED)):
        counts.update(words)
    return counts


def _bags(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """Length of every document and its counts of the vocabulary's words."""
    places = vocabulary.value
    for batch in batches:
        lengths, terms, counts, ends = [], [], [], [0]
        for text in batch.column("text").cast(pa.large_binary()):
            found = term_counts(text.as_py() or b"")
            used = sorted((places[word], found[word]) for word in found.keys() & places.keys())
            lengths.append(found.total())
            terms += [t for t, _ in used]
            counts += [c for _, c in used]
            ends.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()), *lists],
                                         names=["doc_id", "n_terms", "terms", "counts"])


def _scores(terms: np.ndarray, rows: np.ndarray, parts: np.ndarray, n_rows: int, postings: dict, n_searches: int) -> np.ndarray:
    """Score of every search (rows) for every class (columns), summed up term by term."""
    scores = np.zeros((n_searches, n_rows), np.int64)
    order = np.argsort(terms, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(terms[order])) + 1):
        if len(same):
            searches, weights = postings[int(terms[same[0]])]
            scores[np.ix_(searches, rows[same])] += weights[:, None] * parts[same]
    return scores


def _best_classes(batches: Iterator[pa.RecordBatch], postings, n_searches: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` classes that this task has seen for each search; equal scores by smallest member."""
    kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object)]
    step = max(1, SCORE_CELLS // max(1, n_searches))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            terms, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            sizes = part.column("terms").value_lengths().to_numpy()
            rows = np.repeat(np.arange(part.num_rows), sizes)
            damping = 8 * part.column("length_weight").to_numpy()[rows]
            scores = _scores(terms, rows, 10**9 * counts // (1000 * counts + damping), part.num_rows, postings.value, n_searches)
            edge = np.partition(scores, -k, axis=1)[:, -k] if part.num_rows > k else np.zeros(n_searches, np.int64)
            search, row = np.nonzero(scores >= np.maximum(edge, 1)[:, None])
            members = np.empty(part.num_rows, object)
            members[:] = [m.as_py() for m in part.column("members")]
            first = np.array([m[0] for m in members], np.int64)
            kept = [np.concatenate(p) for p in zip(kept, (search, -scores[search, row], first[row], members[row]))]
            order = np.lexsort((kept[2], kept[1], kept[0]))
            searches = kept[0][order]
            order = order[np.arange(len(order)) - np.searchsorted(searches, searches) < k]
            kept = [x[order] for x in kept]
    yield pa.RecordBatch.from_arrays([pa.array(kept[0], pa.int32()), pa.array(kept[3].tolist(), pa.list_(pa.int64())), pa.array(-kept[1])],
                                     names=["search", "members", "score"])


def bag_classes(bags: DataFrame, k: int) -> DataFrame:
    """One row for each distinct bag and length weight, with its ``k`` smallest ids in order.

    Every task passes on at most ``k`` members of a class, so a class that
    holds most documents is no larger for the next step than any other.
    """
    whole = ["bag_hash", "terms", "counts", "length_weight"]
    place = F.row_number().over(Window.partitionBy(*whole).orderBy("doc_id"))
    hashed = bags.withColumn("bag_hash", F.xxhash64("terms", "counts", "length_weight"))
    return hashed.withColumn("place", place).filter(F.col("place") <= k).groupBy(*whole).agg(
        F.array_sort(F.collect_list("doc_id")).alias("members"))


def _rank_documents(docs: DataFrame, searches: list[Row], k: int) -> DataFrame:
    """``ranked_documents`` for one set of searches that fits into each executor."""
    spark = docs.sparkSession
    wanted = [term_counts((s.text or "").encode()) for s in searches]
    words = sorted(set().union(*wanted))
    vocabulary = spark.sparkContext.broadcast({word: i for i, word in enumerate(words)})
    bags = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_bags, vocabulary=vocabulary), _BAG))
    n_docs, n_words = bags.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = {r.term: r["count"] for r in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    postings = {}
    for place, word in enumerate(words):
        weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(place, 0) + 1)))
        users = [i for i, counts in enumerate(wanted) if word in counts]
        postings[place] = (np.array(users), np.array([weight * wanted[i][word] for i in users], np.int64))
    relative = F.expr(f"cast({LENGTH_SHARE} as decimal(38, 0)) * n_terms * {n_docs} div {max(1, n_words)}")
    classes = bag_classes(bags.filter("doc_id is not null and size(terms) > 0").withColumn(
        "length_weight", 100 - LENGTH_SHARE + relative), k)
    hits = classes.mapInArrow(partial(_best_classes, postings=spark.sparkContext.broadcast(postings), n_searches=len(searches), k=k), _HITS)
    order = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
    ranked = hits.select("search", F.explode("members").alias("doc_id"), "score").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(i, s.item_id) for i, s in enumerate(searches)], "search int, item_id long")
    return ranked.join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of highest score above 0 for each search, equal scores by ascending id.

    ``docs`` has ``doc_id`` and ``text``, ``searches`` has ``item_id`` and
    ``text``; other columns are ignored. A search word weighs
    floor(1000 * ln((2N + 2) / (2df + 1))), with N documents that hold a word
    and df that hold this one; its count tf in a document adds
    10^9 * tf div (1000 * tf + 8m), where m grows from 25 with the document's
    length. Returns ``item_id, rank`` (from 1), ``doc_id, score``.

    A null or empty text has no words. Documents without an id count for the
    weights and are not returned; repeated rows are documents of their own.
    Repeated searches count once; different texts under one id are ranked
    each by itself.
    """
    searches = searches.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = searches.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // SEARCH_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.unionAll, [
        _rank_documents(docs, searches.filter(part == i).orderBy("item_id", "text").collect(), k) for i in range(parts)])


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test passages."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
