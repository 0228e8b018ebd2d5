"""Near-duplicate documents by circulant MinHash.

Two permutations make the whole signature: the first spreads the shingles, the
second is shifted around its circle by one step for each coordinate. Documents
that agree on all rows of a band are candidates; a link counts only once the
full shingle sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.llm.components import connected_components
from prosaic.llm.text_hashing import mix64, row_slices, shingle_hashes, text_blocks, word_hashes
from prosaic.session import cut_lineage
from prosaic.sources.tables import read_table

COORDINATES = 128
#: Rows of a band: with 4, two sets of similarity 0.8 share no band of 32 once in 10 million times;
#: with 8, groups of documents that share only a passage fall apart.
BAND_ROWS = (4, 8)
#: In a bucket of up to this many documents all pairs are compared at once, in larger ones each with the hub first.
SMALL_BUCKET = 10
#: Sets, and shingles of sets, that are compared with each other in one step.
TILE_SETS = 512
TILE_SHINGLES = 1 << 20
#: Up to this many documents, their ids are sent to the texts instead of the texts to them.
FEW_DOCUMENTS = 500_000
_SIGNATURE = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"


def circulant_signature(shingles: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """MinHash of a set of 64-bit hashes: coordinate k is the least value of perm(spread(x) + k)."""
    spread = (mix64(shingles) >> np.uint64(32)).astype(np.uint32)
    shift = np.arange(coordinates, dtype=np.uint32)[:, None]
    lowest = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(spread), 4096):
        x = spread[None, at:at + 4096] + shift
        for step, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            x ^= x >> np.uint32(step)
            x *= np.uint32(factor)
        x ^= x >> np.uint32(16)
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest


def band_keys(signature: np.ndarray, rows: tuple[int, ...] = BAND_ROWS) -> np.ndarray:
    """One 64-bit key for each band of each width."""
    keys = []
    for width in rows:
        bands = signature.reshape(-1, width).astype(np.uint64)
        total = np.arange(len(bands), dtype=np.uint64) + np.uint64(width << 32)
        for i in range(width):
            total = mix64(total ^ bands[:, i])
        keys.append(total)
    return np.concatenate(keys).view(np.int64)


def signature_sketch(signature: np.ndarray) -> np.ndarray:
    """One bit of each coordinate, 64 to a number; unlike sets differ in more of them."""
    return np.packbits((signature & 1).astype(np.uint8)).view(np.int64)


def most_different_bits(percent: int, coordinates: int = COORDINATES) -> int:
    """Bits in which the sketches of sets at this similarity differ, and five standard deviations more."""
    half = (1 - percent / 100) / 2
    return int(coordinates * half + 5 * (coordinates * half * (1 - half)) ** 0.5)


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        counts, keys, bands, sketches = [], [], [], []
        for _, data, offsets in text_blocks(batch.column("text")):
            words, rows = word_hashes(data, offsets)
            cuts = row_slices(rows, len(offsets) - 1)
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                found = np.unique(shingle_hashes(words[lo:hi], size))
                counts.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signature = circulant_signature(found)
                bands.append(band_keys(signature) if len(found) else np.zeros(0, np.int64))
                sketches.append(signature_sketch(signature).tolist())
        ends = np.concatenate([[0], np.cumsum([len(x) for x in bands])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands) if bands else [], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), lists,
             pa.array(sketches, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets reach the similarity."""

    @lru_cache(maxsize=64)
    def shingles(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return np.unique(shingle_hashes(word_hashes(data, np.array([0, len(data)]))[0], size))

    for batch in batches:
        keep = []
        for text, other in zip(batch.column("text"), batch.column("hub_text")):
            one, two = shingles(text.as_py()), shingles(other.as_py())
            shared = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def shared_bands(sets: DataFrame) -> DataFrame:
    """``(key, doc_id, n_shingles, n)`` for every band that ``n`` > 1 of the distinct sets share."""
    rows = sets.select(F.explode("bands").alias("key"), "doc_id", "n_shingles")
    shared = cut_lineage(rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    return cut_lineage(rows.join(shared, "key"))


def candidate_pairs(hits: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets that share a band, from ``shared_bands``.

    Their number grows with the rows, not with the square of a bucket: in a
    large bucket each set meets the hub, the one whose bands are shared the
    most, which in a group of edited copies is the version nearest to all.
    """
    fame = cut_lineage(hits.groupBy("doc_id").agg(F.sum("n").alias("fame")))
    hubs = cut_lineage(hits.filter(F.col("n") > SMALL_BUCKET).join(fame, "doc_id").groupBy("key").agg(
        F.max(F.struct("fame", (-F.col("doc_id")).alias("low"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))).alias("hub")))
    to_hub = hits.filter(F.col("n") > SMALL_BUCKET).join(hubs, "key").select(
        F.struct("doc_id", F.col("n_shingles").alias("size")).alias("x"),
        F.struct(F.col("hub.id").alias("doc_id"), "hub.size").alias("y"))
    members = hits.filter(F.col("n") <= SMALL_BUCKET).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("doc_id", F.col("n_shingles").alias("size")))).alias("m"))
    each = members.select(F.explode(F.flatten(F.transform("m", lambda x, i: F.transform(
        F.slice("m", i + 2, SMALL_BUCKET), lambda y: F.struct(x.alias("x"), y.alias("y")))))).alias("p")).select("p.x", "p.y")
    near = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    return to_hub.unionAll(each).filter(near & (F.col("x.doc_id") != F.col("y.doc_id"))).select(
        F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct()


def spanning_pairs(near: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect all rows that a symmetric matrix of links connects: fewer than it has rows."""
    pairs, unseen = [], near.any(axis=1)
    for start in np.flatnonzero(unseen):
        found = [start] if unseen[start] else []
        unseen[start] = False
        while found:
            at = found.pop()
            new = np.flatnonzero(near[at] & unseen)
            unseen[new] = False
            pairs += [(int(x), int(at)) for x in new]
            found += new.tolist()
    return pairs


def _apart(components: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may have a link that still matters: in different components and of similar size."""
    least, most = np.minimum(sizes[:, None], sizes), np.maximum(sizes[:, None], sizes)
    return (components[:, None] != components) & (100 * least >= percent * most)


def alike_sketches(rows: np.ndarray, _: bytes, percent: int) -> np.ndarray:
    """Sets whose sketches differ in no more bits than those of similar sets do."""
    differ = sum(np.bitwise_count(rows[c][:, None] ^ rows[c]) for c in ("sketch0", "sketch1"))
    return _apart(rows["component"], rows["n_shingles"], percent) & (differ <= most_different_bits(percent))


def alike_sets(rows: np.ndarray, shingles: bytes, percent: int) -> np.ndarray:
    """Sets that reach the similarity: products of 0-1 matrices of their common shingles give the shared sizes."""
    sizes = rows["n_shingles"]
    _, column, uses = np.unique(np.frombuffer(shingles, np.uint64), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(rows)), sizes), uses > 1
    place = np.cumsum(common) - 1
    row, column = row[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column, shared = row[order], column[order], np.zeros((len(rows), len(rows)), np.float64)
    for at in range(0, int(common.sum()), 4096):
        lo, hi = np.searchsorted(column, (at, at + 4096))
        block = np.zeros((len(rows), 4096), np.float32)
        block[row[lo:hi], column[lo:hi] - at] = 1
        shared += block @ block.T
    return _apart(rows["component"], sizes, percent) & (100 * shared >= percent * (sizes[:, None] + sizes - shared))


_ROW = np.dtype([("doc_id", "<i8"), ("component", "<i8"), ("n_shingles", "<i8"), ("sketch0", "<i8"), ("sketch1", "<i8")])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows of one group, packed; rows come sorted by group and component."""
    for batch in batches:
        rows = np.zeros(batch.num_rows, _ROW)
        for name in _ROW.names:
            rows[name] = batch.column(name).to_numpy()
        shingles, groups = batch.column("shingles"), batch.column("group").to_numpy()
        tiles, start, held = [], 0, 0
        for at in range(batch.num_rows):
            held += int(rows["n_shingles"][at])
            if at + 1 == batch.num_rows or groups[at + 1] != groups[at] or at + 1 - start == TILE_SETS or held >= TILE_SHINGLES:
                part = rows[start:at + 1]
                tiles.append((int(groups[at]), int(part["doc_id"][0]), int(part["component"].min()), int(part["component"].max()), part.tobytes(),
                              b"".join(x.as_py() or b"" for x in shingles[start:at + 1])))
                start, held = at + 1, 0
        types = [pa.int64()] * 4 + [pa.binary()] * 2
        yield pa.RecordBatch.from_arrays([pa.array([t[i] for t in tiles], t_) for i, t_ in enumerate(types)],
                                         names=["group", "first", "low", "high", "rows", "shingles"])


def _linked(batches: Iterator[pa.RecordBatch], alike, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs that connect the sets of two tiles as ``alike`` links them."""
    for batch in batches:
        for tile in batch.to_pylist():
            rows, shingles = np.frombuffer(tile["rows"], _ROW), tile["shingles"]
            if tile["first"] != tile["first2"]:
                rows, shingles = np.concatenate([rows, np.frombuffer(tile["rows2"], _ROW)]), shingles + tile["shingles2"]
            pairs = np.array(spanning_pairs(alike(rows, shingles, percent)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc_id"][pairs[:, i]]) for i in (0, 1)], names=["a", "b"])


def links_across(sets: DataFrame, alike, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect the sets of each group as all its links between components would.

    ``sets`` holds ``group``, the columns of a tile's rows and ``shingles``.
    All sets of a group that are in different components are compared, tile by
    tile, in tasks that hold two tiles each. The pairs are fewer than the sets
    of the tiles. Tiles follow the components, so that large components are
    not compared with themselves.
    """
    order = ["group", "component", "doc_id"]
    tiles = cut_lineage(sets.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _tiles, "group long, first long, low long, high long, rows binary, shingles binary"))
    other = tiles.select("group", *[F.col(c).alias(c + "2") for c in ("first", "low", "high", "rows", "shingles")])
    apart = (F.col("first") <= F.col("first2")) & (F.least("low", "low2") < F.greatest("high", "high2"))
    alone = F.col("first") == F.col("first2")
    return tiles.join(other, "group").filter(apart).select(
        "first", "rows", "shingles", "first2", *[F.when(~alone, F.col(c)).alias(c) for c in ("rows2", "shingles2")]).mapInArrow(
        partial(_linked, alike=alike, percent=percent), "a long, b long").distinct()


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of every text in place of the text."""
    for batch in batches:
        found = []
        for _, data, offsets in text_blocks(batch.column("text")):
            words, rows = word_hashes(data, offsets)
            cuts = row_slices(rows, len(offsets) - 1)
            found += [np.unique(shingle_hashes(words[lo:hi], size)).tobytes() for lo, hi in zip(cuts[:-1], cuts[1:])]
        yield batch.drop_columns(["text"]).append_column("shingles", pa.array(found, pa.binary()))


def links_in_crowds(hits: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between components that the hubs did not find, as pairs that connect the same sets.

    Copies with many edits may be near each other but not near the hub. First
    the sketches of all sets in a large bucket are compared; sets that they
    chain together form a crowd. Then all sets of a crowd are compared in
    full, once, whatever number of buckets they share. ``nodes`` holds
    ``doc_id, n_shingles, sketch, component`` of the distinct sets.
    """
    known = nodes.select("doc_id", "component", "n_shingles", F.col("sketch")[0].alias("sketch0"), F.col("sketch")[1].alias("sketch1"))
    large = hits.filter(F.col("n") > SMALL_BUCKET).select(F.col("key").alias("group"), "doc_id").join(known, "doc_id")
    close = links_across(cut_lineage(large.withColumn("shingles", F.lit(None).cast("binary"))), alike_sketches, percent)
    crowds = cut_lineage(connected_components(close).select(F.col("node").alias("doc_id"), F.col("component").alias("group")))
    few = crowds.count() <= FEW_DOCUMENTS
    members = texts.join(F.broadcast(crowds) if few else crowds, "doc_id").mapInArrow(
        partial(_shingle_sets, size=size), "doc_id long, group long, shingles binary")
    return links_across(cut_lineage(members.join(known, "doc_id")), alike_sets, percent)


def confirmed_links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose texts reach the similarity on full shingle sets."""
    linked = pairs.join(texts, pairs.a == texts.doc_id).select("a", "b", "text").alias("p").join(
        texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), F.col("b") == F.col("hub")).select("a", "b", "text", "hub_text")
    return linked.mapInArrow(partial(_confirmed, size=size, percent=percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document its shingle count and the component of near duplicates it belongs to.

    ``docs`` has a unique ``doc_id`` and a ``text``; other columns are ignored.
    A text's set holds its distinct runs of ``shingle_words`` words, A-Z in
    lower case; a shorter text counts as one run. Two documents are linked
    when 100 * intersection >= ``percent`` * union. Returns ``doc_id,
    n_shingles, component_id`` (smallest doc_id reachable, itself included)
    and ``kept`` (true for that one). A null text, or one without words, is
    linked with nothing and kept. Equal sets are one node of the graph, so a
    group of exact copies costs no more than one of them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut_lineage(texts.mapInArrow(partial(_signatures, size=shingle_words), _SIGNATURE))
    sets = cut_lineage(signed.filter("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("s")).select("set_key", "s.*"))
    hits = shared_bands(sets)
    pairs = cut_lineage(candidate_pairs(hits, percent))
    groups = cut_lineage(connected_components(confirmed_links(pairs, texts, shingle_words, percent)))
    nodes = cut_lineage(sets.join(groups, sets.doc_id == groups.node, "left").select(
        "doc_id", "n_shingles", "sketch", F.coalesce("component", "doc_id").alias("component")))
    more = links_in_crowds(hits, nodes, texts, shingle_words, percent)
    groups = cut_lineage(connected_components(more.unionAll(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))))
    classes = cut_lineage(sets.join(groups, sets.doc_id == groups.node, "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")))
    return signed.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on runs of four words, at a similarity of 0.8."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)
