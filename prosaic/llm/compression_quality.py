"""Text quality by how well known good and bad text help to compress it.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. A text is compressed with both, piece by piece, and the bytes that the
good one saves over the bad one, per byte of text, become the probability that
the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.session import cut_lineage
from prosaic.sources.tables import read_table

#: Labelled texts of each class that a dictionary is built from, and characters taken of each, at a random place.
DICTIONARY_TEXTS = 2000
STRETCH = 4096
#: Labelled texts, of both classes as they come, on which the probabilities are fitted.
CALIBRATION_TEXTS = 8000
DICTIONARY_BYTES = 112_640
#: Texts are compressed in pieces of this size, so that a long text doesn't become its own dictionary.
PIECE_BYTES = 1024
LEVEL = 3
#: Saving at which the fitted curve has covered half its way; single extreme texts then hardly move the fit.
HALF_WAY = 0.01
GOOD_ENOUGH = 0.7


def build_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of the strings that the texts share; of the texts as they are if there are too few."""
    import zstandard

    data = [t.encode() for t in texts]
    pieces = [d[at:at + PIECE_BYTES] for d in data for at in range(0, len(d), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(pieces)[:DICTIONARY_BYTES].ljust(8)


def _savings(batches: Iterator[pa.RecordBatch], dictionaries: tuple[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    """Adds ``saving``: bytes that the good dictionary saves over the bad one, per byte; drops the text."""
    import zstandard

    def compressor(data: bytes):
        known = zstandard.ZstdCompressionDict(data)
        known.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)

    bad, good = map(compressor, dictionaries)
    for batch in batches:
        savings = []
        for text in batch.column("text").cast(pa.large_binary()):
            data = memoryview(text.as_py() or b"")
            pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
            saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces)
            savings.append(saved / max(1, len(data)))
        yield batch.drop_columns(["text"]).append_column("saving", pa.array(savings, pa.float64()))


def _bent(saving, absolute=np.abs):
    return saving / (absolute(saving) + HALF_WAY)


def fit_probability(savings: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve over the bent savings.

    Targets are drawn in by one made-up text of each class, so the curve stays
    finite for classes that are apart, missing or empty. The slope is never
    negative.
    """
    n_good = float(good.sum())
    target = np.where(good == 1, (n_good + 1) / (n_good + 2), 1 / (len(good) - n_good + 2))
    x = np.stack([np.ones(len(good)), _bent(savings)], axis=1)
    fit = np.array([np.log((n_good + 1) / (len(good) - n_good + 1)), 0.0])
    loss = lambda w: np.sum(np.logaddexp(0, x @ w) - target * (x @ w)) + 5e-4 * w @ w
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ fit))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * fit)
        while loss(fit + step) > loss(fit) and np.abs(step).max() > 1e-9:  # too far: classes that are apart make long steps
            step = step / 2
        fit = fit + step
        if np.abs(step).max() < 1e-9:
            break
    return float(fit[0]), max(0.0, float(fit[1]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; score: probability that the text is good, 0 to 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 bad, 1 good; others are
    ignored). At most ``DICTIONARY_TEXTS`` labelled texts of each class and
    ``CALIBRATION_TEXTS`` others are used, chosen by a hash of their id;
    scores depend on the whole text and nothing else. A null or empty text
    saves nothing with either dictionary and gets the score of such texts.
    Without labels every score is 0.5.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    draw = F.xxhash64("doc_id", F.lit("draw"))
    usable = labels.filter("quality in (0, 1) and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).withColumn(
        "fits", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
    chosen = [usable.filter(~F.col("fits") & (F.col("quality") == q)).orderBy(draw).limit(DICTIONARY_TEXTS) for q in (0, 1)]
    chosen.append(usable.filter("fits").orderBy(draw).limit(CALIBRATION_TEXTS))
    sample = cut_lineage(texts.join(F.broadcast(chosen[0].unionAll(chosen[1]).unionAll(chosen[2])), "doc_id"))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - STRETCH, F.lit(0)) + 1).cast("int") + 1
    stretches = sample.filter("not fits and text is not null").orderBy("doc_id", "text").select(
        "quality", F.substring("text", start, F.lit(STRETCH)).alias("part")).collect()
    dictionaries = tuple(build_dictionary([r.part for r in stretches if r.quality == q]) for q in (0, 1))
    known = sample.filter("fits").select("quality", "text").mapInArrow(
        partial(_savings, dictionaries=dictionaries), "quality int, saving double").toPandas()
    base, slope = fit_probability(known["saving"].to_numpy(float), known["quality"].to_numpy(int))
    return texts.mapInArrow(partial(_savings, dictionaries=dictionaries), "doc_id long, saving double").select(
        "doc_id", (1 / (1 + F.exp(-(base + slope * _bent(F.col("saving"), F.abs))))).alias("score"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; a quarter of the ids, chosen by checksum, is held out from learning.

    ``held_out`` marks that quarter, on which the scores can be judged
    against the labels. ``predicted`` is 1 from a score of 0.7.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    scores = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))
